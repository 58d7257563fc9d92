"""Subtotals with an exact distinct count, shuffling the input rows at most once."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    count_if,
    equal_null,
    grouping_id,
    isnotnull,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from viatica.operators.joins import HotKeys


def compute_subtotals(
    df: DataFrame,
    hierarchies: Sequence[Sequence[str]],
    keys: Sequence[str],
    hot: HotKeys,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Roll up ``df`` along each of the ``hierarchies``, which are permutations of the same columns.

    Returns one row per group with ``rolled_up`` (its ``grouping_id`` in the order of the first hierarchy), a ``keys``
    column (its count of distinct keys that contain no null), and the ``aggs``, which must be additive.

    ``count_distinct`` over a cube would shuffle each key once for every group it belongs to. Instead, each key's first
    row in each group is flagged and the flags are summed, so rows already partitioned by the key need no shuffle. Only
    ``hot`` keys, which would overload a single task, are salted and then counted with ``count_distinct``.
    """
    dimensions = hierarchies[0]
    is_hot = xxhash64(*keys).isin(list(hot.pieces))
    has_key = reduce(operator.and_, map(isnotnull, keys))
    salt = when(is_hot, F.hash(spark_partition_id(), *df.columns)).otherwise(0)
    df, flags = _flag_first_rows(
        df.withColumn("_salt", salt), hierarchies, [*keys, "_salt"]
    )
    pre_aggregated = df.groupBy(
        *dimensions, when(has_key & is_hot, struct(*keys)).alias("_hot_key")
    ).agg(
        *(
            count_if(F.col(flag) & has_key & ~is_hot).alias(flag)
            for flag in flags.values()
        ),
        *(agg_expr.alias(name) for name, agg_expr in aggs.items()),
    )
    flag_count = coalesce(
        *(
            when(_is_grouped_by(grouping, dimensions), F.sum(flag))
            for grouping, flag in flags.items()
        )
    )
    return pre_aggregated.groupingSets(list(flags), *dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        (flag_count + count_distinct("_hot_key")).alias("keys"),
        *(F.sum(name).alias(name) for name in aggs),
    )


def _flag_first_rows(
    df: DataFrame, hierarchies: Sequence[Sequence[str]], keys: Sequence[str]
) -> tuple[DataFrame, dict[tuple[str, ...], str]]:
    """Flag each key's first row in each group. Return the DataFrame and the flag column name for each grouping set."""
    flags = {}
    for levels in hierarchies:
        window = Window.partitionBy(*keys).orderBy(*levels)
        changes = [
            row_number().over(window) == 1,
            *(~equal_null(col, lag(col).over(window)) for col in levels),
        ]
        flag_exprs = {}
        for depth, is_first in enumerate(accumulate(changes, operator.or_)):
            grouping = tuple(sorted(levels[:depth]))
            if grouping not in flags:
                flags[grouping] = f"_first_{len(flags)}"
                flag_exprs[flags[grouping]] = is_first
        # Add flags one hierarchy at a time; otherwise the next sort would also have to carry the lagged values.
        df = df.withColumns(flag_exprs)
    return df, flags


def _is_grouped_by(grouping: Sequence[str], dimensions: Sequence[str]) -> Column:
    return reduce(
        operator.and_,
        (F.grouping(name) == int(name not in grouping) for name in dimensions),
    )
