"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module counts each distinct value and
computes cumulative counts across partitions, which keeps the load balanced between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, struct, when

from viatica.operators.windows import group_sum, with_window_columns, running_sum


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return the ``size``, ``minimum``, ``maximum`` and named quantiles of each group's non-null values.

    Quantile p is at 0-based position p * (size - 1) of the sorted values. Each quantile is a struct of the
    value at or ``below`` that position and the linearly ``interpolated`` value.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked = with_window_columns(
        counts,
        keys,
        [value_col],
        _through=running_sum("_copies"),
        size=group_sum("_copies"),
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = (col("size") - 1) * Decimal(str(probability))
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        interpolated = lower + (upper - lower) * (position % 1)
        return struct(
            lower.alias("below"), interpolated.cast("double").alias("interpolated")
        )

    return ranked.groupBy(*keys, "size").agg(
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
