"""An equi-join that handles data skew by salting hot keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from viatica.runtime import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    estimate_source_bytes,
)

# On-disk input bytes (a few thousand rows) sampled per shuffle partition to estimate key frequencies.
SAMPLE_BYTES_PER_PARTITION = 2**16


class HotKeys:
    """Detects keys that would fill more than half a shuffle partition. Detection is lazy and the result is cached."""

    def __init__(self, df: DataFrame, keys: Sequence[Column | str]):
        self._rows, self._keys = df, keys

    @cached_property
    def pieces(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, keyed by its hash."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        fraction = min(
            1.0,
            num_partitions
            * SAMPLE_BYTES_PER_PARTITION
            / max(1, estimate_source_bytes(self._rows)),
        )
        sample = self._rows.select(xxhash64(*self._keys).alias("key")).sample(
            max(fraction, 1e-6), seed=0
        )
        # The rollup's grand total sorts first, and there can be at most two hot keys per partition.
        counts = dict(
            sample.rollup("key")
            .count()
            .orderBy(desc("count"))
            .take(1 + 2 * num_partitions)
        )
        total = counts.pop(None, 0)
        bucket_counts = {
            key: math.ceil(2 * num_partitions * count / total)
            for key, count in counts.items()
        }
        return {key: count for key, count in bucket_counts.items() if count > 1}


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``, salting the keys that are hot in ``left``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A hot key's rows in ``left`` are spread across
    salt buckets, and its rows in ``right`` are replicated once per bucket; no other rows are replicated. Pass ``hot``
    to detect hot keys on a cheaper DataFrame than ``left``, or to reuse them across joins.

    Salting is skipped if the source data of ``right`` is within the session's broadcast threshold. ``nulls_match``
    enables null-safe equality, at the cost of shuffling even a side that is already partitioned by the join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    hot = hot or HotKeys(left, keys)
    if (
        estimate_source_bytes(right) > get_broadcast_threshold(left.sparkSession)
        and hot.pieces
    ):
        num_buckets = _salt_bucket_count(keys, hot.pieces)
        left = left.withColumn(
            "_salt",
            when(num_buckets > 1, pmod(_row_hash(left), num_buckets)).otherwise(0),
        )
        right = right.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_other_{key}" for key in keys}
    equal = equal_null if nulls_match else operator.eq
    join_condition = reduce(
        operator.and_,
        (equal(col(key), col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def _salt_bucket_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    key_hash = xxhash64(*keys)
    bucket_counts = expr(
        f"map({', '.join(map(str, chain.from_iterable(hot.items())))})"
    )
    # Check set membership first so that rows without a hot key skip the linear map lookup.
    return when(key_hash.isin(list(hot)), bucket_counts[key_hash]).otherwise(1)


def _row_hash(df: DataFrame) -> Column:
    """Return a hash that varies across rows, and across duplicates in different partitions, but is stable on retry.

    A random number could change on task retry, as could a floating-point sum, whose last digits depend on order.
    """
    non_float_cols = [
        name for name, sql_type in df.dtypes if sql_type not in ("double", "float")
    ]
    return F.hash(spark_partition_id(), *(f"`{name}`" for name in non_float_cols))
