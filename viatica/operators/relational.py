"""Common relational helpers that stay parallel regardless of group size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    max_by,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def row_digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the columns. Null and empty string hash differently."""
    return unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in columns))), 256)
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's last row in ascending ``order``. Each task shuffles at most one row per group."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows with their 1-based ``position``.

    Spark applies the limit before the shuffle as well, so no task receives a whole group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def get_rows_to_upsert(
    source_df: DataFrame, target_df: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest source row per key if it is new or later than the target's. Target keys must be unique."""
    sort_key = struct(*order)
    return (
        last_per_group(source_df, keys, order)
        .join(target_df.select(*keys, sort_key.alias("_stored")), keys, "left")
        .filter(isnull("_stored") | (sort_key > col("_stored")))
        .select(*source_df.columns)
    )
