"""Row positions and dense ids, assigned in parallel.

Each task numbers its own rows. Those numbers depend on how Spark partitioned the data, so they are
materialized before use. This prevents rows from being renumbered after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from viatica.runtime import create_local_df, materialize

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_index"

# monotonically_increasing_id keeps the row's index within its partition in the low 33 bits.
_INDEX_MASK = 2**33 - 1


def materialize_with_positions(df: DataFrame) -> DataFrame:
    """Materialize rows without a shuffle, adding the partition id (``_slice``) and 0-based ``_index`` within it."""
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        df.withColumns(
            {PARTITION_ID_COLUMN: spark_partition_id(), ROW_INDEX_COLUMN: index}
        ),
        "positions",
    )


def materialize_sorted(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize rows so that ``(_slice, _index)`` increases with ``order``.

    Ties are broken by input partition id, so even rows with equal sort keys can span many output partitions.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    return materialize_with_positions(sorted_df.drop("_origin"))


def ids_from_positions(indexed_df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Replace materialized positions with a leading column of consecutive ids beginning at ``start``.

    The rows of each partition must be indexed 0 to n - 1. One count per partition is collected, and one offset per
    partition is broadcast.
    """
    partition_sizes = sorted(indexed_df.groupBy(PARTITION_ID_COLUMN).count().collect())
    first_ids = accumulate((size for _, size in partition_sizes), initial=start)
    offsets = create_local_df(
        indexed_df.sparkSession,
        zip((partition_id for partition_id, _ in partition_sizes), first_ids),
        f"{PARTITION_ID_COLUMN} int, _first_id bigint",
    )
    columns = indexed_df.drop(PARTITION_ID_COLUMN, ROW_INDEX_COLUMN).columns
    row_id = (col("_first_id") + col(ROW_INDEX_COLUMN)).alias(id_col)
    return indexed_df.join(broadcast(offsets), PARTITION_ID_COLUMN).select(
        row_id, *columns
    )


def assign_dense_ids(
    df: DataFrame, id_col: str, start: int = 1, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign consecutive ids from ``start``. Ids follow ``order`` if given; otherwise no shuffle is needed."""
    return ids_from_positions(
        materialize_sorted(df, order) if order else materialize_with_positions(df),
        id_col,
        start,
    )


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id plus 1, or 1 if the table is empty."""
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1
