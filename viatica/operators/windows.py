"""Ordered window functions over groups of any size.

A Spark window sends a whole group to one task. Here the rows are sorted into evenly sized range partitions (slices),
so a large group spans many. Each function runs within a partition, and its result is then combined with the group's
partial aggregates from other partitions. Only a partition's first and last groups can cross its boundaries, so there
are at most two partial aggregates per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from viatica.functions.measures import null_to_zero
from viatica.operators.numbering import (
    ROW_INDEX_COLUMN,
    PARTITION_ID_COLUMN,
    materialize_sorted,
)


@dataclass(frozen=True)
class SlicedFunction:
    """A window function decomposed into four steps so that it can be evaluated per partition."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> SlicedFunction:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    return SlicedFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        F.sum(value),
        lambda partial, window: F.sum(partial).over(_preceding_frame(window)),
        lambda local, carry: null_to_zero(local) + null_to_zero(carry),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Compute the sum over the whole group."""
    return SlicedFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        F.sum(value),
        lambda partial, window: F.sum(partial).over(_unbounded_frame(window)),
        lambda local, total: coalesce(total, local),
    )


def latest(value: Column) -> SlicedFunction:
    """Forward fill: take the last non-null value up to and including the current row."""
    return SlicedFunction(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window)),
        max_by(value, when(value.isNotNull(), col(ROW_INDEX_COLUMN))),
        lambda partial, window: last(partial, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def previous_row(*columns: Column | str) -> SlicedFunction:
    """Get a struct of the columns from the previous row (lag), or null for a group's first row."""
    value = struct(*columns)
    return SlicedFunction(
        lambda window: lag(value).over(window),
        max_by(value, ROW_INDEX_COLUMN),
        lambda partial, window: lag(partial).over(window),
    )


def next_row(*columns: Column | str) -> SlicedFunction:
    """Get a struct of the columns from the next row (lead), or null for a group's last row."""
    value = struct(*columns)
    return SlicedFunction(
        lambda window: lead(value).over(window),
        min_by(value, ROW_INDEX_COLUMN),
        lambda partial, window: lead(partial).over(window),
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per function, computed within the groups of ``keys`` in the given order.

    Null keys form a group like any other. Without keys, all rows are one group.
    """
    group_key = struct(*keys) if keys else lit(0)
    sorted_df = materialize_sorted(df.withColumn("_group", group_key), [*keys, *order])

    # Both broadcasts are bounded by the partition count: one row per partition here, and at most two in carry_df.
    first_groups = sorted_df.filter(col(ROW_INDEX_COLUMN) == 0).select("_group")
    partial_aggs = (
        sorted_df.join(broadcast(first_groups), "_group", "left_semi")
        .groupBy(PARTITION_ID_COLUMN, "_group")
        .agg(
            *(
                function.slice_summary.alias(name)
                for name, function in functions.items()
            )
        )
    )
    carry_window = Window.partitionBy("_group").orderBy(PARTITION_ID_COLUMN)
    carry_values = struct(
        *(
            f.across_slices(col(name), carry_window).alias(name)
            for name, f in functions.items()
        )
    )
    carry_df = partial_aggs.select(
        PARTITION_ID_COLUMN, "_group", carry_values.alias("_carried")
    )

    local_window = Window.partitionBy(PARTITION_ID_COLUMN, *keys).orderBy(
        ROW_INDEX_COLUMN
    )
    local_values = struct(
        *(f.within_slice(local_window).alias(name) for name, f in functions.items())
    )
    result_cols = [
        function.combine(col("_local")[name], col("_carried")[name]).alias(name)
        for name, function in functions.items()
    ]
    return (
        sorted_df.withColumn("_local", local_values)
        .join(broadcast(carry_df), [PARTITION_ID_COLUMN, "_group"], "left")
        .select(*df.columns, *result_cols)
    )
