"""Operators on closed time intervals (start and end are both inclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    inline,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from viatica.operators.joins import salted_join

# Bin widths in days for the range join. A mistyped year can make an interval millennia long;
# with these two widths, every interval covers fewer than a thousand bins.
_FINE_CELL, _COARSE_CELL = 8, 4096


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``max_gap`` apart (gaps and islands).

    The result has the same columns, with ``sum_cols`` summed, so it can be merged again with more intervals.
    Intervals that start in the same gap-sized time bucket always merge, so they are pre-aggregated. A group's
    window therefore holds at most one row per bucket, regardless of group size.
    """
    gap_seconds = int(max_gap.total_seconds())

    def to_epoch_seconds(col_name: str) -> Column:
        elapsed = f"CAST({col_name} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'"
        return expr(f"CAST(CAST({elapsed} AS INTERVAL SECOND) AS bigint)")

    sum_exprs = [
        F.sum(name).cast(df.schema[name].dataType).alias(name) for name in sum_cols
    ]
    agg_exprs = [F.min(start).alias(start), F.max(end).alias(end), *sum_exprs]
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(to_epoch_seconds(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(
            *keys, floor(to_epoch_seconds(start) / (gap_seconds + 1)).alias("_stretch")
        )
        .agg(*agg_exprs)
        .withColumn(
            "_opens_run", to_epoch_seconds(start) > max_previous_end + gap_seconds
        )
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def overlapping_pairs(
    df: DataFrame, keys: Sequence[str], start: str, end: str, id_col: str
) -> DataFrame:
    """Return each pair of overlapping date intervals in a group once, as ``keys``, ``earlier`` and ``later``.

    Two intervals overlap when one starts inside the other. Each is exploded into the date bins it covers and joined
    only to intervals that start in those bins, so the cost scales with output size rather than group size.
    """

    def to_bin(date_col: str, width: Column) -> Column:
        return floor(unix_date(date_col) / width)

    interval = struct(*(name for name in df.columns if name not in keys))
    width = col("_width")
    width_expr = when(datediff(end, start) < _COARSE_CELL, _FINE_CELL).otherwise(
        _COARSE_CELL
    )
    covered_bins = explode(sequence(to_bin(start, width), to_bin(end, width))).alias(
        "_cell"
    )
    coverage_df = df.withColumn("_width", width_expr).select(
        *keys, width, covered_bins, interval.alias("earlier")
    )
    starts_df = df.withColumn(
        "_width", explode(lit([_FINE_CELL, _COARSE_CELL]))
    ).select(*keys, width, to_bin(start, width).alias("_cell"), interval.alias("later"))
    earlier, later = col("earlier"), col("later")
    is_ordered = struct(earlier[start], earlier[id_col]) < struct(
        later[start], later[id_col]
    )
    return (
        salted_join(
            starts_df, coverage_df, [*keys, "_width", "_cell"], nulls_match=True
        )
        .filter(is_ordered & (later[start] <= earlier[end]))
        .select(*keys, earlier, later)
    )


def daily_totals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, daily_amount: Column
) -> DataFrame:
    """Count ``open``, ``starting`` and ``ending`` intervals and sum their ``total`` per group and covered ``day``.

    Each interval becomes two deltas instead of one row per day. Deltas are summed by day, so the running sum covers
    at most one row per group and calendar day. ``daily_amount`` should be a decimal so that deltas cancel exactly.
    """

    def build_delta(day: Column, sign: int) -> Column:
        amount = daily_amount if sign > 0 else -daily_amount
        return struct(
            day.alias("since"), lit(sign).alias("sign"), amount.alias("amount")
        )

    deltas = (
        df.select(
            *keys,
            inline(
                array(build_delta(col(start), 1), build_delta(date_add(end, 1), -1))
            ),
        )
        .groupBy(*keys, "since")
        .agg(
            expr("count_if(sign > 0) AS opened"),
            expr("count_if(sign < 0) AS closed"),
            F.sum("amount").alias("amount"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("since")
    date_ranges = deltas.select(
        *keys,
        "since",
        "opened",
        date_sub(lead("since").over(window), 1).alias("until"),
        lead("closed").over(window).alias("closing"),
        F.sum(col("opened") - col("closed")).over(window).alias("open"),
        F.sum("amount").over(window).alias("total"),
    ).filter("open > 0")
    return (
        date_ranges.withColumn(
            "offset", explode(sequence(lit(0), datediff("until", "since")))
        )
        .withColumn("day", date_add("since", "offset"))
        .selectExpr(
            *keys,
            "day",
            "open",
            "if(day = since, opened, 0) AS starting",
            "if(day = until, closing, 0) AS ending",
            "total",
        )
    )
