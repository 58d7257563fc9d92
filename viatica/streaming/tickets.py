"""Streaming aggregations of ticket purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from viatica.functions.measures import to_money, money_sum
from viatica.jobs import job
from viatica.operators.intervals import merge_intervals
from viatica.plans.dataset import TravelData
from viatica.sinks.warehouse import Warehouse
from viatica.streaming.feeds import issued_ticket_feed
from viatica.streaming.runner import apply_batches

TICKET_WINDOWS = "ticket_windows"
BOOKING_SESSIONS = "booking_sessions"


@job
def stream_ticket_windows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate ticket purchases by mode of transport over 24-hour windows that slide every six hours."""
    warehouse = Warehouse(spark, target)
    merge_keys = ["window_start", "meio_transporte"]
    totals = (
        issued_ticket_feed(TravelData(spark, source), warehouse)
        .groupBy(
            window("issued_at", "24 hours", "6 hours").start.alias("window_start"),
            "meio_transporte",
        )
        .agg(
            count("*").alias("tickets"),
            money_sum("valor_passagem").alias("total_fare"),
            F.max("valor_passagem").alias("max_fare"),
        )
    )

    def upsert_windows(batch: DataFrame) -> None:
        warehouse.merge(TICKET_WINDOWS, batch.select(*merge_keys), batch)

    warehouse.create_missing({TICKET_WINDOWS: totals.schema.toNullable()})
    apply_batches(totals, warehouse, TICKET_WINDOWS, upsert_windows, "update")
    return warehouse.read(TICKET_WINDOWS)


@job
def stream_booking_sessions(
    spark: SparkSession, source: str, target: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each trip's ticket purchases, starting a new session after more than ``gap_minutes`` of inactivity.

    Spark's session windows need a watermark to emit results, which drops late rows. The stored table holds the
    state instead: each batch is merged with its trips' existing sessions, and a late ticket can merge two sessions.
    """
    warehouse = Warehouse(spark, target)
    gap = timedelta(minutes=gap_minutes)
    purchases = issued_ticket_feed(TravelData(spark, source), warehouse).select(
        "id_viagem",
        col("issued_at").alias("first_issue"),
        col("issued_at").alias("last_issue"),
        lit(1).cast("bigint").alias("tickets"),
        to_money("valor_passagem").alias("total_fare"),
    )

    def upsert_sessions(batch: DataFrame) -> None:
        trip_ids = batch.select("id_viagem").distinct()
        intervals = (
            warehouse.read(BOOKING_SESSIONS)
            .join(trip_ids, "id_viagem", "left_semi")
            .unionByName(batch)
        )
        sessions = merge_intervals(
            intervals,
            ["id_viagem"],
            "first_issue",
            "last_issue",
            gap,
            ["tickets", "total_fare"],
        )
        warehouse.merge(BOOKING_SESSIONS, trip_ids, sessions)

    warehouse.create_missing({BOOKING_SESSIONS: purchases.schema.toNullable()})
    apply_batches(purchases, warehouse, BOOKING_SESSIONS, upsert_sessions)
    return warehouse.read(BOOKING_SESSIONS)
