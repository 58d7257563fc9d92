"""Streaming validation and deduplication of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from viatica.functions.measures import money_sum
from viatica.functions.values import blank_to_null, parse_decimal
from viatica.jobs import job
from viatica.operators.conform import ROW_RULES
from viatica.operators.numbering import next_id
from viatica.plans.dataset import TravelData
from viatica.plans.silver.layer import JudgedTable
from viatica.runtime import map_concurrently, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.streaming.feeds import raw_feed
from viatica.streaming.runner import append_to_table, apply_batches, deduplicate_stream
from viatica.travel import PAYMENTS

DISTINCT_PAYMENTS = "distinct_payments"
STREAMED_PAYMENTS = f"{PAYMENTS.silver_table}_stream"
STREAMED_QUARANTINE = f"{PAYMENTS.quarantine_table}_stream"


@job
def stream_silver_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate payments as they arrive, appending valid rows to Silver and invalid rows to quarantine.

    The stream writes to separate tables, ``silver_pagamento_stream`` and ``quarantine_pagamento_stream``, so it and
    a batch build never duplicate or drop each other's rows. The Silver trips are a static lookup. Returns the count
    and total value of stored payments by outcome and, for accepted payments, by agency.
    """
    data, warehouse = TravelData(spark, source), Warehouse(spark, target)
    silver_table, quarantine_table = STREAMED_PAYMENTS, STREAMED_QUARANTINE
    warehouse.create_missing(
        {
            silver_table: PAYMENTS.silver_schema,
            quarantine_table: PAYMENTS.quarantine_schema,
        }
    )
    trips = materialize(
        data.silver_trips().selectExpr("id_viagem", "nome_orgao_superior AS agency"),
        "trips",
    )
    first_id = next_id(warehouse.read(silver_table), PAYMENTS.identity)

    def append_batch(batch: DataFrame) -> None:
        nonlocal first_id
        validated = JudgedTable(batch, PAYMENTS, trips)
        rows_by_table = {
            silver_table: validated.silver(first_id),
            quarantine_table: validated.rejected(),
        }
        map_concurrently(
            spark,
            lambda name: warehouse.append(name, rows_by_table[name]),
            rows_by_table,
        )
        first_id += validated.accepted().count()

    apply_batches(
        raw_feed(data, warehouse, PAYMENTS), warehouse, silver_table, append_batch
    )

    accepted = (
        warehouse.read(silver_table)
        .groupBy("id_viagem")
        .agg(count("*").alias("payments"), F.sum("valor").alias("value"))
        .join(trips, "id_viagem")
        .select(lit("accepted").alias("outcome"), "agency", "payments", "value")
    )
    rejected = warehouse.read(quarantine_table).select(
        when(col("stage") == ROW_RULES, "row_rules")
        .otherwise("foreign_key")
        .alias("outcome"),
        lit(1).alias("payments"),
        parse_decimal("valor").alias("value"),
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("outcome", "agency")
        .agg(
            F.sum("payments").alias("payments"), money_sum("value").alias("total_value")
        )
    )


@job
def stream_payment_dedup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate payments, regardless of how far apart the duplicates arrive.

    Rows are compared on all columns, after trimming spaces and converting blanks to null.
    """
    warehouse = Warehouse(spark, target)
    payments = raw_feed(TravelData(spark, source), warehouse, PAYMENTS)
    cleaned = payments.select(
        *(blank_to_null(name).alias(name) for name in PAYMENTS.columns)
    )
    return append_to_table(
        deduplicate_stream(cleaned), warehouse, DISTINCT_PAYMENTS, "update"
    )
