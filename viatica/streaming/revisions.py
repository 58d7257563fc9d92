"""Streaming jobs that derive trip state and cancellation alerts from trip revisions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
)

from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.silver.revisions import REVISION_ORDER
from viatica.sinks.warehouse import Warehouse
from viatica.streaming.feeds import issued_ticket_feed, revision_feed
from viatica.streaming.runner import (
    append_to_table,
    apply_batches,
    deduplicate_stream,
    fold_copies,
    get_state_partitions,
)
from viatica.travel import CANCELLED

TRIP_STATES = "trip_states"
CANCELLATION_ALERTS = "cancellation_alerts"

_SALTS_KEY = f"salts:{CANCELLATION_ALERTS}"


@job
def stream_trip_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest state of each revised trip, with its revision count and first revision time.

    Duplicates count once. A late-arriving older revision is counted but does not overwrite a newer one.
    """
    warehouse = Warehouse(spark, target)
    state_cols = ["revision_id", "revised_at", "withdrawn", "situacao", "valor_total"]
    revisions = deduplicate_stream(
        revision_feed(TravelData(spark, source), warehouse).select(
            "id_viagem", *state_cols
        )
    )
    states = revisions.selectExpr(
        "id_viagem", "1L AS revisions", "revised_at AS first_revised_at", *state_cols
    )

    def upsert_states(batch: DataFrame) -> None:
        trip_ids = batch.select("id_viagem").distinct()
        combined = (
            warehouse.read(TRIP_STATES)
            .join(trip_ids, "id_viagem", "left_semi")
            .unionByName(batch)
            .groupBy("id_viagem")
            .agg(
                F.sum("revisions").alias("revisions"),
                F.min("first_revised_at").alias("first_revised_at"),
                max_by(struct(*state_cols), struct(*REVISION_ORDER)).alias("latest"),
            )
        )
        warehouse.merge(
            TRIP_STATES, trip_ids, combined.select("*", "latest.*").drop("latest")
        )

    warehouse.create_missing({TRIP_STATES: states.schema.toNullable()})
    apply_batches(states, warehouse, TRIP_STATES, upsert_states, "update")
    return warehouse.read(TRIP_STATES)


@job
def stream_cancellation_alerts(
    spark: SparkSession, source: str, target: str | None = None, lookback_days: int = 60
) -> DataFrame:
    """Join each cancellation to the trip's tickets issued within the lookback window, so fares can be reclaimed.

    A cancellation is a revision that withdraws a trip or marks it as cancelled. Either side may arrive first.

    Skewed keys cannot be known in advance in a stream, so every trip's join key is salted and the relatively few
    cancellations are replicated for each salt. The salt count grows with the square root of the state partition
    count to balance skew against replication cost. It is persisted because the join state depends on it.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    if _SALTS_KEY not in warehouse.properties:
        warehouse.commit(**{_SALTS_KEY: math.isqrt(16 * get_state_partitions(spark))})
    num_salts = warehouse.properties[_SALTS_KEY]

    def to_period(timestamp_col: str) -> Column:
        """Bucket a timestamp into periods longer than the lookback window.

        A cancellation can therefore only match tickets in its own period or the previous one.
        """
        return floor(unix_date(col(timestamp_col).cast("date")) / (lookback_days + 1))

    cancellations = (
        revision_feed(data, warehouse)
        .filter(col("withdrawn") | (col("situacao") == CANCELLED))
        .select("revision_id", "id_viagem", "revised_at")
        .transform(fold_copies)
        .dropDuplicates(["revision_id"])
        .withColumn(
            "period",
            explode(array(to_period("revised_at") - 1, to_period("revised_at"))),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    salt = pmod(F.hash("issued_at", "valor_passagem", spark_partition_id()), num_salts)
    tickets = issued_ticket_feed(data, warehouse).select(
        "id_viagem",
        "issued_at",
        "valor_passagem",
        to_period("issued_at").alias("period"),
        salt.alias("salt"),
    )
    alerts = (
        cancellations.join(tickets, ["id_viagem", "period", "salt"])
        .filter(
            col("issued_at").between(
                col("revised_at") - timedelta(days=lookback_days), col("revised_at")
            )
        )
        .select("revision_id", "id_viagem", "revised_at", "issued_at", "valor_passagem")
    )
    return append_to_table(alerts, warehouse, CANCELLATION_ALERTS)
