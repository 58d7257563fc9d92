"""Restate previously reported spend from trip revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    struct,
    when,
)

from viatica.functions.measures import money_sum, month_start, null_to_zero
from viatica.jobs import job
from viatica.operators.joins import salted_join
from viatica.operators.relational import last_per_group
from viatica.plans.dataset import TravelData
from viatica.plans.silver.revisions import (
    REVISION_ORDER,
    apply_revisions,
    ensure_stored_trips,
    get_usable_revisions,
)
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse
from viatica.travel import TRIPS

MONTHLY_TOTALS = "gold_monthly_totals"

_GROUP_KEYS = ["agency", "start_month"]


@job
def spend_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute each agency's point-in-time spend at the end of every month in which revisions were received.

    Each trip version gets a validity range: the months in which it was the latest known version. Versions are
    aggregated by range before ranges are exploded into months, which avoids a row per trip and month.
    """
    data = TravelData(spark, source)
    received_month = month_start("received_at")
    trip_columns = [
        "id_viagem",
        col("nome_orgao_superior").alias("agency"),
        "valor_total",
    ]
    revisions = get_usable_revisions(data.revisions()).select(
        *trip_columns, *REVISION_ORDER, "withdrawn", received_month.alias("known_from")
    )
    # Keep the latest revision per trip and month so window partitions stay small for frequently revised trips.
    monthly_revisions = last_per_group(
        revisions, ["id_viagem", "known_from"], REVISION_ORDER
    )
    versions = monthly_revisions.unionByName(
        data.silver_trips().select(*trip_columns), allowMissingColumns=True
    )

    arrival_window = Window.partitionBy("id_viagem").orderBy("known_from")
    revision_order = struct(*REVISION_ORDER)
    range_totals = (
        versions.withColumn(
            "is_latest", revision_order == F.max(revision_order).over(arrival_window)
        )
        .filter("is_latest")
        .withColumn("known_until", lead("known_from").over(arrival_window))
        .filter("withdrawn IS NOT TRUE")
        .groupBy("agency", "known_from", "known_until")
        .agg(
            count("*").alias("trips"),
            count("revision_id").alias("revised"),
            F.sum("valor_total").alias("spend"),
        )
    )
    return (
        range_totals.withColumn(
            "months", data.revisions().agg(collect_set(received_month)).scalar()
        )
        .withColumn("as_of_month", explode("months"))
        .filter("(as_of_month < known_from OR as_of_month >= known_until) IS NOT TRUE")
        .groupBy("as_of_month", "agency")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revised").alias("revised_trips"),
            money_sum("spend").alias("total_spend"),
        )
    )


def _compute_trip_deltas(trips: DataFrame, sign: int = 1) -> DataFrame:
    """Return each trip's signed contribution to the totals for its agency and month."""
    return trips.select(
        col("nome_orgao_superior").alias("agency"),
        month_start("data_inicio").alias("start_month"),
        lit(sign).alias("trips"),
        (col("valor_total") * sign).alias("spend"),
    )


def _aggregate_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_GROUP_KEYS).agg(
        F.sum("trips").alias("trips"), money_sum("spend").alias("spend")
    )


def refresh_monthly_totals(warehouse: Warehouse, usable_revisions: DataFrame) -> None:
    """Apply revisions to the stored trips and update only the affected totals, in a single commit."""
    previous_trips = warehouse.read(TRIPS.silver_table)
    applied_revisions = apply_revisions(warehouse, usable_revisions)
    replaced_trips = previous_trips.join(applied_revisions, "id_viagem", "left_semi")
    deltas = _compute_trip_deltas(
        applied_revisions.filter("NOT withdrawn")
    ).unionByName(_compute_trip_deltas(replaced_trips, -1))
    deltas = materialize(_aggregate_totals(deltas), "changes")

    changed_keys = deltas.select(*_GROUP_KEYS)
    old_totals = salted_join(
        warehouse.read(MONTHLY_TOTALS),
        changed_keys,
        _GROUP_KEYS,
        "left_semi",
        nulls_match=True,
    )
    warehouse.merge(
        MONTHLY_TOTALS,
        changed_keys,
        _aggregate_totals(old_totals.unionByName(deltas)).filter("trips > 0"),
    )
    warehouse.commit(monthly_totals_of=warehouse.last_write(TRIPS.silver_table))


@job
def gold_incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored spend per agency and month from revisions, returning totals before and after.

    The table is fully rebuilt only if it is missing or another job has changed the trips since the last refresh.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_stored_trips(data, warehouse)
    trips_version = warehouse.last_write(TRIPS.silver_table)
    if warehouse.properties.get("monthly_totals_of") != trips_version:
        warehouse.replace(
            MONTHLY_TOTALS,
            _aggregate_totals(_compute_trip_deltas(warehouse.read(TRIPS.silver_table))),
        )
        warehouse.commit(monthly_totals_of=trips_version)

    totals_before = warehouse.read(MONTHLY_TOTALS).withColumn("moment", lit("before"))
    refresh_monthly_totals(warehouse, get_usable_revisions(data.revisions()))
    totals_after = warehouse.read(MONTHLY_TOTALS).withColumn("moment", lit("after"))

    aggregations = []
    for snapshot in ("before", "after"):
        in_snapshot = col("moment") == snapshot
        aggregations.append(
            null_to_zero(F.sum(when(in_snapshot, col("trips")))).alias(
                f"trips_{snapshot}"
            )
        )
        aggregations.append(
            money_sum(when(in_snapshot, col("spend"))).alias(f"spend_{snapshot}")
        )
    return (
        totals_before.unionByName(totals_after).groupBy(*_GROUP_KEYS).agg(*aggregations)
    )
