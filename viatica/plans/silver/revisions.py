"""Jobs that process revisions: trips reissued or withdrawn after their initial load.

Revisions can arrive months late and more than once, so they are ordered by event time: ``revised_at``,
then ``revision_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, struct, trim
from pyspark.sql.types import StructType

from viatica.errors import PublishError
from viatica.functions.measures import month_start
from viatica.jobs import job
from viatica.operators.conform import to_typed
from viatica.operators.relational import get_rows_to_upsert
from viatica.operators.rules import passes_row_rules
from viatica.operators.windows import (
    next_row,
    with_window_columns,
    previous_row,
    running_sum,
)
from viatica.plans.dataset import TravelData
from viatica.plans.lineage import (
    APPLIED_REVISIONS,
    has_current_silver,
    mark_silver_current,
)
from viatica.runtime import map_concurrently, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.travel import TRIPS

REVISION_ORDER = ["revised_at", "revision_id"]
TRIP_HISTORY = "trip_history"

_APPLIED_COLUMNS = (
    "id_viagem string, revised_at timestamp_ntz, revision_id bigint, withdrawn boolean"
)


def get_usable_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions that have a trip id and are withdrawals or pass the row rules, cast to the Silver trip types.

    For withdrawals, all trip columns except the id are set to null. Revisions are not deduplicated.
    """
    metadata_columns = ["revision_id", "revised_at", "received_at", "withdrawn"]
    is_usable = (trim("id_viagem") != "") & (col("withdrawn") | passes_row_rules(TRIPS))
    value_exprs = [
        f"if(withdrawn, NULL, {name}) AS {name}"
        for name in TRIPS.silver_types
        if name != "id_viagem"
    ]
    return to_typed(revisions.filter(is_usable), TRIPS, metadata_columns).selectExpr(
        *metadata_columns, "id_viagem", *value_exprs
    )


def ensure_stored_trips(data: TravelData, warehouse: Warehouse) -> None:
    """Publish the Silver trips table if it is missing or stale relative to Raw.

    Revisions mostly affect recent trips, so clustering files by month lets merges skip unaffected files.
    """
    if not has_current_silver(warehouse, TRIPS):
        trips_by_month = (
            data.silver_trips()
            .withColumn("month", month_start("data_inicio"))
            .hint("rebalance", "month")
        )
        mark_silver_current(warehouse, TRIPS)
        warehouse.publish(TRIPS.silver_table, trips_by_month.drop("month"))


def apply_revisions(warehouse: Warehouse, usable_revisions: DataFrame) -> DataFrame:
    """Merge usable revisions into the stored trips and return those that were applied. The caller must commit.

    ``applied_revisions`` tracks each trip's latest revision, including withdrawals. Only a newer revision
    replaces it, so stale, out-of-order and duplicate revisions have no effect.
    """
    if "sender" in warehouse.read(TRIPS.silver_table).columns:
        raise PublishError(
            "the stored trips are keyed by sender, which revisions do not name; rebuild Silver first"
        )
    warehouse.create_missing({APPLIED_REVISIONS: StructType.fromDDL(_APPLIED_COLUMNS)})
    warehouse.add_column(TRIPS.silver_table, "revision_id", "bigint")
    applied = warehouse.read(APPLIED_REVISIONS)
    new_revisions = materialize(
        get_rows_to_upsert(usable_revisions, applied, ["id_viagem"], REVISION_ORDER),
        "revisions",
    )
    upserts = {
        TRIPS.silver_table: new_revisions.filter("NOT withdrawn").select(
            *TRIPS.silver_types, "revision_id"
        ),
        APPLIED_REVISIONS: new_revisions.select(*applied.columns),
    }
    revised_ids = new_revisions.select("id_viagem")
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.merge(name, revised_ids, upserts[name]),
        upserts,
    )
    return new_revisions


@job
def silver_trips_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_batch_before: str = "2025-05-01",
) -> DataFrame:
    """Merge trip revisions into the stored Silver trips in two batches, and return the table.

    Each trip is updated, inserted or deleted according to its latest revision, regardless of the batch it arrives in.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_stored_trips(data, warehouse)
    usable_revisions = get_usable_revisions(data.revisions())
    is_first_batch = col("received_at") < lit(first_batch_before).cast("timestamp_ntz")
    for batch_filter in (is_first_batch, ~is_first_batch):
        apply_revisions(warehouse, usable_revisions.filter(batch_filter))
        warehouse.commit()
    return warehouse.read(TRIPS.silver_table)


@job
def trip_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each trip's status, dates and cost, with a validity period per version.

    A revision that changes no tracked column creates no version. A withdrawal only closes the current version.
    """
    data = TravelData(spark, source)
    tracked_columns = ["situacao", "data_inicio", "data_fim", "valor_total"]
    revisions = get_usable_revisions(data.revisions()).select(
        "id_viagem", *REVISION_ORDER, "withdrawn", *tracked_columns
    )
    revisions = revisions.withColumn("revised", lit(True))
    original_trips = (
        data.silver_trips()
        .select("id_viagem", lit(False).alias("withdrawn"), *tracked_columns)
        .join(revisions.select("id_viagem", "revised").distinct(), "id_viagem", "left")
    )
    states = materialize(
        revisions.unionByName(original_trips, allowMissingColumns=True), "states"
    )

    # Most trips are never revised and have a single version, so they can skip the window sort.
    state_columns = ["withdrawn", *tracked_columns]
    changes = (
        with_window_columns(
            states.filter("revised"),
            ["id_viagem"],
            REVISION_ORDER,
            before=previous_row(*state_columns),
        )
        .filter(~equal_null("before", struct(*state_columns)))
        .drop("before")
    )
    starts_version = (~col("withdrawn")).cast("int")
    versions = with_window_columns(
        changes,
        ["id_viagem"],
        REVISION_ORDER,
        version=running_sum(starts_version),
        after=next_row("revised_at"),
    )
    history = (
        versions.filter("NOT withdrawn")
        .unionByName(states.filter("revised IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "id_viagem",
            "int(coalesce(version, 1)) AS version",
            "revision_id",
            "revised_at AS valid_from",
            "after.revised_at AS valid_to",
            *tracked_columns,
        )
    )
    return Warehouse(spark, target).publish(TRIP_HISTORY, history)
