"""Jobs that load ZIP deliveries into the Raw tables.

A delivery is a full snapshot of one sender's trips, so the Raw tables hold each sender's current delivery:
the latest valid one, ordered by received time, then id.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from viatica.errors import ReloadInterruptedError
from viatica.functions.measures import null_to_zero
from viatica.jobs import job
from viatica.operators.profiling import row_counts, table_sizes
from viatica.operators.relational import union_all
from viatica.operators.windows import latest, with_window_columns
from viatica.plans.dataset import TravelData
from viatica.plans.raw.layer import LINEAGE, Reload, reload_raw
from viatica.sinks.warehouse import Warehouse
from viatica.sources.deliveries import DELIVERY_ORDER, is_valid_delivery
from viatica.travel import TABLES, TRIPS

REFRESH_LOG = "refresh_log"


def filter_received_before(archives: DataFrame, cutoff_date: str) -> DataFrame:
    return archives.filter(col("received_at") < lit(cutoff_date).cast("timestamp_ntz"))


@job
def ingest_raw(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    allow_empty: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Load each sender's current archive into the Raw tables, and report row and character counts per table.

    A rejected delivery is skipped and logged with its reason in ``delivery_log``. It aborts the whole load only
    if ``strict`` is set. If no delivery is valid, the job fails rather than truncate non-empty tables, unless
    ``allow_empty`` is set. ``resume`` completes an interrupted reload.
    """
    warehouse = Warehouse(spark, target)
    reload_raw(
        warehouse,
        TravelData(spark, source).archives(),
        strict,
        allow_empty or None,
        resume,
    )
    return table_sizes(TravelData.published_in(warehouse).raw_tables()).select(
        "table_name", "row_count", "char_count"
    )


@job
def ingest_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load_before: str = "2025-04-01",
) -> DataFrame:
    """Simulate recovery: interrupt a reload after two of its four tables, resume it, and report published row counts.

    The counts after the interruption match the initial load, and the counts after the restart match an
    uninterrupted reload.
    """
    archives = TravelData(spark, source).archives()
    warehouse = Warehouse(spark, target)

    def count_published_rows(stage: str) -> DataFrame:
        return row_counts(TravelData.published_in(warehouse).raw_tables()).select(
            lit(stage).alias("stage"), "*"
        )

    reload_raw(
        warehouse, filter_received_before(archives, first_load_before), allow_empty=True
    )
    initial_counts = count_published_rows("first_run")

    with suppress(ReloadInterruptedError):
        reload_raw(warehouse.published(), archives, allow_empty=True, stop_after=2)
    interrupted_counts = count_published_rows("after_stop")

    # Reopen the warehouse so the restart relies only on state persisted by the interrupted run.
    reload_raw(warehouse.published(), archives, allow_empty=True, resume=True)
    return union_all(
        [initial_counts, interrupted_counts, count_published_rows("after_restart")]
    )


@job
def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load_before: str = "2025-04-01",
) -> DataFrame:
    """Load the archives received before the cutoff, refresh twice from all archives, and return the Raw trips.

    The first refresh removes all rows of superseded deliveries. Refreshes are idempotent, so the second adds nothing.
    """
    archives = TravelData(spark, source).archives()
    warehouse = Warehouse(spark, target)
    for batch in (
        filter_received_before(archives, first_load_before),
        archives,
        archives,
    ):
        reload_raw(warehouse, batch, allow_empty=True)
    return TravelData.published_in(warehouse).raw(TRIPS, *LINEAGE)


def build_refresh_log(validation_results: DataFrame) -> DataFrame:
    """Return each archive's commit status, with its sender's visible delivery and row counts after the attempt."""
    count_columns = [spec.entity for spec in TABLES]
    snapshot = when(is_valid_delivery(), struct("delivery_id", *count_columns))
    return with_window_columns(
        validation_results, ["sender"], DELIVERY_ORDER, visible=latest(snapshot)
    ).select(
        "delivery_id",
        "sender",
        is_valid_delivery().alias("committed"),
        col("visible.delivery_id").alias("visible_delivery_id"),
        *(null_to_zero(f"visible.{name}").alias(name) for name in count_columns),
    )


@job
def atomic_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Treat each archive as an attempt to refresh its sender's four tables, and log the state visible to readers.

    A failed attempt leaves the sender's previous delivery in all four tables. Only the final state is written,
    and it is published in the same commit as the log.
    """
    warehouse = Warehouse(spark, target)
    reload = Reload.start(warehouse, TravelData(spark, source).archives())
    reload.write()
    reload.publish({REFRESH_LOG: build_refresh_log(reload.verdicts)})
    return warehouse.read(REFRESH_LOG)
