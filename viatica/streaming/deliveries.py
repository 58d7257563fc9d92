"""Streaming ingestion of delivered archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when
from pyspark.sql.types import StructType

from viatica.jobs import job
from viatica.operators.relational import get_rows_to_upsert, union_all
from viatica.plans.dataset import ARCHIVES, TravelData
from viatica.plans.lineage import mark_raw_changed
from viatica.plans.raw.layer import (
    DELIVERY_LOG,
    archive_verdicts,
    raw_rows,
    raw_schema,
    stage_archives,
)
from viatica.runtime import map_concurrently, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.sources.deliveries import (
    DELIVERY_ORDER,
    get_latest_valid_deliveries,
    is_valid_delivery,
)
from viatica.streaming.feeds import ARCHIVE_HEADER, archive_feed
from viatica.streaming.runner import apply_batches
from viatica.travel import TABLES


def load_new_archives(warehouse: Warehouse, archives: DataFrame) -> None:
    """Log unprocessed archives and replace the Raw rows of each sender that has a newer valid delivery."""
    log = warehouse.read(DELIVERY_LOG)
    verdicts = materialize(
        archive_verdicts(archives).join(log, "delivery_id", "left_anti"), "verdicts"
    )
    upserts = get_rows_to_upsert(
        verdicts.filter(is_valid_delivery()),
        get_latest_valid_deliveries(log),
        ["sender"],
        DELIVERY_ORDER,
    )
    upserts = materialize(upserts, "deliveries")
    blocks = stage_archives(archives, upserts)
    tables = {spec.raw_table: raw_rows(blocks, spec) for spec in TABLES}

    def update_table(name: str) -> None:
        if name == DELIVERY_LOG:
            warehouse.append(name, verdicts)
        else:
            warehouse.merge(name, upserts.select("sender"), tables[name])

    map_concurrently(warehouse.spark, update_table, [*tables, DELIVERY_LOG])
    if not upserts.isEmpty():
        mark_raw_changed(warehouse)


@job
def stream_delivery_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep each sender's latest valid delivery in the Raw tables, regardless of arrival order.

    All four tables and ``delivery_log`` are committed atomically after each batch. Returns one row per sender,
    with its total and rejected archive counts and its current row counts.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    counts_ddl = ", ".join(f"{spec.entity} bigint" for spec in TABLES)
    log_schema = StructType.fromDDL(
        f"{ARCHIVE_HEADER}, verdict string, file_name string, {counts_ddl}"
    )
    warehouse.create_missing(
        {DELIVERY_LOG: log_schema}
        | {spec.raw_table: raw_schema(spec) for spec in TABLES}
    )
    apply_batches(
        archive_feed(data, warehouse),
        warehouse,
        "deliveries",
        partial(load_new_archives, warehouse),
    )
    if not data.has(ARCHIVES):
        # The file stream source skips empty files and files that overwrite an earlier one with the same name.
        skipped_archives = data.archives().join(
            warehouse.read(DELIVERY_LOG), "delivery_id", "left_anti"
        )
        if not skipped_archives.isEmpty():
            load_new_archives(warehouse, skipped_archives)
            warehouse.commit()

    senders = (
        warehouse.read(DELIVERY_LOG)
        .groupBy("sender")
        .agg(
            count("*").alias("archives"),
            count_if(~is_valid_delivery()).alias("refused"),
            max_by(
                "delivery_id", when(is_valid_delivery(), struct(*DELIVERY_ORDER))
            ).alias("delivery_id"),
        )
    )
    entities = [spec.entity for spec in TABLES]
    rows = union_all(
        warehouse.read(spec.raw_table).select(
            "sender", lit(spec.entity).alias("entity")
        )
        for spec in TABLES
    )
    row_counts = rows.groupBy("sender").agg(
        *(count_if(col("entity") == name).alias(name) for name in entities)
    )
    return senders.join(row_counts, "sender", "left").fillna(0, entities)
