"""Jobs that sync stored Silver tables with reloaded Raw tables, preserving the ids of unchanged rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from viatica.jobs import job
from viatica.operators.joins import salted_join
from viatica.operators.numbering import assign_dense_ids
from viatica.operators.relational import row_digest
from viatica.operators.windows import with_window_columns, running_sum
from viatica.plans.dataset import TravelData
from viatica.plans.lineage import (
    has_conformed_silver,
    next_silver_id,
    mark_silver_conformed,
    mark_silver_current,
)
from viatica.plans.raw.ingest import filter_received_before
from viatica.plans.raw.layer import reload_raw
from viatica.plans.silver.layer import JudgedTable, build_silver, judge_tables
from viatica.runtime import map_concurrently, create_local_df, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.spec import TableSpec
from viatica.travel import TABLES


class TableUpdate(NamedTuple):
    table_name: str
    rows_before: int
    kept: int
    updated: int
    deleted: int
    inserted: int
    rows_after: int
    first_new_id: int | None = None
    last_new_id: int | None = None


@job
def silver_update(spark: SparkSession, source: str) -> DataFrame:
    """Update a warehouse's Silver and quarantine tables from its Raw tables, and count the changes per table.

    The result equals a full rebuild except for surrogate ids. Trips are matched by id. Other rows are matched on all
    values, pairing duplicates one-to-one, and keep their ids; new rows get previously unused ids. All tables are
    updated in one commit. If Silver is already up to date, nothing is written.
    """
    warehouse = Warehouse(spark, source)
    if has_conformed_silver(warehouse):
        row_counts = {
            spec.silver_table: warehouse.read(spec.silver_table).count()
            for spec in TABLES
        }
        updates = [
            TableUpdate(name, count, count, 0, 0, 0, count)
            for name, count in row_counts.items()
        ]
    else:
        data = TravelData.published_in(warehouse)
        warehouse.create_missing(
            {spec.silver_table: spec.silver_schema for spec in TABLES}
        )
        validated_tables = judge_tables({spec: data.raw(spec) for spec in TABLES})
        updates = map_concurrently(
            spark, lambda table: _update_table(warehouse, table), validated_tables
        )
        mark_silver_conformed(warehouse)
        warehouse.commit()
    metrics_ddl = ", ".join(f"{name} bigint" for name in TableUpdate._fields[1:])
    return create_local_df(spark, updates, f"table_name string, {metrics_ddl}")


@job
def silver_snapshot_sync(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load_before: str = "2025-04-01",
) -> DataFrame:
    """Build Raw and Silver from archives received before the cutoff, reload Raw from all archives, and sync Silver."""
    archives = TravelData(spark, source).archives()
    warehouse = Warehouse(spark, target)
    reload_raw(
        warehouse, filter_received_before(archives, first_load_before), allow_empty=True
    )
    build_silver(TravelData.published_in(warehouse), warehouse)
    reload_raw(warehouse, archives, allow_empty=True)
    return silver_update(spark, warehouse.root.uri)


def _update_table(warehouse: Warehouse, validated_table: JudgedTable) -> TableUpdate:
    spec = validated_table.spec
    table_name = validated_table.spec.silver_table
    if warehouse.read(table_name).columns != spec.silver_schema.names:
        warehouse.replace(
            table_name, warehouse.read(table_name).select(*spec.silver_schema.names)
        )
    stored = warehouse.read(table_name)
    keys = [spec.identity] if spec.identity else list(spec.primary_key)
    changes = _find_unmatched_rows(stored, validated_table.accepted(), spec, keys)
    removed_rows = changes.filter("was_stored")
    added_rows = changes.filter("NOT was_stored").select(*spec.silver_types)
    n_before = stored.count()
    n_removed = removed_rows.count()
    n_added = added_rows.count()

    if spec.identity:
        first_id = next_silver_id(warehouse, spec)
        n_updated = 0
        upserts = assign_dense_ids(added_rows, spec.identity, first_id)
    else:
        first_id = 1
        n_updated = added_rows.join(removed_rows, keys, "left_semi").count()
        upserts = validated_table.accepted().join(changes, keys, "left_semi")
    if n_removed or n_added:
        warehouse.merge(
            table_name, removed_rows.select(*keys), upserts.to(spec.silver_schema)
        )
    warehouse.replace(spec.quarantine_table, validated_table.rejected())
    mark_silver_current(warehouse, spec, first_id + n_added)
    new_id_range = (
        (first_id, first_id + n_added - 1) if spec.identity and n_added else ()
    )
    counts = (
        n_before,
        n_before - n_removed,
        n_updated,
        n_removed - n_updated,
        n_added - n_updated,
        n_before - n_removed + n_added,
    )
    return TableUpdate(table_name, *counts, *new_id_range)


def _find_unmatched_rows(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, keys: list[str]
) -> DataFrame:
    """Return the unmatched rows from both sides, flagged by ``was_stored``. Stored duplicates match in key order.

    Rows are compared by counting each digest on both sides. Only rows whose counts differ are sorted to number duplicates.
    """
    combined = (
        stored.withColumn("was_stored", lit(True))
        .unionByName(
            incoming.withColumn("was_stored", lit(False)), allowMissingColumns=True
        )
        .withColumn("digest", row_digest(*spec.silver_types))
    )
    counts = combined.groupBy("digest").agg(
        expr("count_if(was_stored) AS old"), expr("count_if(!was_stored) AS new")
    )
    changed_digests = materialize(
        counts.filter("old != new").selectExpr("digest", "least(old, new) AS matched"),
        "digests",
    )
    numbered_rows = with_window_columns(
        salted_join(combined, changed_digests, ["digest"]),
        ["digest", "was_stored"],
        keys,
        copy=running_sum(lit(1)),
    )
    return materialize(
        numbered_rows.filter("copy > matched").drop("digest", "matched", "copy"),
        "changes",
    )
