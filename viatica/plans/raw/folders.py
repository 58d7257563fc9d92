"""Jobs that load already extracted deliveries, one folder per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viatica.errors import TableNotFoundError
from viatica.functions.measures import null_to_zero
from viatica.jobs import job
from viatica.operators.profiling import row_counts
from viatica.operators.relational import union_all
from viatica.plans.dataset import TravelData
from viatica.plans.lineage import mark_raw_changed
from viatica.plans.raw.layer import LINEAGE, raw_rows, raw_schema
from viatica.runtime import map_concurrently, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.sources.blocks import read_file_blocks, stage_blocks
from viatica.sources.deliveries import (
    file_names,
    is_valid_delivery,
    validate_deliveries,
)
from viatica.travel import TABLES, TRIPS

LOAD_REPORT = "load_report"


def read_folders(files: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return each folder's validation result and record count per table, and the Raw rows of the valid folders.

    The folder id is used as the delivery id, and the sender is null.
    """
    files = files.withColumns(
        {"sender": lit(None).cast("string"), "delivery_id": col("folder_id")}
    )
    required_names = file_names(TABLES)
    block_shapes = read_file_blocks(files, LINEAGE, required_names, shapes_only=True)
    validation_results = materialize(
        validate_deliveries(block_shapes, ["delivery_id"], TABLES), "verdicts"
    )
    valid_files = files.filter(col("file_name").isin(required_names)).join(
        validation_results.filter(is_valid_delivery()), "delivery_id", "semi"
    )
    blocks = stage_blocks(read_file_blocks(valid_files, LINEAGE, required_names))
    tables = {spec.raw_table: raw_rows(blocks, spec) for spec in TABLES}

    count_columns = [col(spec.entity).alias(spec.raw_table) for spec in TABLES]
    report = validation_results.unpivot(
        ["delivery_id", "verdict"], count_columns, "table_name", "row_count"
    )
    return (
        report.selectExpr(
            "delivery_id AS folder_id", "table_name", "verdict", "row_count"
        ),
        tables,
    )


def ensure_tables(warehouse: Warehouse) -> list[str]:
    """Create the missing Raw and Silver tables and return their names.

    New tables are committed immediately, so they persist even if the subsequent load fails.
    """
    schemas = {spec.raw_table: raw_schema(spec) for spec in TABLES}
    schemas |= {spec.silver_table: spec.silver_schema for spec in TABLES}
    created_tables = warehouse.create_missing(schemas)
    if created_tables:
        warehouse.commit()
    if missing_tables := schemas.keys() - warehouse.published().tables.keys():
        raise TableNotFoundError(
            f"still absent after being created: {', '.join(sorted(missing_tables))}"
        )
    return created_tables


@job
def load_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite Raw with all valid folders, and report each folder's validation result and row count per table."""
    warehouse = Warehouse(spark, target)
    report, tables = read_folders(TravelData(spark, source).landed_files())
    warehouse.replace_all(tables | {LOAD_REPORT: report})
    mark_raw_changed(warehouse)
    warehouse.commit()
    return warehouse.read(LOAD_REPORT)


@job
def table_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the missing Raw and Silver tables, append the valid folders, and report row counts per table.

    If the target has no Raw trips table, it is seeded from the source's, if any. Existing rows are never modified.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    if TRIPS.raw_table not in warehouse and data.has(TRIPS.raw_table):
        warehouse.publish(
            TRIPS.raw_table, data.raw(TRIPS).toDF(*TRIPS.headers).to(raw_schema(TRIPS))
        )
    created_tables = ensure_tables(warehouse)
    table_names = [
        name for spec in TABLES for name in (spec.raw_table, spec.silver_table)
    ]
    counts_before = row_counts({name: warehouse.read(name) for name in table_names})

    report, tables = read_folders(data.landed_files())
    map_concurrently(spark, lambda name: warehouse.append(name, tables[name]), tables)
    mark_raw_changed(warehouse)
    warehouse.commit()
    counts_after = row_counts({name: warehouse.read(name) for name in table_names})

    metrics = {
        "rows_before": counts_before,
        "rows_appended": report,
        "rows_after": counts_after,
    }
    return (
        union_all(
            df.selectExpr("table_name", f"'{name}' AS figure", "row_count")
            for name, df in metrics.items()
        )
        .groupBy("table_name", col("table_name").isin(created_tables).alias("created"))
        .pivot("figure", list(metrics))
        .agg(null_to_zero(F.sum("row_count")))
        .fillna(0)
    )
