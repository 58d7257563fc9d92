"""Inspection and maintenance jobs for the warehouse and its landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.errors import TableNotFoundError
from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.runtime import create_local_df, estimate_source_bytes
from viatica.sinks.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, source: str) -> Warehouse:
    warehouse = Warehouse(spark, source)
    if not warehouse.version:
        raise TableNotFoundError(f"nothing has been published to {source}")
    return warehouse


@job
def list_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """List the source archives, mapping the delivery IDs used in other reports to their files."""
    return TravelData(spark, source).archives().drop("payload")


@job
def list_landed_files(spark: SparkSession, source: str) -> DataFrame:
    """List the unpacked source files, mapping file IDs and folder IDs to their files and folders."""
    return TravelData(spark, source).landed_files().drop("payload")


@job
def list_tables(spark: SparkSession, source: str) -> DataFrame:
    """List the published tables with their file count, size and the warehouse version."""
    warehouse = _open_warehouse(spark, source)
    tables = {name: warehouse.read(name) for name in sorted(warehouse.tables)}
    table_stats = [
        (warehouse.version, name, len(df.inputFiles()), estimate_source_bytes(df))
        for name, df in tables.items()
    ]
    return create_local_df(
        spark,
        table_stats,
        "version int, table_name string, files int, size_bytes bigint",
    )


@job
def run_sql(spark: SparkSession, source: str, query: str = "SHOW VIEWS") -> DataFrame:
    """Run a Spark SQL query against a consistent snapshot of the published tables."""
    _open_warehouse(spark, source).create_views()
    return spark.sql(query)


@job
def compact_tables(
    spark: SparkSession, source: str, min_file_bytes: int = 8 * 2**20
) -> DataFrame:
    """Compact tables with a small average file size, typically caused by streaming writes and merges."""
    warehouse = _open_warehouse(spark, source)
    for name in list(warehouse.tables):
        df = warehouse.read(name)
        if estimate_source_bytes(df) < (len(df.inputFiles()) - 1) * min_file_bytes:
            warehouse.replace(name, df.hint("rebalance"))
    warehouse.commit()
    return list_tables(spark, source)
