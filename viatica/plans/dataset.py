"""A common interface for reading the travel tables from a warehouse or a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, split, substr, xxhash64

from viatica.operators.conform import (
    filter_unique_keys,
    filter_valid_rows,
    join_parents,
)
from viatica.plans.lineage import has_conformed_silver, has_current_silver
from viatica.sinks.warehouse import Warehouse
from viatica.sources.archives import list_archives
from viatica.sources.files import list_files
from viatica.spec import TableSpec
from viatica.travel import TABLES, TRIPS, traveller

ARCHIVES = "zip_deliveries"
LANDED_FILES = "landed_files"
REVISIONS = "trip_revisions"


class TravelData:
    """Reader for the tables in a warehouse, or in a folder that stores them as ``<table>.parquet``.

    Silver rows are read from the stored Silver tables when those are up to date with Raw. Otherwise they are
    derived from Raw at query time, which gives the same rows without their generated ids.

    ``trip_key`` lists the columns that identify a trip. It includes the sender when rows were validated per
    sender, since trip ids are then unique only within a sender.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, location)
        self._root = self._warehouse.root
        self.uri = self._root.uri
        self._tables: dict[str, DataFrame] = {}
        self._scope = ["sender"] if all(map(self._is_stored_by_sender, TABLES)) else []
        self.trip_key = ["id_viagem", *self._scope]

    @classmethod
    def published_in(cls, warehouse: Warehouse) -> TravelData:
        return cls(warehouse.spark, warehouse.root.uri)

    def path(self, name: str) -> str:
        return self._root.child(f"{name}.parquet")

    def has(self, name: str) -> bool:
        return name in self._warehouse or (
            self._root.is_folder() and self._root.exists(f"{name}.parquet")
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            is_stored = name in self._warehouse
            self._tables[name] = (
                self._warehouse.read(name)
                if is_stored
                else self.spark.read.parquet(self.path(name))
            )
        return self._tables[name]

    def archives(self) -> DataFrame:
        """Return the archives table, falling back to a listing of the ZIP files at or below the location."""
        return (
            self.table(ARCHIVES)
            if self.has(ARCHIVES)
            else list_archives(self.spark, self.uri)
        )

    def landed_files(self) -> DataFrame:
        """Return the landed files table, falling back to a listing of the files in the location's subfolders."""
        if self.has(LANDED_FILES):
            return self.table(LANDED_FILES)
        folder_and_name = split(substr("path", lit(len(self.uri) + 2)), "/", 2)
        return (
            list_files(self.spark, self.uri)
            .filter(size(folder_and_name) == 2)
            .withColumns(
                {
                    "file_id": xxhash64("path"),
                    "folder_id": xxhash64(get(folder_and_name, 0)),
                    "file_name": get(folder_and_name, 1),
                }
            )
        )

    def revisions(self) -> DataFrame:
        return self.table(REVISIONS)

    def raw(self, spec: TableSpec, *lineage_columns: str) -> DataFrame:
        """Read a Raw table, renaming source headers to the spec's short column names if needed."""
        raw_df = self.table(spec.raw_table)
        if raw_df.columns == [*lineage_columns, *spec.columns]:
            return raw_df
        names = spec.headers if spec.headers[0] in raw_df.columns else spec.columns
        return raw_df.select(*lineage_columns, *(f"`{name}`" for name in names)).toDF(
            *lineage_columns, *spec.columns
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        return {spec.raw_table: self.raw(spec) for spec in TABLES}

    def silver_trips(self) -> DataFrame:
        """Return the Silver trips of all senders, excluding every trip whose id is used by more than one sender."""
        trips = self.keyed_rows(TRIPS)
        return (
            filter_unique_keys(trips.drop(*self._scope), TRIPS)
            if self._scope
            else trips
        )

    def trips(self) -> DataFrame:
        """Return the Silver trips with ``agency`` and ``traveller`` columns. Unnamed travellers are null."""
        return self.keyed_rows(TRIPS).withColumns(
            {
                "agency": col("nome_orgao_superior"),
                "traveller": traveller(col("nome_viajante")),
            }
        )

    def details(self, spec: TableSpec, *trip_columns: str) -> DataFrame:
        """Return the Silver payments, tickets or legs, with ``trip_columns`` from the parent trip."""
        return self.with_trip(self.keyed_rows(spec), spec, *trip_columns)

    def keyed_rows(self, spec: TableSpec) -> DataFrame:
        """Return the typed rows that pass the table's own validation rules. Orphan rows may remain.

        Callers can aggregate these per trip before joining to trips to avoid shuffling the detail rows.
        """
        if self._is_stored(spec):
            return self.table(spec.silver_table).select(
                *spec.silver_types, *self._scope
            )
        return filter_valid_rows(self.raw(spec), spec)

    def with_trip(
        self, df: DataFrame, spec: TableSpec, *trip_columns: str
    ) -> DataFrame:
        """Filter rows derived from ``keyed_rows(spec)`` to those with a Silver trip, and add its ``trip_columns``."""
        if has_conformed_silver(self._warehouse) and not trip_columns:
            return df
        source_df = (
            self.table(spec.silver_table) if self._is_stored(spec) else self.raw(spec)
        )
        return join_parents(
            df,
            spec,
            self.trips().select(*self.trip_key, *trip_columns),
            source_df,
            self._scope,
        )

    def _is_stored(self, spec: TableSpec) -> bool:
        """Check for a current Silver table. One validated per sender is usable only if all four tables were."""
        return has_current_silver(self._warehouse, spec) and self._is_stored_by_sender(
            spec
        ) == bool(self._scope)

    def _is_stored_by_sender(self, spec: TableSpec) -> bool:
        tables = self._warehouse.tables
        return (
            has_current_silver(self._warehouse, spec)
            and "sender" in tables[spec.silver_table].schema.names
        )
