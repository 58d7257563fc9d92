"""A versioned Parquet warehouse with atomic multi-table commits.

Spark has no multi-table transactions, and a failed overwrite leaves a folder empty. Data is therefore always
written to new folders, and a numbered commit file lists the paths that make up each table::

    <root>/tables/<table>/<write id>/*.parquet
    <root>/commits/0000000001.json

Readers resolve the latest commit once. Uncommitted files are invisible, so a job can safely fail at any
point. Files are never deleted, and earlier versions remain readable.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viatica.errors import ConcurrentCommitError, TableNotFoundError, PublishError
from viatica.filesystem import Folder, input_files
from viatica.operators.joins import salted_join
from viatica.runtime import map_concurrently, create_local_df, scratch_path


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the paths of its data folders and files."""

    schema: StructType
    paths: tuple[str, ...]


class Warehouse:
    """A snapshot of a warehouse version, plus any changes made through this instance.

    Changes are visible to this instance immediately, and to other readers after ``commit``. Different tables may be
    modified from different threads. If ``location`` is omitted, a new warehouse is created in scratch storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, location or scratch_path(spark, "warehouse"))
        self._commits = Folder(spark, self.root.child("commits"))
        self._lock = threading.Lock()
        if version is None:
            version = max(
                (int(name.removesuffix(".json")) for name in self._commits.names()),
                default=0,
            )
        self.version = version
        commit = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        self.properties: dict[str, str | int] = commit.get("properties", {})
        self.tables: dict[str, StoredTable] = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(map(self.root.child, table["paths"])),
            )
            for name, table in commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def published(self) -> Warehouse:
        """Open the latest committed version of the warehouse."""
        return Warehouse(self.spark, self.root.uri)

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        if not table.paths:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*table.paths)

    def last_write(self, name: str) -> str | None:
        """Return the relative path of the table's latest write, or None. It changes whenever the data does."""
        paths = self.tables[name].paths if name in self else ()
        return self.root.relative(paths[-1]) if paths else None

    def replace(
        self, name: str, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``df``. If ``expected_rows`` is given, the written row count must match it."""
        path = self._write(name, df)
        if expected_rows is not None:
            written_rows = self.spark.read.schema(df.schema).parquet(path).count()
            if written_rows != expected_rows:
                raise PublishError(
                    f"{name} received {written_rows} rows instead of {expected_rows}"
                )
        self.tables[name] = StoredTable(df.schema.toNullable(), (path,))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def create_missing(self, schemas: Mapping[str, StructType]) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing = [name for name in schemas if name not in self]
        self.tables |= {name: StoredTable(schemas[name], ()) for name in missing}
        return missing

    def drop(self, name: str) -> None:
        """Drop the table from subsequent versions, if it exists."""
        self.tables.pop(name, None)

    def add_column(self, name: str, column: str, sql_type: str) -> None:
        """Add a column to the schema if it is missing. Existing rows read it as null and are not rewritten."""
        table = self._table(name)
        if column not in table.schema.names:
            schema = StructType(
                [*table.schema, *StructType.fromDDL(f"{column} {sql_type}")]
            )
            self.tables[name] = StoredTable(schema, table.paths)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Create the table if it does not exist."""
        if name not in self:
            return self.replace(name, df)
        table = self.tables[name]
        self.tables[name] = StoredTable(
            table.schema, (*table.paths, self._write(name, _align_to_schema(df, table)))
        )

    def merge(self, name: str, delete_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``delete_keys_df`` on all of its columns, then insert ``df``.

        Only files containing a matching key are rewritten. Finding them scans only the key columns.
        """
        if not self.last_write(name):
            return self.append(name, df)
        table = self.tables[name]
        target_df = self.read(name)
        keys = delete_keys_df.columns
        index_df = target_df.select(*keys, col("_metadata.file_name").alias("_file"))
        files_df = (
            salted_join(index_df, delete_keys_df, keys, "left_semi", nulls_match=True)
            .select("_file")
            .distinct()
        )
        matched_file_names = {file for (file,) in files_df.collect()}
        files = sorted(input_files(target_df))
        files_to_rewrite = {
            file for file in files if file.rpartition("/")[2] in matched_file_names
        }

        df = _align_to_schema(df, table)
        if files_to_rewrite:
            rewrite_df = self.spark.read.schema(table.schema).parquet(*files_to_rewrite)
            df = salted_join(
                rewrite_df, delete_keys_df, keys, "left_anti", nulls_match=True
            ).unionByName(df)
        unchanged_files = [file for file in files if file not in files_to_rewrite]
        self.tables[name] = StoredTable(
            table.schema, (*unchanged_files, self._write(name, df))
        )

    def commit(self, **properties: str | int) -> None:
        """Atomically commit all pending changes, together with ``properties``."""
        with self._lock:
            self.properties |= properties
            tables = {
                name: {
                    "schema": table.schema.jsonValue(),
                    "paths": list(map(self.root.relative, table.paths)),
                }
                for name, table in self.tables.copy().items()
            }
            commit = json.dumps({"tables": tables, "properties": self.properties})
            if not self._commits.create_text(
                _commit_file_name(self.version + 1), commit
            ):
                raise ConcurrentCommitError(
                    f"{self.root.uri} has changed since version {self.version} was opened"
                )
            self.version += 1

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return the stored table."""
        self.replace(name, df)
        self.commit()
        return self.read(name)

    def create_views(self) -> None:
        """Register each table in this version as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise TableNotFoundError(f"{self.root.uri} has no table {name}")
        return self.tables[name]

    def _write(self, name: str, df: DataFrame) -> str:
        path = self.root.child(f"tables/{name}/{uuid.uuid4().hex}")
        df.write.parquet(path)
        return path


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _align_to_schema(df: DataFrame, table: StoredTable) -> DataFrame:
    """Reorder columns to match the table. Raise on a name or type mismatch instead of null-filling or casting."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"expected the columns {expected_types}, but found {dict(df.dtypes)}"
        )
    return df.select(*(f"`{name}`" for name in expected_types))
