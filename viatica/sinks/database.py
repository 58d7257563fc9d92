"""Atomically overwrite relational database tables over JDBC.

Spark commits JDBC writes per partition, so a failure would leave a table partially loaded. Instead, rows are
written to staging tables in parallel, then copied to all target tables in a single transaction. Only SQL
supported by both PostgreSQL and Derby is used.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, regexp_count

from viatica.errors import DatabaseError
from viatica.runtime import map_concurrently, runs_in_one_process
from viatica.spec import Field, TableSpec

SETTINGS_PREFIX = "spark.viatica.jdbc."
DEFAULT_CONNECTIONS = 4
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are JDBC options such as ``user``, ``password`` and ``batchsize``.

    ``connections`` is the number of parallel connections per table and should match the database's capacity.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_rows: int = 10_000

    @classmethod
    def from_session(
        cls, spark: SparkSession, url: str = "", connections: int = 0
    ) -> Database:
        """The database at ``url`` or ``spark.viatica.jdbc.url``, with the other ``spark.viatica.jdbc.*`` settings.

        Without a URL it is a Derby database in the memory of this process, which only suits local runs. Without a
        number of ``connections``, the setting of that name counts.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = settings.pop("url", "")
        configured_connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
        connections = connections or configured_connections
        if url or configured_url:
            return cls(url or configured_url, settings, connections)
        if not runs_in_one_process(spark):
            raise DatabaseError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        return cls("jdbc:derby:memory:viatica;create=true", connections=connections)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def is_in_memory(self) -> bool:
        return self.url.startswith("jdbc:derby:memory:")

    def options(self) -> dict[str, str]:
        return {
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            **self.properties,
        }


def create_missing_tables(
    spark: SparkSession, database: Database, definitions: Mapping[str, str]
) -> None:
    """Create any missing tables, in order, from their column and constraint definitions."""
    with _transaction(spark, database) as connection:
        existing_tables = set()
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), "%", None
        )
        while result_set.next():
            existing_tables.add(result_set.getString("TABLE_NAME").lower())
        for name, definition in definitions.items():
            if name not in existing_tables:
                _execute(connection, f"CREATE TABLE {name} ({definition})")


def replace_rows(
    spark: SparkSession,
    database: Database,
    tables: Mapping[str, DataFrame],
    source_files: Mapping[str, str] | None = None,
    identity_columns: Mapping[str, str] | None = None,
) -> None:
    """Atomically overwrite existing tables, listed with parents first. Any error rolls back all of them.

    Errors include the table name and its entry in ``source_files``. Each column in ``identity_columns`` is
    restarted after the highest loaded id.
    """
    staging_tables = {name: f"{name}_load_{uuid.uuid4().hex[:12]}" for name in tables}

    def wrap_load_errors(name: str):
        return _wrap_database_errors(
            f"loading {(source_files or {}).get(name, 'rows')} into {name}: "
        )

    def stage_table(name: str) -> None:
        with wrap_load_errors(name):
            _write_staging_table(database, tables[name], staging_tables[name])

    try:
        map_concurrently(spark, stage_table, tables)
        with _transaction(spark, database) as connection:
            for name in reversed(list(tables)):
                with wrap_load_errors(name):
                    _execute(connection, f"DELETE FROM {name}")
            for name, df in tables.items():
                columns = _quote_columns(df.columns)
                with wrap_load_errors(name):
                    _execute(
                        connection,
                        f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_tables[name]}",
                    )
            for name, column in (identity_columns or {}).items():
                (next_id,) = _fetch_first_row(
                    connection,
                    f"SELECT COALESCE(MAX({_quote_columns([column])}), 0) + 1 FROM {name}",
                )
                _execute(
                    connection,
                    f"ALTER TABLE {name} ALTER COLUMN {_quote_columns([column])} RESTART WITH {next_id}",
                )
    finally:
        for name in staging_tables.values():
            with suppress(DatabaseError), _transaction(spark, database) as connection:
                _execute(connection, f"DROP TABLE {name}")


def _write_staging_table(database: Database, df: DataFrame, name: str) -> None:
    """Write a new staging table and verify its row count, since a task retried after committing writes duplicates.

    Repartitioning keeps upstream computation parallel across the cluster, not limited to the few writer tasks.
    """
    writer = df.repartition(database.connections).write
    expected_count = df.count()
    for _ in range(_STAGING_ATTEMPTS):
        writer.jdbc(database.url, name, properties=database.options())
        with _transaction(df.sparkSession, database) as connection:
            (staged_count,) = _fetch_first_row(
                connection, f"SELECT COUNT(*) FROM {name}"
            )
            if staged_count == expected_count:
                return
            _execute(connection, f"DROP TABLE {name}")
    raise DatabaseError(
        f"{name} received {staged_count} rows instead of {expected_count}"
    )


def measure(
    spark: SparkSession, database: Database, name: str, aggregates: Sequence[str]
) -> list[Decimal]:
    """Compute numeric SQL aggregates over a table in the database. NULL results are returned as 0."""
    with _transaction(spark, database) as connection:
        return _fetch_first_row(
            connection, f"SELECT {', '.join(aggregates)} FROM {name}"
        )


def profile_text_columns(
    spark: SparkSession, database: Database, name: str, columns: Sequence[str]
) -> list[int]:
    """Return the row count and the total number of nulls, empty strings and code points across the text columns."""
    templates = [
        "CASE WHEN {} IS NULL THEN 1 END",
        "CASE WHEN LENGTH({}) = 0 THEN 1 END",
        "LENGTH({})",
    ]
    sums = [
        f"SUM(CAST({expr.format(_quote_columns([column]))} AS BIGINT))"
        for column in columns
        for expr in templates
    ]
    row_count, *metrics = map(int, measure(spark, database, name, ["COUNT(*)", *sums]))
    null_count, empty_count, total_length = (
        sum(metrics[i :: len(templates)]) for i in range(len(templates))
    )
    if database.is_derby:
        # Derby counts characters above U+FFFF twice and has no function to detect them, so correct the length in Spark.
        non_bmp_count = regexp_count(concat_ws("", "*"), lit(r"[\x{10000}-\x{10FFFF}]"))
        total_length -= (
            read_table(spark, database, name, columns)
            .agg(F.sum(non_bmp_count))
            .first()[0]
            or 0
        )
    return [row_count, null_count, empty_count, total_length]


def read_table(
    spark: SparkSession, database: Database, name: str, text_columns: Sequence[str]
) -> DataFrame:
    """Read a table over parallel connections, partitioning by text length because it may not have a key."""
    length_expr = " + ".join(
        f"COALESCE(LENGTH({_quote_columns([column])}), 0)" for column in text_columns
    )
    predicates = [
        f"MOD({length_expr}, {database.connections}) = {bucket}"
        for bucket in range(database.connections)
    ]
    return spark.read.jdbc(
        database.url, name, predicates=predicates, properties=database.options()
    )


def build_raw_ddl(spec: TableSpec, database: Database) -> str:
    """Build DDL for unbounded text columns named after the source headers, without constraints."""
    text_type = "CLOB" if database.is_derby else "TEXT"
    return ", ".join(
        f"{_quote_columns([header])} {text_type}" for header in spec.headers
    )


def build_silver_ddl(spec: TableSpec, database: Database) -> str:
    """Build DDL for the Silver columns, with a named, database-enforced constraint for each table rule."""
    # Derby measures text length in UTF-16 code units, and a character can take up to two.
    units_per_char = 2 if database.is_derby else 1

    def build_column_ddl(field: Field) -> str:
        name = _quote_columns([field.name])
        max_length = field.type.max_length
        sql_type = (
            f"varchar({max_length * units_per_char})"
            if max_length
            else field.type.sql_type
        )
        return f"{name} {sql_type}" + " NOT NULL" * field.required

    columns = (
        [f"{_quote_columns([spec.identity])} bigint GENERATED BY DEFAULT AS IDENTITY"]
        if spec.identity
        else []
    )
    columns += map(build_column_ddl, spec.typed_fields)
    columns += (
        f"{_quote_columns([derived.name])} {derived.sql_type}"
        for derived in spec.derived
    )

    non_negative_columns = (field.name for field in spec.fields if field.non_negative)
    rules = {
        f"{name}_check": f"CHECK ({_quote_columns([name])} >= 0)"
        for name in non_negative_columns
    }
    rules["primary_key"] = (
        f"PRIMARY KEY ({_quote_columns(spec.primary_key or [spec.identity])})"
    )
    if spec.unique_key:
        rules["unique_key"] = f"UNIQUE ({_quote_columns(spec.unique_key)})"
    if spec.parent:
        rules["foreign_key"] = (
            f"FOREIGN KEY ({_quote_columns(spec.foreign_key)}) REFERENCES {spec.parent.silver_table}"
        )
    return ", ".join(
        [
            *columns,
            *(
                f"CONSTRAINT {spec.silver_table}_{name} {rule}"
                for name, rule in rules.items()
            ),
        ]
    )


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join('"' + column.replace('"', '""') + '"' for column in columns)


def _execute(connection, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.execute(sql)
    finally:
        statement.close()


def _fetch_first_row(connection, sql: str) -> list[Decimal]:
    statement = connection.createStatement()
    try:
        result_set = statement.executeQuery(sql)
        result_set.next()
        return [
            Decimal(result_set.getString(i + 1) or 0)
            for i in range(result_set.getMetaData().getColumnCount())
        ]
    finally:
        statement.close()


@contextmanager
def _wrap_database_errors(context: str = "") -> Iterator[None]:
    """Re-raise failures as ``DatabaseError``, keeping the full database message but stripping the JVM stack trace."""
    try:
        yield
    except (Py4JJavaError, PySparkException, DatabaseError) as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise DatabaseError(
            context + re.split(r"\n\s*(?:at |JVM stacktrace)", message)[0]
        ) from error


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    """Yield a JDBC connection, committing on success and rolling back on error.

    Uses Spark's connection factory so that drivers added with ``--jars`` are found.
    """
    jvm = spark._jvm
    if database.is_in_memory:
        # Derby would otherwise leave a log file in the working directory.
        jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    with _wrap_database_errors():
        properties = jvm.PythonUtils.toScalaMap(dict(database.properties))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            database.url, "_", properties
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
