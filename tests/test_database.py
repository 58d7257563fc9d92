"""Tests for the JDBC sink against an embedded in-memory Derby database."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.builders import payment, trip
from tests.support.comparing import assert_same_rows
from viatica.errors import DatabaseError
from viatica.runtime import create_local_df
from viatica.sinks.database import (
    Database,
    create_missing_tables,
    read_table,
    replace_rows,
    build_silver_ddl,
)
from viatica.travel import PAYMENTS, TRIPS


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.mark.parametrize(
    ("bad_payment", "constraint"),
    [((1, "9", "x", 5), "FOREIGN_KEY"), ((1, "2", "x", -5), "VALOR_CHECK")],
)
def test_constraint_violation_in_last_table_rolls_back_all_tables(
    spark, database, bad_payment, constraint
):
    ddl_by_table = {
        spec.silver_table: build_silver_ddl(spec, database)
        for spec in (TRIPS, PAYMENTS)
    }
    payment_schema = (
        "id_pagamento bigint, id_viagem string, tipo_pagamento string, valor int"
    )

    def load_tables(trip_id, payment_row):
        trips_df = create_local_df(
            spark, [(trip_id, "Agency")], "id_viagem string, nome_orgao_superior string"
        )
        payments_df = create_local_df(spark, [payment_row], payment_schema)
        create_missing_tables(spark, database, ddl_by_table)
        replace_rows(
            spark,
            database,
            {TRIPS.silver_table: trips_df, PAYMENTS.silver_table: payments_df},
        )

    load_tables("1", (1, "1", "x", 5))
    with pytest.raises(
        DatabaseError,
        match=f"loading rows into silver_pagamento: .*SILVER_PAGAMENTO_{constraint}",
    ):
        load_tables("2", bad_payment)
    for spec in (TRIPS, PAYMENTS):
        assert_same_rows(
            read_table(spark, database, spec.silver_table, ["id_viagem"]).select(
                "id_viagem"
            ),
            [("1",)],
        )
    assert (
        spark.read.jdbc(database.url, "sys.systables").filter("TABLETYPE = 'T'").count()
        == 2
    )


def test_connections_option_sets_write_partition_count(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    partition_counts = []

    def record_partition_count(self, url, table, properties):
        partition_counts.append(self._df.rdd.getNumPartitions())
        original_jdbc(self, url, table, properties=properties)

    create_missing_tables(spark, database, {"numbers": '"id" bigint'})
    monkeypatch.setattr(DataFrameWriter, "jdbc", record_partition_count)
    replace_rows(
        spark,
        Database.from_session(spark, database.url, connections=6),
        {"numbers": spark.range(0, 9, 1, 1)},
    )
    assert partition_counts == [6]


def test_deduplicates_rows_staged_twice_by_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(self, url, table, properties):
        monkeypatch.undo()
        original_jdbc(self, url, table, "append", properties)
        original_jdbc(self, url, table, "append", properties)

    create_missing_tables(spark, database, {"numbers": '"id" bigint'})
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    replace_rows(spark, database, {"numbers": spark.range(3)})
    assert_same_rows(spark.read.jdbc(database.url, "numbers"), spark.range(3))


def test_reads_session_config_and_omits_password_from_repr(spark):
    # Dummy password used only in this test.
    settings = {
        "spark.viatica.jdbc.url": "jdbc:derby:memory:absent",
        "spark.viatica.jdbc.password": "made-up",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        database = Database.from_session(spark)
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert database.properties == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    with pytest.raises(DatabaseError, match="not found"):
        create_missing_tables(spark, database, {})
