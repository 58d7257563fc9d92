"""Jobs that write tables can fail, restart and rerun without losing or duplicating rows."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    SCHEMAS,
    make_archive_row,
    append_parquet_file,
    payment,
    write_file,
    revision,
    snapshot,
    trip,
    write_tables,
    zipped,
)
from tests.support.comparing import as_tuples, assert_same_rows, run_sql
from tests.support.stopping import (
    SimulatedCrash,
    run_until_second_batch,
    fail_on_table_write,
)
from viatica.errors import DeliveryRejectedError
from viatica.plans.dataset import TravelData
from viatica.plans.gold.facts import archives_to_gold
from viatica.plans.gold.restatement import gold_incremental_refresh
from viatica.plans.raw.folders import table_append
from viatica.plans.raw.ingest import ingest_raw
from viatica.plans.silver.repair import quarantine_replay
from viatica.plans.silver.revisions import silver_trips_upsert
from viatica.sinks.warehouse import Warehouse
from viatica.statements import build_equivalent_sql
from viatica.streaming.deliveries import stream_delivery_ingest
from viatica.streaming.payments import stream_payment_dedup, stream_silver_payments
from viatica.streaming.revisions import stream_cancellation_alerts, stream_trip_state
from viatica.streaming.runner import MAX_BATCH_BYTES, fold_copies
from viatica.streaming.tickets import stream_booking_sessions, stream_ticket_windows
from viatica.travel import LEGS, TABLES, TRIPS


def test_rejected_deliveries_leave_published_tables_unchanged(spark, tmp_path, target):
    valid = make_archive_row(1, zipped(snapshot("1")))
    invalid = make_archive_row(
        2, zipped(snapshot("2") | {LEGS.file_name: b"x"}), "other"
    )
    ingest_raw(spark, write_tables(tmp_path / "good", zip_deliveries=[valid]), target)
    published_tables = Warehouse(spark, target).tables
    with pytest.raises(
        DeliveryRejectedError,
        match="delivery 2 of other: bad_header in 2025_Trecho.csv",
    ) as exc_info:
        ingest_raw(
            spark,
            write_tables(tmp_path / "both", zip_deliveries=[valid, invalid]),
            target,
            strict=True,
        )
    assert str(exc_info.value).endswith(
        f"table_name 'raw_trecho'; expected {LEGS.headers}; found ['x']"
    )
    with pytest.raises(DeliveryRejectedError):
        ingest_raw(
            spark, write_tables(tmp_path / "bad", zip_deliveries=[invalid]), target
        )
    warehouse = Warehouse(spark, target)
    assert all(
        warehouse.tables[spec.raw_table] == published_tables[spec.raw_table]
        for spec in TABLES
    )
    assert_same_rows(
        warehouse.read("delivery_log").select("delivery_id", "verdict"),
        [(1, "ok"), (2, "bad_header")],
    )


def test_interrupted_run_resumes_after_last_committed_layer(
    spark, tmp_path, target, monkeypatch
):
    source = write_tables(
        tmp_path, zip_deliveries=[make_archive_row(1, zipped(snapshot("1", "2")))]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_table_write(patch, LEGS.silver_table)
        archives_to_gold(spark, source, target)
    after_crash = Warehouse(spark, target)
    assert TRIPS.raw_table in after_crash and TRIPS.silver_table not in after_crash

    resumed_df = archives_to_gold(spark, source, target, resume=True)
    assert_same_rows(resumed_df, [("Agency", 2, Decimal("200.00"), 6, 2, 0, 0)])
    assert (
        Warehouse(spark, target).tables[TRIPS.raw_table]
        == after_crash.tables[TRIPS.raw_table]
    )


def test_created_tables_persist_after_failed_append(
    spark, small_data, target, monkeypatch
):
    fail_on_table_write(monkeypatch, LEGS.raw_table)
    with pytest.raises(SimulatedCrash):
        table_append(spark, small_data, target)
    warehouse = Warehouse(spark, target)
    assert [warehouse.read(spec.silver_table).schema for spec in TABLES] == [
        spec.silver_schema for spec in TABLES
    ]
    source_trip_count = TravelData(spark, small_data).raw(TRIPS).count()
    assert [warehouse.read(spec.raw_table).count() for spec in TABLES] == [
        source_trip_count,
        0,
        0,
        0,
    ]


def test_applying_revisions_is_idempotent(spark, tricky_data, target):
    first_run_rows = as_tuples(gold_incremental_refresh(spark, tricky_data, target))
    unchanged_rows = [
        (*row[:2], *row[4:], *row[4:]) for row in first_run_rows if row[4]
    ]
    assert_same_rows(
        gold_incremental_refresh(spark, tricky_data, target), unchanged_rows
    )
    expected = run_sql(tricky_data, build_equivalent_sql(silver_trips_upsert))
    assert_same_rows(silver_trips_upsert(spark, tricky_data, target), expected)


def test_replay_releases_quarantined_rows_once(spark, tmp_path, target):
    source = write_tables(
        tmp_path,
        raw_viagem=[trip("1")],
        raw_pagamento=[
            payment("1"),
            payment("2"),
            payment(" 2 "),
            payment("2", "-1"),
            payment("3"),
        ],
        trip_revisions=[
            revision(1, trip("2"), "2025-04-01"),
            revision(2, trip("3"), "2025-04-01", received_at="2025-08-01"),
            revision(3, trip("3"), "2025-04-02", withdrawn=True),
        ],
    )
    still_quarantined = ("raw_pagamento", "3", 1, False, None)
    assert_same_rows(
        quarantine_replay(spark, source, target),
        [("raw_pagamento", "2", 2, True, 1), still_quarantined],
    )
    assert_same_rows(quarantine_replay(spark, source, target), [still_quarantined])

    warehouse = Warehouse(spark, target)
    assert_same_rows(
        warehouse.read("silver_viagem").select("id_viagem"), [("1",), ("2",)]
    )
    assert_same_rows(
        warehouse.read("silver_pagamento").select("id_pagamento", "id_viagem"),
        enumerate("122", 1),
    )
    assert_same_rows(
        warehouse.read("quarantine_pagamento").select("id_viagem", "stage"),
        [("2", 1), ("3", 3)],
    )


@pytest.mark.parametrize(
    ("job", "after_commit"),
    [
        (stream_payment_dedup, True),
        (stream_payment_dedup, False),
        (stream_silver_payments, True),
        (stream_ticket_windows, False),
        (stream_booking_sessions, True),
        (stream_trip_state, True),
        (stream_cancellation_alerts, False),
    ],
)
def test_stream_interrupted_in_second_batch_processes_rows_exactly_once(
    spark, tricky_data, target, monkeypatch, job, after_commit
):
    run_until_second_batch(
        monkeypatch, lambda: job(spark, tricky_data, target), after_commit
    )
    assert_same_rows(
        job(spark, tricky_data, target), run_sql(tricky_data, build_equivalent_sql(job))
    )


def test_zip_stream_resumes_and_detects_replaced_and_empty_files(
    spark, tmp_path, target, monkeypatch
):
    inbox = tmp_path / "in box+"

    def run_ingest():
        return stream_delivery_ingest(spark, str(inbox), target).select(
            "sender", "archives", "refused", "trips"
        )

    write_file(inbox / "north" / "1.zip", zipped(snapshot("1")), modified=1000)
    write_file(inbox / "north" / "2.zip", zipped(snapshot("1", "2")), modified=2000)
    write_file(inbox / "south" / "1.zip", zipped(snapshot("3")), modified=3000)
    run_until_second_batch(monkeypatch, run_ingest, after_commit=False)
    assert_same_rows(run_ingest(), [("north", 2, 0, 2), ("south", 1, 0, 1)])
    write_file(inbox / "north" / "3.zip", b"")
    write_file(
        inbox / "south" / "1.zip", zipped(snapshot("3", "4", "5")), modified=4000
    )
    assert_same_rows(run_ingest(), [("north", 3, 1, 2), ("south", 2, 0, 3)])


def test_stream_detects_rows_added_to_single_file_source(spark, tmp_path, target):
    for row_count in (3, 6):
        table = pa.Table.from_pylist(
            [payment(str(n)) for n in range(row_count)], SCHEMAS["raw_pagamento"]
        )
        pq.write_table(table, tmp_path / "raw_pagamento.parquet")
        assert stream_payment_dedup(spark, str(tmp_path), target).count() == row_count


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, target):
    for trip_id in range(6):
        append_parquet_file(tmp_path, "raw_pagamento", [payment(str(trip_id))])
    spark.conf.set(MAX_BATCH_BYTES, "100")
    try:
        assert stream_payment_dedup(spark, str(tmp_path), target).count() == 6
    finally:
        spark.conf.unset(MAX_BATCH_BYTES)
    assert Warehouse(spark, target).properties["last_batch:distinct_payments"] == 5


def test_rows_are_deduplicated_within_partitions_before_shuffle(spark):
    assert_same_rows(
        fold_copies(spark.range(0, 9000, 1, 3).selectExpr("id % 2 AS id")),
        [(0,), (1,)] * 3,
    )


def test_late_arriving_ticket_merges_two_sessions(spark, tmp_path, target):
    def make_tickets(*issue_times):
        base_ticket = {
            "id_viagem": "1",
            "data_emissao": "01/02/2025",
            "valor_passagem": "5",
        }
        return [
            base_ticket | {"hora_emissao": issue_time} for issue_time in issue_times
        ]

    append_parquet_file(tmp_path, "raw_passagem", make_tickets("10:00", "11:00"))
    assert stream_booking_sessions(spark, str(tmp_path), target).count() == 2
    append_parquet_file(tmp_path, "raw_passagem", make_tickets("10:30"))
    merged_session = (
        "1",
        datetime(2025, 2, 1, 10),
        datetime(2025, 2, 1, 11),
        3,
        Decimal("15.00"),
    )
    assert_same_rows(
        stream_booking_sessions(spark, str(tmp_path), target), [merged_session]
    )
