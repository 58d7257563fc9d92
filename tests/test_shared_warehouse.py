"""Jobs run sequentially against a shared warehouse produce the same results as they do in isolation."""

from decimal import Decimal

import pytest

from tests.support.builders import (
    make_archive_row,
    make_delivery_files,
    payment,
    revision,
    snapshot,
    trip,
    write_tables,
    zipped,
)
from tests.support.comparing import as_tuples, assert_same_rows
from tests.support.stopping import SimulatedCrash, fail_on_table_write
from viatica.plans.gold.facts import archives_to_gold
from viatica.plans.raw.ingest import (
    atomic_refresh,
    full_refresh,
    ingest_raw,
    ingest_restart,
)
from viatica.plans.silver.sync import silver_snapshot_sync, silver_update
from viatica.sinks.warehouse import Warehouse


def write_inbox(folder, *trip_ids):
    return write_tables(
        folder,
        zip_deliveries=[make_archive_row(len(trip_ids), zipped(snapshot(*trip_ids)))],
    )


def test_run_interrupted_before_writing_delivery_log_restarts_from_beginning(
    spark, tmp_path, target, monkeypatch
):
    archives_to_gold(spark, write_inbox(tmp_path / "first", "1"), target)
    new_source = write_inbox(tmp_path / "second", "1", "2", "3")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_table_write(patch, "delivery_log")
        archives_to_gold(spark, new_source, target)
    assert_same_rows(
        archives_to_gold(spark, new_source, target, resume=True),
        [("Agency", 3, Decimal(300), 9, 3, 0, 0)],
    )


def test_empty_initial_load_is_published_to_explicit_target(spark, tmp_path):
    source = write_tables(
        tmp_path,
        zip_deliveries=[
            make_archive_row(1, zipped(snapshot("7")), received_at="2025-05-01")
        ],
    )
    assert_same_rows(
        full_refresh(spark, source, str(tmp_path / "a")).select("id_viagem"), [("7",)]
    )
    counts_df = (
        ingest_restart(spark, source, str(tmp_path / "b"))
        .filter("table_name = 'raw_viagem'")
        .drop("table_name")
    )
    assert_same_rows(
        counts_df, [("first_run", 0), ("after_stop", 0), ("after_restart", 1)]
    )


def test_deliveries_are_logged_to_explicit_target_when_all_archives_are_invalid(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path, zip_deliveries=[make_archive_row(1, b"not an archive")]
    )
    assert [row.row_count for row in ingest_raw(spark, source, target).collect()] == [
        0
    ] * 4
    assert_same_rows(
        Warehouse(spark, target).read("delivery_log").select("verdict"), [("not_zip",)]
    )
    assert_same_rows(
        atomic_refresh(spark, source, target), [(1, "post", False, None, 0, 0, 0, 0)]
    )


def test_silver_update_is_atomic_and_never_changes_or_reuses_ids(
    spark, tmp_path, target, monkeypatch, at_scale
):
    def make_delivery(delivery_id, trips, payment_specs):
        files = make_delivery_files(
            trips=trips, payments=[payment(*spec) for spec in payment_specs.split()]
        )
        return make_archive_row(
            delivery_id, zipped(files), received_at=f"2025-0{2 + delivery_id}-01"
        )

    def read_silver_payments():
        return set(
            as_tuples(
                Warehouse(spark, target)
                .read("silver_pagamento")
                .select("id_pagamento", "valor")
            )
        )

    updated_trips = [trip("1"), trip("2", cargo="Promoted"), trip("4")]
    # Each payment is encoded as two digits: the trip ID, then the amount.
    deliveries = [
        make_delivery(1, list(map(trip, "123")), "11 11 11 22 33 99"),
        make_delivery(2, updated_trips, "11 22 22 44 33"),
    ]
    report_df = silver_snapshot_sync(
        spark, write_tables(tmp_path / "first", zip_deliveries=deliveries), target
    )
    assert as_tuples(report_df) == [
        ("silver_viagem", 3, 1, 1, 1, 1, 3, None, None),
        ("silver_pagamento", 5, 2, 0, 3, 2, 4, 6, 7),
        ("silver_passagem", 0, 0, 0, 0, 0, 0, None, None),
        ("silver_trecho", 0, 0, 0, 0, 0, 0, None, None),
    ]
    warehouse = Warehouse(spark, target)
    payments = read_silver_payments()
    previous_df = (
        Warehouse(spark, target, warehouse.version - 1)
        .read("silver_pagamento")
        .select("id_pagamento", "valor")
    )
    assert sorted(amount for _, amount in payments & set(as_tuples(previous_df))) == [
        1,
        2,
    ]
    assert sorted(amount for _, amount in payments) == [1, 2, 2, 4]
    trips_df = warehouse.read("silver_viagem").select("id_viagem", "cargo")
    assert_same_rows(trips_df, [("1", None), ("2", "Promoted"), ("4", None)])
    assert_same_rows(
        warehouse.read("quarantine_pagamento").select("id_viagem"), [("3",)]
    )
    assert [row.kept for row in silver_update(spark, target).collect()] == [3, 4, 0, 0]
    assert Warehouse(spark, target).version == warehouse.version

    for delivery_id, payment_specs in [(3, ""), (4, "15")]:
        source = write_tables(
            tmp_path / str(delivery_id),
            zip_deliveries=[make_delivery(delivery_id, updated_trips, payment_specs)],
        )
        ingest_raw(spark, source, target)
        if not payment_specs:
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                fail_on_table_write(patch, "quarantine_trecho")
                silver_update(spark, target)
            assert read_silver_payments() == payments
        silver_update(spark, target)
    assert read_silver_payments() == {(8, 5)}
