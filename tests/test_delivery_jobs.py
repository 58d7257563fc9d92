"""Check the archive and landed-file jobs against a plain Python reference implementation."""

import hashlib
from collections import Counter
from datetime import datetime
from itertools import zip_longest
from pathlib import Path

from tests.support import by_hand
from tests.support.builders import write_tables
from tests.support.comparing import assert_same_rows, read_rows, query_silver
from viatica.plans.dataset import TravelData
from viatica.plans.gold.facts import archives_to_gold
from viatica.plans.raw.archive_checks import (
    delivery_verdicts,
    refusal_notices,
    zip_audit,
    zip_expand,
)
from viatica.plans.raw.changes import delivery_diff
from viatica.plans.raw.file_checks import (
    cp1252_decode,
    csv_raw_scan,
    header_check,
    malformed_records,
)
from viatica.plans.raw.folders import load_counts, table_append
from viatica.plans.raw.ingest import (
    atomic_refresh,
    full_refresh,
    ingest_raw,
    ingest_restart,
)
from viatica.sinks.warehouse import Warehouse
from viatica.streaming.deliveries import stream_delivery_ingest
from viatica.travel import TABLES, TRIPS


def required_files(source):
    for row in read_rows(source, "landed_files"):
        if spec := by_hand.SPEC_BY_FILE_NAME.get(row["file_name"]):
            yield row["file_id"], spec, row["payload"]


def write_raw_tables(folder, deliveries):
    tables = {
        spec.raw_table: [
            dict(zip(spec.columns, record))
            for record in by_hand.raw_rows(deliveries, spec)
        ]
        for spec in TABLES
    }
    return write_tables(folder, **tables)


def assert_raw_tables_match(spark, target, deliveries):
    for spec in TABLES:
        assert Warehouse(spark, target).read(spec.raw_table).columns[2:] == spec.headers
        assert_same_rows(
            TravelData(spark, target).raw(spec), by_hand.raw_rows(deliveries, spec)
        )


def test_edge_case_deliveries_cover_every_error_type(tricky_data):
    errors = {"missing_file", "empty_file", "bad_encoding", "bad_header", "malformed"}
    assert {
        folder.verdict
        for folder in by_hand.read_folder_deliveries(tricky_data).values()
    } == {"ok", *errors}
    errors |= {"not_zip", "unsafe_path", "corrupt"}
    assert {delivery.verdict for delivery in by_hand.deliveries(tricky_data)} == {
        "ok",
        *errors,
    }


def test_delivery_verdicts_report_first_failure(spark, source):
    deliveries = by_hand.deliveries(source)
    latest_ids = {
        delivery.delivery_id for delivery in by_hand.latest_valid_deliveries(deliveries)
    }
    expected = [
        (d.delivery_id, d.sender, d.verdict, d.file_name, d.delivery_id in latest_ids)
        for d in deliveries
    ]
    assert_same_rows(delivery_verdicts(spark, source), expected)


def expected_rejection_notice(delivery, payload):
    """Return a rejected delivery's member name, table, expected and actual headers, byte offset and record number."""
    spec = by_hand.SPEC_BY_FILE_NAME.get(delivery.file_name)
    details = [None] * 4
    if delivery.verdict == "unsafe_path":
        return (
            next(
                name
                for name in by_hand.member_names(payload)
                if not by_hand.is_safe(name)
            ),
            None,
            *details,
        )
    content = by_hand.unzip(payload).get(spec.file_name) if spec else None
    if delivery.verdict == "bad_encoding":
        details[2] = next(
            offset
            for offset, byte in enumerate(content)
            if by_hand.decoded(bytes([byte])) is None
        )
    elif delivery.verdict == "bad_header":
        details[:2] = spec.headers, next(
            iter(by_hand.split_records(by_hand.decoded(content))[0]), []
        )
    elif delivery.verdict == "malformed":
        records = by_hand.split_records(by_hand.decoded(content))[0]
        details[3] = next(
            (n for n, record in enumerate(records) if len(record) > len(spec.fields)),
            len(records) - 1,
        )
    return delivery.file_name, spec and spec.raw_table, *details


def test_refusal_notices_locate_first_error(spark, source):
    payloads = {
        row["delivery_id"]: row["payload"]
        for row in read_rows(source, "zip_deliveries")
    }
    rejected = [
        delivery for delivery in by_hand.deliveries(source) if delivery.verdict != "ok"
    ]
    expected = [
        (
            d.delivery_id,
            d.sender,
            d.verdict,
            *expected_rejection_notice(d, payloads[d.delivery_id]),
        )
        for d in rejected
    ]
    assert_same_rows(refusal_notices(spark, source), expected)


def test_zip_audit_lists_every_entry(spark, source):
    expected = []
    for row in read_rows(source, "zip_deliveries"):
        names = by_hand.member_names(row["payload"])
        if names is None:
            expected.append((row["delivery_id"], 0, None, "not_zip", False))
        for position, name in enumerate(names or [], 1):
            status = "safe" if by_hand.is_safe(name) else "unsafe"
            expected.append(
                (
                    row["delivery_id"],
                    position,
                    name,
                    status,
                    all(map(by_hand.is_safe, names)),
                )
            )
    assert_same_rows(zip_audit(spark, source), expected)


def test_zip_expand_extracts_only_intact_archives(spark, source, tmp_path):
    results = {
        row["delivery_id"]: by_hand.unzip(row["payload"])
        for row in read_rows(source, "zip_deliveries")
    }
    intact = {
        delivery_id: members
        for delivery_id, members in results.items()
        if isinstance(members, dict)
    }
    expected = [
        (delivery_id, name, len(content), hashlib.sha256(content).hexdigest())
        for delivery_id, members in intact.items()
        for name, content in members.items()
        if name in by_hand.SPEC_BY_FILE_NAME
    ]
    assert_same_rows(zip_expand(spark, source, str(tmp_path)), expected)

    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse.read("refused_archives"),
        [item for item in results.items() if item[0] not in intact],
    )
    assert {int(folder.name) for folder in tmp_path.glob("unpacked/*/*")} == set(intact)
    for file in warehouse.read("unpacked_files").collect():
        assert (
            Path(file.path.removeprefix("file:")).read_bytes()
            == intact[file.delivery_id][file.file_name]
        )


def test_ingest_raw_stores_latest_valid_deliveries_unchanged(spark, source, tmp_path):
    latest = by_hand.latest_valid_deliveries(by_hand.deliveries(source))
    tables = {spec.raw_table: by_hand.raw_rows(latest, spec) for spec in TABLES}
    expected = [
        (name, len(rows), sum(len("".join(row)) for row in rows))
        for name, rows in tables.items()
    ]
    assert_same_rows(ingest_raw(spark, source, str(tmp_path)), expected)
    assert_raw_tables_match(spark, str(tmp_path), latest)


def test_interrupted_reload_is_not_visible_until_restarted(spark, tricky_data):
    deliveries = by_hand.deliveries(tricky_data)
    initial = [
        delivery
        for delivery in deliveries
        if delivery.received_at < datetime(2025, 4, 1)
    ]
    expected = [
        (
            stage,
            spec.raw_table,
            len(by_hand.raw_rows(by_hand.latest_valid_deliveries(batch), spec)),
        )
        for stage, batch in {
            "first_run": initial,
            "after_stop": initial,
            "after_restart": deliveries,
        }.items()
        for spec in TABLES
    ]
    assert_same_rows(ingest_restart(spark, tricky_data), expected)


def test_full_refresh_keeps_only_latest_valid_deliveries(spark, tricky_data):
    latest = by_hand.latest_valid_deliveries(by_hand.deliveries(tricky_data))
    expected = [
        (d.sender, d.delivery_id, *record) for d in latest for record in d.tables[TRIPS]
    ]
    assert_same_rows(full_refresh(spark, tricky_data), expected)


def test_refresh_log_shows_latest_valid_delivery(spark, source):
    latest_by_sender, expected = {}, []
    for attempt in by_hand.deliveries(source):
        if attempt.verdict == "ok":
            latest_by_sender[attempt.sender] = attempt
        latest = latest_by_sender.get(attempt.sender, by_hand.Delivery("none"))
        expected.append(
            (
                attempt.delivery_id,
                attempt.sender,
                attempt.verdict == "ok",
                latest.delivery_id,
                *latest.counts,
            )
        )
    assert_same_rows(atomic_refresh(spark, source), expected)


def test_delivery_diff_counts_duplicates_and_detects_resends(spark, source, tmp_path):
    latest_by_sender = {}
    expected = []
    change_set = []
    for current in (
        delivery for delivery in by_hand.deliveries(source) if delivery.verdict == "ok"
    ):
        previous, latest_by_sender[current.sender] = (
            latest_by_sender.get(current.sender, by_hand.Delivery("none")),
            current,
        )
        row_counts = {
            spec: [Counter(map(tuple, d.tables[spec])) for d in (previous, current)]
            for spec in TABLES
        }
        is_resend = previous.delivery_id is not None and all(
            old == new for old, new in row_counts.values()
        )
        for spec, (old, new) in row_counts.items():
            counts = (new - old).total(), (old - new).total(), (old & new).total()
            expected.append(
                (
                    current.delivery_id,
                    spec.raw_table,
                    current.sender,
                    previous.delivery_id,
                    *counts,
                    is_resend,
                )
            )
            changed = (new - old) | (old - new)
            change_set += [
                (current.delivery_id, spec.raw_table, list(row), new[row] - old[row])
                for row in changed
            ]
    assert_same_rows(delivery_diff(spark, source, str(tmp_path)), expected)
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read("delivery_changes"), change_set
    )


def test_streaming_ingest_stores_latest_valid_deliveries(spark, tricky_data, tmp_path):
    deliveries = by_hand.deliveries(tricky_data)
    latest_by_sender = {
        delivery.sender: delivery
        for delivery in by_hand.latest_valid_deliveries(deliveries)
    }
    expected = []
    for sender, archive_count in Counter(
        delivery.sender for delivery in deliveries
    ).items():
        rejected_count = sum(
            delivery.sender == sender and delivery.verdict != "ok"
            for delivery in deliveries
        )
        latest = latest_by_sender.get(sender, by_hand.Delivery("none"))
        expected.append(
            (sender, archive_count, rejected_count, latest.delivery_id, *latest.counts)
        )
    assert_same_rows(
        stream_delivery_ingest(spark, tricky_data, str(tmp_path)), expected
    )
    assert_raw_tables_match(spark, str(tmp_path), list(latest_by_sender.values()))


def test_archives_to_gold_end_to_end(spark, source, tmp_path):
    raw_path = write_raw_tables(
        tmp_path, by_hand.latest_valid_deliveries(by_hand.deliveries(source))
    )
    detail_counts = ", ".join(
        f"sum((SELECT count(*) FROM {name} d WHERE d.id_viagem = t.id_viagem))::BIGINT"
        for name in ("payments", "tickets", "legs")
    )
    select = f"SELECT agency, count(*), sum(valor_total), coalesce(sum(duracao_dias), 0)::BIGINT, {detail_counts}"
    assert_same_rows(
        archives_to_gold(spark, source),
        query_silver(raw_path, f"{select} FROM trips t GROUP BY 1"),
    )


def test_folder_loads_are_all_or_nothing(spark, source, tmp_path):
    folders = by_hand.read_folder_deliveries(source)
    expected = [
        (delivery_id, spec.raw_table, folder.verdict, len(folder.tables[spec]))
        for delivery_id, folder in folders.items()
        for spec in TABLES
    ]
    assert_same_rows(load_counts(spark, source, str(tmp_path)), expected)
    assert_raw_tables_match(spark, str(tmp_path), list(folders.values()))


def test_append_creates_missing_tables_and_preserves_existing_rows(spark, source):
    folders = list(by_hand.read_folder_deliveries(source).values())
    expected = []
    for spec in TABLES:
        rows_before = len(read_rows(source, spec.raw_table)) if spec is TRIPS else 0
        rows_appended = len(by_hand.raw_rows(folders, spec))
        expected.append(
            (
                spec.raw_table,
                spec is not TRIPS,
                rows_before,
                rows_appended,
                rows_before + rows_appended,
            )
        )
        expected.append((spec.silver_table, True, 0, 0, 0))
    assert_same_rows(table_append(spark, source), expected)


def test_cp1252_decode_locates_undefined_bytes(spark, source):
    expected = []
    for row in read_rows(source, "landed_files"):
        bad_offsets = [
            offset
            for offset, byte in enumerate(row["payload"])
            if byte in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
        ]
        expected.append(
            (
                row["file_id"],
                len(bad_offsets),
                min(bad_offsets, default=None),
                by_hand.decoded(row["payload"]),
            )
        )
    assert_same_rows(cp1252_decode(spark, source), expected)


def test_header_check_requires_exact_match(spark, source):
    expected = []
    for file_id, spec, content in required_files(source):
        if (text := by_hand.decoded(content)) is not None:
            header = next(iter(by_hand.split_records(text)[0]), [])
            mismatches = [
                n
                for n, (a, b) in enumerate(zip_longest(header, spec.headers), 1)
                if a != b
            ]
            missing = [name for name in spec.headers if name not in header]
            unexpected = [
                name for name in dict.fromkeys(header) if name not in spec.headers
            ]
            first_mismatch = min(mismatches, default=None)
            expected.append(
                (
                    file_id,
                    spec.file_name,
                    header,
                    not mismatches,
                    first_mismatch,
                    missing,
                    unexpected,
                )
            )
    assert_same_rows(header_check(spark, source), expected)


def test_csv_raw_scan_preserves_values(spark, source):
    expected = [
        (file_id, spec.raw_table, record_number, record)
        for file_id, spec, content in required_files(source)
        for record_number, record in enumerate(by_hand.parse_file(spec, content)[1], 1)
    ]
    assert_same_rows(csv_raw_scan(spark, source), expected)


def test_all_malformed_records_are_reported(spark, source):
    expected = []
    for file_id, spec, content in required_files(source):
        if by_hand.parse_file(spec, content)[0] in (None, "malformed"):
            (header, *records), has_unclosed_quote = by_hand.split_records(
                by_hand.decoded(content)
            )
            for record_number, record in enumerate(records, 1):
                record_info = (file_id, spec.raw_table, record_number, len(record))
                if has_unclosed_quote and record_number == len(records):
                    expected.append((*record_info, "unclosed_quote", True))
                elif len(record) > len(header):
                    expected.append((*record_info, "too_many_fields", True))
                elif len(record) < len(header):
                    expected.append((*record_info, "too_few_fields", False))
    assert_same_rows(malformed_records(spark, source), expected)
