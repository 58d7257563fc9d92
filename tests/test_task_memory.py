"""Per-task memory usage stays bounded as the input grows. All test files and their corruption are synthetic."""

import hashlib
import importlib
import io
import random
import re
import tracemalloc
import zipfile
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.builders import (
    make_archive_row,
    make_delivery_files,
    snapshot,
    trip,
    write_tables,
    zipped,
)
from tests.support.comparing import assert_same_rows
from tests.support.textbook import reference_page_rank
from viatica.operators import graphs
from viatica.plans.dataset import TravelData
from viatica.plans.gold.estimates import approx_heavy_connections
from viatica.plans.networks import places
from viatica.plans.raw.archive_checks import delivery_verdicts
from viatica.plans.raw.changes import delivery_diff
from viatica.plans.raw.folders import load_counts
from viatica.plans.raw.ingest import ingest_raw
from viatica.plans.silver.sync import silver_snapshot_sync
from viatica.runtime import create_local_df, materialize, estimate_source_bytes
from viatica.sources.blocks import split_into_blocks
from viatica.sources.files import map_files
from viatica.travel import TRIPS

BATCH_BYTES = 8 * 2**20
WORKER_BYTES = 32 * 2**20


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Fail any task that passes an Arrow batch larger than ``BATCH_BYTES`` to or from Python."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > BATCH_BYTES:
                raise ValueError(f"a batch has {batch.nbytes} bytes")
            yield batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)


@pytest.fixture(scope="module")
def large_archives(tmp_path_factory):
    """Write two snapshots from one sender, a corrupt archive and a truncated one, each over ``BATCH_BYTES``."""
    padding = {"padding.txt": b"x" * 2 * BATCH_BYTES}
    first, second = (
        zipped(snapshot(*ids) | padding, zipfile.ZIP_STORED) for ids in ("12", "234")
    )
    later_payloads = [second, second.replace(b"x" * 99, b"y" * 99, 1), second[:-30]]
    rows = [
        make_archive_row(1, first),
        *(
            make_archive_row(n, payload, received_at="2025-05-01")
            for n, payload in enumerate(later_payloads, 2)
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("large"), zip_deliveries=rows)


def test_map_files_preserves_payloads_and_spills_large_ones(spark, small_batches):
    sizes = [
        0,
        1,
        511,
        512,
        513,
        2**16,
        2**16 + 1,
        2**23,
        2**23 + 1,
        3 * BATCH_BYTES,
        0,
        *[50_000] * 300,
    ]
    files = [(str(size), random.Random(size).randbytes(size)) for size in sizes] + [
        (None, None)
    ]

    def inspect_payload(stream, _):
        yield hashlib.file_digest(stream, "sha256").hexdigest(), isinstance(
            stream, io.BytesIO
        )

    files_df = create_local_df(spark, files, "name string, payload binary")
    actual = map_files(
        files_df, ["name"], inspect_payload, "digest string, in_memory boolean"
    ).collect()
    expected = [
        (name, hashlib.sha256(payload or b"").hexdigest()) for name, payload in files
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert [row.in_memory for row in actual if row.name == str(max(sizes))] == [False]


def test_silver_is_synced_from_large_archives_in_small_batches(
    spark, large_archives, small_batches
):
    changes_df = silver_snapshot_sync(spark, large_archives).where("rows_after > 0")
    expected = [
        ("silver_viagem", 2, 1, 0, 1, 2, 3, None, None),
        ("silver_pagamento", 2, 1, 0, 1, 2, 3, 3, 4),
    ]
    assert_same_rows(changes_df, expected)


def test_large_archives_are_ingested_in_small_batches(
    spark, large_archives, small_batches
):
    counts_df = ingest_raw(spark, large_archives).select("table_name", "row_count")
    assert_same_rows(
        counts_df,
        [
            ("raw_viagem", 3),
            ("raw_pagamento", 3),
            ("raw_passagem", 0),
            ("raw_trecho", 0),
        ],
    )


def test_large_archives_are_validated_in_small_batches(
    spark, large_archives, small_batches
):
    verdicts_df = delivery_verdicts(spark, large_archives).select(
        "delivery_id", "verdict", "is_current"
    )
    assert_same_rows(
        verdicts_df,
        [
            (1, "ok", False),
            (2, "ok", True),
            (3, "corrupt", False),
            (4, "not_zip", False),
        ],
    )


def test_large_archives_are_compared_in_small_batches(
    spark, large_archives, small_batches
):
    diff_df = delivery_diff(spark, large_archives).where("table_name = 'raw_viagem'")
    assert_same_rows(
        diff_df.select("delivery_id", "added", "removed", "kept"),
        [(1, 2, 0, 0), (2, 2, 1, 1)],
    )


def test_large_landed_files_are_loaded_in_small_batches(spark, tmp_path, small_batches):
    files = snapshot("1", "2")
    files[TRIPS.file_name] = files[TRIPS.file_name].replace(
        b"\r\n", b"\r\n" + (b" " * 1023 + b"\n") * 6000
    )
    rows = [
        {"file_id": file_id, "folder_id": 1, "file_name": name, "payload": payload}
        for file_id, (name, payload) in enumerate(files.items())
    ]
    report_df = load_counts(spark, write_tables(tmp_path, landed_files=rows)).where(
        "row_count > 0"
    )
    assert_same_rows(
        report_df, [(1, "raw_viagem", "ok", 2), (1, "raw_pagamento", "ok", 2)]
    )


@pytest.fixture(scope="module")
def legs_without_position(tmp_path_factory):
    """Write a dataset covering 200 valid trips, one duplicated trip and one missing trip.

    Each has one outbound leg with a sequence number and two return legs without one.
    """
    valid_ids = list(map(str, range(200)))
    legs = [
        {
            "id_viagem": trip_id,
            "sequencia_trecho": sequence,
            "origem_cidade": origin,
            "destino_cidade": destination,
        }
        for trip_id in [*valid_ids, "repeated", "absent"]
        for sequence, origin, destination in [
            ("1", "A", "B"),
            (None, "B", "A"),
            (None, "B", "A"),
        ]
    ]
    trips = list(map(trip, [*valid_ids, "repeated", "repeated"]))
    return write_tables(
        tmp_path_factory.mktemp("legs"), raw_viagem=trips, raw_trecho=legs
    )


def assert_one_join(df, capsys):
    """Assert that the physical plan contains exactly one join.

    A separate join for the few legs without a sequence number would pull all trips into a single task.
    """
    df.explain()
    assert capsys.readouterr().out.count("Join ") == 1


def test_heavy_connections_joins_legs_to_trips_once(
    spark, legs_without_position, at_scale, capsys
):
    connections_df = approx_heavy_connections(spark, legs_without_position)
    assert_one_join(connections_df, capsys)
    assert_same_rows(
        connections_df,
        [(None, "A", None, "B", 200, 600), (None, "B", None, "A", 400, 600)],
    )


def test_place_rank_joins_legs_to_trips_once(
    spark, legs_without_position, at_scale, capsys, monkeypatch
):
    def materialize_with_plan_check(connections_df, label):
        assert_one_join(connections_df, capsys)
        return materialize(connections_df, label)

    monkeypatch.setattr(places, "materialize", materialize_with_plan_check)
    ranks_df = places.place_rank(spark, legs_without_position)
    assert_same_rows(ranks_df, [(None, "A", 400, 200, 0.5), (None, "B", 200, 400, 0.5)])


@pytest.fixture
def trips_over_broadcast_limit(spark, legs_without_position, at_scale):
    """Set the broadcast threshold just below the stored trips' size, but far above Spark's estimate for their IDs."""
    trips_df = TravelData(spark, legs_without_position).raw(TRIPS)
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_source_bytes(trips_df) - 1
    )
    return legs_without_position


def assert_no_broadcast(df, capsys):
    df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_heavy_connections_does_not_broadcast_trips_or_legs(
    spark, trips_over_broadcast_limit, capsys
):
    connections_df = approx_heavy_connections(spark, trips_over_broadcast_limit)
    assert_no_broadcast(connections_df, capsys)
    assert_same_rows(
        connections_df,
        [(None, "A", None, "B", 200, 600), (None, "B", None, "A", 400, 600)],
    )


def test_place_rank_does_not_broadcast_trips_or_legs(
    spark, trips_over_broadcast_limit, capsys, monkeypatch
):
    def materialize_with_plan_check(connections_df, label):
        assert_no_broadcast(connections_df, capsys)
        return materialize(connections_df, label)

    monkeypatch.setattr(places, "materialize", materialize_with_plan_check)
    ranks_df = places.place_rank(spark, trips_over_broadcast_limit)
    assert_same_rows(ranks_df, [(None, "A", 400, 200, 0.5), (None, "B", 200, 400, 0.5)])


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.builds(str.__mul__, st.text('a€;"\r\n '), st.sampled_from([1, 1, 70]))),
    st.integers(1, 9),
)
def test_shapes_only_preserves_field_counts_and_unclosed_quotes(parts, block_bytes):
    text = "".join(parts)
    field_counts = []
    has_unclosed_quote = False
    for first_record_index, block, error, _ in split_into_blocks(
        io.BytesIO(text.encode("cp1252")), block_bytes, shapes_only=True
    ):
        assert (first_record_index, error, bool(block)) == (
            len(field_counts),
            None,
            bool(text),
        )
        records, ends_in_quotes = by_hand.split_records(block)
        field_counts = [*field_counts, *map(len, records)]
        has_unclosed_quote = has_unclosed_quote or ends_in_quotes
    records, ends_in_quotes = by_hand.split_records(text)
    assert (field_counts, has_unclosed_quote) == (
        list(map(len, records)),
        ends_in_quotes,
    )


@pytest.mark.parametrize(
    "before, after", [(b'"', b""), (b'a\n"', b""), (b'a\n"', b'"\nb')]
)
def test_shapes_only_uses_bounded_memory_for_long_records(before, after):
    block_bytes = 2**14
    stream = io.BytesIO(before + b"x;\n" * 100 * block_bytes + after)
    tracemalloc.start()
    try:
        list(split_into_blocks(stream, block_bytes, shapes_only=True))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * block_bytes


def with_stray_quotes(files):
    """Return three copies of a delivery, each with quoting that makes one record exceed ``BATCH_BYTES``.

    The oversized records are the header, an unterminated record and a record with too many fields, respectively.
    """
    trips_csv = files[TRIPS.file_name]
    padding = (b"x" * 1023 + b"\n") * (2 * BATCH_BYTES // 1024)
    malformed_csvs = [
        b'"' + trips_csv + padding,
        trips_csv + b'"' + padding,
        trips_csv + b'"' + padding + b'"' + b";" * len(TRIPS.fields),
    ]
    return [files | {TRIPS.file_name: content} for content in malformed_csvs]


@pytest.fixture(scope="module")
def stray_quotes(tmp_path_factory):
    """Write two valid snapshots from one sender, followed by three with stray quotes."""
    later_payloads = map(zipped, [snapshot(*"234"), *with_stray_quotes(snapshot("5"))])
    rows = [
        make_archive_row(n, payload, received_at="2025-05-01")
        for n, payload in enumerate(later_payloads, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("quotes"),
        zip_deliveries=[make_archive_row(1, zipped(snapshot(*"12"))), *rows],
    )


def test_silver_is_synced_from_archives_with_stray_quotes_in_small_batches(
    spark, stray_quotes, small_batches
):
    changes_df = silver_snapshot_sync(spark, stray_quotes).where("rows_after > 0")
    expected = [
        ("silver_viagem", 2, 1, 0, 1, 2, 3, None, None),
        ("silver_pagamento", 2, 1, 0, 1, 2, 3, 3, 4),
    ]
    assert_same_rows(changes_df, expected)


def test_page_rank_broadcasts_scores_but_not_edges(spark, capsys, monkeypatch):
    weights = {
        (source, target): 1 + source * target % 7
        for source in range(30)
        for target in range(source + 1, 40)
    }
    edges_df = create_local_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight bigint",
    )
    broadcast_inputs = []

    def materialize_and_record_broadcasts(df, label):
        if label == "scores":
            df.explain("formatted")
            broadcast_inputs.extend(
                re.findall(r"\) BroadcastExchange\nInput .*", capsys.readouterr().out)
            )
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", materialize_and_record_broadcasts)
    assert_same_rows(
        graphs.page_rank(edges_df, iterations=10),
        reference_page_rank(weights, iterations=10),
    )
    assert len(broadcast_inputs) == 10 and not any(
        "share#" in columns for columns in broadcast_inputs
    )


def test_landed_files_with_stray_quotes_are_loaded_in_small_batches(
    spark, tmp_path, small_batches
):
    rows = [
        {
            "file_id": 10 * folder_id + file_index,
            "folder_id": folder_id,
            "file_name": name,
            "payload": payload,
        }
        for folder_id, files in enumerate(
            [snapshot("1", "2"), *with_stray_quotes(snapshot("3"))]
        )
        for file_index, (name, payload) in enumerate(files.items())
    ]
    report_df = load_counts(spark, write_tables(tmp_path, landed_files=rows)).where(
        "table_name = 'raw_viagem'"
    )
    expected = [
        (0, "ok", 2),
        (1, "bad_header", 0),
        (2, "malformed", 0),
        (3, "malformed", 0),
    ]
    assert_same_rows(report_df.drop("table_name"), expected)


def test_archives_with_stray_quotes_are_validated_in_small_batches(
    spark, stray_quotes, small_batches
):
    rejected_df = delivery_verdicts(spark, stray_quotes).where("verdict != 'ok'")
    expected = [
        (n, verdict, TRIPS.file_name)
        for n, verdict in enumerate(["bad_header", "malformed", "malformed"], 3)
    ]
    assert_same_rows(
        rejected_df.select("delivery_id", "verdict", "file_name"), expected
    )


def test_archives_with_stray_quotes_are_ingested_in_small_batches(
    spark, stray_quotes, small_batches
):
    counts_df = ingest_raw(spark, stray_quotes).select("table_name", "row_count")
    assert_same_rows(
        counts_df,
        [
            ("raw_viagem", 3),
            ("raw_pagamento", 3),
            ("raw_passagem", 0),
            ("raw_trecho", 0),
        ],
    )


def test_valid_record_spanning_multiple_blocks_is_ingested_intact(
    spark, tmp_path, target
):
    purpose = 'a "long";\r\npurpose ' * 2**18
    payload = zipped(
        make_delivery_files(
            trips=[trip("1", motivo=purpose), trip("2", motivo="short")]
        )
    )
    ingest_raw(
        spark,
        write_tables(tmp_path, zip_deliveries=[make_archive_row(1, payload)]),
        target,
    )
    trips_df = TravelData(spark, target).raw(TRIPS).select("id_viagem", "motivo")
    assert_same_rows(trips_df, [("1", purpose), ("2", "short")])


def test_archives_with_stray_quotes_are_compared_in_small_batches(
    spark, stray_quotes, small_batches
):
    diff_df = delivery_diff(spark, stray_quotes).where("table_name = 'raw_viagem'")
    assert_same_rows(
        diff_df.select("delivery_id", "added", "removed", "kept"),
        [(1, 2, 0, 0), (2, 2, 1, 1)],
    )


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Fail any task whose peak Python memory usage exceeds ``WORKER_BYTES``."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_with_memory_check(df, func, schema):
        def run_with_memory_check(batches):
            # Arrow imports pandas on first use. Import it up front so it does not count toward the task's memory.
            importlib.import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(batches)
                _, peak = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            if peak > WORKER_BYTES:
                raise ValueError(f"a task held {peak} bytes")

        return map_in_arrow(df, run_with_memory_check, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_check)


@pytest.fixture(
    scope="module", params=[zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA], ids=["bzip2", "lzma"]
)
def compression(request):
    return request.param


@pytest.fixture(scope="module")
def tightly_packed(tmp_path_factory, compression):
    """Write two snapshots from one sender and a third with an invalid checksum.

    Each archive is tiny but contains a member that decompresses to the task memory limit, ``WORKER_BYTES``.
    """
    padding = bytes(WORKER_BYTES)
    first, second = (
        zipped(snapshot(*ids) | {"padding.bin": padding}, compression)
        for ids in ("12", "234")
    )
    later_payloads = [
        second,
        second.replace(zlib.crc32(padding).to_bytes(4, "little"), bytes(4)),
    ]
    rows = [
        make_archive_row(1, first),
        *(
            make_archive_row(n, payload, received_at="2025-05-01")
            for n, payload in enumerate(later_payloads, 2)
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("packed"), zip_deliveries=rows)


def test_highly_compressed_archives_are_ingested_with_bounded_memory(
    spark, tightly_packed, small_workers
):
    counts_df = ingest_raw(spark, tightly_packed).select("table_name", "row_count")
    assert_same_rows(
        counts_df,
        [
            ("raw_viagem", 3),
            ("raw_pagamento", 3),
            ("raw_passagem", 0),
            ("raw_trecho", 0),
        ],
    )


def test_highly_compressed_archives_are_validated_with_bounded_memory(
    spark, tightly_packed, small_workers
):
    verdicts_df = delivery_verdicts(spark, tightly_packed).select(
        "delivery_id", "verdict", "is_current"
    )
    assert_same_rows(
        verdicts_df, [(1, "ok", False), (2, "ok", True), (3, "corrupt", False)]
    )


def test_highly_compressed_archives_are_compared_with_bounded_memory(
    spark, tightly_packed, small_workers
):
    diff_df = delivery_diff(spark, tightly_packed).where("table_name = 'raw_viagem'")
    assert_same_rows(
        diff_df.select("delivery_id", "added", "removed", "kept"),
        [(1, 2, 0, 0), (2, 2, 1, 1)],
    )
