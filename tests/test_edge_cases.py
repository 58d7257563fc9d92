"""Test empty tables, malicious archives and storage failures. All data corruption is synthetic."""

import hashlib
import io
import zipfile
from pathlib import Path

import pytest

from tests.support.builders import (
    make_archive_row,
    make_delivery_files,
    write_file,
    trip,
    write_tables,
    zipped,
)
from tests.support.comparing import assert_same_rows
from viatica.plans.raw.archive_checks import (
    delivery_verdicts,
    refusal_notices,
    zip_expand,
)
from viatica.plans.raw.file_checks import header_check, malformed_records
from viatica.sinks.warehouse import Warehouse
from viatica.sources import archives, files
from viatica.travel import LEGS, PAYMENTS, TRIPS


def patch_directory_byte(payload, offset, value):
    position = payload.index(b"PK\x01\x02") + offset
    return payload[:position] + bytes([value]) + payload[position + 1 :]


def test_unusual_archives_are_classified_without_failing_the_job(spark, tmp_path):
    valid_files = make_delivery_files(trips=[trip("1")])
    cases = [
        (b"a preamble" + zipped(valid_files), "ok", None),
        (zipped([(TRIPS.file_name, b"superseded"), *valid_files.items()]), "ok", None),
        (
            zipped([*valid_files.items(), (TRIPS.file_name, b"")]),
            "empty_file",
            TRIPS.file_name,
        ),
        (zipped({}), "missing_file", PAYMENTS.file_name),
        (zipped({PAYMENTS.file_name: b""}), "empty_file", PAYMENTS.file_name),
        (
            zipped(valid_files | {TRIPS.file_name: b"x", LEGS.file_name: b""}),
            "empty_file",
            LEGS.file_name,
        ),
        (
            zipped(valid_files | {TRIPS.file_name: b"x", PAYMENTS.file_name: b"\x81"}),
            "bad_header",
            TRIPS.file_name,
        ),
        (
            zipped(valid_files | {TRIPS.file_name: b"x\n" * 2**20 + b"\x81"}),
            "bad_encoding",
            TRIPS.file_name,
        ),
        (patch_directory_byte(zipped(valid_files), offset=8, value=1), "corrupt", None),
        (
            patch_directory_byte(zipped(valid_files), offset=10, value=99),
            "corrupt",
            None,
        ),
        (
            patch_directory_byte(
                zipped(valid_files | {"/x": b""}), offset=10, value=99
            ),
            "unsafe_path",
            None,
        ),
    ]
    for compression in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        payload = zipped(valid_files, compression)
        cases += [
            (payload, "ok", None),
            (payload[:70] + b"\xff" * 20 + payload[90:], "corrupt", None),
        ]
    source = write_tables(
        tmp_path,
        zip_deliveries=[make_archive_row(n, case[0]) for n, case in enumerate(cases)],
    )
    verdicts_df = delivery_verdicts(spark, source).select(
        "delivery_id", "verdict", "file_name"
    )
    assert_same_rows(verdicts_df, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_files_with_huge_records_or_whitespace_runs_are_fully_validated(
    spark, tmp_path
):
    valid_files = make_delivery_files()
    padding_size = 70 * 2**20
    unclosed_csv = (
        valid_files[TRIPS.file_name]
        + b'short\n1;2;"'
        + b"x" * 63 * 2**20
        + b";\n" * 2**20
    )
    contents = [
        unclosed_csv,
        unclosed_csv + b"\x81",
        valid_files[TRIPS.file_name] + b" " * padding_size + b"\n" * 2**22 + b"short",
    ]
    source = write_tables(
        tmp_path,
        zip_deliveries=[
            make_archive_row(n, zipped(valid_files | {TRIPS.file_name: file}))
            for n, file in enumerate(contents)
        ],
    )
    notices_df = refusal_notices(spark, source).select(
        "delivery_id", "verdict", "byte_offset", "record_number"
    )
    assert_same_rows(
        notices_df,
        [(0, "malformed", None, 2), (1, "bad_encoding", len(unclosed_csv), None)],
    )

    for delivery_id, content in enumerate(contents):
        write_file(tmp_path / "landed" / str(delivery_id) / TRIPS.file_name, content)
    errors_df = malformed_records(spark, str(tmp_path / "landed")).select(
        "record_number", "field_count", "reason"
    )
    assert_same_rows(
        errors_df, [(1, 1, "too_few_fields")] * 2 + [(2, 3, "unclosed_quote")]
    )
    assert header_check(spark, str(tmp_path / "landed")).count() == 2


def test_long_path_is_renamed_only_if_storage_rejects_it(spark, tmp_path, target):
    long_path = "folder/" * 150 + "file"
    too_long_path = "folder/" * 1000 + "file"
    source = write_tables(
        tmp_path,
        zip_deliveries=[
            make_archive_row(1, zipped({long_path: b"1", too_long_path: b"2"}))
        ],
    )
    zip_expand(spark, source, target)
    paths = dict(
        Warehouse(spark, target)
        .read("unpacked_files")
        .select("file_name", "path")
        .collect()
    )
    assert paths[long_path].endswith(long_path) and "/1/member-" in paths[too_long_path]


def test_single_byte_corruption_does_not_crash_validation(spark, tmp_path):
    payload = zipped(make_delivery_files() | {"é": b"x"})
    corrupted = [
        payload[:i] + byte + payload[i + 1 :]
        for i in range(len(payload))
        for byte in (b"\0", b"\xff")
    ]
    source = write_tables(
        tmp_path,
        zip_deliveries=[
            make_archive_row(n, content) for n, content in enumerate(corrupted)
        ],
    )
    assert delivery_verdicts(spark, source).count() == len(corrupted)


def test_colliding_names_are_all_extracted_and_rerun_exposes_no_stale_files(
    spark, tmp_path
):
    names = [
        f"x/../{TRIPS.file_name}",
        TRIPS.file_name,
        f"./{TRIPS.file_name}",
        "a",
        "a/b",
        "n" * 300,
        "c/..",
        "a.gz",
    ]
    members = {name: name.encode() for name in names}
    target = str(tmp_path / "target")

    def get_extracted_paths():
        manifest = Warehouse(spark, target).read("unpacked_files").collect()
        return {row.file_name: Path(row.path.removeprefix("file:")) for row in manifest}

    result_df = zip_expand(
        spark,
        write_tables(
            tmp_path / "first", zip_deliveries=[make_archive_row(1, zipped(members))]
        ),
        target,
    )
    assert_same_rows(
        result_df,
        [
            (
                1,
                TRIPS.file_name,
                15,
                hashlib.sha256(members[TRIPS.file_name]).hexdigest(),
            )
        ],
    )
    assert {
        name: path.read_bytes() for name, path in get_extracted_paths().items()
    } == members

    zip_expand(
        spark,
        write_tables(
            tmp_path / "second",
            zip_deliveries=[make_archive_row(1, zipped({"new": b""}))],
        ),
        target,
    )
    assert (
        [path.name for path in get_extracted_paths()["new"].parent.iterdir()]
        == list(get_extracted_paths())
        == ["new"]
    )


def test_rerun_extracts_only_missing_files_and_keeps_manifest_complete(
    spark, tmp_path, target
):
    first = make_archive_row(1, zipped({"a": b"1", "b/c": b"2"}))
    second = make_archive_row(2, zipped({"a": b"3"}))

    def extract_and_get_mtimes(name, deliveries):
        zip_expand(
            spark, write_tables(tmp_path / name, zip_deliveries=deliveries), target
        )
        mtimes = {
            path: path.stat().st_mtime_ns
            for path in Path(target, "unpacked").rglob("*")
            if path.is_file()
        }
        manifest_df = (
            Warehouse(spark, target).read("unpacked_files").select("path", "sha256")
        )
        assert_same_rows(
            manifest_df,
            [
                (f"file:{path}", hashlib.sha256(path.read_bytes()).hexdigest())
                for path in mtimes
            ],
        )
        return mtimes

    before = extract_and_get_mtimes("first", [first])
    after = extract_and_get_mtimes("second", [first, second])
    assert len(after) == 3 and before.items() < after.items()


def test_storage_failure_is_not_reported_as_invalid_archive():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    with pytest.raises(files.StorageError):
        archives._open_zip(
            io.BufferedReader(
                files._StoredFile(FailingStream(zipped(make_delivery_files())))
            )
        )
