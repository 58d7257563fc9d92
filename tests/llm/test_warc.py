import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import assert_matches_sql, documents
from tests.support.comparing import assert_same_rows
from viatica.llm.queries import warc_round_trip
from viatica.llm.warc import read_records, read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block=b"hello", length=None, digest=None, version="WARC/1.0"):
    """Build a synthetic gzipped WARC record as another tool might write it, optionally with invalid headers."""
    header_lines = [
        version,
        "warc-type: resource",
        "WARC-Target-URI:\r\n  https://example.org/",
        f"WARC-Block-Digest: {digest or 'SHA-256:' + hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, at_scale, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = random.Random(1).randbytes(2**20).hex()
    # Synthetic page content and URL that mimic WARC record framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (9, "https://example.org/ü", large),
        (4, None, small),
        (5, "", small),
        (6, "u", None),
        (7, "u", ""),
    ]
    responses += [(8, framing, framing), (10, "u", huge)]
    revisits = [(1, "u", large), (None, "u", large), responses[0]]
    archives_df = write_warc(
        documents(spark, responses + revisits, PAGES_SCHEMA), str(tmp_path)
    )
    assert sum(archive.records for archive in archives_df.collect()) == 10

    records = read_warc(spark, str(tmp_path)).collect()
    page_ids = {
        record.headers["warc-record-id"]: record.headers.get("x-page-id")
        for record in records
    }
    assert len(page_ids) == 10 and {"about:blank", "https://example.org/%C3%BC"} < {
        row.target_uri for row in records
    }

    def to_expected_row(page, is_revisit):
        payload = (page[2] or "").encode()
        stored_fields = (
            ("revisit", b"", "9") if is_revisit else ("response", payload, None)
        )
        return (
            page[0] and str(page[0]),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *stored_fields,
        )

    def to_actual_row(row):
        page_id, original_id = (
            page_ids.get(row.headers.get(field))
            for field in ("warc-record-id", "warc-refers-to")
        )
        return (
            page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.payload,
            original_id,
        )

    actual = map(to_actual_row, records)
    assert_same_rows(
        actual,
        [to_expected_row(page, False) for page in responses]
        + [to_expected_row(page, True) for page in revisits],
    )
    for record in records:
        remaining_bytes = (tmp_path / record.path.rpartition("/")[2]).read_bytes()[
            record.offset :
        ]
        assert (
            record.headers["warc-record-id"].encode()
            in gzip.decompress(remaining_bytes)[:120]
        )


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (member(length=4), "does not match the gzip member"),
        (member(length=10**15), "does not match the gzip member"),
        (member(length="many"), "no valid Content-Length"),
        (member(digest="sha1:" + "A" * 32), "warc-block-digest does not match"),
        (member(digest="none:1"), "unreadable digest"),
        (member(b"x" * 10**6, version="HTTP/1.1"), "no WARC version"),
    ],
    ids=range(6),
)
def test_reader_continues_after_corrupt_record(damaged, fault):
    first, second, third = read_records(
        io.BytesIO(member() + damaged + member(b"again"))
    )
    assert (first[:4], first[5]) == (
        (0, None, "resource", "https://example.org/"),
        b"hello",
    )
    assert fault in second[1]
    assert (third[0], third[5]) == (len(member() + damaged), b"again")


def test_truncated_archive_raises_if_strict_and_reports_fault_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(member() + member()[:-3])
    faults_df = read_warc(spark, str(tmp_path), strict=False).select("fault")
    assert_same_rows(
        faults_df, [(None,), ("broken gzip member: the file ends inside it",)]
    )
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="not empty"):
        write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_warc_round_trip_on_sample_pages(spark, medium_data):
    assert_matches_sql(spark, warc_round_trip, medium_data)


def test_warc_round_trip_on_empty_table(spark, tmp_path):
    assert (
        write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "new")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
