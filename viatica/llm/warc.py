"""Read and write web archives in the WARC 1.1 format (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from viatica.filesystem import Folder
from viatica.llm.chunks import iter_chunks
from viatica.llm.documents import with_keys
from viatica.operators.joins import salted_join
from viatica.runtime import materialize
from viatica.sources.files import create_file, list_files, map_files

PAGE_ID_HEADER = "X-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "X-Refers-To-Page-ID"

_RECORD_SCHEMA = """offset bigint, fault string, record_type string, target_uri string, headers map<string, string>,
    payload binary, payload_bytes bigint, payload_digest string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or fails digest verification."""


def write_warc(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new folder ``target``.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest ``page_id`` is written as a response, and the others, including duplicates
    of that row, as revisit records referencing it. A null id sorts lowest and is omitted from the record. A missing
    URL becomes ``about:blank``. Returns each archive's ``path`` and ``records`` count; empty input writes no archives.
    """
    folder = Folder(pages.sparkSession, target)
    if folder.names():
        raise ValueError(f"{target} is not empty")
    folder.create()
    folder_uri = folder.uri
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    crawl_id = uuid.uuid4()

    payload = coalesce(col("row.html").cast("binary"), lit(b""))
    captures_df = with_keys(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "key",
        "row.page_id",
        "row.url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals_df = (
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "key")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    captures_df = salted_join(
        captures_df,
        materialize(originals_df.drop("copies"), "originals"),
        ["content"],
        "left",
    )

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder_uri}/part-{TaskContext.get().partitionId():07d}.warc.gz"
        record_count = 0
        with create_file(path) as stream:
            for capture in chain([first_row], rows):
                stream.write(
                    zlib.compress(
                        _serialize_record(capture, crawl_id, date),
                        compression_level,
                        _GZIP_WBITS,
                    )
                )
                record_count += 1
        yield pa.record_batch({"path": [path], "records": [record_count]})

    return materialize(
        captures_df.drop("content").mapInArrow(
            write_archive, "path string, records bigint"
        ),
        "archives",
    )


def read_warc(spark: SparkSession, source: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``source`` into one row per record. Each file is streamed by one task.

    Rows contain the file ``path`` and the record's byte ``offset``, ``record_type``, ``target_uri``, WARC ``headers``
    with lowercase names, and ``payload``: the HTTP body as stored, or the whole block for non-HTTP records.
    ``payload_bytes`` and the hex ``payload_digest`` describe the full payload, even for revisit records, which omit
    it. Header digests are verified. The digest algorithm is SHA-1 unless the header specifies another.

    A corrupt record fails the job. With ``strict=False``, it produces a row with the error in ``fault`` and no record
    content, and reading resumes at the next gzip member, or at the next file if the gzip data itself is corrupt.
    """

    def read_file(stream: BinaryIO, file: dict) -> Iterator[tuple]:
        for record in read_records(stream):
            if strict and record[1]:
                raise CorruptRecordError(
                    f"{file['path']} at byte {record[0]}: {record[1]}"
                )
            yield record

    return map_files(
        list_files(spark, source, "*.warc.gz").select("path"),
        ["path"],
        read_file,
        _RECORD_SCHEMA,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield an archive's records in order, holding at most one in memory."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        member = _GzipMember(stream, pending)
        reader = io.BufferedReader(member)
        try:
            try:
                record = None, *_parse_record(reader)
            except CorruptRecordError as error:
                record = str(error), *[None] * 6
                while reader.read(_READ_BYTES):
                    pass
        except zlib.error as error:
            yield offset, f"broken gzip member: {error}", *[None] * 6
            return
        yield offset, *record
        pending = member.inflater.unused_data
        offset += member.bytes_taken - len(pending)


class _GzipMember(io.RawIOBase):
    """A reader that lazily decompresses the next gzip member of a stream."""

    def __init__(self, stream: BinaryIO, start: bytes):
        self._stream, self._pending = stream, start
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.bytes_taken = len(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            decompressed = self.inflater.decompress(self._pending, len(buffer))
            self._pending = self.inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not self.inflater.eof:
                self._pending = self._stream.read(_READ_BYTES)
                self.bytes_taken += len(self._pending)
                if not self._pending:
                    raise zlib.error("the file ends inside it")
        return 0


def _parse_record(stream: BinaryIO) -> tuple:
    if not stream.readline(_READ_BYTES).startswith(b"WARC/1."):
        raise CorruptRecordError("no WARC version line")
    headers = _read_fields(stream)
    if not (content_length := headers.get("content-length", "")).isdecimal():
        raise CorruptRecordError("no valid Content-Length")
    # Read in chunks so that an incorrect Content-Length cannot cause an oversized allocation.
    block = io.BytesIO()
    while block.write(stream.read(min(int(content_length) - block.tell(), 2**20))):
        pass
    if (
        block.tell() != int(content_length)
        or stream.read(len(_BLANK_LINE) + 1) != _BLANK_LINE
    ):
        raise CorruptRecordError("Content-Length does not match the gzip member")
    _verify_digest(block.getvalue(), headers, "warc-block-digest")

    block.seek(0)
    is_http = (
        headers.get("content-type", "").startswith("application/http")
        and block.readline()
    )
    http_headers = _read_fields(block) if is_http else {}
    payload = block.read()
    record_type = headers.get("warc-type")
    if record_type == "revisit":
        declared_size = http_headers.get("content-length", "")
        declared_digest = headers.get("warc-payload-digest")
        size = int(declared_size) if declared_size.isdecimal() else None
        digest = declared_digest and _parse_digest(declared_digest)[1].hex()
    else:
        size = len(payload)
        digest = _verify_digest(payload, headers, "warc-payload-digest")
    return (
        record_type,
        headers.get("warc-target-uri"),
        list(headers.items()),
        payload,
        size,
        digest,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line. A line starting with whitespace continues the previous field."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a Base32 or hex digest such as ``sha1:...`` into its algorithm and raw bytes."""
    algorithm, _, encoded = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(encoded.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {header_value}") from error


def _verify_digest(content: bytes, headers: dict[str, str], header_name: str) -> str:
    """Return the hex digest of ``content``, verifying it against the ``header_name`` header if present."""
    algorithm, declared_digest = (
        _parse_digest(headers[header_name])
        if header_name in headers
        else ("sha1", None)
    )
    digest = hashlib.new(algorithm, content).digest()
    if declared_digest not in (None, digest):
        raise CorruptRecordError(f"{header_name} does not match")
    return digest.hex()


def _serialize_record(capture: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(crawl_id, str(row['key'])).urn}>"

    def compute_digest(content: bytes) -> str:
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    payload = capture["payload"]
    original = capture["original"]
    is_revisit = original is not None and original["key"] != capture["key"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _BLANK_LINE if is_revisit else _BLANK_LINE + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(payload),
        PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"], fields["WARC-Refers-To"] = (
            _REVISIT_PROFILE,
            make_record_id(original),
        )
        fields[REFERS_TO_PAGE_ID_HEADER] = original["page_id"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
