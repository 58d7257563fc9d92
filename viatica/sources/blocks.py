"""Split source files into blocks of complete records.

Compressed members and files with quoted line breaks are not splittable and must be read sequentially. The reader
task therefore only decodes the file and splits it at record boundaries. Validation and parsing then run on the
blocks in parallel, in the JVM.

Each block has ``file_name``, ``first_record`` (the index of its first record, where the header is 0) and ``text``.
If the file could not be read, ``fault`` and ``place`` hold the error and its location, and ``text`` is null.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viatica.errors import RecordTooLongError
from viatica.functions.cp1252 import ENCODING
from viatica.functions.delimited import FIELD_PATTERN, RECORD_PATTERN
from viatica.runtime import materialize
from viatica.sources.files import map_files
from viatica.sources.verdicts import BAD_ENCODING

BLOCK_SCHEMA = "first_record bigint, text string, fault string, place string"
BLOCK_BYTES = 2**20
# A record longer than this many blocks is scanned for its length first, then reread only if its text is needed.
_MAX_UNVERIFIED_BLOCKS = 32
# Maximum size of a single Spark column value.
_MAX_VALUE_BYTES = 2**31 - 16
_RECORDS_PER_JOIN_KEY = 4096

# Parquet defaults assume small rows. Small row groups and frequent size checks keep a large file's blocks splittable.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


class _UndecodableByteError(Exception):
    """Raised with the offset of a byte that is undefined in the encoding."""


def split_into_blocks(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES, shapes_only: bool = False
) -> Iterator[tuple]:
    """Yield a file's blocks until EOF or the first undecodable byte. An empty file yields one block.

    With ``shapes_only``, a record longer than a block may be replaced by a placeholder with the same field count,
    keeping memory usage independent of the file. Validation results are unchanged, since no valid header is that
    long. These blocks are for validation only and must not be loaded.
    """
    first_record = 0
    try:
        for text, record_count in _read_record_chunks(stream, block_bytes, shapes_only):
            yield first_record, text, None, None
            first_record += record_count
    except _UndecodableByteError as error:
        yield first_record, None, BAD_ENCODING, str(error)


def _read_record_chunks(
    stream: BinaryIO, block_bytes: int, shapes_only: bool
) -> Iterator[tuple[str, int]]:
    """Yield chunks of complete records with their record counts. Only the last may be blank; its count is always 0."""
    buffer, is_header = "", True
    max_buffer_bytes = (
        block_bytes if shapes_only else _MAX_UNVERIFIED_BLOCKS * block_bytes
    )
    while chunk := _read_text(stream, max(block_bytes, len(buffer))):
        buffer += chunk
        if len(buffer) < block_bytes:
            continue
        spans = [record.span() for record in re.finditer(RECORD_PATTERN, buffer)]
        # Keep the last line buffered, as it may continue in the next chunk. Preceding blank lines need no buffering.
        may_continue = spans and spans[-1][1] == len(buffer)
        split_offset = spans.pop()[0] if may_continue else len(buffer.rstrip(" \t"))
        if spans:
            yield buffer[:split_offset], len(spans)
            is_header = False
        buffer = "\n" + buffer[split_offset:]
        if len(buffer) > max_buffer_bytes:
            record, remainder = _read_long_record(
                stream, buffer[1:], block_bytes, is_header, shapes_only
            )
            if record:
                yield record, 1
                is_header = False
            buffer = "\n" + remainder
    yield buffer, 0


def _read_long_record(
    stream: BinaryIO, prefix: str, block_bytes: int, is_header: bool, shapes_only: bool
) -> tuple[str, str]:
    """Read to the end of the current record. Return the record (empty if blank) and any text read past it.

    With ``shapes_only``, the record is replaced by a placeholder that has the same number of fields, all empty, and
    preserves any unclosed quote. A data record with an unclosed quote consumes the rest of the file and is never
    loaded, so it is always replaced by a placeholder.
    """
    start = stream.tell() - len(prefix)
    length = 0
    delimiter_count = 0
    field = ""
    is_blank = True
    match_field = re.compile(FIELD_PATTERN).match
    chunk = prefix
    while chunk:
        text, field_start = field + chunk, 0
        while text.startswith(";", end := match_field(text, field_start).end()):
            delimiter_count = delimiter_count + 1
            field_start = end + 1
        length = length + end - len(field)
        is_blank = is_blank and not text[:end].strip(" \t")
        field = _abbreviate_field_prefix(text[field_start:end])
        chunk = _read_text(stream, block_bytes) if end == len(text) else ""

    has_unclosed_quote = field == '"'
    if is_blank:
        return "", text[end:]
    if shapes_only or (has_unclosed_quote and not is_header):
        return ";" * delimiter_count + ('"' if has_unclosed_quote else '""'), text[end:]
    if length > _MAX_VALUE_BYTES:
        raise RecordTooLongError(
            f"the record at byte {start} has {length} bytes, more than a Spark value can hold"
        )
    stream.seek(start)
    return _read_text(stream, length), ""


def _abbreviate_field_prefix(field: str) -> str:
    """Reduce a partial field to at most two characters that preserve its parsing state."""
    suffix = field[re.match(r'(?:"[^"]*")*+', field).end() :]
    return '""' if field and not suffix else suffix[:1]


def _read_text(stream: BinaryIO, size: int) -> str:
    chunk = stream.read(size)
    try:
        return chunk.decode(ENCODING)
    except UnicodeDecodeError as error:
        raise _UndecodableByteError(stream.tell() - len(chunk) + error.start) from error


def read_file_blocks(
    files_df: DataFrame,
    keep_columns: list[str],
    file_names: Collection[str],
    shapes_only: bool = False,
) -> DataFrame:
    """Read the files in ``file_names`` as blocks. Every other file produces a single row with null text.

    See ``split_into_blocks`` for ``shapes_only``.
    """

    def read_blocks(stream: BinaryIO, file: dict) -> Iterator[tuple]:
        if file["file_name"] in file_names:
            yield from split_into_blocks(stream, shapes_only=shapes_only)
        else:
            yield None, None, None, None

    return map_files(files_df, [*keep_columns, "file_name"], read_blocks, BLOCK_SCHEMA)


def stage_blocks(blocks_df: DataFrame) -> DataFrame:
    """Materialize blocks partitioned by file name, so each file is read once and large files are split across tasks."""
    return materialize(blocks_df, "blocks", ["file_name"], **_BLOCK_WRITE_OPTIONS)


def join_blocks_to_owners(
    blocks_df: DataFrame, owners_df: DataFrame, join_key: str
) -> DataFrame:
    """Join blocks to the files or deliveries they belong to, dropping unmatched blocks.

    ``owners_df`` has one row per file or delivery, with ``join_key`` and its ``last_record`` index. The join also
    uses a record range bucket to avoid skew, spreading the blocks of a large file or delivery across tasks.
    """
    range_id = expr(f"explode(sequence(0L, last_record DIV {_RECORDS_PER_JOIN_KEY}))")
    ranges_df = owners_df.withColumn("_range", range_id).drop("last_record")
    bucketed_df = blocks_df.withColumn(
        "_range", expr(f"first_record DIV {_RECORDS_PER_JOIN_KEY}")
    )
    # Both joins prevent Spark from broadcasting the blocks, which are much larger in memory than on disk.
    if ranges_df.columns == [join_key, "_range"]:
        return bucketed_df.join(ranges_df, ranges_df.columns, "left_semi").drop(
            "_range"
        )
    return bucketed_df.join(ranges_df.hint("merge"), [join_key, "_range"]).drop(
        "_range"
    )
