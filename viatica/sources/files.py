"""Represent whole files as DataFrame rows and stream their contents inside tasks.

A row holds either a ``path`` on shared storage or the file's bytes in ``payload``. Paths are streamed, which
avoids Spark's 2 GiB limit on a single value. Payloads are sent to Python in small chunks, so a worker's memory
usage is independent of the number and size of the files in its task.
"""

from __future__ import annotations

import io
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viatica.runtime import get_shuffle_partitions, repartition_small_input

# A task flushes its results to the JVM after buffering about this many characters or bytes.
_BATCH_CHARACTERS = 2**20
_ROW_OVERHEAD = 64
# Split payloads into successively smaller chunks to avoid copying a large payload for each small chunk.
# A Spark batch of 10,000 rows then holds at most 5 MiB.
_CHUNK_BYTES = (2**23, 2**16, 2**9)
# A payload that reaches this size and continues in the next batch is spilled to disk.
_SPOOL_BYTES = 2**20


class StorageError(Exception):
    """A storage failure during a read. It does not mean the file is invalid, so the task must be retried."""


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Recursively list matching files at ``location``, with path, size_bytes, modified_at and payload.

    No content is read unless ``payload`` is used.
    """
    source = spark.read.load(
        location, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files = normalize_file_listing(source)
    # The source lists zero-byte files but returns no rows for them, and they must be reported too.
    empty_files = _get_listed_paths(source).join(
        files.select("path"), "path", "left_anti"
    )
    return files.union(
        empty_files.selectExpr("path", "0L", "TIMESTAMP_NTZ '1970-01-01'", "X''")
    )


def normalize_file_listing(binary_files: DataFrame) -> DataFrame:
    """Rename the columns of Spark's ``binaryFile`` source and convert modification times to UTC."""
    return binary_files.selectExpr(
        "path",
        "length AS size_bytes",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS modified_at",
        "content AS payload",
    )


def _get_listed_paths(source: DataFrame) -> DataFrame:
    """Return the ``path`` of each of the source's input files, building the DataFrame entirely in the JVM."""
    spark = source.sparkSession
    jvm = source.sparkSession._jvm
    urls = jvm.scala.Predef.genericWrapArray(source._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing = DataFrame(dataset.toDF(), spark)
    return listing.selectExpr(
        "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]*:)///', '$1/') AS path"
    )


def file_size(files: DataFrame) -> Column:
    return (
        col("size_bytes")
        if "size_bytes" in files.columns
        else length("payload").cast("bigint")
    )


def map_files(
    files: DataFrame,
    keep_cols: list[str],
    read_file: Callable[[BinaryIO, dict], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``read_file(stream, values)`` for each file, where ``values`` holds the file's ``keep_cols``.

    ``read_file`` yields rows matching ``schema``. The output has ``keep_cols`` followed by those columns.
    """
    spark = files.sparkSession
    row_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(row_schema)
    if "path" in files.columns:
        # Path rows are tiny but expensive to process, so their size must not determine the parallelism.
        tasks = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        inputs = files.select(*keep_cols, col("path").alias("_location")).repartition(
            min(tasks, files.count() or 1)
        )
        open_files = _open_stored_files
    else:
        inputs, open_files = (
            _split_into_chunks(
                repartition_small_input(files.select(*keep_cols, "payload")), keep_cols
            ),
            _reassemble_files,
        )

    def read_rows(
        metadata: pa.RecordBatch, streams: Iterable[BinaryIO]
    ) -> Iterator[tuple]:
        for index, (values, stream) in enumerate(zip(metadata.to_pylist(), streams)):
            with stream:
                yield from ((index, *row) for row in read_file(stream, values))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, streams in open_files(batches):
            metadata = batch.select(keep_cols)
            for rows in _batch_rows_by_size(read_rows(metadata, streams)):
                indices, *columns = zip(*rows)
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(
                    metadata.take(list(indices)).columns + arrays,
                    names=keep_cols + row_schema.names,
                )

    return inputs.mapInArrow(
        read_partition,
        StructType([*inputs.schema[: len(keep_cols)], *row_schema]).toNullable(),
    )


def _split_into_chunks(files: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Split each file into consecutive rows: ``keep_cols``, a payload chunk in ``_piece``, and an ``_is_last`` flag.

    An empty or null payload still produces one chunk. The rows must not be shuffled before they are reassembled.
    """
    chunks = files.select(
        *keep_cols,
        expr("coalesce(payload, X'') AS _piece"),
        lit(True).alias("_is_last"),
    )
    for size in _CHUNK_BYTES:
        offsets = expr(f"explode(sequence(0, greatest(length(_piece) - 1, 0), {size}))")
        chunks = chunks.withColumn("_start", offsets).select(
            *keep_cols,
            expr(f"substring(_piece, _start + 1, {size}) AS _piece"),
            expr(f"_is_last AND length(_piece) - _start <= {size} AS _is_last"),
        )
    return chunks


def _reassemble_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterable[BinaryIO]]]:
    """For each batch of chunks, yield a row and a stream for every file that ends in that batch."""
    file = io.BytesIO()
    for batch in batches:
        streams = []
        for chunk, is_last in zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_piece", "_is_last")
            )
        ):
            file.write(chunk)
            if is_last:
                file.seek(0)
                streams.append(
                    file
                    if isinstance(file, io.BytesIO)
                    else io.BufferedReader(_StoredFile(file))
                )
                file = io.BytesIO()
        if isinstance(file, io.BytesIO) and file.tell() >= _SPOOL_BYTES:
            buffered_bytes = file.getvalue()
            file = tempfile.TemporaryFile()
            file.write(buffered_bytes)
        yield batch.filter(batch["_is_last"]), streams


def _open_stored_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterable[BinaryIO]]]:
    """Pair each batch of paths with its file streams, opened lazily one at a time."""
    return (
        (batch, map(_open_stored_file, batch["_location"].to_pylist()))
        for batch in batches
    )


def _batch_rows_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if size >= _BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path."""
    if location.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


class _StoredFile(io.RawIOBase):
    """File wrapper that raises read failures as ``StorageError``, so parsers do not mistake them for corrupt data."""

    def __init__(self, file: pa.NativeFile | BinaryIO):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def _open_stored_file(location: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(_StoredFile(filesystem.open_input_file(path)))


def file_exists(location: str) -> bool:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).is_file


def create_folder(location: str) -> None:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path)


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file from inside a task and rename it on success, so the task can safely run twice."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
