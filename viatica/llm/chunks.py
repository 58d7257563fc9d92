"""Runs array code on a few megabytes of text at a time, so that a task's memory does not follow Arrow's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viatica.llm.ragged import lengths_to_offsets, find_runs

CHUNK_BYTES = 2**22
# Every row counts as this much more than it holds, which also bounds the number of rows in a chunk.
_ROW_BYTES = 2**11


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, by the bytes in one column. A row is never cut, however long."""
    for batch in batches:
        sizes = (
            pc.fill_null(pc.binary_length(batch[sized_by]), 0).to_numpy() + _ROW_BYTES
        )
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(start, length)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    sized_by: str = "text",
) -> DataFrame:
    """Replace each chunk of ``rows`` with the columns, of any length, that ``function`` makes of it."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, sized_by):
            yield pa.record_batch(function(chunk)).cast(arrow_schema)

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, struct)


def make_text_udf(function: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """A column function that gives one struct per row, from a function of a chunk's texts and further columns."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(position) for position in range(len(columns))]
        )
        results = [
            pa.record_batch(function(*chunk.columns)).cast(arrow_schema)
            for chunk in iter_chunks([batch], "0")
        ]
        return pa.concat_batches(results).to_struct_array()

    apply.__name__ = function.__name__
    return arrow_udf(apply, struct)
