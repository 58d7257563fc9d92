"""Export tables as ZIP deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, localtimestamp

from viatica.functions.cp1252 import ENCODING
from viatica.functions.delimited import to_record
from viatica.operators.relational import union_all
from viatica.sources.files import create_file
from viatica.spec import TableSpec


def write_archives(tables: Mapping[TableSpec, DataFrame], folder: str) -> DataFrame:
    """Lazily write the tables to ``folder`` as valid deliveries. Evaluating the returned listing triggers the write.

    Each input partition is streamed to its own archive, with header-only files for the other tables. This avoids
    a shuffle and key skew. Nulls are written as empty fields, and characters outside cp1252 as question marks.
    Each archive has a unique sender, so none supersedes another.
    """
    headers = {spec.file_name: ";".join(spec.headers) + "\r\n" for spec in tables}
    archives_df = union_all(
        _write_table(df, spec, headers, folder) for spec, df in tables.items()
    )
    return archives_df.select(
        "delivery_id",
        format_string("export-%d", "delivery_id").alias("sender"),
        localtimestamp().alias("received_at"),
        "path",
    )


def _write_table(
    df: DataFrame, spec: TableSpec, headers: dict[str, str], folder: str
) -> DataFrame:
    data_file_name = spec.file_name

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        path = f"{folder}/export-{partition_id}/delivery.zip"
        with create_file(path) as stream, ZipFile(
            stream, "w", ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for file_name, header in headers.items():
                with archive.open(file_name, "w", force_zip64=True) as member:
                    member.write(header.encode(ENCODING))
                    for batch in batches if file_name == data_file_name else ():
                        member.write(
                            "".join(batch.column(0).to_pylist()).encode(
                                ENCODING, "replace"
                            )
                        )
        yield pa.record_batch({"delivery_id": [partition_id], "path": [path]})

    records_df = df.select(to_record(map(col, spec.columns)).alias("record"))
    return records_df.mapInArrow(write_partition, "delivery_id bigint, path string")
