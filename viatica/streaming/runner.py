"""Read tables as streams and apply each micro-batch to a warehouse exactly once.

A run processes the files that have landed since the last run on the same target, and then stops.

Rows can arrive months late and must still be processed, so no stream has a watermark. State is therefore never
evicted, and is kept on disk in RocksDB unless the session configures its own state store provider.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader

from viatica.filesystem import Folder
from viatica.runtime import (
    materialize,
    scratch_path,
    scratch_scope,
    estimate_source_bytes,
)
from viatica.sinks.warehouse import Warehouse

BATCHES = 3
# Config key for the maximum on-disk bytes read per batch. A single larger file can exceed the limit.
MAX_BATCH_BYTES = "spark.viatica.stream.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 2**28

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_feed(warehouse: Warehouse, location: str, schema: str) -> DataFrame:
    """Stream the Parquet files in a landing folder, or the rows of a single file, including any added later."""
    spark = warehouse.spark
    if not Folder(spark, location).is_folder():
        location = _stage_file_chunks(warehouse, location, schema)
    return create_stream_reader(spark.read.schema(schema).parquet(location)).parquet(
        location
    )


def create_stream_reader(source_df: DataFrame) -> DataStreamReader:
    """Create a reader that streams the current and future files of ``source_df`` in several size-limited batches."""
    spark = source_df.sparkSession
    limit = int(
        spark.conf.get(
            MAX_BATCH_BYTES,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )
    batch_bytes = min(limit, estimate_source_bytes(source_df) // BATCHES + 1)
    # By default, Spark skips files that land with a modification time more than a week old.
    return spark.readStream.schema(source_df.schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def _stage_file_chunks(warehouse: Warehouse, file_path: str, schema: str) -> str:
    """Split a file into chunks in a warehouse staging folder and return that folder.

    Read directly, the file would be a single batch. When it changes, only rows not yet staged are appended.
    Deletions are not propagated because a stream cannot retract rows.
    """
    spark = warehouse.spark
    feed = f"feeds/{uuid.uuid5(uuid.NAMESPACE_URL, file_path).hex}"
    staging_dir = warehouse.root.child(feed)
    version = Folder(spark, file_path).version()
    if warehouse.properties.get(feed) != version:
        rows = spark.read.schema(schema).parquet(file_path)
        if warehouse.root.exists(feed):
            rows = materialize(
                rows.exceptAll(spark.read.schema(schema).parquet(staging_dir)), "added"
            )
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / BATCHES)
        ).parquet(staging_dir, "append")
        warehouse.commit(**{feed: version})
    return staging_dir


def fold_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch to reduce the number of duplicates shuffled."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream.

    Defaults to one per core, since they cannot be coalesced later and each costs a commit per batch.
    """
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the ``update`` output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Process all available data, committing the warehouse changes made by ``apply`` after each batch.

    Each batch is materialized first, so ``apply`` can read it repeatedly without rerunning stateful operators.
    """
    spark = warehouse.spark

    def materialize_and_apply(batch: DataFrame) -> None:
        with scratch_scope(spark):
            path = scratch_path(spark, "batch")
            batch.write.parquet(path)
            apply(spark.read.schema(batch.schema).parquet(path))

    _drain_stream(stream, warehouse, name, materialize_and_apply, output_mode)


def append_to_table(
    stream: DataFrame, warehouse: Warehouse, table: str, output_mode: str = "append"
) -> DataFrame:
    """Append all available stream data to a table and return the table."""
    warehouse.create_missing({table: stream.schema.toNullable()})
    _drain_stream(
        stream,
        warehouse,
        table,
        lambda batch: warehouse.append(table, batch),
        output_mode,
    )
    return warehouse.read(table)


def _drain_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame], None],
    output_mode: str,
) -> None:
    """Process all available data. Each commit records its batch ID, so replays after a restart are idempotent."""
    spark = warehouse.spark
    last_batch_key = f"last_batch:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.properties.get(last_batch_key, -1):
            apply(batch)
            warehouse.commit(**{last_batch_key: batch_id})
        else:
            # A replayed batch must still be consumed to update the stream's state store.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.root.child(f"streams/{name}"))
        .trigger(availableNow=True)
    )
    with _default_settings(
        spark,
        _STATE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(get_state_partitions(spark))},
    ):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
