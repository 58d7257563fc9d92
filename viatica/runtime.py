"""Utilities for scratch storage, materialization, size estimation and concurrent Spark actions."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viatica.filesystem import Folder, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Minimum on-disk input size that justifies the overhead of launching a task.
_MIN_TASK_BYTES = 2**19
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: contextvars.ContextVar[Folder | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if runs_in_one_process(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_app_scratch_folder(spark: SparkSession, shared_folder: str) -> Folder:
    return TemporaryFolder(spark, shared_folder)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, kept until the scope or the application ends."""
    folder = _scope.get() or _get_app_scratch_folder(spark, _get_checkpoint_dir(spark))
    return folder.child(f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection.

    Use for steps that persist their output, so peak disk usage is that of the largest step rather than the whole job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the planner accurate
    size statistics.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of all sources of ``rows`` without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(
    rows: DataFrame, min_task_bytes: int = _MIN_TASK_BYTES
) -> DataFrame:
    """Repartition a small input to use idle cores for expensive transformations. Large inputs are not shuffled."""
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    uses_all_cores = (
        source_bytes
        >= cores * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_tasks = min(cores, source_bytes // min_task_bytes)
    return (
        rows
        if uses_all_cores or num_tasks < 2 * max(1, len(rows.inputFiles()))
        else rows.repartition(num_tasks)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
