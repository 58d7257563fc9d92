"""Find the hashed features of each document that occur more than once in the corpus.

A corpus has about as many features as words, and most occur only once. To avoid one row per feature, features are
shuffled in packed blocks: first by feature for counting, then by document, keeping only those that recur. Features
frequent enough to skew a bucket are detected by sampling and bypass the exact count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc

from viatica.llm.chunks import iter_chunks, map_chunks
from viatica.llm.ragged import from_binary, find_runs, mix64, to_binary, to_lists
from viatica.runtime import get_shuffle_partitions

FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Entries = tuple[np.ndarray, ...]

# Tasks process one bucket at a time, so this bounds task memory regardless of the partition count.
ENTRIES_PER_BUCKET = 2_000_000
SAMPLE_FRACTION = 0.001
# Caps the broadcast at 16 MiB. Features beyond the cap each make up under a millionth of entries and are counted exactly.
MAX_COMMON_FEATURES = 2**20

_MIN_SAMPLED = 8
_BLOCK_SCHEMA = "bucket int, keys binary, features binary, counts binary"
_DOCUMENT_SCHEMA = "key bigint, size bigint, features array<bigint>, counts array<int>"
# An entry is (document key, feature, count). These sentinel counts mark uncounted features and document-size entries.
_NOT_COUNTED, _HOLDS_SIZE = 0, -1


def find_recurring_features(
    texts: DataFrame, extract_features: FeatureExtractor
) -> DataFrame:
    """Return the total feature count (``size``), recurring ``features`` and their ``counts`` for each input row.

    ``texts`` must have ``key`` and ``text`` columns. ``extract_features`` returns the 64-bit features of a chunk of
    texts and the feature count per text. Every feature that occurs at least twice, within or across texts, is
    reported. Counts of very frequent features are estimates, but are consistent across rows. ``features`` is sorted
    by count and then by value, so all rows share the same global order.
    """
    spark = texts.sparkSession
    estimated_entries, common_features = _estimate_common_features(
        texts, extract_features
    )
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * max(
        1, math.ceil(estimated_entries / ENTRIES_PER_BUCKET / num_partitions)
    )
    common_broadcast = spark.sparkContext.broadcast(common_features)

    def build_entries(chunk: pa.RecordBatch) -> Entries:
        (features, sizes), keys = (
            extract_features(chunk["text"]),
            chunk["key"].to_numpy(),
        )
        common_hashes, estimates = common_broadcast.value
        indices = np.searchsorted(common_hashes, features)
        counts = np.where(
            common_hashes[indices] == features, estimates[indices], _NOT_COUNTED
        )
        counts = np.r_[counts, np.full(len(keys), _HOLDS_SIZE)].astype(np.int32)
        return np.r_[np.repeat(keys, sizes), keys], np.r_[features, sizes], counts

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, features, counts in _coalesce_entries(
            map(build_entries, iter_chunks(batches))
        ):
            yield _entries_to_blocks(
                (keys, features, counts),
                np.where(counts == _NOT_COUNTED, features, keys),
                num_buckets,
            )

    def count_features(blocks: pa.Table) -> pa.Table:
        keys, features, counts = _blocks_to_entries(blocks)
        uncounted = np.flatnonzero(counts == _NOT_COUNTED)
        uncounted = uncounted[np.argsort(features[uncounted])]
        frequencies = find_runs(features[uncounted])[1]
        counts[uncounted] = np.repeat(frequencies, frequencies)
        keep = counts != 1
        return pa.table(
            _entries_to_blocks(
                (keys[keep], features[keep], counts[keep]), keys[keep], num_buckets
            )
        )

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(num_partitions, "bucket").groupBy("bucket")

    counted_blocks = group_by_bucket(
        texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    ).applyInArrow(count_features, _BLOCK_SCHEMA)
    return group_by_bucket(counted_blocks).applyInArrow(
        _group_by_document, _DOCUMENT_SCHEMA
    )


def _estimate_common_features(
    texts: DataFrame, extract_features: FeatureExtractor
) -> tuple[float, tuple[np.ndarray, np.ndarray]]:
    """Estimate the total entry count and the counts of the most frequent features, sorted by feature value."""

    def extract_feature_column(chunk: pa.RecordBatch) -> dict:
        return {"feature": extract_features(chunk["text"])[0]}

    sample = map_chunks(
        texts.select("text").sample(SAMPLE_FRACTION, seed=0),
        extract_feature_column,
        "feature bigint",
    )
    sample_counts = (
        sample.rollup("feature").count().filter(col("count") >= _MIN_SAMPLED)
    )
    sample_counts = (
        sample_counts.orderBy(desc("count")).limit(MAX_COMMON_FEATURES).toArrow()
    )
    common_features = sample_counts.drop_null().sort_by("feature")
    estimates = np.minimum(
        common_features["count"].to_numpy() / SAMPLE_FRACTION, 2**31 - 1
    ).astype(np.int32)
    # Append a sentinel row so that a binary search always returns an in-bounds index.
    lookup_table = np.append(
        common_features["feature"].to_numpy(), 2**63 - 1
    ), np.append(estimates, _NOT_COUNTED)
    return (
        sample_counts["count"].to_numpy().max(initial=0) / SAMPLE_FRACTION,
        lookup_table,
    )


def _coalesce_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Combine entries from several chunks to amortize the per-row overhead of each shuffled block."""
    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        if sum(len(entries[0]) for entries in buffered) >= ENTRIES_PER_BUCKET // 2:
            combined, buffered = tuple(map(np.concatenate, zip(*buffered))), []
            yield combined
    if buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))


def _entries_to_blocks(
    entries: Entries, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (mix64(partition_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    columns = [
        bucket_ids[order[starts]].astype(np.int32),
        *(to_binary(column[order], lengths) for column in entries),
    ]
    return pa.record_batch(columns, names=["bucket", "keys", "features", "counts"])


def _blocks_to_entries(blocks: pa.Table) -> Entries:
    return tuple(
        np.concatenate([from_binary(chunk, dtype)[0] for chunk in blocks[name].chunks])
        for name, dtype in (
            ("keys", np.int64),
            ("features", np.int64),
            ("counts", np.int32),
        )
    )


def _group_by_document(blocks: pa.Table) -> pa.Table:
    keys, features, counts = _blocks_to_entries(blocks)
    order = np.lexsort((features, counts, keys))
    starts, lengths = find_runs(keys[order])
    size_indices = order[starts]
    feature_indices = np.delete(order, starts)
    columns = {
        "key": keys[size_indices],
        "size": features[size_indices],
        "features": to_lists(features[feature_indices], lengths - 1),
        "counts": to_lists(counts[feature_indices], lengths - 1),
    }
    return pa.table(columns)
