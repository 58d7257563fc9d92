"""Exact substring deduplication at the word level, using one FM-index per shard.

Words are split on ASCII whitespace and compared exactly. A window is ``window_words`` consecutive words of a
document. A word is removed if it is in a window that also occurs earlier, either in a document with a smaller
``doc_id`` (nulls last) or in the same document. Windows are matched against the original input, before any removal.

Searching every shard for every document would take quadratic time, so shards are partitioned by content. A window's
anchor (minimizer) is its n-gram with the smallest hash, and a passage is a run of windows sharing an anchor. Equal
windows have equal anchors, so a passage is sent only to its anchor's shard, or skipped if the anchor is unique. Each
shard indexes its passages, matches each against earlier ones, and reports where the matching statistics reach the
window length. Hashes are used only for partitioning; the index compares the actual words.

Hot anchors are salted to spread their passages across shards. Windows with no earlier match in their shard are then
repartitioned by their full text for another pass, so shard size does not grow with the number of duplicates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viatica.llm.chunks import map_chunks, make_text_udf
from viatica.llm.documents import with_keys, replace_text
from viatica.llm.fm_index import FMIndex
from viatica.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_ids,
    find_runs,
    to_binary,
    to_lists,
)
from viatica.llm.recurrence import find_recurring_features
from viatica.llm.words import Words, ngram_hashes, split_words, word_hashes
from viatica.operators.relational import union_all
from viatica.runtime import freeing_shuffles, materialize, get_shuffle_partitions

PASSAGES_PER_SHARD = 16_000
# Approximate maximum number of passages per anchor in a single shard.
RIVALS_PER_SHARD = 1_000

_PASSAGE_SCHEMA = "key bigint, start bigint, anchor bigint, rivals bigint, text string"
# Each row is a duplicate word interval or, if text is non-null, an unresolved window that needs another pass.
_MATCH_SCHEMA = "key bigint, start bigint, length bigint, rivals bigint, text string"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>, text string"


def find_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text`` per input row.

    Each span has a zero-based ``start`` and a ``length``, both in words. Words are removed with their trailing
    whitespace; all other text is preserved, and null text stays null. Among duplicate rows, one is treated as the
    first occurrence. Different texts with the same ID are ordered by hash. Long texts are not truncated.
    """
    return _deduplicate_substrings(docs, window_words).select("row.doc_id", "outcome.*")


def remove_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Return the input rows with text deduplicated as in ``find_repeats``, dropping rows that lose all their words."""
    results = _deduplicate_substrings(docs, window_words)
    # Use explode because a filter would be pushed below the projection and evaluate the UDF twice.
    remaining_text = when(
        expr("outcome.n_removed < greatest(outcome.n_words, 1)"), array("outcome.text")
    )
    return replace_text(
        results.select("row", explode(remaining_text).alias("remainder")),
        col("remainder"),
    )


def _deduplicate_substrings(docs: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = with_keys(docs)
    with freeing_shuffles(docs.sparkSession):
        intervals = _repeated_intervals(
            keyed_docs.select("key", "row.text"), window_words
        )
    intervals = intervals.groupBy("key").agg(
        collect_list(struct("start", "length")).alias("intervals")
    )
    result_col = make_text_udf(_cut_intervals, _RESULT_SCHEMA)(
        "row.text", "intervals.start", "intervals.length"
    )
    return keyed_docs.join(intervals, "key", "left").select(
        "row", result_col.alias("outcome")
    )


def _repeated_intervals(texts: DataFrame, window_words: int) -> DataFrame:
    """Return possibly overlapping word intervals that cover the duplicate windows for each ``key``."""
    match_schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def extract_anchors(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_ids, _, _, anchors = _split_passages(split_words(chunk), window_words)
        return anchors, np.bincount(row_ids, minlength=len(chunk))

    def extract_candidates(chunk: pa.RecordBatch) -> dict:
        return _candidate_passages(chunk, window_words)

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window_words).cast(match_schema)

    recurring_anchors = materialize(
        find_recurring_features(texts, extract_anchors).where(size("counts") > 0),
        "anchors",
    )
    passages = map_chunks(
        texts.join(recurring_anchors, "key"), extract_candidates, _PASSAGE_SCHEMA
    )
    num_pending = recurring_anchors.agg(F.sum(size("counts"))).first()[0] or 0
    pass_results = []
    while num_pending or not pass_results:
        num_shards = max(
            get_shuffle_partitions(texts.sparkSession),
            math.ceil(num_pending / PASSAGES_PER_SHARD),
        )
        salt = pmod(xxhash64("key", "start", lit(len(pass_results))), col("groups"))
        matches = (
            passages.withColumn("groups", ceil(col("rivals") / RIVALS_PER_SHARD))
            .select(
                pmod(xxhash64("anchor", salt), lit(num_shards)).alias("shard"),
                "key",
                "start",
                "groups",
                "text",
            )
            .groupBy("shard")
            .applyInArrow(search_shard, _MATCH_SCHEMA)
        )
        pass_results.append(materialize(matches, "findings"))
        passages = (
            pass_results[-1]
            .where(isnotnull("text"))
            .withColumn("anchor", xxhash64("text"))
        )
        num_pending = passages.count()
    return (
        union_all(pass_results).where(isnull("text")).select("key", "start", "length")
    )


def _split_passages(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's source row index, start index in ``words``, length in words and anchor hash."""
    # Longer anchors recur less often by chance. Shorter anchors produce longer passages with less overlap.
    anchor_words = max(1, window_words * 2 // 5)
    min_hashes = ngram_hashes(word_hashes(words), anchor_words)
    min_positions = np.arange(len(min_hashes))
    width = 1
    ngrams_per_window = window_words - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        min_positions[:-step] += (min_hashes[step:] < min_hashes[:-step]) * (
            min_positions[step:] - min_positions[:-step]
        )
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    windows_per_text = np.maximum(words.counts - window_words + 1, 0)
    window_starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], windows_per_text
    )
    # Group runs by anchor position rather than hash so that a passage never contains two identical windows.
    run_starts, run_lengths = find_runs(min_positions[window_starts])
    return (
        lengths_to_row_ids(windows_per_text)[run_starts],
        window_starts[run_starts],
        run_lengths + window_words - 1,
        min_hashes[window_starts[run_starts]],
    )


def _candidate_passages(chunk: pa.RecordBatch, window_words: int) -> dict:
    """Return the passages with a recurring anchor. ``rivals`` is the number of passages sharing that anchor."""
    words = split_words(chunk["text"])
    row_ids, starts, lengths, anchors = _split_passages(words, window_words)
    feature_indices = pc.index_in(anchors, chunk["features"].flatten())
    is_candidate = feature_indices.is_valid().to_numpy(zero_copy_only=False)
    row_ids = row_ids[is_candidate]
    starts = starts[is_candidate]
    return {
        "key": chunk["key"].take(row_ids),
        "start": starts - lengths_to_offsets(words.counts)[row_ids],
        "anchor": anchors[is_candidate],
        "rivals": chunk["counts"].flatten().take(feature_indices.drop_null()),
        "text": _join_words(_spellings(words), starts, lengths[is_candidate]),
    }


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    """Index a shard's passages and return its duplicate intervals and unresolved windows."""
    shard = shard.sort_by([("key", "ascending"), ("start", "ascending")])
    keys, starts, group_counts = (
        shard[name].to_numpy() for name in ("key", "start", "groups")
    )
    encoded = shard["text"].combine_chunks().dictionary_encode()
    words = split_words(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy().astype(np.int64)
    word_bytes = _spellings(words)
    offsets = lengths_to_offsets(words.counts)
    symbols = _frequency_ranks(word_bytes)
    index = FMIndex(symbols, words.counts)

    # Each distinct passage is indexed once, with IDs in order of first occurrence. The first occurrence is matched
    # against lower IDs only. All later occurrences share one query that also includes their own ID.
    is_copy = passage_ids <= np.maximum.accumulate(np.r_[-1, passage_ids[:-1]])
    queries, query_indices = np.unique(2 * passage_ids + is_copy, return_inverse=True)
    lengths = words.counts[queries // 2]
    patterns = symbols[concat_ranges(offsets[queries // 2], lengths)]
    match_lengths = index.matching_statistics(
        patterns, lengths, before=(queries + 1) // 2
    )

    window_counts = words.counts[passage_ids] - window_words + 1
    row_ids = lengths_to_row_ids(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    is_duplicate = (
        match_lengths[
            lengths_to_offsets(lengths)[query_indices][row_ids] + window_offsets
        ]
        >= window_words
    )
    run_starts, run_lengths = find_runs(row_ids, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    unresolved = np.flatnonzero(~is_duplicate & (group_counts[row_ids] > 1))
    unresolved_starts = (
        offsets[passage_ids[row_ids[unresolved]]] + window_offsets[unresolved]
    )
    texts = _join_words(
        word_bytes, unresolved_starts, np.full(len(unresolved), window_words)
    )

    output_indices = np.r_[run_starts, unresolved]
    columns = {
        "key": keys[row_ids[output_indices]],
        "start": starts[row_ids[output_indices]] + window_offsets[output_indices],
        "length": np.r_[run_lengths - 1, np.zeros_like(unresolved)] + window_words,
        "rivals": group_counts[row_ids[output_indices]],
        "text": pa.concat_arrays([pa.nulls(len(run_starts), texts.type), texts]),
    }
    return pa.table(columns)


def _spellings(words: Words) -> pa.Array:
    """Return the bytes of each word as a binary array."""
    bounds = np.column_stack([words.starts, words.ends]).ravel()
    return to_binary(words.data, np.diff(bounds, prepend=0)).take(
        np.arange(1, len(bounds), 2)
    )


def _frequency_ranks(word_bytes: pa.Array) -> np.ndarray:
    """Encode words by frequency rank. Each distinct word gets a unique rank, with 0 for the most frequent."""
    word_ids = word_bytes.dictionary_encode().indices.to_numpy()
    return np.argsort(np.argsort(-np.bincount(word_ids))).astype(np.int32)[word_ids]


def _join_words(
    word_bytes: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pc.binary_join(
        to_lists(word_bytes.take(concat_ranges(starts, lengths)), lengths), b" "
    )


def _cut_intervals(
    texts: pa.Array, interval_starts: pa.Array, interval_lengths: pa.Array
) -> dict:
    words, (starts, intervals_per_text) = split_words(texts), from_lists(
        interval_starts
    )
    offsets = lengths_to_offsets(words.counts)
    row_ids = lengths_to_row_ids(words.counts)
    byte_offsets = lengths_to_offsets(from_binary(texts)[1])
    starts = starts + np.repeat(offsets[:-1], intervals_per_text)
    max_ends = np.zeros(len(row_ids), np.int64)
    np.maximum.at(max_ends, starts, starts + from_lists(interval_lengths)[0])
    is_removed = np.maximum.accumulate(max_ends) > np.arange(len(row_ids))

    span_starts, span_lengths = find_runs(row_ids, is_removed)
    span_starts, span_lengths = (
        span_starts[is_removed[span_starts]],
        span_lengths[is_removed[span_starts]],
    )
    span_row_ids = row_ids[span_starts]
    spans_per_text = np.bincount(row_ids[span_starts], minlength=len(texts))
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + span_lengths],
        byte_offsets[span_row_ids + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    remaining_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    remaining_text = to_binary(
        remaining_bytes,
        np.diff(byte_offsets) - row_sums(byte_ends - byte_starts, spans_per_text),
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[span_row_ids], span_lengths], ["start", "length"]
    )
    return {
        "n_words": words.counts,
        "n_removed": row_sums(span_lengths, spans_per_text),
        "spans": to_lists(spans, spans_per_text),
        "text": pc.if_else(texts.is_null(), None, remaining_text),
    }
