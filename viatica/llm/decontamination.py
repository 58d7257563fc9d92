"""Finds and removes benchmark text in training documents, with DataFrame functions alone.

Texts are normalised by lower-casing A-Z. A word is a run of anything but ASCII punctuation, white space and control
characters. A window is ``window_words`` consecutive words of a benchmark item, or all words of a shorter item. The
windows are broadcast as a hash table. Every stretch of a document that could be a window is looked up in it by hash,
and a hit counts only if the words agree too. Texts are not shuffled for this; only hits are.

Null and empty texts have no words, in documents and items alike, and an empty benchmark hits nothing. Repeated
documents are each judged, and repeated items count once. An item without an id hits words but is not listed.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from viatica.llm.documents import with_keys, replace_text
from viatica.operators.joins import salted_join
from viatica.operators.relational import union_all
from viatica.runtime import materialize

WINDOW_WORDS = 10
# A hash table that takes more than this is broadcast in parts, with one scan of the rows to look up for each.
MAX_BROADCAST_BYTES = 2**28

# Listed one by one, since Java looks single characters up in a table, but tests ranges in a slow chain of calls.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_BYTES_PER_ENTRY = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` are the positions, from 1, of the words inside any occurrence of a window. ``item_ids`` are the items
    that those windows come from. Both are ascending, and empty for a clean document.
    """
    windows = _benchmark_windows(benchmark, window_words)
    scanned = _scan_windows(with_keys(docs), windows, max_broadcast_bytes)
    occurring = scanned.filter(isnotnull("window")).select("key", "window")
    items = salted_join(occurring, windows.select("window", "item_id"), ["window"])
    items = items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    words = scanned.groupBy("key").agg(
        first("doc_id").alias("doc_id"),
        first("n_words").cast("bigint").alias("n_words"),
        _hit_words(),
    )
    return words.join(items, "key", "left").select(
        "doc_id",
        "n_words",
        "hit_words",
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows, unchanged, in which no window of the benchmark occurs."""
    keyed = with_keys(docs)
    return keyed.join(
        _find_hits(keyed, benchmark, window_words).select("key").distinct(),
        "key",
        "anti",
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, without the words that are hit and the separators after each. Other text stays as it was written."""
    keyed = with_keys(docs)
    hits = _find_hits(keyed, benchmark, window_words).groupBy("key").agg(_hit_words())
    affected = when(isnotnull("hit_words"), col("row.text"))
    parts = regexp_extract_all(affected, lit(f"[^{_SEPARATORS}]++[{_SEPARATORS}]*+"), 0)
    clean = array_except(sequence(lit(1), array_size("parts")), "hit_words")
    remainder = concat(
        regexp_extract(affected, f"^[{_SEPARATORS}]*+", 0),
        array_join(
            transform(clean, lambda position: element_at("parts", position)), ""
        ),
    )
    return replace_text(
        keyed.join(hits, "key", "left").withColumn("parts", parts),
        coalesce(remainder, "row.text"),
    )


def _lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z alone. ``translate`` would do so too, but at the price of a map lookup for every character."""
    runs = regexp_extract_all(
        text, lit(f"[{string.ascii_uppercase}]+|[^{string.ascii_uppercase}]+"), 0
    )
    # "[" is the character after "Z", so only runs of capitals sort between the two bounds.
    lowered = transform(
        runs, lambda run: when((run >= "A") & (run < "["), lower(run)).otherwise(run)
    )
    return concat_ws("", lowered)


def _words(text: str) -> Column:
    lowered = _lower_ascii(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _explode_positions() -> Column:
    """One row for each place where ``length`` of the ``words`` start, and for the first place in any case."""
    last = greatest(F.size("words") - col("length") + 1, lit(1))
    return explode_outer(sequence(lit(1), last))


def _stretch() -> Column:
    return F.slice("words", col("position"), col("length"))


def _hit_words() -> Column:
    last = least(col("position") + col("length") - 1, "n_words")
    covered = when(isnotnull("window"), sequence("position", last))
    return sort_array(array_distinct(flatten(collect_list(covered)))).alias("hit_words")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each ``item_id`` with each of its distinct windows: as text, with its ``length`` in words and its ``hash``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = (
        benchmark.select("item_id", _words("text"))
        .withColumn("length", least(F.size("words"), lit(window_words)))
        .withColumn("position", _explode_positions())
        .select(
            "item_id",
            "length",
            array_join(_stretch(), " ").alias("window"),
            xxhash64(_stretch()).alias("hash"),
        )
    )
    return materialize(windows.filter(col("window") != "").distinct(), "windows")


def _split_for_broadcast(
    table: DataFrame, size: int, max_broadcast_bytes: int
) -> list[DataFrame]:
    """A table of ``size`` bytes, dealt by its ``hash`` into as many broadcasts as it needs."""
    parts = max(1, math.ceil(size / max_broadcast_bytes))
    return [
        broadcast(table.filter(pmod("hash", lit(parts)) == part))
        for part in range(parts)
    ]


def _candidate_passages(
    keyed: DataFrame, windows: DataFrame, lengths: list[int], max_broadcast_bytes: int
) -> DataFrame:
    """The ``words`` of each passage in which a window of ``length`` may occur, and the number of ``words_before`` it.

    An anchor is a run of words half as long as the longest window, or all of a window that is shorter still. A window
    holds ``step`` anchors in a row, so looking one up at every ``step``-th word of a document misses no occurrence.
    Each document also has a row for its first word, with null ``words`` if no window can start there.
    """
    anchor_words = least("length", lit(math.ceil(max(lengths) / 2)))
    step = col("length") - anchor_words + 1
    anchor_hash = xxhash64(F.slice("words", col("anchor"), anchor_words))
    anchors = (
        windows.select("length", split("window", " ").alias("words"))
        .withColumn("anchor", explode(sequence(lit(1), step)))
        .select(anchor_hash.alias("hash"))
    )
    anchors = materialize(anchors.distinct(), "anchors")

    last_anchor = greatest(F.size("words") - anchor_words + 1, lit(1))
    places = (
        keyed.select("key", "row.doc_id", _words("row.text"))
        .withColumn("length", explode_outer(lit(lengths)))
        .withColumn("anchor", explode_outer(sequence(lit(1), last_anchor, step)))
    )
    start = greatest(col("anchor") - step + 1, lit(1))
    passage = when(
        isnotnull("hash"),
        F.slice("words", start, col("anchor") + col("length") - start),
    )

    def scan_for(table: DataFrame) -> DataFrame:
        found = places.join(table, anchor_hash == col("hash"), "left")
        found = found.filter(isnotnull("hash") | (col("anchor") == 1))
        counts = [F.size("words").alias("n_words"), (start - 1).alias("words_before")]
        return materialize(
            found.select("key", "doc_id", "length", *counts, passage.alias("words")),
            "passages",
        )

    return union_all(
        map(
            scan_for,
            _split_for_broadcast(
                anchors, anchors.count() * _BYTES_PER_ENTRY, max_broadcast_bytes
            ),
        )
    )


def _scan_windows(
    keyed: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Every occurrence of a ``window``. Each document also has a row for its first position, be that a hit or not."""
    sizes = dict(
        windows.groupBy("length")
        .agg(F.sum(octet_length("window") + _BYTES_PER_ENTRY))
        .collect()
    )
    passages = _candidate_passages(
        keyed, windows, sorted(sizes) or [1], max_broadcast_bytes
    )
    stretches = passages.withColumn("position", _explode_positions())
    same_hash = xxhash64(_stretch()) == col("hash")
    # An equality would become a second join key, and have the text of every stretch built instead of only a hit's.
    same_words = array_join(_stretch(), " ").between(col("window"), col("window"))

    def scan_for(table: DataFrame) -> DataFrame:
        found = (
            stretches.join(table, same_hash & same_words, "left")
            .withColumn("position", col("words_before") + col("position"))
            .filter(isnotnull("window") | (col("position") == 1))
        )
        return materialize(
            found.select("key", "doc_id", "n_words", "position", "length", "window"),
            "hits",
        )

    tables = _split_for_broadcast(
        windows.select("hash", "window").distinct(),
        sum(sizes.values()),
        max_broadcast_bytes,
    )
    return union_all(map(scan_for, tables))


def _find_hits(keyed: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    scanned = _scan_windows(
        keyed, _benchmark_windows(benchmark, window_words), MAX_BROADCAST_BYTES
    )
    return scanned.filter(isnotnull("window"))
