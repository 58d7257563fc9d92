"""An exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, SIGMOD 2018).

Each document is represented by its set of ``shingle_words``-word shingles, after lowercasing A-Z and splitting on
ASCII whitespace. A shorter text is a single shingle. A null or blank text has no shingles and matches nothing.
Shingles are compared by their 64-bit hashes. Two documents match if their Jaccard similarity is at least ``threshold``.

With shingles ordered by ascending frequency, two matching sets share ``subset_size`` shingles in their prefixes.
Small sets, up to a size boundary, enumerate their prefix subsets of that size and become candidates when they share
one. Large sets scan the posting list of each shingle in their prefix and count their co-occurrences with other sets.
The boundary is chosen to minimize the combined estimated cost. Every candidate pair is then verified against the
full sets.

Groups of duplicates are never expanded into all their pairs. Identical sets are deduplicated. To find connected
components, each set is first compared with the hub (most central set) of its longest posting list, and lists are then
searched only across the components that remain separate. For that search, sets with the same longest list are grouped
into blocks, and lists reference blocks rather than sets. A set is shuffled once to each candidate block, and each
task returns only a spanning forest of its matches.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viatica.llm.documents import fingerprint, mark_component_representatives, with_keys
from viatica.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_ids,
    find_runs,
)
from viatica.llm.recurrence import find_recurring_features
from viatica.llm.words import ngram_hashes, map_bytes, split_words, word_hashes
from viatica.operators.graphs import connected_components, local_connected_components
from viatica.operators.joins import salted_join
from viatica.runtime import freeing_shuffles, materialize

# Target number of shingles per block. Each set counts as at least the square root of this value.
BLOCK_SHINGLES = 2**20

# Shuffling one posting costs about as much as comparing it with this many others.
_POSTING_COST = 50
_SIZE_CLASSES_PER_DOUBLING = 8
_LISTS_PER_BATCH = 2048
_ASCII_LOWER = bytes(range(256)).lower()

log = logging.getLogger(__name__)


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, **tuning: int
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, with nulls ordered last. ``kept``
    flags one row per component, which has that id. Repeated rows match like any other duplicates, and ``threshold``
    is inclusive. ``tuning`` is passed to ``SetSimilarityJoin`` and does not affect the result.
    """
    return _find_components(with_keys(docs), threshold, shingle_words, tuning).drop(
        "key"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, **tuning: int
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` flags as ``kept``, unchanged."""
    keyed = with_keys(docs)
    duplicate_keys = (
        _find_components(keyed, threshold, shingle_words, tuning)
        .filter(~col("kept"))
        .select("key")
    )
    return keyed.join(materialize(duplicate_keys, "dropped"), "key", "anti").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, **tuning: int
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to their sets.

    A set is identified by its smallest ``doc_id``. Each pair has ``doc_id``, a larger ``other_id`` and ``similarity``.
    The mapping has ``doc_id`` and ``set_id``, and excludes each set's representative document.
    """
    keyed = with_keys(docs)
    with freeing_shuffles(docs.sparkSession):
        join = SetSimilarityJoin(keyed, threshold, shingle_words, **tuning)
        edges = materialize(join.all_links(), "links")

    def with_doc_ids(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
        ids = keyed.select("key", "row.doc_id")
        pairs = salted_join(pairs, ids.toDF("source", source_col), ["source"])
        return salted_join(pairs, ids.toDF("target", target_col), ["target"])

    return (
        with_doc_ids(edges, "doc_id", "other_id").select(
            "doc_id", "other_id", "similarity"
        ),
        with_doc_ids(join.copies(), "set_id", "doc_id").select("doc_id", "set_id"),
    )


def _find_components(
    keyed: DataFrame, threshold: float, shingle_words: int, tuning: dict
) -> DataFrame:
    with freeing_shuffles(keyed.sparkSession):
        join = SetSimilarityJoin(keyed, threshold, shingle_words, **tuning)
        hub_edges = materialize(join.links_to_hubs(), "links")
        cross_edges = join.bridges(
            connected_components(hub_edges).toDF("key", "component")
        )
        components = mark_component_representatives(
            keyed, hub_edges.union(cross_edges).union(join.copies()), "doc_id"
        )
    sizes = join.sets.select("key", col("size").alias("n_shingles"))
    return components.join(sizes, "key").select(
        "key", "doc_id", "n_shingles", "component_id", "kept"
    )


class SetSimilarityJoin:
    """Materializes and indexes the shingle sets of keyed documents, and returns matches as edges between keys.

    Sets with at most ``boundary`` shingles use subset enumeration. By default, ``boundary`` is chosen by estimated cost.
    """

    def __init__(
        self,
        keyed: DataFrame,
        threshold: float,
        shingle_words: int,
        subset_size: int = 2,
        boundary: int | None = None,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or subset_size < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and shingles and subsets must not be empty"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._subset_size = subset_size

        # Only recurring shingles can be in an intersection, so a set with too few of them cannot match.
        sets = find_recurring_features(
            keyed.select("key", "row.text"),
            lambda texts: _shingle_sets(texts, shingle_words),
        )
        can_match = size("features") >= greatest(self._least_overlap(), lit(1))
        key_if_unique = when(size("features") < col("size"), col("key"))
        sets = sets.withColumn("identity", fingerprint("features", key_if_unique))
        candidate_cols = (
            when(can_match, col(name)).alias(name)
            for name in ("identity", "features", "counts")
        )
        self.sets = materialize(sets.select("key", "size", *candidate_cols), "sets")

        first_values = (
            first(name).alias(name) for name in ("size", "features", "counts")
        )
        deduplicated = (
            self.sets.dropna()
            .groupBy("identity")
            .agg(F.min("key").alias("key"), *first_values)
        )
        self.distinct = materialize(deduplicated, "sets")

        self.boundary = self._cheapest_boundary() if boundary is None else boundary
        log.info(
            "Sets of up to %d shingles enumerate subsets, and larger ones scan lists",
            self.boundary,
        )
        self._postings = materialize(
            self._in_shared_lists(materialize(self._signatures(), "postings")),
            "postings",
        )

    def copies(self) -> DataFrame:
        """Return edges from each set's first document (``source``) to every other document with an identical set."""
        canonical = self.distinct.select("identity", col("key").alias("source"))
        members = self.sets.select("identity", col("key").alias("target")).dropna()
        return (
            salted_join(members, canonical, ["identity"])
            .filter("source != target")
            .select("source", "target")
        )

    def links_to_hubs(self) -> DataFrame:
        """Return at most one edge per set, to the hub of its longest posting list.

        These edges are enough to connect most near-duplicate clusters.
        """
        hub = max_by("hub", struct("length", "hub")).alias("source")
        pairs = materialize(
            self._postings.filter("hub != key")
            .groupBy(col("key").alias("target"))
            .agg(hub),
            "spokes",
        )
        for side in ("source", "target"):
            sets = self.distinct.select(
                col("key").alias(side), struct("size", "features").alias(f"{side}_set")
            )
            pairs = salted_join(pairs, sets, [side])
        overlap = size(
            array_intersect("source_set.features", "target_set.features")
        ).cast("bigint")
        total_size = col("source_set.size") + col("target_set.size")
        return pairs.filter(self._is_enough(overlap, total_size)).select(
            "source", "target"
        )

    def all_links(self) -> DataFrame:
        """Return every matching pair of distinct sets with its ``similarity``."""
        threshold = self._threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            keys, (left, right, similarity) = tile["key"].to_numpy(), _links_in_tile(
                tile, threshold
            )
            source, target = np.sort([keys[left], keys[right]], axis=0)
            return pa.table(
                {"source": source, "target": target, "similarity": similarity}
            )

        tiles = self._tiles(self.distinct.selectExpr("key", "key AS component"))
        return tiles.applyInArrow(
            find_edges, "source bigint, target bigint, similarity double"
        )

    def bridges(self, components: DataFrame) -> DataFrame:
        """Return edges that merge the known ``components`` into the connected components of the full match graph."""
        threshold = self._threshold

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            keys, (left, right, _) = tile["key"].to_numpy(), _links_in_tile(
                tile, threshold
            )
            roots = keys[local_connected_components(left, right, len(keys))]
            return pa.table({"source": roots, "target": keys}).filter(roots != keys)

        return self._tiles(components).applyInArrow(
            build_spanning_forest, "source bigint, target bigint"
        )

    def _tiles(self, components: DataFrame) -> GroupedData:
        """Group sets into one tile per block pair, including self-pairs, keeping those that may match the other block."""
        postings = self._in_mixed_lists(components)
        block_postings = materialize(
            postings.join(_assign_blocks(postings), "key"), "postings"
        )
        # Sets outside the hub's component scan every block in a list. Other sets scan only blocks containing such a set.
        scanned_by = when(F.max("is_outsider"), lit([True, False])).otherwise(
            lit([True])
        )
        block_index = (
            block_postings.groupBy("signature", col("block").alias("partner"))
            .agg(
                F.max("room").alias("most_room"),
                F.min("size").alias("smallest"),
                scanned_by.alias("is_outsider"),
            )
            .withColumn("is_outsider", explode("is_outsider"))
        )
        candidates = (
            salted_join(block_postings, block_index, ["signature", "is_outsider"])
            .filter(
                self._is_enough(
                    least("room", "most_room"), col("size") + col("smallest")
                )
            )
            .groupBy("key", "block", "partner")
            .agg(F.sum("weight").alias("met"))
            .filter(col("met") >= self._subset_size)
        )
        side_exprs = ["block <= partner AS in_row", "block >= partner AS in_column"]
        tile_expr = "struct(least(block, partner) AS row, greatest(block, partner) AS column) AS tile"
        assignments = materialize(
            candidates.selectExpr("key", tile_expr, *side_exprs), "meetings"
        )
        return salted_join(
            assignments, self.distinct.select("key", "size", "features"), ["key"]
        ).groupBy("tile")

    def _in_mixed_lists(self, components: DataFrame) -> DataFrame:
        """Return postings whose list spans multiple components, flagging those outside the hub's component."""
        component = coalesce("component", "key")
        labelled = self._postings.join(components, "key", "left").withColumn(
            "component", component
        )
        list_stats = labelled.groupBy("signature").agg(
            max_by("component", _centrality()).alias("main"),
            expr("min(component) < max(component) AS is_mixed"),
        )
        mixed = salted_join(
            labelled, materialize(list_stats.filter("is_mixed"), "lists"), ["signature"]
        )
        return materialize(
            mixed.selectExpr(
                *self._postings.columns, "component != main AS is_outsider"
            ),
            "postings",
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this ``overlap`` and ``total_size`` meet the threshold, using exact integers."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _least_overlap(self) -> Column:
        """Return the minimum overlap a set needs for any match, which is also the minimum size of a matching set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    def _prefix_length(self) -> Column:
        """Return the number of recurring shingles in a set's prefix. Non-recurring shingles rank as the rarest."""
        num_recurring = size("counts")
        return least(
            num_recurring, num_recurring - self._least_overlap() + self._subset_size
        ).cast("int")

    def _cheapest_boundary(self) -> int:
        """Return the size boundary with the lowest estimated cost.

        Each posting has a fixed cost plus the length of its list. A subset's list is no longer than that of its
        rarest shingle. Costs are aggregated over all sets into at most a few hundred size classes.
        """

        def estimate_cost(count_postings_at) -> Column:
            counts = F.slice("counts", 1, col("prefix"))
            costs = transform(
                counts,
                lambda count, i: (count.cast("double") + _POSTING_COST)
                * count_postings_at(i),
            )
            return aggregate(costs, lit(0.0), lambda acc, x: acc + x)

        def count_subsets_at(start: Column) -> Column:
            remaining = col("prefix") - start - 1
            return math.prod(
                greatest(remaining - n, lit(0)) / (n + 1)
                for n in range(self._subset_size - 1)
            )

        size_classes = sorted(
            self.distinct.withColumn("prefix", self._prefix_length())
            .groupBy(ceil(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
            .agg(
                F.max("size").alias("largest"),
                F.sum(
                    estimate_cost(count_subsets_at) - estimate_cost(lambda i: 1)
                ).alias("extra"),
            )
            .collect()
        )
        return min(
            [
                (0, 0),
                *zip(
                    accumulate(row.extra for row in size_classes),
                    (row.largest for row in size_classes),
                ),
            ]
        )[1]

    def _signatures(self) -> DataFrame:
        """Build the postings of all sets. ``room`` bounds the overlap of sets whose first shared signature is this one."""
        subset_cols = [f"at_{n}" for n in range(self._subset_size)]
        prefix = F.slice("features", 1, self._prefix_length()).alias("prefix")
        sets = self.distinct.select(
            "key", "size", size("counts").alias("recurring"), prefix
        )

        def build_postings(
            df: DataFrame, pos_cols: list[str], weight: Column
        ) -> DataFrame:
            for prev_pos, pos_col in zip([lit(0), *map(col, pos_cols)], pos_cols):
                next_positions = when(
                    prev_pos < size("prefix"), sequence(prev_pos + 1, size("prefix"))
                )
                df = df.withColumn(pos_col, explode(next_positions))
            signature = xxhash64(
                *(element_at("prefix", col(pos_col)) for pos_col in pos_cols)
            )
            max_overlap = least(
                "recurring", col("recurring") - col(pos_cols[-1]) + self._subset_size
            ).cast("bigint")
            return df.select(
                signature.alias("signature"),
                "key",
                "size",
                max_overlap.alias("room"),
                weight.alias("weight"),
            )

        # Single-shingle lists also include small sets that can match a large set, or match without sharing a full subset.
        is_tiny = self._least_overlap() < self._subset_size
        scan_sets = sets.filter(
            is_tiny | (col("size") >= math.ceil(self._threshold * (self.boundary + 1)))
        )
        return build_postings(
            sets.filter(col("size") <= self.boundary),
            subset_cols,
            lit(self._subset_size),
        ).union(
            build_postings(
                scan_sets,
                subset_cols[:1],
                when(is_tiny, self._subset_size).otherwise(1),
            )
        )

    def _in_shared_lists(self, postings: DataFrame) -> DataFrame:
        """Keep the postings that may match another in their list, and add that list's ``length`` and ``hub``."""
        list_stats = postings.groupBy("signature").agg(
            F.count("*").alias("length"),
            max_by("key", _centrality()).alias("hub"),
            F.min("size").alias("smallest"),
        )
        shared = salted_join(postings, list_stats.filter("length > 1"), ["signature"])
        return shared.filter(
            self._is_enough(col("room"), col("size") + col("smallest"))
        ).drop("smallest")


def _centrality() -> Column:
    """Score sets higher the smaller their fraction of shingles rarer than the list's own. Break ties by key hash."""
    return col("room") / col("size") + F.hash("key") * 1e-16


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the count per text."""
    words = split_words(texts)
    hashes = word_hashes(words._replace(data=map_bytes(words.data, _ASCII_LOWER)))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    shingles = ngram_hashes(padded, shingle_words)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    row_ids = lengths_to_row_ids(counts)
    distinct_indices = find_runs(shingles, row_ids)[0]
    return shingles[distinct_indices], np.bincount(
        row_ids[distinct_indices], minlength=len(texts)
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each ``key`` a ``block``, grouping sets by their longest posting list and its ``is_outsider`` flag."""
    blocking_keys = postings.groupBy("key", "size").agg(
        F.max(struct("length", "signature", "is_outsider")).alias("home")
    )
    blocking_keys = materialize(blocking_keys, "homes")
    total_shingles = F.sum(greatest("size", lit(math.isqrt(BLOCK_SHINGLES))))
    block_counts = blocking_keys.groupBy("home").agg(
        ceil(total_shingles / BLOCK_SHINGLES).alias("blocks")
    )
    block = xxhash64("home", pmod(xxhash64("key"), col("blocks")))
    return salted_join(blocking_keys, block_counts, ["home"]).select(
        "key", block.alias("block")
    )


def _links_in_tile(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each matching pair in the tile.

    Each posting list is a column of a binary incidence matrix, so matrix products give exact overlap counts.
    """
    features, counts = from_lists(tile["features"].combine_chunks())
    sizes = tile["size"].to_numpy()
    order = np.argsort(features)
    lengths = find_runs(features[order])[1]
    postings = lengths_to_row_ids(counts)[order][np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_row", "in_column")
    )

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(lengths), _LISTS_PER_BATCH):
        batch_lengths = lengths[start : start + _LISTS_PER_BATCH]
        incidence = np.zeros((len(tile), len(batch_lengths)), np.float32)
        incidence[
            postings[offsets[start] : offsets[start + len(batch_lengths)]],
            lengths_to_row_ids(batch_lengths),
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    unions = sizes[rows, None] + sizes[columns] - overlaps
    is_match = overlaps * threshold.denominator >= unions * threshold.numerator
    matches = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(rows, columns) else is_match
    )
    return rows[matches[0]], columns[matches[1]], overlaps[matches] / unions[matches]
