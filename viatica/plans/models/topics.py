"""Topic modelling for free-text trip purposes.

Topics are the leading factors of the frequency-normalised term co-occurrence matrix. The matrix is never materialised:
each subspace iteration step computes the matrix product in one pass over the trips. Feature hashing includes every
term regardless of vocabulary size, and bounds the amount of data collected from the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    ln,
    pmod,
    sort_array,
    struct,
    transform,
)

from viatica.functions.measures import money_sum
from viatica.jobs import job
from viatica.operators.relational import top_per_group
from viatica.plans.dataset import TravelData
from viatica.plans.models.results import warn_if_unconverged
from viatica.runtime import materialize
from viatica.travel import is_urgent, purpose_terms

# Additive smoothing for term counts, so that chance co-occurrences of rare terms do not form a topic.
_PRIOR_TERM_COUNT = 5
# Extra factors computed beyond the requested number, to speed up convergence.
_OVERSAMPLING_FACTORS = 10
# Terms are down-weighted if the topics explain less than this share of their occurrences.
_MIN_EXPLAINED_SHARE = 0.1
_TOLERANCE = 0.003
_NEGLIGIBLE_SCORE = 1e-6
_ROTATION_STEPS = 100
_TERMS_PER_LABEL = 6


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows at ``row_indices`` by ``group_ids``, returning ``num_groups`` rows."""
    return np.column_stack(
        [np.bincount(group_ids, column[row_indices], num_groups) for column in matrix.T]
    )


def _multiply_by_cooccurrence(
    trips: DataFrame, feature_ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """For each of ``feature_ids``, sum the mean vector of a trip's other features over all trips containing it."""
    broadcast_vectors = trips.sparkSession.sparkContext.broadcast(
        (feature_ids, vectors)
    )
    vector_cols = [f"x{n}" for n in range(len(vectors.T))]

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_ids, vectors = broadcast_vectors.value
        totals = np.zeros_like(vectors)
        for (features,) in (batch.columns for batch in batches):
            term_indices = np.searchsorted(feature_ids, features.flatten())
            trip_indices = features.value_parent_indices().to_numpy()
            trip_weights = 1 / np.maximum(
                np.bincount(trip_indices, minlength=len(features)) - 1, 1
            )
            means = (
                _sum_rows_by_group(vectors, term_indices, trip_indices, len(features))
                * trip_weights[:, None]
            )
            totals += _sum_rows_by_group(
                means, trip_indices, term_indices, len(feature_ids)
            )
            totals -= (
                vectors
                * np.bincount(
                    term_indices, trip_weights[trip_indices], len(feature_ids)
                )[:, None]
            )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], ["row", *vector_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in vector_cols)])
    sums = (
        trips.select("features")
        .mapInArrow(multiply_partition, schema)
        .groupBy("row")
        .sum(*vector_cols)
        .toArrow()
    )
    broadcast_vectors.unpersist()
    product = np.zeros_like(vectors)
    product[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    return product


def _compute_leading_factors(
    trips: DataFrame,
    feature_ids: np.ndarray,
    doc_freqs: np.ndarray,
    themes: int,
    max_iterations: int,
) -> np.ndarray:
    scale = 1 / np.sqrt(doc_freqs + _PRIOR_TERM_COUNT)[:, None]
    eigenvalues = np.inf
    basis = np.random.default_rng(0).normal(
        size=(len(feature_ids), themes + _OVERSAMPLING_FACTORS)
    )
    for iteration in range(1, max_iterations + 1):
        basis = np.linalg.qr(basis).Q
        product = scale * _multiply_by_cooccurrence(trips, feature_ids, scale * basis)
        prev_eigenvalues, (eigenvalues, eigenvectors) = eigenvalues, np.linalg.eigh(
            basis.T @ product
        )
        # Shift the spectrum so that negative eigenvalues, which come from mutually exclusive terms, do not dominate.
        basis = product + basis * eigenvalues[-1] / 4
        if np.abs(eigenvalues - prev_eigenvalues)[-themes:].max() < _TOLERANCE:
            break
    warn_if_unconverged("purpose_topics", iteration, max_iterations)
    return (product @ eigenvectors * (eigenvalues > 0))[:, -themes:]


def _compute_topic_shares(factors: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Estimate the share of each term's occurrences (rows) in each topic (columns), largest topic first.

    A varimax rotation (Kaiser, 1958) makes each term load on few factors. All but rare terms are weighted
    equally in the rotation; otherwise terms common to every purpose would get a factor of their own.
    """
    row_weights = (
        doc_freqs
        / (doc_freqs + _PRIOR_TERM_COUNT)
        / np.maximum(np.linalg.norm(factors, axis=1), _NEGLIGIBLE_SCORE)
    )
    rotated = normalised = factors * row_weights[:, None]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            normalised.T @ (rotated**3 - rotated * (rotated**2).mean(axis=0))
        )
        rotated = normalised @ u @ vt
    loadings = (factors @ u @ vt * np.sign((rotated**3).sum(axis=0))).clip(0)
    topic_sizes = np.sqrt(doc_freqs) @ loadings
    shares = (loadings * topic_sizes / np.sqrt(doc_freqs)[:, None])[
        :, np.argsort(-topic_sizes)
    ]
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), _MIN_EXPLAINED_SHARE)


def _assign_topic(trips: DataFrame, themes: int, max_iterations: int) -> Column:
    """Fit the model and return a column with each trip's highest-scoring topic (1-based), or 0 if none matches."""
    feature_counts = (
        trips.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
        .sort_by("feature")
    )
    feature_ids, doc_freqs = (column.to_numpy() for column in feature_counts.columns)
    if not len(feature_ids):
        return lit(0)
    # Squaring down-weights terms that are common to all topics.
    weights = (
        _compute_topic_shares(
            _compute_leading_factors(
                trips, feature_ids, doc_freqs, themes, max_iterations
            ),
            doc_freqs,
        )
        ** 2
    )
    broadcast_weights = trips.sparkSession.sparkContext.broadcast(
        (feature_ids, weights)
    )

    @arrow_udf("int")
    def best_topic(features: pa.Array) -> pa.Array:
        feature_ids, weights = broadcast_weights.value
        term_indices = np.searchsorted(feature_ids, features.flatten())
        trip_indices = features.value_parent_indices().to_numpy()
        scores = np.insert(
            _sum_rows_by_group(weights, term_indices, trip_indices, len(features)),
            0,
            _NEGLIGIBLE_SCORE,
            axis=1,
        )
        return pa.array(scores.argmax(axis=1), pa.int32())

    return best_topic("features")


def _build_topic_labels(assigned_trips: DataFrame, topics: DataFrame) -> DataFrame:
    """Label each ``topic`` with the terms most over-represented in its trips relative to all trips."""
    term_counts = (
        assigned_trips.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    expected_count = F.sum("count").over(Window.partitionBy("term")) * (
        col("trips") / assigned_trips.count()
    )
    # Safe to broadcast: there is only one row per topic.
    term_lift = term_counts.join(broadcast(topics), "topic").withColumn(
        "excess", col("count") / expected_count
    )
    relevance_order = [desc(col("count") * ln("excess")), "term"]
    top_terms = top_per_group(
        term_lift.filter("excess > 1.001"), ["topic"], relevance_order, _TERMS_PER_LABEL
    )
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("top_terms")
    )


@job
def purpose_topics(
    spark: SparkSession,
    source: str,
    themes: int = 10,
    features: int = 2**18,
    max_iterations: int = 30,
) -> DataFrame:
    """Extract topics from trip purposes and report each topic's top terms, trip count, spend and urgent share.

    A purpose is a single sentence, too short to model as a topic mixture. Topics are therefore learned from
    corpus-wide term co-occurrence, and each trip is assigned to exactly one. Topic 0 holds unmatched trips.
    The vocabulary is not capped; terms are hashed into ``features`` buckets.
    """
    hashed_terms = array_distinct(
        transform("terms", lambda term: pmod(F.hash(term), lit(features)))
    )
    trips_with_purpose = TravelData(spark, source).trips().filter(isnotnull("motivo"))
    trips = trips_with_purpose.select(
        purpose_terms().alias("terms"), "valor_total", is_urgent().alias("urgent")
    )
    trips = materialize(trips.withColumn("features", hashed_terms), "purposes")

    assigned_trips = trips.withColumn(
        "topic", _assign_topic(trips, themes, max_iterations)
    )
    topics = assigned_trips.groupBy("topic").agg(
        count("*").alias("trips"),
        money_sum("valor_total").alias("total_spend"),
        avg(col("urgent").cast("int")).alias("urgent_share"),
    )
    topics = materialize(topics, "topics")
    labelled_topics = topics.join(
        _build_topic_labels(assigned_trips, topics), "topic", "left"
    ).fillna("", "top_terms")
    return labelled_topics.select(
        "topic", "top_terms", "trips", "total_spend", "urgent_share"
    )
