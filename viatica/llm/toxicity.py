"""Classify toxicity into ordered severity grades with cumulative-link (proportional-odds) ordinal regression.

Each text is represented as a sparse set of hashed, lowercased words and their stems, so that forms of the same word
share features. A single weight vector maps the features to a latent severity, and thresholds separate adjacent grades:
P(grade <= k) = logistic(threshold[k] - severity) (McCullagh, 1980).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from viatica.llm.chunks import make_text_udf
from viatica.llm.ragged import from_lists, lengths_to_row_ids, find_runs, to_lists
from viatica.llm.training import balanced_sample, logistic, minimize
from viatica.llm.words import ASCII_NON_ALPHANUMERIC, split_words, word_hashes
from viatica.runtime import materialize

NUM_FEATURES = 2**22
# Stems are word prefixes of these byte lengths, which keeps stemming language-independent.
_STEM_BYTES = range(4, 9)
# The L1 penalty is smoothed for weights below this magnitude to make it differentiable at zero.
_SMOOTHING = 0.02


class OrdinalModel(NamedTuple):
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and ``features`` with ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_training_rows: int = 20_000,
    max_features: int = 2_000,
    min_z_score: float = 3.0,
    l1_penalty: float = 1.0,
    max_steps: int = 300,
) -> OrdinalModel:
    """Fit a model on ``labels``, which map ``doc_id`` to an integer ``grade_column`` (higher is more severe).

    Training uses at most ``max_training_rows`` labelled documents, sampled evenly across grades and reweighted to
    the original class distribution. It selects up to ``max_features`` words and stems most strongly associated with
    the grade, each with a z-score of at least ``min_z_score``. ``l1_penalty`` prevents noise from accumulating in
    long non-toxic texts.

    Labels with a null id, a null grade or no matching document are ignored. Duplicate labels count once, while
    conflicting labels each count. Without training data, the model predicts grade 0 for every text.
    """
    labels_df = labels.select("doc_id", col(grade_column).cast("int").alias("label"))
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = balanced_sample(labels_df, "doc_id", col("doc_id"), max_training_rows)

    def featurize(texts: pa.Array) -> dict:
        return {"features": to_lists(*_extract_features(texts))}

    train_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), col("doc_id") == col("value"))
        .groupBy("draw", "label", "weight")
        .agg(F.max("text").alias("text"))
        .select(
            "draw",
            "label",
            "weight",
            make_text_udf(featurize, "features array<int>")("text").alias("found"),
        )
    )
    train_df = materialize(
        train_df.select("draw", "label", "weight", "found.features"), "examples"
    )
    features = _select_features(train_df, max_features, min_z_score)
    selected = array_intersect(
        "features", expr(f"CAST(array({', '.join(map(str, features))}) AS array<int>)")
    )
    table = (
        train_df.withColumn("features", selected)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    return _fit_ordinal_model(table, features, l1_penalty, max_steps)


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Score the full text of each input row. Null or empty text has no features and scores like non-toxic text.

    ``expected_severity`` is the mean predicted grade and ``grade`` is the median, with ties going to the lower grade.
    ``toxic`` is true if the median is above the lowest grade. ``probabilities`` has one entry per model grade.
    """

    def score_texts(texts: pa.Array) -> dict:
        features, counts = _extract_features(texts)
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        latent = np.bincount(lengths_to_row_ids(counts), weights[features], len(texts))
        cdf = logistic(np.r_[-np.inf, model.thresholds, np.inf] - latent[:, None])
        probabilities = np.diff(cdf)
        median_index = (cdf[:, 1:] < 0.5).sum(axis=1)
        return {
            "expected_severity": probabilities @ model.grades,
            "grade": model.grades[median_index],
            "toxic": median_index > 0,
            "probabilities": to_lists(
                probabilities.ravel(), np.full(len(texts), len(model.grades))
            ),
        }

    score_udf = make_text_udf(
        score_texts,
        "expected_severity double, grade int, toxic boolean, probabilities array<double>",
    )
    return docs.select("doc_id", score_udf("text").alias("scored")).select(
        "doc_id", "scored.*"
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids in one flat array, and the feature count per text."""
    words = split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    row_ids = [lengths_to_row_ids(words.counts)]
    hashes = [word_hashes(words)]
    for length in _STEM_BYTES:
        has_stem = words.ends - words.starts >= length
        stems = words._replace(
            starts=words.starts[has_stem], ends=words.starts[has_stem] + length
        )
        row_ids.append(row_ids[0][has_stem])
        # Invert the hash to distinguish a stem from a whole word with the same spelling.
        hashes.append(~word_hashes(stems))
    keys = np.sort(
        np.concatenate(row_ids) * NUM_FEATURES
        + (np.concatenate(hashes) % NUM_FEATURES).astype(np.int64)
    )
    rows, features = np.divmod(keys[find_runs(keys)[0]], NUM_FEATURES)
    return features, np.bincount(rows, minlength=len(texts))


def _select_features(
    train_df: DataFrame, max_features: int, min_z_score: float
) -> np.ndarray:
    """Select the features most associated with the grade, ranked by maximum absolute z-score across thresholds."""
    label_counts = sorted(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return np.empty(0, np.int64)
    num_docs = sum(count for _, count in label_counts)
    doc_freq = F.count("*")

    def compute_z_score(grade: int) -> Column:
        base_rate = (
            sum(count for label, count in label_counts if label <= grade) / num_docs
        )
        residual = count_if(col("label") <= grade) - doc_freq * base_rate
        return F.abs(
            try_divide(
                residual,
                sqrt(
                    base_rate * (1 - base_rate) * doc_freq * (1 - doc_freq / num_docs)
                ),
            )
        )

    max_z_score = greatest(
        lit(0.0), *(compute_z_score(grade) for grade, _ in label_counts[:-1])
    )
    ranked_df = (
        train_df.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(max_z_score.alias("evidence"))
        .filter(col("evidence") >= min_z_score)
        .orderBy(desc("evidence"), "feature")
    )
    return np.sort(
        np.array([row.feature for row in ranked_df.take(max_features)], np.int64)
    )


def _fit_ordinal_model(
    examples: pa.Table, features: np.ndarray, l1_penalty: float, max_steps: int
) -> OrdinalModel:
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, np.int32),
            np.empty(0),
            features[:0],
            np.empty(0),
        )
    sample_weights = examples["weight"].to_numpy() / pc.mean(examples["weight"]).as_py()
    feature_ids, counts = from_lists(examples["features"].combine_chunks())
    rows = lengths_to_row_ids(counts)
    columns = np.searchsorted(features, feature_ids)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [len(features)])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        latent = np.bincount(rows, weights[columns], len(levels))
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        lower_cdf = logistic(cutpoints[levels] - latent)
        upper_cdf = logistic(cutpoints[levels + 1] - latent)
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-300)
        d_lower, d_upper = (
            sample_weights * cdf * (1 - cdf) / likelihood
            for cdf in (lower_cdf, upper_cdf)
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        d_weights = (
            np.bincount(columns, (d_upper - d_lower)[rows], len(features))
            + l1_penalty * weights / smooth_abs
        )
        d_thresholds = (
            np.bincount(levels, d_lower)[1:] - np.bincount(levels, d_upper)[:-1]
        )
        return (
            l1_penalty * smooth_abs.sum() - sample_weights @ np.log(likelihood),
            np.r_[d_weights, d_thresholds],
        )

    empirical_cdf = (
        np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    )
    initial_params = np.r_[
        np.zeros(len(features)), np.log(empirical_cdf / (1 - empirical_cdf))
    ]
    weights, thresholds = np.split(
        minimize(compute_loss_and_gradient, initial_params, max_steps), [len(features)]
    )
    return OrdinalModel(grades, thresholds, features, weights)
