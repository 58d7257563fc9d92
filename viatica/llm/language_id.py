"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams of the full text. Each family has a
one-vs-rest classifier. Within a family, each language pair has a one-vs-one classifier trained only on those two
languages, and the language with the most votes is chosen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from viatica.llm.chunks import make_text_udf
from viatica.llm.ragged import from_binary, lengths_to_offsets, to_binary
from viatica.llm.training import balanced_sample, logistic, minimize
from viatica.llm.words import map_bytes
from viatica.runtime import create_local_df

UNDETERMINED = "und"
NUM_FEATURES = 2**12

# ISO 639-1 codes by language family. All unlisted labels share one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_MAX_NGRAM_SIZE = 3
_BYTES_PER_BATCH = 2**18
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)
)
# Log-odds per unit of margin: a text exactly on an SVM's margin gets 98% confidence.
_CONFIDENCE_SCALE = 4.0


class LanguageModel(NamedTuple):
    """The languages and SVM weights of each family.

    Each family has a list in ``languages``, a one-vs-rest column in ``family_machines``, and a matrix in
    ``pair_machines`` with one column per language pair.
    """

    languages: list[list[str]]
    family_machines: np.ndarray
    pair_machines: list[np.ndarray]


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_training_rows: int = 4_000,
    cost: float = 1.0,
    max_steps: int = 60,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_training_rows`` documents, sampled evenly across languages.

    Rows with a null ``lang`` or no letters are ignored, and duplicate texts count once. ``cost`` is the SVM's C
    parameter, which trades off training errors against margin width.
    """

    def vectorize(texts: pa.Array) -> dict:
        return {
            "vector": to_binary(
                _extract_features(texts).astype(np.float16).ravel(),
                np.full(len(texts), NUM_FEATURES),
            )
        }

    vector = make_text_udf(vectorize, "vector binary")("text")["vector"]
    labelled = docs.select(col("lang").cast("string").alias("label"), "text")
    sample = balanced_sample(
        labelled, "text", when(_has_letter(), vector), max_training_rows
    ).dropna()

    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    labels = sorted(label for (label,) in sample.select("label").distinct().collect())
    by_family = {}
    for language in labels:
        by_family.setdefault(language_to_family.get(language), []).append(language)
    languages = list(by_family.values())
    pairs = [
        [([first], [first, second]) for first, second in combinations(members, 2)]
        for members in languages
    ]
    svm_specs = [[(members, labels) for members in languages], *pairs]
    weights = _fit_svms(sample, list(chain.from_iterable(svm_specs)), cost, max_steps)
    family_weights, *pair_weights = np.split(
        weights, np.cumsum(list(map(len, svm_specs)))[:-1], axis=1
    )
    return LanguageModel(languages, family_weights, pair_weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the combined confidence of both stages, 0 to 1) for each row.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Tied votes are broken by each language's minimum pairwise margin, then alphabetically.
    """
    return docs.select("doc_id", _prediction_column(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows whose predicted language scores at least ``min_score`` and is in ``languages``, if set."""
    predictions = docs.select(
        struct("*").alias("row"), _prediction_column(docs, model).alias("found")
    )
    language = col("found.lang_pred")
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return predictions.filter(is_allowed & (col("found.score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    # The model takes 16 KiB per family and per pair of related languages.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_language(texts: pa.Array, has_letter: pa.Array) -> dict:
        languages, family_weights, pair_weights = broadcast_model.value
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if languages:
            vectors = _extract_features(texts)
            margins = (vectors @ family_weights).astype(np.float64)
            family_score = 1 / np.exp(
                _CONFIDENCE_SCALE / 2 * (margins - margins.max(axis=1, keepdims=True))
            ).sum(axis=1)
            predicted_family = np.where(
                has_letter.to_numpy(zero_copy_only=False), margins.argmax(axis=1), -1
            )
            for family_id, (members, weights) in enumerate(
                zip(languages, pair_weights)
            ):
                rows = np.flatnonzero(predicted_family == family_id)
                best_idx, confidence = _vote(vectors[rows] @ weights, len(members))
                predicted[rows], scores[rows] = (
                    np.array(members, object)[best_idx],
                    family_score[rows] * confidence,
                )
        return {"lang_pred": predicted, "score": scores}

    return make_text_udf(predict_language, "lang_pred string, score double")(
        "text", _has_letter()
    )


def _vote(margins: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the language with the most one-vs-one votes per text, and its lowest pairwise confidence."""
    votes, min_margins = np.zeros((2, len(margins), languages))
    min_margins += np.inf
    for margin, (first, second) in zip(margins.T, combinations(range(languages), 2)):
        for language, signed_margin in ((first, margin), (second, -margin)):
            votes[:, language] += signed_margin > 0
            min_margins[:, language] = np.minimum(
                min_margins[:, language], signed_margin
            )
    confidence = logistic(_CONFIDENCE_SCALE * min_margins)
    best_idx = (2 * votes + confidence).argmax(axis=1)
    return best_idx, confidence[np.arange(len(best_idx)), best_idx]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies (a unit vector). Feature 0 is the bias term."""
    padding = pa.scalar(" " * (_MAX_NGRAM_SIZE - 1), texts.type)
    separator = pa.scalar("", texts.type)
    data, lengths = from_binary(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), padding, separator)
    )
    letters = np.pad(map_bytes(data, _LETTERS_ONLY), (0, 4))
    offsets = lengths_to_offsets(lengths)
    byte_windows = np.ndarray(len(data), "<u4", letters, strides=(1,))
    counts = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        ngrams = byte_windows[start : start + _BYTES_PER_BATCH].copy()
        batch_lengths = np.diff(np.clip(offsets, start, start + len(ngrams)))
        rows = np.flatnonzero(batch_lengths)
        row_offsets = np.repeat(
            np.arange(len(rows)) * NUM_FEATURES, batch_lengths[rows]
        )
        for n in range(1, _MAX_NGRAM_SIZE + 1):
            # Multiplicative hashing maps n-grams with no letters to feature 0.
            features = (ngrams & np.uint32(256**n - 1)) * np.uint32(
                0x9E3779B1 * (2 * n - 1) % 2**32
            )
            features //= np.uint32(2**32 // NUM_FEATURES)
            counts[rows] += np.bincount(
                row_offsets + features, minlength=len(rows) * NUM_FEATURES
            ).reshape(-1, NUM_FEATURES)
    counts[:, 0] = 0
    vectors = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    vectors[:, 0] = 0.1
    return vectors


def _fit_svms(
    sample: DataFrame,
    svm_specs: Sequence[tuple[list, list]],
    cost: float,
    max_steps: int,
) -> np.ndarray:
    """Fit one binary SVM per (positive labels, training labels) spec and return one weight column for each.

    Each SVM is trained in its own task, on at most the full sample.
    """

    def fit_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
        vectors = from_binary(examples["value"].combine_chunks(), np.float16)[
            0
        ].reshape(-1, NUM_FEATURES)
        weights = _fit_svm(
            vectors.astype(np.float32), examples["positive"].to_numpy(), cost, max_steps
        )
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    targets = [
        (label, i, label in positives)
        for i, (positives, labels) in enumerate(svm_specs)
        for label in labels
    ]
    targets_df = create_local_df(
        sample.sparkSession, targets, "label string, contest int, positive boolean"
    )
    examples = sample.join(broadcast(targets_df), "label").repartitionById(
        max(len(svm_specs), 1), "contest"
    )
    weight_matrix = np.zeros((NUM_FEATURES, len(svm_specs)), np.float32)
    for fitted in (
        examples.groupBy("contest")
        .applyInArrow(fit_classifier, "contest int, weights binary")
        .collect()
    ):
        weight_matrix[:, fitted.contest] = np.frombuffer(fitted.weights)
    return weight_matrix


def _fit_svm(
    vectors: np.ndarray, is_positive: np.ndarray, cost: float, max_steps: int
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss in the primal and return its weights."""
    signs = np.where(is_positive, 1, -1).astype(np.float32)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - signs * (vectors @ weights.astype(np.float32)), 0)
        loss = weights @ weights / 2 + cost * float(slack @ slack)
        return loss, weights - 2 * cost * ((signs * slack) @ vectors)

    return minimize(objective, np.zeros(NUM_FEATURES), max_steps)
