import random
import zlib

import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support.comparing import assert_same_rows, read_rows
from viatica.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from viatica.llm.queries import language_predictions

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic syllables. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en og det hv af ej",
    "nb": "sk en og det hv av ei",
    "sv": "sk en och det va av ä",
    "es": "la que de os ción ll",
    "pt": "la que de os ção lh",
    "xx": "ки ра то му зе",
}


def random_text(rng, language, num_words=60):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def make_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    return [
        (n, random_text(rng, language), language)
        for n, language in enumerate(list(SYLLABLES) * rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "zz"), (2, "123", "zz"), (None, "some words", None)]
    return fit_languages(
        documents(spark, make_labelled_rows(1, 80) + invalid_rows, LABELLED_SCHEMA),
        max_training_rows=350,
    )


def test_distinguishes_related_languages_on_held_out_texts(spark, model):
    rows = make_labelled_rows(2, 30)
    assert model.languages == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
    assert [classifiers.shape[1] for classifiers in model.pair_machines] == [3, 1, 0]
    predictions = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    ).select("doc_id", "lang_pred")
    assert_same_rows(predictions, [(doc_id, language) for doc_id, _, language in rows])


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    rows = make_edge_case_rows(rng) + [
        (1, random_text(rng, "es", 50_000) + random_text(rng, "sv", 400_000))
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    texts = dict(rows)
    assert len(predictions) == len(rows) and (1, "sv") in [
        row[:2] for row in predictions
    ]
    for doc_id, language, score in predictions:
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            language in SYLLABLES and 0 < score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_filter_keeps_matching_rows_unchanged(spark, model):
    rows = [row[:2] for row in make_labelled_rows(4, 1)] * 2
    docs = documents(spark, [*rows, (7, None), (8, "42")])
    extra_values = ["theirs"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        filter_by_language(docs, model), [(*row, *extra_values) for row in rows]
    )
    assert_same_rows(
        filter_by_language(docs, model, languages=["pt"]),
        [(*rows[4], *extra_values)] * 2,
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([(1, "words", "en")], ("en", 1.0))]
)
def test_training_with_zero_or_one_language(spark, examples, expected):
    model = fit_languages(documents(spark, examples, LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, *expected)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")}
    predictions = language_predictions(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
