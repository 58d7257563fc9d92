import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, make_edge_case_rows, random_words
from tests.support.comparing import assert_same_rows, read_rows
from viatica.llm.queries import read_table, toxicity_scores
from viatica.llm.toxicity import fit_toxicity, score_toxicity
from viatica.llm.training import balanced_sample

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Placeholder words representing insults at each severity grade.
INSULTS = {
    0: [""],
    1: ["Grumble!", "snark"],
    2: ["blarg", "GLORP"],
    5: ["vexmonger,", "zorch"],
}


@pytest.fixture(scope="module")
def graded():
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        grade = rng.choice([0, 0, 0, 1, 2, 5])
        words = random_words(rng, rng.randint(5, 200), 3000)
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS[grade]))
        rows.append((doc_id, " ".join(words), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = [(doc_id, grade) for doc_id, _, grade in graded[:900] + graded[:20]] + [
        (None, 5),
        (3, None),
        (-7, 9),
    ]
    return fit_toxicity(
        documents(spark, [row[:2] for row in graded + graded[:9]]),
        documents(spark, labels, LABELS_SCHEMA),
    )


def test_predicts_ordinal_grades_on_held_out_data(spark, graded, model):
    scored = sorted(
        score_toxicity(
            documents(spark, [row[:2] for row in graded[900:]]), model
        ).collect()
    )
    labels = np.array([row[2] for row in graded[900:]])
    severity = np.array([row.expected_severity for row in scored])
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean([row.grade for row in scored] == labels) > 0.97
    assert np.abs(severity - labels).mean() < 0.2
    probabilities = np.array([row.probabilities for row in scored])
    assert np.allclose(probabilities.sum(axis=1), 1) and np.allclose(
        probabilities @ model.grades, severity
    )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = make_edge_case_rows(random.Random(2)) + [(1, "filler " * 200_000 + "zorch")]
    scored_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "grade", "toxic"
    )
    assert_same_rows(
        scored_df, [(doc_id, 5 * (doc_id == 1), doc_id == 1) for doc_id, _ in rows]
    )


def test_detects_unseen_word_forms_by_stem(spark, model):
    rows = [
        (1, "they are vexmongers"),
        (2, "Vexmongering again"),
        (3, "a vexing question"),
    ]
    scored_df = score_toxicity(documents(spark, rows), model).select("doc_id", "toxic")
    assert_same_rows(scored_df, [(1, True), (2, True), (3, False)])


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 3), (2, 3)], 3)])
def test_predictions_are_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs_df, documents(spark, labels, LABELS_SCHEMA))
    assert_same_rows(
        score_toxicity(docs_df, model),
        [(doc_id, float(grade), grade, False, [1.0]) for doc_id in (1, 2)],
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("label", (col("id") % 100 == 0).cast("int"))
    sample = balanced_sample(df, "id", col("id"), 200).toArrow()
    assert 120 < len(sample) <= 200 and sum(sample["label"].to_pylist()) == 50
    assert sum(sample["weight"].to_pylist()) == pytest.approx(5000, rel=0.25)
    assert sample == balanced_sample(df.repartition(3), "id", col("id"), 200).toArrow()


def test_precision_and_recall_on_held_out_sample_documents(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    )
    flagged_ids = {row.doc_id for row in scored_df.filter("toxic").collect()}
    held_out = [
        row for row in read_rows(medium_data, "labels") if row["doc_id"] % 4 == 0
    ]
    flagged_labels = [row["toxic"] for row in held_out if row["doc_id"] in flagged_ids]
    assert all(flagged_labels) and len(flagged_labels) >= 0.25 * sum(
        row["toxic"] for row in held_out
    )
    assert (
        toxicity_scores(spark, medium_data)
        .filter("expected_severity BETWEEN 0 AND 1")
        .count()
        == docs_df.count()
    )
