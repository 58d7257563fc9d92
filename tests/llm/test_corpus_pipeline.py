import random
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm import by_hand
from tests.llm.corpora import WORD_BPE, documents, make_edge_case_rows, random_words
from tests.support.comparing import assert_same_rows, read_rows
from tests.support.stopping import SimulatedCrash, fail_on_table_write
from viatica.filesystem import Folder
from viatica.llm.queries import read_table
from viatica.runtime import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    rng = random.Random(1)
    base_words = random_words(rng, 200)
    unique_words = random_words(rng, 150)
    texts = {
        1: " ".join(base_words),
        2: " ".join([*base_words[:100], "edited", *base_words[101:]]),
        3: " ".join(unique_words[:70] + base_words[:60] + unique_words[70:]),
        4: "Before: " + read_rows(small_data, "benchmark")[0]["text"],
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    docs = documents(
        spark,
        rows + [(*row, None, None, None) for row in make_edge_case_rows(rng)],
        DOCUMENTS_SCHEMA,
    )
    dropped_ids_by_stage = [
        [8000, 8001, 8002, 8003, 8005],
        [2, 8013, 9001, None],
        [],
        [4],
    ]

    remaining_ids = [row.doc_id for row in docs.collect()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize(stage(spark, docs, small_data), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes
        assert_same_rows(output_df.select("doc_id"), zip(remaining_ids))
        docs = output_df
    assert_same_rows(
        docs.filter("doc_id = 3").select("text", "n_chars"),
        [(" ".join(unique_words), len(" ".join(unique_words)))],
    )
    assert_same_rows(
        corpus_pipeline.pack(spark, docs, small_data)
        .filter("start = 0")
        .select("doc_id"),
        zip(remaining_ids),
    )


def test_pipeline_outputs_token_ids_of_cleaned_sample_documents(spark, small_data):
    filtered_df = corpus_pipeline.filter_languages(
        spark, read_table(spark, small_data, "documents"), small_data
    )
    rows = sorted(filtered_df.select("doc_id", "text").collect())
    assert len(rows) > 0.95 * len(read_rows(small_data, "documents"))
    roots = by_hand.component_roots(
        len(rows), by_hand.links([by_hand.shingles(row.text) for row in rows])
    )
    doc_ids, texts = zip(*(rows[root] for root in sorted(set(roots))))
    items = [tuple(item.values()) for item in read_rows(small_data, "benchmark")]
    cleaned = zip(doc_ids, map(" ".join, by_hand.remove_repeated_windows(texts)))
    doc_ids, texts = zip(
        *(
            row
            for row in cleaned
            if row[1] and not by_hand.expected_contamination(row[1], items)[1]
        )
    )

    packed = defaultdict(bytes)
    for piece in corpus_pipeline.run(spark, small_data).orderBy("start").collect():
        packed[piece.doc_id] += piece.token_ids
    assert packed == dict(
        zip(
            doc_ids,
            map(by_hand.as_bytes, by_hand.reference_token_ids(WORD_BPE, texts, 1)),
        )
    )


def test_resume_skips_completed_stages_and_ignores_older_runs(
    spark, tmp_path, target, monkeypatch
):
    source = str(tmp_path)
    output = str(tmp_path / "output")
    scratch_files = []

    def drop_first_row(spark, docs, sf_dir):
        remaining_df = materialize(docs.orderBy("doc_id").offset(1), "kept")
        scratch_files.append(remaining_df.inputFiles()[0])
        return remaining_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_row), ("second", drop_first_row)],
    )
    documents(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{source}/documents.parquet"
    )
    assert_same_rows(
        corpus_pipeline.run(spark, source, target).select("doc_id"), [(3,)]
    )
    documents(spark, [(4, "d")]).write.parquet(
        f"{source}/documents.parquet", mode="append"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_table_write(patch, "second")
        corpus_pipeline.run(spark, source, target)

    assert (
        corpus_pipeline.main(
            ["run", source, "--target", target, "--resume", "--output", output]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(output).select("doc_id"), [(3,), (4,)])
    assert len(scratch_files) == 5 and not any(
        Folder(spark, file).exists() for file in scratch_files
    )


def test_resume_rejects_different_corpus(
    spark, small_data, medium_data, target, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run(spark, small_data, target, resume=True)
    with pytest.raises(ValueError, match="was started on"):
        corpus_pipeline.run(spark, medium_data, target, resume=True)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input(spark, small_data, name, stage):
    assert (
        materialize(
            stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), small_data), name
        ).collect()
        == []
    )
