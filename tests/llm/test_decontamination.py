import itertools
import random

import pytest

from tests.llm import by_hand
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    random_words,
)
from tests.support.comparing import assert_same_rows
from tests.support.plans import collect_plan_metric
from viatica.llm import decontamination
from viatica.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from viatica.llm.queries import contamination_report
from viatica.runtime import materialize

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 2000])
def test_edge_case_rows_and_items_of_varying_length_match_brute_force(
    spark, at_scale, max_broadcast_bytes
):
    rng = random.Random(1)
    question = random_words(rng, 25)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:17])),
        (2, "Straße, ÀÉÎ"),
        (3, "àéî"),
        (4, "X"),
    ]
    items += [(5, None), (6, "?!"), (None, "lowest ID"), items[0]]
    rows = make_edge_case_rows(rng) + [
        (1, "-".join(question[:9])),
        (1, "x marks " + "_".join(question[4:15]).upper()),
    ]
    rows.append((2, " ".join(random_words(rng, 20_000) + question[-10:])))
    actual = find_contamination(
        documents(spark, rows),
        documents(spark, items, BENCHMARK_SCHEMA),
        10,
        max_broadcast_bytes,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *by_hand.expected_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination.F,
        "xxhash64",
        lambda words: decontamination.F.size(words).cast("bigint"),
    )
    actual = find_contamination(
        documents(spark, [(1, "a b c"), (2, "b a c")]),
        documents(spark, [(7, "a c")], BENCHMARK_SCHEMA),
    )
    assert_same_rows(actual, [(1, 3, [], []), (2, 3, [2, 3], [7])])


def test_clean_text_avoids_per_word_lookups(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda *args: captured_dfs.append(args[0]) or materialize(*args),
    )
    text, item = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("Text", 6000), ("item", 20)]
    )
    actual = find_contamination(
        documents(spark, [(1, text)]), documents(spark, [(7, item)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(actual, [(1, 6000, [], [])])
    assert (
        0
        < sum(
            sum(collect_plan_metric(df, "BroadcastHashJoin", "numOutputRows"))
            for df in captured_dfs
        )
        < 6000 / 5
    )


@pytest.mark.parametrize("window_words", [1, 2, 7, 10])
def test_matches_full_windows_at_any_offset_but_not_partial_windows(
    spark, window_words
):
    items = {
        length: [f"w{length}n{n}" for n in range(length)]
        for length in range(1, window_words + 1)
    }
    rows = [(None, None), (0, "")]
    expected = [(None, 0, [], []), (0, 0, [], [])]
    for (length, item), left_pad, right_pad in itertools.product(
        items.items(), range(14), [0, 1, 6]
    ):
        for words, is_match in [(item, True), (item[1:], False), (item[:-1], False)]:
            rows.append(
                (left_pad, " ".join(["x"] * left_pad + words + ["x"] * right_pad))
            )
            positions = list(range(left_pad + 1, left_pad + length + 1))
            expected.append(
                (
                    left_pad,
                    left_pad + len(words) + right_pad,
                    positions if is_match else [],
                    [length] if is_match else [],
                )
            )
    benchmark = documents(
        spark,
        [(length, " ".join(item)) for length, item in items.items()],
        BENCHMARK_SCHEMA,
    )
    assert_same_rows(
        find_contamination(documents(spark, rows), benchmark, window_words), expected
    )


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = [*map(chr, range(0x140)), *"Σσςẞ\u212a\u2028\U00010400\U00010428"]
    rows = list(enumerate(f"{character}Z{character}a" for character in characters))
    items = [(doc_id, text.lower()) for doc_id, text in rows]
    actual = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *by_hand.expected_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "  Say: Red Fox! Then stop."),
        (2, "red hen"),
        (3, None),
        (4, "red fox"),
        (2, "red hen"),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, [(1, "red fox")], BENCHMARK_SCHEMA)
    extra_values = ["theirs"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [(*rows[n], *extra_values) for n in (1, 2, 4)],
    )
    cleaned_rows = [(1, "  Say: Then stop."), rows[1], rows[2], (4, ""), rows[4]]
    assert_same_rows(
        remove_contaminated_spans(docs, benchmark),
        [(*row, *extra_values) for row in cleaned_rows],
    )


def test_sample_documents_match_reference_sql(spark, medium_data):
    assert_matches_sql(spark, contamination_report, medium_data)


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(
            documents(spark, [(1, "a")]), documents(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, 1, [], [])],
    )
