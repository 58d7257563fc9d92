import heapq
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    sort_by_id,
    make_edge_case_rows,
    random_words,
)
from tests.support.comparing import assert_same_rows
from viatica.llm import substring_dedup
from viatica.llm.fm_index import FMIndex, WaveletTree, huffman_lengths
from viatica.llm.queries import repeat_removal_report
from viatica.llm.substring_dedup import find_repeats, remove_repeats


def to_ragged(texts):
    return np.array(
        [ord(letter) - ord("a") for letter in "".join(texts)], np.int64
    ), np.array(list(map(len, texts)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**6), min_size=1, max_size=60))
def test_huffman_code_lengths_are_optimal(counts):
    weights, optimal_bits = sorted(counts), 0
    while len(weights) > 1:
        merged = heapq.heappop(weights) + heapq.heappop(weights)
        heapq.heappush(weights, merged)
        optimal_bits += merged
    lengths = huffman_lengths(np.array(counts))
    assert lengths @ np.array(counts) == optimal_bits and (0.5**lengths).sum() == 1


@settings(deadline=None)
@given(st.lists(st.integers(0, 2) | st.integers(0, 700), min_size=1, max_size=200))
def test_wavelet_tree_sorted_position_matches_brute_force(sequence):
    queries = [
        (symbol, position)
        for symbol in {*sequence, max(sequence) // 2}
        for position in range(len(sequence) + 1)
    ]
    expected = [
        sum(other < symbol for other in sequence) + sequence[:position].count(symbol)
        for symbol, position in queries
    ]
    assert (
        WaveletTree(np.array(sequence)).sorted_position(*np.array(queries).T).tolist()
        == expected
    )


def test_wavelet_tree_size_is_bounded_by_entropy():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.5, 200_000), 2**16) - 1
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    entropy = -probabilities @ np.log2(probabilities)
    assert 8 * WaveletTree(symbols).nbytes / len(symbols) < 1.5 * (entropy + 1) < 16


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", max_size=25), min_size=1, max_size=8),
    st.lists(
        st.tuples(st.text("abcz", max_size=25), st.integers(0, 9)),
        min_size=1,
        max_size=8,
    ),
)
def test_matching_statistics(texts, queries):
    patterns, limits = zip(*queries)
    expected = [
        max(
            n
            for n in range(len(pattern) - start + 1)
            if pattern[start : start + n] in "|".join(texts[:limit])
        )
        for pattern, limit in queries
        for start in range(len(pattern))
    ]
    assert (
        FMIndex(*to_ragged(texts))
        .matching_statistics(*to_ragged(patterns), np.array(limits))
        .tolist()
        == expected
    )


def assert_matches_brute_force(spark, rows, width):
    ids, texts = zip(*sort_by_id(rows))
    expected = [
        (
            doc_id,
            len(by_hand.words(text)),
            len(by_hand.words(text)) - len(remaining_words),
            remaining_words,
        )
        for doc_id, text, remaining_words in zip(
            ids, texts, by_hand.remove_repeated_windows(texts, width)
        )
    ]
    actual = find_repeats(documents(spark, rows), width).collect()
    assert_same_rows([(*row[:3], by_hand.words(row.text)) for row in actual], expected)
    assert all(
        sum(span.length for span in row.spans) == row.n_removed for row in actual
    )


def test_edge_case_rows_periodic_texts_and_shared_passages_match_brute_force(
    spark, at_scale
):
    rng = random.Random(1)
    source_words = random_words(rng, 300)
    rows = [
        (1, "a " * 21),
        (2, "b c d " * 30),
        (3, "e " * 20),
        (4, " ".join(source_words).upper()),
        *make_edge_case_rows(rng),
    ]
    for doc_id in rng.sample(range(10, 500), 60):
        start = rng.randrange(280)
        length = rng.choice([19, 20, 21, 45])
        words = (
            random_words(rng, rng.randrange(30))
            + source_words[start : start + length]
            + random_words(rng, 3)
        )
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize("width", [1, 7])
def test_handles_frequent_anchors_in_multiple_passes(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "RIVALS_PER_SHARD", 20)
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), vocabulary=3)))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_remove_repeats_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "one two three", 0),
        (2, "Title:\n\n one two\tthree  stays\nhere", 0),
        (3, " one  two three ", 0),
        (4, None, 7),
        (5, "", None),
    ]
    deduplicated_df = remove_repeats(
        documents(spark, rows, "doc_id bigint, text string, n_chars bigint"),
        window_words=3,
    )
    expected = [rows[0], (2, "Title:\n\n stays\nhere", 19), *rows[3:]]
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert_same_rows(
        deduplicated_df,
        [(*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_sample_documents_match_reference_sql(spark, medium_data):
    assert_matches_sql(spark, repeat_removal_report, medium_data)


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
