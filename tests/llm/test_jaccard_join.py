import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_by_id,
    make_edge_case_rows,
    random_words,
)
from tests.support.comparing import as_tuples, assert_same_rows, read_rows
from viatica.llm import jaccard_join, recurrence
from viatica.llm.documents import with_keys
from viatica.llm.jaccard_join import (
    SetSimilarityJoin,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from viatica.llm.queries import near_duplicate_groups
from viatica.operators.graphs import connected_components
from viatica.runtime import create_local_df


def make_near_duplicate_chains(rng):
    """Generate chains of edited copies of varying length, with similarities above and below any threshold."""
    texts = []
    for length in (1, 2, 3, 5, 7, 8, 9, 10, 12, 14, 18, 25, 40, 60, 120):
        versions = [random_words(rng, length, vocabulary=40)]
        for _ in range(14):
            edited = list(rng.choice(versions))
            position = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[position : position + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 2), vocabulary=40
            )
            versions.append(edited)
        texts += [
            rng.choice([str, str.upper])(rng.choice(" \n").join(words))
            for words in versions
        ]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def expected_groups(rows):
    ids, texts = zip(*sort_by_id(rows))
    shingle_sets = list(map(by_hand.shingles, texts))
    roots = by_hand.component_roots(len(ids), by_hand.links(shingle_sets))
    return [
        (ids[i], len(shingle_sets[i]), ids[root], i == root)
        for i, root in enumerate(roots)
    ]


def test_edge_case_rows_and_near_duplicate_chains_match_brute_force(spark, at_scale):
    rng = random.Random(1)
    borderline_rows = [
        (7000, "a b c d e f g h"),
        (7001, "a b c d e f g h i"),
        (7002, "É b"),
        (7003, "é b"),
    ]
    rows = make_near_duplicate_chains(rng) + make_edge_case_rows(rng) + borderline_rows
    expected = expected_groups(rows)
    assert {
        (7001, 5, 7000, False),
        (7003, 1, 7003, True),
        (None, 36, 9001, False),
    } <= set(expected)
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("threshold", "width", "subset_size", "boundary"),
    [("0.8", 5, 2, 20), ("0.5", 2, 3, 12), ("0.7", 3, 2, 1000)],
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, monkeypatch, threshold, width, subset_size, boundary
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    ids, texts = zip(*sorted(make_near_duplicate_chains(random.Random(boundary))))
    shingle_sets = [frozenset(by_hand.shingles(text, width)) for text in texts]
    canonical_ids = {}
    members = [
        (doc_id, canonical_ids.setdefault(shingles, doc_id))
        for doc_id, shingles in zip(ids, shingle_sets)
        if shingles
    ]
    expected_pairs = [
        (list(canonical_ids)[a], list(canonical_ids)[b])
        for a, b in by_hand.links(list(canonical_ids), threshold)
    ]

    docs = documents(spark, zip(ids, texts))
    pairs_df, duplicates_df = find_similar_pairs(
        docs, float(threshold), width, subset_size=subset_size, boundary=boundary
    )
    assert len(expected_pairs) > 50
    assert_same_rows(
        pairs_df,
        [
            (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
            for a, b in expected_pairs
        ],
    )
    assert_same_rows(
        duplicates_df,
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in members
            if doc_id != canonical_id
        ],
    )


def test_large_near_duplicate_group_needs_at_most_one_edge_per_member(spark):
    base = random_words(random.Random(2), 150)
    rows = [
        (n, " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    join = SetSimilarityJoin(with_keys(documents(spark, rows)), 0.8, 5)
    hub_edges = join.links_to_hubs()
    components = connected_components(hub_edges).toDF("key", "component")
    assert hub_edges.count() <= 1500
    assert as_tuples(components.groupBy("component").count().select("count")) == [
        (1500,)
    ]
    assert join.bridges(components).count() == 0


def test_components_are_exact_for_large_group_near_threshold(spark):
    rng, rows = random.Random(4), []
    base = random_words(rng, 300)
    for doc_id in range(2500):
        edit_positions = rng.sample(range(300), 5)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"e{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(base)
                ),
            )
        )
    shingle_sets = [by_hand.shingles(text) for _, text in rows]
    base_shingles = by_hand.shingles(" ".join(base))
    membership = np.array(
        [
            [shingle in shingles for shingle in base_shingles]
            for shingles in shingle_sets
        ],
        np.float32,
    )
    edges = np.argwhere(
        np.triu(9 * membership @ membership.T >= 4 * 2 * len(base_shingles), 1)
    )
    roots = by_hand.component_roots(len(rows), edges)
    assert 100 < len(set(roots)) < 2000 and len(edges) > 1000
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).select("doc_id", "component_id"),
        enumerate(roots),
    )


def test_size_boundary_is_chosen_by_cost(spark):
    # Each pair of short texts shares one rare word, while its other shared words appear in every short text,
    # so only subset enumeration can distinguish them cheaply.
    short_texts = [
        f"rare{n // 2} one two three own{n}"[: None if n % 2 else -len(f" own{n}")]
        for n in range(600)
    ]
    base = random_words(random.Random(3), 200)
    long_texts = [" ".join([*base, f"tail{n}"]) for n in range(20)]
    assert (
        4
        <= SetSimilarityJoin(
            with_keys(documents(spark, enumerate(short_texts + long_texts))), 0.8, 1
        ).boundary
        < 200
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "same words"),
        (2, "Same  WORDS"),
        (2, "Same  WORDS"),
        (4, None),
        (5, None),
        (4, "other words"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df,
        [(*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in rows[2:]],
    )


def test_frequent_features_are_reported_with_estimated_counts(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "SAMPLE_FRACTION", 0.25)
    monkeypatch.setattr(recurrence, "ENTRIES_PER_BUCKET", 100)
    features = {key: [-1, 1000 + key // 3, 5000 + key] for key in range(400)} | {
        400: [],
        401: [7, 7],
    }
    rows = [(key, " ".join(map(str, values))) for key, values in features.items()]
    texts_df = create_local_df(spark, rows, "key bigint, text string")

    def parse_features(chunk):
        token_lists = [text.split() for text in chunk.to_pylist()]
        return np.array(sum(token_lists, []), np.int64), np.array(
            list(map(len, token_lists))
        )

    counts = Counter(sum(features.values(), []))
    actual = recurrence.find_recurring_features(texts_df, parse_features).collect()
    estimate = max(count for row in actual for count in row.counts)
    assert 200 < estimate < 600 and len(actual) == len(features)
    for key, size, recurring, reported_counts in actual:
        assert size == len(features[key])
        assert recurring == sorted(
            (feature for feature in features[key] if counts[feature] > 1),
            key=counts.get,
        )
        assert reported_counts == [
            estimate if feature == -1 else counts[feature] for feature in recurring
        ]


def test_sample_documents_match_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    assert_same_rows(near_duplicate_groups(spark, medium_data), expected_groups(rows))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
