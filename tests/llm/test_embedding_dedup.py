import math

import numpy as np

from tests.llm import by_hand
from tests.llm.corpora import documents
from tests.support.comparing import assert_same_rows, read_rows
from viatica.llm.embedding_dedup import find_near_duplicate_vectors
from viatica.llm.queries import embedding_groups

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_groups(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    roots = by_hand.component_roots(len(vectors), zip(*np.nonzero(adjacency)))
    return [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in enumerate(roots)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals, noise = unit(rng.normal(size=(2, 2000, 64)))
    orthogonal = unit(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = rng.uniform(0.88, 0.92, (2000, 1))
    vectors = np.vstack(
        [originals, 3 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    actual = sorted(
        find_near_duplicate_vectors(
            documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ).collect()
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_groups(vectors))
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.95 * expected_degrees.sum()


def test_cell_partitioning_does_not_split_large_duplicate_group(spark):
    rng = np.random.default_rng(3)
    group = rng.normal(size=64) + 0.1 * rng.normal(size=(1500, 64))
    vectors = np.vstack([group, rng.normal(size=(3000, 64))])
    expected = [
        (n, 1499, 0, n == 0) if n < 1500 else (n, 0, n, True) for n in range(4500)
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ),
        expected,
    )


def test_skewed_cell_is_split_into_blocks_without_double_counting_pairs(
    spark, at_scale
):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(150, 16))
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:5], [cluster[0]] * 100, rng.normal(size=(100, 16))]
        )
    )
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    # Each vector probes three of the five cells, so every pair shares at least one cell.
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, cells=5, probes=3, block_rows=40),
        brute_force_groups(vectors),
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    chain_rows = [(20 + n, [math.cos(0.4 * n), math.sin(0.4 * n)]) for n in range(3)]
    other_rows = [
        (30, [-1e300, 0.0]),
        (30, [-1e300, 0.0]),
        (None, [-1e-300, 0.0]),
        (31, [1.0, 0.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 31]]
    expected += [(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False)]
    expected += [(30, 2, 30, True), (30, 2, 30, False), (None, 2, 30, False)]
    vectors_df = documents(
        spark, [*enumerate(invalid_vectors), *chain_rows, *other_rows], VECTORS_SCHEMA
    )
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)


def test_sample_embeddings_match_brute_force(spark, medium_data):
    rows = sorted(read_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"])
    assert_same_rows(
        embedding_groups(spark, medium_data),
        brute_force_groups(np.array([row["embedding"] for row in rows])),
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(documents(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
