"""Check that the generic operators match plain Spark or Python and keep partitions balanced on hot keys."""

import random
import string
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tests.support.comparing import as_tuples, assert_same_rows
from tests.support.textbook import components, edit_distance, reference_page_rank
from viatica.operators.graphs import connected_components, page_rank, shortest_paths
from viatica.operators.intervals import merge_intervals, overlapping_pairs
from viatica.operators.itemsets import frequent_itemsets
from viatica.operators.joins import HotKeys, salted_join
from viatica.operators.numbering import (
    PARTITION_ID_COLUMN,
    assign_dense_ids,
    materialize_sorted,
)
from viatica.operators.quantiles import exact_quantiles
from viatica.operators.similarity import find_candidate_pairs, find_similar_pairs
from viatica.operators.windows import (
    group_sum,
    latest,
    next_row,
    with_window_columns,
    previous_row,
    running_sum,
)
from viatica.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half of the keys are 0, a quarter are null, and most values are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 END AS key"
    return spark.range(0, 4000, 1, 16).selectExpr(
        "id", key_expr, "if(id % 1301 < 4, id, NULL) AS value"
    )


def largest_partition_share(df):
    sizes = Counter(as_tuples(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_native_join(spark, skewed, how, nulls_match):
    right_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (None, "null"), (5, "c"), (500, "d")],
        "key bigint, name string",
    )
    join_condition = (
        skewed.key.eqNullSafe(right_df.key)
        if nulls_match
        else skewed.key == right_df.key
    )
    expected_df = skewed.join(right_df, join_condition, how).drop(right_df.key)
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how, nulls_match=nulls_match),
        expected_df,
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key")
    right_df = spark.range(100).toDF("key")
    assert sorted(HotKeys(duplicates_df, ["key"]).pieces.values()) == [4, 9]
    assert largest_partition_share(duplicates_df.join(right_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(salted_join(duplicates_df, right_df, ["key"], "left"))
        < 0.35
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_window_functions(skewed, keys):
    value = col("value")
    functions = [
        running_sum(value),
        group_sum(value),
        latest(value),
        previous_row(value),
        next_row(value),
    ]
    actual_df = with_window_columns(
        skewed, keys, [desc("id")], **dict(zip("abcde", functions))
    )
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        F.sum(value).over(Window.partitionBy(*keys)),
        last(value, ignorenulls=True).over(window),
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
    )
    assert_same_rows(actual_df, expected_df)


def test_sort_spreads_duplicate_rows_across_partitions(skewed):
    sizes = Counter(
        as_tuples(
            materialize_sorted(skewed.select("key"), ["key"]).select(
                PARTITION_ID_COLUMN
            )
        )
    )
    assert max(sizes.values()) < 0.25 * sizes.total()


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_ordered_ids_do_not_depend_on_partitioning(skewed, partitions):
    numbered_df = assign_dense_ids(
        skewed.repartition(partitions), "number", start=10, order=[desc("id")]
    )
    assert_same_rows(
        numbered_df.select("number", "id"), [(4009 - n, n) for n in range(4000)]
    )


def test_unordered_ids_are_dense_despite_empty_partitions(skewed):
    numbered_df = assign_dense_ids(skewed.filter("id < 300 OR id >= 3800"), "number")
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 501))


def test_quantiles_match_numpy(skewed):
    df = skewed.selectExpr(
        "key", "CAST(id * id % 1009 / 100 AS decimal(10,2)) AS amount"
    )
    groups = {}
    for key, amount in as_tuples(df):
        groups.setdefault(key, []).append(amount)
    expected = [
        (
            key,
            len(group),
            sorted(group)[(len(group) - 1) * 9 // 10],
            np.quantile(np.array(group, float), 0.9).item(),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "amount", high=0.9).select(
            "key", "size", "high.*"
        ),
        expected,
    )


def test_overlapping_pairs_handles_short_and_very_long_intervals(spark):
    rng, intervals = random.Random(1), []
    for interval_id in range(150):
        start = date(2025, 1, 1) + timedelta(
            rng.choice([rng.randrange(90), rng.randrange(-9000, 9000)])
        )
        duration = timedelta(rng.choice([0, 0, 1, 7, 8, 30, 4095, 4096, 2_000_000]))
        intervals.append((interval_id % 3 // 2, interval_id, start, start + duration))
    df = create_local_df(
        spark, intervals, "owner int, number int, first date, last date"
    )
    pairs_df = overlapping_pairs(df, ["owner"], "first", "last", "number").select(
        "earlier.number", "later.number"
    )
    same_owner_pairs = [(a, b) for a, b in combinations(intervals, 2) if a[0] == b[0]]
    expected = [
        (a[1], b[1]) for a, b in same_owner_pairs if max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert_same_rows(map(sorted, as_tuples(pairs_df)), expected)


def test_merge_intervals_ignores_session_dst_transitions(spark, daylight_saving):
    start_times = [datetime(2025, 3, 9, 1, 45), datetime(2025, 11, 2, 1, 45)]
    timestamps = [
        start + timedelta(minutes=offset)
        for start in start_times
        for offset in (0, 30, 80)
    ]
    df = create_local_df(
        spark,
        [(0, ts, ts, 1) for ts in timestamps],
        "key int, a timestamp_ntz, b timestamp_ntz, n bigint",
    )
    merged = sorted(
        as_tuples(merge_intervals(df, ["key"], "a", "b", timedelta(minutes=30), ["n"]))
    )
    assert [interval[-1] for interval in merged] == [2, 1, 2, 1]


def test_similar_pairs_match_brute_force_edit_distance(spark):
    rng = random.Random(2)
    texts = {
        "".join(letters)
        for length in range(7)
        for letters in product("a𝄞", repeat=length)
    }
    for length in range(5, 32):
        text = "".join(rng.choices("abcd", k=length))
        for _ in range(9):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é"])
                + text[position + rng.randrange(2) :]
            )
            texts.add(text)
    # These strings differ only in their first two segments, so their signature becomes a hot key and is split.
    texts |= {
        "".join(rng.choices("abcd", k=rng.randint(4, 8))) + " of one family"
        for _ in range(400)
    }
    rows = [(i % 11 == 0, text) for i, text in enumerate(sorted(texts))]
    expected = [
        (*a, b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
        and abs(len(a[1]) - len(b[1])) <= 2
        and edit_distance(a[1], b[1]) <= 2
    ]
    pairs_df = find_similar_pairs(
        create_local_df(spark, rows + rows[:50], "block boolean, text string"),
        ["block"],
        "text",
    )
    assert_same_rows(pairs_df, expected)


def test_shared_surname_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(3)
    names = sorted(
        {"".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(20_000)}
    )
    df = create_local_df(
        spark,
        [("number", f"{name} DA SILVA SANTOS") for name in names],
        "tax string, name string",
    )
    candidates_df = find_candidate_pairs(df, ["tax"], "name")
    assert candidates_df.count() < len(names) ** 2 / 2 / 1000

    # Names within two edits share at least six of their eight letters, so only those pairs need an edit distance check.
    vectors = np.array(
        [
            [name.count(c) > n for c in string.ascii_uppercase for n in range(8)]
            for name in names
        ],
        "f4",
    )
    indices = (
        (a, b)
        for a in range(0, len(names), 1000)
        for b in np.argwhere(vectors[a : a + 1000] @ vectors.T >= 6)
    )
    pairs = (
        (names[offset + row], names[column])
        for offset, (row, column) in indices
        if offset + row < column
    )
    expected = [pair for pair in pairs if edit_distance(*pair) <= 2]
    assert expected
    assert_same_rows(
        find_similar_pairs(df, ["tax"], "name").selectExpr(
            "left(source, 8)", "left(target, 8)"
        ),
        expected,
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(2000, 2000), (2002, 2001)]
    )
    groups = {}
    for node, component in as_tuples(
        connected_components(create_local_df(spark, edges, "source int, target int"))
    ):
        groups.setdefault(component, []).append(node)
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("dead_ends", [{}, {(2, 8): 4, (3, 9): 1}])
def test_page_rank_with_and_without_dangling_nodes(spark, dead_ends):
    weights = {(1, 2): 3, (2, 3): 1, (3, 1): 2, (1, 3): 1, (7, 1): 5} | dead_ends
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges_df = create_local_df(spark, edges, "source int, target int, weight bigint")
    assert_same_rows(
        page_rank(edges_df, iterations=3), reference_page_rank(weights, iterations=3)
    )


def test_shortest_paths_prefer_lower_cost_then_fewer_hops(spark):
    edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (0, 3, 9),
        (0, 2, 2),
        (3, 0, 1),
        (5, 0, 1),
    ]
    edges_df = create_local_df(spark, edges, "source int, target int, cost int")
    origin_df = create_local_df(spark, [(0,)], "node int")
    expected = [
        (node, Decimal(cost), hops)
        for node, cost, hops in [(0, 0, 0), (1, 1, 1), (2, 2, 1), (3, 3, 2)]
    ]
    assert_same_rows(shortest_paths(edges_df, origin_df, "decimal(10,0)"), expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    baskets = [
        (n, rng.sample("abcdefghij", rng.randrange(1, 7)), rng.randrange(1, 3))
        for n in range(60)
    ]
    itemset_dfs = frequent_itemsets(
        create_local_df(spark, baskets, "basket int, items array<string>, weight int"),
        5,
        max_size=3,
    )
    for size, itemset_df in enumerate(itemset_dfs, 1):
        support = Counter()
        for _, items, weight in baskets:
            support.update(dict.fromkeys(combinations(sorted(items), size), weight))
        assert_same_rows(
            itemset_df,
            [(list(subset), count) for subset, count in support.items() if count >= 5],
        )
