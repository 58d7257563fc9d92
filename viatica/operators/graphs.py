"""Graph algorithms on edge lists with ``source`` and ``target`` columns. A node can be any comparable value.

Iterations are materialized to shared storage, which truncates lineage and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, min_by, struct, xxhash64

from viatica.operators.joins import HotKeys, salted_join
from viatica.runtime import get_broadcast_threshold, materialize, estimate_source_bytes

# Bounds the memory a task needs to compute connected components locally.
_EDGES_PER_CHUNK = 1_000_000
_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a representative node.

    Uses randomized contraction: nodes are merged into the neighbour with the lowest random priority until no edges
    remain. This takes a logarithmic number of iterations regardless of diameter (Bögeholz, Brand and Todor,
    ICDE 2020). Each task merges all nodes connected by its local edges, which usually saves most of those iterations.
    """
    remaining_edges = materialize(edges.select("source", "target").distinct(), "edges")
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(
            materialize(
                _merge_neighbours(remaining_edges, seed=len(mappings)), "components"
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, mappings[-1]), "edges"
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    relabeled = edges
    for endpoint in ("source", "target"):
        relabeled = salted_join(
            relabeled,
            components.toDF(endpoint, "component"),
            [endpoint],
            hot=HotKeys(edges, [endpoint]),
        )
        relabeled = relabeled.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        relabeled.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-priority node reachable within any single chunk of edges."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
                yield _merge_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _merge_chunk(pa.Table.from_batches(chunk))

    priorities = [
        xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_priority")
        for endpoint in ("source", "target")
    ]
    schema = edges.selectExpr(
        "source AS node", "source AS component", "0L AS priority"
    ).schema.toNullable()
    candidates = edges.select("*", *priorities).mapInArrow(merge_partition, schema)
    return candidates.groupBy("node").agg(
        min_by("component", "priority").alias("component")
    )


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in the chunk to the lowest-priority node in its local component."""

    def concat_endpoint_columns(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            edges[f"source{suffix}"].chunks + edges[f"target{suffix}"].chunks
        )

    encoded = concat_endpoint_columns("").dictionary_encode()
    nodes = encoded.dictionary
    endpoint_indices = encoded.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[endpoint_indices] = concat_endpoint_columns("_priority").to_numpy()
    priority_order = np.argsort(priority)
    sources, targets = np.split(np.argsort(priority_order)[endpoint_indices], 2)

    roots = priority_order[local_connected_components(sources, targets, len(nodes))]
    columns = {
        "node": nodes.take(priority_order),
        "component": nodes.take(roots),
        "priority": priority[roots],
    }
    return pa.record_batch(columns)


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the lowest node id in their component, in memory within one task."""
    root = np.arange(num_nodes)
    while (root[sources] != root[targets]).any():
        np.minimum.at(
            root,
            np.maximum(root[sources], root[targets]),
            np.minimum(root[sources], root[targets]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``edges`` should be materialized, with one row per edge and a positive ``weight``. Initial scores are uniform.

    A dangling node (one with no outgoing edges) distributes its score across all nodes. This is modelled with a
    virtual pool node, which receives whatever any dangling node receives and contributes to every node. Each
    iteration then needs one join and one aggregation, with no global sum. The pool's node id is null.
    """
    unpivot_expr = "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    weight_sums = [F.sum(name).alias(name) for name in ("weight_in", "weight_out")]
    nodes = materialize(
        edges.selectExpr(unpivot_expr).groupBy("node").agg(*weight_sums), "nodes"
    )
    uniform_score = 1 / max(nodes.count(), 1)

    contributions = materialize(
        _rank_contributions(edges, nodes, damping, uniform_score), "flows"
    )
    hot_keys = HotKeys(contributions, ["source"])
    # Repeated endpoints compress well, so contributions look small on disk. Without a hint, Spark would broadcast them.
    join_hint = (
        "broadcast"
        if estimate_source_bytes(nodes) <= get_broadcast_threshold(edges.sparkSession)
        else "merge"
    )
    scores = _add_dangling_pool_rows(
        nodes.withColumn("score", lit(uniform_score)), "score"
    )
    scores = scores.groupBy("node").agg(F.sum("score").alias("score"))
    for iteration in range(1, iterations + 1):
        source_scores = scores.toDF("source", "held").hint(join_hint)
        joined = salted_join(
            contributions, source_scores, ["source"], hot=hot_keys, nulls_match=True
        )
        scores = joined.groupBy("node").agg(expr("sum(base + share * held) AS score"))
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "node")


def _rank_contributions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Return each ``source``'s per-iteration contribution to a ``node``: a ``base`` plus a ``share`` of its score."""
    out_weights = nodes.select("node", "weight_out")
    from_edges = salted_join(
        edges, out_weights.toDF("source", "total"), ["source"]
    ).select(
        "source",
        col("target").alias("node"),
        (damping * col("weight") / col("total")).alias("share"),
        lit(0.0).alias("base"),
    )
    from_pool = out_weights.withColumns(
        {
            "source": lit(None),
            "share": lit(damping * uniform_score),
            "base": lit((1 - damping) * uniform_score),
        }
    )
    return _add_dangling_pool_rows(
        salted_join(from_edges, out_weights, ["node"]).unionByName(from_pool),
        "share",
        "base",
    )


def _add_dangling_pool_rows(df: DataFrame, *amounts: str) -> DataFrame:
    """Copy dangling nodes' rows to the pool node, and add a row of zero ``amounts`` so the pool always exists."""
    receivers = explode(expr("if(weight_out = 0, array(node, NULL), array(node))"))
    zero_row = df.sparkSession.range(1).select(
        *(lit(0.0).alias(name) for name in amounts)
    )
    return df.withColumn("node", receivers).unionByName(
        zero_row, allowMissingColumns=True
    )


def shortest_paths(edges: DataFrame, origins: DataFrame, cost_type: str) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its minimum total ``cost``, breaking ties by ``hops``.

    ``edges`` should be materialized and have a non-negative ``cost``. Each iteration relaxes only the edges of nodes
    that improved in the previous one, and iteration continues until convergence.
    """
    initial = struct(
        lit(0).cast(cost_type).alias("cost"),
        lit(0).alias("hops"),
        lit(True).alias("improved"),
    )
    paths = materialize(origins.select("node", initial.alias("path")), "paths")
    new_path = expr(
        f"struct(CAST(path.cost + cost AS {cost_type}) AS cost, path.hops + 1 AS hops, true AS improved)"
    )
    hot_keys = HotKeys(edges, ["source"])
    while not (frontier := paths.filter("path.improved")).isEmpty():
        extended = salted_join(
            edges, frontier.toDF("source", "path"), ["source"], hot=hot_keys
        ).select("target", new_path)
        existing = paths.select(
            "node", col("path").withField("improved", lit(False)).alias("path")
        )
        paths = materialize(
            existing.union(extended).groupBy("node").agg(F.min("path").alias("path")),
            "paths",
        )
    return paths.select("node", "path.cost", "path.hops")
