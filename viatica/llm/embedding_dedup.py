"""Semantic deduplication using spherical k-means and blockwise cosine similarity (Abbas et al., 2023).

Each vector is assigned to its nearest few cells (k-means clusters) to find pairs across cell boundaries. A pair is
counted only in its first shared cell. Exact duplicates are collapsed beforehand. K-means would split a large group of
near-duplicates across many centroids, so similar centroids are merged and large cells are split into blocks instead.
A task compares two blocks and returns only link counts and a spanning forest, never the individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    transform,
)

from viatica.llm.documents import fingerprint, mark_component_representatives, with_keys
from viatica.llm.ragged import from_lists, concat_ranges, lengths_to_row_ids, to_lists
from viatica.operators.graphs import local_connected_components
from viatica.operators.joins import salted_join
from viatica.runtime import materialize

# Caps the centroid broadcast at 64 MiB, which also limits the number of cells.
MAX_CENTROID_VALUES = 2**24
_PRODUCTS_PER_BATCH = 2**22
_NO_CELL = 2**31 - 1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    probes: int = 5,
    training_rows_per_cell: int = 32,
    training_steps: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Two vectors are linked if they share one of their ``probes`` nearest cells and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts a row's direct links. ``component_id`` is the smallest
    ``vec_id`` in the connected component (nulls last), and ``kept`` marks one row with that ID per component.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite elements, or pairs with
    different dimensions. Duplicate rows are linked like any other identical vectors. Empty input returns no rows.

    Centroids are fitted on a sample of about ``training_rows_per_cell`` vectors each, then all vectors are assigned.
    By default, ``cells`` is chosen to balance the cost of cell assignment against that of pairwise comparison.
    """
    if not -1 <= threshold <= 1 or probes < 1:
        raise ValueError(
            "the threshold must be a cosine, and a vector must join at least one cell"
        )
    keyed = with_keys(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = keyed.select(
        "key", "row.embedding", fingerprint("row.embedding").alias("identity")
    )
    valid = valid.filter(is_finite & exists("embedding", lambda value: value != 0))
    deduplicated = valid.groupBy("identity", "embedding").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    distinct = materialize(deduplicated, "vectors")

    centroids = _fit_centroids(
        distinct, cells, probes, training_rows_per_cell, training_steps
    )
    assigned = _assign_cells(
        distinct,
        _deduplicate_centroids(centroids, min(threshold, threshold**2)),
        probes,
        threshold,
    )
    tiles = _tiles(materialize(assigned, "cells"), block_rows)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tile_groups = tiles.groupBy("cell", "dimensions", "row", "column")
    matches = materialize(
        tile_groups.applyInArrow(compare_tile, "key bigint, root bigint, links bigint"),
        "links",
    )

    degrees = matches.select("key", "links").union(
        distinct.select("key", col("copies") - 1)
    )
    degrees = (
        degrees.groupBy("key")
        .agg(F.sum("links").alias("n_links"))
        .join(distinct.select("key", "identity"), "key")
    )
    members = salted_join(
        valid.drop("embedding"), degrees.withColumnRenamed("key", "root"), ["identity"]
    )
    members = materialize(members.drop("identity"), "members")
    edges = (
        matches.select("root", "key")
        .union(members.select("root", "key"))
        .filter("root != key")
    )
    return (
        mark_component_representatives(keyed, edges.toDF("source", "target"), "vec_id")
        .join(members, "key", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            "component_id",
            "kept",
        )
    )


def _fit_centroids(
    vectors: DataFrame,
    cells: int | None,
    probes: int,
    rows_per_cell: int,
    max_iter: int,
) -> np.ndarray:
    """Fit k-means on vectors of the most common dimension and return unit-norm centroids, one per row."""
    dimension_counts = vectors.groupBy(size("embedding").alias("dimensions")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    cells = min(
        cells or round(probes * math.sqrt(num_vectors / 2)),
        num_vectors,
        MAX_CENTROID_VALUES // dimensions,
    )
    is_sampled = (
        pmod(col("identity.high"), lit(max(num_vectors, 1))) < cells * rows_per_cell
    )
    has_safe_norm = array_max(transform("embedding", F.abs)).between(1e-100, 1e100)
    sample = vectors.filter(
        is_sampled & (size("embedding") == dimensions) & has_safe_norm
    )
    if cells <= probes or dimensions == 1 or sample.isEmpty():
        return np.ones((1, 1), np.float32)
    kmeans = KMeans(
        k=cells,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=max_iter,
        seed=0,
        solver="block",
    )
    model = kmeans.fit(sample.select(array_to_vector("embedding").alias("features")))
    return np.array(model.clusterCenters(), np.float32)


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to any earlier centroid is at least ``threshold``."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(centroids))
    duplicate_masks = []
    for start in range(0, len(centroids), batch_size):
        is_similar = (
            centroids[start : start + batch_size] @ centroids[: start + batch_size].T
            >= threshold
        )
        duplicate_masks.append(np.tril(is_similar, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, probes: int, threshold: float
) -> DataFrame:
    """Add each vector's nearest ``cells``, using ``_NO_CELL`` for any outside a similarity margin of the nearest.

    If two linked vectors have different nearest cells, at least one has the other's cell within this margin.
    """
    margin = math.sqrt(2 - 2 * threshold) + 1e-3
    centroids_bc, probes = vectors.sparkSession.sparkContext.broadcast(centroids), min(
        probes, len(centroids)
    )
    step = max(1, _PRODUCTS_PER_BATCH // sum(centroids.shape))

    def nearest_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            matrix = _to_scaled_matrix(
                chunk["embedding"], centroids_bc.value.shape[1]
            ).astype(np.float32)
            scores = matrix @ centroids_bc.value.T
            tolerance = margin * np.linalg.norm(matrix, axis=1, keepdims=True)
            nearest = np.argpartition(scores, -probes, axis=1)[:, -probes:].astype(
                np.int32
            )
            too_far = (
                np.take_along_axis(scores, nearest, axis=1)
                < scores.max(axis=1, keepdims=True) - tolerance
            )
            nearest[too_far] = _NO_CELL
            yield chunk.append_column(
                "cells", to_lists(nearest.ravel(), np.full(len(chunk), probes))
            )

    df = vectors.select("key", "copies", "embedding")
    return df.mapInArrow(
        nearest_cells, df.withColumn("cells", lit([0])).schema.toNullable()
    )


def _tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile it belongs to. A tile pairs a ``row`` and a ``column`` block of one cell."""
    members = assigned.withColumn("cell", explode("cells")).filter(
        col("cell") != _NO_CELL
    )
    # Safe to broadcast: there is at most one row per centroid.
    block_counts = members.groupBy("cell").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    return (
        members.join(broadcast(block_counts), "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(key), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            *assigned.columns,
            "cell",
            "size(embedding) AS dimensions",
            "least(block, other) AS row",
            "greatest(block, other) AS column",
            "block <= other AS in_row",
            "block >= other AS in_column",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the ``key``, number of ``links`` and local component ``root`` of each linked vector in the tile."""
    vectors = _to_scaled_matrix(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    norms = np.linalg.norm(vectors, axis=1)
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_row", "in_column")
    )
    is_similar = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        >= threshold
    )
    row_idx, col_idx = np.nonzero(
        np.triu(is_similar, 1) if tile["row"][0] == tile["column"][0] else is_similar
    )
    src, dst = rows[row_idx], columns[col_idx]

    cells = from_lists(tile["cells"].combine_chunks())[0].reshape(len(tile), -1).T
    for earlier_cells in np.where(cells < tile["cell"][0].as_py(), cells, -1):
        already_counted = (earlier_cells[src] == cells[:, dst]).any(axis=0)
        src = src[~already_counted]
        dst = dst[~already_counted]

    degrees = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(tile)).astype(
        np.int64
    )
    roots = keys[local_connected_components(src, dst, len(tile))]
    return pa.table({"key": keys, "root": roots, "links": degrees}).filter(degrees > 0)


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return a float64 matrix truncated or padded to ``width``, with rows scaled exactly so squares cannot overflow."""
    values, lengths = from_lists(embeddings)
    if (lengths == width).all():
        matrix = values.astype(np.float64).reshape(-1, width)
    else:
        matrix = np.zeros((len(lengths), width))
        columns = concat_ranges(0, lengths)
        matrix[
            lengths_to_row_ids(lengths)[columns < width], columns[columns < width]
        ] = values[columns < width]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
