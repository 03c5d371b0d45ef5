"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity.

Exact duplicates are collapsed first. Each distinct vector is assigned to several nearest cells, so
that neighbours across a cell boundary are still compared, and a pair is counted only in its first
shared cell. Large cells are compared in tiles, which return counts and a spanning forest, not pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from assentry.llm.arrays import segment_ids, concat_ranges
from assentry.llm.samples import sample_bottom_k
from assentry.operators.graph import connected_components, label_local_components
from assentry.operators.lookup import lookup_join
from assentry.operators.tiles import compare_in_tiles
from assentry.workspace import materialize, scratch_table, add_package_to_worker_path

_BLOCK_VECTORS = 512
_DOT_PRODUCTS_PER_BATCH = 1 << 22
_SAMPLE_PER_CELL = 32
_VECTOR_KEY = ["key", "check"]
_CELL_KEY = ["label", "dimensions", "cell"]


def find_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    num_probes: int = 4,
    max_sample_values: int = 1 << 23,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if they share one of their ``num_probes``
    nearest cells and their cosine similarity, in double precision, is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and that vector is marked
    ``kept``. There are about sqrt(n) cells, where n is the vector count of the largest label.
    Centroids are fitted on a sample of at most ``max_sample_values`` scalar values; every vector
    is then assigned and compared.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a
    null or non-finite element. Duplicate rows are linked to each other. Other columns are
    ignored, and empty input produces an empty result.
    """
    keyed_df = vectors.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).withColumns(
        {
            name: when(_is_valid_vector(), xxhash64(lit(name), "label", "embedding"))
            for name in _VECTOR_KEY
        }
    )
    distinct_df = materialize(
        keyed_df.dropna(subset="key")
        .groupBy(*_VECTOR_KEY, "label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding"))
    )
    centroids = _fit_centroids(distinct_df, max_sample_values)
    with scratch_table(
        _assign_cells(distinct_df, centroids, num_probes)
    ) as assigned_df:
        matches_df = materialize(_compare_within_cells(assigned_df, threshold))
    components_df = connected_components(
        matches_df.selectExpr("node AS source", "leader AS target").distinct()
    )
    results_df = (
        distinct_df.select(*_VECTOR_KEY, "node", "copies")
        .join(
            matches_df.groupBy(*_VECTOR_KEY).agg(F.sum("links").alias("links")),
            _VECTOR_KEY,
            "left",
        )
        .join(components_df, "node", "left")
    )
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("component", "node", "vec_id")
    return keyed_df.join(results_df, _VECTOR_KEY, "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def spherical_k_means(
    points: np.ndarray, num_clusters: int, iterations: int = 10
) -> np.ndarray:
    """Fit unit centroids to shuffled unit ``points``, seeded with the first ``num_clusters``."""
    centroids = points[:num_clusters].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = _l2_normalize(sums[non_empty])
    return centroids


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _fit_centroids(distinct_df: DataFrame, max_sample_values: int) -> np.ndarray:
    group_sizes_df = distinct_df.groupBy("label", "dimensions").count()
    largest_group = group_sizes_df.orderBy(desc("count"), "dimensions").first()
    if largest_group is None:
        return np.ones((1, 1))
    num_cells = math.ceil(math.sqrt(largest_group["count"]))
    sample_size = max(
        min(
            num_cells * _SAMPLE_PER_CELL, max_sample_values // largest_group.dimensions
        ),
        1,
    )
    same_dim_df = distinct_df.filter(col("dimensions") == largest_group.dimensions)
    sample_df = sample_bottom_k(same_dim_df, "key", sample_size, same_dim_df.count())
    points = _to_normalized_matrix(
        sample_df.select("embedding").toArrow()["embedding"], largest_group.dimensions
    )
    return spherical_k_means(points, num_cells)


def _assign_cells(
    distinct_df: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    broadcast_centroids = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_normalized_matrix(
                batch["embedding"], broadcast_centroids.value.shape[1]
            )
            cells = _find_nearest_centroids(
                points, broadcast_centroids.value, num_probes
            )
            list_offsets = np.arange(len(cells) + 1) * cells.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(list_offsets, cells.ravel())
            )

    add_package_to_worker_path(distinct_df.sparkSession)
    schema = distinct_df.withColumn("cells", lit(None).cast("array<long>")).schema
    return distinct_df.mapInArrow(assign_partition, schema)


def _compare_within_cells(assigned_df: DataFrame, threshold: float) -> DataFrame:
    members_df = assigned_df.withColumn("cell", explode("cells"))
    block_counts_df = members_df.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / _BLOCK_VECTORS).alias("blocks")
    )
    return compare_in_tiles(
        lookup_join(members_df, block_counts_df, _CELL_KEY),
        _CELL_KEY,
        pmod("check", "blocks"),
        col("blocks"),
        partial(_find_edges_in_tile, threshold),
        "key long, check long, node long, links long, leader long",
    )


def _find_edges_in_tile(
    threshold: float, tile: pa.Table, second_block: int
) -> pa.Table:
    """Return each linked vector with its linked row count and local component representative."""
    points = _to_normalized_matrix(tile["embedding"], tile["dimensions"][0].as_py())
    is_similar = points[: second_block or None] @ points[second_block:].T >= threshold
    left, right = np.nonzero(is_similar if second_block else np.triu(is_similar, 1))
    right += second_block

    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    shares_earlier_cell = np.zeros(len(left), bool)
    for earlier_cells in np.where(cells < tile["cell"][0].as_py(), cells, -1).T:
        shares_earlier_cell |= (earlier_cells[left, None] == cells[right]).any(axis=1)
    left = left[~shares_earlier_cell]
    right = right[~shares_earlier_cell]

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    representatives = tile["node"].take(label_local_components(len(tile), left, right))
    members = tile.select([*_VECTOR_KEY, "node"]).append_column("links", [link_counts])
    return members.append_column("leader", representatives).filter(link_counts > 0)


def _to_normalized_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return L2-normalized float64 rows of width ``dimensions``.

    Shorter vectors are zero-padded; longer ones are summed by index modulo ``dimensions``.
    """
    column = pa.chunked_array(column).combine_chunks()
    lengths = column.value_lengths().to_numpy()
    flat_indices = (
        segment_ids(lengths) * dimensions
        + concat_ranges(np.zeros_like(lengths), lengths) % dimensions
    )
    values = np.bincount(
        flat_indices, column.flatten().to_numpy(), len(column) * dimensions
    )
    return _l2_normalize(values.reshape(-1, dimensions))


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest magnitude first to avoid overflow or underflow."""
    max_abs = np.abs(points).max(axis=1, keepdims=True)
    points = points / np.where(max_abs > 0, max_abs, 1)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    blocks = np.array_split(
        points, 1 + len(points) * len(centroids) // _DOT_PRODUCTS_PER_BATCH
    )
    nearest = [
        np.argpartition(block @ centroids.T, -k)[:, -k:].copy() for block in blocks
    ]
    return np.concatenate(nearest)
