import math

import numpy as np

from assentry.llm import queries
from assentry.llm.embedding_dedup import find_duplicate_vectors, spherical_k_means
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    reference_connected_components,
    read_table_as_dict,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, points, labels = map(np.array, zip(*rows))
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, component_ids[i], i == component_ids[i])
        for i, n in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def test_dense_clusters_exact_duplicates_and_chains_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("assentry.llm.embedding_dedup._BLOCK_VECTORS", 25)
    rng = np.random.default_rng(1)
    random_points = rng.normal(size=(600, 24))
    dense_cluster = random_points[0] + 0.12 * rng.normal(size=(300, 24))
    chain = [
        np.r_[math.cos(0.3 * step), math.sin(0.3 * step), np.zeros(22)]
        for step in range(8)
    ]
    points = [
        *random_points,
        *dense_cluster,
        *[dense_cluster[0]] * 200,
        *chain,
        7 * random_points[2],
    ]
    rows = [
        (vec_id, point.tolist(), int(vec_id % 9 == 1))
        for vec_id, point in enumerate(points)
    ]
    assert_same_rows(
        find_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA)),
        brute_force_dedup(rows),
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    rows = []
    for pair in range(2000):
        cosine = 0.9301 if pair % 2 else 0.9299
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, first.tolist(), 0), (2 * pair + 1, second.tolist(), 0)]
    duplicates = (
        find_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA))
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.n_links == 1 and row.vec_id // 2 % 2 for row in duplicates)
    assert len(duplicates) >= 0.97 * 2000


def test_handles_edge_case_rows(spark):
    valid_vector = [1.0, 2.0]
    huge_vector = [1e300, 2e300]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (1, valid_vector, None),
        (2, valid_vector, None),
        (None, valid_vector, 0),
        (3, [1.0, 2.0, 0.0], 0),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (5, valid_vector, 0),
        (5, valid_vector, 0),
        (4, huge_vector, 0),
        (7, [3.0], 0),
        (6, [1.0], 0),
    ]
    expected_duplicates = [(5, 2, 4, False)] * 2 + [
        (4, 2, 4, True),
        (7, 1, 6, False),
        (6, 1, 6, True),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(
        find_duplicate_vectors(vectors_df), expected_singletons + expected_duplicates
    )


def test_handles_empty_input(spark):
    assert find_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_k_means_recovers_orthogonal_centroids():
    points = np.tile(np.eye(3), (50, 1)) + np.random.default_rng(3).normal(
        0, 0.05, (150, 3)
    )
    centroids = spherical_k_means(
        points / np.linalg.norm(points, axis=1, keepdims=True), 3
    )
    assert np.allclose(centroids, np.eye(3), atol=0.03)


def test_sample_dataset_matches_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in read_table_as_dict(sample_dir, "embeddings").values()
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir), brute_force_dedup(rows)
    )
