"""NumPy reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Mapping, Sequence

import numpy as np


def solve_page_rank(
    nodes: Sequence[str], weights: Mapping[tuple[str, str], int]
) -> dict[str, float]:
    """Compute PageRank with a damping factor of 0.85 by solving its linear system."""
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition_matrix,
                [0.15 / num_nodes] * num_nodes,
            ),
        )
    )


def compute_kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assign_nearest_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the label of the nearest cluster centroid for each point."""
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return unique_labels[
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ]


def find_best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 300) -> float:
    """Return the lowest cost Lloyd's algorithm reaches over ``num_runs`` random initializations."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(num_runs):
        centroids = rng.choice(points, k, replace=False)
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        while ((new_labels := assign_nearest_centroid(points, labels)) != labels).any():
            labels = new_labels
        costs.append(compute_kmeans_cost(points, labels))
    return min(costs)
