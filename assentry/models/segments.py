"""Cluster domains by consent behaviour and time-of-day traffic pattern."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    substring,
    when,
    xxhash64,
)

from assentry.functions.columns import is_event_type
from assentry.operators.clean import clean_events
from assentry.schemas import CONSENT_GIVEN
from assentry.workspace import materialize

_EVENING_HOURS = [str(hour) for hour in range(18, 24)]
_FEATURES = ("consent_share", "accept_rate", "evening_share")
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4


def domain_features(raw: DataFrame, min_events: int = 20) -> DataFrame:
    """Return each domain's share of consented events, acceptance rate and evening traffic share."""
    consent = col("user_consent")
    is_evening = substring("datehour", -2, 2).isin(_EVENING_HOURS)
    return (
        clean_events(raw)
        .groupBy("domain")
        .agg(
            count("*").alias("events"),
            avg(consent).alias("consent_share"),
            coalesce(avg(when(is_event_type(CONSENT_GIVEN), consent)), lit(0.0)).alias(
                "accept_rate"
            ),
            avg(is_evening.cast("int")).alias("evening_share"),
        )
        .filter(col("events") >= min_events)
        .drop("events")
    )


def domain_segments(
    raw: DataFrame, num_segments: int = 4, num_inits: int = 20, seed_domains: int = 5000
) -> DataFrame:
    """Assign a ``segment`` to each domain with enough events, using k-means on its features.

    A single run can converge to a poor local optimum, so ``num_inits`` initialisations are tried on
    a hash-based sample of at most ``seed_domains`` domains. The result with the lowest inertia is
    then refined on all domains, with one aggregation per iteration.
    """
    domains = materialize(domain_features(raw))
    sample = (
        domains.orderBy(xxhash64("domain"))
        .limit(seed_domains)
        .select(*_FEATURES)
        .collect()
    )
    if not sample:
        return domains.withColumn("segment", lit(0))
    runs = (
        _fit_k_means(np.array(sample), num_segments, seed) for seed in range(num_inits)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    for _ in range(_MAX_ITERATIONS):
        previous = centroids.copy()
        for segment, *mean in (
            domains.groupBy(_nearest_centroid(previous)).avg(*_FEATURES).collect()
        ):
            centroids[segment] = mean
        if np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return domains.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of a domain's nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(_FEATURES, centroid))

    distances = array(*map(squared_distance, centroids.tolist()))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_k_means(points: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Run k-means once with k-means++ initialisation and return the inertia and centroids.

    Returns fewer than ``k`` centroids if there are fewer than ``k`` distinct points.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while (
        len(centroids) < k
        and (min_sq_dists := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
        )
    labels = None
    for _ in range(_MAX_ITERATIONS):
        if np.array_equal(
            labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            break
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return squared_distances(centroids).min(axis=1).sum(), centroids
