"""Connected components and PageRank using joins and aggregations, with reliable checkpoints."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from assentry.workspace import (
    cached,
    checkpoint,
    get_max_parallelism,
    materialize,
    session_settings,
    add_package_to_worker_path,
)

_EDGES_PER_TASK = 100_000
_STEPS_PER_CYCLE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node, treating (source, target) edges as undirected.

    ``component`` is the smallest node in the component. Each round contracts the graph by mapping
    every node to a representative: the node with the lowest hash among itself and its neighbours.
    Reseeding the hash each round keeps the number of rounds logarithmic, even for a long chain
    (Bögeholz, Brand and Todor, ICDE 2020). Once the remaining edges fit in a single task, that
    task computes their components locally.
    """
    edges = materialize(edges.select("source", "target"))
    contractions = []
    while edges.count() > _EDGES_PER_TASK:
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _relabel(
            _relabel(edges, "source", representatives), "target", representatives
        )
        edges = materialize(edges.filter(col("source") != col("target")).distinct())
    add_package_to_worker_path(edges.sparkSession)
    components = edges.coalesce(1).mapInArrow(
        _compute_components_locally, edges.toDF("node", "component").schema
    )
    if not contractions:
        return components
    while contractions:
        components = _relabel(contractions.pop(), "component", components)
    components = materialize(components)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return _relabel(components, "component", min_nodes)


def label_local_components(
    node_count: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component."""
    labels = np.arange(node_count)
    while (unmerged := labels[source] != labels[target]).any():
        source = labels[source[unmerged]]
        target = labels[target[unmerged]]
        np.minimum.at(labels, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as (node, score) from (node) rows and (source, target, weight) edges.

    Dangling nodes distribute their score uniformly, and the scores sum to 1. The L1 error is at
    most ``tolerance``.

    The scores are proportional to the solution of ``y = 1 + damping * inflow(y)``. Power iteration
    takes fourteen shuffles per digit of accuracy, so after each cycle the iterates are linearly
    combined to minimise the residual (reduced rank extrapolation). This needs only a 16 x 16 Gram
    matrix and saves about two thirds of the iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    links = checkpoint(
        edges.join(out_weights, "source")
        .select(col("source").alias("node"), "target", share)
        .union(nodes.select("node", "node", lit(0.0)))
    )
    link_count = links.count()
    estimate = nodes.select("node", lit(1.0).alias("y"))
    total = 1.0
    residual = math.inf
    with _prepare_score_join(links, link_count) as join_scores:
        while link_count and 2 * residual / (1 - damping) > tolerance:
            estimate, total, residual = _extrapolate(
                _run_power_iterations(estimate, join_scores)
            )
    return estimate.select("node", (col("y") / total).alias("score"))


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, component), choosing the lowest hash among each node and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    symmetric_edges = edges.union(edges.select("target", "source"))
    return symmetric_edges.groupBy(col("source").alias("node")).agg(
        F.min(least(*ranked_endpoints))["node"].alias("component")
    )


def _compute_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the connected components of a graph that fits in a single task."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes = (
            pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
            .unique()
            .sort()
        )
        source, target = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        labels = nodes.take(label_local_components(len(nodes), source, target))
        yield pa.record_batch({"node": nodes, "component": labels})


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


@contextmanager
def _prepare_score_join(
    links: DataFrame, link_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the links, and yield a function that joins them to node scores.

    Links are partitioned by source node, so each iteration needs one shuffle. The exception is a
    hub: a node with more links than an average partition. To avoid skew, its links are partitioned
    by target and its score is broadcast; there are always fewer hubs than partitions.
    """
    num_partitions = min(
        link_count // _EDGES_PER_TASK + 1, get_max_parallelism(links.sparkSession)
    )
    # All iterations have the same plan: fix the partition count, skip AQE and reuse generated code.
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    hubs = (
        links.groupBy("node")
        .count()
        .filter(col("count") * num_partitions > link_count)
        .collect()
    )
    is_hub = col("node").isin([hub.node for hub in hubs])
    with (
        session_settings(links.sparkSession, settings),
        cached(links.filter(~is_hub).repartition("node")) as non_hub_links,
        cached(links.filter(is_hub).repartition("target")) as hub_links,
    ):

        def join_scores(scores: DataFrame) -> DataFrame:
            joined = non_hub_links.join(scores.hint("shuffle_hash"), "node")
            if hubs:
                joined = joined.union(
                    hub_links.join(broadcast(scores.filter(is_hub)), "node")
                )
            return joined

        yield join_scores


def _run_power_iterations(
    estimate: DataFrame, join_scores: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run one cycle and return each node with its initial estimate y0 and iterates y1, y2, ..."""
    updated_score = (1 + F.sum(col("share") * col("y"))).alias("y")
    iterates = [estimate]
    for _ in range(_STEPS_PER_CYCLE):
        scores = (
            join_scores(iterates[-1])
            .groupBy(col("target").alias("node"))
            .agg(updated_score)
        )
        iterates.append(checkpoint(scores, eager=False))
    numbered = [
        iterate.withColumn("step", lit(i)) for i, iterate in enumerate(iterates)
    ]
    columns = [
        expr(f"max(y) FILTER (WHERE step = {i}) AS y{i}") for i in range(len(iterates))
    ]
    return checkpoint(reduce(DataFrame.union, numbered).groupBy("node").agg(*columns))


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best estimate from a cycle's iterates, its sum, and its relative residual.

    The last iterate is also a candidate, so the result is never worse than plain power iteration.
    """

    def weighted_sum(weights: np.ndarray, start: int) -> Column:
        return expr(
            " + ".join(f"{w:.17e} * y{i}" for i, w in enumerate(weights, start))
        )

    candidates = [np.eye(_STEPS_PER_CYCLE)[-1], _solve_extrapolation_weights(iterates)]
    aggregates = [
        struct(
            F.sum(F.abs(weighted_sum(w, 1) - weighted_sum(w, 0))),
            F.sum(weighted_sum(w, 1)),
        )
        for w in candidates
    ]
    results = list(iterates.agg(*aggregates).first())
    residual, total = best = min(results)
    estimate = weighted_sum(candidates[results.index(best)], 1)
    return iterates.select("node", estimate.alias("y")), total, residual / abs(total)


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the combined iterate deltas."""
    steps = range(_STEPS_PER_CYCLE)
    deltas = [expr(f"y{i + 1} - y{i}") for i in steps]
    dot_products = (
        iterates.select("*", posexplode(array(*deltas)).alias("step", "change"))
        .groupBy("step")
        .agg(*(F.sum(col("change") * delta) for delta in deltas))
    )
    gram = np.array([row[1:] for row in sorted(dot_products.collect())])
    norms = np.sqrt(np.diag(gram)) + 1e-100
    regularised_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(steps))
    weights = np.linalg.solve(regularised_gram, 1 / norms) / norms
    return weights / weights.sum()
