"""Item co-occurrence counts, computed without enumerating every combination in each basket."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from assentry.functions.columns import sum_columns
from assentry.operators.lookup import lookup_join
from assentry.workspace import materialize

_MAX_CELLS = 4_000_000


def compute_pair_weights(baskets: DataFrame, max_cells: int = _MAX_CELLS) -> DataFrame:
    """Aggregate (items, weight) baskets into (item_a, item_b, weight), with item_a < item_b.

    ``items`` is a set of strings. A basket of 500 items has 125,000 pairs, so pairs are not
    exploded into rows. Each task converts a batch of baskets to a basket-by-item matrix X and
    computes its counts as the product X'WX. Spark then sums these partial counts. Matrices are
    processed in chunks of at most ``max_cells`` cells, regardless of the number of items.
    """

    # Nested so that it is serialized with the task: executors need not install this package.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_items = pc.list_flatten(batch["items"])
            vocab = pc.unique(flat_items).sort()
            item_idx = pc.index_in(flat_items, vocab).to_numpy()
            basket_idx = pc.list_parent_indices(batch["items"]).to_numpy()
            weights = batch["weight"].to_numpy()
            chunk_size = max(1, max_cells // max(1, len(vocab)))
            for item_start in range(0, len(vocab), chunk_size):
                counts = 0.0
                for start in range(0, len(weights), chunk_size):
                    chunk_weights = weights[start : start + chunk_size, None]
                    chunk = slice(
                        *np.searchsorted(basket_idx, [start, start + chunk_size])
                    )
                    matrix = np.zeros((len(chunk_weights), len(vocab)))
                    matrix[basket_idx[chunk] - start, item_idx[chunk]] = 1.0
                    counts += (
                        matrix[:, item_start : item_start + chunk_size] * chunk_weights
                    ).T @ matrix
                a, b = np.nonzero(np.triu(counts, item_start + 1))
                yield pa.record_batch(
                    [
                        vocab.take(a + item_start),
                        vocab.take(b),
                        counts[a, b].astype(np.int64),
                    ],
                    names=["item_a", "item_b", "weight"],
                )

    return (
        baskets.select("items", "weight")
        .mapInArrow(count_pairs, "item_a string, item_b string, weight bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return (items, weight) for each itemset with weighted support of at least ``min_weight``.

    ``baskets`` has (items, weight) rows, where ``items`` is a sorted set of strings. Frequent
    itemsets are extended one item at a time, each tracking its distinct basket suffixes. The cost
    depends on the number of distinct baskets, not their weights. Spark's built-in FP-growth does
    not support weights.
    """
    prefixes = baskets.selectExpr(
        "slice(items, 1, 0) AS items", "items AS rest", "weight"
    )
    levels = []
    while True:
        candidates = materialize(
            prefixes.select("*", posexplode("rest"))
            .groupBy(
                array_append("items", col("col")).alias("items"),
                F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
            )
            .agg(*sum_columns("weight"))
        )
        frequent = (
            candidates.groupBy("items")
            .agg(*sum_columns("weight"))
            .filter(col("weight") >= min_weight)
        )
        levels.append(frequent)
        if candidates.isEmpty():
            return reduce(DataFrame.union, levels)
        prefixes = lookup_join(candidates, frequent.select("items"), ["items"])
