"""Near-duplicate detection using BagMinHash LSH and exact multiset overlap.

Exact duplicates are collapsed first. Texts that share a signature band are candidates, and all
candidates are resolved in two steps. Each bucket member is first compared with the bucket's pivot,
which connects a large group of duplicates in linear time. Buckets that are still not connected are
then compared in tiles, skipping pairs within their largest cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    md5,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from assentry.llm.arrays import hash64, offsets, hash_spans
from assentry.llm.bag_minhash import build_shingle_bags, compute_minhash_signatures
from assentry.llm.texts import map_texts
from assentry.operators.graph import connected_components
from assentry.operators.lookup import broadcast_if_small, lookup_join
from assentry.operators.tiles import compare_in_tiles
from assentry.workspace import materialize, scratch_table

_BLOCK_TEXTS = 256
_SHINGLES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for candidate generation.

    With the defaults, the false negative rate for a pair at the threshold is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster (doc_id, text) rows and return (doc_id, class_id, kept) for each document.

    Texts are connected if they are identical or the weighted Jaccard similarity of their shingle
    bags meets the threshold, ignoring case and punctuation. ``class_id`` is the lowest id in the
    connected component, and that document is marked ``kept``.

    Null text is treated as empty, and a text without words only matches identical texts. Texts are
    never truncated. Rows with the same id count as one document, using the text with the lowest
    MD5. Rows with a null id and other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text", _text_digest()).dropna(
        subset="doc_id"
    )
    signatures = materialize(
        _deduplicate_by_key(_compute_lsh_buckets(texts, config), "doc_id", "digest")
    )
    distinct_texts = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    members = materialize(_find_shared_buckets(signatures, distinct_texts))
    with scratch_table(
        _build_candidate_bags(texts, members, distinct_texts, config)
    ) as bags:
        pivot_edges = materialize(_find_pivot_edges(members, bags, config.threshold))
        unresolved = _find_unresolved_members(
            members, connected_components(pivot_edges)
        )
        clusters = connected_components(
            pivot_edges.union(_find_edges_in_tiles(unresolved, bags, config.threshold))
        )
    cluster_by_digest = distinct_texts.join(clusters, "node", "left").select(
        "digest", coalesce("component", "node").alias("class_id")
    )
    return signatures.join(cluster_by_digest, "digest").select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, preserving all columns. Rows with a null id pass through unchanged."""
    duplicate_ids = (
        find_duplicate_clusters(docs, config).where(~col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", _text_digest(), struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    deduplicated = _deduplicate_by_key(rows, "doc_id", "digest").join(
        duplicate_ids, "doc_id", "anti"
    )
    return deduplicated.select("row.*").union(docs.where(isnull("doc_id")))


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the first row per key. Each task reduces a key to one row before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (doc_id, digest, size, buckets) with each text's shingle count and band hashes."""

    def compute_band_hashes(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        signatures = compute_minhash_signatures(
            bags, config.bands * config.band_size
        ).ravel()
        band_starts = np.arange(0, len(signatures), config.band_size)
        band_ids = np.arange(len(band_starts)) % config.bands
        buckets = hash_spans(
            signatures, band_starts, band_starts + config.band_size
        ) ^ hash64(band_ids)
        list_offsets = np.arange(len(batch) + 1) * config.bands
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": bags.totals,
            "buckets": pa.ListArray.from_arrays(list_offsets, buckets.view(np.int64)),
        }

    return map_texts(
        texts,
        compute_band_hashes,
        "doc_id long, digest binary, size long, buckets array<long>",
    )


def _find_shared_buckets(signatures: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return (bucket, node, size, pivot) for the non-pivot members of each bucket.

    The pivot is the text with the most exact duplicates, since it is likely the original.
    """
    entries = (
        signatures.where("size > 0")
        .join(distinct_texts.drop("digest"), col("doc_id") == col("node"))
        .select(explode("buckets").alias("bucket"), "node", "size", "copies")
    )
    # Encode the ordering (copy count, then hash) in a single long so Spark can use hash aggregation.
    pivot_priority = shiftleft(log2("copies").cast("long"), 56) + shiftrightunsigned(
        xxhash64("node"), 8
    )
    pivots = (
        entries.groupBy("bucket")
        .agg(max_by("node", pivot_priority).alias("pivot"), count("*").alias("texts"))
        .where("texts > 1")
    )
    members = lookup_join(entries, pivots, ["bucket"]).where("node != pivot")
    return members.select("bucket", "node", "size", "pivot")


def _build_candidate_bags(
    texts: DataFrame,
    members: DataFrame,
    distinct_texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return (node, bag), recomputing shingles only for texts that share a bucket."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        return {"node": batch["doc_id"], "bag": bags.as_sets()}

    nodes = members.select(explode(array("node", "pivot")).alias("node")).distinct()
    candidate_keys = distinct_texts.join(nodes, "node").select(
        col("node").alias("doc_id"), "digest"
    )
    candidate_keys = broadcast_if_small(materialize(candidate_keys))
    candidates = texts.join(candidate_keys, ["doc_id", "digest"], "semi").select(
        "doc_id", "text"
    )
    return map_texts(candidates.distinct(), shingle_batch, "node long, bag binary")


def _is_similar(
    overlap: np.ndarray, total_size: np.ndarray, threshold: float
) -> np.ndarray:
    return overlap / (total_size - overlap) >= threshold


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches):
        for batch in batches:
            overlap, total_size = np.zeros((2, len(batch)), np.int64)
            for row, pair in enumerate(zip(batch["bag"], batch["pivot_bag"])):
                merged = np.sort(
                    np.frombuffer(pair[0].as_py() + pair[1].as_py(), np.uint64)
                )
                overlap[row], total_size[row] = np.count_nonzero(
                    merged[1:] == merged[:-1]
                ), len(merged)
            edges = batch.select(["node", "pivot"]).rename_columns(["source", "target"])
            yield edges.filter(_is_similar(overlap, total_size, threshold))

    # Join on the pivot last, when rows are wide enough for Spark to detect and split skewed partitions.
    pairs = members.select("node", "pivot").distinct().join(bags, "node")
    pairs = pairs.join(bags.toDF("pivot", "pivot_bag"), "pivot")
    return pairs.mapInArrow(verify_pairs, "source long, target long")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets with their block and number of partner blocks.

    A bucket's largest cluster is assigned to the last blocks, which are not compared with each
    other. Buckets with identical members are deduplicated.
    """
    members = materialize(
        members.join(components, "node", "left").select(
            "bucket", "node", "size", coalesce("component", "node").alias("component")
        )
    )
    load = greatest(
        lit(1 / _BLOCK_TEXTS), least(col("size") / _SHINGLES_PER_BLOCK, lit(1))
    )
    clusters = members.groupBy("bucket", "component").agg(
        F.sum(load.cast("decimal(8, 7)")).alias("load"),
        bit_xor(xxhash64("node")).alias("contents"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("load", "component")).component.alias("main"),
        ceil(F.max("load")).cast("long").alias("main_blocks"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("other_blocks"),
        bit_xor("contents").alias("contents"),
    )
    buckets = _deduplicate_by_key(
        buckets.where("other_blocks > 0"), "contents", "bucket"
    )
    is_main = col("component") == col("main")
    node_hash = xxhash64("node")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    return members.join(buckets, "bucket").select(
        "bucket",
        "node",
        "component",
        when(is_main, other_blocks + pmod(node_hash, main_blocks))
        .otherwise(pmod(node_hash, other_blocks))
        .alias("block"),
        when(is_main, other_blocks)
        .otherwise(other_blocks + main_blocks)
        .alias("partners"),
    )


def _find_edges_in_tiles(
    unresolved: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    return compare_in_tiles(
        unresolved.join(bags, "node"),
        ["bucket"],
        col("block"),
        col("partners"),
        partial(_connect_clusters, threshold),
        "source long, target long",
    ).distinct()


def _connect_clusters(threshold: float, tile: pa.Table, second_block: int) -> pa.Table:
    """Return spanning forest edges between the clusters connected by similar texts in the tile."""
    bags = [np.frombuffer(bag, np.uint64) for bag in tile["bag"].to_pylist()]
    sizes = np.array([len(bag) for bag in bags])
    bag_offsets = offsets(sizes)
    codes, unique_shingles = pd.factorize(np.concatenate(bags))
    cluster_ids = tile["component"].to_numpy().copy()
    edges = []
    in_current_bag = np.zeros(len(unique_shingles), np.int32)
    for row in range(second_block or len(bags) - 1):
        start = second_block or row + 1
        if (cluster_ids[start:] == cluster_ids[row]).all():
            continue
        row_codes = codes[bag_offsets[row] : bag_offsets[row + 1]]
        in_current_bag[row_codes] = 1
        is_shared = in_current_bag[codes[bag_offsets[start] :]]
        in_current_bag[row_codes] = 0
        overlap = np.add.reduceat(is_shared, bag_offsets[start:-1] - bag_offsets[start])
        is_match = _is_similar(overlap, sizes[row] + sizes[start:], threshold)
        for other_id in set(cluster_ids[start:][is_match]) - {cluster_ids[row]}:
            edges.append((cluster_ids[row], other_id))
            cluster_ids[cluster_ids == other_id] = cluster_ids[row]
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})
