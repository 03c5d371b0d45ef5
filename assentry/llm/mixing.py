"""Weighted interleaving that keeps every source less than one block from its target share.

``pfair.build_schedule`` assigns a source and block to each slot using only the weights. Documents
are then joined to their slots by their rank within their source.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    first,
    isnotnull,
    lit,
    md5,
    struct,
    to_json,
    xxhash64,
)

from assentry.llm import pfair
from assentry.llm.ranks import explode_copies, with_rank
from assentry.operators.lookup import broadcast_if_small
from assentry.workspace import materialize

MAX_SOURCES = 1 << 18
_PRECISION = 10**9
Weights = Mapping[str | None, float]
SourceCounts = Mapping[str | None, int]


def schedule_documents(
    docs: DataFrame, weights: Weights | None = None, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each (doc_id, source) row a position in a mix of ``block_size``-document blocks.

    Returns doc_id, source, ``weight`` (the effective share), ``block`` (the block index within the
    source), ``release``, ``deadline``, ``slot``, ``position`` (the document's index in the mix,
    contiguous from 0) and ``selected``. The mix ends at the first slot whose source has no full
    block left; later documents are not selected and have null release, deadline, slot and position.

    ``weights`` are relative and default to ``compute_tempered_weights``. Sources without a weight
    are not selected, and those without a full block are ignored. Integers and simple fractions are
    exact and other weights are accurate to nine digits, regardless of source rarity or mix length.

    Null is treated as a separate source. Text is not used. Duplicate rows and rows with a null id
    are each scheduled, and deadline ties are broken by source name. Other columns are ignored, and
    empty input returns an empty result. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    if block_size < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "Blocks need a document, and weights must be finite and not negative"
        )
    rows = docs.select("doc_id", col("source").cast("string"))
    row_counts = _count_rows_by_source(rows)
    block_counts = {
        source: size // block_size
        for source, size in row_counts.items()
        if size >= block_size
    }
    weights = compute_tempered_weights(block_counts) if weights is None else weights
    active_sources = [source for source in block_counts if weights.get(source, 0) > 0]
    shares = dict(
        zip(
            active_sources,
            to_integer_shares([weights[source] for source in active_sources]),
        )
    )

    spark = docs.sparkSession
    sources = broadcast(_build_source_table(spark, row_counts, shares))
    slots = materialize(
        pfair.build_schedule(
            spark, list(shares.values()), _max_mix_length(block_counts, shares)
        )
    )
    unfilled_slots = slots.join(sources, "number").filter(
        f"block >= size div {block_size}"
    )
    if (end_slot := unfilled_slots.agg(F.min("slot")).first()[0]) is not None:
        slots = slots.filter(col("slot") < end_slot)

    rows = explode_copies(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")))
    rows = rows.join(sources, col("source").eqNullSafe(col("name")))
    return (
        with_rank(rows, "number", "size", [xxhash64(lit(seed), "doc_id"), col("copy")])
        .withColumn("block", expr(f"rank div {block_size}"))
        .join(slots, ["number", "block"], "left")
        .select(
            *("doc_id", "source", "weight", "block", "release", "deadline", "slot"),
            (col("slot") * block_size + col("rank") % block_size).alias("position"),
            isnotnull("slot").alias("selected"),
        )
    )


def mix(
    docs: DataFrame, weights: Weights | None = None, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``schedule_documents`` in mix order, preserving all columns.

    Only ids are scheduled. Full rows are shuffled only for the position join and the final sort.
    """
    key = struct("doc_id", xxhash64(col("source").cast("string"))).alias("key")
    scheduled = materialize(
        schedule_documents(docs, weights, block_size, seed).select(key, "position")
    )
    duplicate_keys = broadcast_if_small(
        materialize(scheduled.groupBy("key").count().filter("count > 1"))
    )
    selected = scheduled.dropna(subset="position")
    rows = docs.select(key, struct("*").alias("row"))
    positions = selected
    join_keys = ["key"]
    if not duplicate_keys.isEmpty():
        positions = _rank_duplicate_keys(
            selected, duplicate_keys, "position", col("position")
        )
        # JSON preserves field boundaries, and the cast preserves the microseconds that JSON drops.
        row_hash = md5(concat(to_json("row"), col("row").cast("string")))
        rows = _rank_duplicate_keys(rows, duplicate_keys, "row", row_hash)
        join_keys = ["key", "rank"]
    return (
        rows.join(broadcast_if_small(positions, selected), join_keys)
        .orderBy("position")
        .select("row.*")
    )


def compute_tempered_weights(
    block_counts: SourceCounts, exponent: float = 0.5
) -> Weights:
    """Return weights that fully use sources up to the average size and downsample larger ones.

    A source k times the average size is weighted as ``k ** exponent`` times the average. No weight
    exceeds its source's block count, so a tiny source does not end the mix early.
    """
    average = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: (
            count if count <= average else int(average * (count / average) ** exponent)
        )
        for source, count in block_counts.items()
    }


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to positive integers with the same proportions."""
    if all(isinstance(weight, int) for weight in weights):
        return list(weights)
    min_weight = Fraction(min(weights))
    ratios = [
        (Fraction(weight) / min_weight).limit_denominator(_PRECISION)
        for weight in weights
    ]
    scale = 1
    for ratio in ratios:
        scale = min(math.lcm(scale, ratio.denominator), _PRECISION)
    return [round(ratio * scale) for ratio in ratios]


def _rank_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, value_col: str, identity: Column
) -> DataFrame:
    """Add a ``rank`` that is unique per key to (key, value) rows, using the ``duplicate_keys`` counts."""
    unique_rows = df.join(duplicate_keys, "key", "anti").withColumn("rank", lit(0))
    duplicate_counts = (
        df.join(duplicate_keys, "key")
        .groupBy("key", "count", identity.alias("identity"))
        .agg(first(value_col).alias(value_col), F.count("*").alias("copies"))
    )
    ranked = with_rank(
        explode_copies(duplicate_counts), "key", "count", [col("identity"), col("copy")]
    )
    return unique_rows.unionByName(ranked.select(*unique_rows.columns))


def _count_rows_by_source(df: DataFrame) -> SourceCounts:
    row_counts = (
        df.groupBy("source").count().orderBy("source").limit(MAX_SOURCES + 1).collect()
    )
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(row_counts)


def _max_mix_length(block_counts: SourceCounts, shares: SourceCounts) -> int:
    """Return the number of slots until all blocks are used or the first missing block is overdue."""
    period = sum(shares.values())
    deadlines = [
        (block_counts[source] + 1) * period // share for source, share in shares.items()
    ]
    return min([sum(block_counts[source] for source in shares), *deadlines])


def _build_source_table(
    spark: SparkSession, row_counts: SourceCounts, shares: SourceCounts
) -> DataFrame:
    """Return (name, number, size, weight) for up to ``MAX_SOURCES`` sources, active sources first."""
    names = list({**shares, **row_counts})
    period = max(sum(shares.values()), 1)
    columns = {
        "name": pa.array(names, pa.string()),
        "number": pa.array(range(len(names)), pa.int64()),
        "size": pa.array([row_counts[name] for name in names], pa.int64()),
        "weight": pa.array(
            [shares.get(name, 0) / period for name in names], pa.float64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))
