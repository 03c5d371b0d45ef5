"""Best-fit-decreasing packing of token pieces, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, as are sequences with the same layout (Krell, Kosec,
Perez and Fitzgibbon, 2021). The plan therefore allocates pieces in bulk, and its size depends only
on the capacity. Pieces are then assigned to the planned slots by their rank within each length.
"""

from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
)

from assentry.llm.ranks import explode_copies, with_rank
from assentry.llm.token_pieces import tokenize_and_split
from assentry.workspace import materialize

_PIECE_KEY = ("doc_id", "piece", "ids_crc32")


class SlotRange(NamedTuple):
    """A range of equal-length pieces assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def pack(
    docs: DataFrame,
    tokenizer: str | Path,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Split (doc_id, text) rows into token pieces and assign each a ``sequence_id`` and ``offset``.

    See ``tokenize_and_split`` for the other columns and the handling of null texts, long texts and
    duplicate rows. Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length
    pieces are assigned in a deterministic pseudo-random order. Empty input returns an empty result.
    """
    pieces = materialize(
        tokenize_and_split(docs, tokenizer, capacity, end_id, with_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())

    def create_broadcast_table(rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        return broadcast(
            docs.sparkSession.createDataFrame(pa.table(dict(zip(names, columns))))
        )

    length_counts = create_broadcast_table(list(histogram.items()), ("length", "size"))
    pieces_with_counts = _number_duplicate_pieces(pieces).join(length_counts, "length")
    key_cols = [col(name) for name in (*_PIECE_KEY, "copy")]
    return (
        with_rank(pieces_with_counts, "length", "size", key_cols)
        .join(
            create_broadcast_table(plan_slots(histogram, capacity), SlotRange._fields),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *pieces.drop("ids").columns,
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
            *["ids"] * with_ids,
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, offsets) training rows from packed pieces with token ids."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit-decreasing packing plan from a histogram of piece lengths.

    The plan size is bounded: each length splits at most two sequence ranges, and each range holds
    fewer than sqrt(2 * capacity) distinct lengths.
    """
    ranges_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    ranges_by_free_space[capacity].append(range(sum(histogram.values())))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if ranges_by_free_space[space]
            )
            available = ranges_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            allocated = available[: remaining // per_sequence]
            unallocated = available[remaining // per_sequence :]
            if unallocated:
                ranges_by_free_space[free_space].append(unallocated)
            ranges_by_free_space[free_space - per_sequence * length].append(allocated)
            end_rank = rank + per_sequence * len(allocated)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    end_rank,
                    allocated.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank = end_rank
    return plan


def _number_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Add a ``copy`` index to distinguish duplicate pieces. Shuffles token ids only if duplicates exist."""
    if pieces.groupBy(*_PIECE_KEY).count().filter("count > 1").isEmpty():
        return pieces.withColumn("copy", lit(None).cast("long"))
    return explode_copies(
        pieces.groupBy(*pieces.columns).agg(F.count("*").alias("copies"))
    )
