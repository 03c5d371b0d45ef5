"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018), within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assentry.llm.arrays import (
    GOLDEN_GAMMA,
    hash64,
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    hash_spans,
)
from assentry.llm.texts import DIGIT, ROW_BITS, TextBatch, spans

_SHINGLE_BITS = 64 - ROW_BITS
_POINTS_PER_BATCH = 8192


class ShingleBags(NamedTuple):
    """For some texts: each distinct shingle with its text's ``row`` and how often it occurs."""

    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    totals: np.ndarray

    def as_sets(self) -> list[bytes]:
        """Each bag with a shingle's occurrences told apart, so that bags overlap as sets do."""
        occurrence = concat_ranges(np.zeros_like(self.weight), self.weight).astype(
            np.uint64
        )
        elements = np.repeat(self.shingle, self.weight) + occurrence * GOLDEN_GAMMA
        return [
            part.tobytes() for part in np.split(elements, np.cumsum(self.totals)[:-1])
        ]


def build_shingle_bags(column: pa.Array, words: int) -> ShingleBags:
    """The runs of ``words`` words in each text of a small batch; a shorter text is one run.

    Words are runs of letters and digits, in lower case.
    """
    texts = TextBatch(column)
    start, end = spans(texts.kinds >= DIGIT)
    counts = texts.per_text(start)
    totals = np.maximum(counts - words + 1, counts > 0)
    row = segment_ids(totals)
    first = concat_ranges(offsets(counts)[:-1], totals)
    width = np.minimum(counts, words)[row]
    shingles = hash_spans(hash_spans(texts.points, start, end), first, first + width)
    keys = np.sort(row.astype(np.uint64) << _SHINGLE_BITS | shingles >> ROW_BITS)
    distinct, weight = find_runs(keys)
    return ShingleBags(
        row[distinct], hash64(keys[distinct] << ROW_BITS), weight, totals
    )


def compute_minhash_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """``size`` numbers a bag. Two bags agree in each with their weighted Jaccard similarity.

    Every unit of a shingle's weight is a level with a Poisson process of rate 1, whose points fall
    on random components; a component keeps the earliest point of the levels that the bag reaches.
    The levels form a tree. Its branches (0, 1], (1, 2], (2, 4], (4, 8], ... run as one process
    each, and a point descends to a single level by one random bit per halving, so a weight w costs
    log w processes. A process stops once it has passed the latest point in its signature.
    """
    branches = np.frexp(bags.weight - 1)[1] + 1
    owner = segment_ids(branches)
    depth = concat_ranges(np.zeros_like(branches), branches)
    below = (1 << depth) >> 1
    width = np.maximum(below, 1)
    reached = bags.weight[owner] - below
    row = bags.row[owner]
    state = bags.shingle[owner] ^ hash64(depth)
    clock = np.zeros(len(owner))

    earliest = np.full((len(bags.totals), size), np.inf)
    winners = np.zeros(earliest.shape, np.uint64)
    while len(row):
        steps = np.arange(1, 2 + _POINTS_PER_BATCH // len(row), dtype=np.uint64)
        states = state + steps[:, None] * GOLDEN_GAMMA
        points = hash64(states)
        waits = -np.log(((points >> 11) + 1) * 2.0**-53) / width
        times = clock + (np.cumsum(waits, axis=0) if len(steps) > 1 else waits)
        place = (hash64(points) >> 1).view(np.int64)
        counts = (place & (width - 1)) < reached
        cells = (row * size + ((place >> 32) * size >> 31))[counts]
        np.minimum.at(earliest.reshape(-1), cells, arrivals := times[counts])
        won = earliest.reshape(-1)[cells] == arrivals
        winners.reshape(-1)[cells[won]] = points[counts][won]
        going = np.flatnonzero(times[-1] < earliest.max(axis=1)[row])
        row = row[going]
        width = width[going]
        reached = reached[going]
        state, clock = states[-1, going], times[-1, going]
    return winners
