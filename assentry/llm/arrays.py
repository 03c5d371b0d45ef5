"""Numpy idioms for the ragged arrays that a task works on: runs, ranges and hashes of spans."""

from functools import cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_POWER_CACHE_SIZE = 1 << 21


def hash64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each whole number, the same on every machine."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]`` that does not depend on where the span lies."""
    size = len(values) + 1
    powers, inverses = (
        _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
    )
    sums = np.zeros(size, np.uint64)
    np.multiply(values, powers[: size - 1], out=sums[1:])
    np.cumsum(sums, out=sums)
    return hash64((sums[end] - sums[start]) * inverses[start])


def concat_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``length`` of them, one range after the other."""
    return np.repeat(start - offsets(length)[:-1], length) + np.arange(length.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    edges = np.flatnonzero(changes)
    return edges[:-1], np.diff(edges)


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(size, GOLDEN_GAMMA)), np.cumprod(np.full(size, inverse))


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)
