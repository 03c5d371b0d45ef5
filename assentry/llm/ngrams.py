"""Encoding of n-grams as 64-bit keys for any vocabulary size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from assentry.llm.arrays import GOLDEN_GAMMA, hash64
from assentry.llm.shards import pack, assign_shards, sum_by_key, unpack

_TOKEN_BITS = 21
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1


def key(*tokens: np.ndarray) -> np.ndarray:
    """Encode two or three tokens as one key: bit-packed if they fit, otherwise a negative hash."""
    keys = reduce(lambda acc, token: acc << _TOKEN_BITS | token, tokens)
    overflow_indices = np.flatnonzero(reduce(np.bitwise_or, tokens) >> _TOKEN_BITS)
    hashes = reduce(
        lambda acc, token: hash64(acc + token[overflow_indices].view(np.uint64)),
        tokens,
        GOLDEN_GAMMA,
    )
    keys[overflow_indices] = ~(hashes >> 1).view(np.int64)
    return keys


@dataclass(frozen=True)
class Trigrams:
    """Trigrams sorted by key. Hashed keys are negative and sort first; ``spelt`` stores their tokens."""

    keys: np.ndarray
    spelt: np.ndarray

    @classmethod
    def none(cls) -> Trigrams:
        return cls(np.zeros(0, np.int64), np.zeros((3, 0), np.int64))

    @classmethod
    def in_order(cls, *tokens: np.ndarray) -> tuple[Trigrams, np.ndarray]:
        """Return sorted trigrams built from three token columns, and their original row indices."""
        order = np.argsort(keys := key(*tokens))
        hashed_indices = order[: np.count_nonzero(keys < 0)]
        return (
            cls(keys[order], np.stack([token[hashed_indices] for token in tokens])),
            order,
        )

    @classmethod
    def unpack(cls, records: bytes) -> tuple[Trigrams, *tuple[np.ndarray, ...]]:
        """Deserialize the trigrams and any columns packed with them."""
        keys, encoded_tokens, hashes, *columns = unpack(records)
        tokens = encoded_tokens.astype(np.int64).reshape(3, -1) - 1
        tokens[tokens < 0] = hashes.view(np.int64)
        return cls(np.concatenate([key(*tokens), keys]), tokens), *columns

    def pack(self, *columns: np.ndarray) -> bytes:
        encoded_tokens = (np.maximum(self.spelt, -1) + 1).astype(np.uint32).ravel()
        hashes = self.spelt[self.spelt < 0].view(np.uint8)
        return pack(self.keys[self.spelt.shape[1] :], encoded_tokens, hashes, *columns)

    def __getitem__(self, indices: np.ndarray) -> Trigrams:
        """Return the trigrams at ``indices``, which must be in ascending order."""
        hashed_indices = indices[: np.searchsorted(indices, self.spelt.shape[1])]
        return Trigrams(self.keys[indices], self.spelt[:, hashed_indices])

    def tokens(self, position: int) -> np.ndarray:
        """Return each trigram's token at ``position`` (0, 1 or 2)."""
        tokens = self.keys >> (2 - position) * _TOKEN_BITS & _TOKEN_MASK
        tokens[: self.spelt.shape[1]] = self.spelt[position]
        return tokens

    def shards(self, n_shards: int) -> np.ndarray:
        """Assign shards by leading bigram. Bigrams ending in the same hashed token share a shard."""
        first, second = self.tokens(0), self.tokens(1)
        return assign_shards(np.where(second < 0, second, key(first, second)), n_shards)


def sum_by_trigram(
    parts: Iterable[tuple[Trigrams, np.ndarray]],
) -> tuple[Trigrams, np.ndarray]:
    """Merge (trigrams, values) parts and return the distinct trigrams with their summed values."""
    token_arrays = []

    def iter_columns() -> Iterator[list[np.ndarray]]:
        for trigrams, values in parts:
            token_arrays.append(trigrams.spelt)
            yield [trigrams.keys, values]

    keys, sums = sum_by_key(iter_columns())
    tokens = np.concatenate(token_arrays, axis=1)
    return (
        Trigrams(keys, tokens[:, np.unique(key(*tokens), return_index=True)[1]]),
        sums,
    )
