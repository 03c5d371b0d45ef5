"""Gap-weighted subsequence kernel for words (Lodhi et al., JMLR 2002), computed within a task.

Similarity is based on shared three-character subsequences, weighted to penalise gaps. This makes
it robust to character insertions and substitutions. Start-of-word and end-of-word markers count as
characters.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from assentry.llm.arrays import hash64, segment_ids, concat_ranges, find_runs

DECAY = 0.6
MAX_SPAN = 6
DEGREE = 3
_FEATURE_BITS = 44
_WORDS_PER_BATCH = 1024


class Landmarks:
    """Landmark words with an inverted index of their subsequences for kernel evaluation."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, features, weights = _extract_subsequence_features(self.words)
        order = np.argsort(features, kind="stable")
        self._starts, self._lengths = find_runs(features[order])
        self._features = pd.Index(features[order][self._starts])
        self._word = word_ids[order]
        self._weight = weights[order]

    def __len__(self) -> int:
        return len(self.words)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the normalised word-by-landmark kernel matrix, raised elementwise to ``DEGREE``.

        The exponent prevents many weak similarities in a sentence from summing to a strong match.
        """
        word_ids, features, weights = _extract_subsequence_features(words)
        indices = self._features.get_indexer(features)
        word_ids, weights, indices = (
            values[indices >= 0] for values in (word_ids, weights, indices)
        )
        lengths = self._lengths[indices]
        postings = concat_ranges(self._starts[indices], lengths)
        flat_indices = np.repeat(word_ids * len(self), lengths) + self._word[postings]
        products = np.repeat(weights, lengths) * self._weight[postings]
        cosines = np.bincount(flat_indices, products, len(words) * len(self)).astype(
            np.float32
        )
        return math.prod([cosines] * DEGREE).reshape(len(words), len(self))

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row batches to support any number of words."""
        for start in range(0, max(len(words), 1), _WORDS_PER_BATCH):
            yield self.kernel(words[start : start + _WORDS_PER_BATCH])

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix that projects landmark kernel values into feature space."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )


def _extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word IDs, features, weights) for distinct subsequences, L2-normalised per word."""
    delimited = "".join(f"\x02{word}\x03" for word in words)
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = segment_ids([len(word) + 2 for word in words]).astype(np.uint64)
    packed = []
    for second, third in combinations(range(1, MAX_SPAN), 2):
        pos = np.flatnonzero(word_ids[third:] == word_ids[:-third])
        features = hash64(
            code_points[pos] << 42
            | code_points[pos + second] << 21
            | code_points[pos + third]
        )
        packed.append(
            (word_ids[pos] << _FEATURE_BITS | features >> 64 - _FEATURE_BITS) << 4
            | third - 2
        )
    packed = np.sort(np.concatenate(packed)).view(np.int64)
    starts, _ = find_runs(packed >> 4)
    weights = np.add.reduceat((DECAY ** np.arange(MAX_SPAN))[packed & 15], starts)
    word_ids, features = np.divmod(packed[starts] >> 4, 1 << _FEATURE_BITS)
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
