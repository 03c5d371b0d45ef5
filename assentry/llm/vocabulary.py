"""Encode texts as token sequences, using compact ids for frequent tokens and hashes for the rest."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from assentry.llm.arrays import offsets, concat_ranges, hash_spans
from assentry.llm.texts import DIGIT, TextBatch, map_texts, spans
from assentry.workspace import scratch_table

START, END = range(2)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens across a set of languages. Ids are never shared between languages.

    Ids are assigned first to every language's start marker, then to the end markers, then to tokens
    by descending frequency. An out-of-vocabulary (OOV) token gets a negative id derived from its
    hash and language.
    """

    languages: np.ndarray
    tokens: np.ndarray
    language_of: np.ndarray
    corpus_tokens: int

    def __len__(self) -> int:
        return len(self.language_of)

    def mark(self, marker_type: int, language: np.ndarray) -> np.ndarray:
        return marker_type * len(self.languages) + language

    def is_start(self, token_ids: np.ndarray) -> np.ndarray:
        return (token_ids >= 0) & (token_ids < len(self.languages))

    def language(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the language index of each token id, including OOV ids."""
        language = self.language_of[np.maximum(token_ids, 0)]
        language[token_ids < 0] = ~token_ids[token_ids < 0] % len(self.languages)
        return language

    def trigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return (row, first, second, third) arrays for the trigrams of (language, text) rows.

        Each text is padded with three start markers and one end marker. Texts in an unknown
        language produce no trigrams.
        """
        tokens, counts = _hash_tokens(batch)
        language = pd.Index(self.languages).get_indexer(batch["language"].to_numpy())
        token_ids = self._index.get_indexer(tokens)
        oov_idx = np.flatnonzero(token_ids < 0)
        token_ids += len(self) - len(self.tokens)
        token_ids[oov_idx] = self._hashed(
            tokens[oov_idx], np.repeat(language, counts)[oov_idx]
        )
        bounds = offsets(counts + 4)
        padded = np.repeat(self.mark(START, language), counts + 4)
        padded[concat_ranges(bounds[:-1] + 3, counts)] = token_ids
        padded[bounds[1:] - 1] = self.mark(END, language)
        rows = np.flatnonzero(language >= 0)
        idx = concat_ranges(bounds[rows], counts[rows] + 2)
        return (
            np.repeat(rows, counts[rows] + 2),
            padded[idx],
            padded[idx + 1],
            padded[idx + 2],
        )

    def _hashed(self, tokens: np.ndarray, language: np.ndarray) -> np.ndarray:
        num_languages = max(len(self.languages), 1)
        return ~(
            tokens % (np.iinfo(np.int64).max // num_languages) * num_languages
            + language
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


def build_vocabulary(texts: DataFrame, max_tokens: int) -> Vocabulary:
    """Count the tokens in all (language, text) rows and assign ids to the most frequent.

    Keeps at most ``max_tokens`` tokens. Tokens tied on frequency are all kept or all dropped.
    """

    def count_tokens(batch: pa.RecordBatch) -> dict:
        tokens, counts = _hash_tokens(batch)
        codes, unique_tokens = pd.factorize(tokens)
        language = np.empty(len(unique_tokens), np.int64)
        language[codes] = np.repeat(batch["language"].to_numpy(), counts)
        return {
            "language": language,
            "token": unique_tokens,
            "count": np.bincount(codes),
        }

    partial_counts = map_texts(
        texts, count_tokens, "language long, token long, count long"
    )
    total = F.sum("count").alias("count")
    with scratch_table(
        partial_counts.groupBy("language", "token").agg(total)
    ) as counts:
        top_tokens = counts.where(
            col("count") > _find_frequency_cutoff(counts, max_tokens)
        ).toArrow()
        language_totals = counts.groupBy("language").agg(total).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    language_totals = language_totals.sort_by("language")
    languages = language_totals["language"].to_numpy()
    token_languages = np.searchsorted(languages, top_tokens["language"].to_numpy())
    language_by_id = np.r_[np.tile(np.arange(len(languages)), 2), token_languages]
    return Vocabulary(
        languages=languages,
        tokens=top_tokens["token"].to_numpy(),
        language_of=language_by_id.astype(np.min_scalar_type(len(languages))),
        corpus_tokens=int(language_totals["count"].to_numpy().sum()),
    )


def _find_frequency_cutoff(counts: DataFrame, max_tokens: int) -> int:
    """Return the highest token frequency excluded by ``max_tokens``, or 0 if all tokens fit.

    The histogram is safe to collect: a corpus of n tokens has under sqrt(2n) distinct frequencies.
    """
    for freq, num_tokens in sorted(
        counts.groupBy("count").agg(count("*")).collect(), reverse=True
    ):
        if (max_tokens := max_tokens - num_tokens) < 0:
            return freq
    return 0


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-specific hash of each token and the token count per text.

    A token is a lowercased alphanumeric run or a run of symbols.
    """
    texts = TextBatch(batch["text"])
    start, end = spans(np.minimum(texts.kinds, DIGIT))
    counts = texts.per_text(start)
    hashes = hash_spans(texts.points, start, end).view(np.int64)
    return hashes ^ np.repeat(batch["language"].to_numpy(), counts), counts
