"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels (Gaertner et al., ICML 2002),
approximated with the Nystroem method using landmark words. A sentence's margin is therefore a sum
of per-word contributions, so scoring needs one lookup per distinct word. A text's score is computed
from its two highest sentence margins.

Labels may apply to sentences or to longer texts, so training uses multiple-instance learning
(Andrews, Tsochantaridis and Hofmann, NIPS 2002). All sentences in a clean text are negative. In a
toxic text only the highest-scoring sentences are positive, and they are reselected each iteration.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from assentry.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    hash_spans,
)
from assentry.llm.samples import sample_bottom_k
from assentry.llm.string_kernel import Landmarks
from assentry.llm.texts import (
    DIGIT,
    SPACE,
    SYMBOL,
    TextBatch,
    map_texts,
    split_batches,
    spans,
)

_MAX_SENTENCE_WORDS = 24
_MAX_WORD_LENGTH = 32
_STEM_LENGTH = 5
_ITERATIONS = 5
_EXAMPLES_PER_TEXT = 3
_CLEAN_MARGIN = -1.0
_REMEMBERED_WORDS = 1 << 21
# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


class Sentences(NamedTuple):
    """Tokenised texts stored as flat arrays.

    ``tokens`` holds indices into ``words``, ``lengths`` the word count per sentence, and ``counts``
    the sentence count per text.
    """

    words: list[str]
    tokens: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with a logistic calibration that maps a text's top two margins to a score."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    curve: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def scores(self, column: pa.Array) -> np.ndarray:
        texts, start, end, hashes, lengths, counts = _tokenize(column)
        keys, values = self._memory
        slots = (hashes % _REMEMBERED_WORDS).view(np.int64)
        word_scores = values[slots]
        misses = np.flatnonzero(keys[slots] != hashes)
        words, codes = _deduplicate_words(
            texts, start[misses], end[misses], hashes[misses]
        )
        blocks = self.landmarks.kernel_blocks(words)
        word_scores[misses] = np.concatenate(
            [(block * self.weights).sum(1) for block in blocks]
        )[codes]
        keys[slots[misses]], values[slots[misses]] = hashes[misses], word_scores[misses]
        margins = self.bias + np.bincount(
            segment_ids(lengths), word_scores, len(lengths)
        )
        return _sigmoid(_top_margin_features(margins, counts) @ self.curve)

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of word scores, keyed by hash. Collisions evict the older entry."""
        return np.zeros(_REMEMBERED_WORDS, np.uint64), np.zeros(_REMEMBERED_WORDS)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 1500,
    max_characters: int = 5_000_000,
    num_landmarks: int = 384,
    cost: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the (doc_id, text) rows that have a (doc_id, toxic) label.

    Texts may be single sentences or longer. Each class is sampled down to at most ``max_rows`` rows
    and ``max_characters`` total characters. Null labels are ignored, and an id with conflicting
    labels is treated as toxic. If either class has no words, the model predicts a constant: the
    fraction of toxic labels, or nearly 0 if there are none.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "semi")
    class_counts = {False: 0, True: 0} | dict(labels.groupBy("toxic").count().collect())
    labels = labels.withColumn("draw", xxhash64("doc_id"))
    class_samples = [
        sample_bottom_k(labels.where(col("toxic") == label), "draw", max_rows, total)
        for label, total in class_counts.items()
    ]
    sample = _collect_sample_texts(
        class_samples[0].union(class_samples[1]), docs, max_characters
    )
    sentences = _build_sentences(sample)
    toxic = sample["toxic"].to_numpy().astype(bool)
    if len(set(toxic[sentences.counts > 0])) < 2:
        odds = (class_counts[True] + 1e-6) / (class_counts[False] + 1e-3)
        return ToxicityModel(
            Landmarks([]), np.zeros(0), 0.0, np.array([0, 0, np.log(odds)])
        )

    log_odds = _compute_toxic_log_odds(sentences, toxic)
    landmarks = _choose_landmarks(sentences, log_odds, num_landmarks)
    weights, bias, margins = _fit_svm(sentences, toxic, log_odds, landmarks, cost)
    coefs = _fit_logistic_regression(
        _top_margin_features(margins, sentences.counts), toxic
    )
    # Correct the intercept, since toxic rows are heavily oversampled relative to the corpus.
    coefs[-1] += np.log(
        class_counts[True] / class_counts[False] * np.sum(~toxic) / np.sum(toxic)
    )
    return ToxicityModel(landmarks, weights, bias, coefs)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each (doc_id, text) row, scoring the whole text from 0 to 1.

    Null and empty texts score as clean, and identical texts get identical scores. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.scores(batch["text"]),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(texts, score_batch, "doc_id long, score double")


def _collect_sample_texts(
    sampled_df: DataFrame, docs: DataFrame, max_characters: int
) -> pa.Table:
    sampled_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    sampled_df = sampled_df.where(length("text") <= max_characters).distinct()
    running_length = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy("draw", "text")
    )
    sample = (
        sampled_df.withColumn("so_far", running_length)
        .where(col("so_far") <= max_characters)
        .toArrow()
    )
    return sample.sort_by([("toxic", "ascending"), ("so_far", "ascending")])


def _tokenize(column: pa.Array) -> tuple[TextBatch, *tuple[np.ndarray, ...]]:
    """Return normalised texts, word spans, word hashes, words per sentence and sentences per text.

    Strips symbols from words, decodes leetspeak digits, merges runs of three or more single letters
    into one word, and splits very long sentences. Words are deduplicated within each sentence so
    that repeating a harmless word cannot inflate the margin.
    """
    texts = TextBatch(column)
    digits = np.flatnonzero(texts.kinds == DIGIT)
    for digit, letter in _LEETSPEAK_MAP.items():
        texts.points[digits[texts.points[digits] == ord(digit)]] = ord(letter)
    symbols = np.flatnonzero(texts.kinds == SYMBOL)
    after_terminator = symbols[np.isin(texts.points[symbols], list(b".!?"))] + 1
    texts.points[after_terminator[texts.kinds[after_terminator] == SPACE]] = ord("\n")
    texts.delete(symbols)
    start, end = spans(texts.kinds != SPACE)
    is_single = end - start == 1
    merge_mask = (
        is_single[:-1]
        & is_single[1:]
        & (np.diff(start) == 2)
        & (texts.points[end[:-1]] == ord(" "))
    )
    merge_mask &= np.r_[False, merge_mask][:-1] | np.r_[merge_mask, False][1:]
    if merge_mask.any():
        texts.delete(end[:-1][merge_mask])
        start, end = spans(texts.kinds != SPACE)
    start, end = _split_long_spans(start, end)
    first_word = np.unique(
        np.searchsorted(start, np.flatnonzero(texts.points == ord("\n")))
    )
    first_word = np.flatnonzero(
        concat_ranges(np.zeros_like(first_word[1:]), np.diff(first_word))
        % _MAX_SENTENCE_WORDS
        == 0
    )
    hashes = hash_spans(texts.points, start, end)
    sentence_ids = segment_ids(np.diff(first_word, append=len(start)))
    keep_mask = ~pd.Index(hashes + sentence_ids.astype(np.uint64)).duplicated()
    lengths = np.bincount(sentence_ids[keep_mask])
    counts = texts.per_text(start[first_word])
    return texts, start[keep_mask], end[keep_mask], hashes[keep_mask], lengths, counts


def _split_long_spans(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans longer than ``_MAX_WORD_LENGTH`` into chunks with 50% overlap."""
    stride = _MAX_WORD_LENGTH // 2
    num_chunks = np.maximum((end - start - 1) // stride, 1)
    chunk_starts = np.repeat(start, num_chunks) + stride * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    return chunk_starts, np.minimum(
        chunk_starts + _MAX_WORD_LENGTH, np.repeat(end, num_chunks)
    )


def _deduplicate_words(
    texts: TextBatch, start: np.ndarray, end: np.ndarray, hashes: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the distinct words in the spans and each span's index into that list."""
    codes, unique_hashes = pd.factorize(hashes)
    span_idx = np.empty(len(unique_hashes), np.int64)
    span_idx[codes] = np.arange(len(codes))
    decoded = texts.points.tobytes().decode("utf-32-le")
    return [
        decoded[a:b] for a, b in zip(start[span_idx].tolist(), end[span_idx].tolist())
    ], codes


def _build_sentences(sample: pa.Table) -> Sentences:
    vocab, parts = {}, [(np.zeros(0, np.int64),) * 3]
    for batch in split_batches(sample.to_batches()):
        texts, start, end, hashes, lengths, counts = _tokenize(batch["text"])
        words, codes = _deduplicate_words(texts, start, end, hashes)
        word_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in words], np.int64
        )
        parts.append((word_ids[codes], lengths, counts))
    return Sentences(list(vocab), *map(np.concatenate, zip(*parts)))


def _compute_toxic_log_odds(sentences: Sentences, toxic: np.ndarray) -> np.ndarray:
    """Return each word's smoothed log odds of toxicity, averaged with those of its stem."""
    token_text_ids = np.repeat(segment_ids(sentences.counts), sentences.lengths)

    def compute_log_odds(terms: list[str]) -> np.ndarray:
        codes = pd.factorize(np.array(terms, object))[0]
        num_terms = len(terms)
        pair_keys = np.sort(token_text_ids * num_terms + codes[sentences.tokens])
        text_ids, term_ids = np.divmod(pair_keys[find_runs(pair_keys)[0]], num_terms)
        toxic_rate = toxic[text_ids].mean()
        toxic_freq, clean_freq = (
            np.bincount(term_ids, mask[text_ids], num_terms) for mask in (toxic, ~toxic)
        )
        return np.log(
            (toxic_freq / toxic_rate + 4) / (clean_freq / (1 - toxic_rate) + 4)
        )[codes]

    stems = [word[:_STEM_LENGTH] for word in sentences.words]
    return (compute_log_odds(sentences.words) + compute_log_odds(stems)) / 2


def _choose_landmarks(
    sentences: Sentences, log_odds: np.ndarray, count: int
) -> Landmarks:
    """Select the most toxic words and the frequent benign words that resemble them."""
    words = np.array(sentences.words, object)
    toxic_ids = np.argsort(-log_odds, kind="stable")[: count * 2 // 3]
    freqs = np.bincount(sentences.tokens) * (log_odds < 0.5)
    freqs[toxic_ids] = 0
    common_ids = np.argsort(-freqs, kind="stable")[
        : min(50 * count, np.count_nonzero(freqs))
    ]
    blocks = Landmarks(words[toxic_ids]).kernel_blocks(words[common_ids])
    similarity = np.concatenate([block @ log_odds[toxic_ids] for block in blocks])
    benign_ids = common_ids[
        np.argsort(-similarity * np.log1p(freqs[common_ids]), kind="stable")
    ]
    return Landmarks(words[np.r_[toxic_ids, benign_ids][:count]])


def _fit_svm(
    sentences: Sentences,
    toxic: np.ndarray,
    log_odds: np.ndarray,
    landmarks: Landmarks,
    cost: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the SVM and return the landmark weights, the bias and every sentence's margin.

    Each iteration adds the highest-scoring sentence of each clean text as a hard negative. The
    remaining sentences lie outside the margin and would not affect the fit.
    """
    kernels = np.empty((len(sentences.words), len(landmarks)), np.float16)
    offset = 0
    for block in landmarks.kernel_blocks(sentences.words):
        kernels[offset : (offset := offset + len(block))] = block
    blocks = np.array_split(kernels, 1 + len(kernels) // 1024)
    whitening = landmarks.whitening()
    starts = offsets(sentences.lengths)[:-1]
    text_ids = segment_ids(sentences.counts)

    def build_features(indices: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(indices), len(landmarks)), np.float32)
        for position in range(_MAX_SENTENCE_WORDS):
            active_rows = np.flatnonzero(sentences.lengths[indices] > position)
            sums[active_rows] += kernels[
                sentences.tokens[starts[indices[active_rows]] + position]
            ]
        return np.c_[sums @ whitening, np.ones(len(indices))]

    margins = np.maximum.reduceat(log_odds[sentences.tokens], starts) - 2
    is_clean = np.zeros(len(text_ids), bool)
    for _ in range(_ITERATIONS):
        ranks = _rank_sentences_by_margin(margins, sentences.counts)
        is_clean |= ~toxic[text_ids] & (ranks == 0)
        is_toxic = toxic[text_ids] & (
            (ranks == 0) | (margins > 0) & (ranks < _EXAMPLES_PER_TEXT)
        )
        train_idx = np.flatnonzero(is_clean | is_toxic)
        coefs = _solve_linear_svm(
            build_features(train_idx), np.where(is_toxic[train_idx], 1.0, -1.0), cost
        )
        weights, bias = whitening @ coefs[:-1], float(coefs[-1])
        word_scores = np.concatenate(
            [block @ weights.astype(np.float32) for block in blocks]
        )
        margins = bias + np.add.reduceat(
            word_scores[sentences.tokens].astype(float), starts
        )
    return weights, bias, margins


def _solve_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using Newton steps on the support vectors."""
    is_support = np.ones(len(labels), bool)
    for _ in range(20):
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(features.shape[1]) / (
            2 * cost
        )
        coefs = np.linalg.solve(hessian, support_vectors.T @ labels[is_support])
        if np.array_equal(is_support, is_support := labels * (features @ coefs) < 1):
            break
    return coefs


def _rank_sentences_by_margin(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each sentence's zero-based rank within its text, by descending margin."""
    ranks = np.empty(len(margins), np.int64)
    ranks[np.lexsort((-margins, segment_ids(counts)))] = concat_ranges(
        np.zeros_like(counts), counts
    )
    return ranks


def _top_margin_features(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's top two margins, padded with ``_CLEAN_MARGIN``, and an intercept term."""
    features = np.tile([_CLEAN_MARGIN, _CLEAN_MARGIN, 1], (len(counts), 1))
    ranks = _rank_sentences_by_margin(margins, counts)
    features[segment_ids(counts)[ranks < 2], ranks[ranks < 2]] = margins[ranks < 2]
    return features


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression. A small L2 penalty keeps coefficients finite on separable data."""
    coefs = np.zeros(3)
    penalty = np.diag([0.5, 0.5, 0.01])
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        coefs -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ coefs
        )
    return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
