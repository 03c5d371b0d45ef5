"""Language identification using averaged subword embeddings (Joulin et al., EACL 2017).

The character n-grams of a text's words are hashed into an embedding table. The mean embedding goes
through a linear layer and a softmax, and both layers are trained by stochastic gradient descent.
Held-out passages are used to calibrate the confidence and set the rejection thresholds.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    substr,
    xxhash64,
)

from assentry.llm.arrays import offsets, segment_ids, concat_ranges, hash_spans
from assentry.llm.texts import LETTER, TextBatch, map_texts, split_batches, spans
from assentry.operators.lookup import broadcast_if_small

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = (2, 3, 4, 5)
_NUM_BUCKETS = 1 << 19
_EMBEDDING_DIM = 16
_PASSAGE_LENGTHS = (12, 40, 300)
_MIN_STEPS = 5000
_LEARNING_RATE = 20.0
# Each embedding receives only a small fraction of the gradient, so the output layer uses a lower rate.
_OUTPUT_LEARNING_RATE = 0.001


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier over hashed character n-grams.

    ``head @ table`` gives each bucket's logits, followed by a flag for buckets seen in training.
    Logits are scaled by ``sharpness * n_grams ** growth``, as longer texts give stronger evidence.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    head: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def evidence(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, fraction of n-grams seen in training, and n-gram count."""
        code_points, start, end, word_counts = _words(column)
        word_ids, unique_hashes = pd.factorize(hash_spans(code_points, start, end))
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        word_indices, buckets = _hash_char_ngrams(
            code_points, start[unique_indices], end[unique_indices]
        )
        row_indices = segment_ids(word_counts)

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                row_indices,
                np.bincount(word_indices, values, len(unique_hashes))[word_ids],
                len(word_counts),
            )

        n_grams = sum_per_text(None)
        sums = self.head @ np.stack(
            [sum_per_text(weights[buckets]) for weights in self.table]
        )
        averages = (sums / np.maximum(n_grams, 1)).T
        return averages[:, :-1], averages[:, -1], n_grams

    def probabilities(self, logits: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        length = np.clip(n_grams, 1, max(_PASSAGE_LENGTHS) * len(_NGRAM_SIZES))
        return _softmax(logits * (self.sharpness * length**self.growth)[:, None])


def train(
    docs: DataFrame,
    max_documents: int = 6000,
    epochs: int = 3,
    target_precision: float = 0.995,
    seed: int = 0,
) -> LanguageClassifier:
    """Fit a classifier on passages from (text, lang) rows with a language and at least one letter.

    At most ``max_documents`` texts are sampled, roughly balanced across languages, and each yields
    three passages of up to 300 characters at random offsets. Every fifth text per language is
    held out for calibration, where accepted predictions must reach ``target_precision``.
    """
    sample = _sample_passages(docs, max_documents, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rank_in_language = pd.Series(labels).groupby(labels).cumcount().to_numpy() // len(
        _PASSAGE_LENGTHS
    )
    held_out = rank_in_language % 5 == 4
    examples = _featurize_passages(sample.filter(~held_out))
    embeddings, output_weights = _fit_sgd(
        examples, labels[~held_out], len(languages), epochs, seed
    )
    if len(languages) <= _EMBEDDING_DIM:
        table = output_weights @ embeddings.T
        output_weights = np.eye(len(languages))
    else:
        table = embeddings.T
    head = np.zeros(np.add(output_weights.shape, 1))
    head[:-1, :-1], head[-1, -1] = output_weights, 1
    model = LanguageClassifier(
        tuple(languages), np.vstack([table, embeddings.any(axis=1)]), head
    )
    if not held_out.any():
        return model
    return _calibrate(
        model, sample.filter(held_out), labels[held_out], target_precision
    )


def predict_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) for each (doc_id, text) row, using the full text.

    ``score`` is the calibrated probability of the most likely language; ties go to the first by
    name. ``rejected`` flags low-confidence predictions and out-of-distribution texts. A text that
    is null or has no letters is labelled ``und`` with score 0, as is every text if the model has
    no languages. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        model = broadcast_model.value
        logits, coverage, n_grams = model.evidence(batch["text"])
        has_letters = batch["readable"].to_numpy(zero_copy_only=False)[:, None]
        scores = np.pad(
            model.probabilities(logits, n_grams) * has_letters, ((0, 0), (1, 0))
        )
        score = scores.max(axis=1)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                scores.argmax(axis=1)
            ),
            "score": score,
            "rejected": (score < model.min_score) | (coverage < model.min_familiarity),
        }

    has_letters = coalesce(col("text").rlike(_LETTER_PATTERN), lit(False)).alias(
        "readable"
    )
    texts_df = docs.select(col("doc_id").cast("long"), "text", has_letters)
    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_texts(texts_df, predict_batch, schema)


def _sample_passages(docs: DataFrame, max_documents: int, seed: int) -> pa.Table:
    """Sample (lang, text) passages in a deterministic order, grouped by document."""
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    lang_counts_df = broadcast_if_small(labelled_df.groupBy("lang").count())
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 52))

    def extract_passage(length: int):
        num_starts = greatest(F.length("text") - length + 1, lit(1))
        start = pmod(xxhash64(sample_hash, lit(length)), num_starts).cast("int") + 1
        return substr("text", start, lit(length))

    # A uniform hash scaled by the language's row count approximates the text's rank in that language.
    approx_rank = sample_hash / 2.0**52 * col("count")
    sampled_df = (
        labelled_df.where(col("text").rlike(_LETTER_PATTERN))
        .join(lang_counts_df, "lang")
        .where(approx_rank <= max_documents)
        .select(
            approx_rank.alias("rank"),
            "lang",
            array(*map(extract_passage, _PASSAGE_LENGTHS)).alias("texts"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_documents)
    )
    return sampled_df.select("lang", explode("texts").alias("text")).toArrow()


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Return code points (non-letters as spaces), word starts and ends, and word counts per text."""
    texts = TextBatch(column)
    is_letter = texts.kinds == LETTER
    start, end = spans(is_letter)
    return (
        np.where(is_letter, texts.points, ord(" ")),
        start,
        end,
        texts.per_text(start),
    )


def _hash_char_ngrams(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, hash bucket) for each n-gram of each space-padded word, in word order."""
    sizes = np.array(_NGRAM_SIZES)
    counts = np.maximum((end - start + 3)[:, None] - sizes, 0)
    ngram_starts = concat_ranges(np.repeat(start - 1, len(sizes)), counts.ravel())
    ngram_ends = ngram_starts + np.repeat(np.tile(sizes, len(start)), counts.ravel())
    buckets = hash_spans(code_points, ngram_starts, ngram_ends) & (_NUM_BUCKETS - 1)
    return segment_ids(counts.sum(axis=1)), buckets.view(np.int64)


def _featurize_passages(passages: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct n-gram buckets and their relative frequencies for each passage."""
    examples = []
    for batch in split_batches(passages.to_batches()):
        code_points, start, end, word_counts = _words(batch["text"])
        word_indices, batch_buckets = _hash_char_ngrams(code_points, start, end)
        for passage_buckets in np.split(
            batch_buckets, np.searchsorted(word_indices, offsets(word_counts)[1:-1])
        ):
            buckets, bucket_counts = np.unique(passage_buckets, return_counts=True)
            examples.append(
                (
                    buckets,
                    (bucket_counts / max(len(passage_buckets), 1)).astype(np.float32),
                )
            )
    return examples


def _fit_sgd(
    examples: list, labels: np.ndarray, num_classes: int, epochs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (num_classes, _EMBEDDING_DIM)
    ).astype(np.float32)
    epochs = max(epochs, _MIN_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for learning_rate, index in zip(
        np.linspace(_LEARNING_RATE, 0, len(order)).tolist(), order
    ):
        buckets, frequencies = examples[index]
        bucket_embeddings = embeddings[buckets]
        hidden = frequencies @ bucket_embeddings
        error = _softmax(output_weights @ hidden)
        error[labels[index]] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * error @ output_weights
        )
        output_weights -= np.outer(
            _OUTPUT_LEARNING_RATE * learning_rate * error, hidden
        )
    return embeddings, output_weights


def _calibrate(
    model: LanguageClassifier,
    passages: pa.Table,
    labels: np.ndarray,
    target_precision: float,
) -> LanguageClassifier:
    """Scale the logits to maximize held-out likelihood, then set the rejection thresholds."""
    batch_outputs = [
        model.evidence(batch["text"]) for batch in split_batches(passages.to_batches())
    ]
    logits, coverage, n_grams = map(np.concatenate, zip(*batch_outputs))
    # Label smoothing keeps the scale finite when every prediction is correct.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def compute_loss(candidate: LanguageClassifier) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, n_grams) + 1e-300)
        )

    param_grid = product(np.geomspace(0.02, 20, 31), np.linspace(0, 1, 5))
    model = min(
        (
            replace(model, sharpness=scale, growth=exponent)
            for scale, exponent in param_grid
        ),
        key=compute_loss,
    )
    probabilities = model.probabilities(logits, n_grams)
    scores = probabilities.max(axis=1)
    score_order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[score_order]
    )
    valid_thresholds = scores[score_order][
        cumulative_correct >= target_precision * np.arange(1, len(labels) + 1)
    ]
    return replace(
        model,
        min_score=max(valid_thresholds.min(initial=target_precision), model.min_score),
        min_familiarity=np.quantile(coverage, 0.05) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
