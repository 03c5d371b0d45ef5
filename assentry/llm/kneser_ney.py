"""Trigram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Counts are sharded and are never pruned or collected to the driver. Scoring routes each trigram of
a text to the shard that stores it. One lookup per token is enough, because

    P(w | u v) = backoff(u v) * (ratio(u v w) + P(w | v))
    P(w | v)   = backoff(v)   * (ratio(v w)   + P(w))

where a ratio is a discounted count divided by the sum of its context's discounts. The shard for
bigram ``v w`` stores both ratios, and applies ``backoff(v w)`` and ``backoff(w)`` in advance for the
next token. Per-token weights are broadcast for the most frequent tokens (the head). Tail weights are
stored in the shards whose bigrams contain the token, so scores do not depend on the head size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    posexplode,
    xxhash64,
)

from assentry.llm.arrays import hash64, offsets, find_runs
from assentry.llm.ngrams import Trigrams, key, sum_by_trigram
from assentry.llm.shards import (
    group_by_shard,
    pack,
    encode_shard_records,
    assign_shards,
    sum_by_key,
    unpack,
)
from assentry.llm.texts import map_batches, map_texts
from assentry.llm.vocabulary import Vocabulary, build_vocabulary
from assentry.workspace import materialize, scratch_table

_TOKENS_PER_SHARD = 750_000
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Log probabilities are summed as integer multiples of this unit, so sums are order-independent.
_LOG_UNIT = 2.0**-20
_LOOKUP_BATCH_SIZE = 48
_RESULT_BATCH_SIZE = 64
_RECORDS_SCHEMA = "shard long, records binary"
_COUNT_BUCKETS = range(1, 6)
_TOKEN_STAT_COLUMNS = [
    *(f"bigrams_of_{n}" for n in _COUNT_BUCKETS),
    "context_total",
    "predecessors",
]


@dataclass(frozen=True)
class SmoothingParams:
    """Per-language discounts, discounted mass redistributed to each token, and bigram totals."""

    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    uniform: np.ndarray
    bigrams: np.ndarray

    def weights(self, language: np.ndarray, token_stats: np.ndarray) -> np.ndarray:
        """Return each token's unigram probability, and its discount sum and backoff as a context."""
        *bigram_counts, context_total, predecessors = token_stats
        discount_sum = sum(
            count * self.bigram_discounts[language, min(n, 3)]
            for n, count in zip(_COUNT_BUCKETS, bigram_counts)
        )
        discount = self.unigram_discounts[language, np.minimum(predecessors, 3)]
        probability = (predecessors - discount + self.uniform[language]) / self.bigrams[
            language
        ]
        backoff = np.where(
            context_total > 0, discount_sum / np.maximum(context_total, 1), 1
        )
        return np.array([probability, discount_sum, backoff], np.float32)


@dataclass(frozen=True)
class TokenTables:
    """Weights for each head token, and per-language weights for out-of-vocabulary tokens."""

    head: np.ndarray
    unseen: np.ndarray
    smoothing: SmoothingParams


@dataclass(frozen=True)
class LanguageModel:
    """One trigram model per language. ``shards`` has (shard, trigrams, contexts, tokens) rows.

    ``tails`` has (shard, tail) rows with the weights of each shard's tail tokens.
    """

    vocabulary: Broadcast
    token_tables: Broadcast
    shards: DataFrame
    tails: DataFrame
    shard_count: int

    def release(self) -> None:
        """Destroy the broadcast variables. Call only after all scores are materialized."""
        self.vocabulary.destroy()
        self.token_tables.destroy()


def train(
    trusted_docs: DataFrame,
    head_tokens: int = 1_000_000,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> LanguageModel:
    """Train one model per language on all (lang, text) rows, treating null as its own language.

    The vocabulary is never truncated; ``head_tokens`` only limits how many tokens are broadcast.
    ``store`` persists the model's tables for the lifetime of the model.
    """
    sc = trusted_docs.sparkSession.sparkContext
    texts_df = trusted_docs.select(xxhash64("lang").alias("language"), "text")
    vocab = build_vocabulary(texts_df, head_tokens)
    broadcast_vocab = sc.broadcast(vocab)
    num_shards = max(
        math.ceil(vocab.corpus_tokens / _TOKENS_PER_SHARD), sc.defaultParallelism
    )
    with scratch_table(
        _count_trigrams(texts_df, broadcast_vocab, num_shards)
    ) as counts_df:
        count_of_counts = (
            counts_df.select(posexplode("spectrum")).groupBy("pos").agg(F.sum("col"))
        )
        count_of_counts = np.array(
            [total for _, total in sorted(count_of_counts.collect())]
        ).reshape(-1, 4)
        shards_df = store(
            _reshard_by_suffix_bigram(
                counts_df, broadcast_vocab, discounts(count_of_counts), num_shards
            )
        )
    with scratch_table(_aggregate_token_stats(shards_df, broadcast_vocab)) as stats_df:
        tables = _build_token_tables(stats_df, vocab)
        tails_df = store(
            _compute_tail_weights(shards_df, stats_df, tables.smoothing, num_shards)
        )
    return LanguageModel(
        broadcast_vocab, sc.broadcast(tables), shards_df, tails_df, num_shards
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, perplexity) for the (doc_id, lang, text) rows in a known language.

    End-of-text counts as a token, so a null or empty text has one token. Rows with the same id
    are scored together, and rows with a null id are ignored.
    """
    broadcast_vocab = model.vocabulary
    broadcast_tables = model.token_tables
    num_shards = model.shard_count
    # To mitigate skew, replicate shards with hot bigrams across partitions and salt by document.
    shard_load = np.zeros(num_shards)
    for shard, token_count in model.shards.select("shard", "tokens").collect():
        shard_load[shard] = token_count
    replica_counts = np.maximum(
        np.rint(shard_load / max(shard_load.mean(), 1)), 1
    ).astype(np.int64)
    partition_offsets = offsets(replica_counts)

    def build_lookups(batch: pa.RecordBatch) -> dict:
        row_indices, first, second, third = broadcast_vocab.value.trigrams(batch)
        trigrams, order = Trigrams.in_order(second, third, first)
        row_indices = row_indices[order]
        shard = trigrams.shards(num_shards)
        doc_ids = batch["doc_id"].to_numpy()
        salt = (hash64(doc_ids) >> 1).astype(np.int64)
        lookups = {"lane": [], "records": []}
        for partition, indices in group_by_shard(
            partition_offsets[shard] + salt[row_indices] % replica_counts[shard]
        ):
            present = np.bincount(row_indices[indices], minlength=len(doc_ids)) > 0
            doc_indices = (np.cumsum(present) - 1).astype(np.uint16)[
                row_indices[indices]
            ]
            lookups["lane"].append(partition)
            lookups["records"].append(
                trigrams[indices].pack(doc_indices, doc_ids[present])
            )
        return lookups

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        results = _score_lookup_batches(
            batches, broadcast_vocab.value, broadcast_tables.value
        )
        while chunk := list(islice(results, _RESULT_BATCH_SIZE)):
            doc_ids, *sums = sum_by_key(chunk)
            yield encode_shard_records(
                assign_shards(doc_ids, num_shards), doc_ids, *sums
            )

    def sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partial_scores = (unpack(records) for _, records in _rows(batches))
        while chunk := list(islice(partial_scores, _RESULT_BATCH_SIZE)):
            yield dict(zip(("doc_id", "n_tokens", "log_units"), sum_by_key(chunk)))

    texts_df = docs.select(
        col("doc_id").cast("long"), xxhash64("lang").alias("language"), "text"
    )
    lookups_df = map_texts(
        texts_df.dropna(subset="doc_id"), build_lookups, "lane long, records binary"
    )
    routes = pa.table(
        {
            "shard": np.repeat(np.arange(num_shards), replica_counts),
            "lane": np.arange(replica_counts.sum()),
        }
    )
    routes = broadcast(docs.sparkSession.createDataFrame(routes))
    model_df = model.shards.unionByName(model.tails, allowMissingColumns=True)
    copartitioned_df = (
        model_df.join(routes, "shard")
        .select("lane", "trigrams", "contexts", "tail")
        .unionByName(lookups_df, allowMissingColumns=True)
        .repartitionById(int(replica_counts.sum()), col("lane").cast("int"))
        .sortWithinPartitions("lane", isnotnull("records"))
    )
    partial_scores_df = map_batches(
        copartitioned_df, score_lookups, _RECORDS_SCHEMA
    ).repartition("shard")
    sums_df = map_batches(
        partial_scores_df,
        sum_partial_scores,
        "doc_id long, n_tokens long, log_units long",
    )
    return sums_df.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        exp(-_LOG_UNIT * F.sum("log_units") / F.sum("n_tokens")).alias("perplexity"),
    )


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate per-language discounts for counts of 0, 1, 2 and 3 or more.

    ``count_of_counts`` holds the number of n-grams with counts 1 to 4. Fixed fallback discounts
    apply when the data is too sparse to give estimates between 0 and the count.
    """
    count = np.arange(1, 4)
    with np.errstate(all="ignore"):
        base_discount = count_of_counts[:, :1] / (
            count_of_counts[:, :1] + 2 * count_of_counts[:, 1:2]
        )
        estimate = (
            count
            - (count + 1)
            * base_discount
            * count_of_counts[:, 1:]
            / count_of_counts[:, :-1]
        )
    is_valid = ((estimate > 0) & (estimate < count)).all(axis=1, keepdims=True)
    return np.pad(np.where(is_valid, estimate, _FALLBACK_DISCOUNTS), ((0, 0), (1, 0)))


def _count_of_counts(
    vocab: Vocabulary, tokens: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return how many of the positive ``counts`` equal 1, 2, 3 and 4 for each language."""
    bins = vocab.language(tokens).astype(np.int64) * 5 + np.minimum(counts, 5) - 1
    return np.bincount(bins, minlength=5 * len(vocab.languages)).reshape(-1, 5)[:, :4]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _reduce_by_shard(
    df: DataFrame,
    num_shards: int,
    reducer: Callable[[Iterator[tuple]], dict],
    schema: str,
) -> DataFrame:
    """Reduce each shard to one row by streaming its rows through ``reducer``."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, shard_rows in groupby(_rows(batches), key=lambda row: row[0]):
            yield {
                name: [value]
                for name, value in {"shard": shard, **reducer(shard_rows)}.items()
            }

    partitioned_df = df.repartitionById(
        num_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard")
    return map_batches(partitioned_df, reduce_partition, f"shard long, {schema}")


def _count_trigrams(
    texts_df: DataFrame, broadcast_vocab: Broadcast, num_shards: int
) -> DataFrame:
    """Count trigrams and return (shard, records, spectrum) rows, sharded by context."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        _, first, second, third = broadcast_vocab.value.trigrams(batch)
        is_predicted = ~broadcast_vocab.value.is_start(third)
        trigrams, _ = Trigrams.in_order(
            first[is_predicted], second[is_predicted], third[is_predicted]
        )
        starts, counts = find_runs(trigrams.keys)
        trigrams = trigrams[starts]
        result = {"shard": [], "records": []}
        for shard, indices in group_by_shard(trigrams.shards(num_shards)):
            result["shard"].append(shard)
            result["records"].append(trigrams[indices].pack(counts[indices]))
        return result

    def merge_counts(rows: Iterator[tuple]) -> dict:
        trigrams, counts = sum_by_trigram(
            Trigrams.unpack(records) for _, records in rows
        )
        count_of_counts = _count_of_counts(
            broadcast_vocab.value, trigrams.tokens(2), counts
        )
        return {"records": trigrams.pack(counts), "spectrum": count_of_counts.ravel()}

    partial_counts_df = map_texts(texts_df, count_batch, _RECORDS_SCHEMA)
    return _reduce_by_shard(
        partial_counts_df,
        num_shards,
        merge_counts,
        "records binary, spectrum array<long>",
    )


def _reshard_by_suffix_bigram(
    counts_df: DataFrame,
    broadcast_vocab: Broadcast,
    trigram_discounts: np.ndarray,
    num_shards: int,
) -> DataFrame:
    """Convert counts to ratios and backoff weights, and reshard trigrams by their suffix bigram."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, records in _rows(batches):
            trigrams, counts = Trigrams.unpack(records)
            first, second, third = map(trigrams.tokens, range(3))
            discount = trigram_discounts[
                broadcast_vocab.value.language(third), np.minimum(counts, 3)
            ]
            bigram_keys, context_indices = np.unique(
                key(first, second), return_inverse=True
            )
            discount_sum = np.bincount(context_indices, discount)
            backoff = (discount_sum / np.bincount(context_indices, counts)).astype(
                np.float32
            )
            contexts = pack(bigram_keys, *_dictionary_encode(backoff))
            yield {"shard": [shard], "records": [contexts], "tokens": [counts.sum()]}

            ratio = ((counts - discount) / discount_sum[context_indices]).astype(
                np.float32
            )
            trigrams, order = Trigrams.in_order(second, third, first)
            for target_shard, indices in group_by_shard(trigrams.shards(num_shards)):
                payload = trigrams[indices].pack(
                    *_dictionary_encode(ratio[order[indices]])
                )
                yield {"shard": [target_shard], "records": [payload], "tokens": [None]}

    def merge_weights(rows: Iterator[tuple]) -> dict:
        trigrams = Trigrams.none()
        ratio = np.zeros(0, np.float32)
        parts = [(trigrams, ratio)]
        merged = {
            "contexts": pack(trigrams.keys, *_dictionary_encode(ratio)),
            "tokens": 0,
        }
        for _, records, token_count in rows:
            if token_count is None:
                parts.append(_decode_trigram_records(records))
            else:
                merged = {"contexts": records, "tokens": token_count}
        trigrams, ratio = sum_by_trigram(parts)
        return {"trigrams": trigrams.pack(*_dictionary_encode(ratio)), **merged}

    weights_df = map_batches(
        counts_df.select("shard", "records"),
        compute_weights,
        f"{_RECORDS_SCHEMA}, tokens long",
    )
    return _reduce_by_shard(
        weights_df,
        num_shards,
        merge_weights,
        "trigrams binary, contexts binary, tokens long",
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as (indices, dictionary), which is compact as rare n-grams share a few weights."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _decode_trigram_records(records: bytes) -> tuple[Trigrams, np.ndarray]:
    trigrams, indices, values = Trigrams.unpack(records)
    return trigrams, values[indices]


def _count_bigram_continuations(trigrams: Trigrams) -> tuple[np.ndarray, ...]:
    """Return (key, first, second, count) for a shard's bigrams, counting distinct preceding tokens."""
    first = trigrams.tokens(0)
    second = trigrams.tokens(1)
    bigram_keys, indices, counts = np.unique(
        key(first, second), return_index=True, return_counts=True
    )
    return bigram_keys, first[indices], second[indices], counts


def _aggregate_token_stats(
    shards_df: DataFrame, broadcast_vocab: Broadcast
) -> DataFrame:
    """Aggregate, per (token, language), statistics of the bigrams that start or end with the token."""

    def compute_partial_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (trigrams,) in _rows(batches):
            _, first, second, counts = _count_bigram_continuations(
                Trigrams.unpack(trigrams)[0]
            )
            codes, tokens = pd.factorize(np.r_[first, second])
            (first, second), num_tokens = np.split(codes, 2), len(tokens)
            sums = [
                np.bincount(first[np.minimum(counts, 5) == n], minlength=num_tokens)
                for n in _COUNT_BUCKETS
            ]
            sums += [
                np.bincount(first, counts, num_tokens),
                np.bincount(second, minlength=num_tokens),
            ]
            columns = [tokens, broadcast_vocab.value.language(tokens), *sums]
            yield {
                name: column.astype(np.int64)
                for name, column in zip(column_names, columns)
            }

    column_names = ["token", "language", *_TOKEN_STAT_COLUMNS]
    schema = ", ".join(f"{name} long" for name in column_names)
    partial_stats_df = map_batches(
        shards_df.select("trigrams"), compute_partial_stats, schema
    )
    return (
        partial_stats_df.groupBy("token", "language")
        .sum(*_TOKEN_STAT_COLUMNS)
        .toDF(*column_names)
    )


def _estimate_smoothing(stats_df: DataFrame) -> SmoothingParams:
    count_bucket = least("predecessors", lit(_COUNT_BUCKETS[-1]))
    agg_exprs = [
        *(count_if(count_bucket == n) for n in _COUNT_BUCKETS),
        *map(F.sum, _TOKEN_STAT_COLUMNS),
    ]
    totals = sorted(stats_df.groupBy("language").agg(*agg_exprs).collect())
    totals = np.array(totals, np.int64).reshape(-1, 1 + len(agg_exprs))
    unigrams = totals[:, 1:6]
    bigrams = totals[:, 6:11]
    unigram_discounts = discounts(unigrams[:, :4])
    discount_sum = (unigrams * unigram_discounts[:, np.minimum(_COUNT_BUCKETS, 3)]).sum(
        axis=1
    )
    uniform = discount_sum / (unigrams.sum(axis=1) + 1)
    return SmoothingParams(
        discounts(bigrams[:, :4]), unigram_discounts, uniform, totals[:, -1]
    )


def _build_token_tables(stats_df: DataFrame, vocab: Vocabulary) -> TokenTables:
    smoothing = _estimate_smoothing(stats_df)
    num_languages = len(vocab.languages)
    tokens, *columns = (
        stats_df.where("token >= 0")
        .select("token", *_TOKEN_STAT_COLUMNS)
        .toArrow()
        .columns
    )
    head_stats = np.zeros((len(columns), len(vocab)), np.int64)
    head_stats[:, tokens.to_numpy()] = [column.to_numpy() for column in columns]
    oov_weights = smoothing.weights(
        np.arange(num_languages), np.zeros((len(columns), num_languages), np.int64)
    )
    return TokenTables(
        smoothing.weights(vocab.language_of, head_stats), oov_weights, smoothing
    )


def _compute_tail_weights(
    shards_df: DataFrame,
    stats_df: DataFrame,
    smoothing: SmoothingParams,
    num_shards: int,
) -> DataFrame:
    """Return (shard, tail) rows with the weights of the hashed tokens in each shard's bigrams."""

    def extract_tail_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, trigrams in _rows(batches):
            bigrams = Trigrams.unpack(trigrams)[0].spelt[:2]
            tokens = pd.unique(bigrams[bigrams < 0])
            yield {"shard": np.full(len(tokens), shard), "token": tokens}

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if batches := list(batches):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            ]
            for shard, indices in group_by_shard(columns[0]):
                indices = indices[np.argsort(columns[1][indices])]
                tokens, language, *token_stats = (
                    column[indices] for column in columns[1:]
                )
                yield {
                    "shard": [shard],
                    "tail": [pack(tokens, *smoothing.weights(language, token_stats))],
                }

    tail_tokens_df = map_batches(
        shards_df.select("shard", "trigrams"),
        extract_tail_tokens,
        "shard long, token long",
    )
    tail_stats_df = tail_tokens_df.join(
        stats_df.where("token < 0").hint("merge"), "token"
    )
    tail_stats_df = tail_stats_df.select(
        "shard", "token", "language", *_TOKEN_STAT_COLUMNS
    )
    partitioned_df = tail_stats_df.repartitionById(num_shards, col("shard").cast("int"))
    return map_batches(partitioned_df, compute_weights, "shard long, tail binary")


class _SortedLookup:
    """Binary search lookup over ascending keys, with a default. Fastest when queries are sorted."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._keys = np.r_[keys, -1]
        self._values = np.r_[values, default].astype(values.dtype)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        starts, run_lengths = find_runs(keys)
        indices = np.searchsorted(self._keys[:-1], keys[starts])
        return np.repeat(
            self._values[np.where(self._keys[indices] == keys[starts], indices, -1)],
            run_lengths,
        )


class _ModelShard:
    """In-memory lookup tables that a task uses to score trigrams against one shard."""

    def __init__(
        self,
        vocab: Vocabulary,
        tables: TokenTables,
        trigrams: bytes = b"",
        contexts: bytes = b"",
        tail: bytes = b"",
    ):
        empty_keys = np.zeros(0, np.int64)
        empty_values = np.zeros(0, np.float32)
        tokens, *weights = unpack(tail) if tail else [empty_keys, *[empty_values] * 3]
        self._known = vocab
        self._tables = tables
        self._tail = np.array(weights)
        self._place_in_tail = _SortedLookup(tokens, np.arange(len(tokens)), -1)
        shard_trigrams, ratios = (
            _decode_trigram_records(trigrams)
            if trigrams
            else (Trigrams.none(), empty_values)
        )
        self._trigram_ratio = _SortedLookup(shard_trigrams.keys, ratios, 0)
        bigram_keys, context, _, counts = _count_bigram_continuations(shard_trigrams)
        discount = tables.smoothing.bigram_discounts[
            vocab.language(context), np.minimum(counts, 3)
        ]
        _, discount_sum, _ = self._weights(context)
        self._bigram_ratio = _SortedLookup(
            bigram_keys, ((counts - discount) / discount_sum).astype(np.float32), 0
        )
        bigram_keys, indices, backoffs = (
            unpack(contexts) if contexts else (empty_keys, empty_keys, empty_values)
        )
        self._backoff = _SortedLookup(bigram_keys, backoffs[indices], 1)

    def charge(self, trigrams: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each trigram predicts a token, and its term in the text's log probability."""
        context = trigrams.tokens(0)
        token = trigrams.tokens(1)
        bigram_keys = key(context, token)
        is_predicted = ~self._known.is_start(token)
        (_, _, context_backoff), (unigram_prob, _, backoff) = self._weights(
            context
        ), self._weights(token)
        # A context whose weights are in another shard has no trigram here, so its ratio is 0 anyway.
        unscaled_prob = (
            self._trigram_ratio[trigrams.keys] / context_backoff
            + self._bigram_ratio[bigram_keys]
            + unigram_prob
        )
        return is_predicted, np.log(
            np.where(is_predicted, unscaled_prob, 1)
            * self._backoff[bigram_keys]
            * backoff
        )

    def _weights(self, tokens: np.ndarray) -> np.ndarray:
        weights = self._tables.head.take(tokens, axis=1, mode="clip")
        hashed_indices = np.flatnonzero(tokens < 0)
        weights[:, hashed_indices] = self._tables.unseen[
            :, self._known.language(tokens[hashed_indices])
        ]
        tail_indices = self._place_in_tail[tokens[hashed_indices]]
        weights[:, hashed_indices[tail_indices >= 0]] = self._tail[
            :, tail_indices[tail_indices >= 0]
        ]
        return weights


def _score_lookup_batches(
    batches: Iterator[pa.RecordBatch], vocab: Vocabulary, tables: TokenTables
) -> Iterator[list[np.ndarray]]:
    """Yield (doc ids, token counts, log units) for the lookup rows.

    Within each partition (``lane``), any model shard rows must precede the lookup rows.
    """
    for _, partition_rows in groupby(_rows(batches), key=lambda row: row[0]):
        payloads = []
        for is_lookup, rows in groupby(
            partition_rows, key=lambda row: row[-1] is not None
        ):
            if not is_lookup:
                payloads = [
                    next(filter(None, column), b"") for column in list(zip(*rows))[1:-1]
                ]
                continue
            shard = _ModelShard(vocab, tables, *payloads)
            while chunk := [
                Trigrams.unpack(row[-1]) for row in islice(rows, _LOOKUP_BATCH_SIZE)
            ]:
                yield _score_shard_lookups(chunk, shard)


def _score_shard_lookups(lookups: list[tuple], shard: _ModelShard) -> list[np.ndarray]:
    """Score a batch of lookup rows in a single pass over the shard."""
    trigram_parts, index_parts, doc_ids = zip(*lookups)
    doc_offsets = offsets([len(part) for part in doc_ids])
    doc_indices = np.concatenate(
        [part + offset for part, offset in zip(index_parts, doc_offsets)]
    )
    tokens = (
        np.concatenate([part.tokens(position) for part in trigram_parts])
        for position in range(3)
    )
    trigrams, order = Trigrams.in_order(*tokens)
    is_predicted, log_probs = shard.charge(trigrams)
    sums = [
        np.bincount(doc_indices[order], values)
        for values in (is_predicted, np.rint(log_probs / _LOG_UNIT))
    ]
    return [np.concatenate(doc_ids), *(values.astype(np.int64) for values in sums)]
