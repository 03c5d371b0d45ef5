"""Credential detection using regex patterns and a token randomness model.

Two first-order character-level Markov chains are trained on labelled samples: one on random strings
and one on ordinary identifiers. A long token is flagged as a secret if it is much more likely under
the random chain. Transition counting and scanning both run in Spark SQL.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    date_from_unix_date,
    exists,
    explode,
    get,
    greatest,
    initcap,
    lit,
    log2,
    lower,
    nvl,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from assentry.functions.columns import evaluate_once, bind_once
from assentry.llm.samples import sample_bottom_k
from assentry.llm.texts import repartition_small_input

# Known secret kinds: (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*PATTERNS, RANDOM_KIND]
_SPAN_FIELDS = ("kind", "start", "end")

# Token alphabet. Markov state 0 represents the start of a token or an out-of-alphabet character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1
_MIN_DRAWS = 10


@dataclass(frozen=True)
class MarkovRandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``; positive means it is more likely a random string than an identifier."""
        ratios = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def train(samples: DataFrame, smoothing: float = 0.25) -> MarkovRandomnessModel:
    """Fit both Markov chains on all (sample, is_random) rows, ignoring rows with nulls.

    Each state gets pseudocounts in proportion ``smoothing`` to its observed counts, distributed by
    the chain's unigram frequencies. This avoids false positives on identifiers in unseen languages.
    If either class has no samples, all log ratios are 0 and the model detects nothing.
    """
    transitions_df = samples.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("step")
    ).dropna()
    counts = {
        (row[0], row[1]): row[2]
        for row in transitions_df.groupBy(*transitions_df.columns).count().collect()
    }
    if len({is_random for is_random, _ in counts}) < 2:
        counts = {}

    def compute_log_probs(is_random: bool) -> list[float]:
        observed = [
            counts.get((is_random, transition), 0)
            for transition in range(_NUM_STATES**2)
        ]
        pseudocount = smoothing * sum(observed) / _NUM_STATES + 1
        unigram_counts = [
            sum(observed[state::_NUM_STATES]) + pseudocount
            for state in range(_NUM_STATES)
        ]
        log_probs = []
        for row_start in range(0, len(observed), _NUM_STATES):
            row = observed[row_start : row_start + _NUM_STATES]
            prior_weight = (smoothing * sum(row) + _MIN_DRAWS) / sum(unigram_counts)
            smoothed = [
                count + prior_weight * prior
                for count, prior in zip(row, unigram_counts)
            ]
            log_probs += [math.log(count / sum(smoothed)) for count in smoothed]
        return log_probs

    log_prob_pairs = zip(compute_log_probs(True), compute_log_probs(False))
    return MarkovRandomnessModel(
        tuple(random - ordinary for random, ordinary in log_prob_pairs)
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 5000) -> DataFrame:
    """Generate synthetic (sample, is_random) training rows from an unlabelled corpus.

    One passage is sampled from each of up to ``max_documents`` documents. Negative samples are its
    words, alone and formatted as identifiers, paths and date-suffixed names. Positive samples are
    its digest in common key encodings.
    """
    doc_hash = xxhash64("doc_id")
    start = pmod(doc_hash, greatest(F.length("text") - 200, lit(1))).cast("int") + 1
    passages_df = docs.select(
        doc_hash.alias("draw"), substr("text", start, lit(200)).alias("passage")
    )
    passages_df = sample_bottom_k(
        passages_df.dropna(), "draw", max_documents, docs.count()
    )

    words = regexp_extract_all("passage", lit(r"\b[A-Za-z][a-z]*\b"), 0)
    name = lower(array_join(F.slice(words, 2, 3), " "))
    digits = pmod("draw", lit(10**16)).cast("string")
    date = date_from_unix_date(pmod("draw", lit(22_000)).cast("int")).cast("string")
    negatives = [
        *(translate(name, " ", separator) for separator in ("_", "-", "/", "")),
        translate(initcap(name), " ", ""),
        translate(upper(name), " ", "_"),
        concat(translate(initcap(name), " ", ""), substring(digits, -2, 2)),
        concat_ws("_", get(words, 1), date),
        digits,
    ]
    digest = sha2("passage", 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    positives = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(alnum),
        lower(alnum),
    ]
    samples_by_label = create_map(
        lit(False), concat(words, array(*negatives)), lit(True), array(*positives)
    )
    return passages_df.select(
        explode(samples_by_label).alias("is_random", "samples")
    ).select(explode("samples").alias("sample"), "is_random")


def scan_for_secrets(
    docs: DataFrame,
    model: MarkovRandomnessModel,
    min_length: int = 16,
    min_ratio: float = 0.6,
) -> DataFrame:
    """Return (doc_id, spans) for each (doc_id, text) row, with one (kind, start, end) per secret.

    A span covers the full match, so an assignment span starts at the key name. Offsets are
    zero-based code point positions with an exclusive end. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. The model adds a ``random`` span for each token of at least
    ``min_length`` characters whose per-character log-likelihood ratio exceeds ``min_ratio``,
    unless the preceding span already covers it.

    Null or empty text has no spans, and long text is never truncated. Rows are scanned
    independently, so duplicate rows and null IDs are preserved. Extra columns are ignored.
    """

    def is_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) > min_ratio * F.length(token)

    def drop_redundant_spans(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span.kind != RANDOM_KIND)
                | (i == 0)
                | (get(sorted_spans, i - 1).end < span.end)
            )

        filtered_spans = F.filter(sorted_spans, should_keep)
        return transform(
            filtered_spans, lambda s: struct(*(s[n].alias(n) for n in _SPAN_FIELDS))
        )

    span_arrays = [
        _find_match_spans(kind, pattern, group, _min_length_predicate(length))
        for kind, (pattern, group, length) in PATTERNS.items()
    ]
    token_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    span_arrays.append(_find_match_spans(RANDOM_KIND, token_pattern, 0, is_random))
    texts_df = repartition_small_input(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    spans = bind_once(sort_array(concat(*span_arrays)), drop_redundant_spans)
    return texts_df.select("doc_id", evaluate_once(spans).alias("spans"))


def _min_length_predicate(min_length: int) -> Callable[[Column], Column]:
    return lambda secret: F.length(secret) >= min_length


def _find_match_spans(
    kind: str, pattern: str, group: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of ``pattern`` matches whose capture ``group`` satisfies ``predicate``.

    Spark SQL has no function that returns all match offsets, so they are derived from the lengths
    of the matches and the gaps between them. This is only done for texts that contain a secret.
    """

    def extract_secret(match: Column) -> Column:
        return regexp_extract(match, pattern, group) if group else match

    def build_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        order = lit(SECRET_KINDS.index(kind)).alias("order")
        fields = struct(start, order, end.alias("end"), lit(kind).alias("kind"))
        return when(predicate(extract_secret(match)), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = array_compact(
            zip_with(matches, bind_once(end_deltas, _prefix_sums), build_span)
        )
        has_secret = exists(matches, lambda match: predicate(extract_secret(match)))
        return when(has_secret, spans).otherwise(array())

    return bind_once(regexp_extract_all("text", lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling, avoiding quadratic-time appends."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + nvl(get(sums, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def _transition_indices(token: Column) -> Column:
    """Encode each (previous, current) character pair in ``token`` as a transition table index."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    characters = regexp_extract_all(token, lit("(?s)."), 0)
    return bind_once(
        transform(characters, lambda c: position(c, lit(_ALPHABET))), encode_transitions
    )
