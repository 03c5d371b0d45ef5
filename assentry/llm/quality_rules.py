"""Heuristic quality filters with adaptive thresholds per language and source.

Each signal's quartiles are estimated from a quantile sketch per (language, source) group, and
documents far outside the interquartile range (IQR) are rejected. This tolerates symbols in
code-heavy sources and long words in languages where they are common. Runs entirely in Spark SQL.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from assentry.functions.columns import evaluate_once, safe_divide, bind_once
from assentry.llm import quantile_sketch
from assentry.llm.texts import repartition_small_input
from assentry.operators.lookup import lookup_join
from assentry.workspace import materialize

# Word and symbol patterns, and the base rules applied to every language and source.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each signal is a ratio, defined as (numerator, denominator, margin). The margin is the minimum
# distance between a threshold and its quartile. It matters when the IQR is near zero, e.g. when
# almost no document in a group contains symbols.
SIGNALS = {
    "word_length": ("word_chars", "n_words", 2.0),
    "symbols": ("n_symbols", "n_words", 0.1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.5),
    "stutter": ("n_stutters", "n_words", 0.25),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "non_letters": ("n_non_letters", "word_chars", 0.35),
}
_GROUP_KEY = ["lang", "source"]
_ROW_KEY = ["doc_id", *_GROUP_KEY, "text_hash"]


def assess_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 50
) -> DataFrame:
    """Return text statistics and quality flags for each (doc_id, text, lang, source) row.

    ``base_failed`` flags texts under 20 words or with over 30% of their words in repeated n-grams.
    ``outliers`` lists the signals outside the group's quartiles by more than both
    ``iqr_multiplier`` IQRs and their margin. ``kept`` is true if the row passes both checks. Groups
    smaller than ``min_group_size`` fall back to language-level, then corpus-level, thresholds.

    Null text is treated as empty and fails the base rules. A null language or source forms its own
    group. Duplicate rows and null IDs are evaluated normally, thresholds are inclusive, extra
    columns are ignored, and empty input produces empty output.
    """
    stats_df = materialize(compute_text_stats(docs))
    thresholds_df = materialize(
        compute_adaptive_thresholds(
            sketch_signals(stats_df), iqr_multiplier, min_group_size
        )
    )
    outliers = [
        when(~value.between(col("limits")[name].low, col("limits")[name].high), name)
        for name, value in _signal_columns().items()
    ]
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    return (
        lookup_join(stats_df, thresholds_df, _GROUP_KEY, "left")
        .withColumns(
            {"base_failed": base_failed, "outliers": array_compact(array(*outliers))}
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("limits")
    )


def drop_rejected(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 50
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    rejected_df = (
        assess_quality(docs, iqr_multiplier, min_group_size)
        .filter(~col("kept"))
        .select(*_ROW_KEY)
    )
    keyed_df = docs.select(
        "doc_id", *_GROUP_KEY, _text_hash(), struct("*").alias("row")
    )
    return lookup_join(keyed_df, rejected_df.distinct(), _ROW_KEY, "anti").select(
        "row.*"
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, lang, source, text_hash) and the counts used by the rules for each row."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = (
        repartition_small_input(docs.select("doc_id", "text", *_GROUP_KEY))
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "hashes", evaluate_once(transform("words", lambda word: xxhash64(word)))
        )
    )
    hashes = col("hashes")
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(
            _window_hashes(hashes), _count_words_in_repeated_windows
        ),
        "n_stutters": size(
            F.filter(hashes, lambda word, i: word == get(hashes, i - 1))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized_df.select("doc_id", *_GROUP_KEY, _text_hash(), *count_cols)


def sketch_signals(stats_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per signal, language and source, mergeable across runs."""
    signal_cols = [value.alias(name) for name, value in _signal_columns().items()]
    signals_df = stats_df.select(*_GROUP_KEY, *signal_cols).unpivot(
        _GROUP_KEY, list(SIGNALS), "signal", "value"
    )
    return materialize(
        quantile_sketch.build_sketch(signals_df, [*_GROUP_KEY, "signal"], "value")
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Return (lang, source, limits), mapping each signal to its accepted (low, high) range."""
    margins = create_map(
        *(lit(x) for name, rule in SIGNALS.items() for x in (name, rule[2]))
    )
    q1, q3 = col("lower"), col("upper")
    tolerance = greatest(iqr_multiplier * (q3 - q1), margins[col("signal")])
    bounds = struct((q1 - tolerance).alias("low"), (q3 + tolerance).alias("high"))

    def compute_bounds(name: str, keys: list[str], min_count: int) -> DataFrame:
        merged_df = quantile_sketch.merge_sketches(sketches, keys)
        quartiles_df = quantile_sketch.estimate_quantiles(
            merged_df, keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles_df.select(
            *keys, when(col("count") >= min_count, bounds).alias(name)
        )

    bounds_by_level = [
        compute_bounds("of_group", ["signal", *_GROUP_KEY], min_group_size),
        compute_bounds("of_language", ["signal", "lang"], min_group_size),
        compute_bounds("of_corpus", ["signal"], 0),
    ]
    joined_df = reduce(
        lambda fine, coarse: lookup_join(fine, coarse, coarse.columns[:-1]),
        bounds_by_level,
    )
    entry = struct("signal", coalesce("of_group", "of_language", "of_corpus"))
    return joined_df.groupBy(*_GROUP_KEY).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def _signal_columns() -> Mapping[str, Column]:
    return {
        name: safe_divide(numerator, denominator)
        for name, (numerator, denominator, _) in SIGNALS.items()
    }


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _window_hashes(hashes: Column, width: int = WINDOW_WORDS) -> Column:
    """Hash each sliding window of ``width`` words (a power of two) from its half-window hashes."""
    if width == 1:
        return hashes

    def combine_halves(half_hashes: Column) -> Column:
        count = greatest(size(half_hashes) - width // 2, lit(0))
        first = F.slice(half_hashes, 1, count)
        second = F.slice(half_hashes, 1 + width // 2, count)
        return zip_with(first, second, lambda left, right: xxhash64(left, right))

    return bind_once(_window_hashes(hashes, width // 2), combine_halves)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting their hashes."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                get(sorted_windows, i - 1).hash, get(sorted_windows, i + 1).hash
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind_once(
            bind_once(sort_array(indexed), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
