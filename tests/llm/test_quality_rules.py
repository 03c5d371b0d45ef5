import random
import re
from collections import Counter

from assentry.llm import queries
from assentry.llm.quality_rules import assess_quality, drop_rejected, compute_text_stats
from assentry.sources.dataset import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_no_python_udfs,
    read_table_as_dict,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str) -> tuple:
    word_pattern = re.compile(r"[^ \t\n\x0b\x0c\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a "] * 40 + ["b "] * 9 + [*"\n\n\n\t\r\x0b#<😀é \x1c"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    texts += ["a " * 8, "a " * 9, "ab c " * 60_000]
    stats_df = compute_text_stats(make_documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        stats_df, [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            f"w{n}" for n in [*range(n_words - n_repeated), *range(n_repeated)]
        )

    quality_df = assess_quality(
        make_documents(
            spark,
            [make_text(19, 0), make_text(20, 0), make_text(100, 15), make_text(99, 15)],
        )
    )
    assert_same_rows(
        quality_df.select("doc_id", "base_failed"),
        enumerate([True, False, False, True]),
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(spark):
    def make_markup_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " <b>", 25)

    rows = [(n, generate_text(n), "aa", "news") for n in range(300)]
    rows += [(n, make_markup_text(n), "aa", "code") for n in range(300, 360)]
    rows += [(n, make_markup_text(n), "xml", f"feed{n}") for n in range(360, 420)]
    rows += [
        (1000, make_markup_text(1), "aa", "news"),
        (1001, make_markup_text(2), "aa", "tiny"),
    ]
    repetitive_text = " ".join(
        word for word in generate_text(4, 30).split() for _ in range(3)
    )
    rows += [
        (1002, generate_text(3).upper(), "aa", "news"),
        (1003, repetitive_text, "rare", "news"),
    ]
    rejected_df = (
        assess_quality(make_documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    expected = enumerate([["symbols"], ["symbols"], ["capitals"], ["stutter"]], 1000)
    assert_same_rows(rejected_df, expected)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, [(-6, "the same id but too short", None, "web")]
    )
    filtered_df = drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(-5,), (-6,), (-7,), (-7,), (None,)]
    )


def test_empty_input(spark):
    assert drop_rejected(make_documents(spark, [])).collect() == []


def test_sample_dataset_matches_reference_counts_and_quality_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    rows_by_id = collect_by_id(quality_df)
    assert has_no_python_udfs(quality_df)
    assert has_no_python_udfs(
        compute_text_stats(read_table(spark, sample_dir, "documents"))
    )
    for doc_id, doc in read_table_as_dict(sample_dir, "documents").items():
        assert rows_by_id[doc_id][1:6] == reference_counts(doc["text"])
    for doc_id, label in read_table_as_dict(sample_dir, "labels").items():
        assert rows_by_id[doc_id].kept == (
            label["quality"] == 1 and not rows_by_id[doc_id].base_failed
        )
