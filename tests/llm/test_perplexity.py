import math
import re
from collections import Counter, defaultdict

import pytest

from assentry.llm import kneser_ney, queries
from assentry.llm.perplexity import classify_by_perplexity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
)


def trigrams(text: str) -> list[tuple]:
    tokens = [
        "<s>",
        "<s>",
        *re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text.lower()),
        "</s>",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str]):
        counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.words = [word for (word,) in counts[1]] + ["<unknown>"]
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for order, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(ngram_counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )

    def probability(self, word: str, context: tuple) -> float:
        lower_order_prob = (
            self.probability(word, context[1:]) if context else 1 / len(self.words)
        )
        next_word_counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        if not next_word_counts:
            return lower_order_prob
        backoff_mass = sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        discounted_count = (
            next_word_counts[word] - discounts[min(next_word_counts[word], 3)]
        )
        return (
            discounted_count + backoff_mass * lower_order_prob
        ) / next_word_counts.total()

    def perplexity(self, text: str) -> float:
        log_probs = [
            math.log(self.probability(ngram[2], ngram[:2])) for ngram in trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed) for seed in range(20)])
    for context in [
        ("<s>", "<s>"),
        trigrams(generate_text(1))[9][:2],
        ("never", "seen"),
    ]:
        assert sum(
            model.probability(word, context) for word in model.words
        ) == pytest.approx(1)


def test_sharded_scores_match_reference_model(spark, monkeypatch):
    """One bigram makes up a third of the training text, so lookups on its skewed shard are split."""
    monkeypatch.setattr("assentry.llm.kneser_ney._TOKENS_PER_SHARD", 2000)
    training_texts = {
        "aa": [generate_text(seed) for seed in range(80)] + ["la " * 8000, ""],
        "bb": [generate_text(seed, lang="bb") for seed in range(40)],
        None: ["too few for estimated discounts"],
    }
    texts = [
        generate_text(1),
        generate_text(500),
        generate_text(501, lang="bb"),
        "La la la #!",
        "too few",
        "",
        "unheard",
    ]
    cases = [(lang, text) for lang in training_texts for text in texts]
    rows = [
        (0, text, lang, "web")
        for lang, lang_texts in training_texts.items()
        for text in lang_texts
    ]
    model = kneser_ney.train(make_documents(spark, rows))
    rows = [
        (n, text, lang, "web") for n, (lang, text) in enumerate([*cases, ("zz", "la")])
    ]
    rows_by_id = collect_by_id(kneser_ney.score(make_documents(spark, rows), model))
    reference_models = {
        lang: ReferenceKneserNeyModel(lang_texts)
        for lang, lang_texts in training_texts.items()
    }
    assert len(rows_by_id) == len(cases)
    for doc_id, (lang, text) in enumerate(cases):
        assert rows_by_id[doc_id].n_tokens == len(trigrams(text))
        assert rows_by_id[doc_id].perplexity == pytest.approx(
            reference_models[lang].perplexity(text), rel=1e-5
        )


@pytest.mark.parametrize("head_tokens", [0, 30])
def test_tokens_outside_broadcast_vocabulary_keep_individual_counts(
    spark, monkeypatch, head_tokens
):
    """Hundreds of tokens are not broadcast, including nearly all tokens of the smaller language."""
    monkeypatch.setattr("assentry.llm.kneser_ney._TOKENS_PER_SHARD", 1000)
    training_texts = {
        "aa": [generate_text(seed) for seed in range(80)],
        "bb": [generate_text(1, lang="bb")],
    }
    texts = [
        generate_text(1),
        generate_text(500),
        generate_text(1, lang="bb"),
        generate_text(501, lang="bb"),
        "",
        "never heard of",
    ]
    cases = [(lang, text) for lang in training_texts for text in texts]
    rows = [
        (0, text, lang, "web")
        for lang, lang_texts in training_texts.items()
        for text in lang_texts
    ]
    model = kneser_ney.train(make_documents(spark, rows), head_tokens)
    rows = [(n, text, lang, "web") for n, (lang, text) in enumerate(cases)]
    rows_by_id = collect_by_id(kneser_ney.score(make_documents(spark, rows), model))
    reference_models = {
        lang: ReferenceKneserNeyModel(lang_texts)
        for lang, lang_texts in training_texts.items()
    }
    assert len(model.vocabulary.value.tokens) <= head_tokens
    for doc_id, (lang, text) in enumerate(cases):
        assert rows_by_id[doc_id].n_tokens == len(trigrams(text))
        assert rows_by_id[doc_id].perplexity == pytest.approx(
            reference_models[lang].perplexity(text), rel=1e-5
        )


def test_gibberish_has_high_perplexity_with_small_vocabulary(spark):
    model = kneser_ney.train(
        make_documents(spark, [generate_text(seed) for seed in range(60)]), 50
    )
    gibberish = " ".join(f"q{i}" for i in range(100))
    rows_by_id = collect_by_id(
        kneser_ney.score(make_documents(spark, [generate_text(700), gibberish]), model)
    )
    assert rows_by_id[1].perplexity > 5 * rows_by_id[0].perplexity


def test_rejects_noisy_documents_and_classifies_edge_case_rows(spark):
    clean_texts = [generate_text(seed) for seed in range(200)]
    noisy_texts = [generate_text(seed).replace(" ", "### ") for seed in range(200, 210)]
    docs = make_edge_case_documents(spark, [*clean_texts, *noisy_texts])
    rows = classify_by_perplexity(
        docs, docs.filter("doc_id BETWEEN 0 AND 99 OR doc_id = -1")
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 210 + len(EDGE_CASE_ROWS)
    assert [rows_by_id[doc_id].kept for doc_id in range(210)] == [True] * 200 + [
        False
    ] * 10
    assert Counter(rows_by_id[doc_id].tier for doc_id in range(210))["head"] in range(
        55, 85
    )
    training_total, held_out_total = (
        sum(rows_by_id[n].perplexity for n in range(start, start + 100))
        for start in (0, 100)
    )
    assert training_total == pytest.approx(held_out_total, rel=0.1)
    assert (rows_by_id[-1].n_tokens, rows_by_id[-2].n_tokens) == (1, 1)
    assert rows_by_id[-5].n_tokens > 200_000 and rows_by_id[-5].kept
    assert all(
        rows_by_id[doc_id].perplexity is None and rows_by_id[doc_id].kept
        for doc_id in (-6, None)
    )


def test_empty_input(spark):
    assert (
        classify_by_perplexity(
            make_documents(spark, []), make_documents(spark, [])
        ).collect()
        == []
    )


def test_keeps_high_quality_and_rejects_most_low_quality_sample_documents(
    spark, sample_dir
):
    rows_by_id = collect_by_id(queries.perplexity_quality(spark, sample_dir))
    kept_by_label = defaultdict(list)
    for doc_id, label in read_table_as_dict(sample_dir, "labels").items():
        kept_by_label[label["quality"]].append(rows_by_id[doc_id].kept)
    assert sum(kept_by_label[1]) >= 0.98 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.5 * len(kept_by_label[0])
