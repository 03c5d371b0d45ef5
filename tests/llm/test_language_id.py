import random

import pytest

from assentry.llm import queries
from assentry.llm.language_id import predict_language, train
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on an imbalanced corpus where one language accounts for 90% of the rows."""
    languages = ["aa"] * 900 + ["bb", "cc"] * 50
    rows = [
        (seed, generate_text(seed, 60, lang), lang, "web")
        for seed, lang in enumerate(languages)
    ]
    return train(make_edge_case_documents(spark, rows), max_documents=150)


def test_classifies_unseen_documents_using_full_text(spark, model):
    expected = list(SYLLABLES) * 30
    texts = [generate_text(5000 + seed, 15, lang) for seed, lang in enumerate(expected)]
    texts.append(generate_text(1, 2000, "bb") + " " + generate_text(2, 30_000, "cc"))
    predictions_df = predict_language(make_documents(spark, texts), model).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert_same_rows(
        predictions_df, [(n, lang, False) for n, lang in enumerate([*expected, "cc"])]
    )


def test_unknown_languages_are_rejected(spark, model):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(letters, k=3000)) for letters in ("абвгдеж  ", "yhwxf ")
    ]
    assert all(
        row.rejected
        for row in predict_language(make_documents(spark, texts), model).collect()
    )


def test_scores_are_calibrated_for_indistinguishable_languages(spark):
    rows = [
        (seed, generate_text(seed, 60), "xy"[seed % 2], "web") for seed in range(600)
    ]
    predictions = predict_language(
        make_documents(spark, rows[400:]), train(make_documents(spark, rows[:400]))
    ).collect()
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        0.5, abs=0.08
    )
    assert sum(row.rejected for row in predictions) > 0.9 * len(predictions)


def test_more_languages_than_dimensions(spark):
    def make_text(seed: int) -> str:
        letters = [chr(0x4E00 + 5 * (seed % 20) + offset) for offset in range(5)]
        return "".join(random.Random(seed).choices([*letters, " "], k=100))

    rows = [(seed, make_text(seed), f"l{seed % 20}", "web") for seed in range(440)]
    predictions_df = predict_language(
        make_documents(spark, rows[400:]), train(make_documents(spark, rows[:400]))
    )
    assert all(
        row.lang_pred == f"l{row.doc_id % 20}" for row in predictions_df.collect()
    )


def test_handles_edge_case_rows(spark, model):
    predictions = predict_language(make_edge_case_documents(spark), model).collect()
    expected = ["und"] * 4 + ["aa"] * 5 + ["und"]
    assert_same_rows(
        [row[:2] for row in predictions],
        zip((row[0] for row in EDGE_CASE_ROWS), expected),
    )
    assert all(
        (row.score == 0) == row.rejected == (row.lang_pred == "und")
        for row in predictions
    )


def test_handles_empty_and_single_document_corpora(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, ["word"])
    assert predict_language(empty_df, train(single_doc_df)).collect() == []
    assert_same_rows(
        predict_language(single_doc_df, train(empty_df)), [(0, "und", 0.0, True)]
    )
    assert_same_rows(
        predict_language(single_doc_df, train(single_doc_df)), [(0, "aa", 1.0, False)]
    )


def test_held_out_accuracy_on_sample_dataset(spark, sample_dir):
    docs = read_table_as_dict(sample_dir, "documents")
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"]
        for row in predictions.values()
        if row.held_out
    ]
    assert predictions.keys() == docs.keys() and len(is_correct) == pytest.approx(
        len(docs) / 5, rel=0.2
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)
