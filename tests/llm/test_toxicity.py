"""Tests for toxicity scoring. The insults and their obfuscations are synthetic and target no one."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from assentry.llm import queries
from assentry.llm.string_kernel import DECAY, DEGREE, MAX_SPAN, Landmarks
from assentry.llm.toxicity import score, train
from tests.builders import table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dimwit", "blockhead", "nincompoop", "halfwit"]


def generate_sentence(seed: int, insult: str = "") -> str:
    words = generate_text(seed, 9).split()
    words.insert(random.Random(seed).randrange(10), insult)
    return " ".join(words) + "."


def reference_kernel(word_a: str, word_b: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, features = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i < MAX_SPAN:
                features[padded[i], padded[j], padded[k]] += DECAY ** (k - i)
        return features

    def dot(a: Counter, b: Counter) -> float:
        return sum(weight * b[feature] for feature, weight in a.items())

    a = extract_features(word_a)
    b = extract_features(word_b)
    return (dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))) ** DEGREE


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_sentence(seed, INSULTS[seed // 5 % 4] * (seed % 5 == 0))
        for seed in range(600)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(600)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (-1, 1), (-2, 0), (9999, 1)]
    return train(
        make_edge_case_documents(spark, texts),
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA)),
    )


def test_kernel_matches_reference_and_nystrom_is_exact_on_landmarks():
    words = ["dimwit", "diimwit", "a", "aaaaaaaaaaaa", "été", "timid"]
    landmarks = Landmarks(words[:4])
    kernel = landmarks.kernel(words)
    assert np.allclose(
        kernel, [[reference_kernel(a, b) for b in words[:4]] for a in words], atol=1e-6
    )
    embeddings = kernel @ landmarks.whitening()
    assert np.allclose(embeddings @ embeddings[:4].T, kernel, atol=1e-5)


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscations = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
        "half-wit",
        "dim*wit",
        "blockheads",
    ]
    obfuscations += [
        "blocckhead",
        "nincxompoop",
        "halfwiit",
        "nincompooop",
        "diimwit",
        "bl0ckhead",
    ]
    texts = [
        generate_sentence(1000 + n, word)
        for n, word in enumerate([*obfuscations, *[""] * 200])
    ]
    rows_by_id = collect_by_id(score(make_documents(spark, texts), model))
    assert [
        word for n, word in enumerate(obfuscations) if rows_by_id[n].score < 0.3
    ] == []
    assert sum(row.score >= 0.3 for row in rows_by_id.values()) == len(obfuscations)


def test_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    texts = [
        f"{LONG_TEXT} dimwit",
        LONG_TEXT.replace(".", "").replace("\n", " ") + " dimwit",
    ]
    rows = score(
        make_edge_case_documents(spark, [*texts, "x" * 300_000]), model
    ).collect()
    assert len(rows) == 3 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.score >= 0.3} == {0, 1}
    assert len({row.score for row in rows if row.doc_id == -7}) == 1


@pytest.mark.parametrize("labels, expected", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_single_class_or_empty_labels(spark, labels, expected):
    docs = make_documents(spark, ["some words", None])
    model = train(docs, table(spark, labels, LABEL_SCHEMA))
    scores = [row.score for row in score(docs, model).collect()]
    assert scores == pytest.approx([expected] * 2, abs=0.01)
    assert score(make_documents(spark, []), model).collect() == []


def test_held_out_f1_score_on_large_dataset(spark, large_dir):
    labels = read_table_as_dict(large_dir, "labels")
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .collect()
        if row.doc_id in labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
