import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from assentry.llm import queries
from assentry.llm.bag_minhash import build_shingle_bags, compute_minhash_signatures
from assentry.llm.near_dedup import drop_near_duplicates, find_duplicate_clusters
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    replace_random_words,
    reference_connected_components,
    make_edge_case_documents,
    generate_text,
    read_table_as_dict,
)


def count_shingles(text: str, width: int = 5) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    overlap = Counter()
    for doc_id, bag in bags.items():
        for shingle, count in bag.items():
            inverted_index[shingle].append((doc_id, count))
    for postings in inverted_index.values():
        for (a, count_a), (b, count_b) in combinations(postings, 2):
            overlap[a, b] += min(count_a, count_b)
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    edges = [
        (a, b)
        for (a, b), n in overlap.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_connected_components(texts, edges).items()
    ]


@pytest.mark.parametrize(
    "counts",
    [
        ((1, 1, 0), (1, 1, 1)),
        ((3, 5, 0), (4, 6, 1)),
        ((700, 2, 1), (300, 2, 9)),
        ((5,), (7,)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(counts):
    texts = [
        "".join(f"w{word} " * count for word, count in enumerate(word_counts))
        for word_counts in counts
    ]
    signature_a, signature_b = compute_minhash_signatures(
        build_shingle_bags(pa.array(texts), 1), 20_000
    )
    expected = sum(map(min, *counts)) / sum(map(max, *counts))
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = [generate_text(seed, 1 + seed**2) + " la" * seed for seed in range(40)]
    batched = compute_minhash_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    unbatched = [
        compute_minhash_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_large_clusters_and_transitive_chains_match_brute_force(spark, monkeypatch):
    """Indirect variants do not match their bucket pivots, so only tiled comparison can link them."""
    monkeypatch.setattr("assentry.llm.near_dedup._BLOCK_TEXTS", 8)
    original = generate_text(1, 200)
    chain = [generate_text(2, 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(90)
    ]
    indirect_variants = [
        replace_random_words(text, 100 + seed, 2) for seed, text in enumerate(variants)
    ]
    texts = [
        *indirect_variants,
        *variants,
        *[original] * 300,
        *chain,
        original.upper().replace(".", "!"),
    ]
    clusters_df = find_duplicate_clusters(make_documents(spark, texts))
    assert_same_rows(clusters_df, brute_force_dedup(dict(enumerate(texts))))


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    phrase = "one two three four five "
    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += [phrase * 40, phrase * 10, phrase * 38]
    clusters_df = find_duplicate_clusters(make_documents(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters_df, enumerate([0, 0, 2, 3, 4, 5, 4]))


def test_edge_case_rows(spark):
    shared_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(5, 100_000)
    docs = make_edge_case_documents(
        spark,
        [
            replace_random_words(LONG_TEXT, 1, 500),
            shared_prefix_text,
            "...",
            "...",
            "!",
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [-2, -3, -4, -5, -6, -7, None, None, 1, 2, 4]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_empty_input(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).collect() == []


def test_sample_dataset_matches_brute_force(spark, sample_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_table_as_dict(sample_dir, "documents").items()
    }
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_dedup(texts)
    )
