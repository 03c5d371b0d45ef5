"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest

from assentry.llm import queries
from assentry.llm.secret_scan import bootstrap_samples, scan_for_secrets, train
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_no_python_udfs,
    read_table_as_dict,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def known_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train(table(spark, [], SAMPLE_SCHEMA))


def test_known_secret_types_match_reference_regexes(spark, untrained):
    fragments = ["token", "PassWord", "api_key", "ApiKey", "ſecret", "secret"]
    fragments += ["=", " = '", '": "', ":"]
    fragments += [
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "abcdefg",
        " ",
        "\n",
        "😀",
        "é",
        "=x",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(200)]
    texts += [
        "token=secret: abcdefghij",
        "f" * 31,
        "f" * 32,
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
    ]
    spans_df = scan_for_secrets(make_documents(spark, texts), untrained)
    assert_same_rows(spans_df, enumerate(map(known_spans, texts)))


def test_model_distinguishes_keys_from_identifiers(spark):
    identifiers = [
        name for module in (random, re, string, pytest, hashlib) for name in dir(module)
    ]
    samples = [(name, False) for name in identifiers] + [
        (random_key(n), True) for n in range(500)
    ]
    model = train(
        table(spark, [*samples, (None, True), ("x", None), ("", False)], SAMPLE_SCHEMA)
    )
    benign_text = (
        "call register_default_options or CollectionReporter with internationalization"
    )
    texts = [f"😀 {random_key(1000 + seed)} {benign_text}" for seed in range(50)]
    spans_per_doc = [
        row.spans
        for row in scan_for_secrets(
            make_documents(spark, texts), model, min_ratio=0.1
        ).collect()
    ]
    assert all(spans in ([], [("random", 2, 34)]) for spans in spans_per_doc)
    assert sum(map(len, spans_per_doc)) >= 45


def test_bootstrapped_model_detects_keys_without_duplicating_known_spans(spark):
    corpus = [generate_text(seed) for seed in range(400)]
    model = train(bootstrap_samples(make_edge_case_documents(spark, corpus)))
    texts = [
        f"see {random_key(1)}",
        f"token={random_key(2)}",
        "sandor_venka_belris_moli",
        *corpus,
    ]
    spans_df = scan_for_secrets(make_documents(spark, texts), model).filter(
        "size(spans) > 0"
    )
    assert_same_rows(spans_df, [(0, [("random", 4, 36)]), (1, [("assign", 0, 38)])])


def test_edge_case_rows(spark, untrained):
    texts = [f"{LONG_TEXT} passwd=abcdefgh", "é secret:12345678 " * 20_000]
    expected = [
        *enumerate(map(known_spans, texts)),
        *((row[0], []) for row in EDGE_CASE_ROWS),
    ]
    assert_same_rows(
        scan_for_secrets(make_edge_case_documents(spark, texts), untrained), expected
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = [
        f'😀 Token = "{"f" * 32}"',
        f"api_key:AKIA{'A' * 12}",
        "password = 1234567",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    counts = [(1, 0, 1), (1, 1, 0), (0, 0, 0)]
    spans = ["assign:2:43,hex:11:43", "assign:0:24,access:8:24", ""]
    expected = [
        (n, *counts[n], hashlib.sha256(spans[n].encode()).hexdigest()) for n in range(3)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_for_secrets(empty_df, train(bootstrap_samples(empty_df))).collect() == []
    )


def test_sample_dataset_matches_reference_regexes(spark, sample_dir):
    spans_df = queries.secret_spans(spark, sample_dir)
    rows_by_id = collect_by_id(spans_df)
    assert has_no_python_udfs(spans_df)
    for doc_id, doc in read_table_as_dict(sample_dir, "documents").items():
        spans, row = known_spans(doc["text"]), rows_by_id[doc_id]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(
            serialized.count(kind) for kind in ("assign", "access", "hex")
        )
