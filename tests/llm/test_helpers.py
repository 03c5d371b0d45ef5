import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from assentry.llm import quantile_sketch
from assentry.llm.arrays import hash_spans
from assentry.llm.ranks import with_rank
from assentry.llm.shards import pack, sum_by_key, unpack
from assentry.llm.texts import DIGIT, ROW_BITS, TextBatch, split_batches, spans
from tests.builders import table
from tests.compare import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats(width=32, allow_nan=False)),
)
def test_pack_unpack_round_trip_is_lossless(keys, values):
    columns = [np.sort(np.array(keys, np.int64)), np.array(values, np.float32)]
    for actual, expected in zip(unpack(pack(*columns)), columns, strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_sum_by_key_is_unaffected_by_intermediate_merges(monkeypatch):
    monkeypatch.setattr("assentry.llm.shards._PENDING_RECORDS", 5)
    parts = [[np.array([1, 2, i]), np.array([1, 1, 1])] for i in range(10)]
    keys, sums = sum_by_key(parts)
    assert dict(zip(keys, sums)) == dict.fromkeys(range(10), 1) | {1: 11, 2: 11}


def test_word_hash_ignores_position_and_case():
    texts = TextBatch(pa.array(["Été 😀 b2", None, "", "x, ÉTÉ!b2"]))
    start, end = spans(texts.kinds >= DIGIT)
    first_hash, second_hash, other_hash, *repeated_hashes = hash_spans(
        texts.points, start, end
    )
    assert texts.per_text(start).tolist() == [2, 0, 0, 3]
    assert (
        repeated_hashes == [first_hash, second_hash]
        and len({first_hash, second_hash, other_hash}) == 3
    )


def test_split_batches_preserves_rows_and_respects_size_limits():
    texts = [None] * 9000 + ["x" * 700_000] * 5 + [""]
    batches = list(split_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len(batch) <= 2**ROW_BITS and batch.nbytes < 1_500_000 for batch in batches
    )


def test_sketches_merge_exactly_and_meet_relative_error_bound(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(0, 3) for _ in range(3000)]
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    rows = table(spark, rows, "whole string, part int, value double")
    full_sketch = quantile_sketch.build_sketch(rows, ["whole"], "value")
    partial_sketches = quantile_sketch.build_sketch(rows, ["whole", "part"], "value")
    assert_same_rows(
        quantile_sketch.merge_sketches(partial_sketches, ["whole"]), full_sketch
    )
    actual = quantile_sketch.estimate_quantiles(
        full_sketch, ["whole"], {"low": 0.01, "high": 0.75}
    ).first()
    expected = np.quantile(values, [0.01, 0.75], method="inverted_cdf")
    assert [actual.low, actual.high] == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_ranks_are_consecutive_even_with_ties(spark):
    rows = [(1, 900, i // 3) for i in range(900)] + [(2, 1, None)]
    rows = table(spark, rows, "group int, size long, id long")
    ranks_by_group = defaultdict(list)
    for row in with_rank(rows, "group", "size", [col("id")]).collect():
        ranks_by_group[row.group].append(row.rank)
    assert {group: sorted(ranks) for group, ranks in ranks_by_group.items()} == {
        1: list(range(900)),
        2: [0],
    }
