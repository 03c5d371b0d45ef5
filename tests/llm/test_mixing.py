import math
from collections import Counter

import pytest

from assentry.llm import queries
from assentry.llm.mixing import (
    mix,
    schedule_documents,
    compute_tempered_weights,
    to_integer_shares,
)
from assentry.workspace import materialize, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.task_loads import measure_shuffle_rows_per_task


def make_corpus(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents(
        spark, [(n, "text", "aa", source) for n, source in enumerate(sources)]
    )


def assert_proportional_mix(rows: list, block_size: int = 1) -> None:
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    weights = {row.source: row.weight for row in rows}
    block_counts = Counter()
    assert [row.position for row in selected] == list(range(len(selected)))
    assert all(row.release <= row.slot < row.deadline for row in selected)
    blocks = {(row.slot, row.source, row.block) for row in selected}
    assert len(blocks) * block_size == len(selected)
    for n_slots, row in enumerate(selected[::block_size], 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * n_slots) < 1
            for source, weight in weights.items()
        )


def test_integer_shares_preserve_exact_ratios_when_possible():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1 / 3, 1 / 6]) == [2, 1]
    assert to_integer_shares([1e-20, 3e-20]) == [1, 3]
    first, second = to_integer_shares([math.pi, 1])
    assert first / second == pytest.approx(math.pi, rel=1e-9)
    assert to_integer_shares([1.0, 2.0**-70]) == [2**70, 1]


def test_mix_follows_explicit_weights_until_a_source_is_exhausted(spark):
    docs = make_corpus(
        spark, {"web": 900, "books": 62, None: 400, "unwanted": 50, "crumb": 2}
    )
    weights = {"web": 0.7, "books": 0.1, None: 0.2, "crumb": 0.5, "absent": 3}
    rows = schedule_documents(docs, weights, block_size=3).collect()
    assert_proportional_mix(rows, block_size=3)
    selected_counts = Counter(row.source for row in rows if row.selected)
    assert len(rows) == 1414 and selected_counts.keys() == {"web", "books", None}
    assert selected_counts["books"] == 60 and 420 <= selected_counts["web"] <= 441
    assert_same_rows(
        schedule_documents(docs.repartition(5), weights, block_size=3), rows
    )


def test_default_weights_downsample_dominant_source_and_retain_all_other_rows(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, {"hot": 900, "a": 150, "b": 149, "tiny": 1})
    )
    rows = schedule_documents(docs).collect()
    mixed_df = mix(docs)
    assert_proportional_mix(rows)
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in selected
    ]
    assert mixed_df.columns == docs.columns
    selected_counts = Counter(row.source for row in selected)
    assert selected_counts.pop("hot") == pytest.approx(math.sqrt(900 * 300), abs=3)
    assert selected_counts == {"a": 150, "b": 149, "tiny": 1}


def test_tempered_weights_retain_rarest_source_in_large_corpus():
    weights = compute_tempered_weights(
        {"hot": 13 * 10**10, "a": 10**10, "b": 2 * 10**10, "tiny": 1}
    )
    assert (weights["a"], weights["b"], weights["tiny"]) == (10**10, 2 * 10**10, 1)
    assert weights["hot"] / weights["a"] == pytest.approx(math.sqrt(13 * 4))


def test_large_mix_with_rare_source_schedules_every_document(spark):
    source_expr = (
        "CASE WHEN id = 0 THEN 'tiny' WHEN id < 200002 THEN 'a' ELSE 'b' END AS source"
    )
    docs = spark.range(600_005).selectExpr("id AS doc_id", source_expr)
    scheduled_df = schedule_documents(docs, {"tiny": 1, "a": 200_001, "b": 400_003})
    position_stats = scheduled_df.selectExpr(
        "count(DISTINCT position)", "max(position)"
    ).first()
    assert tuple(position_stats) == (600_005, 600_004)


def test_edge_case_rows(spark):
    rows = schedule_documents(
        make_edge_case_documents(spark), {"web": 3, None: 2}
    ).collect()
    assert_proportional_mix(rows)
    assert len(rows) == 10 and all(row.selected for row in rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rows_with_duplicate_or_null_ids_get_one_position_each(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("assentry.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    rows = [([7, None, n][n % 3], f"web {n}", "aa", "web") for n in range(100, 130)]
    rows += [([7, None][n % 2], f"other {n}", "aa", None) for n in range(10)]
    mixed_rows = mix(make_documents(spark, rows), {"web": 1, None: 1}).collect()
    assert [row.source for row in mixed_rows] == [None, "web"] * 10
    assert len(set(mixed_rows)) == 20 and set(mixed_rows) <= set(rows)


def test_skewed_duplicate_rows_are_spread_across_tasks(spark, tmp_path):
    doc_id_expr = "IF(id % 2 = 0, 0, id) AS doc_id"
    docs = materialize(
        spark.range(20_002).selectExpr(doc_id_expr, "'web' AS source", "'same' AS text")
    )
    mixed_rows = []
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        task_rows_by_stage = measure_shuffle_rows_per_task(
            spark, tmp_path, lambda: mixed_rows.extend(mix(docs).collect())
        )
    assert Counter(mixed_rows) == Counter(docs.collect())
    assert max(map(max, task_rows_by_stage)) < 10_001


def test_empty_input_and_zero_or_negative_weights(spark):
    assert mix(make_documents(spark, [])).collect() == []
    assert (
        not schedule_documents(make_corpus(spark, {"web": 1}), {"web": 0})
        .first()
        .selected
    )
    with pytest.raises(ValueError):
        schedule_documents(make_corpus(spark, {"web": 1}), {"web": -1})


def test_sample_dataset_mix_is_proportional(spark, sample_dir):
    assert_proportional_mix(queries.source_mix(spark, sample_dir).collect())
