"""Reloads and late batches rewrite only affected hours and can resume after a crash at any step."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from assentry.jobs import late, reloads
from assentry.jobs.events import store_hourly_metrics
from assentry.jobs.register import ConsentRegister
from assentry.sources.partitioned import PartitionedTable
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    list_data_files,
    event,
    make_consent_given,
    raw_table,
)
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at
from tests.task_loads import measure_shuffle_rows_per_task

RAW_EVENTS = [
    event(id="1", datehour="10"),
    event(id="2", datehour="10"),
    event(id="3", datehour="11"),
    event(id="4", datehour="quiet"),
]
RELOADED_EVENTS = [
    event(id="5", datehour="10", load_no=1),
    event(id="6", datehour="new", load_no=1),
    event(id="7", datehour="10", domain="b.example", load_no=2),
    event(id="8", datehour="11", domain=None, load_no=2),
]
LATE_EVENTS = [
    event(id="1", datehour="10", domain="b.example", batch_no=1),
    event(id="5", datehour="10", batch_no=1),
    event(id="1", datehour="10", domain="c.example", batch_no=2),
    event(id="2", datehour="10", domain=None, batch_no=2),
    event(id="3", datehour="11", domain="b.example", batch_no=2),
]


class DeliveryCase(NamedTuple):
    store: Callable[[DataFrame, str], object]
    apply: Callable[[DataFrame, DataFrame, str], DataFrame]
    deliveries: list[dict]
    columns: list[str]
    expected: list[tuple]


CASES = {
    "replace_hours": DeliveryCase(
        reloads.store_raw_events,
        lambda raw_df, loads_df, path: reloads.replace_hours(loads_df, path),
        RELOADED_EVENTS,
        ["datehour", "id"],
        [("10", "7"), ("11", "8"), ("new", "6"), ("quiet", "4")],
    ),
    "refresh_metrics": DeliveryCase(
        store_hourly_metrics,
        lambda raw_df, loads_df, path: reloads.refresh_metrics(loads_df, path),
        RELOADED_EVENTS,
        ["datehour", "domain", "pageviews"],
        [("10", "b.example", 1), ("new", "a.example", 1), ("quiet", "a.example", 1)],
    ),
    "merge_late_events": DeliveryCase(
        late.store_events,
        lambda raw_df, batches_df, path: late.merge_late_events(batches_df, path),
        LATE_EVENTS,
        ["event_id", "batch_no"],
        [("1", 2), ("2", 0), ("3", 2), ("4", 0), ("5", 1)],
    ),
    "update_metrics": DeliveryCase(
        store_hourly_metrics,
        late.update_metrics,
        LATE_EVENTS,
        ["datehour", "domain", "pageviews"],
        [
            ("10", "a.example", 2),
            ("10", "c.example", 1),
            ("11", "b.example", 1),
            ("quiet", "a.example", 1),
        ],
    ),
}


@pytest.mark.parametrize("step, call", [("_replace", 2), ("record_applied", 1)])
@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_resumes_after_crash_and_is_idempotent(spark, tmp_path, case, step, call):
    path = str(tmp_path)
    raw_df = raw_table(spark, RAW_EVENTS)
    sequence_col = "load_no" if case.deliveries is RELOADED_EVENTS else "batch_no"
    deliveries_df = raw_table(spark, case.deliveries, sequence_col)
    case.store(raw_df, path)
    unaffected_files = list_data_files(path, "quiet")

    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, step, call):
        case.apply(raw_df, deliveries_df, path)
    assert_same_rows(
        case.apply(raw_df, deliveries_df, path).select(case.columns), case.expected
    )
    assert list_data_files(path, "quiet") == unaffected_files

    files = list_data_files(path)
    assert_same_rows(
        case.apply(raw_df, deliveries_df, path).select(case.columns), case.expected
    )
    assert list_data_files(path) == files


@pytest.mark.parametrize("name", ["replace_hours", "refresh_metrics"])
def test_older_load_does_not_overwrite_newer_partitions(spark, tmp_path, name):
    case = CASES[name]
    raw_df = raw_table(spark, RAW_EVENTS)
    loads_df = raw_table(spark, RELOADED_EVENTS, "load_no")
    case.store(raw_df, str(tmp_path))
    for load_no in (2, 1):
        stored_df = case.apply(
            raw_df, loads_df.filter(f"load_no = {load_no}"), str(tmp_path)
        )
    assert_same_rows(stored_df.select(case.columns), case.expected)


def test_small_late_batch_does_not_shuffle_unaffected_rows(spark, tmp_path):
    path = f"{tmp_path}/events"
    batch_df = raw_table(spark, LATE_EVENTS[:2], "batch_no")
    existing_events = [event(id=str(i), datehour="10") for i in range(3000)]
    late.store_events(raw_table(spark, existing_events), path)
    stages = measure_shuffle_rows_per_task(
        spark, tmp_path, lambda: late.merge_late_events(batch_df, path)
    )
    assert sum(map(sum, stages)) < 50
    assert late.get_event_table(spark, path).read().count() == 3000


def test_update_metrics_rejects_history_missing_applied_batches(spark, tmp_path):
    raw_df = raw_table(spark, RAW_EVENTS)
    batches_df = raw_table(spark, LATE_EVENTS, "batch_no")
    late.update_metrics(raw_df, batches_df.filter("batch_no = 1"), str(tmp_path))
    with pytest.raises(ValueError, match=r"lack batches applied earlier: \[1\]"):
        late.update_metrics(raw_df, batches_df.filter("batch_no = 2"), str(tmp_path))


@pytest.mark.parametrize("numbers", [(1, 2), (2, 1)])
def test_register_keeps_latest_consent_despite_batch_order_and_crash(
    spark, tmp_path, numbers
):
    early, middle, latest = (f"2024-03-01 10:0{minute}:00" for minute in range(3))
    register = ConsentRegister(spark, str(tmp_path))
    initial_events = [
        make_consent_given(middle, CONSENT_TOKEN, user_id="ann", id="a"),
        make_consent_given(middle, CONSENT_TOKEN, user_id="bob", id="b"),
    ]
    register.build(raw_table(spark, initial_events), buckets=3)
    late_events = [
        make_consent_given(early, NO_CONSENT_TOKEN, user_id="ann", batch_no=numbers[0]),
        make_consent_given(
            latest, CONSENT_TOKEN, user_id="bob", id="c", batch_no=numbers[0]
        ),
        make_consent_given(
            latest, NO_CONSENT_TOKEN, user_id="bob", id="c", batch_no=numbers[1]
        ),
        make_consent_given(
            "2024-02-30 10:00:00", NO_CONSENT_TOKEN, user_id="eve", batch_no=numbers[1]
        ),
    ]
    batches_df = raw_table(spark, late_events, "batch_no")
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, "_replace"):
        register.upsert_batches(batches_df)
    register.upsert_batches(batches_df)
    assert_same_rows(
        register.read(),
        [
            ("a.example", "ann", 1, middle, "a", early),
            ("a.example", "bob", 0, latest, "c", middle),
        ],
    )


def test_upsert_is_visible_immediately_and_compaction_rewrites_only_its_bucket(
    spark, tmp_path
):
    register = ConsentRegister(spark, str(tmp_path))
    consent_events = [
        make_consent_given("2024-03-01 10:00:00", CONSENT_TOKEN, user_id=f"u{i}")
        for i in range(30)
    ]
    register.build(raw_table(spark, consent_events), buckets=3)
    files = list_data_files(tmp_path)
    register.upsert(
        raw_table(
            spark,
            [make_consent_given("2024-03-02 10:00:00", NO_CONSENT_TOKEN, user_id="u0")],
        )
    )
    expected = [(f"u{i}", int(i > 0)) for i in range(30)]
    assert_same_rows(register.read().select("user_id", "user_consent"), expected)
    assert list_data_files(tmp_path) == files

    register.compact()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("user_id", "user_consent"), expected
    )
    assert len(list_data_files(tmp_path) & files) == 2


def test_upsert_requires_existing_register(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ConsentRegister(spark, str(tmp_path)).upsert(raw_table(spark, []))
