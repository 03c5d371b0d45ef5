import pytest

from assentry.jobs.sessions import SessionStore
from assentry.sources.numbered import DeliveryTable
from assentry.sources.partitioned import PartitionedTable
from tests.builders import at, list_data_files, raw_table
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at
from tests.task_loads import measure_shuffle_rows_per_task


def make_session_row(user_id: str, start: str, end: str, pageviews: int) -> tuple:
    return (
        "a.example",
        user_id,
        f"2024-03-{start}:00",
        f"2024-03-{end}:00",
        pageviews,
        pageviews,
    )


@pytest.mark.parametrize("step, call", [("_replace", 2), ("record_applied", 1)])
def test_late_event_merges_sessions_and_correction_splits_them(
    spark, tmp_path, step, call
):
    initial_events = [
        at(f"2024-03-{time}:00:00") for time in ("01 10", "01 11", "02 10")
    ]
    late_events = [
        at("2024-03-01 10:30:00", id="bridge", batch_no=1),
        at("2024-03-01 10:30:00", id="bridge", user_id="other", batch_no=2),
        {**initial_events[2], "batch_no": 2},
    ]
    store = SessionStore(spark, str(tmp_path))
    batches_df = raw_table(spark, late_events, "batch_no")
    store.build(raw_table(spark, initial_events))
    unaffected_files = list_data_files(tmp_path / "sessions", "2024-03-02")
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, step, call):
        store.apply_batches(batches_df)

    split_sessions = [
        make_session_row("u", "01 10:00", "01 10:00", 1),
        make_session_row("u", "01 11:00", "01 11:00", 1),
    ]
    merged_session = make_session_row("u", "01 10:00", "01 11:00", 3)
    reassigned_session = make_session_row("other", "01 10:30", "01 10:30", 1)
    changelog = [(1, "retracted", *row) for row in split_sessions] + [
        (1, "added", *merged_session)
    ]
    changelog += [
        (2, "added", *row) for row in (*split_sessions, reassigned_session)
    ] + [(2, "retracted", *merged_session)]
    assert_same_rows(store.apply_batches(batches_df), changelog)
    assert_same_rows(
        store.read(),
        [
            *split_sessions,
            reassigned_session,
            make_session_row("u", "02 10:00", "02 10:00", 1),
        ],
    )
    assert list_data_files(tmp_path / "sessions", "2024-03-02") == unaffected_files


def test_unique_events_are_not_reshuffled_or_rewritten(spark, tmp_path):
    raw_df = raw_table(
        spark, [at("2024-03-01 10:00:00", id=str(n)) for n in range(2000)]
    )
    store = SessionStore(spark, str(tmp_path / "store"))
    stages = measure_shuffle_rows_per_task(spark, tmp_path, lambda: store.build(raw_df))
    assert sum(map(sum, stages)) < 1.1 * 2000

    files = set((tmp_path / "store" / "events").rglob("*.parquet"))
    store.apply_batches(
        raw_table(spark, [at("2024-03-01 10:10:00", batch_no=1)], "batch_no")
    )
    assert files and set((tmp_path / "store" / "events").rglob("*.parquet")) == files
    assert_same_rows(
        store.read(), [make_session_row("u", "01 10:00", "01 10:10", 2001)]
    )


def test_reassigned_event_keeps_user_from_highest_batch(spark, tmp_path):
    def make_reassigned_event(user_id: str, batch_no: int) -> dict:
        return at("2024-03-01 10:00:00", id="moved", user_id=user_id, batch_no=batch_no)

    store = SessionStore(spark, str(tmp_path))
    store.build(raw_table(spark, [at("2024-03-01 10:00:00", id="moved")]))
    batches_df = raw_table(
        spark,
        [make_reassigned_event("v", 2), make_reassigned_event("w", 3)],
        "batch_no",
    )
    with pytest.raises(SimulatedCrash), stop_at(DeliveryTable, "write", 4):
        store.apply_batches(batches_df)
    store.apply_batches(batches_df)
    oldest_batch = [
        at("2024-03-01 10:05:00", id=user, user_id=user, batch_no=1) for user in "uv"
    ]
    store.apply_batches(
        raw_table(spark, [*oldest_batch, make_reassigned_event("x", 1)], "batch_no")
    )
    other_sessions = [
        make_session_row(user, "01 10:05", "01 10:05", 1) for user in "uv"
    ]
    assert_same_rows(
        store.read(),
        [*other_sessions, make_session_row("w", "01 10:00", "01 10:00", 1)],
    )
