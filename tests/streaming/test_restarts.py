"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from assentry.operators.clean import flatten
from assentry.plans import streams
from assentry.sources.dataset import raw_events
from assentry.sources.landing import parse_raw_events, stream_lines
from assentry.sources.replay import Replay, stream_raw_events
from assentry.streaming.rates import SlidingConsentRateStream
from assentry.streaming.tables import (
    CleanEventStream,
    HourlyMetricsStream,
    RawTableStream,
)
from assentry.streaming.visitors import AskAnswerStream, SessionStream, WithdrawalStream
from assentry.workspace import session_settings
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    event,
    make_consent_given,
    write_landed_files,
    make_json_line,
    write_raw_events,
)
from tests.compare import assert_same_rows, sort_rows

JOBS = {
    "stream_hourly_metrics": HourlyMetricsStream,
    "stream_sliding_consent_rate": SlidingConsentRateStream,
    "stream_consent_withdrawals": WithdrawalStream,
    "stream_user_sessions": SessionStream,
    "stream_ask_answers": AskAnswerStream,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_job(job_class, spark, base_dir: Path):
    return job_class(spark, f"{base_dir}/table", f"{base_dir}/checkpoint")


def delete_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    commits_dir = Path(job.query_checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(job_class, spark, data_dir: str, base_dir: Path):
    """Stream the dataset as three files split mid-hour, restarting the job for each file.

    The first run loses its last commit, and the other two are flushed. Return the final output.
    """
    events = pq.read_table(f"{data_dir}/raw_events.parquet")
    events = events.take(pc.sort_indices(events["datehour"]))
    (base_dir / "in").mkdir()
    rows_per_file = len(events) // 3 + 1
    for i in range(3):
        pq.write_table(
            events.slice(i * rows_per_file, rows_per_file),
            base_dir / "in" / f"{i}.parquet",
        )
        job = make_job(job_class, spark, base_dir)
        job.catch_up(stream_raw_events(spark, f"{base_dir}/in"))
        if i == 0:
            delete_last_commit(job)
        else:
            job.flush()
    return job.read()


def assert_events_complete_and_unique(events, raw_df) -> None:
    source_rows, events = set(sort_rows(flatten(raw_df))), sort_rows(events)
    assert set(events) <= source_rows
    dedup_keys = {(row[0], row[3]) for row in source_rows}
    assert sorted((row[0], row[3]) for row in events) == sorted(dedup_keys)


def test_deduplicates_across_batches_and_restarts(spark, awkward_dir, tmp_path):
    result_df = run_with_restarts(CleanEventStream, spark, awkward_dir, tmp_path)
    assert_events_complete_and_unique(result_df, raw_events(spark, awkward_dir))


def test_clean_event_stream_is_complete_and_deduplicated(spark, data_dir):
    result_df = streams.stream_clean_events(spark, data_dir)
    assert_events_complete_and_unique(result_df, raw_events(spark, data_dir))


def test_clean_event_stream_ingests_events_arriving_weeks_late(spark, tmp_path):
    old_hour = "2024-01-01-10"
    new_hour = "2024-03-01-10"
    deliveries = [
        [("1", old_hour)],
        [("1", new_hour)],
        [("2", new_hour)],
        [("1", old_hour), ("2", old_hour)],
    ]
    job = make_job(CleanEventStream, spark, tmp_path)
    for i, keys in enumerate(deliveries):
        rows = [event(id=event_id, datehour=hour) for event_id, hour in keys]
        write_raw_events(tmp_path / "in" / f"{i}.parquet", rows)
        job.catch_up(stream_raw_events(spark, f"{tmp_path}/in"))
    expected = [("1", old_hour), ("2", old_hour), ("1", new_hour), ("2", new_hour)]
    assert_same_rows(job.read().select("event_id", "datehour"), expected)


def test_each_landed_file_is_appended_exactly_once(spark, tmp_path):
    deliveries = [
        {
            "datehour=11/a.json": [make_json_line(id="1"), make_json_line(id="1")],
            "datehour=11/b.json.tmp": [make_json_line()],
        },
        {
            "datehour=10/_a.json": [make_json_line(id="2")],
            "datehour=11/b.json": ["no JSON, made up"],
        },
        {"datehour=10/.b.json": [make_json_line(id="3")]},
    ]
    for files in deliveries:
        job = make_job(RawTableStream, spark, tmp_path)
        stream_df = parse_raw_events(
            stream_lines(spark, write_landed_files(tmp_path / "in", files))
        )
        job.catch_up(stream_df)
        delete_last_commit(job)
    job.catch_up(stream_df)
    expected = [("1", "11"), ("1", "11"), ("2", "10"), ("3", "10"), (None, "11")]
    assert_same_rows(job.read().select("id", "datehour"), expected)


def test_consent_state_persists_across_snapshots(spark, tmp_path):
    accepted_at = "2024-01-01 10:00:00"
    withdrawn_at = "2024-12-01 10:00:00"
    other_user_answers = [
        make_consent_given(f"2024-0{month}-01 10:00:00", CONSENT_TOKEN, user_id="other")
        for month in range(2, 7)
    ]
    answers = [
        make_consent_given(accepted_at, CONSENT_TOKEN),
        *other_user_answers,
        make_consent_given(withdrawn_at, NO_CONSENT_TOKEN, id="last"),
    ]
    for i, answer in enumerate(answers):
        write_raw_events(tmp_path / "in" / f"{i}.parquet", [answer])
    job = make_job(WithdrawalStream, spark, tmp_path)
    job.snapshot_every = 2
    result_df = job.replay(
        [stream_raw_events(spark, f"{tmp_path}/in", files_per_batch=1)]
    )
    assert_same_rows(result_df, [("a.example", "u", "last", withdrawn_at, accepted_at)])


def test_replay_emits_each_row_once_in_hour_order(spark, awkward_dir, tmp_path):
    raw_df = raw_events(spark, awkward_dir)
    assert len(list(Replay(raw_df, str(tmp_path), min_parts=4))) == 4
    parts = [
        pq.read_table(part_dir).to_pylist()
        for part_dir in sorted(tmp_path.glob("released/*"))
    ]
    hours = [[row["datehour"] for row in part] for part in parts]
    assert all(max(earlier) < min(later) for earlier, later in zip(hours, hours[1:]))
    assert_same_rows(sum(parts, []), raw_df)
