"""Tests that streams lose no late data and that per-batch cost does not grow with table size."""

import pyarrow.parquet as pq
import pytest

from assentry import apps
from assentry.operators.metrics import hourly_metrics
from assentry.plans.sql import load_sql
from assentry.sources.replay import stream_raw_events
from assentry.streaming.stores import BatchLog
from assentry.workspace import session_settings
from tests.builders import (
    HOUR,
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    asked,
    at,
    event,
    make_consent_given,
    raw_table,
    write_raw_events,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.task_loads import measure_shuffle_rows_per_task

# The second delivery advances the watermark to 2024-03-05 09:59:59, so the third is late. Its events
# fall between two consent answers, answer a prompt, merge two sessions, duplicate an event, extend a
# session that is still open, and grant the consent that the fourth delivery withdraws.
DELIVERIES = [
    [
        asked("2024-03-01 09:50:00", id="repeated"),
        make_consent_given("2024-03-01 08:00:00", NO_CONSENT_TOKEN),
        make_consent_given("2024-03-01 10:40:00", NO_CONSENT_TOKEN),
        at("2024-03-01 10:00:00", user_id="unconcerned"),
    ],
    [
        at("2024-03-05 10:10:00", user_id="open"),
        make_consent_given("2024-03-07 10:00:00", CONSENT_TOKEN, user_id="new"),
    ],
    [
        make_consent_given("2024-03-01 10:15:00", CONSENT_TOKEN),
        asked("2024-03-01 09:50:00", id="repeated", datehour=HOUR),
        asked("2024-03-01 10:20:00", user_id="only late"),
        make_consent_given("2024-03-05 09:50:00", CONSENT_TOKEN, user_id="open"),
    ],
    [make_consent_given("2024-03-09 10:00:00", NO_CONSENT_TOKEN, user_id="open")],
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    "name",
    ["user_sessions", "ask_answers", "consent_withdrawals", "sliding_consent_rate"],
)
def test_output_includes_events_arriving_days_late(spark, tmp_path, name):
    paths = {key: f"{tmp_path}/{key}" for key in ("input", "output", "checkpoint")}
    for i, rows in enumerate(DELIVERIES):
        write_raw_events(tmp_path / "input" / f"{i}.parquet", rows)
        apps.stream(spark, name, source="parquet", **paths)
    apps.flush(spark, name, source="parquet", **paths)
    write_raw_events(tmp_path / "raw_events.parquet", sum(DELIVERIES, []))
    result_df = apps.STREAMS[name](spark, paths["output"], paths["checkpoint"]).read()
    assert_matches_sql(result_df, load_sql(f"stream_{name}"), str(tmp_path))


def test_running_stream_logs_late_rows_and_saves_them_for_repair(
    spark, tmp_path, caplog
):
    job = apps.STREAMS["user_sessions"](
        spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    write_raw_events(tmp_path / "input" / "0.parquet", DELIVERIES[1])
    write_raw_events(tmp_path / "late.parquet", DELIVERIES[2])
    query = job.start(stream_raw_events(spark, f"{tmp_path}/input"), "1 second")
    try:
        query.processAllAvailable()
        (tmp_path / "input" / "1.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.late_rows().select("event_id"), [(row["id"],) for row in DELIVERIES[2]]
    )
    assert job.needs_repair() and "4 late rows" in caplog.text
    job.flush()
    job.repair(raw_table(spark, DELIVERIES[1] + DELIVERIES[2]), flushed=True)
    expected = [("u", 2), ("only late", 1), ("open", 2), ("new", 1)]
    assert_same_rows(job.read().select("user_id", "events"), expected)


@pytest.mark.parametrize(
    "name, batches",
    [("hourly_metrics", 20), ("clean_events", 5), ("sliding_consent_rate", 5)],
)
def test_shuffle_rows_per_batch_do_not_grow_with_partition_size(
    spark, tmp_path, name, batches
):
    def make_batch_rows(batch_id: int) -> list[dict]:
        """Build new events on new domains, plus five duplicates of the previous batch's ids.

        The duplicates have earlier timestamps than the originals.
        """
        make_event = at if name == "hourly_metrics" else asked
        return [
            make_event(
                f"2024-03-01 10:{59 - batch_id}:00",
                id=str(i),
                domain=f"{batch_id}-{i % 50}",
                user_id=f"u{i % 70}",
            )
            for i in range(200 * batch_id - 5, 200 * batch_id + 200)
        ]

    def measure_batch_shuffle(*batch_ids: int) -> int:
        for batch_id in batch_ids:
            write_raw_events(
                tmp_path / "input" / f"{batch_id}.parquet", make_batch_rows(batch_id)
            )
        (log_dir := tmp_path / f"log{batch_ids[-1]}").mkdir()
        stream_df = stream_raw_events(spark, f"{tmp_path}/input", files_per_batch=1)
        return sum(
            map(
                sum,
                measure_shuffle_rows_per_task(
                    spark, log_dir, lambda: job.catch_up(stream_df)
                ),
            )
        )

    job = apps.STREAMS[name](spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    batch_groups = [[0], [1], range(2, batches - 1), [batches - 1]]
    _, second_shuffle_rows, _, last_shuffle_rows = (
        measure_batch_shuffle(*batch_ids) for batch_ids in batch_groups
    )
    assert last_shuffle_rows <= 1.1 * second_shuffle_rows
    if name == "hourly_metrics":
        assert_same_rows(
            job.read(), hourly_metrics(spark.read.parquet(f"{tmp_path}/input"))
        )


def test_idle_partitions_are_compacted_and_still_deduplicated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "compact_every", 2)
    job = apps.STREAMS["clean_events"](
        spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    keys = [("a", "10"), ("b", "10"), ("c", "11"), ("a", "10")]
    for i, (event_id, hour) in enumerate(keys):
        write_raw_events(
            tmp_path / "input" / f"{i}.parquet", [event(id=event_id, datehour=hour)]
        )
        job.catch_up(stream_raw_events(spark, f"{tmp_path}/input"))
    assert_same_rows(job.read().select("event_id", "datehour"), set(keys))
    [compacted_file] = tmp_path.glob("output/datehour=10/*/*.parquet")
    assert pq.read_metadata(compacted_file).num_rows == 2
