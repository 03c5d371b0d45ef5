import pytest

from assentry.jobs.backfill import Backfill
from assentry.jobs.checks import ReconciliationError
from assentry.operators.metrics import hourly_metrics
from assentry.sources.partitioned import PartitionedTable
from tests.builders import list_data_files, event, raw_table
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at

RAW_EVENTS = [
    event(datehour="2024-03-01-10"),
    event(datehour="2024-03-01-23", id="twice"),
    event(datehour="2024-03-01-23", id="twice"),
    event(datehour="2024-03-02-00", domain=None),
    event(datehour="2024-03-03-05"),
]
EXPECTED_LEDGER = [
    ("2024-03-01", 3, 2, 2, 2, 0, 0),
    ("2024-03-02", 1, 0, 0, 0, 0, 0),
    ("2024-03-03", 1, 1, 1, 1, 0, 0),
]


@pytest.fixture
def backfill(spark, tmp_path) -> Backfill:
    return Backfill(spark, f"{tmp_path}/metrics", f"{tmp_path}/ledger")


@pytest.mark.parametrize(
    "write", [3, 4], ids=["before the metrics", "before the ledger"]
)
def test_resume_skips_completed_days_and_reprocesses_the_rest(spark, backfill, write):
    raw_df = raw_table(spark, RAW_EVENTS)
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, "replace", write):
        backfill.resume(raw_df, days_per_run=2)
    assert_same_rows(backfill.ledger.read(), EXPECTED_LEDGER[:2])
    completed_files = list_data_files(backfill.metrics.path, "2024-03-01-*")

    assert_same_rows(backfill.resume(raw_df, days_per_run=2), EXPECTED_LEDGER)
    assert_same_rows(backfill.metrics.read(), hourly_metrics(raw_df))
    assert list_data_files(backfill.metrics.path, "2024-03-01-*") == completed_files


def test_resume_fails_when_completed_day_is_missing_metrics(spark, backfill):
    raw_df = raw_table(spark, RAW_EVENTS)
    backfill.resume(raw_df, days_per_run=2, max_runs=1)
    for file in list_data_files(backfill.metrics.path, "2024-03-01-23"):
        file.unlink()
    with pytest.raises(ReconciliationError, match="The ledger and the stored metrics"):
        backfill.resume(raw_df)


def test_fully_overwrites_days_in_range_and_preserves_others(spark, backfill):
    stale_events = [event(datehour=f"2024-03-0{day}-01") for day in (1, 2, 3)]
    backfill.metrics.overwrite(hourly_metrics(raw_table(spark, stale_events)))
    ledger_df = backfill.resume(
        raw_table(spark, RAW_EVENTS), "2024-03-02", "2024-03-03"
    )
    assert_same_rows(ledger_df, EXPECTED_LEDGER[1:])
    hours_df = backfill.metrics.read().select("datehour")
    assert_same_rows(hours_df, [("2024-03-01-01",), ("2024-03-03-05",)])
