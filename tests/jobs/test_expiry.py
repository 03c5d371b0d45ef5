from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assentry.jobs.expiry import (
    expire_user_ids,
    get_retention_cutoff,
    anonymize_user_ids,
)
from assentry.jobs.reloads import store_raw_events
from assentry.operators.metrics import hourly_metrics
from assentry.reports.copies import row_reconciliation
from assentry.reports.quality import schema_null_report
from assentry.sources.dataset import raw_events
from assentry.sources.partitioned import PartitionedTable
from assentry.workspace import get_shared_folder
from tests.builders import list_data_files, event, raw_table
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at


def test_anonymization_preserves_metrics_row_counts_and_nulls(spark, awkward_dir):
    raw_df = raw_events(spark, awkward_dir)
    anonymized_df = anonymize_user_ids(raw_df)
    for report in (hourly_metrics, row_reconciliation, schema_null_report):
        assert_same_rows(report(anonymized_df), report(raw_df))
    surrogate_ids_df = anonymized_df.select("user.id", "datehour").dropna().distinct()
    assert surrogate_ids_df.count() == surrogate_ids_df.select("id").distinct().count()


def test_retention_cutoff_uses_calendar_days_and_ignores_invalid_or_future_hours():
    hours = [
        "2020-01-01-00",
        "2024-03-10-23",
        "2024-04-31-00",
        "2024-5-1-1",
        "9999-01-01-00",
        "x",
    ]
    assert get_retention_cutoff(hours, 14) == "2024-02-26"
    assert get_retention_cutoff(["x"], 14) < "0002"


def test_expires_only_ids_in_date_range_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("assentry.operators.sequence._MIN_HOT_ROWS", 1)
    rows = [
        event("ann", id="a", datehour="2024-02-28-23"),
        event("zoe", id="b", datehour="2024-02-29-00"),
        event("bob", id="b", datehour="2024-02-29-00"),
        event(None, id="d", datehour="2024-02-29-00"),
        event("zoe", id="e", datehour="2024-02-29-01", domain=None),
        event("ann", id="f", datehour="2024-03-01-00"),
    ]
    store_raw_events(raw_table(spark, rows), str(tmp_path))
    recent_files = list_data_files(tmp_path, "2024-03-*")
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_files = set(scratch_dir.iterdir())
    bounds = {"since": "2024-02-29", "before": "2024-03-01"}
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, "_replace"):
        expire_user_ids(spark, str(tmp_path), **bounds)
    stored_df = expire_user_ids(spark, str(tmp_path), **bounds).select("id", "user.id")
    surrogate_suffixes = [
        ("b", "00/000000000001"),
        ("b", "00/000000000002"),
        ("e", "01/000000000001"),
    ]
    anonymized_rows = [
        (event_id, f"2024-02-29-{suffix}") for event_id, suffix in surrogate_suffixes
    ]
    assert_same_rows(
        stored_df, [("a", "ann"), *anonymized_rows, ("d", None), ("f", "ann")]
    )
    assert list_data_files(tmp_path, "2024-03-*") == recent_files
    assert set(scratch_dir.iterdir()) <= scratch_files
    for file in tmp_path.rglob("*.parquet"):
        assert "zoe" not in str(pq.ParquetFile(file).read().to_pylist())
