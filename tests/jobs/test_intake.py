"""Tests for quarantine and compaction. All input lines, including malformed ones, are synthetic."""

from unittest.mock import patch

import pytest

from assentry.jobs.checks import ReconciliationError
from assentry.jobs.intake import compact_hour_files, quarantine_bad_lines
from assentry.sources.dataset import read_parquet
from assentry.sources.landing import read_lines, read_numbered_lines
from assentry.sources.partitioned import PartitionedTable
from tests.builders import HOUR, list_data_files, write_landed_files, make_json_line
from tests.compare import assert_same_rows

FILE = f"datehour={HOUR}/a.json"
INCOMPLETE_RECORD = '{"ID":"x","datetime":"","type":5,"user":"text"}'
FILES = {
    FILE: [make_json_line(id="1"), " ", "{cut off", INCOMPLETE_RECORD],
    f"datehour={HOUR}/b.json": [make_json_line(id="1")],
    f"datehour={HOUR}/c.json.tmp": [make_json_line(id="unfinished")],
}


def test_quarantine_records_source_and_reason_and_is_idempotent(spark, tmp_path):
    lines_df = read_numbered_lines(spark, write_landed_files(tmp_path / "in", FILES))
    expected = [
        (FILE, 3, HOUR, "malformed", None, "{cut off"),
        (FILE, 4, HOUR, "incomplete", "id,domain,user", INCOMPLETE_RECORD),
    ]
    for _ in range(2):
        rejected_df = quarantine_bad_lines(
            lines_df, f"{tmp_path}/raw", f"{tmp_path}/rejected"
        )
        assert_same_rows(rejected_df, expected)
        assert_same_rows(
            read_parquet(spark, f"{tmp_path}/raw").select("id"), [("1",)] * 2
        )

    repaired_df = read_numbered_lines(
        spark, write_landed_files(tmp_path / "repaired", {FILE: [make_json_line()]})
    )
    assert quarantine_bad_lines(
        repaired_df, f"{tmp_path}/raw", f"{tmp_path}/rejected"
    ).isEmpty()


def test_compaction_reconciles_line_counts_and_preserves_input(spark, tmp_path):
    input_dir = tmp_path / "in"
    lines_df = read_lines(spark, write_landed_files(input_dir, FILES))
    for _ in range(2):
        manifest_df = compact_hour_files(
            lines_df, f"{tmp_path}/raw", f"{tmp_path}/manifest"
        )
        assert_same_rows(manifest_df, [(HOUR, 2, 1, 5, 1, 1, 3)])
        assert read_parquet(spark, f"{tmp_path}/raw").count() == 3
    assert len(list_data_files(tmp_path / "raw")) == 1
    assert {
        name: (input_dir / name).read_text().splitlines() for name in FILES
    } == FILES


@pytest.mark.parametrize("job", [quarantine_bad_lines, compact_hour_files])
def test_rows_lost_during_write_fail_reconciliation(spark, tmp_path, job):
    original_replace = PartitionedTable.replace

    def replace_with_row_loss(table, rows, partitions=()):
        return original_replace(table, rows.limit(1), partitions)

    lines_df = read_numbered_lines(spark, write_landed_files(tmp_path / "in", FILES))
    with patch.object(PartitionedTable, "replace", replace_with_row_loss):
        with pytest.raises(ReconciliationError, match=HOUR):
            job(lines_df, f"{tmp_path}/raw", f"{tmp_path}/second")
