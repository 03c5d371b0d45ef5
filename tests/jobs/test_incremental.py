"""Tests for the incremental main job. All input, including the truncated line, is synthetic."""

import shutil

import pytest

from assentry.jobs.incremental import read_metrics_with_run_info, update_changed_hours
from assentry.sources.dataset import read_parquet
from assentry.sources.partitioned import PartitionedTable
from tests.builders import list_data_files, write_landed_files, make_json_line
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at


def read_pageviews(spark, output):
    return read_parquet(spark, str(output)).select("datehour", "pageviews")


def test_reprocesses_only_hours_with_new_or_changed_files(spark, tmp_path):
    hours = ("same", "grown", "spoilt", "cleared")
    input_dir = write_landed_files(
        tmp_path / "in",
        {f"datehour={hour}/a.json": [make_json_line(id="1")] for hour in hours},
    )
    output = tmp_path / "metrics"
    assert update_changed_hours(spark, input_dir, str(output)) == sorted(hours)
    unaffected_files = list_data_files(output, "same")

    changed_files = {
        "datehour=same/b.json.tmp": [make_json_line()],
        "datehour=grown/b.json": [make_json_line(id="1"), make_json_line(id="2")],
        "datehour=spoilt/a.json": ["{cut off"],
        "datehour=new/a.json": [make_json_line()],
    }
    write_landed_files(tmp_path / "in", changed_files)
    shutil.rmtree(tmp_path / "in" / "datehour=cleared")
    assert update_changed_hours(spark, input_dir, str(output)) == [
        "cleared",
        "grown",
        "new",
        "spoilt",
    ]
    assert update_changed_hours(spark, input_dir, str(output)) == []
    assert_same_rows(
        read_pageviews(spark, output), [("same", 1), ("grown", 2), ("new", 1)]
    )
    assert list_data_files(output, "same") == unaffected_files


@pytest.mark.parametrize("write", ["replace", "rewrite"], ids=["metrics", "record"])
def test_resumes_after_crash(spark, tmp_path, write):
    input_dir = write_landed_files(
        tmp_path / "in", {"datehour=10/a.json": [make_json_line()]}
    )
    output = f"{tmp_path}/metrics"
    with pytest.raises(SimulatedCrash), stop_at(PartitionedTable, write):
        update_changed_hours(spark, input_dir, output)
    assert update_changed_hours(spark, input_dir, output) == ["10"]
    assert_same_rows(read_pageviews(spark, output), [("10", 1)])


def test_detects_empty_or_resent_files_and_skips_hours_before_cutoff(spark, tmp_path):
    files = {
        f"datehour={hour}/_a.json": [make_json_line()]
        for hour in ("09", "10", "11", "12")
    }
    input_dir = write_landed_files(tmp_path / "in", files)
    output = f"{tmp_path}/metrics"
    update_changed_hours(spark, input_dir, output, today="first")
    shutil.rmtree(tmp_path / "in" / "datehour=09")
    resent_path = "datehour=11/_a.json"
    write_landed_files(
        tmp_path / "in", {"datehour=10/b.json": [], resent_path: files[resent_path]}
    )
    assert update_changed_hours(
        spark, input_dir, output, since="10", today="second"
    ) == ["10", "11"]
    assert_same_rows(
        read_metrics_with_run_info(spark, output).select(
            "datehour", "computed_on", "runs"
        ),
        [
            ("09", "first", 1),
            ("10", "second", 2),
            ("11", "second", 2),
            ("12", "first", 1),
        ],
    )
