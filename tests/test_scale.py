"""Tests that the plans scale to very large, heavily skewed input."""

import re

import pytest
from pyspark.sql.functions import col

from assentry.operators.clean import clean_events
from assentry.operators.metrics import hourly_metrics
from assentry.plans.registry import PLANS
from assentry.sources.dataset import raw_events
from assentry.workspace import session_settings
from tests.skewed import HOT_HOUR, HOT_KEY_ROW_COUNT, write_skewed_dataset
from tests.task_loads import measure_shuffle_rows_per_task

# Scale Spark's thresholds down to the test data, and treat every table as too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NON_ARCHIVE_PLANS = [name for name in PLANS if name != "events_job_from_archives"]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    return write_skewed_dataset(spark, tmp_path_factory.mktemp("skewed"))


def get_physical_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NON_ARCHIVE_PLANS)
def test_hot_keys_do_not_cause_task_skew(
    spark, skewed_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("assentry.operators.graph._EDGES_PER_TASK", 1000)
    monkeypatch.setattr("assentry.sources.dataset._LINES_PER_PIECE", 5000)

    def run_plan() -> None:
        result_df = PLANS[name](spark, skewed_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        result_df.write.format("noop").mode("append").save()

    with session_settings(spark, LARGE_SCALE_CONF):
        stages = measure_shuffle_rows_per_task(spark, tmp_path, run_plan)
    assert stages
    # The 0.3 threshold catches even one event type of a hot key, which is a third of its rows.
    skewed_stages = {
        f"stage {i}": f"{max(rows_per_task)} of {sum(rows_per_task)} rows in one task"
        for i, rows_per_task in enumerate(stages)
        if max(rows_per_task)
        > max(0.3 * HOT_KEY_ROW_COUNT, 2 * sum(rows_per_task) / 12)
    }
    assert not skewed_stages


def test_metrics_plan_has_one_scan_and_no_joins(spark, sample_dir):
    plan = get_physical_plan(hourly_metrics(raw_events(spark, sample_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        3,
        0,
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_hour_filter_is_pushed_down_to_scan(spark, sample_dir):
    filtered_df = hourly_metrics(raw_events(spark, sample_dir)).filter(
        col("datehour") == HOT_HOUR
    )
    assert f"EqualTo(datehour,{HOT_HOUR})" in get_physical_plan(filtered_df)


def test_token_column_is_pruned_when_consent_is_not_needed(spark, sample_dir):
    assert "token" not in get_physical_plan(
        clean_events(raw_events(spark, sample_dir), consent=False)
    )
