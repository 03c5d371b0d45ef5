"""Check that calculations over bucketed keys match a plain window partitioned by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    least,
    lit,
    sort_array,
    struct,
)

from assentry.operators.quantiles import quantile, rank_histogram
from assentry.operators.sequence import in_order
from tests.builders import table
from tests.compare import assert_same_rows
from tests.task_loads import measure_shuffle_rows_per_task


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    values = [
        (
            rng.choice(["hot"] * 8 + ["a", None]),
            position,
            rng.choice([None, *range(99)]),
        )
        for position in rng.sample(range(-2000, 2000), 900)
    ]
    return table(
        spark, [*values, ("alone", 0, None)], "key string, place int, value bigint"
    )


@pytest.fixture(params=[10, 1000], ids=["hot keys", "no hot key"])
def ordered(request, monkeypatch, rows):
    monkeypatch.setattr("assentry.operators.sequence._MIN_HOT_ROWS", request.param)
    return in_order(rows, ["key"], [desc("place")])


def make_unbucketed_window():
    return Window.partitionBy("key").orderBy(desc("place"))


def test_previous_row(rows, ordered):
    expected_df = rows.withColumn(
        "previous", lag(struct("value")).over(make_unbucketed_window())
    )
    assert_same_rows(ordered.with_previous("value").rows, expected_df)


def test_running_sum(rows, ordered):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(make_unbucketed_window())
    )
    assert_same_rows(ordered.with_running_sum("total", col("value")).rows, expected_df)


def test_running_minimum(rows, ordered):
    expected_df = rows.withColumn(
        "least", F.min("value").over(make_unbucketed_window())
    )
    assert_same_rows(ordered.with_running_min("least", col("value")).rows, expected_df)


def test_window_calculations_can_be_chained(rows, ordered):
    expected_df = rows.withColumn(
        "previous", lag(struct("value")).over(make_unbucketed_window())
    )
    expected_df = expected_df.withColumn(
        "total", F.sum("previous.value").over(make_unbucketed_window())
    )
    chained = ordered.with_previous("value").with_running_sum(
        "total", col("previous.value")
    )
    assert_same_rows(chained.rows, expected_df)


def test_non_skewed_keys_are_shuffled_once(spark, tmp_path):
    num_regular_rows, num_hot_rows = 90_000, 10_000
    df = spark.range(num_regular_rows + num_hot_rows).withColumn(
        "key", least("id", lit(num_regular_rows))
    )

    def run_job() -> None:
        chained = in_order(df, ["key"], ["id"]).with_previous("id")
        chained = chained.with_running_sum("total", col("previous.id"))
        chained.rows.write.format("noop").mode("append").save()

    stages = measure_shuffle_rows_per_task(spark, tmp_path, run_job)
    assert [
        sum(rows_per_task)
        for rows_per_task in stages
        if sum(rows_per_task) > num_hot_rows
    ] == [num_regular_rows + num_hot_rows]


def test_histogram_quantiles_are_exact(rows):
    percentiles = (1, 50, 95, 100)
    ranked_df = rank_histogram(rows.groupBy("key", "value").count(), ["key"], "value")
    actual_df = ranked_df.groupBy("key").agg(
        *(quantile("value", percentile) for percentile in percentiles)
    )
    expected = [
        (
            key,
            *(
                values[-(-len(values) * p // 100) - 1] if values else None
                for p in percentiles
            ),
        )
        for key, values in rows.groupBy("key")
        .agg(sort_array(collect_list("value")))
        .collect()
    ]
    assert_same_rows(actual_df, expected)
