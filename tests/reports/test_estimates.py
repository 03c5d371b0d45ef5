"""Compare estimates with exact counts on the test datasets and on audiences exceeding sketch capacity."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from assentry.jobs.summaries import store_visitor_summaries
from assentry.plans import visitors
from assentry.reports.estimates import weekly_reach
from assentry.sources.dataset import raw_events
from tests.builders import NO_CONSENT_TOKEN, CONSENT_TOKEN
from tests.compare import run_reference_sql

# (domain, first user ID, user count). Audience overlap ranges from minimal to complete.
AUDIENCES = [
    ("huge", 0, 30_000),
    ("half", 15_000, 30_000),
    ("tenth", 0, 3_200),
    ("twin", 0, 3_200),
    ("inside", 2_900, 400),
    ("apart", 44_900, 9_000),
]


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("crowded")
    for domain, first_user_id, num_users in AUDIENCES:
        user_id, view_index = col("id"), col("view")
        last_view_index = 1 + ceil(40 / (1 + pmod(F.hash(user_id), lit(60)))).cast(
            "int"
        )
        views_df = spark.range(
            first_user_id, first_user_id + num_users, numPartitions=2
        ).select(user_id, explode(sequence(lit(2), last_view_index)).alias("view"))
        views_df.select(
            concat_ws("-", lit(domain), user_id, view_index).alias("id"),
            lit("").alias("datetime"),
            lit("pageview").alias("type"),
            lit(domain).alias("domain"),
            struct(
                when(view_index > 15, "crawler")
                .otherwise(user_id.cast("string"))
                .alias("id"),
                lit("FR").alias("country"),
                when(user_id % 3 == 0, CONSENT_TOKEN)
                .otherwise(NO_CONSENT_TOKEN)
                .alias("token"),
            ).alias("user"),
            format_string("2024-03-0%d-10", 2 + (user_id + view_index % 2) % 3).alias(
                "datehour"
            ),
        ).write.mode("append").parquet(f"{output_dir}/raw_events.parquet")
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_key(rows, key_length: int) -> dict[tuple, tuple]:
    values_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that 95% of (estimate, count) pairs agree within 5% or 2, and all within 15% or 3."""
    assert all(
        abs(estimate - count) <= max(0.15 * count, 3 * bool(count))
        for estimate, count in pairs
    )
    within_tolerance = [
        abs(estimate - count) <= max(0.05 * count, 2) for estimate, count in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_unique_users(spark, data_dir):
    actual = collect_by_key(visitors.approx_unique_users(spark, data_dir).collect(), 2)
    expected = collect_by_key(run_reference_sql("unique_users", data_dir), 2)
    assert {key: actual[key][0] for key in actual} == {
        key: expected[key][0] for key in expected
    }
    assert_close_counts(
        [pair for key in expected for pair in zip(actual[key][1:4], expected[key][1:])]
    )
    for views, _, _, viewers, views_per_viewer in actual.values():
        assert views_per_viewer == (views / viewers if viewers else None)


def test_weekly_reach(spark, data_dir):
    actual = collect_by_key(
        visitors.approx_reach_from_summaries(spark, data_dir).collect(), 3
    )
    expected = collect_by_key(run_reference_sql("weekly_reach", data_dir), 3)
    assert actual.keys() == expected.keys()
    assert_close_counts([actual[key] + expected[key] for key in expected])


def test_summaries_have_bounded_size_and_do_not_double_count(
    spark, crowded_dir, tmp_path
):
    summaries_df = store_visitor_summaries(
        raw_events(spark, crowded_dir), str(tmp_path)
    )
    num_buckets, header_bytes = 2**14, 40
    assert (
        summaries_df.agg(F.max(length("visitors"))).first()[0]
        <= num_buckets + header_bytes
    )
    reach = collect_by_key(weekly_reach(summaries_df).collect(), 3)
    reach_with_duplicates = collect_by_key(
        weekly_reach(summaries_df.union(summaries_df)).collect(), 3
    )
    assert reach_with_duplicates == reach


def test_views_quantiles(spark, data_dir):
    actual = collect_by_key(
        visitors.approx_views_quantiles(spark, data_dir).collect(), 1
    )
    expected = collect_by_key(run_reference_sql("daily_views_per_user", data_dir), 1)
    assert actual.keys() == expected.keys()
    for domain, (views,) in expected.items():
        user_days, *estimates, max_views = actual[domain]
        assert (user_days, max_views) == (len(views), views[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * user_days), 1)
            assert (
                estimate
                in views[min_rank - 1 : math.ceil((quantile + 0.005) * user_days)]
            )


def test_heavy_users(spark, data_dir):
    actual = collect_by_key(visitors.approx_heavy_users(spark, data_dir).collect(), 1)
    exact_counts = dict(run_reference_sql("rows_per_user", data_dir))
    total = sum(exact_counts.values())
    assert {
        (user,)
        for user, row_count in exact_counts.items()
        if row_count >= 0.002 * total
    } <= actual.keys()
    for (user,), (estimate, total_rows) in actual.items():
        assert total_rows == total
        assert exact_counts[user] >= 0.001 * total >= abs(estimate - exact_counts[user])


def test_similar_audiences(spark, data_dir):
    actual = collect_by_key(
        visitors.approx_similar_audiences(spark, data_dir).collect(), 4
    )
    exact_similarity = {
        (a, b, users_a, users_b): similarity
        for a, b, _, users_a, users_b, similarity, *_ in run_reference_sql(
            "audience_overlap", data_dir
        )
        if min(users_a, users_b) >= 10
    }
    assert {
        pair for pair, similarity in exact_similarity.items() if similarity >= 0.1
    } <= actual.keys()
    for pair, (estimate,) in actual.items():
        assert exact_similarity[pair] >= 0.03
        assert estimate == pytest.approx(exact_similarity[pair], abs=0.05)
