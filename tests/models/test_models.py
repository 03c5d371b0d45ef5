"""Evaluate the models on held-out data."""

import logging
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from assentry.models.automation import automated_user_scores
from assentry.models.forecast import backtest, compute_forecast_errors
from assentry.models.propensity import consent_propensity
from assentry.models.segments import domain_segments
from assentry.plans import consent, traffic, visitors
from assentry.plans.sql import load_sql
from assentry.schemas import CONSENT_ASKED
from assentry.sources.dataset import raw_events
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    at,
    make_consent_given,
    raw_table,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.solutions import (
    find_best_kmeans_cost,
    assign_nearest_centroid,
    compute_kmeans_cost,
)


@pytest.fixture(params=["large_dir", "sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_propensity_beats_domain_rate_baseline(spark, data_dir):
    predictions = consent.consent_propensity(spark, data_dir).collect()
    held_out = run_reference_sql("held_out_answers", data_dir)
    assert_same_rows([row[:3] for row in predictions], [row[:3] for row in held_out])
    assert all(0 <= row.probability <= 1 for row in predictions)
    if len(predictions) >= 200:
        model_mse = fmean((row.label - row.probability) ** 2 for row in predictions)
        baseline_mse = fmean((label - rate) ** 2 for _, _, label, rate in held_out)
        assert model_mse <= baseline_mse * (1 if len(predictions) >= 2000 else 1.05)


def test_held_out_tokens_do_not_leak_into_propensity(spark, sample_dir):
    raw_df = raw_events(spark, sample_dir)
    token = when(col("datehour") >= "2024-03-06", CONSENT_TOKEN).otherwise(
        col("user.token")
    )
    modified_df = raw_df.withColumn("user", col("user").withField("token", token))
    scores = [
        sorted(consent_propensity(df).drop("label").collect())
        for df in (raw_df, modified_df)
    ]
    assert [row[2] for row in scores[0]] == pytest.approx(
        [row[2] for row in scores[1]], abs=1e-6
    )


def test_propensity_defaults_to_half_without_training_data(spark):
    answers_df = raw_table(
        spark,
        [
            make_consent_given("2024-03-01 10:00:00", token)
            for token in (CONSENT_TOKEN, NO_CONSENT_TOKEN)
        ],
    )
    scored_df = consent_propensity(answers_df).select("label", "probability")
    assert_same_rows(scored_df, [(1, 0.5), (0, 0.5)])


def test_forecast_is_no_worse_than_hour_of_day_mean(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "assentry"):
        predictions = traffic.pageview_forecast(spark, data_dir).collect()
    held_out = run_reference_sql("held_out_pageviews", data_dir)
    assert_same_rows([row[:3] for row in predictions], [row[:3] for row in held_out])
    assert all(row.forecast >= 0 for row in predictions)

    def compute_absolute_error(rows) -> float:
        bucket_errors = defaultdict(float)
        for domain, datehour, actual, predicted in rows:
            bucket_errors[domain, int(datehour[-2:]) // 6] += predicted - actual
        return sum(map(abs, bucket_errors.values()))

    assert "Held-out page view errors" in caplog.text
    if sum(row.actual for row in predictions) >= 1000:
        assert compute_absolute_error(predictions) <= compute_absolute_error(held_out)
        assert sum(row[3] for row in predictions) >= sum(row[3] for row in held_out) / 2
        reported_errors = compute_forecast_errors(backtest(raw_events(spark, data_dir)))
        assert reported_errors[:2] == pytest.approx(
            (compute_absolute_error(predictions), compute_absolute_error(held_out))
        )


def test_held_out_events_do_not_leak_into_forecast(spark, sample_dir):
    raw_df = raw_events(spark, sample_dir)
    extra_df = raw_df.filter("datehour >= '2024-03-08'").withColumn(
        "id", concat("id", lit("+"))
    )
    forecasts = [backtest(df).drop("actual") for df in (raw_df, raw_df.union(extra_df))]
    assert_same_rows(*forecasts)


def test_segments_have_near_optimal_kmeans_cost(spark, data_dir):
    segments_df = visitors.domain_segments(spark, data_dir)
    assert_matches_sql(
        segments_df.drop("segment"), load_sql("domain_features"), data_dir
    )
    if rows := segments_df.collect():
        points = np.array([row[1:4] for row in rows])
        segments = np.array([row[4] for row in rows])
        assert set(segments) <= {0, 1, 2, 3}
        assert compute_kmeans_cost(points, segments) <= 1.25 * find_best_kmeans_cost(
            points, 4
        )
        assert np.mean(assign_nearest_centroid(points, segments) == segments) >= 0.95


def test_segments_seeded_from_sample_converge_on_all_domains(spark, sample_dir):
    rows = domain_segments(raw_events(spark, sample_dir), seed_domains=8).collect()
    points = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert len(rows) > 16 and set(segments) == {0, 1, 2, 3}
    assert np.array_equal(assign_nearest_centroid(points, segments), segments)


def test_detects_bots_injected_into_real_traffic(spark, sample_dir):
    def format_timestamp(second: int) -> str:
        return f"2024-03-01 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"

    # Three synthetic bots, each with a single automation signal.
    bot_events = [at(format_timestamp(i // 4), user_id="rapid") for i in range(400)]
    bot_events += [
        at(format_timestamp(90 * i), user_id="crawler", domain=f"{i}.example")
        for i in range(500)
    ]
    bot_events += [
        at(format_timestamp(90 * i), user_id="deaf", type=CONSENT_ASKED)
        for i in range(500)
    ]
    raw_df = raw_events(spark, sample_dir).union(raw_table(spark, bot_events))
    scores = {row.user_id: row for row in automated_user_scores(raw_df).collect()}

    signals = {user_id: scores[user_id].main_signal for user_id in ("crawler", "deaf")}
    assert signals == {"crawler": "many_domains", "deaf": "ignored_prompts"}
    assert all(scores[user_id].automated for user_id in ("rapid", "crawler", "deaf"))
    assert Counter(row.automated for row in scores.values())[True] < 0.01 * len(scores)


def test_every_user_id_gets_one_score(spark, data_dir):
    scores = visitors.automated_user_scores(spark, data_dir).collect()
    counts = [(row.user_id, row.events) for row in scores]
    assert_same_rows(counts, run_reference_sql("events_per_user", data_dir))
    assert all(
        0 <= row.score <= 1 and row.automated == (row.score >= 0.5) for row in scores
    )
