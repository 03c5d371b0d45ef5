"""Tests for the trend, rollup, retention and benchmark reports."""

import math

from assentry.reports import benchmarks, retention, rollups, trends
from tests.builders import (
    HOUR,
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    asked,
    at,
    event,
    make_consent_given,
)
from tests.reports.worked import DAY, SITE, make_timestamp


def test_accept_rate_is_compared_with_exactly_one_week_earlier(gives):
    events = [
        asked(make_timestamp()),
        make_consent_given(make_timestamp(), CONSENT_TOKEN),
        make_consent_given(make_timestamp(), NO_CONSENT_TOKEN),
    ]
    events += [
        make_consent_given(make_timestamp(days=days), CONSENT_TOKEN) for days in (7, 8)
    ]
    expected = [(DAY, 2.0, None), ("2024-03-08", None, 0.5), ("2024-03-09", None, None)]
    columns = "day answer_rate accept_rate_change"
    gives(trends.consent_rates_week_over_week, events, expected, columns)


def test_hourly_series_fills_gaps_and_computes_24_hour_rolling_sum(gives):
    expected = [(1, 1, 1.0), *[(0, 1, 1.0)] * 23, *[(0, 0, None)] * 26, (1, 1, 0.0)]
    events = [at(make_timestamp(), token=CONSENT_TOKEN), at(make_timestamp(hours=50))]
    columns = "pageviews pageviews_24h consent_share_24h"
    gives(trends.hourly_series_filled, events, expected, columns)


def test_anomaly_threshold_is_three_times_median_plus_ten(gives):
    baseline = [1, 1, 1, 2, 9, 9, 9]
    series = {"spike": [*baseline, 16], "busy": [*baseline, 15], "drop": [13] * 7 + [1]}
    series["lull"] = [12] * 7 + [1]
    events = [
        at(make_timestamp(days=day), domain=domain)
        for domain, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    hour = "2024-03-08-10"
    expected = [("spike", hour, 16, 2, "spike"), ("drop", hour, 1, 13, "drop")]
    gives(trends.traffic_anomalies, events, expected)


def test_consent_rate_shift_breaks_ties_by_earliest_day(gives):
    events = [
        make_consent_given(make_timestamp(days=day), answer)
        for day, answer in enumerate(
            [NO_CONSENT_TOKEN, CONSENT_TOKEN, NO_CONSENT_TOKEN]
        )
    ]
    gives(
        trends.consent_rate_shift, events, [(SITE, "2024-03-02", 1, 2, 0.0, 0.5, 1 / 6)]
    )


def test_daily_metrics_count_distinct_users_across_hours(gives):
    events = [
        at(make_timestamp()),
        at(make_timestamp(hours=1)),
        at(make_timestamp(), user_id=None),
    ]
    gives(
        rollups.daily_metrics,
        events,
        [(DAY, 3, 1.5)],
        "day pageviews avg_pageviews_per_user",
    )


def test_monthly_totals_count_distinct_users_per_rollup_level(gives):
    events = [at(make_timestamp()), at(make_timestamp(days=5), domain="b")]
    expected = [("domain_country", domain, "FR", 1.0) for domain in (SITE, "b")]
    expected += [("domain", domain, None, 1.0) for domain in (SITE, "b")]
    expected += [("country", None, "FR", 2.0), ("all", None, None, 2.0)]
    columns = "level domain country avg_pageviews_per_user"
    gives(rollups.monthly_metrics_with_totals, events, expected, columns)


def test_event_time_metrics_deduplicate_across_hours_and_fall_back_to_arrival_hour(
    gives,
):
    events = [
        at(make_timestamp(), id="a"),
        at(make_timestamp(), id="a", datehour="later"),
        at("?", datehour="later"),
    ]
    gives(
        rollups.event_time_metrics,
        events,
        [(HOUR, 1), ("later", 1)],
        "datehour pageviews",
    )


def test_bot_threshold_is_twenty_views_per_calendar_minute(gives):
    events = [
        at(make_timestamp(second), user_id="bot") for second in (*range(40, 60), 2000)
    ]
    events += [at(make_timestamp(second), user_id="brisk") for second in range(41, 61)]
    gives(rollups.metrics_without_bots, events, [(20,)], "pageviews")


def test_rolling_active_users_use_seven_day_window(gives):
    events = [at(make_timestamp(), token=CONSENT_TOKEN)] + [
        at(make_timestamp(days=day), user_id="b") for day in (6, 7)
    ]
    expected = [(DAY, SITE, 1, 1, 1, 1), ("2024-03-07", SITE, 1, 1, 2, 1)]
    gives(
        retention.rolling_active_users,
        events,
        [*expected, ("2024-03-08", SITE, 1, 0, 1, 0)],
    )


def test_retention_cohorts_use_first_day_consent(gives):
    events = [
        at(make_timestamp()),
        at(make_timestamp(days=2), token=CONSENT_TOKEN),
        at(make_timestamp(), user_id="b"),
    ]
    expected = [(SITE, DAY, 0, 0, 2, 2, 1.0), (SITE, DAY, 0, 2, 1, 2, 0.5)]
    gives(retention.retention_cohorts, events, expected)


def test_top_ten_domains_break_ties_by_name_and_report_share_of_country_total(gives):
    events = [event(token=CONSENT_TOKEN, domain=domain) for domain in "zzabcdefghij"]
    expected = [
        (1, "z", 2 / 12),
        *((rank, domain, 1 / 12) for rank, domain in enumerate("abcdefghi", 2)),
    ]
    gives(benchmarks.top_domains_by_country, events, expected, "position domain share")


def test_expected_acceptance_uses_other_domains_in_same_countries(gives):
    events = [
        make_consent_given(make_timestamp(), answer)
        for answer in (CONSENT_TOKEN, CONSENT_TOKEN, CONSENT_TOKEN, NO_CONSENT_TOKEN)
    ]
    events += [
        make_consent_given(make_timestamp(), answer, domain="b")
        for answer in (CONSENT_TOKEN, NO_CONSENT_TOKEN)
    ]
    events.append(make_consent_given(make_timestamp(), CONSENT_TOKEN, country="alone"))
    expected = [
        (SITE, 5, 4, 3, 2.0, 1.0),
        ("b", 2, 2, 1, 1.5, -0.5 / math.sqrt(2 * 0.75 * 0.25)),
    ]
    gives(benchmarks.country_adjusted_acceptance, events, expected)
