"""Multi-day forecast of hourly page views per domain, backtested on the most recent data.

The forecast is the domain's mean views for the hour of day, multiplied by a global weekday or
weekend factor. Bursts are clipped before averaging, and the hourly profile of a domain with few
active hours is shrunk towards the global profile.
"""

import logging
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    struct,
    substring,
    try_element_at,
    when,
)

from assentry.functions.columns import sum_where, sum_columns
from assentry.functions.times import DAYS_PER_WEEK, HOURS_PER_DAY, format_datehour
from assentry.reports.trends import hourly_pageviews
from assentry.workspace import materialize

logger = logging.getLogger(__name__)

_BURST_FACTOR = 4
_PRIOR_HOURS = 10
_HOURS_OF_DAY = range(HOURS_PER_DAY)
_HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK
# The Unix epoch was a Thursday, so these day-of-week offsets are Saturday and Sunday.
_WEEKEND_DAYS = (2, 3)


class ForecastErrors(NamedTuple):
    """Absolute errors of the held-out six-hour totals, summed over all domains and periods."""

    forecast: float
    baseline: float
    actual_pageviews: int


def pageview_forecast(raw: DataFrame, horizon: int = 72) -> DataFrame:
    """Forecast the last ``horizon`` hours from earlier data and log the forecast errors."""
    backtest_df = materialize(backtest(raw, horizon))
    logger.info("Held-out page view errors: %s", compute_forecast_errors(backtest_df))
    return backtest_df.drop("baseline")


def backtest(raw: DataFrame, horizon: int = 72) -> DataFrame:
    """Return (domain, datehour, actual, forecast, baseline) for each held-out hour.

    Only domains with a page view in the training period are forecast. The baseline is the domain's
    unclipped mean for the hour of day.
    """
    counts = materialize(hourly_pageviews(raw))
    first, last = counts.agg(F.min("hour"), F.max("hour")).fillna(0).first()
    train_hours = range(first, last + 1 - horizon)
    test_hours = range(last + 1 - horizon, last + 1)

    hour, views = col("hour"), col("pageviews")
    train_views = when(hour < test_hours.start, views)
    domain_mean = avg(train_views).over(Window.partitionBy("domain"))
    hourly_df = counts.filter(views > 0).withColumns(
        {
            "seen": train_views,
            "clipped": when(
                train_views > 0, least(train_views, _BURST_FACTOR * domain_mean)
            ),
        }
    )
    profile, factors = _estimate_seasonality(hourly_df, train_hours, test_hours)

    def average_by_hour_of_day(column: str) -> Column:
        day_counts = Counter(hour % HOURS_PER_DAY for hour in train_hours)
        observed_hour = when(col(column).isNotNull(), pmod(hour, lit(HOURS_PER_DAY)))
        return array(
            *(
                sum_where(observed_hour == h, column) / max(day_counts[h], 1)
                for h in _HOURS_OF_DAY
            )
        )

    test_views = collect_list(when(train_views.isNull(), struct(hour, views)))
    domains = hourly_df.groupBy("domain").agg(
        F.count("seen").alias("active_hours"),
        average_by_hour_of_day("seen").alias("plain"),
        average_by_hour_of_day("clipped").alias("steady"),
        map_from_entries(test_views).alias("actual"),
    )
    hour_of_day = pmod(hour, lit(HOURS_PER_DAY)).cast("int")
    weight = col("active_hours") / (col("active_hours") + _PRIOR_HOURS)
    expected = (
        weight * col("steady")[hour_of_day]
        + (1 - weight) * col("daily") * lit(profile)[hour_of_day]
    )
    return (
        domains.filter(col("active_hours") > 0)
        .withColumn("daily", aggregate("steady", lit(0.0), lambda acc, x: acc + x))
        .select("*", posexplode(lit(factors)).alias("ahead", "factor"))
        .withColumn("hour", col("ahead").cast("bigint") + test_hours.start)
        .select(
            "domain",
            format_datehour(hour).alias("datehour"),
            coalesce(try_element_at("actual", hour), lit(0)).alias("actual"),
            (expected * col("factor")).alias("forecast"),
            col("plain")[hour_of_day].alias("baseline"),
        )
    )


def compute_forecast_errors(backtest_df: DataFrame) -> ForecastErrors:
    """Evaluate ``backtest`` output on six-hour totals, since individual hours are noisy."""
    period = floor(substring("datehour", -2, 2).cast("int") / 6)
    errors = backtest_df.groupBy("domain", period).agg(
        F.abs(F.sum(col("forecast") - col("actual"))).alias("forecast"),
        F.abs(F.sum(col("baseline") - col("actual"))).alias("baseline"),
        F.sum("actual").alias("actual"),
    )
    return ForecastErrors(
        *errors.agg(*sum_columns("forecast", "baseline", "actual")).fillna(0).first()
    )


def _estimate_seasonality(
    hourly_df: DataFrame, train_hours: range, test_hours: range
) -> tuple[list[float], list[float]]:
    """Return each hour's share of daily views and the weekday/weekend factor per test hour."""
    by_hour_of_week = hourly_df.groupBy(pmod("hour", lit(_HOURS_PER_WEEK))).agg(
        F.sum("clipped")
    )
    totals = dict(by_hour_of_week.dropna().collect())

    def average_views_by(key_fn: Callable[[int], int]) -> dict[int, float]:
        views = Counter()
        for hour, total in totals.items():
            views[key_fn(hour)] += total
        return {
            key: views[key] / count
            for key, count in Counter(map(key_fn, train_hours)).items()
        }

    def is_weekend(hour: int) -> bool:
        return hour // HOURS_PER_DAY % DAYS_PER_WEEK in _WEEKEND_DAYS

    if not totals:
        return [0.0] * HOURS_PER_DAY, [1.0] * len(test_hours)
    by_hour = average_views_by(lambda hour: hour % HOURS_PER_DAY)
    by_day_type = average_views_by(is_weekend)
    profile = [by_hour.get(h, 0.0) / sum(by_hour.values()) for h in _HOURS_OF_DAY]
    if len(train_hours) < _HOURS_PER_WEEK:
        return profile, [1.0] * len(test_hours)
    overall_mean = sum(totals.values()) / len(train_hours)
    return profile, [
        by_day_type[is_weekend(hour)] / overall_mean for hour in test_hours
    ]
