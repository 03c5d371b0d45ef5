"""Consent metrics at daily and monthly grain, by event time, and excluding bot traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, grouping_id, isnull, lit, when

from assentry.functions.columns import is_event_type, sum_columns
from assentry.functions.times import (
    SECONDS_PER_MINUTE,
    arrival_day,
    arrival_month,
    to_datehour,
    second_number,
)
from assentry.operators.clean import clean_events
from assentry.operators.lookup import lookup_join
from assentry.operators.metrics import (
    counts_per_user,
    compute_event_metrics,
    hourly_metrics,
    aggregate_user_counts,
)
from assentry.schemas import COUNT_COLUMNS, PAGEVIEW

# Monthly rollup levels and their grouping columns, in the order of Spark's grouping ids.
_ROLLUP_LEVELS = {
    "domain_country": ("domain", "country"),
    "domain": ("domain",),
    "country": ("country",),
    "all": (),
}


def daily_metrics(raw: DataFrame) -> DataFrame:
    """Compute daily metrics. A user active in multiple hours counts once in the daily average."""
    events = clean_events(raw).withColumn("day", arrival_day())
    return compute_event_metrics(events, ["day", "domain", "country"])


def monthly_metrics_with_totals(raw: DataFrame) -> DataFrame:
    """Compute monthly metrics with domain and country subtotals and a grand total per month.

    Averages are not additive, so every level is computed from per-user counts. Only those counts,
    not the events, are expanded across the four grouping sets.
    """
    events = clean_events(raw).withColumn("month", arrival_month())
    user_counts = counts_per_user(events, ["month", "domain", "country"])
    grouping_sets = [
        ("month", "user_id", *columns) for columns in _ROLLUP_LEVELS.values()
    ]
    level = lit(list(_ROLLUP_LEVELS))[grouping_id().cast("int")]
    per_level = user_counts.groupingSets(
        grouping_sets, "month", "user_id", "domain", "country"
    ).agg(level.alias("level"), *sum_columns(*COUNT_COLUMNS))
    return aggregate_user_counts(per_level, ["month", "level", "domain", "country"])


def event_time_metrics(raw: DataFrame) -> DataFrame:
    """Compute hourly metrics by event time, using the arrival hour for unparseable timestamps.

    Late rows count toward their event hour, and are deduplicated across arrival hours.
    """
    event_hour = when(second_number().isNotNull(), to_datehour(col("datetime")))
    return hourly_metrics(
        raw.withColumn("datehour", event_hour.otherwise(col("datehour")))
    )


def find_high_rate_users(events: DataFrame, views_per_minute: int) -> DataFrame:
    """Find user ids reaching ``views_per_minute`` in any calendar minute, across all domains."""
    return (
        events.filter(is_event_type(PAGEVIEW))
        .groupBy("user_id", floor(second_number() / SECONDS_PER_MINUTE).alias("minute"))
        .count()
        .filter(col("count") >= views_per_minute)
        .dropna()
        .select("user_id")
        .distinct()
    )


def metrics_without_bots(raw: DataFrame, views_per_minute: int = 20) -> DataFrame:
    """Compute hourly metrics, excluding all events of users who ever reached ``views_per_minute``.

    Bots are filtered out after per-user aggregation has reduced each burst of views to one row.
    An anti join is avoided because Spark would push it below the aggregation, onto individual events.
    """
    events = clean_events(raw)
    bots = find_high_rate_users(events, views_per_minute).withColumn(
        "is_bot", lit(True)
    )
    user_counts = lookup_join(counts_per_user(events), bots, ["user_id"], "left")
    return aggregate_user_counts(user_counts.filter(isnull("is_bot")))
