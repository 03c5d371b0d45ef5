"""Exact counts of unique visitors over time.

Both reports pre-aggregate by visitor, domain and day, so a visitor's window partition has at most
one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from assentry.functions.columns import has_consent, safe_divide, sum_columns
from assentry.functions.times import DAYS_PER_WEEK, format_day
from assentry.operators.clean import (
    VISITOR_KEYS,
    clean_events,
    filter_dated_visitor_events,
)


def rolling_active_users(raw: DataFrame) -> DataFrame:
    """Count daily, new and rolling seven-day (total and consenting) unique visitors per domain.

    The seven-day counts are running sums of deltas: +1 for a visit and -1 a week later. If the
    previous visit still counts, the +1 is deferred until it expires to avoid double counting.
    """
    date = col("date")
    visitor_window = Window.partitionBy(*VISITOR_KEYS).orderBy("date")
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    visitor_days = _aggregate_visitor_days(raw).withColumns(
        {
            "last_visit": F.max(date).over(preceding_window),
            "last_consent": F.max(when(has_consent(), date)).over(preceding_window),
        }
    )
    count_columns = ("users", "new_users", "users_7d", "consenting_users_7d")

    def build_delta(effective_date: Column, **increments: Column | int) -> Column:
        values = [
            lit(increments.get(name, 0)).cast("bigint").alias(name)
            for name in count_columns
        ]
        return struct(effective_date.alias("date"), *values)

    def get_increment_date(last_date_column: str) -> Column:
        return greatest(date, col(last_date_column) + DAYS_PER_WEEK)

    consent = col("user_consent")
    deltas = array(
        build_delta(date, users=1, new_users=isnull("last_visit")),
        build_delta(get_increment_date("last_visit"), users_7d=1),
        build_delta(get_increment_date("last_consent"), consenting_users_7d=consent),
        build_delta(date + DAYS_PER_WEEK, users_7d=-1, consenting_users_7d=-consent),
    )
    running_window = Window.partitionBy("domain").orderBy("date")
    return (
        visitor_days.select("domain", inline(deltas))
        .groupBy("domain", "date")
        .agg(*sum_columns(*count_columns))
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in count_columns
                if name.endswith("_7d")
            }
        )
        .filter(col("users") > 0)
        .select(format_day(date).alias("day"), "domain", *count_columns)
    )


def retention_cohorts(raw: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by domain, first day and first-day consent."""
    first_day = F.min(struct("date", "user_consent")).over(
        Window.partitionBy(*VISITOR_KEYS)
    )
    cohort_window = Window.partitionBy(
        "domain", "cohort_day", "first_day_consent"
    ).orderBy("days_since")
    return (
        _aggregate_visitor_days(raw)
        .withColumn("first", first_day)
        .groupBy(
            "domain",
            col("first.date").alias("cohort_day"),
            col("first.user_consent").alias("first_day_consent"),
            (col("date") - col("first.date")).cast("int").alias("days_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", first("active_users").over(cohort_window))
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
        .withColumn("cohort_day", format_day(col("cohort_day")))
    )


def _aggregate_visitor_days(raw: DataFrame) -> DataFrame:
    events = filter_dated_visitor_events(clean_events(raw))
    return events.groupBy(*VISITOR_KEYS, "date").agg(
        F.max("user_consent").alias("user_consent")
    )
