"""Data protection reports: data stored per data subject, and metrics that are safe to share."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from assentry.functions.columns import sum_where, sum_columns
from assentry.functions.times import arrival_day, to_datehour
from assentry.operators.clean import clean_events
from assentry.operators.lookup import UserIdLookup, lookup_join
from assentry.operators.metrics import counts_per_user, metric_aggregates
from assentry.schemas import COUNT_COLUMNS
from assentry.workspace import materialize

_DAILY_GROUP_KEYS = ("day", "domain", "country")


def data_held_on_requesters(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the raw rows that an erasure would delete, per requester and domain.

    ``rows_since_request`` counts rows in hourly partitions after that of the first request, which
    indicate that the domain is still collecting data. Requesters with no stored data are omitted.
    """
    first_requests = requests.groupBy("user_id").agg(
        to_datehour(F.min("requested_at").cast("string")).alias("requested_in")
    )
    row_counts = UserIdLookup(requests).count_rows(raw, "domain", "datehour")
    is_after_request = col("datehour") > col("requested_in")
    return (
        lookup_join(row_counts, first_requests, ["user_id"])
        .groupBy("user_id", "domain")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.min("datehour").alias("first_datehour"),
            F.max("datehour").alias("last_datehour"),
            sum_where(is_after_request, "count").alias("rows_since_request"),
        )
    )


def pooled_daily_metrics(raw: DataFrame, min_users: int = 5) -> DataFrame:
    """Compute shareable daily metrics that identify no group of fewer than ``min_users`` users.

    Countries below the threshold are pooled into one row per domain, and pools still below it into
    one row per day. ``pooled_over`` names the coarsest suppressed dimension, if any. No events are
    dropped, so the totals match those of the daily metrics.
    """
    user_counts = counts_per_user(
        clean_events(raw).withColumn("day", arrival_day()), _DAILY_GROUP_KEYS
    )
    levels, pooled_over = [], None
    for column in ("country", "domain"):
        user_counts = materialize(user_counts)
        levels.append(
            _aggregate_groups(user_counts, pooled_over).filter(
                col("users") >= min_users
            )
        )
        user_counts = (
            _select_small_group_rows(user_counts, min_users)
            .withColumn(column, lit(None).cast("string"))
            .groupBy(*_DAILY_GROUP_KEYS, "user_id")
            .agg(*sum_columns(*COUNT_COLUMNS))
        )
        pooled_over = column
    return reduce(
        DataFrame.union, [*levels, _aggregate_groups(user_counts, pooled_over)]
    )


def _aggregate_groups(user_counts: DataFrame, pooled_over: str | None) -> DataFrame:
    level = lit(pooled_over).cast("string").alias("pooled_over")
    return user_counts.groupBy(*_DAILY_GROUP_KEYS).agg(
        level, count("*").alias("users"), *metric_aggregates()
    )


def _select_small_group_rows(user_counts: DataFrame, min_users: int) -> DataFrame:
    """Return the rows of groups with fewer than ``min_users`` users.

    Only the first ``min_users`` rows of each group are needed. Spark applies that limit in every
    task before the shuffle, so no single task receives a large group in full.
    """
    group_window = Window.partitionBy(*_DAILY_GROUP_KEYS)
    return (
        user_counts.withColumn(
            "place", row_number().over(group_window.orderBy("user_id"))
        )
        .filter(col("place") <= min_users)
        .withColumn("last_place", F.max("place").over(group_window))
        .filter(col("last_place") < min_users)
    )
