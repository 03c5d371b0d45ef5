"""Consent metrics: counts by event type and page views per user.

Functions that take ``events`` accept any DataFrame with the flat event schema.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from assentry.functions.columns import (
    has_consent,
    is_event_type,
    rounded_ratio,
    sum_columns,
)
from assentry.operators.clean import clean_events
from assentry.schemas import (
    CONSENT_SUFFIX,
    COUNT_COLUMNS,
    COUNT_NAMES,
    METRIC_EVENT_TYPES,
    METRICS_SCHEMA,
    PAGEVIEW,
    RAW_EVENT_SCHEMA,
    validate_schema_strict,
    validate_schema,
)

GROUP_KEYS = ("datehour", "domain", "country")


def hourly_metrics(raw: DataFrame) -> DataFrame:
    """Compute all metrics per hour, domain and country in one scan of raw events, with no join."""
    events = clean_events(validate_schema(raw, RAW_EVENT_SCHEMA, "the raw events"))
    return validate_schema_strict(
        compute_event_metrics(events), METRICS_SCHEMA, "the metrics"
    )


def compute_event_metrics(
    events: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute all metrics grouped by ``keys``. A null key forms its own group."""
    return aggregate_user_counts(counts_per_user(events, keys), keys)


def counts_per_user(events: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compute the six counts per group and user. Grouping by user avoids skew from large sites."""
    return with_country(events).groupBy(*keys, "user_id").agg(*all_count_aggregates())


def aggregate_user_counts(
    user_counts: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Roll up one row of counts per group and user into group-level metrics."""
    return user_counts.groupBy(*keys).agg(*metric_aggregates())


def metric_aggregates() -> list[Column]:
    """Return the aggregates that compute all metrics from one row of counts per user."""
    return [*sum_columns(*COUNT_COLUMNS), _average_views()]


def counts_by_type(
    events: DataFrame,
    types: Sequence[str] = METRIC_EVENT_TYPES,
    *,
    with_consent: bool = False,
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Count events of each given type, for every group with an event of any type.

    With ``with_consent``, events without consent are dropped before grouping, and the count
    columns are suffixed with ``CONSENT_SUFFIX``.
    """
    filtered = events.filter(has_consent()) if with_consent else events
    suffix = CONSENT_SUFFIX if with_consent else ""
    return (
        with_country(filtered).groupBy(*keys).agg(*type_count_aggregates(types, suffix))
    )


def views_per_user(events: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Count page views per group and user. All events with a null user id count as one user."""
    views = with_country(events).filter(is_event_type(PAGEVIEW))
    return views.groupBy(*keys, "user_id").agg(count("*").alias("pageviews"))


def avg_views_per_user(
    events: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute average page views per viewing user, for groups with at least one page view."""
    return views_per_user(events, keys).groupBy(*keys).agg(_average_views())


def outer_join_tables(
    tables: Sequence[DataFrame], keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Full outer join the tables on ``keys`` and fill numeric nulls with zero.

    As in any SQL join, null keys never match, so a group with a null key keeps one row per table.
    """
    return fill_numeric_nulls(
        reduce(lambda left, right: left.join(right, list(keys), "full"), tables)
    )


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls in numeric columns with zero, leaving string columns unchanged."""
    return df.fillna(0)


def type_count_aggregates(
    types: Sequence[str] = METRIC_EVENT_TYPES, suffix: str = ""
) -> list[Column]:
    """Return one count aggregate per event type, aliased to its metric name."""
    return [
        count_if(is_event_type(event_type)).alias(COUNT_NAMES[event_type] + suffix)
        for event_type in types
    ]


def count_conditions() -> dict[str, Column]:
    """Map the six count columns to their predicates: each event type, overall and with consent."""
    overall = {
        name: is_event_type(event_type) for event_type, name in COUNT_NAMES.items()
    }
    return overall | {
        name + CONSENT_SUFFIX: cond & has_consent() for name, cond in overall.items()
    }


def all_count_aggregates() -> list[Column]:
    """Return the six count aggregates."""
    return [count_if(cond).alias(name) for name, cond in count_conditions().items()]


def pageview_count_aggregates() -> list[Column]:
    """Return the two page view count aggregates: overall and with consent."""
    with_consent = count_if(is_event_type(PAGEVIEW) & has_consent())
    return [
        *type_count_aggregates([PAGEVIEW]),
        with_consent.alias("pageviews_with_consent"),
    ]


def with_country(events: DataFrame) -> DataFrame:
    """Rename ``user_country`` to ``country``, the column name used in reports."""
    return events.withColumnRenamed("user_country", "country")


def _average_views() -> Column:
    viewer_count = count_if(col("pageviews") > 0)
    return rounded_ratio(F.sum("pageviews"), viewer_count).alias(
        "avg_pageviews_per_user"
    )
