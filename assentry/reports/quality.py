"""Data quality reports on missing, late, malformed and misspelled data in the event feed."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    min_by,
    regexp_replace,
    row_number,
    struct,
    translate,
    trim,
    when,
)

from assentry.functions.columns import is_event_type, safe_divide, sum_where
from assentry.functions.json_text import is_json_object, infer_field_types
from assentry.functions.times import (
    SECONDS_PER_HOUR,
    format_datehour,
    hour_number,
    second_number,
)
from assentry.functions.tokens import TOKEN_LIST_NAMES, parse_token
from assentry.operators.clean import clean_events
from assentry.operators.deliveries import get_latest_reloads
from assentry.operators.lookup import lookup_join
from assentry.operators.metrics import GROUP_KEYS, all_count_aggregates, with_country
from assentry.operators.quantiles import quantile, rank_histogram
from assentry.schemas import (
    COUNT_COLUMNS,
    EVENT_LINE_SCHEMA,
    METRIC_EVENT_TYPES,
    RAW_EVENT_SCHEMA,
    validate_schema,
)
from assentry.sources.landing import filter_event_file_lines
from assentry.workspace import materialize

_DECLARED_FIELDS = (
    *EVENT_LINE_SCHEMA.names,
    *(f"user.{name}" for name in EVENT_LINE_SCHEMA["user"].dataType.names),
)


def schema_null_report(raw: DataFrame) -> DataFrame:
    """Validate the raw table's schema, then count nulls per field and hour.

    ``drops_row`` marks required fields, where a null causes the event to be dropped.
    """
    validate_schema(raw, RAW_EVENT_SCHEMA, "the raw events")
    field_stats = [
        struct(
            lit(field).alias("field"),
            count("*").alias("total_rows"),
            count_if(isnull(field)).alias("null_rows"),
            lit(field in EVENT_LINE_SCHEMA.names).alias("drops_row"),
        )
        for field in _DECLARED_FIELDS
    ]
    per_hour = raw.groupBy("datehour").agg(array(*field_stats).alias("fields"))
    return per_hour.select("datehour", inline("fields"))


def arrival_lateness(raw: DataFrame) -> DataFrame:
    """Compute the lag in hours from event time to arrival per domain, with exact percentiles."""
    lag = col("lag")
    histogram = (
        clean_events(raw, consent=False)
        .groupBy(
            "domain",
            (hour_number() - floor(second_number() / SECONDS_PER_HOUR)).alias("lag"),
        )
        .count()
        .withColumn("delay", when(lag > 0, lag))
    )
    return (
        rank_histogram(histogram, ["domain"], "delay")
        .groupBy("domain")
        .agg(
            sum_where(lag.isNull(), "count").alias("unreadable"),
            sum_where(lag < 0, "count").alias("early"),
            sum_where(lag == 0, "count").alias("on_time"),
            sum_where(lag > 0, "count").alias("late"),
            quantile("delay", 50).alias("median_lag"),
            quantile("delay", 95).alias("p95_lag"),
            F.max("delay").alias("max_lag"),
        )
    )


def json_field_profile(lines: DataFrame) -> DataFrame:
    """Profile each hour's fields and JSON types in landed files to detect schema drift."""
    field_types = inline(infer_field_types(col("line"), nested="user")).alias(
        "field", "json_type"
    )
    field = col("field")
    json_type = col("json_type")
    expected_type = when(field == "user", "object").otherwise("string")
    return (
        filter_event_file_lines(lines)
        .select("datehour", field_types)
        .groupBy("datehour", "field", "json_type")
        .agg(count("*").alias("lines"))
        .withColumn(
            "declared",
            field.isin(*_DECLARED_FIELDS) & json_type.isin("null", expected_type),
        )
    )


def token_health(raw: DataFrame) -> DataFrame:
    """Compute each domain's share of missing, malformed, contradictory and valid tokens.

    Malformed tokens silently count as no consent, so a site with many of them under-reports. Most
    of a site's visitors make the same choices, so identical tokens are grouped and parsed once.
    """
    token = col("token")

    def has_conflict(section: str) -> Column:
        return arrays_overlap(f"lists.{section}_enabled", f"lists.{section}_disabled")

    no_purposes_status = (
        when(token.isNull(), "missing")
        .when(~is_json_object(token), "unreadable")
        .otherwise("no_purposes")
    )
    status = (
        when(isnull("lists.purposes_enabled"), no_purposes_status)
        .when(has_conflict("purposes") | has_conflict("vendors"), "contradictory")
        .otherwise("ok")
    )
    return (
        clean_events(raw)
        .groupBy("domain", "token")
        .count()
        .withColumn("lists", parse_token(token, *TOKEN_LIST_NAMES))
        .groupBy("domain", status.alias("status"))
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "share",
            safe_divide("events", F.sum("events").over(Window.partitionBy("domain"))),
        )
    )


def unlisted_event_types(raw: DataFrame) -> DataFrame:
    """List event types the metrics ignore, with any metric type they match once normalized."""
    normalized_type = _ascii_lower(trim("event_type"))
    return (
        clean_events(raw, consent=False)
        .filter(~is_event_type(*METRIC_EVENT_TYPES))
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("domain").alias("domains"),
            F.min("datehour").alias("first_datehour"),
            F.max("datehour").alias("last_datehour"),
        )
        .withColumn(
            "resembles",
            when(normalized_type.isin(*METRIC_EVENT_TYPES), normalized_type),
        )
    )


def domain_spellings(raw: DataFrame) -> DataFrame:
    """Find sites whose metrics are split across multiple spellings of their domain.

    Spellings normalize to the same ``site`` if they differ only in ASCII case, surrounding
    whitespace, a leading ``www.`` or a trailing dot. ``usual_spelling`` has the most events.
    """
    normalized_domain = regexp_replace(
        _ascii_lower(col("domain")), r"\A\s*(www\.)?|\.?\s*\z", ""
    )
    spellings = materialize(
        clean_events(raw, consent=False)
        .groupBy("domain")
        .agg(count("*").alias("events"))
        .withColumn("site", normalized_domain)
    )
    most_events_first = struct(-col("events"), "domain")
    sites = spellings.groupBy("site").agg(
        min_by("domain", most_events_first).alias("usual_spelling"),
        F.sum("events").alias("site_events"),
    )
    return (
        lookup_join(spellings, sites, ["site"])
        .filter(col("events") < col("site_events"))
        .withColumn("share", safe_divide("events", "site_events"))
        .select("site", "domain", "usual_spelling", "events", "share")
    )


def reload_metric_changes(raw: DataFrame, reloads: DataFrame) -> DataFrame:
    """Compute how the published counts would change if the reloaded hours were applied."""
    hours, reloaded = get_latest_reloads(reloads)
    old_events = clean_events(raw.filter(col("datehour").isin(hours)))
    events = old_events.withColumn("is_new", lit(False)).unionByName(
        clean_events(reloaded).withColumn("is_new", lit(True))
    )
    return (
        with_country(events)
        .groupBy(*GROUP_KEYS, "is_new")
        .agg(*all_count_aggregates())
        .unpivot([*GROUP_KEYS, "is_new"], list(COUNT_COLUMNS), "metric", "value")
        .filter(col("value") != 0)
        .groupBy(*GROUP_KEYS, "metric")
        .agg(
            sum_where(~col("is_new"), "value").alias("old_value"),
            sum_where(col("is_new"), "value").alias("new_value"),
        )
        .withColumn("difference", col("new_value") - col("old_value"))
        .filter(col("difference") != 0)
    )


def silent_periods(raw: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps of at least ``min_hours`` between two hours in which a domain sent events.

    ``feed_down_hours`` counts the hours in the gap with no events from any domain, which
    distinguishes a site outage from a collector outage.
    """
    active_hours = materialize(
        clean_events(raw, consent=False)
        .select("domain", "datehour")
        .distinct()
        .select("domain", hour_number().alias("hour"))
        .dropna()
    )
    # The unpartitioned window is safe: there is one row per hour regardless of event volume.
    feed_hours = active_hours.select("hour").distinct()
    feed_hours = feed_hours.withColumn(
        "feed_hours", row_number().over(Window.orderBy("hour"))
    )

    def compute_gap(column: str) -> Column:
        return (
            col(column)
            - F.lag(column).over(Window.partitionBy("domain").orderBy("hour"))
            - 1
        )

    gaps = active_hours.join(feed_hours, "hour").withColumns(
        {
            "silent_hours": compute_gap("hour"),
            "feed_up_hours": compute_gap("feed_hours"),
        }
    )
    return gaps.filter(col("silent_hours") >= min_hours).select(
        "domain",
        format_datehour(col("hour") - col("silent_hours")).alias("first_silent"),
        format_datehour(col("hour") - 1).alias("last_silent"),
        "silent_hours",
        (col("silent_hours") - col("feed_up_hours")).alias("feed_down_hours"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
