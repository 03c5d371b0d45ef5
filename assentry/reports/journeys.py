"""User journey reports: sessions, consent prompts and their answers.

Each report pre-aggregates a visitor's events per second, half hour or hour. This limits skew: even
for a hot user id, a task's input is bounded by the number of time buckets, not by event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from assentry.functions.columns import (
    has_consent,
    is_event_type,
    safe_divide,
    sum_where,
    sum_columns,
)
from assentry.functions.times import (
    SECONDS_PER_HALF_HOUR,
    SECONDS_PER_HOUR,
    format_datetime,
    slot,
)
from assentry.operators.clean import (
    EVENT_ORDER,
    VISITOR_KEYS,
    clean_events,
    filter_timed_visitor_events,
)
from assentry.operators.metrics import type_count_aggregates
from assentry.operators.quantiles import quantile, rank_histogram
from assentry.schemas import CONSENT_ASKED, COUNT_NAMES, CONSENT_GIVEN, PAGEVIEW


def consent_funnel(raw: DataFrame) -> DataFrame:
    """Count visitors per domain who were prompted, answered, accepted and viewed with consent.

    Each funnel step must occur at or after the previous one.
    """
    event_time = col("second")
    asked_at = col("asked_at")
    per_hour = (
        filter_timed_visitor_events(clean_events(raw))
        .groupBy(
            *VISITOR_KEYS,
            when(
                is_event_type(CONSENT_ASKED, CONSENT_GIVEN),
                slot("second", SECONDS_PER_HOUR),
            ).alias("hour"),
        )
        .agg(
            F.min(when(is_event_type(CONSENT_ASKED), event_time)).alias("asked_at"),
            F.max(when(is_event_type(CONSENT_GIVEN), event_time)).alias("last_answer"),
            F.max(when(is_event_type(PAGEVIEW) & has_consent(), event_time)).alias(
                "last_view"
            ),
            collect_set(
                when(is_event_type(CONSENT_GIVEN) & has_consent(), event_time)
            ).alias("acceptances"),
        )
    )
    # Only two acceptances per hour matter: the first, and the first at or after that hour's prompt.
    first_acceptance_after_prompt = array_min(
        F.filter("acceptances", lambda accepted_at: accepted_at >= asked_at)
    )
    visitors = (
        per_hour.withColumn(
            "acceptances",
            array(array_min("acceptances"), first_acceptance_after_prompt),
        )
        .withColumn("asked_at", F.min(asked_at).over(Window.partitionBy(*VISITOR_KEYS)))
        .withColumn("accepted_at", first_acceptance_after_prompt)
        .groupBy(*VISITOR_KEYS)
        .agg(
            *(F.min(name).alias(name) for name in ("asked_at", "accepted_at")),
            *(F.max(name).alias(name) for name in ("last_answer", "last_view")),
        )
    )
    return visitors.groupBy("domain").agg(
        count("*").alias("visitors"),
        count(asked_at).alias("asked"),
        count_if(col("last_answer") >= asked_at).alias("answered"),
        count("accepted_at").alias("accepted"),
        count_if(col("last_view") >= col("accepted_at")).alias("viewed_after"),
    )


def time_to_consent(
    raw: DataFrame, max_seconds: int = SECONDS_PER_HALF_HOUR
) -> DataFrame:
    """Compute the delay from the latest prompt to acceptance or refusal, with exact percentiles.

    Answers with no prompt in the preceding ``max_seconds`` are excluded.
    """
    per_second = (
        filter_timed_visitor_events(clean_events(raw, [CONSENT_ASKED, CONSENT_GIVEN]))
        .groupBy(
            *VISITOR_KEYS,
            "second",
            when(is_event_type(CONSENT_GIVEN), col("user_consent")).alias(
                "user_consent"
            ),
        )
        .count()
    )
    # Replicate each prompt into the next time bucket so buckets can be processed independently.
    is_prompt = col("user_consent").isNull()
    bucket = slot("second", max_seconds)
    bucketed = per_second.withColumn(
        "stretch", explode(sequence(bucket, bucket + is_prompt.cast("int")))
    )
    running_window = Window.partitionBy(*VISITOR_KEYS, "stretch").orderBy("second")
    latest_prompt_time = F.max(when(is_prompt, col("second"))).over(running_window)
    keys = ["domain", "user_consent"]
    histogram = (
        bucketed.withColumn("delay", col("second") - latest_prompt_time)
        .filter(~is_prompt & (col("delay") <= max_seconds))
        .groupBy(*keys, "delay")
        .agg(*sum_columns("count"))
    )
    return (
        rank_histogram(histogram, keys, "delay")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("answers"),
            safe_divide(F.sum(col("delay") * col("count")), F.sum("count")).alias(
                "mean_seconds"
            ),
            quantile("delay", 50).alias("median_seconds"),
            quantile("delay", 90).alias("p90_seconds"),
        )
    )


def asks_before_answer(raw: DataFrame) -> DataFrame:
    """Measure prompt fatigue: count visitors by prompts seen up to their first answer, if any."""
    answer = when(is_event_type(CONSENT_GIVEN), struct(*EVENT_ORDER, "user_consent"))
    per_second = (
        filter_timed_visitor_events(clean_events(raw, [CONSENT_ASKED, CONSENT_GIVEN]))
        .groupBy(*VISITOR_KEYS, "second")
        .agg(
            count_if(is_event_type(CONSENT_ASKED)).alias("asks"),
            F.min(answer).alias("answer"),
        )
        .withColumn("hour", slot("second", SECONDS_PER_HOUR))
    )
    visitors = _merge_session_spans(
        _merge_session_spans(per_second, *VISITOR_KEYS, "hour"), *VISITOR_KEYS
    )
    outcome = col("answer.user_consent")
    return visitors.groupBy("domain", "asks").agg(
        count_if(outcome == 1).alias("accepted"),
        count_if(outcome == 0).alias("refused"),
        count_if(outcome.isNull()).alias("unanswered"),
    )


def user_sessions(
    raw: DataFrame, gap_seconds: int = SECONDS_PER_HALF_HOUR
) -> DataFrame:
    """Build sessions per visitor and domain, split on inactivity longer than ``gap_seconds``."""
    return sessionise(filter_timed_visitor_events(clean_events(raw)), gap_seconds)


def sessionise(
    events: DataFrame, gap_seconds: int = SECONDS_PER_HALF_HOUR
) -> DataFrame:
    """Group flattened events that have a user id and a ``second`` into sessions.

    A session-ending gap cannot fit inside a time bucket of ``gap_seconds``, so events are
    pre-aggregated per bucket and adjacent buckets are then merged into sessions.
    """
    event = struct(*EVENT_ORDER, "user_consent")
    # Aggregate times separately so event ids are shuffled only if a consent column is selected.
    buckets = events.groupBy(
        *VISITOR_KEYS, slot("second", gap_seconds).alias("stretch")
    ).agg(
        F.min("second").alias("start"),
        F.max("second").alias("end"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        count("*").alias("events"),
        *type_count_aggregates(),
    )
    visitor_window = Window.partitionBy(*VISITOR_KEYS).orderBy("stretch")
    is_new_session = col("start") - lag("end").over(visitor_window) > gap_seconds
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("visit", count_if("after_pause").over(visitor_window))
        .groupBy("domain", "user_id", "visit")
        .agg(
            format_datetime(F.min("start")).alias("session_start"),
            format_datetime(F.max("end")).alias("session_end"),
            (F.max("end") - F.min("start")).alias("seconds"),
            *sum_columns("events", *COUNT_NAMES.values()),
            min_by("first.user_consent", "stretch").alias("consent_at_start"),
            max_by("last.user_consent", "stretch").alias("consent_at_end"),
        )
        .drop("visit")
    )


def visit_outcomes(raw: DataFrame) -> DataFrame:
    """Compute session engagement metrics per domain and consent prompt outcome.

    A session with an answer is accepted or refused according to its final consent state. Others
    are unanswered or not_asked. A bounce is a session with at most one page view.
    """
    is_answered = col("consents_given") > 0
    outcome = (
        when(is_answered & (col("consent_at_end") == 1), "accepted")
        .when(is_answered, "refused")
        .when(col("consents_asked") > 0, "unanswered")
        .otherwise("not_asked")
    )
    return (
        user_sessions(raw)
        .groupBy("domain", outcome.alias("outcome"))
        .agg(
            count("*").alias("visits"),
            safe_divide(count_if(col("pageviews") <= 1), count("*")).alias(
                "bounce_rate"
            ),
            avg("pageviews").alias("mean_pageviews"),
            avg("seconds").alias("mean_seconds"),
        )
    )


def _merge_session_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge time spans per key, summing the prompts of the spans up to the first answer."""
    first_answer_time = F.min("answer.second").over(Window.partitionBy(*keys))
    is_up_to_first_answer = col("first_answer").isNull() | (
        col("second") <= col("first_answer")
    )
    return (
        spans.withColumn("first_answer", first_answer_time)
        .groupBy(*keys)
        .agg(
            F.min("second").alias("second"),
            sum_where(is_up_to_first_answer, "asks").alias("asks"),
            F.min("answer").alias("answer"),
        )
    )
