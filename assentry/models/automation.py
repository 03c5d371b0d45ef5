"""Unsupervised bot detection for user ids.

Nearly all user ids are human, so the majority defines normal behaviour. A Gaussian is fitted to
each log-transformed signal, then refitted with outliers removed so that bots do not inflate the
baseline they are scored against. The distance is one-sided and counts only deviations in the
bot-like direction: being unusually slow is not suspicious.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from assentry.functions.columns import is_event_type, sum_where
from assentry.functions.times import SECONDS_PER_MINUTE, second_number
from assentry.operators.clean import clean_events
from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN
from assentry.workspace import materialize

_FIT_ITERATIONS = 3
_MAX_INLIER_DISTANCE = 5.0
# Log-scale floor, so that differences below roughly 25% never count as a full standard deviation.
_MIN_STDDEV = 0.25


def user_behaviour(raw: DataFrame) -> DataFrame:
    """Return per-user event, domain, prompt and answer counts, and peak and mean event rates."""
    events = clean_events(raw, consent=False).filter(col("user_id").isNotNull())
    grouped_counts = (
        events.withColumn("minute", floor(second_number() / SECONDS_PER_MINUTE))
        .groupingSets(
            [("user_id", "domain"), ("user_id", "minute")],
            "user_id",
            "domain",
            "minute",
        )
        .agg(
            count("*").alias("events"),
            count_if(is_event_type(CONSENT_ASKED)).alias("prompts"),
            count_if(is_event_type(CONSENT_GIVEN)).alias("answers"),
        )
    )
    events_per_minute = when(col("minute").isNotNull(), col("events"))
    return grouped_counts.groupBy("user_id").agg(
        *(
            sum_where(col("domain").isNotNull(), name).alias(name)
            for name in ("events", "prompts", "answers")
        ),
        count("domain").alias("domains"),
        F.max(events_per_minute).alias("peak_per_minute"),
        avg(events_per_minute).alias("mean_per_minute"),
    )


def automated_user_scores(raw: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Score each user id from 0 (normal) to 1 (clearly automated).

    The score reaches 0.5, and ``automated`` becomes true, at ``threshold`` standard deviations from
    normal behaviour. ``main_signal`` is the signal with the largest z-score, or null if all
    z-scores are below 1.
    """
    users = materialize(user_behaviour(raw))
    signals = {
        "bursts": log(coalesce("peak_per_minute", lit(1))),
        "pace": log(coalesce("mean_per_minute", lit(1))),
        "many_domains": log("domains"),
        "ignored_prompts": log1p(col("prompts") / (col("answers") + 1)),
    }
    inliers = users
    for _ in range(_FIT_ITERATIONS):
        z_scores = _fit_z_scores(inliers, signals)
        squared_distance = sum(z * z for z in z_scores.values())
        inliers = users.filter(squared_distance <= _MAX_INLIER_DISTANCE**2)
    top_signal = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return users.withColumns(
        {
            "score": squared_distance / (squared_distance + threshold**2),
            "automated": squared_distance >= threshold**2,
            "main_signal": when(top_signal["size"] >= 1, top_signal["name"]),
        }
    )


def _fit_z_scores(users: DataFrame, signals: Mapping[str, Column]) -> dict[str, Column]:
    """Return a z-score expression for each signal, fitted on ``users`` and floored at zero."""
    moments = users.agg(
        *(
            struct(avg(signal), greatest(stddev_pop(signal), lit(_MIN_STDDEV)))
            for signal in signals.values()
        )
    ).first()
    return {
        name: greatest((signal - mean) / stddev, lit(0.0))
        for (name, signal), (mean, stddev) in zip(signals.items(), moments)
    }
