"""Time series reports on traffic and consent acceptance per domain.

Events are pre-aggregated by domain and hour or day, so a domain's window partition holds at most
one row per calendar hour, regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from assentry.functions.columns import (
    evaluate_once,
    has_consent,
    is_event_type,
    safe_divide,
    sum_where,
)
from assentry.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    arrival_day,
    format_datehour,
    day_number,
    hour_number,
)
from assentry.operators.clean import clean_events
from assentry.operators.metrics import all_count_aggregates, pageview_count_aggregates
from assentry.schemas import CONSENT_GIVEN, PAGEVIEW

_SCORE_TIE_TOLERANCE = 1e-6


def consent_rates_week_over_week(raw: DataFrame) -> DataFrame:
    """Compute daily answer, acceptance and consented view rates per domain.

    ``accept_rate_change`` is the week-over-week difference in acceptance rate.
    """
    rates = (
        clean_events(raw)
        .groupBy(arrival_day(), "domain")
        .agg(*all_count_aggregates())
        .select(
            "day",
            "domain",
            safe_divide("consents_given", "consents_asked").alias("answer_rate"),
            safe_divide("consents_given_with_consent", "consents_given").alias(
                "accept_rate"
            ),
            safe_divide("pageviews_with_consent", "pageviews").alias(
                "consented_view_rate"
            ),
        )
    )
    daily_window = Window.partitionBy("domain").orderBy(day_number())
    prev_week_rate = F.max("accept_rate").over(
        daily_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    rate_change = when(day_number().isNotNull(), col("accept_rate") - prev_week_rate)
    return rates.withColumn("accept_rate_change", rate_change)


def hourly_series_filled(raw: DataFrame) -> DataFrame:
    """Build an hourly series per domain with zero-filled gaps and rolling 24-hour sums."""
    hourly_window = Window.partitionBy("domain").orderBy("hour")
    hour = col("hour")
    gap_hours = coalesce(lead("hour").over(hourly_window) - hour - 1, lit(0))
    # Explode gaps into days and then hours, since a misdated folder can create a gap of decades.
    day_start_offsets = sequence(lit(0), "silent_after", lit(HOURS_PER_DAY))
    hour_offsets = sequence(
        "day", least(col("day") + HOURS_PER_DAY - 1, "silent_after")
    )
    series = (
        _aggregate_by_domain_and_hour(clean_events(raw), *pageview_count_aggregates())
        .withColumn("silent_after", gap_hours)
        .withColumn("day", explode(day_start_offsets))
        .withColumn("step", explode(hour_offsets))
        .select(
            "domain",
            (hour + col("step")).alias("hour"),
            *(
                when(col("step") == 0, col(col_name)).otherwise(0).alias(col_name)
                for col_name in ("pageviews", "pageviews_with_consent")
            ),
        )
    )
    window_24h = hourly_window.rowsBetween(1 - HOURS_PER_DAY, 0)
    views_24h = F.sum("pageviews").over(window_24h)
    return series.select(
        "domain",
        format_datehour(hour).alias("datehour"),
        "pageviews",
        "pageviews_with_consent",
        views_24h.alias("pageviews_24h"),
        safe_divide(F.sum("pageviews_with_consent").over(window_24h), views_24h).alias(
            "consent_share_24h"
        ),
    )


def hourly_pageviews(raw: DataFrame) -> DataFrame:
    """Count page views by domain and hour number, for each valid hour with any event there."""
    pageview_count = count_if(is_event_type(PAGEVIEW)).alias("pageviews")
    return _aggregate_by_domain_and_hour(
        clean_events(raw, consent=False), pageview_count
    )


def traffic_anomalies(raw: DataFrame, factor: int = 3, margin: int = 10) -> DataFrame:
    """Detect hours in which a domain's page views spike or drop.

    The baseline is the median for the same hour of day over the previous seven days. An hour is
    flagged when its count or baseline is at least ``factor`` times the other plus ``margin``. Each
    active hour is exploded to the hours whose baseline uses it, so sparse domains need no gap fill.
    """
    domain_window = Window.partitionBy("domain")
    hour = col("hour")
    views = col("pageviews")
    baseline = col("baseline")
    days_later = col("days_later")
    prior_views = sort_array(collect_list(when(days_later > 0, views)), asc=False)
    with_baseline = (
        hourly_pageviews(raw)
        .withColumns(
            {
                "first": F.min(hour).over(domain_window),
                "last": F.max(hour).over(domain_window),
            }
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK))))
        .withColumn("hour", hour + HOURS_PER_DAY * days_later)
        .filter(hour.between(col("first") + HOURS_PER_DAY * DAYS_PER_WEEK, col("last")))
        .groupBy("domain", "hour")
        .agg(
            sum_where(days_later == 0, "pageviews").alias("pageviews"),
            coalesce(get(prior_views, DAYS_PER_WEEK // 2), lit(0)).alias("baseline"),
        )
    )
    spike = when(views >= factor * baseline + margin, "spike")
    direction = spike.when(baseline >= factor * views + margin, "drop")
    return with_baseline.select(
        "domain",
        format_datehour(hour).alias("datehour"),
        "pageviews",
        "baseline",
        direction.alias("direction"),
    ).filter(col("direction").isNotNull())


def consent_rate_shift(raw: DataFrame) -> DataFrame:
    """Find the strongest change point in each domain's acceptance rate, e.g. after a redesign.

    Each day is a candidate split of the domain's answers, scored by the variance it explains:
    n1 * n2 / (n1 + n2) * (rate_after - rate_before)^2. Ties go to the earliest day.
    """
    daily_counts = (
        clean_events(raw, [CONSENT_GIVEN])
        .groupBy("domain", arrival_day())
        .agg(count("*").alias("answers"), count_if(has_consent()).alias("accepted"))
    )
    domain_window = Window.partitionBy("domain")
    lookback_window = domain_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before, accepted_before = (
        F.sum(name).over(lookback_window) for name in ("answers", "accepted")
    )
    n_after = F.sum("answers").over(domain_window) - n_before
    rate_before = safe_divide(accepted_before, n_before)
    rate_after = safe_divide(
        F.sum("accepted").over(domain_window) - accepted_before, n_after
    )
    score = (
        n_before.cast("double")
        * n_after
        / (n_before + n_after)
        * (rate_after - rate_before) ** 2
    )
    split = struct(
        col("day").alias("shift_day"),
        n_before.alias("answers_before"),
        n_after.alias("answers_after"),
        rate_before.alias("rate_before"),
        rate_after.alias("rate_after"),
        score.alias("score"),
    )
    return (
        daily_counts.select("domain", split.alias("split"))
        .withColumn("best", F.max("split.score").over(domain_window))
        .filter(col("split.score") >= col("best") - _SCORE_TIE_TOLERANCE)
        .groupBy("domain")
        .agg(F.min("split").alias("split"))
        .select("domain", "split.*")
    )


def _aggregate_by_domain_and_hour(events: DataFrame, *aggregates: Column) -> DataFrame:
    hourly_counts = events.groupBy("domain", "datehour").agg(*aggregates)
    hourly_counts = hourly_counts.withColumn("hour", evaluate_once(hour_number())).drop(
        "datehour"
    )
    return hourly_counts.filter(col("hour").isNotNull())
