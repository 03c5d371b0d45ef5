"""Reports on visitor consent state over time, and audits of page views and prompts against it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    product,
    sequence,
    struct,
    when,
)

from assentry.functions.columns import (
    evaluate_once,
    has_consent,
    is_event_type,
    sum_where,
    sum_columns,
)
from assentry.functions.times import (
    SECONDS_PER_HOUR,
    arrival_epoch_day,
    arrival_day,
    format_datetime,
    slot,
)
from assentry.operators.clean import (
    EVENT_ORDER,
    VISITOR_KEYS,
    clean_events,
    first_per_key,
    filter_timed_visitor_events,
)
from assentry.operators.sequence import order_by_event_time
from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN, PAGEVIEW


def consent_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 consent history per visitor and domain.

    The current version has a null ``valid_to``.
    """
    answers = filter_timed_visitor_events(clean_events(raw, [CONSENT_GIVEN]))
    change_flag = (~col("user_consent").eqNullSafe(col("previous.user_consent"))).cast(
        "int"
    )
    ordered = order_by_event_time(answers, VISITOR_KEYS, "user_consent").with_previous(
        "user_consent"
    )
    answers = ordered.with_running_sum("version", change_flag).rows

    # An answer that starts a version is duplicated into the previous version to set its valid_to.
    is_closing_row = col("periods_back") == 1
    return (
        answers.withColumn("periods_back", explode(sequence(lit(0), change_flag)))
        .withColumn("version", (col("version") - col("periods_back")).cast("int"))
        .filter(col("version") > 0)
        .groupBy("domain", "user_id", "version")
        .agg(
            F.max(when(~is_closing_row, col("user_consent"))).alias("user_consent"),
            format_datetime(F.min("second")).alias("valid_from"),
            format_datetime(F.max(when(is_closing_row, col("second")))).alias(
                "valid_to"
            ),
            count_if(~is_closing_row).alias("answers"),
        )
    )


def daily_consent_base(raw: DataFrame) -> DataFrame:
    """Count consenting and refusing visitors per domain at the end of each day.

    Consent state never expires, so the totals are running sums of the daily state changes.
    """
    daily_states = _get_daily_consent_states(raw, arrival_day())
    was_consenting = col("before").eqNullSafe(1)
    changes = daily_states.groupBy("day", "domain").agg(
        count_if(isnotnull("user_consent") & isnull("before")).alias("newcomers"),
        count_if(has_consent() & ~was_consenting).alias("gained"),
        count_if(~has_consent() & was_consenting).alias("lost"),
    )
    cumulative_window = Window.partitionBy("domain").orderBy("day")
    consenting_users = F.sum(col("gained") - col("lost")).over(cumulative_window)
    return changes.select(
        "day",
        "domain",
        consenting_users.alias("consenting_users"),
        (F.sum("newcomers").over(cumulative_window) - consenting_users).alias(
            "refusing_users"
        ),
        "gained",
        "lost",
    )


def consent_survival(raw: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate, per domain, of the share of consents lasting over ``days``.

    A consent starts on the day a visitor's end-of-day state becomes consenting, and ends on the
    day it stops being so. Most consents are right-censored (``still_standing``) on the domain's
    last day, so the mean duration of the ``withdrawn`` ones would be far too low. Instead, each
    consent is ``at_risk`` for as long as it was observed. Invalid arrival hours are excluded.
    """
    day = col("day")
    daily_states = _get_daily_consent_states(raw, arrival_epoch_day())
    lookahead_window = Window.partitionBy(*VISITOR_KEYS).orderBy(day.desc())
    is_consent_start = has_consent() & ~col("before").eqNullSafe(1)
    cohorts = (
        daily_states.withColumn(
            "ended", F.min(when(~has_consent(), day)).over(lookahead_window)
        )
        .groupBy("domain", "day", "ended")
        .agg(count_if(is_consent_start).alias("consents"))
        .withColumn("last_day", F.max(day).over(Window.partitionBy("domain")))
        .filter(col("consents") > 0)
    )
    duration_days = (coalesce("ended", "last_day") - day).cast("int").alias("days")
    domain_window = Window.partitionBy("domain")
    conditional_survival = 1 - col("withdrawn") / col("at_risk")
    return (
        cohorts.groupBy("domain", duration_days)
        .agg(
            *sum_columns("consents"),
            sum_where(isnotnull("ended"), "consents").alias("withdrawn"),
        )
        .select(
            "domain",
            "days",
            F.sum("consents")
            .over(domain_window.orderBy(desc("days")))
            .alias("at_risk"),
            "withdrawn",
            (col("consents") - col("withdrawn")).alias("still_standing"),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(domain_window.orderBy("days")),
        )
    )


def pageview_consent_audit(raw: DataFrame) -> DataFrame:
    """Audit each page view's consent flag against the visitor's latest answer as of that view.

    Views with consent are ``backed`` by that answer, ``contradicted`` by it, or ``unproven`` if
    there is none. Other views are ``forgone`` if the visitor had accepted, else ``no_consent``.
    """
    is_pageview = is_event_type(PAGEVIEW)
    counts = _count_by_latest_answer(
        filter_timed_visitor_events(clean_events(raw, [PAGEVIEW, CONSENT_GIVEN])),
        claiming=is_pageview & has_consent(),
        not_claiming=is_pageview & ~has_consent(),
    )
    latest_consent = col("latest")
    return (
        counts.groupBy("day", "domain")
        .agg(
            F.sum(col("claiming") + col("not_claiming")).alias("pageviews"),
            sum_where(latest_consent == 1, "claiming").alias("backed"),
            sum_where(latest_consent == 0, "claiming").alias("contradicted"),
            sum_where(latest_consent.isNull(), "claiming").alias("unproven"),
            sum_where(latest_consent == 1, "not_claiming").alias("forgone"),
            sum_where(~latest_consent.eqNullSafe(1), "not_claiming").alias(
                "no_consent"
            ),
        )
        .filter(col("pageviews") > 0)
    )


def repeated_prompts(raw: DataFrame) -> DataFrame:
    """Count prompts shown to visitors who had already answered on the domain, per day and domain.

    Prompting again after a refusal causes consent fatigue; after an acceptance, it means the site
    has lost the answer. An answer in the same second as a prompt is treated as the response to it.
    """
    events = filter_timed_visitor_events(
        clean_events(raw, [CONSENT_ASKED, CONSENT_GIVEN])
    )
    effective_from = col("second") + is_event_type(CONSENT_GIVEN).cast("int")
    counts = _count_by_latest_answer(
        events.withColumn("second", effective_from),
        prompts=is_event_type(CONSENT_ASKED),
    )
    latest_consent = col("latest")
    return (
        counts.groupBy("day", "domain")
        .agg(
            *sum_columns("prompts"),
            sum_where(latest_consent.isNull(), "prompts").alias("before_any_answer"),
            sum_where(latest_consent == 1, "prompts").alias("after_acceptance"),
            sum_where(latest_consent == 0, "prompts").alias("after_refusal"),
        )
        .filter(col("prompts") > 0)
    )


def _get_daily_consent_states(raw: DataFrame, day: Column) -> DataFrame:
    """Return each visitor's last-arriving answer per ``day``, with the prior state in ``before``.

    Other event types have their token nulled before the shuffle. Non-answers collapse to one row
    per domain and day with a null user, so the day still appears. Events without a day are dropped.
    """
    token = when(col("type") == CONSENT_GIVEN, col("user.token"))
    is_answer = is_event_type(CONSENT_GIVEN) & col("user_id").isNotNull()
    answers = (
        clean_events(raw.withColumn("user", col("user").withField("token", token)))
        .withColumns(
            {name: when(is_answer, col(name)) for name in ("user_id", "user_consent")}
        )
        .withColumn("day", evaluate_once(day))
        .filter(col("day").isNotNull())
    )
    latest_first = [desc("datehour"), desc("datetime"), desc("event_id")]
    prev_consent = lag("user_consent").over(
        Window.partitionBy(*VISITOR_KEYS).orderBy("day")
    )
    return first_per_key(answers, [*VISITOR_KEYS, "day"], latest_first).withColumn(
        "before", prev_consent
    )


def _count_by_latest_answer(events: DataFrame, **conditions: Column) -> DataFrame:
    """Count timestamped events matching each condition, by domain, arrival day and ``latest``.

    ``latest`` is the visitor's most recent answer as of the event's second, or null if there is
    none. It is forward-filled within each hour and then across the visitor's hours, which avoids a
    join and bounds window size regardless of the visitor's traffic. Output keys are not unique.
    """
    answer = when(is_event_type(CONSENT_GIVEN), struct(*EVENT_ORDER, "user_consent"))
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    per_second_counts = (
        events.groupBy(*VISITOR_KEYS, "second", arrival_day())
        .agg(F.max(answer).alias("answer"), *count_exprs)
        .withColumn("hour", slot("second", SECONDS_PER_HOUR))
    )
    intra_hour_window = Window.partitionBy(*VISITOR_KEYS, "hour").orderBy("second")
    hourly_counts = (
        per_second_counts.withColumn(
            "latest", F.max("answer").over(intra_hour_window)["user_consent"]
        )
        .groupBy(*VISITOR_KEYS, "hour", "day", "latest")
        .agg(F.max("answer").alias("answer"), *sum_columns(*conditions))
    )
    hourly_window = Window.partitionBy(*VISITOR_KEYS).orderBy("hour")
    prev_answer = F.max("answer").over(
        hourly_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_consent = coalesce("latest", prev_answer["user_consent"])
    return hourly_counts.select(
        "domain", "day", latest_consent.alias("latest"), *conditions
    )
