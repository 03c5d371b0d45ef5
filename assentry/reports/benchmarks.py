"""Reports that benchmark domains against others with visitors from the same countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, sqrt

from assentry.functions.columns import has_consent, safe_divide, sum_where
from assentry.operators.clean import clean_events
from assentry.operators.lookup import lookup_join
from assentry.operators.metrics import pageview_count_aggregates, with_country
from assentry.schemas import CONSENT_GIVEN, PAGEVIEW
from assentry.workspace import materialize


def top_domains_by_country(raw: DataFrame, top: int = 10) -> DataFrame:
    """Return each country's ``top`` domains by consented page views and their share of its total."""
    view_counts = materialize(
        with_country(clean_events(raw, [PAGEVIEW]))
        .groupBy("country", "domain")
        .agg(*pageview_count_aggregates())
        .filter(col("pageviews_with_consent") > 0)
    )
    rank_window = Window.partitionBy("country").orderBy(
        desc("pageviews_with_consent"), "domain"
    )
    ranked = view_counts.withColumn("position", row_number().over(rank_window))
    totals = view_counts.groupBy("country").agg(
        F.sum("pageviews_with_consent").alias("total")
    )
    return lookup_join(
        ranked.filter(col("position") <= top), totals, ["country"]
    ).select(
        "country",
        "position",
        "domain",
        "pageviews",
        "pageviews_with_consent",
        safe_divide("pageviews_with_consent", "total").alias("share"),
    )


def country_adjusted_acceptance(raw: DataFrame) -> DataFrame:
    """Compare each domain's observed acceptances with those expected from its country mix.

    Acceptance varies by country, so unadjusted rates are biased in favour of some sites. Each
    response's expected acceptance rate is that of all other domains in its country; responses from
    a country with no other domain are excluded from ``compared``. ``z_score`` is observed minus
    expected acceptances, divided by the standard error.
    """
    response_counts = materialize(
        with_country(clean_events(raw, [CONSENT_GIVEN]))
        .groupBy("domain", "country")
        .agg(count("*").alias("answers"), count_if(has_consent()).alias("accepted"))
    )
    country_totals = response_counts.groupBy("country").agg(
        F.sum("answers").alias("all_answers"), F.sum("accepted").alias("all_accepted")
    )
    answers = col("answers")
    accepted = col("accepted")
    peer_rate = safe_divide(
        col("all_accepted") - accepted, col("all_answers") - answers
    )
    return (
        lookup_join(response_counts, country_totals, ["country"])
        .groupBy("domain")
        .agg(
            F.sum(answers).alias("answers"),
            sum_where(peer_rate.isNotNull(), "answers").alias("compared"),
            sum_where(peer_rate.isNotNull(), "accepted").alias("accepted"),
            F.sum(answers * peer_rate).alias("expected"),
            sqrt(F.sum(answers * peer_rate * (1 - peer_rate))).alias("standard_error"),
        )
        .withColumn(
            "z_score", safe_divide(accepted - col("expected"), "standard_error")
        )
        .drop("standard_error")
    )
