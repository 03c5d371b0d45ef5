"""Plans for traffic and consent rates over time."""

from pyspark.sql import DataFrame, SparkSession

from assentry.models import forecast
from assentry.reports import benchmarks, privacy, rollups, trends
from assentry.sources.dataset import raw_events


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consent metrics per day, domain and country."""
    return rollups.daily_metrics(raw_events(spark, data_dir))


def pooled_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for sharing, pooling groups with fewer than five users."""
    return privacy.pooled_daily_metrics(raw_events(spark, data_dir))


def monthly_metrics_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly consent metrics with totals by domain, by country and overall."""
    return rollups.monthly_metrics_with_totals(raw_events(spark, data_dir))


def event_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics by event time."""
    return rollups.event_time_metrics(raw_events(spark, data_dir))


def metrics_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics, excluding users with bot-like event rates."""
    return rollups.metrics_without_bots(raw_events(spark, data_dir))


def consent_rates_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's daily consent rates and compare acceptance week over week."""
    return trends.consent_rates_week_over_week(raw_events(spark, data_dir))


def top_domains_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten domains by consented page views."""
    return benchmarks.top_domains_by_country(raw_events(spark, data_dir))


def country_adjusted_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each domain's acceptances against other domains in the same countries."""
    return benchmarks.country_adjusted_acceptance(raw_events(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly page view series per domain, with trailing 24-hour metrics."""
    return trends.hourly_series_filled(raw_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a domain's page views spike or drop sharply."""
    return trends.traffic_anomalies(raw_events(spark, data_dir))


def consent_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the strongest change point in each domain's acceptance rate."""
    return trends.consent_rate_shift(raw_events(spark, data_dir))


def pageview_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's forecast and actual page views for the last three days."""
    return forecast.pageview_forecast(raw_events(spark, data_dir))
