"""Data quality plans for the event feed: nulls, duplicates, late arrivals, drift and gaps."""

from pyspark.sql import DataFrame, SparkSession

from assentry.reports import copies, quality
from assentry.sources.dataset import raw_events, read_table


def schema_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table's schema and report nulls per field and hour."""
    return quality.schema_null_report(raw_events(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hour's raw rows by processing outcome."""
    return copies.row_reconciliation(raw_events(spark, data_dir))


def cross_hour_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that were delivered in more than one hour."""
    return copies.cross_hour_duplicates(raw_events(spark, data_dir))


def copy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that differ between duplicates of an event, per day."""
    return copies.copy_disagreements(raw_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between event time and arrival time, per domain."""
    return quality.arrival_lateness(raw_events(spark, data_dir))


def token_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's share of missing, malformed and contradictory tokens."""
    return quality.token_health(raw_events(spark, data_dir))


def unlisted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types that are not counted by any metric."""
    return quality.unlisted_event_types(raw_events(spark, data_dir))


def domain_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that report under multiple variants of their domain name."""
    return quality.domain_spellings(raw_events(spark, data_dir))


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in which a domain sent no events."""
    return quality.silent_periods(raw_events(spark, data_dir))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in each hour's landed files."""
    return quality.json_field_profile(read_table(spark, data_dir, "event_lines"))


def reload_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts that would change if the redelivered hours were applied."""
    reloads = read_table(spark, data_dir, "hour_reloads")
    return quality.reload_metric_changes(raw_events(spark, data_dir), reloads)
