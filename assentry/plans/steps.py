"""Plans that run each step of the main job in isolation, from ingestion to partial metrics."""

from pyspark.sql import DataFrame, SparkSession

from assentry.operators import clean, metrics
from assentry.schemas import EVENT_SCHEMA, PAGEVIEW, validate_schema_strict
from assentry.sources.dataset import restore_landed_files, raw_events
from assentry.sources.landing import parse_raw_events, read_lines
from assentry.workspace import materialize


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events directly from the hourly folders. Malformed lines become rows of nulls."""
    return parse_raw_events(read_lines(spark, restore_landed_files(spark, data_dir)))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events deterministically by hour and id."""
    return clean.deduplicate(raw_events(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with no nulls in their top-level columns."""
    return clean.filter_complete_rows(raw_events(spark, data_dir))


def parse_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four lists from each raw event's consent token."""
    return clean.extract_token_lists(raw_events(spark, data_dir))


def consent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw event with whether its user had consented to any purpose."""
    return clean.with_consent(raw_events(spark, data_dir))


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten complete rows to the event schema, replacing the token with a consent flag."""
    return validate_schema_strict(
        clean.flatten(raw_events(spark, data_dir)), EVENT_SCHEMA, "the flat events"
    )


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each known type per hour, domain and country."""
    return metrics.counts_by_type(
        clean.clean_events(raw_events(spark, data_dir), consent=False)
    )


def counts_by_type_consented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consented events of each known type per hour, domain and country."""
    events = clean.clean_events(raw_events(spark, data_dir))
    return metrics.counts_by_type(events, with_consent=True)


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's page views per hour, domain and country."""
    return metrics.views_per_user(_read_pageviews(spark, data_dir))


def avg_views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average page views per user with at least one view, by hour, domain and country."""
    return metrics.avg_views_per_user(_read_pageviews(spark, data_dir))


def merge_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join the three partial metric tables, cleaning the events only once."""
    events = clean.clean_events(raw_events(spark, data_dir))
    events = materialize(events.select(*EVENT_SCHEMA.names).drop("event_id"))
    tables = [
        metrics.counts_by_type(events),
        metrics.counts_by_type(events, with_consent=True),
        metrics.avg_views_per_user(events),
    ]
    return metrics.outer_join_tables(tables)


def _read_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_events(raw_events(spark, data_dir), [PAGEVIEW], consent=False)
