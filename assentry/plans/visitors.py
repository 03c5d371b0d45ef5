"""Plans for visitors and audiences: sessions, reach, retention and cross-domain relationships."""

from pyspark.sql import DataFrame, SparkSession

from assentry.jobs.summaries import store_visitor_summaries
from assentry.models import automation, segments
from assentry.reports import audiences, estimates, journeys, privacy, retention
from assentry.sources.dataset import raw_events, read_table
from assentry.workspace import create_temp_folder


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per visitor and domain."""
    return journeys.user_sessions(raw_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and rolling seven-day unique visitors per domain."""
    return retention.rolling_active_users(raw_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor retention by first-seen date and consent status on that date."""
    return retention.retention_cohorts(raw_events(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact audience overlap between domains."""
    return audiences.audience_overlap(raw_events(spark, data_dir))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains with similar audiences using sketches."""
    return audiences.approx_similar_audiences(raw_events(spark, data_dir))


def domain_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of domains connected by shared audiences."""
    return audiences.domain_networks(raw_events(spark, data_dir))


def domain_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by PageRank over visitors' cross-domain transitions."""
    return audiences.domain_traffic_rank(raw_events(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per day and domain."""
    return estimates.approx_unique_users(raw_events(spark, data_dir))


def approx_views_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each domain's daily page views per visitor."""
    return estimates.approx_views_quantiles(raw_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user ids that account for a large share of all rows."""
    return estimates.approx_heavy_users(raw_events(spark, data_dir))


def approx_reach_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor summaries and estimate weekly reach using only those summaries."""
    summaries = store_visitor_summaries(
        raw_events(spark, data_dir), create_temp_folder(spark, "summaries")
    )
    return estimates.weekly_reach(summaries)


def domain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into four segments by consent behaviour and daily traffic pattern."""
    return segments.domain_segments(raw_events(spark, data_dir))


def automated_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user id for bot-like behaviour."""
    return automation.automated_user_scores(raw_events(spark, data_dir))


def data_held_on_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data stored per domain for each visitor who requested erasure."""
    requests = read_table(spark, data_dir, "erasure_requests")
    return privacy.data_held_on_requesters(raw_events(spark, data_dir), requests)
