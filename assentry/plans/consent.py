"""Plans for consent prompts, visitor choices and consent state over time."""

from pyspark.sql import DataFrame, SparkSession

from assentry.models import propensity
from assentry.reports import choices, journeys, standing
from assentry.sources.dataset import raw_events


def purpose_opt_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opt-ins and opt-outs for each purpose, per day and domain."""
    return choices.purpose_opt_in(raw_events(spark, data_dir))


def vendor_opt_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opt-ins and opt-outs per vendor and country, using the latest consent responses."""
    return choices.vendor_opt_in(raw_events(spark, data_dir))


def unasked_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each domain's vendors that some consenting visitors were never prompted about."""
    return choices.unasked_vendors(raw_events(spark, data_dir))


def vendor_purpose_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page views, users and domains with consent for each vendor and purpose."""
    return choices.vendor_purpose_reach(raw_events(spark, data_dir))


def vendor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vendors that are frequently enabled together."""
    return choices.vendor_pairs(raw_events(spark, data_dir))


def frequent_purpose_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of enabled purposes."""
    return choices.frequent_purpose_sets(raw_events(spark, data_dir))


def choice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purpose and vendor consents granted or withdrawn between two responses."""
    return choices.choice_changes(raw_events(spark, data_dir))


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consent history per visitor and domain as validity intervals."""
    return standing.consent_history(raw_events(spark, data_dir))


def daily_consent_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opted-in and opted-out visitors per domain at the end of each day."""
    return standing.daily_consent_base(raw_events(spark, data_dir))


def consent_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each domain's consents that remain active, by days elapsed."""
    return standing.consent_survival(raw_events(spark, data_dir))


def pageview_consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the consent flag on page views against the visitor's latest response."""
    return standing.pageview_consent_audit(raw_events(spark, data_dir))


def repeated_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prompts by whether the visitor had already accepted or refused."""
    return standing.repeated_prompts(raw_events(spark, data_dir))


def consent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's visitor funnel from prompt to consented page view."""
    return journeys.consent_funnel(raw_events(spark, data_dir))


def time_to_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long visitors take to respond to a prompt, per domain."""
    return journeys.time_to_consent(raw_events(spark, data_dir))


def asks_before_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prompts shown to visitors before their first response."""
    return journeys.asks_before_answer(raw_events(spark, data_dir))


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, session depth and bounce rate by domain and prompt outcome."""
    return journeys.visit_outcomes(raw_events(spark, data_dir))


def consent_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability for each response in the last five days."""
    return propensity.consent_propensity(raw_events(spark, data_dir))
