"""Data retention: anonymize user ids in old partitions, preserving all rows and hourly metrics."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack, suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad

from assentry.operators.lookup import lookup_join
from assentry.operators.sequence import in_order
from assentry.schemas import RAW_EVENT_SCHEMA
from assentry.sources.partitioned import PartitionedTable
from assentry.workspace import cached

_HOUR_FORMAT = "%Y-%m-%d-%H"


def expire_user_ids(
    spark: SparkSession, path: str, before: str, since: str = ""
) -> DataFrame:
    """Anonymize the raw table's hourly partitions in [``since``, ``before``) and return the table.

    Each bound may be a day or an hour. The job is idempotent. The original ids are only cached, so
    they never appear in a table written by this job, even if it is interrupted.
    """
    table = PartitionedTable(spark, path, RAW_EVENT_SCHEMA)
    table.recover()
    expired_hours = [hour for hour in table.partitions() if since <= hour < before]
    with ExitStack() as stack:
        anonymized_df = anonymize_user_ids(
            table.read(expired_hours), lambda df: stack.enter_context(cached(df))
        )
        table.rewrite(anonymized_df, expired_hours)
    return table.read()


def get_retention_cutoff(hours: Iterable[str], retention_days: int) -> str:
    """Return the first day of the ``retention_days`` window ending on the latest valid hour's date.

    Future dates are ignored; otherwise one misnamed partition could expire all the data.
    """
    latest_date = date.min + timedelta(retention_days)
    today = datetime.now(UTC).date()
    for hour in hours:
        with suppress(ValueError):
            timestamp = datetime.strptime(hour, _HOUR_FORMAT)
            if timestamp.strftime(_HOUR_FORMAT) == hour and timestamp.date() <= today:
                latest_date = max(latest_date, timestamp.date())
    return (latest_date - timedelta(retention_days - 1)).isoformat()


def anonymize_user_ids(
    raw_df: DataFrame,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df.persist(),
) -> DataFrame:
    """Replace each user id with a surrogate built from the hour and the id's rank within it.

    Surrogates never repeat across hours and, unlike hashes, cannot be recomputed from a known user
    id. Ranks preserve id order, so deduplication still selects the same copy of each event.
    """
    events_df = raw_df.withColumn("user_id", col("user.id"))
    users_df = persist(events_df.select("datehour", "user_id").dropna().distinct())
    ranked_users = in_order(
        users_df, ["datehour"], ["user_id"], persist
    ).with_running_sum("rank", lit(1))
    surrogate_id = concat("datehour", lit("/"), lpad("rank", 12, "0"))
    return (
        lookup_join(events_df, ranked_users.rows, ["user_id", "datehour"], "left")
        .withColumn("user", col("user").withField("id", surrogate_id))
        .select(*RAW_EVENT_SCHEMA.names)
    )
