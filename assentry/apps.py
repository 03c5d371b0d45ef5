"""CLI entry points for the jobs. Arguments are strings, and locations may be any URI."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assentry.jobs import (
    erasure,
    events,
    expiry,
    incremental,
    intake,
    late,
    reloads,
    summaries,
    vendors,
    vetting,
)
from assentry.jobs.backfill import Backfill
from assentry.jobs.register import ConsentRegister
from assentry.jobs.sessions import SessionStore
from assentry.plans.registry import REPORTS
from assentry.reports.estimates import weekly_reach
from assentry.schemas import RAW_EVENT_SCHEMA
from assentry.sources.catalog import add_fields, select_declared_fields, open_raw_table
from assentry.sources.dataset import read_parquet
from assentry.sources.landing import (
    parse_raw_events,
    read_lines,
    read_numbered_lines,
    stream_lines,
)
from assentry.sources.replay import stream_raw_events
from assentry.streaming.rates import SlidingConsentRateStream
from assentry.streaming.tables import (
    CleanEventStream,
    HourlyMetricsStream,
    RawTableStream,
)
from assentry.streaming.visitors import AskAnswerStream, SessionStream, WithdrawalStream

STREAMS = {
    "raw_table": RawTableStream,
    "clean_events": CleanEventStream,
    "hourly_metrics": HourlyMetricsStream,
    "sliding_consent_rate": SlidingConsentRateStream,
    "consent_withdrawals": WithdrawalStream,
    "user_sessions": SessionStream,
    "ask_answers": AskAnswerStream,
}


def load(
    spark: SparkSession,
    input: str,
    table: str = "raw_events",
    table_location: str | None = None,
) -> None:
    """Load the hourly partitions at ``input`` into a catalog table."""
    events.load_raw_table(read_lines(spark, input), table, table_location)


def widen(
    spark: SparkSession,
    fields: str,
    table: str = "raw_events",
    table_location: str | None = None,
) -> None:
    """Add fields to the catalog table, such as "tag string, `user.languages` array<string>"."""
    open_raw_table(spark, table, table_location)
    new_fields = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(fields)
    }
    add_fields(spark, table, new_fields)


def table_metrics(
    spark: SparkSession,
    output: str,
    table: str = "raw_events",
    table_location: str | None = None,
) -> None:
    """Write hourly metrics for a previously loaded catalog table."""
    raw_df = select_declared_fields(open_raw_table(spark, table, table_location))
    events.store_hourly_metrics(raw_df, output)


def quarantine(spark: SparkSession, input: str, output: str, rejected: str) -> None:
    """Split the lines in the hourly partitions at ``input`` into raw events and rejected lines."""
    intake.quarantine_bad_lines(read_numbered_lines(spark, input), output, rejected)


def compact(spark: SparkSession, input: str, output: str, manifest: str) -> None:
    """Compact the hourly partitions at ``input`` into a raw Parquet table."""
    intake.compact_hour_files(read_lines(spark, input), output, manifest)


def metrics(spark: SparkSession, input: str, output: str) -> None:
    """Write hourly metrics for the raw Parquet table at ``input``."""
    events.store_hourly_metrics(read_parquet(spark, input), output)


def backfill(
    spark: SparkSession,
    input: str,
    output: str,
    ledger: str,
    first_day: str | None = None,
    last_day: str | None = None,
    days_per_run: str = "7",
) -> None:
    """Backfill metrics for a date range, skipping days already recorded in the ledger."""
    raw_df = read_parquet(spark, input)
    Backfill(spark, output, ledger).resume(
        raw_df, first_day, last_day, int(days_per_run)
    )


def replace_hours(spark: SparkSession, input: str, output: str) -> None:
    """Apply the reloads at ``input`` to the raw table at ``output``."""
    reloads.replace_hours(read_parquet(spark, input), output)


def vet_reloads(
    spark: SparkSession,
    input: str,
    output: str,
    held: str,
    decisions: str,
    max_lost_percent: str = "20",
) -> None:
    """Apply the reloads at ``input`` to the raw table at ``output``, subject to a loss limit."""
    vetting.validate_and_apply_reloads(
        read_parquet(spark, input), output, held, decisions, int(max_lost_percent)
    )


def refresh_metrics(spark: SparkSession, input: str, output: str) -> None:
    """Apply the reloads at ``input`` to the metrics at ``output``."""
    reloads.refresh_metrics(read_parquet(spark, input), output)


def merge_late(spark: SparkSession, input: str, raw: str, output: str) -> None:
    """Upsert late batches at ``input`` into the event table, bootstrapped from ``raw``."""
    if not late.get_event_table(spark, output).is_complete():
        late.store_events(read_parquet(spark, raw), output)
    late.merge_late_events(read_parquet(spark, input), output)


def update_metrics(spark: SparkSession, input: str, raw: str, output: str) -> None:
    """Update the stored metrics for ``raw`` with the late batches at ``input``."""
    late.update_metrics(read_parquet(spark, raw), read_parquet(spark, input), output)


def register(spark: SparkSession, input: str, raw: str, output: str) -> None:
    """Upsert late batches at ``input`` into the consent register, bootstrapped from ``raw``."""
    consent_register = ConsentRegister(spark, output)
    if not consent_register.exists():
        consent_register.build(read_parquet(spark, raw))
    consent_register.upsert_batches(read_parquet(spark, input))


def sessions(spark: SparkSession, input: str, raw: str, output: str) -> None:
    """Apply late batches at ``input`` to the session store, bootstrapped from ``raw``."""
    store = SessionStore(spark, output)
    if not store.exists():
        store.build(read_parquet(spark, raw))
    store.apply_batches(read_parquet(spark, input))


def export_feeds(
    spark: SparkSession, input: str, output: str, manifest: str, secret_file: str
) -> None:
    """Write each vendor's feed from the raw Parquet table at ``input``."""
    secret = Path(secret_file).read_bytes()
    vendors.export_feeds(read_parquet(spark, input), output, manifest, secret)


def notify_vendors(spark: SparkSession, requests: str, raw: str, output: str) -> None:
    """Write each vendor's erasure notices for users who consented to it. Run before ``erase``."""
    vendors.export_erasure_notices(
        read_parquet(spark, raw), read_parquet(spark, requests), output
    )


def erase(spark: SparkSession, requests: str, raw: str, receipts: str) -> None:
    """Delete the requested users from the raw table, which must be partitioned by hour."""
    erasure.erase_users(read_parquet(spark, requests), raw, receipts)


def expire(spark: SparkSession, raw: str, before: str, since: str = "") -> None:
    """Permanently anonymize user ids in a range of old hourly partitions of the raw table."""
    expiry.expire_user_ids(spark, raw, before, since)


def summarise(spark: SparkSession, input: str, output: str) -> None:
    """Write daily visitor summaries for the raw Parquet table at ``input``."""
    summaries.store_visitor_summaries(read_parquet(spark, input), output)


def reach(spark: SparkSession, input: str, output: str) -> None:
    """Write weekly unique visitor counts using only the daily summaries at ``input``."""
    weekly_reach(read_parquet(spark, input)).write.mode("overwrite").parquet(output)


def stream(
    spark: SparkSession,
    name: str,
    input: str,
    output: str,
    checkpoint: str,
    source: str = "json",
    interval: str | None = None,
) -> None:
    """Run a streaming job on hourly partitions of JSON lines, or on Parquet files of raw events.

    With an ``interval``, the job runs until stopped and reprocesses quarantined late rows at each
    startup. Without one, it processes all available input and then reprocesses the late rows.
    """
    if source == "parquet":
        raw_df = stream_raw_events(spark, input)
    else:
        raw_df = parse_raw_events(stream_lines(spark, input))
    job = STREAMS[name](spark, output, checkpoint)
    if not interval:
        job.catch_up(raw_df)
    if job.needs_repair():
        job.repair(_read_stream_input_as_batch(spark, input, source))
    if interval:
        job.start(raw_df, interval).awaitTermination()


def flush(
    spark: SparkSession,
    name: str,
    output: str,
    checkpoint: str,
    input: str | None = None,
    source: str = "json",
) -> None:
    """Flush the pending state of a stopped streaming job once its input has ended."""
    job = STREAMS[name](spark, output, checkpoint)
    if job.needs_repair() and not input:
        raise ValueError(
            "Late rows await a repair, for which the stream's input must be named"
        )
    job.flush()
    if job.needs_repair():
        job.repair(_read_stream_input_as_batch(spark, input, source), flushed=True)


def report(spark: SparkSession, name: str, input: str, output: str) -> None:
    """Run a report on the dataset directory ``input`` and write it as Parquet."""
    REPORTS[name](spark, input).write.mode("overwrite").parquet(output)


def _read_stream_input_as_batch(
    spark: SparkSession, input: str, source: str
) -> DataFrame:
    """Read a stream's entire input as a batch DataFrame."""
    if source == "parquet":
        return spark.read.schema(RAW_EVENT_SCHEMA).parquet(
            input, recursiveFileLookup=True
        )
    return parse_raw_events(read_lines(spark, input))


APPS = {
    "events": events.run_events,
    "changed_hours": incremental.update_changed_hours,
    "load": load,
    "widen": widen,
    "table_metrics": table_metrics,
    "quarantine": quarantine,
    "compact": compact,
    "metrics": metrics,
    "backfill": backfill,
    "replace_hours": replace_hours,
    "vet_reloads": vet_reloads,
    "refresh_metrics": refresh_metrics,
    "merge_late": merge_late,
    "update_metrics": update_metrics,
    "register": register,
    "sessions": sessions,
    "export_feeds": export_feeds,
    "notify_vendors": notify_vendors,
    "erase": erase,
    "expire": expire,
    "summarise": summarise,
    "reach": reach,
    "stream": stream,
    "flush": flush,
    "report": report,
}

# Allowed values for enumerated arguments, by app.
ARGUMENT_CHOICES = {
    "stream": {"name": STREAMS, "source": ("json", "parquet")},
    "flush": {"name": STREAMS, "source": ("json", "parquet")},
    "report": {"name": REPORTS},
}
