"""End-to-end plans for the batch jobs that build and maintain tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from assentry.jobs import (
    erasure,
    events,
    expiry,
    intake,
    late,
    reloads,
    vendors,
    vetting,
)
from assentry.jobs.backfill import Backfill
from assentry.jobs.register import ConsentRegister
from assentry.jobs.sessions import SessionStore
from assentry.sources.catalog import add_fields
from assentry.sources.dataset import (
    restore_landed_files,
    read_landed_lines,
    raw_events,
    read_table,
    table_path,
)
from assentry.sources.landing import list_landed_hours, read_lines
from assentry.workspace import create_temp_folder

_USER_ID_RETENTION_DAYS = 14
# Fields that producers added to the event schema, and the first hour that includes them.
_NEW_FIELDS = {
    "tag_version": "string",
    "page": "struct<depth:bigint,framed:boolean>",
    "user.languages": "array<string>",
}
_NEW_FIELDS_SINCE = "2024-03-01-00"
# Placeholder for demo runs only. The feed export app requires a user-supplied secret.
_DEMO_SECRET = b"not a secret"


def events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in cluster mode: read hourly folders of JSON lines and write metrics."""
    return events.run_events(
        spark,
        restore_landed_files(spark, data_dir),
        create_temp_folder(spark, "metrics"),
    )


def events_job_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in local mode: load zip archives into the raw table and write metrics."""
    folder = create_temp_folder(spark, "archives")
    return events.run_events(
        spark,
        input=table_path(data_dir, "event_archives"),
        output=f"{folder}/metrics",
        mode="local",
        table=_generate_table_name(),
        table_location=f"{folder}/raw",
        unreadable=f"{folder}/unreadable",
    )


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw event table and write metrics per hour, domain and country."""
    return events.store_hourly_metrics(
        raw_events(spark, data_dir), create_temp_folder(spark, "metrics")
    )


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly folders of JSON lines into a catalog table."""
    lines = read_lines(spark, restore_landed_files(spark, data_dir))
    return events.load_raw_table(
        lines, _generate_table_name(), create_temp_folder(spark, "raw")
    )


def widen_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hours that predate the new fields, evolve the table schema, then load the rest."""
    landing_dir = restore_landed_files(spark, data_dir)
    table_name = _generate_table_name()
    hours = list_landed_hours(spark, landing_dir)
    old_schema_hours = {hour for hour in hours if hour < _NEW_FIELDS_SINCE}
    events.load_raw_table(
        read_lines(spark, landing_dir, old_schema_hours),
        table_name,
        create_temp_folder(spark, "raw"),
    )
    add_fields(spark, table_name, _NEW_FIELDS)
    return events.load_raw_table(
        read_lines(spark, landing_dir, hours - old_schema_hours), table_name
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid landed lines, then return the invalid lines that were quarantined."""
    folder = create_temp_folder(spark, "intake")
    lines = read_table(spark, data_dir, "event_lines")
    return intake.quarantine_bad_lines(lines, f"{folder}/raw", f"{folder}/quarantine")


def compact_hour_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hour's JSON files to Parquet and return the manifest."""
    folder = create_temp_folder(spark, "compaction")
    lines = read_landed_lines(spark, data_dir)
    return intake.compact_hour_files(lines, f"{folder}/raw", f"{folder}/manifest")


def replace_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, then overwrite the partitions of redelivered hours."""
    path = create_temp_folder(spark, "raw")
    reloads.store_raw_events(raw_events(spark, data_dir), path)
    return reloads.replace_hours(read_table(spark, data_dir, "hour_reloads"), path)


def vet_hour_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, validate and apply the redelivered hours, and return the decisions."""
    folder = create_temp_folder(spark, "vetting")
    hour_reloads = read_table(spark, data_dir, "hour_reloads")
    reloads.store_raw_events(raw_events(spark, data_dir), f"{folder}/raw")
    return vetting.validate_and_apply_reloads(
        hour_reloads, f"{folder}/raw", f"{folder}/held", f"{folder}/decisions"
    )


def refresh_reloaded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics, then recompute the redelivered hours."""
    path = create_temp_folder(spark, "metrics")
    events.store_hourly_metrics(raw_events(spark, data_dir), path)
    return reloads.refresh_metrics(read_table(spark, data_dir, "hour_reloads"), path)


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned events, then upsert the late batches."""
    path = create_temp_folder(spark, "events")
    late.store_events(raw_events(spark, data_dir), path)
    return late.merge_late_events(read_table(spark, data_dir, "late_events"), path)


def update_metrics_with_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics, then update the hours affected by late batches."""
    path = create_temp_folder(spark, "metrics")
    raw = raw_events(spark, data_dir)
    events.store_hourly_metrics(raw, path)
    return late.update_metrics(raw, read_table(spark, data_dir, "late_events"), path)


def repair_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions, update them for each late batch, and return the change log."""
    store = SessionStore(spark, create_temp_folder(spark, "sessions"))
    store.build(raw_events(spark, data_dir))
    return store.apply_batches(read_table(spark, data_dir, "late_events"))


def current_consent_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current consent register, then upsert the late batches."""
    register = ConsentRegister(spark, create_temp_folder(spark, "register"))
    register.build(raw_events(spark, data_dir))
    register.upsert_batches(read_table(spark, data_dir, "late_events"))
    return register.read()


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial metrics backfill, resume it after a restart, and return the ledger."""
    folder = create_temp_folder(spark, "backfill")
    raw = raw_events(spark, data_dir)
    Backfill(spark, f"{folder}/metrics", f"{folder}/ledger").resume(raw, max_runs=1)
    return Backfill(spark, f"{folder}/metrics", f"{folder}/ledger").resume(raw)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, then apply the visitors' erasure requests."""
    folder = create_temp_folder(spark, "erasure")
    reloads.store_raw_events(raw_events(spark, data_dir), f"{folder}/raw")
    requests = read_table(spark, data_dir, "erasure_requests")
    return erasure.erase_users(requests, f"{folder}/raw", f"{folder}/receipts")


def erasure_vendor_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, per vendor, the erasure requesters who ever consented to that vendor."""
    raw = raw_events(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests")
    return vendors.export_erasure_notices(
        raw, requests, create_temp_folder(spark, "notices")
    )


def export_vendor_feeds(
    spark: SparkSession, data_dir: str, secret: bytes = _DEMO_SECRET
) -> DataFrame:
    """Export each vendor's consented page views with vendor-specific pseudonyms."""
    folder = create_temp_folder(spark, "export")
    raw = raw_events(spark, data_dir)
    return vendors.export_feeds(raw, f"{folder}/feeds", f"{folder}/manifest", secret)


def expire_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, then remove user ids from all but its last 14 days."""
    path = create_temp_folder(spark, "raw")
    hours = reloads.store_raw_events(raw_events(spark, data_dir), path)
    return expiry.expire_user_ids(
        spark, path, expiry.get_retention_cutoff(hours, _USER_ID_RETENTION_DAYS)
    )


def _generate_table_name() -> str:
    return f"raw_events_{uuid.uuid4().hex}"
