"""Incremental metrics job for the landing zone: recomputes only the hours whose files changed."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.types import LongType, StringType, StructType

from assentry.operators.metrics import hourly_metrics
from assentry.schemas import METRICS_SCHEMA, nullable_fields
from assentry.sources.landing import (
    filter_event_file_lines,
    list_files,
    parse_raw_events,
    read_lines,
)
from assentry.sources.partitioned import PartitionedTable, collect_distinct_values
from assentry.workspace import scratch_table

logger = logging.getLogger(__name__)

# The fingerprint is null for an hour whose files have all been deleted.
_STATE_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "datehour", "computed_on"),
        *nullable_fields(LongType(), "runs", "fingerprint"),
    ]
)


def update_changed_hours(
    spark: SparkSession,
    input: str,
    output: str,
    since: str = "",
    today: str | None = None,
) -> list[str]:
    """Recompute metrics for hours with added, replaced or deleted files, and return those hours.

    A fingerprint of each hour's files is stored alongside the metrics. It is computed before the
    files are read and committed after the metrics are written, so an interrupted run or a file that
    arrives mid-run only causes the hour to be reprocessed. Metrics are deleted for hours with no
    files, so if old folders are purged, set ``since`` to the first retained hour or day.
    ``today`` is recorded as the run date.
    """
    state_table = _record(spark, output)
    state_table.recover()
    today = today or datetime.now(UTC).date().isoformat()
    changes = (
        _compute_hourly_fingerprints(spark, input)
        .join(state_table.read(), "datehour", "full")
        .filter(
            ~col("landed").eqNullSafe(col("fingerprint")) & (col("datehour") >= since)
        )
        .select("datehour", lit(today), coalesce("runs", lit(0)) + 1, "landed")
        .toDF(*_STATE_SCHEMA.names)
    )
    with scratch_table(changes) as staged_changes:
        if hours := collect_distinct_values(staged_changes, "datehour"):
            raw = parse_raw_events(read_lines(spark, input, hours))
            PartitionedTable(spark, output, METRICS_SCHEMA).replace(
                hourly_metrics(raw), hours
            )
            state_table.rewrite(staged_changes, hours)
    logger.info("Recomputed the metrics of %d hours at %s", len(hours), output)
    return hours


def read_metrics_with_run_info(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored metrics with each hour's last run date and run count."""
    run_info = broadcast(_record(spark, output).read().drop("fingerprint"))
    return (
        PartitionedTable(spark, output, METRICS_SCHEMA)
        .read()
        .join(run_info, "datehour")
    )


def _record(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/_sources/hours", _STATE_SCHEMA)


def _compute_hourly_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Compute one fingerprint per hour from event file metadata, without reading the files."""
    fingerprint = bit_xor(xxhash64("path", "bytes", "modified")).alias("landed")
    return (
        filter_event_file_lines(list_files(spark, root))
        .groupBy("datehour")
        .agg(fingerprint)
    )
