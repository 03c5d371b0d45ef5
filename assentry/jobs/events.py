"""Main batch job: compute hourly metrics from landing files or zip archives."""

import logging

from pyspark.sql import DataFrame, SparkSession

from assentry.operators.metrics import hourly_metrics
from assentry.schemas import METRICS_SCHEMA
from assentry.sources.archives import read_archives, unpack
from assentry.sources.catalog import (
    create_raw_table,
    select_declared_fields,
    load_lines,
)
from assentry.sources.landing import parse_raw_events, read_lines
from assentry.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

MODES = ("cluster", "local")
_MAX_LOGGED_ARCHIVES = 100


def run_events(
    spark: SparkSession,
    input: str,
    output: str,
    mode: str = "cluster",
    table: str = "raw_events",
    table_location: str | None = None,
    unreadable: str | None = None,
) -> DataFrame:
    """Compute and write the hourly consent metrics, overwriting any existing output.

    Args:
        input: Root directory of the hourly partitions in cluster mode; zip archives in local mode.
        output: Output path for the metrics, written as Parquet partitioned by hour.
        mode: ``cluster`` reads the files in place; ``local`` extracts the archives into ``table``
            and computes the metrics from that table.
        table: Catalog name of the raw table, in local mode.
        table_location: Storage location of the raw table, if it has to be created.
        unreadable: Output path for the list of skipped archives. Defaults to
            ``_unreadable/archives`` under ``output``.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    if mode == "cluster":
        return store_hourly_metrics(parse_raw_events(read_lines(spark, input)), output)
    unpacked = unpack(read_archives(spark, input))
    raw = select_declared_fields(load_raw_table(unpacked.lines, table, table_location))
    metrics_df = store_hourly_metrics(raw, output)
    _report_unreadable(
        unpacked.unreadable, unreadable or f"{output}/_unreadable/archives"
    )
    return metrics_df


def store_hourly_metrics(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with the metrics for ``raw`` and return its contents."""
    table = PartitionedTable(raw.sparkSession, output, METRICS_SCHEMA)
    hours = table.overwrite(hourly_metrics(raw))
    logger.info("Stored the metrics of %d hours at %s", len(hours), output)
    return table.read()


def load_raw_table(
    lines_df: DataFrame, table: str, location: str | None = None
) -> DataFrame:
    """Load (path, line) rows into the catalog table, creating it if needed, and return it."""
    spark = lines_df.sparkSession
    create_raw_table(spark, table, location)
    load_lines(lines_df, table)
    return spark.table(table)


def _report_unreadable(archives_df: DataFrame, location: str) -> None:
    """Write the full list of unreadable archives, and log the count and the first entries."""
    archives_df.write.mode("overwrite").parquet(location)
    if examples := archives_df.orderBy("archive_name").take(_MAX_LOGGED_ARCHIVES):
        logger.warning(
            "Skipped %d unreadable archives, all listed at %s: %s",
            archives_df.count(),
            location,
            "; ".join(f"{name} ({error})" for name, error in examples),
        )
