"""Backfill historical metrics in batches of days, tracking completed days in a ledger."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, size
from pyspark.sql.types import LongType, StringType, StructType

from assentry.functions.columns import sum_columns
from assentry.functions.times import arrival_day
from assentry.jobs.checks import reconcile_totals
from assentry.operators.metrics import hourly_metrics
from assentry.schemas import COUNT_NAMES, METRICS_SCHEMA, nullable_fields
from assentry.sources.partitioned import PartitionedTable, collect_distinct_values
from assentry.workspace import cached

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "day"),
        *nullable_fields(
            LongType(), "raw_rows", "hours", "metric_rows", *COUNT_NAMES.values()
        ),
    ]
)


class Backfill:
    """A resumable backfill of the metrics table at ``output``, tracked at ``ledger_path``.

    A day is recorded in the ledger only after its metrics are written and reconciled, so after any
    interruption the next call skips only the days that completed successfully.
    """

    def __init__(self, spark: SparkSession, output: str, ledger_path: str):
        self.metrics = PartitionedTable(spark, output, METRICS_SCHEMA)
        self.ledger = PartitionedTable(spark, ledger_path, LEDGER_SCHEMA, "day")

    def resume(
        self,
        raw_df: DataFrame,
        first_day: str | None = None,
        last_day: str | None = None,
        days_per_run: int = 7,
        max_runs: int | None = None,
    ) -> DataFrame:
        """Process the pending days in an inclusive date range and return the ledger.

        ``max_runs`` limits the number of batches, to fit a maintenance window. A later call
        verifies the completed days before processing the rest.
        """
        if first_day:
            raw_df = raw_df.filter(col("datehour") >= first_day)
        if last_day:
            raw_df = raw_df.filter(arrival_day() <= last_day)
        days = collect_distinct_values(raw_df.select(arrival_day()), "day")
        completed_days = set(days) & set(
            collect_distinct_values(self.ledger.read(), "day")
        )
        pending_days = [day for day in days if day not in completed_days]
        if pending_days and completed_days:
            self.verify(completed_days)
        for start in range(0, len(pending_days), days_per_run)[:max_runs]:
            self.run(raw_df, pending_days[start : start + days_per_run])
        return self.ledger.read()

    def verify(self, days: Collection[str]) -> None:
        """Raise if the stored metrics for ``days`` no longer match the ledger totals."""
        ledger_df = self.ledger.read(days)
        stored_totals_df = _aggregate_daily_totals(
            self.metrics.read(self._stored_hours(days))
        )
        reconcile_totals(
            ledger_df, stored_totals_df, "day", "The ledger and the stored metrics"
        )

    def run(self, raw_df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite and reconcile the metrics for ``days``, then record the days in the ledger."""
        # Range predicates let Parquet skip row groups when the table is not partitioned by hour.
        datehour = col("datehour")
        within_upper_bound = (datehour < max(days)) | datehour.startswith(max(days))
        batch_df = raw_df.filter(
            (datehour >= min(days)) & within_upper_bound & arrival_day().isin(*days)
        )
        with cached(hourly_metrics(batch_df)) as metrics_df:
            hours = self.metrics.replace(metrics_df, self._stored_hours(days))
            totals_df = _aggregate_daily_totals(metrics_df)
            stored_totals_df = _aggregate_daily_totals(self.metrics.read(hours))
            reconcile_totals(
                totals_df, stored_totals_df, "day", "Computed and stored metrics"
            )
            raw_counts_df = batch_df.groupBy(arrival_day()).agg(
                count("*").alias("raw_rows")
            )
            self.ledger.replace(raw_counts_df.join(totals_df, "day", "left").fillna(0))
        logger.info("Backfilled %d days from %s to %s", len(days), min(days), max(days))

    def _stored_hours(self, days: Collection[str]) -> list[str]:
        return [hour for hour in self.metrics.partitions() if hour[:10] in days]


def _aggregate_daily_totals(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy(arrival_day()).agg(
        size(collect_set("datehour")).cast("bigint").alias("hours"),
        count("*").alias("metric_rows"),
        *sum_columns(*COUNT_NAMES.values()),
    )
