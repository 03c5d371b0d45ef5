"""Full reloads of hourly partitions: the redelivered rows overwrite the entire hour.

Applied loads are recorded with the table. Later runs process only new loads, so it is safe to pass
the full load history every time. An out-of-order load does not overwrite hours already written by
a higher-numbered load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assentry.operators.deliveries import deliveries
from assentry.operators.metrics import hourly_metrics
from assentry.schemas import METRICS_SCHEMA, RAW_EVENT_SCHEMA
from assentry.sources.partitioned import PartitionedTable


def store_raw_events(raw: DataFrame, path: str) -> set[str]:
    """Store raw events, unchanged, as a table partitioned by hour, and return its hours."""
    return PartitionedTable(raw.sparkSession, path, RAW_EVENT_SCHEMA).overwrite(raw)


def replace_hours(reloads: DataFrame, path: str) -> DataFrame:
    """Apply loads in ascending ``load_no`` order to the raw table at ``path`` and return the table."""
    table = PartitionedTable(reloads.sparkSession, path, RAW_EVENT_SCHEMA)
    return _apply_loads(reloads, table, lambda df: df)


def refresh_metrics(reloads: DataFrame, path: str) -> DataFrame:
    """Recompute the metrics at ``path`` for the reloaded hours and return the table.

    If a reloaded hour has no valid events, its existing metrics are deleted.
    """
    table = PartitionedTable(reloads.sparkSession, path, METRICS_SCHEMA)
    return _apply_loads(reloads, table, hourly_metrics)


def _apply_loads(
    reloads: DataFrame,
    table: PartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    loads = deliveries(reloads, "load_no")
    latest_load_by_hour = {hour: load.number for load in loads for hour in load.hours}
    applied_loads = table.applied_batches()
    for load in loads:
        if load.number in applied_loads:
            continue
        # Skip hours that a later load will overwrite or has already overwritten.
        superseded_hours = table.replaced_after(load.number)
        hours = [
            h
            for h in load.hours
            if latest_load_by_hour[h] == load.number and h not in superseded_hours
        ]
        if hours:
            table.replace(
                transform(load.rows.filter(col("datehour").isin(hours))), hours
            )
        table.record_applied(load.number, hours)
    return table.read()
