"""Jobs for late events, which arrive after their hour was stored, in batches numbered from 1.

A late duplicate of an existing event is a correction: the version from the highest batch is kept,
and the initial load is batch 0. Applied batches are recorded with the table and skipped on reruns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit
from pyspark.sql.types import IntegerType, StructType

from assentry.operators.clean import (
    CONTENT_FIELDS,
    clean_events,
    filter_complete_rows,
    first_per_key,
    flatten,
)
from assentry.operators.deliveries import deliveries
from assentry.operators.metrics import compute_event_metrics
from assentry.schemas import EVENT_SCHEMA, METRICS_SCHEMA, nullable_fields
from assentry.sources.partitioned import PartitionedTable

EVENT_KEY = ("event_id", "datehour")
MERGED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, *nullable_fields(IntegerType(), "batch_no")]
)


def get_event_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of cleaned, flattened events, each tagged with its latest batch number."""
    return PartitionedTable(spark, path, MERGED_EVENT_SCHEMA)


def store_events(raw: DataFrame, path: str) -> None:
    """Store cleaned, flattened events, without tokens, as batch 0 of a table partitioned by hour."""
    get_event_table(raw.sparkSession, path).overwrite(_prepare_batch(raw, 0))


def merge_late_events(late: DataFrame, path: str) -> DataFrame:
    """Upsert batches into the event table at ``path``, keyed on hour and event id, and return it."""
    table = get_event_table(late.sparkSession, path)
    table.recover()
    applied_batches = table.applied_batches()
    for batch in deliveries(late, "batch_no"):
        if batch.number not in applied_batches:
            table.upsert(
                _prepare_batch(batch.rows, batch.number), EVENT_KEY, latest_copies
            )
            table.record_applied(batch.number)
    return table.read()


def update_metrics(raw: DataFrame, late: DataFrame, path: str) -> DataFrame:
    """Update the stored metrics for ``raw`` with all late events received so far.

    The per-user average cannot be updated from deltas, so each batch's hours are fully recomputed
    from their original rows and the batches up to this one. No other hours are read.
    """
    table = PartitionedTable(late.sparkSession, path, METRICS_SCHEMA)
    applied_batches = table.applied_batches()
    batches = deliveries(late, "batch_no")
    missing_batches = applied_batches - {batch.number for batch in batches}
    if missing_batches:
        raise ValueError(
            f"The late events lack batches applied earlier: {sorted(missing_batches)}"
        )
    all_rows = raw.withColumn("batch_no", lit(0)).unionByName(late)
    for batch in batches:
        if batch.number not in applied_batches:
            applied_batches.add(batch.number)
            affected_rows = all_rows.filter(
                col("datehour").isin(batch.hours)
                & col("batch_no").isin(0, *applied_batches)
            )
            table.replace(
                compute_event_metrics(flatten(_deduplicate_raw_events(affected_rows))),
                batch.hours,
            )
            table.record_applied(batch.number)
    return table.read()


def latest_copies(events: DataFrame) -> DataFrame:
    """Deduplicate flattened events, keeping the version from the highest batch."""
    return first_per_key(events, EVENT_KEY, [desc("batch_no")])


def _prepare_batch(raw: DataFrame, batch_no: int) -> DataFrame:
    return clean_events(raw).select(
        *EVENT_SCHEMA.names, lit(batch_no).alias("batch_no")
    )


def _deduplicate_raw_events(df: DataFrame) -> DataFrame:
    order_by = [desc("batch_no"), *map(asc_nulls_last, CONTENT_FIELDS)]
    return first_per_key(filter_complete_rows(df), ["id", "datehour"], order_by)
