"""Reload validation: a redelivered hour overwrites raw data only if it retains most stored events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from assentry.functions.columns import sum_columns
from assentry.operators.clean import is_complete
from assentry.operators.deliveries import Delivery, deliveries
from assentry.schemas import RAW_EVENT_SCHEMA, nullable_fields
from assentry.sources.numbered import DeliveryTable
from assentry.sources.partitioned import PartitionedTable, collect_distinct_values

ACCEPTED, HELD = "accepted", "held"
DECISION_SCHEMA = StructType(
    [
        *nullable_fields(IntegerType(), "load_no"),
        *nullable_fields(StringType(), "datehour"),
        *nullable_fields(
            LongType(), "offered_rows", "offered_events", "stored_events", "lost_events"
        ),
        *nullable_fields(StringType(), "decision"),
    ]
)
QUARANTINED_ROW_SCHEMA = StructType(
    [*nullable_fields(IntegerType(), "load_no"), *RAW_EVENT_SCHEMA]
)


def validate_and_apply_reloads(
    reloads: DataFrame,
    path: str,
    quarantine: str,
    decisions: str,
    max_lost_percent: int = 20,
) -> DataFrame:
    """Validate and apply loads to the raw table at ``path`` in ``load_no`` order; return all decisions.

    An hour is held if it would lose more than ``max_lost_percent`` of its events (the distinct ids
    of its complete rows), or if a higher-numbered load has already replaced it. Held rows are
    written to ``quarantine``. Each load's decisions are logged before any data changes and reused
    on retry, so an hour is never validated against a partially applied load.
    """
    spark = reloads.sparkSession
    table = PartitionedTable(spark, path, RAW_EVENT_SCHEMA)
    decision_log = DeliveryTable(spark, decisions, DECISION_SCHEMA)
    quarantine_table = DeliveryTable(spark, quarantine, QUARANTINED_ROW_SCHEMA)
    applied_loads = table.applied_batches()
    for load in deliveries(reloads, "load_no"):
        if load.number in applied_loads:
            continue
        if not decision_log.has(load.number):
            decision_log.write(
                _evaluate_reload(load, table, max_lost_percent), load.number
            )
        accepted = decision_log.read(load.number).filter(col("decision") == ACCEPTED)
        accepted_hours = collect_distinct_values(accepted, "datehour")
        is_accepted = col("datehour").isin(accepted_hours)
        quarantine_table.write(load.rows.filter(~is_accepted), load.number)
        if accepted_hours:
            table.replace(load.rows.filter(is_accepted), accepted_hours)
        table.record_applied(load.number, accepted_hours)
    return decision_log.read()


def _evaluate_reload(
    load: Delivery, table: PartitionedTable, max_lost_percent: int
) -> DataFrame:
    is_incoming = col("is_offered")
    all_rows = load.rows.withColumn("is_offered", lit(True)).union(
        table.read(load.hours).withColumn("is_offered", lit(False))
    )
    # Each hour's incomplete rows are grouped under a null id, which is not counted as an event.
    event_presence = all_rows.groupBy(
        when(is_complete(), col("id")).alias("id"), "datehour"
    ).agg(
        count_if(is_incoming).alias("offered_rows"),
        bool_or(is_incoming & is_complete()).alias("is_offered"),
        bool_or(~is_incoming & is_complete()).alias("is_stored"),
    )
    hourly_counts = event_presence.groupBy("datehour").agg(
        *sum_columns("offered_rows"),
        count_if(is_incoming).alias("offered_events"),
        count_if("is_stored").alias("stored_events"),
        count_if(col("is_stored") & ~is_incoming).alias("lost_events"),
    )
    exceeds_loss_threshold = 100 * col("lost_events") > max_lost_percent * col(
        "stored_events"
    )
    is_superseded = col("datehour").isin(sorted(table.replaced_after(load.number)))
    decision = when(exceeds_loss_threshold | is_superseded, HELD).otherwise(ACCEPTED)
    return hourly_counts.withColumn("decision", decision)
