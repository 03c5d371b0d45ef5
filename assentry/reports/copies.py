"""Reports on duplicate events: their counts, hourly partitions and conflicting fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    when,
)

from assentry.functions.columns import sum_where
from assentry.functions.times import arrival_day
from assentry.operators.clean import (
    CONTENT_FIELDS,
    filter_complete_rows,
    flatten_complete_rows,
    is_complete,
)
from assentry.schemas import METRIC_EVENT_TYPES


def row_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile each hour's raw rows as incomplete, duplicate, of an unlisted type, or counted.

    ``conflicting_ids`` counts the events whose complete duplicates have different payloads.
    """
    payload = when(is_complete(), struct("datetime", "type", "domain", "user"))
    # Each hour's incomplete rows form a single group with a null id and payload.
    per_id = raw.groupBy(when(is_complete(), col("id")).alias("id"), "datehour").agg(
        count("*").alias("rows"),
        F.min(payload).alias("kept"),
        F.max(payload).alias("greatest"),
    )
    is_metric_type = col("kept.type").isin(*METRIC_EVENT_TYPES)
    return per_id.groupBy("datehour").agg(
        F.sum("rows").alias("raw_rows"),
        sum_where(isnull("id"), "rows").alias("incomplete_rows"),
        (sum_where(isnotnull("id"), "rows") - count("id")).alias("repeated_rows"),
        count_if(col("kept") != col("greatest")).alias("conflicting_ids"),
        count_if(is_metric_type).alias("counted_events"),
        count_if(~is_metric_type).alias("unlisted_events"),
    )


def cross_hour_duplicates(raw: DataFrame) -> DataFrame:
    """Find event ids delivered in multiple hours, which the hourly metrics count once per hour.

    ``versions`` is the number of distinct payloads; 1 means that all duplicates are identical.
    Even for a hot key such as a placeholder id, only the distinct hours are collected.
    """
    payload_columns = [col(field).alias(name) for field, name in CONTENT_FIELDS.items()]
    versions = (
        filter_complete_rows(raw)
        .groupBy("id", *payload_columns)
        .agg(count("*").alias("copies"), collect_set("datehour").alias("hours"))
    )
    is_first_version_row = col("index") == 0
    per_id = (
        versions.select("id", "copies", posexplode("hours").alias("index", "datehour"))
        .groupBy("id")
        .agg(
            collect_set("datehour").alias("hours"),
            sum_where(is_first_version_row, "copies").alias("copies"),
            count_if(is_first_version_row).alias("versions"),
        )
    )
    return per_id.filter(size("hours") > 1).select(
        "id",
        size("hours").cast("bigint").alias("hours"),
        array_min("hours").alias("first_datehour"),
        array_max("hours").alias("last_datehour"),
        "copies",
        "versions",
    )


def copy_disagreements(raw: DataFrame) -> DataFrame:
    """Count duplicated events with conflicting values, per day and field.

    Shows how sensitive the metrics are to which duplicate is kept, especially for ``user_consent``.
    """
    fields = [name for name in CONTENT_FIELDS.values() if name != "token"] + [
        "user_consent"
    ]

    def has_conflict(field: str) -> Column:
        # Wrap the field in a struct so that min and max do not skip nulls.
        return F.min(struct(field)) != F.max(struct(field))

    duplicates = (
        flatten_complete_rows(raw)
        .groupBy("event_id", "datehour")
        .agg(
            count("*").alias("copies"),
            *(has_conflict(field).alias(field) for field in fields)
        )
        .filter(col("copies") > 1)
    )
    return (
        duplicates.groupBy(arrival_day())
        .agg(
            count("*").alias("repeated_events"), *(count_if(f).alias(f) for f in fields)
        )
        .unpivot(["day", "repeated_events"], fields, "field", "disagreeing_events")
        .select("day", "field", "repeated_events", "disagreeing_events")
    )
