"""Streaming jobs that maintain the three main tables: raw events, clean events and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    signum,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StringType, StructType

from assentry.functions.columns import (
    is_event_type,
    rounded_ratio,
    sum_where,
    sum_columns,
)
from assentry.operators.clean import CONTENT_FIELDS, clean_events, first_per_key
from assentry.operators.lookup import KeySet
from assentry.operators.metrics import GROUP_KEYS, count_conditions, with_country
from assentry.schemas import (
    COUNT_COLUMNS,
    EVENT_SCHEMA,
    METRICS_SCHEMA,
    PAGEVIEW,
    RAW_EVENT_SCHEMA,
    nullable_fields,
)
from assentry.sources.partitioned import PartitionedTable
from assentry.streaming.job import StreamJob
from assentry.streaming.stores import BatchLog, RunningTotals
from assentry.workspace import cached

_KEY_COLUMNS = ["event_id", "datehour"]
_CONTENT_COLUMNS = list(CONTENT_FIELDS.values())
# The sign is 1 when a record becomes its event's current version, and -1 when it is retracted.
_CHANGELOG_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), *_KEY_COLUMNS, *_CONTENT_COLUMNS),
        *nullable_fields(IntegerType(), "user_consent", "sign"),
    ]
)


class RawTableStream(StreamJob):
    """Appends raw events to a table partitioned by hour.

    The file sink's commit log makes each batch visible exactly once. No shuffle is needed: each
    task reads files from one or a few hours and writes to the same hourly partitions.
    """

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return (
            raw_df.writeStream.format("parquet")
            .partitionBy("datehour")
            .option("path", self.output)
        )

    def read(self) -> DataFrame:
        return PartitionedTable(self.spark, self.output, RAW_EVENT_SCHEMA).read()


class CleanEventStream(StreamJob):
    """Appends deduplicated, flattened events to a table partitioned by hour.

    Each event is taken from the first batch with a complete record for it. The output table is
    the deduplication state: a batch reads existing ids from only the partitions it touches. There
    is no watermark, so neither client clock skew nor a file weeks late drops or duplicates a row.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self._events = BatchLog(spark, output, EVENT_SCHEMA)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self._append_new)

    def read(self) -> DataFrame:
        return self._events.table.read()

    def _append_new(self, raw_df: DataFrame, batch_id: int) -> None:
        with cached(clean_events(raw_df).select(*EVENT_SCHEMA.names)) as events_df:
            existing_df = KeySet(events_df, _KEY_COLUMNS).matching(
                self._events.before(events_df, batch_id)
            )
            self._events.append(
                events_df.join(existing_df, _KEY_COLUMNS, "anti"), batch_id
            )


class HourlyMetricsStream(StreamJob):
    """Incrementally updates hourly metrics to match the batch job over all input so far.

    A later duplicate can supersede an earlier record and move a count to another group. Current
    versions are therefore tracked in a changelog, and each batch adds its new versions to the
    counts and retracts the superseded ones. The table also stores each group's ``viewers``,
    ``events`` and ``last_batch``.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        avg_pageviews = rounded_ratio(col("pageviews"), col("viewers"))
        self._winners = BatchLog(spark, f"{checkpoint}/winners", _CHANGELOG_SCHEMA)
        self._metrics = RunningTotals(
            spark,
            output,
            GROUP_KEYS,
            [*COUNT_COLUMNS, "viewers"],
            {"avg_pageviews_per_user": avg_pageviews},
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self._refresh)

    def read(self) -> DataFrame:
        return self._metrics.table.read().select(*METRICS_SCHEMA.names)

    def _refresh(self, raw_df: DataFrame, batch_id: int) -> None:
        with cached(clean_events(raw_df)) as events_df:
            history_df = self._winners.before(events_df, batch_id)
            prior_versions_df = KeySet(events_df, _KEY_COLUMNS).matching(history_df)
            with cached(
                _build_dedup_changelog(events_df, prior_versions_df)
            ) as changes_df:
                self._metrics.add(
                    _compute_metric_deltas(changes_df, history_df), batch_id
                )
                self._winners.append(changes_df, batch_id)


def _build_dedup_changelog(
    events_df: DataFrame, prior_versions_df: DataFrame
) -> DataFrame:
    """Return inserts for new or superseding events, and retractions for the versions they replace."""
    current_df = first_per_key(
        prior_versions_df, _KEY_COLUMNS, list(map(asc_nulls_last, _CONTENT_COLUMNS))
    )
    sort_key = struct(
        *(part for name in _CONTENT_COLUMNS for part in (isnull(name), name))
    )
    payload = struct(*_CONTENT_COLUMNS, "user_consent")
    joined_df = events_df.select(
        *_KEY_COLUMNS, sort_key.alias("new_order"), payload.alias("new")
    ).join(
        current_df.select(
            *_KEY_COLUMNS, sort_key.alias("old_order"), payload.alias("old")
        ),
        _KEY_COLUMNS,
        "left",
    )
    signed_records = array(
        *(
            col(name).withField("sign", lit(sign))
            for name, sign in (("new", 1), ("old", -1))
        )
    )
    return (
        joined_df.filter("old IS NULL OR new_order < old_order")
        .select(*_KEY_COLUMNS, inline(signed_records))
        .filter(isnotnull("sign"))
    )


def _compute_metric_deltas(changes_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate changelog rows into deltas per group, using the history for distinct viewers."""
    user_keys = KeySet(changes_df, ["user_id", "datehour", "domain", "user_country"])
    prior_views_df = user_keys.matching(
        history_df.filter(is_event_type(PAGEVIEW))
    ).withColumnRenamed("sign", "earlier")
    combined_df = changes_df.unionByName(
        prior_views_df, allowMissingColumns=True
    ).fillna(0, ["sign", "earlier"])
    count_aggs = [
        sum_where(condition, "sign").alias(name)
        for name, condition in count_conditions().items()
    ]
    viewer_delta = signum(col("earlier") + col("pageviews")) - signum("earlier")
    return (
        with_country(combined_df)
        .groupBy(*GROUP_KEYS, "user_id")
        .agg(*count_aggs, F.sum("sign").alias("events"), *sum_columns("earlier"))
        .groupBy(*GROUP_KEYS)
        .agg(
            *sum_columns(*COUNT_COLUMNS, "events"),
            F.sum(viewer_delta.cast("long")).alias("viewers"),
        )
    )
