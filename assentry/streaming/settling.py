"""Streaming jobs that buffer a visitor's events until the watermark makes their order final.

This assumes that hours arrive in order. Rows from an hour that arrives days late are saved to a
late-rows table, and a repair then recomputes the results for the affected visitors.
"""

import json
import logging
from abc import abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from assentry.functions.columns import is_event_type
from assentry.functions.times import SECONDS_PER_HOUR, HOURS_PER_DAY
from assentry.operators.clean import VISITOR_KEYS
from assentry.operators.lookup import KeySet
from assentry.schemas import CONSENT_GIVEN, RAW_EVENT_SCHEMA, nullable_fields
from assentry.sources.location import Location
from assentry.sources.partitioned import (
    PartitionedTable,
    collect_distinct_values,
    create_empty_df,
)
from assentry.streaming.job import (
    CLOCK_TOLERANCE,
    StreamJob,
    filter_within_clock_tolerance,
)
from assentry.workspace import cached

logger = logging.getLogger(__name__)

# Two client clocks can be skewed by the full tolerance in opposite directions.
MAX_OUT_OF_ORDER_SECONDS = 2 * CLOCK_TOLERANCE + 1
# Watermarks start at the Unix epoch, so a row from an unset clock would count as late. Event time
# is therefore shifted forward by exactly 2,000 years, which also shows in progress reports.
_CLOCK_OFFSET_SECONDS = 730_485 * HOURS_PER_DAY * SECONDS_PER_HOUR

# user_consent is only populated for CONSENT_GIVEN events.
VISITOR_ROW_SCHEMA = StructType(
    [
        *nullable_fields(
            StringType(), *VISITOR_KEYS, "event_id", "event_type", "datehour"
        ),
        *nullable_fields(LongType(), "second"),
        *nullable_fields(IntegerType(), "user_consent"),
    ]
)


def select_visitor_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows with a user ID and acceptable clock skew, projected to ``VISITOR_ROW_SCHEMA``."""
    df = filter_within_clock_tolerance(raw_df).filter(col("user_id").isNotNull())
    consent = when(is_event_type(CONSENT_GIVEN), col("user_consent"))
    return df.withColumn("user_consent", consent).select(*VISITOR_ROW_SCHEMA.names)


def with_watermarked_clock(
    df: DataFrame,
    seconds_col: str = "second",
    delay_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> DataFrame:
    """Add the event-time column ``clock``, with a watermark that never drops on-time rows."""
    timestamped_df = df.withColumn(
        "clock", timestamp_seconds(col(seconds_col) + _CLOCK_OFFSET_SECONDS)
    )
    return timestamped_df.withWatermark("clock", f"{delay_seconds} seconds")


def clock_to_seconds(column: str) -> Column:
    """Convert ``clock``, or a boundary of a window over it, back to unshifted seconds."""
    return unix_seconds(column) - _CLOCK_OFFSET_SECONDS


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, replacing ``second`` with ``clock``.

    Unlike an aggregation, Spark's streaming deduplication shuffles every copy of a row to one task,
    so each task first deduplicates its own Arrow batches.
    """

    # Nested so that it is serialized with the task: executors need not install this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    return with_watermarked_clock(locally_deduped_df).drop("second").dropDuplicates()


class WatermarkedStreamJob(StreamJob):
    """A job that writes each result once, when on-time events can no longer change it.

    A streaming aggregation buffers events until the watermark passes them. The rows emitted in a
    micro-batch are transformed into results and written to that batch's partition. A retried
    batch overwrites its partition, so every result is stored exactly once.
    """

    schema: StructType
    # Maximum seconds by which an event's timestamp in state may precede its event time.
    reach = 0

    @abstractmethod
    def hold(self, raw_df: DataFrame) -> DataFrame:
        """Build the aggregation (counts, minimums and maximums), keyed by visitor and ``clock``."""

    @abstractmethod
    def results(self, aggregated_df: DataFrame) -> DataFrame:
        """Compute the results from cached aggregate rows."""

    def span(self) -> tuple[Column, Column]:
        """Return an aggregate row's start time and the watermark that emits it, in seconds."""
        return clock_to_seconds("clock"), clock_to_seconds("clock")

    def held_rows(self, state_df: DataFrame, agg_schema: StructType) -> DataFrame:
        """Reconstruct the aggregate rows from the state store's (key, value) rows."""
        return state_df.select("key.*", "value.*").toDF(*agg_schema.names)

    def settle(self, emitted_df: DataFrame, late_df: DataFrame, batch_id: int) -> None:
        """Write the results for the aggregate rows emitted by a batch."""
        results_df = self.results(emitted_df).select(*self.schema.names)
        results_df.write.mode("overwrite").parquet(f"{self.output}/batch={batch_id}")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # The aggregation silently drops late rows, so also send all rows directly to the sink.
        emitted_df = self.hold(raw_df).select(struct("*").alias("released"))
        incoming_df = select_visitor_rows(raw_df).select(struct("*").alias("arrived"))
        combined_df = emitted_df.unionByName(incoming_df, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("append").foreachBatch(
            self._take_batch
        )

    def flush(self) -> None:
        """Finalize all buffered rows as if the input had ended. Call this after ``catch_up``.

        The state is not modified, and results are written under the next batch ID. If the stream
        resumes, that batch overwrites them and they are emitted as the watermark advances.
        """
        if (last_batch_id := self._last_batch()) is not None:
            self._table.recover()
            state_df = self.spark.read.format("statestore").load(self.query_checkpoint)
            agg_schema = self.hold(create_empty_df(self.spark, RAW_EVENT_SCHEMA)).schema
            with cached(self.held_rows(state_df, agg_schema)) as aggregated_df:
                self.settle(
                    aggregated_df,
                    create_empty_df(self.spark, VISITOR_ROW_SCHEMA),
                    last_batch_id + 1,
                )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def late_rows(self) -> DataFrame:
        """Return all rows that arrived behind the watermark, with their arrival ``batch``."""
        return self._late.read()

    def needs_repair(self) -> bool:
        last_repaired_id = int(self._repaired.read_text() or -1)
        return any(
            int(batch_id) > last_repaired_id for batch_id in self._late.partitions()
        )

    def repair(self, history_df: DataFrame, flushed: bool = False) -> None:
        """Recompute the results for visitors with late rows. The stream must not be running.

        After ``flush``, pass ``flushed=True`` to also recompute the results it wrote.
        """
        if not self._late.partitions():
            return
        last_batch_id, (start_time, end_time) = self._last_batch(), self.span()
        is_finalized = end_time <= self._watermark(last_batch_id)
        self._table.recover()
        late_visitors = KeySet(self.late_rows(), VISITOR_KEYS)
        affected_events_df = late_visitors.matching(
            history_df.withColumn("user_id", col("user.id"))
        )
        with cached(self.hold(affected_events_df.drop("user_id"))) as aggregated_df:
            finalized_df = self.results(aggregated_df.filter(is_finalized)).select(
                *self.schema.names
            )
            results_by_batch = {str(last_batch_id): finalized_df}
            if flushed:
                all_results_df = self.results(aggregated_df).select(*self.schema.names)
                results_by_batch[str(last_batch_id + 1)] = all_results_df.subtract(
                    finalized_df
                )
            affected_batches = {
                *collect_distinct_values(
                    late_visitors.matching(self._table.read()), "batch"
                ),
                *results_by_batch,
            }
            output_df = late_visitors.others(self._table.read(affected_batches))
            for batch_id, results_df in results_by_batch.items():
                output_df = output_df.union(
                    results_df.withColumn("batch", lit(batch_id))
                )
            self._table.rewrite(output_df, affected_batches)
            # A late row in a window that is still open needs another repair once the window closes.
            if aggregated_df.filter(
                ~is_finalized & (start_time <= self._watermark(last_batch_id))
            ).isEmpty():
                self._repaired.write_text(str(last_batch_id))

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.recover()
        is_late = col("arrived.second") <= self._watermark(batch_id) + self.reach
        with cached(batch_df.filter(isnotnull("released") | is_late)) as df:
            late_df = df.filter(is_late).select("arrived.*")
            if late_count := late_df.count():
                late_df.write.mode("overwrite").parquet(
                    f"{self._late.path}/batch={batch_id}"
                )
                logger.warning(
                    "%d late rows await a repair at %s", late_count, self._late.path
                )
            self.settle(
                df.filter(isnotnull("released")).select("released.*"), late_df, batch_id
            )

    def _last_batch(self) -> int | None:
        commits = Location(self.spark, f"{self.query_checkpoint}/commits").names()
        return max((int(name) for name in commits if name.isdigit()), default=None)

    def _watermark(self, batch_id: int) -> int:
        """Read a batch's watermark from Spark's offset log, in unshifted seconds."""
        entry = Location(
            self.spark, f"{self.query_checkpoint}/offsets/{batch_id}"
        ).read_text()
        return (
            json.loads(entry.splitlines()[1])["batchWatermarkMs"] // 1000
            - _CLOCK_OFFSET_SECONDS
        )

    @property
    def _table(self) -> PartitionedTable:
        return self._by_batch(self.output, self.schema)

    @property
    def _late(self) -> PartitionedTable:
        return self._by_batch(f"{self.checkpoint}/late_rows", VISITOR_ROW_SCHEMA)

    @property
    def _repaired(self) -> Location:
        return Location(self.spark, f"{self.checkpoint}/repaired_through")

    def _by_batch(self, path: str, schema: StructType) -> PartitionedTable:
        table_schema = StructType([*schema, *nullable_fields(StringType(), "batch")])
        return PartitionedTable(self.spark, path, table_schema, "batch")
