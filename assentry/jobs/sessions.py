"""A session table that is updated incrementally as late events arrive, with a changelog.

Downstream consumers can apply the changelog instead of reloading the full table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from assentry.functions.times import second_number
from assentry.jobs.late import EVENT_KEY
from assentry.operators.clean import VISITOR_KEYS, clean_events, first_per_key
from assentry.operators.deliveries import Delivery, deliveries
from assentry.operators.lookup import KeyBloomFilter
from assentry.reports.journeys import sessionise
from assentry.schemas import nullable_fields
from assentry.sources.numbered import DeliveryTable
from assentry.sources.partitioned import PartitionedTable
from assentry.workspace import scratch_table

RETRACTED, ADDED = "retracted", "added"
SESSION_SCHEMA = StructType(
    [
        *nullable_fields(
            StringType(), "domain", "user_id", "session_start", "session_end"
        ),
        *nullable_fields(LongType(), "events", "pageviews"),
    ]
)
CHANGELOG_SCHEMA = StructType(
    [
        *nullable_fields(IntegerType(), "batch_no"),
        *nullable_fields(StringType(), "change"),
        *SESSION_SCHEMA,
    ]
)
_SESSION_KEY = (*VISITOR_KEYS, "session_start")
_SESSION_EVENT_SCHEMA = StructType(
    [
        *nullable_fields(IntegerType(), "batch_no"),
        *nullable_fields(StringType(), *EVENT_KEY, *VISITOR_KEYS, "event_type"),
        *nullable_fields(LongType(), "second"),
    ]
)
_AMENDMENT_SCHEMA = StructType(
    [*_SESSION_EVENT_SCHEMA, *nullable_fields(BooleanType(), "withdrawn")]
)


class SessionStore:
    """Stores ``sessions`` partitioned by start day, their ``log`` and source events under ``path``.

    The original ``events`` are written once. Each late batch appends ``amendments``: its own events,
    plus a tombstone for each superseded version that identifies the visitor it belonged to.
    """

    def __init__(self, spark: SparkSession, path: str):
        partitioned_schema = StructType(
            [*SESSION_SCHEMA, *nullable_fields(StringType(), "day")]
        )
        self._spark = spark
        self._events_path = f"{path}/events"
        self._sessions = PartitionedTable(
            spark, f"{path}/sessions", partitioned_schema, "day"
        )
        self._amendments = DeliveryTable(spark, f"{path}/amendments", _AMENDMENT_SCHEMA)
        self._log = DeliveryTable(spark, f"{path}/log", CHANGELOG_SCHEMA)

    def exists(self) -> bool:
        """Return whether ``build`` has completed."""
        return self._sessions.is_complete()

    def build(self, raw: DataFrame) -> None:
        """Build and store the sessions from the initial load."""
        if self.exists():
            raise FileExistsError(f"There are visits at {self._sessions.path} already")
        events = _project_session_events(
            clean_events(raw, consent=False, sift=True), None
        )
        events.write.parquet(self._events_path, "overwrite", compression="zstd")
        self._sessions.overwrite(
            _sessions(self._originals()).withColumn("day", _session_start_day())
        )

    def apply_batches(self, late: DataFrame) -> DataFrame:
        """Apply pending batches in ascending ``batch_no`` order and return the changelog.

        Each batch's changes are written to the changelog first, so applying them is idempotent.
        """
        applied_batches = self._sessions.applied_batches()
        self._sessions.recover()
        for batch in deliveries(late, "batch_no"):
            if batch.number in applied_batches:
                continue
            if not self._log.has(batch.number):
                self._amend(batch, applied_batches)
                self._log_changes(batch.number, applied_batches)
            changes = self._log.read(batch.number).withColumn(
                "day", _session_start_day()
            )
            self._sessions.upsert(changes, _SESSION_KEY, _apply_session_changes)
            self._sessions.record_applied(batch.number)
            applied_batches.add(batch.number)
        return self._log.read()

    def read(self) -> DataFrame:
        """Return the sessions for all events processed so far."""
        return self._sessions.read().drop("day")

    def _originals(self) -> DataFrame:
        events = self._spark.read.schema(_SESSION_EVENT_SCHEMA).parquet(
            self._events_path
        )
        return events.select(
            *_SESSION_EVENT_SCHEMA.names, lit(False).alias("withdrawn")
        )

    def _amendments_of(self, batch_numbers: set[int]) -> DataFrame:
        return self._amendments.read().filter(
            col("batch_no").isin(sorted(batch_numbers))
        )

    def _amend(self, batch: Delivery, applied_batches: set[int]) -> None:
        """Store events not superseded by a higher batch, and tombstone their previous versions."""
        late = _project_session_events(
            clean_events(batch.rows, consent=False), batch.number
        )
        stored = self._originals().union(self._amendments_of(applied_batches))
        stored = stored.filter(col("datehour").isin(batch.hours) & ~col("withdrawn"))
        latest_first = Window.partitionBy(*EVENT_KEY).orderBy(desc("batch_no"))
        with scratch_table(late) as batch_events:
            existing_versions = (
                KeyBloomFilter(batch_events, EVENT_KEY)
                .matching(stored)
                .drop("withdrawn")
            )
            amendments = (
                existing_versions.union(batch_events)
                .withColumn("place", row_number().over(latest_first))
                .withColumn("latest", first("batch_no").over(latest_first))
                .filter((col("latest") == batch.number) & (col("place") <= 2))
                .withColumn("withdrawn", col("place") == 2)
            )
            self._amendments.write(amendments, batch.number)

    def _log_changes(self, batch_no: int, applied_batches: set[int]) -> None:
        """Recompute sessions for visitors who gained or lost an event, and log the differences."""
        batch_amendments = self._amendments.read(batch_no).dropna(
            subset=["user_id", "second"]
        )
        visitor_filter = KeyBloomFilter(batch_amendments, VISITOR_KEYS)
        with scratch_table(
            visitor_filter.matching(self._amendments_of(applied_batches | {batch_no}))
        ) as amendments:
            events = _apply_amendments(
                visitor_filter.matching(self._originals()), amendments
            )
            new_sessions = _sessions(events).withColumn("change", lit(ADDED))
            old_sessions = visitor_filter.matching(self.read()).withColumn(
                "change", lit(RETRACTED)
            )
            net_change = when(count("*") == 1, F.min("change")).alias("change")
            changes = (
                old_sessions.union(new_sessions)
                .groupBy(*SESSION_SCHEMA.names)
                .agg(net_change)
            )
            self._log.write(changes.dropna(subset="change"), batch_no)


def _project_session_events(events: DataFrame, batch_no: int | None) -> DataFrame:
    """Select the columns needed for sessionisation.

    Events with no user id or valid timestamp are kept, as they can supersede a version with both.
    """
    derived_columns = {"second": second_number(), "batch_no": lit(batch_no).cast("int")}
    return events.withColumns(derived_columns).select(*_SESSION_EVENT_SCHEMA.names)


def _apply_amendments(originals: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return each event's current version. Within a batch, a new version overrides the tombstone."""
    amended_key_filter = KeyBloomFilter(amendments, EVENT_KEY)
    versions = amended_key_filter.matching(originals).union(amendments)
    latest = first_per_key(versions, EVENT_KEY, [desc("batch_no"), asc("withdrawn")])
    return amended_key_filter.others(originals).union(latest.filter(~col("withdrawn")))


def _sessions(events: DataFrame) -> DataFrame:
    valid_events = events.dropna(subset=["user_id", "second"]).withColumn(
        "user_consent", lit(0)
    )
    return sessionise(valid_events).select(*SESSION_SCHEMA.names)


def _apply_session_changes(stored_and_logged: DataFrame) -> DataFrame:
    """Merge rows by session key, in order of precedence: addition, retraction, stored session."""
    resolved = first_per_key(
        stored_and_logged, _SESSION_KEY, [asc_nulls_last("change")]
    )
    return resolved.filter(~col("change").eqNullSafe(RETRACTED))


def _session_start_day() -> Column:
    return substring("session_start", 1, 10)
