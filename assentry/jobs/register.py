"""The consent register: each visitor's current consent status per domain.

Merging keeps the latest decision by event time, so it is order-independent and idempotent.
Visitors are hash-bucketed, which avoids skew from large domains. Any sizeable batch touches every
bucket, so an upsert only appends its rows as pending changes. These are merged on read, and a
single compaction applies the changes from many batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegerType, StringType, StructType

from assentry.functions.columns import is_event_type
from assentry.operators.clean import (
    VISITOR_KEYS,
    flatten_complete_rows,
    filter_timed_visitor_events,
)
from assentry.operators.deliveries import deliveries
from assentry.schemas import CONSENT_GIVEN, nullable_fields
from assentry.sources.location import Location
from assentry.sources.partitioned import (
    PartitionedTable,
    collect_distinct_values,
    create_empty_df,
)

REGISTER_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "domain", "user_id"),
        *nullable_fields(IntegerType(), "user_consent"),
        *nullable_fields(
            StringType(), "decided_at", "event_id", "first_decided_at", "bucket"
        ),
    ]
)
_RAW_ROWS_PER_BUCKET = 20_000_000
_MIN_BUCKETS = 8


class ConsentRegister:
    """A merge-on-read table of current consent, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, REGISTER_SCHEMA, "bucket")
        self._bucket_count = Location(spark, f"{path}/_buckets")
        self._changes = f"{path}/_changes/rows"

    def exists(self) -> bool:
        """Return whether ``build`` has completed."""
        return self._bucket_count.read_text().endswith("\n")

    def build(self, raw: DataFrame, buckets: int | None = None) -> None:
        """Rebuild the register from raw events. The default bucket count scales with the row count."""
        buckets = buckets or max(raw.count() // _RAW_ROWS_PER_BUCKET, _MIN_BUCKETS)
        self._table.overwrite(_merge_consent_entries(_entries(raw, buckets)))
        self._bucket_count.write_text(f"{buckets}\n")

    def upsert(self, raw: DataFrame) -> None:
        """Upsert the consent decisions in ``raw``. An older decision never overrides a newer one."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no consent register at {self._table.path}"
            )
        entries = _entries(raw, int(self._bucket_count.read_text()))
        _merge_consent_entries(entries).write.mode("append").parquet(self._changes)

    def upsert_batches(self, late: DataFrame) -> None:
        """Upsert unapplied batches in ascending ``batch_no`` order, then compact."""
        applied_batches = self._table.applied_batches()
        for batch in deliveries(late, "batch_no"):
            if batch.number not in applied_batches:
                self.upsert(batch.rows)
                self._table.record_applied(batch.number)
        self.compact()

    def compact(self) -> None:
        """Merge pending changes into the base files, rewriting only the affected buckets."""
        self._table.recover()
        changes = self._read_changes()
        changed_buckets = collect_distinct_values(changes, "bucket")
        if changed_buckets:
            self._table.rewrite(
                _merge_consent_entries(
                    self._table.read(changed_buckets).union(changes)
                ),
                changed_buckets,
            )
            self._clear_changes()

    def read(self) -> DataFrame:
        """Return one row per visitor and domain, with pending changes applied."""
        stored = self._table.read()
        changes = self._read_changes()
        return (
            stored
            if changes.isEmpty()
            else _merge_consent_entries(stored.union(changes))
        ).drop("bucket")

    def _read_changes(self) -> DataFrame:
        spark = self._table.spark
        if not Location(spark, self._changes).exists():
            return create_empty_df(spark, REGISTER_SCHEMA)
        return spark.read.schema(REGISTER_SCHEMA).parquet(self._changes)

    def _clear_changes(self) -> None:
        create_empty_df(self._table.spark, REGISTER_SCHEMA).write.mode(
            "overwrite"
        ).parquet(self._changes)


def _entries(raw: DataFrame, buckets: int) -> DataFrame:
    """Map each consent decision to a register row, without deduplicating."""
    return filter_timed_visitor_events(
        flatten_complete_rows(raw).filter(is_event_type(CONSENT_GIVEN))
    ).select(
        "domain",
        "user_id",
        "user_consent",
        col("datetime").alias("decided_at"),
        "event_id",
        col("datetime").alias("first_decided_at"),
        pmod(xxhash64(*VISITOR_KEYS), lit(buckets)).cast("string").alias("bucket"),
    )


def _merge_consent_entries(entries: DataFrame) -> DataFrame:
    """Return each visitor's latest decision. If its duplicates conflict, refusal takes precedence."""
    decision = struct(
        "decided_at", "event_id", (1 - col("user_consent")).alias("refused")
    )
    return (
        entries.groupBy(*VISITOR_KEYS, "bucket")
        .agg(
            F.max(decision).alias("current"),
            F.min("first_decided_at").alias("first_decided_at"),
        )
        .select("*", "current.*")
        .withColumn("user_consent", 1 - col("refused"))
        .select(*REGISTER_SCHEMA.names)
    )
