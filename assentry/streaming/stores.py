"""Table-backed streaming state. Hourly partitions never expire, so rows can be arbitrarily late.

A batch scans the partitions it touches, but shuffles only the stored rows that match its keys.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from assentry.functions.columns import sum_where
from assentry.schemas import nullable_fields
from assentry.sources.location import Location
from assentry.sources.partitioned import PartitionedTable, collect_distinct_values


class BatchLog:
    """An append log partitioned by ``datehour``. A retried batch overwrites its own rows.

    Every ``compact_every`` batches, hours that the current batch does not touch are compacted.
    """

    compact_every = 16

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = PartitionedTable(spark, path, schema)
        self._loose_hours = Location(spark, f"{path}/_loose_hours")

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Begin a batch and return the rows that earlier batches wrote to its hourly partitions."""
        self.table.recover()
        batch_hours = collect_distinct_values(batch_df, "datehour")
        uncompacted_json = self._loose_hours.read_text()
        idle_hours = set(
            json.loads(uncompacted_json) if uncompacted_json.endswith("\n") else ()
        ) - set(batch_hours)
        if batch_id % self.compact_every == 0:
            self.table.merge_batches(idle_hours, batch_id - 1)
            idle_hours.clear()
        self._loose_hours.write_text(
            json.dumps(sorted(idle_hours.union(batch_hours))) + "\n"
        )
        return self.table.read(batch_hours, before_batch=batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.table.append_batch(df.select(*self.table.schema.names), batch_id)


class RunningTotals:
    """Counts per group, partitioned by ``datehour``. Each batch's deltas are applied exactly once.

    A group is deleted when its ``events`` count drops to 0. ``rates`` are derived from the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        counts: Sequence[str],
        rates: Mapping[str, Column],
    ):
        self._keys = keys
        self._counts = [*counts, "events"]
        self._rates = rates
        fields = [
            *nullable_fields(StringType(), *keys),
            *nullable_fields(LongType(), *self._counts, "last_batch"),
            *nullable_fields(DoubleType(), *rates),
        ]
        self.table = PartitionedTable(spark, path, StructType(fields))

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        def build_total_expr(count_col: str) -> Column:
            stored_total = sum_where(isnotnull("last_batch"), count_col)
            is_applied = F.max("last_batch") == batch_id
            return (
                when(is_applied, stored_total)
                .otherwise(F.sum(count_col))
                .alias(count_col)
            )

        def merge_totals(df: DataFrame) -> DataFrame:
            totals_df = (
                df.groupBy(*self._keys)
                .agg(*map(build_total_expr, self._counts))
                .filter("events > 0")
            )
            return totals_df.withColumns(
                {"last_batch": lit(batch_id).cast("long"), **self._rates}
            )

        self.table.upsert(deltas_df, self._keys, merge_totals)
