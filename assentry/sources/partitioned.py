"""A Parquet table partitioned by hour, day or bucket, with partition-level updates."""

import json
import re
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from assentry.operators.lookup import KeyBloomFilter
from assentry.schemas import validate_schema
from assentry.sources.location import Location
from assentry.workspace import cached, session_settings

# Spark's encoding of partition values in directory names: these characters are percent-encoded,
# and the empty string maps to the Hive default partition.
_ESCAPED_CHARACTERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a low-cardinality column (hour, day or bucket)."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def rebalanced_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure the session for a write rebalanced by its partition column.

    Adaptive query execution splits skewed partitions across tasks and coalesces small ones.
    Creating a file has a fixed cost regardless of size, so small writes also use all cores.
    """
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )


def batched_listing_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``, partitioned by the non-null string column ``column``.

    Assumes a single writer at a time. Each write produces few files per partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "datehour"

    def is_complete(self) -> bool:
        """Return whether a full-table write has completed successfully."""
        return self._root.holds("_SUCCESS")

    def partitions(self) -> list[str]:
        """Return the sorted partition values, parsed from directory names without reading data."""
        prefix = f"{self.column}="
        names = [
            name[len(prefix) :]
            for name in self._root.names()
            if name.startswith(prefix)
        ]
        return sorted(
            "" if name == _HIVE_DEFAULT_PARTITION else unquote(name) for name in names
        )

    def read(
        self, partitions: Collection[str] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, only those directories are listed and read.

        ``before_batch`` excludes rows written by ``append_batch`` for that batch or later ones.
        """
        root = self._root
        if partitions is None:
            paths = [self.path] if root.exists() else []
        else:
            dir_names = map(self._folder_name, set(partitions))
            paths = [f"{self.path}/{name}" for name in dir_names if root.holds(name)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        with batched_listing_conf(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        if before_batch is not None and "batch" in df.columns:
            df = df.filter(col("batch") < before_batch)
        return df.select(*self.schema.names).fillna("", subset=[self.column])

    def overwrite(self, df: DataFrame) -> set[str]:
        """Overwrite the whole table and return its partitions. ``_SUCCESS`` is written last."""
        return self._write(self._gathered(df), "overwrite", "static")

    def append(self, df: DataFrame) -> set[str]:
        """Append rows and return the partitions written to."""
        return self._write(self._gathered(df), "append", "static")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to a batch subdirectory of each partition, which a retry overwrites.

        Do not mix this method with the other write methods on the same table.
        """
        self._write(self._gathered(df), "overwrite", "dynamic", batch=batch_id)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> set[str]:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        Returns all affected partitions. If ``df`` is derived from this table, use ``rewrite``.
        """
        return self._replace(self._gathered(df), partitions)

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], gather: bool = True
    ) -> None:
        """Overwrite ``partitions`` with rows derived from their existing contents.

        Spark deletes a partition's old files before moving the new ones in, so a crash in between
        would lose data. The new rows are therefore written to a journal first. Callers must run
        ``recover`` before reading to complete any interrupted rewrite.

        Rows that were only filtered are still clustered by partition. In that case, pass
        ``gather=False`` to skip the rebalance, which is the only shuffle.
        """
        if partitions:
            self._through_journal(self._gathered(df) if gather else df, partitions)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates_df``, applying ``merge_fn`` to its union with rows matching on ``keys``.

        Only affected partitions are rewritten, and their unmatched rows are copied without a
        shuffle. Bloom filter false positives also reach ``merge_fn``, so it must preserve a row
        that is the only one for its key.
        """
        self.recover()
        with cached(updates_df):
            partitions = collect_distinct_values(updates_df, self.column)
            existing_df = self.read(partitions)
            key_filter = KeyBloomFilter(updates_df, keys)
            combined_df = key_filter.matching(existing_df).unionByName(
                updates_df, allowMissingColumns=True
            )
            merged_df = self._gathered(merge_fn(combined_df).select(*self.schema.names))
            output_df = key_filter.others(existing_df).union(merged_df)
            self.rewrite(output_df, partitions, gather=False)

    def merge_batches(self, partitions: Collection[str], batch_id: int) -> None:
        """Compact the ``append_batch`` output in ``partitions`` into one batch with few files."""
        listings = {
            p: Location(self.spark, self._folder(p)).names() for p in partitions
        }
        if fragmented := [
            p for p, names in listings.items() if len(set(names) - {"_SUCCESS"}) > 1
        ]:
            self._through_journal(
                self._gathered(self.read(fragmented)), fragmented, batch_id
            )

    def recover(self) -> None:
        """Replay the journal if it contains a committed rewrite that may not have been applied."""
        entry = self._journal_entry.read_text()
        if not entry.endswith("\n"):
            return
        partitions, batch_id = json.loads(entry)
        journal_df = self.spark.read.schema(self.schema).parquet(self._journal_rows)
        if batch_id is None:
            self._replace(journal_df, partitions)
        else:
            for partition in partitions:
                partition_df = journal_df.filter(col(self.column) == partition).drop(
                    self.column
                )
                writer = partition_df.withColumn(
                    "batch", lit(batch_id)
                ).write.partitionBy("batch")
                writer.save(
                    self._folder(partition),
                    "parquet",
                    "overwrite",
                    **_STATIC_OVERWRITE_OPTIONS,
                )
        self._journal_entry.write_text()
        create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
            self._journal_rows
        )

    def applied_batches(self) -> set[int]:
        """Return the delivery numbers recorded as applied since the table was last overwritten."""
        return set(map(int, Location(self.spark, f"{self.path}/_applied").names()))

    def record_applied(
        self, batch_no: int, replaced_partitions: Collection[str] = ()
    ) -> None:
        """Record a delivery as applied, along with the partitions it replaced."""
        self._record(batch_no).write_text(json.dumps(sorted(replaced_partitions)))

    def replaced_after(self, batch_no: int) -> set[str]:
        """Return the partitions replaced by deliveries numbered higher than ``batch_no``."""
        later_markers = [
            self._record(number)
            for number in self.applied_batches()
            if number > batch_no
        ]
        return {
            partition
            for marker in later_markers
            for partition in json.loads(marker.read_text() or "[]")
        }

    def _record(self, batch_no: int) -> Location:
        return Location(self.spark, f"{self.path}/_applied/{batch_no}")

    def _through_journal(
        self, df: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        self._require_no_stream_log()
        with rebalanced_write_conf(df.sparkSession):
            df.write.mode("overwrite").parquet(self._journal_rows)
        self._journal_entry.write_text(
            json.dumps([sorted(partitions), batch_id]) + "\n"
        )
        self.recover()

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.column)

    def _replace(self, df: DataFrame, partitions: Collection[str]) -> set[str]:
        written_partitions = self._write(df, "overwrite", "dynamic")
        for partition in set(partitions) - written_partitions:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
            empty_df.write.mode("overwrite").parquet(self._folder(partition))
        return written_partitions.union(partitions)

    def _write(
        self, df: DataFrame, mode: str, scope: str, **subpartitions: int
    ) -> set[str]:
        validate_schema(df, self.schema, f"the rows for {self.path}")
        self._require_no_stream_log()
        observation = Observation()
        with rebalanced_write_conf(df.sparkSession):
            (
                df.observe(observation, collect_set(self.column).alias("partitions"))
                .select(
                    "*",
                    *(lit(value).alias(name) for name, value in subpartitions.items()),
                )
                .write.mode(mode)
                .option("partitionOverwriteMode", scope)
                .partitionBy(self.column, *subpartitions)
                .parquet(self.path)
            )
        return set(observation.get["partitions"])

    def _require_no_stream_log(self) -> None:
        """Reject streaming file sinks: readers use the metadata log and would miss batch writes."""
        if self._root.holds("_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream; a batch job cannot change it"
            )

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self._folder_name(partition)}"

    def _folder_name(self, partition: str) -> str:
        escaped = _ESCAPED_CHARACTERS.sub(
            lambda match: f"%{ord(match[0]):02X}", partition
        )
        return f"{self.column}={escaped or _HIVE_DEFAULT_PARTITION}"

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _journal_rows(self) -> str:
        return f"{self.path}/_journal/rows"

    @property
    def _journal_entry(self) -> Location:
        return Location(self.spark, f"{self.path}/_journal/partitions.json")
