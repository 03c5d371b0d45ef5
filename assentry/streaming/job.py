"""Shared streaming job logic: query startup, backlog processing and clock skew filtering."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assentry.functions.columns import evaluate_once
from assentry.functions.times import SECONDS_PER_HOUR, hour_number, second_number
from assentry.operators.clean import flatten_complete_rows
from assentry.sources.partitioned import batched_listing_conf
from assentry.workspace import session_settings

# Maximum allowed skew, in seconds, between a browser's clock and the start of the arrival hour.
CLOCK_TOLERANCE = 24 * SECONDS_PER_HOUR

# Defaults unless set on the session: keep state on disk rather than on the heap, skip the read
# before each write that only tracks row counts, and merge a hot visitor's events before shuffling.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Without this, a stream with a Python source stops after one batch even if more input is available.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def filter_within_clock_tolerance(raw_df: DataFrame) -> DataFrame:
    """Return flattened, complete rows within the clock tolerance, with event time as ``second``."""
    df = flatten_complete_rows(raw_df).withColumn(
        "second", evaluate_once(second_number())
    )
    return df.filter(
        F.abs(col("second") - hour_number() * SECONDS_PER_HOUR) <= CLOCK_TOLERANCE
    )


class StreamJob(ABC):
    """Incrementally updates the table at ``output`` from a stream of raw events.

    Progress and state are stored under ``checkpoint``; a job restarted with the same two paths
    resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    @abstractmethod
    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the streaming transformation and its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output table."""

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 minutes", or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = self.spark.conf
        settings = {
            key: conf.get(key, default) for key, default in _DEFAULT_SETTINGS.items()
        }
        with session_settings(self.spark, settings), batched_listing_conf(self.spark):
            writer = self.writer(raw_df).option(
                "checkpointLocation", self.query_checkpoint
            )
            return writer.trigger(**trigger).start()

    def catch_up(self, raw_df: DataFrame) -> None:
        """Process all available input, then stop."""
        with session_settings(self.spark, _AVAILABLE_NOW_CONF):
            query = self.start(raw_df)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def replay(self, parts: Iterable[DataFrame]) -> DataFrame:
        """Replay the full history through the job and return the final table."""
        with session_settings(self.spark, _NO_EMPTY_BATCHES_CONF):
            for raw_df in parts:
                self.catch_up(raw_df)
        self.flush()
        return self.read()

    def flush(self) -> None:
        """Write results that are pending further input. Most jobs buffer nothing."""

    def needs_repair(self) -> bool:
        """Return whether late rows await reprocessing. Most jobs accept arbitrarily late rows."""
        return False

    def repair(self, history_df: DataFrame, flushed: bool = False) -> None:
        """Reprocess saved late rows into the results, given the full input as a batch DataFrame."""

    @property
    def query_checkpoint(self) -> str:
        return f"{self.checkpoint}/query"
