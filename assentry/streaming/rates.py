"""Streaming acceptance rates per domain over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType

from assentry.functions.columns import has_consent, is_event_type, safe_divide
from assentry.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    to_datehour,
    format_datetime,
    slot,
)
from assentry.operators.lookup import KeySet
from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN, nullable_fields
from assentry.streaming.job import StreamJob, filter_within_clock_tolerance
from assentry.streaming.stores import BatchLog, RunningTotals
from assentry.workspace import cached

_SLIDE_SECONDS = 15 * SECONDS_PER_MINUTE
_ACCEPTED = "accepted"
_FACT_COUNT_NAMES = {
    CONSENT_ASKED: "consents_asked",
    CONSENT_GIVEN: "consents_given",
    _ACCEPTED: "accepted",
}
_FACT_SCHEMA = StructType(
    [
        *nullable_fields(StringType(), "event_id", "domain", "fact", "datehour"),
        *nullable_fields(LongType(), "second"),
    ]
)


class SlidingConsentRateStream(StreamJob):
    """Counts prompts, responses and acceptances per domain in 1-hour windows every 15 minutes.

    A window is written as soon as it has an event, partitioned by its start hour. Facts are
    deduplicated and counted on first arrival, however late.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self._facts = BatchLog(spark, f"{checkpoint}/facts", _FACT_SCHEMA)
        self._periods = RunningTotals(
            spark,
            output,
            keys=["datehour", "domain", "period_start"],
            counts=list(_FACT_COUNT_NAMES.values()),
            rates={"accept_rate": safe_divide("accepted", "consents_given")},
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # Acceptance is a separate fact, so it is counted once, whichever duplicate first has it.
        fact_types = array(
            "event_type", when(is_event_type(CONSENT_GIVEN) & has_consent(), _ACCEPTED)
        )
        return (
            filter_within_clock_tolerance(raw_df)
            .filter(is_event_type(CONSENT_ASKED, CONSENT_GIVEN))
            .withColumns(
                {"fact": explode(fact_types), "datehour": to_datehour(col("datetime"))}
            )
            .filter(isnotnull("fact"))
            .select(*_FACT_SCHEMA.names)
            .writeStream.foreachBatch(self._count_new)
        )

    def read(self) -> DataFrame:
        return self._periods.table.read().drop("datehour", "events", "last_batch")

    def _count_new(self, facts_df: DataFrame, batch_id: int) -> None:
        with cached(facts_df.distinct()) as facts_df:
            seen_df = KeySet(facts_df, _FACT_SCHEMA.names).matching(
                self._facts.before(facts_df, batch_id)
            )
            with cached(
                facts_df.join(seen_df, _FACT_SCHEMA.names, "anti")
            ) as new_facts_df:
                self._facts.append(new_facts_df, batch_id)
                self._periods.add(_aggregate_sliding_windows(new_facts_df), batch_id)


def _aggregate_sliding_windows(facts_df: DataFrame) -> DataFrame:
    latest_start = slot("second", _SLIDE_SECONDS) * _SLIDE_SECONDS
    count_exprs = [
        count_if(col("fact") == fact).alias(name)
        for fact, name in _FACT_COUNT_NAMES.items()
    ]
    return (
        facts_df.withColumn(
            "start",
            explode(
                sequence(
                    latest_start - SECONDS_PER_HOUR + _SLIDE_SECONDS,
                    latest_start,
                    lit(_SLIDE_SECONDS),
                )
            ),
        )
        .groupBy("domain", "start")
        .agg(*count_exprs, count("*").alias("events"))
        .withColumn("period_start", format_datetime(col("start")))
        .withColumn("datehour", to_datehour(col("period_start")))
    )
