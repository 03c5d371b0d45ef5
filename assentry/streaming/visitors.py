"""Stateful per-visitor streams: sessions, consent prompt outcomes and consent withdrawals.

State is keyed by event rather than stored as one growing list per visitor, so a hot user id is
spread across all state partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    session_window,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from assentry.functions.columns import has_consent, is_event_type
from assentry.functions.times import (
    SECONDS_PER_HALF_HOUR,
    SECONDS_PER_HOUR,
    format_datetime,
    slot,
)
from assentry.operators.clean import VISITOR_KEYS, first_per_key
from assentry.operators.lookup import KeySet
from assentry.operators.metrics import type_count_aggregates
from assentry.operators.sequence import in_order
from assentry.schemas import CONSENT_ASKED, COUNT_NAMES, CONSENT_GIVEN, nullable_fields
from assentry.streaming.settling import (
    MAX_OUT_OF_ORDER_SECONDS,
    WatermarkedStreamJob,
    clock_to_seconds,
    deduplicate_stream,
    select_visitor_rows,
    with_watermarked_clock,
)
from assentry.workspace import cached


class SessionStream(WatermarkedStreamJob):
    """Splits events into sessions at gaps over 30 minutes. Late events extend or merge sessions."""

    schema = StructType(
        [
            *nullable_fields(
                StringType(), "domain", "user_id", "session_start", "session_end"
            ),
            *nullable_fields(LongType(), "events", *COUNT_NAMES.values()),
        ]
    )

    def hold(self, raw_df: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                select_visitor_rows(raw_df).select(
                    *VISITOR_KEYS, "event_id", "event_type", "second"
                )
            )
            .groupBy(
                *VISITOR_KEYS,
                session_window("clock", f"{SECONDS_PER_HALF_HOUR} seconds"),
            )
            .agg(count("*").alias("events"), *type_count_aggregates())
        )

    def held_rows(self, state_df: DataFrame, row_schema: StructType) -> DataFrame:
        # The state value holds the whole row. Its count fields share one name, so cast it first.
        return state_df.select(col("value").cast(row_schema.simpleString())).select(
            "value.*"
        )

    def span(self) -> tuple[Column, Column]:
        return clock_to_seconds("session_window.start"), clock_to_seconds(
            "session_window.end"
        )

    def results(self, buffered_df: DataFrame) -> DataFrame:
        window_start, window_end = self.span()
        session_start = format_datetime(window_start)
        session_end = format_datetime(window_end - SECONDS_PER_HALF_HOUR)
        return buffered_df.withColumns(
            {"session_start": session_start, "session_end": session_end}
        )


class AskAnswerStream(WatermarkedStreamJob):
    """Matches each consent prompt to the visitor's first answer within 30 minutes, if any.

    Events are buffered and emitted in 30-minute buckets, and each answer is also copied to the
    previous bucket. A prompt is thus emitted with all its candidate answers and matched in one
    reverse-chronological pass, which avoids joining every prompt to every answer.
    """

    schema = StructType(
        [
            *nullable_fields(
                StringType(), "domain", "user_id", "ask_id", "asked_at", "outcome"
            ),
            *nullable_fields(LongType(), "seconds"),
        ]
    )
    reach = SECONDS_PER_HOUR

    def hold(self, raw_df: DataFrame) -> DataFrame:
        bucket = slot("second", SECONDS_PER_HALF_HOUR) * SECONDS_PER_HALF_HOUR
        buckets = when(is_event_type(CONSENT_ASKED), array(bucket)).otherwise(
            array(bucket, bucket - SECONDS_PER_HALF_HOUR)
        )
        consent_df = select_visitor_rows(raw_df).filter(
            is_event_type(CONSENT_ASKED, CONSENT_GIVEN)
        )
        return (
            with_watermarked_clock(
                consent_df.withColumn("start", explode(buckets)),
                "start",
                MAX_OUT_OF_ORDER_SECONDS + self.reach,
            )
            .withColumn("ask_id", when(is_event_type(CONSENT_ASKED), col("event_id")))
            .groupBy(*VISITOR_KEYS, "clock", "second", "ask_id")
            .agg(
                F.max(when(is_event_type(CONSENT_GIVEN), col("user_consent"))).alias(
                    "user_consent"
                )
            )
        )

    def results(self, buffered_df: DataFrame) -> DataFrame:
        is_answer = col("ask_id").isNull()
        answer = when(is_answer, struct("second", (~has_consent()).alias("refused")))
        latest_first = [desc("second"), asc_nulls_first("ask_id")]
        matched = in_order(
            buffered_df, [*VISITOR_KEYS, "clock"], latest_first
        ).with_running_min("answer", answer)
        delay = col("answer.second") - col("second")
        outcome = when(col("answer.refused"), "refused").otherwise("accepted")
        output_columns = {
            "asked_at": format_datetime(col("second")),
            "outcome": when(delay <= SECONDS_PER_HALF_HOUR, outcome).otherwise(
                "unanswered"
            ),
            "seconds": when(delay <= SECONDS_PER_HALF_HOUR, delay),
        }
        return matched.rows.filter(~is_answer).withColumns(output_columns)


class WithdrawalStream(WatermarkedStreamJob):
    """Emits a withdrawal for each answer without consent that directly follows one with consent.

    Answers are emitted in event-time order, regardless of arrival order. Each visitor's latest
    emitted answer is retained indefinitely in state tables next to the checkpoint: every batch
    writes a delta, and a full snapshot is written every ``snapshot_every`` batches.
    """

    schema = StructType(
        nullable_fields(
            StringType(), "domain", "user_id", "event_id", "withdrawn_at", "accepted_at"
        )
    )
    snapshot_every = 16

    def hold(self, raw_df: DataFrame) -> DataFrame:
        return (
            with_watermarked_clock(
                select_visitor_rows(raw_df).filter(is_event_type(CONSENT_GIVEN))
            )
            .groupBy(*VISITOR_KEYS, "clock", "event_id")
            .agg(F.max("user_consent").alias("user_consent"))
        )

    def results(self, buffered_df: DataFrame) -> DataFrame:
        return (
            in_order(buffered_df, VISITOR_KEYS, ["clock", "event_id"])
            .with_previous("clock", "user_consent")
            .rows.filter(~has_consent() & (col("previous.user_consent") == 1))
            .withColumn("withdrawn_at", format_datetime(clock_to_seconds("clock")))
            .withColumn(
                "accepted_at", format_datetime(clock_to_seconds("previous.clock"))
            )
        )

    def settle(self, emitted_df: DataFrame, late_df: DataFrame, batch_id: int) -> None:
        prior_state_df = self._standings_before(batch_id, emitted_df)
        prior_answers_df = _get_latest_answers(
            KeySet(emitted_df, VISITOR_KEYS).matching(prior_state_df)
        )
        with cached(prior_answers_df.union(emitted_df)) as answers_df:
            super().settle(answers_df, late_df, batch_id)
        # A late answer may still be the visitor's latest, in which case later batches need it.
        state_df = emitted_df.union(
            with_watermarked_clock(late_df.filter(is_event_type(CONSENT_GIVEN))).select(
                *emitted_df.columns
            )
        )
        if batch_id % self.snapshot_every == 0:
            state_df = state_df.union(prior_state_df)
        _get_latest_answers(state_df).write.mode("overwrite").parquet(
            self._standings(batch_id)
        )

    def _standings_before(self, batch_id: int, answers_df: DataFrame) -> DataFrame:
        if batch_id == 0:
            return answers_df.limit(0)
        snapshot_batch_id = (batch_id - 1) // self.snapshot_every * self.snapshot_every
        state_paths = map(self._standings, range(snapshot_batch_id, batch_id))
        return self.spark.read.schema(answers_df.schema).parquet(*state_paths)

    def _standings(self, batch_id: int) -> str:
        """Return a batch's state path. Paths are reused once a newer snapshot supersedes them."""
        return f"{self.checkpoint}/standings/{batch_id % (2 * self.snapshot_every)}"


def _get_latest_answers(answers_df: DataFrame) -> DataFrame:
    return first_per_key(
        answers_df, VISITOR_KEYS, list(map(desc, ("clock", "event_id", "user_consent")))
    )
