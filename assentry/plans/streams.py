"""Plans that replay a dataset through streaming jobs in hour order, restarting between chunks."""

from pyspark.sql import DataFrame, SparkSession

from assentry.sources.dataset import restore_landed_files, raw_events
from assentry.sources.landing import parse_raw_events, stream_lines
from assentry.sources.replay import Replay
from assentry.streaming.job import StreamJob
from assentry.streaming.rates import SlidingConsentRateStream
from assentry.streaming.tables import (
    CleanEventStream,
    HourlyMetricsStream,
    RawTableStream,
)
from assentry.streaming.visitors import AskAnswerStream, SessionStream, WithdrawalStream
from assentry.workspace import create_temp_folder


def stream_load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed file to the raw table exactly once."""
    raw = parse_raw_events(stream_lines(spark, restore_landed_files(spark, data_dir)))
    return _create_job(RawTableStream, spark).replay([raw])


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flattened events, deduplicated by hour and id."""
    return _create_job(CleanEventStream, spark).replay(_create_replay(spark, data_dir))


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly metrics with each micro-batch."""
    return _create_job(HourlyMetricsStream, spark).replay(
        _create_replay(spark, data_dir)
    )


def stream_sliding_consent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's acceptance rate over a one-hour window sliding every 15 minutes."""
    return _create_job(SlidingConsentRateStream, spark).replay(
        _create_replay(spark, data_dir)
    )


def stream_consent_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a withdrawal notice when a visitor who had accepted responds again without consent."""
    return _create_job(WithdrawalStream, spark).replay(_create_replay(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream. Late events can extend or merge sessions."""
    return _create_job(SessionStream, spark).replay(_create_replay(spark, data_dir))


def stream_ask_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each prompt to its response within 30 minutes, or mark it as unanswered."""
    return _create_job(AskAnswerStream, spark).replay(_create_replay(spark, data_dir))


def _create_job(job: type[StreamJob], spark: SparkSession) -> StreamJob:
    folder = create_temp_folder(spark, "stream")
    return job(spark, f"{folder}/table", f"{folder}/checkpoint")


def _create_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(raw_events(spark, data_dir), create_temp_folder(spark, "replay"))
