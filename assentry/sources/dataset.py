"""Read datasets: folders of Parquet tables, each a file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from assentry.functions.columns import evaluate_once
from assentry.sources.landing import read_lines
from assentry.sources.replay import split_into_chunks, restore_files, unchunked_path
from assentry.workspace import create_temp_folder, session_settings

_DISABLE_PARTITION_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}
_LINES_PER_PIECE = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using the schema stored in its files."""
    return read_parquet(spark, table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw events, with one row per event delivery."""
    return read_table(spark, data_dir, "raw_events")


def restore_landed_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the landed files from the dataset's ``event_lines`` table and return their folder.

    Very long files are split into multiple chunks.
    """
    root = create_temp_folder(spark, "landing")
    restore_files(
        split_into_chunks(read_table(spark, data_dir, "event_lines"), _LINES_PER_PIECE),
        root,
    )
    return root


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed files and read them as (path, line) rows with their original paths."""
    lines = read_lines(spark, restore_landed_files(spark, data_dir))
    return lines.withColumn("path", evaluate_once(unchunked_path()))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, keeping any partition values as strings."""
    with session_settings(spark, _DISABLE_PARTITION_INFERENCE_CONF):
        return spark.read.parquet(path)
