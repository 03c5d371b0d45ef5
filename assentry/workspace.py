"""Helpers for the shared working directory and temporary session config overrides."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assentry.sources.location import Location

# Shuffle files are no longer needed once a result has been materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="assentry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named subdirectory of the shared directory."""
    temp_dir = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, temp_dir).make_folder()
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so the result survives executor loss.

    Downstream steps see the table's actual size, so Spark broadcasts it only when it is small.
    The temporary directory is removed when the application exits.
    """
    return _materialise_to_parquet(rows)[0]


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but remove the temporary directory when the block exits."""
    materialized_df, temp_dir = _materialise_to_parquet(rows)
    try:
        yield materialized_df
    finally:
        temp_dir.remove()


def _materialise_to_parquet(rows: DataFrame) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    temp_dir = Location(spark, create_temp_folder(spark, "intermediate"))
    temp_dir.remove_on_exit()
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{temp_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows"), temp_dir


def checkpoint(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Truncate lineage between iterations with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the task count for a step that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is enough on one machine. On a cluster, install the package or pass it with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
