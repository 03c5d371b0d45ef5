"""Restore stored data to its arrival layout to replay history through file and streaming jobs."""

import itertools
import math
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    lit,
    regexp_replace,
    size,
    when,
)

from assentry.schemas import RAW_EVENT_SCHEMA
from assentry.sources.landing import (
    EVENT_FILE_SUFFIX,
    create_file_stream_reader,
    is_event_file,
)
from assentry.sources.location import Location
from assentry.workspace import get_max_parallelism, add_package_to_worker_path

_ROWS_PER_TASK = 2_000_000


def split_into_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split each file of (path, line_no, line) rows into chunks by appending an index to its path.

    Only one task can write a file, so chunking lets a very large file be restored in parallel.
    """
    chunk_index = floor((col("line_no") - 1) / lines_per_chunk)
    suffix = when(is_event_file(), EVENT_FILE_SUFFIX).otherwise("")
    return lines_df.withColumn("path", concat("path", lit("~"), chunk_index, suffix))


def unchunked_path() -> Column:
    """Return the original file path of a chunk created by ``split_into_chunks``."""
    return regexp_replace("path", r"~[^~]*\z", "")


def resolve_restore_path(path: str) -> str:
    """Sanitize a path for ``restore_files``, preventing traversal and keeping its file name."""
    *dir_names, name = path.split("/")
    encoded = [
        quote(dir_name, safe="=").replace(".", "%2E") or "%" for dir_name in dir_names
    ]
    return "/".join([*encoded, name if name.strip(".") else f"%{name}"])


def restore_files(lines_df: DataFrame, root: str) -> None:
    """Write (path, line_no, line) rows back out as text files under ``root``.

    Spark's writers cannot set file names, so each task streams its files out directly. Files are
    written under a temporary name and renamed when complete, which makes task retries safe. A
    single row with a null line represents an empty file.
    """
    root_dir = Location(lines_df.sparkSession, root)
    root_dir.make_folder()
    uri = root_dir.arrow_uri
    add_package_to_worker_path(lines_df.sparkSession)

    def iter_text_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield (path, text) for each block of consecutive lines from the same file."""
        for batch in batches:
            paths = pc.run_end_encode(batch["path"])
            offsets = pa.array([0, *paths.run_ends.to_pylist()], pa.int32())
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), "\n"
            )
            yield from zip(
                paths.values.to_pylist(), (text.as_buffer() for text in texts)
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        for path, blocks in itertools.groupby(
            iter_text_blocks(batches), key=lambda block: block[0]
        ):
            target_path = f"{root_path}/{resolve_restore_path(path)}"
            temp_path = f"{root_path}/.{uuid.uuid4().hex}"
            fs.create_dir(target_path.rpartition("/")[0])
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
                for _, text in blocks:
                    stream.writelines([] if text is None else [text, b"\n"])
            fs.move(temp_path, target_path)
        yield from ()

    (
        lines_df.repartition(get_max_parallelism(lines_df.sparkSession), "path")
        .sortWithinPartitions("path", "line_no")
        .select("path", "line")
        .mapInArrow(write_files, "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )


class Replay:
    """Replays stored raw events as a stream, split into parts by arrival hour range.

    This bounds a streaming job's state to one part instead of the full history. The target is
    ``min_parts`` parts, or more if a task would otherwise get over two million rows at a time.
    Each iteration moves the next part into the source directory and yields the stream.
    """

    def __init__(self, raw_df: DataFrame, folder: str, min_parts: int = 2):
        self._spark = raw_df.sparkSession
        self._waiting = f"{folder}/waiting"
        self._released = f"{folder}/released"
        if not Location(self._spark, self._waiting).holds("_SUCCESS"):
            rows_per_hour = dict(raw_df.groupBy("datehour").count().collect())
            required_parts = math.ceil(
                sum(rows_per_hour.values())
                / (_ROWS_PER_TASK * get_max_parallelism(self._spark))
            )
            range_starts = lit(
                _compute_range_starts(rows_per_hour, max(min_parts, required_parts))
            )
            preceding_starts = F.filter(
                range_starts, lambda start: start <= col("datehour")
            )
            parts_df = raw_df.withColumn(
                "part", format_string("%06d", size(preceding_starts))
            )
            parts_df.write.mode("overwrite").partitionBy("part").parquet(self._waiting)

    def __iter__(self) -> Iterator[DataFrame]:
        source_dir = Location(self._spark, self._released)
        source_dir.make_folder()
        stream_df = stream_raw_events(self._spark, self._released)
        if source_dir.names():
            yield stream_df
        for name in sorted(Location(self._spark, self._waiting).names()):
            if name.startswith("part="):
                target = Location(
                    self._spark, f"{self._released}/{name.replace('=', '-')}"
                )
                Location(self._spark, f"{self._waiting}/{name}").move_to(target)
                yield stream_df


def stream_raw_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from Parquet files discovered recursively under ``folder``."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(RAW_EVENT_SCHEMA)
    return reader.parquet(folder, recursiveFileLookup=True)


def _compute_range_starts(
    rows_per_hour: Mapping[str, int], num_parts: int
) -> list[str]:
    """Return the first hour of each of up to ``num_parts`` ranges with similar row counts."""
    total_rows = sum(rows_per_hour.values())
    cumulative_rows = 0
    range_starts = {}
    for hour, row_count in sorted(rows_per_hour.items()):
        range_starts.setdefault(num_parts * cumulative_rows // total_rows, hour)
        cumulative_rows += row_count
    return list(range_starts.values())
