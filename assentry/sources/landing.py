"""Read the landing area: JSON Lines files partitioned by arrival hour, ``datehour=VALUE/*.json``.

Files are read as text and parsed line by line. Spark's JSON reader would expand a line containing
an array into multiple events, and could not report which line was malformed.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import suppress
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from assentry.functions.columns import evaluate_once
from assentry.functions.json_text import extract_typed_fields
from assentry.schemas import EVENT_LINE_SCHEMA, RAW_EVENT_SCHEMA
from assentry.sources.hidden_files import (
    iter_files,
    read_hidden_files,
    stream_hidden_files,
)
from assentry.sources.location import Location
from assentry.sources.partitioned import batched_listing_conf
from assentry.workspace import materialize, add_package_to_worker_path

HOUR_PREFIX = "datehour="
EVENT_FILE_SUFFIX = ".json"

# Values of the ``form`` column, which classifies each parsed line.
BLANK = "blank"
MALFORMED = "malformed"
OBJECT = "object"

# By default, Spark ignores a file that is more than a week older than the newest.
_MAX_FILE_AGE = "36500d"
_GLOB_CHARACTERS = re.compile(r"[\\*?{}\[\]]")


def read_lines(
    spark: SparkSession, root: str, hours: Collection[str] | None = None
) -> DataFrame:
    """Read (path, line) rows from all files in the folders directly below ``root``.

    File names are treated literally, regardless of prefix. Folder names may be percent-encoded,
    as Spark writes them. If ``hours`` is given, only those partitions are listed.
    """
    return _read_lines_with_offsets(spark, root, hours).drop("block")


def list_landed_hours(spark: SparkSession, root: str) -> set[str]:
    """Return the hours that have a partition folder under ``root``."""
    return set(map(_parse_folder_hour, _list_hour_folders(Location(spark, root))))


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (path, line) rows as in ``read_lines``, processing each new file once."""
    location = Location(spark, root)
    lines = _read_visible_lines(
        spark,
        create_file_stream_reader(spark, files_per_batch),
        location,
        _escape_glob(str(location)),
    )
    lines = lines.union(stream_hidden_files(spark, location, EVENT_FILE_SUFFIX))
    return _with_decoded_folder(lines).drop("block")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read (path, line_no, line) rows, numbered from 1. Large files are still read in parallel."""
    lines = _read_lines_with_offsets(spark, root, hours=None)
    lines = materialize(lines.withColumn("position", monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("path").orderBy("block")
    lines_before = F.sum("lines").over(cumulative_window) - col("lines")
    blocks = (
        lines.groupBy("path", "block")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select("path", "block", (lines_before + 1 - col("first")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return lines.join(blocks, ["path", "block"]).select("path", line_no, "line")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return (path, bytes, modified) for all files in hour folders, including empty files.

    The listing runs on the executors.
    """

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            files = iter_files(uri, folder)
            if rows := [
                {"path": p, "bytes": f.size, "modified": f.mtime_ns} for p, f in files
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    location = Location(spark, root)
    uri = location.arrow_uri
    folders = pa.table({"folder": pa.array(_list_hour_folders(location), pa.string())})
    add_package_to_worker_path(spark)
    schema = "path string, bytes bigint, modified bigint"
    return _with_decoded_folder(
        spark.createDataFrame(folders).mapInArrow(list_folder_files, schema)
    )


def filter_hour_folder_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from files directly inside an hour folder and add that folder's ``datehour``."""
    path = col("path")
    is_one_folder_deep = path.contains("/") & (substring_index(path, "/", 2) == path)
    has_hour_partition = path.startswith(HOUR_PREFIX) & ~path.startswith(
        f"{HOUR_PREFIX}/"
    )
    return lines.filter(has_hour_partition & is_one_folder_deep).withColumn(
        "datehour", _extract_hour(path)
    )


def is_event_file() -> Column:
    return col("path").endswith(EVENT_FILE_SUFFIX)


def filter_event_file_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from ``datehour=VALUE/*.json`` files and add their ``datehour``."""
    return filter_hour_folder_lines(lines).filter(is_event_file())


def parse_lines(lines: DataFrame, schema: StructType = EVENT_LINE_SCHEMA) -> DataFrame:
    """Add each line's ``form`` and parsed ``schema`` fields, which are null for non-objects."""
    is_blank = col("line").rlike(r"\A\s*\z")
    form = when(isnotnull("_event"), OBJECT).when(is_blank, BLANK).otherwise(MALFORMED)
    parsed = lines.withColumn(
        "_event", evaluate_once(extract_typed_fields(col("line"), schema))
    )
    return parsed.select(*lines.columns, form.alias("form"), "_event.*")


def parse_raw_events(lines: DataFrame) -> DataFrame:
    """Parse each non-blank event file line into a raw event. Malformed lines yield null fields."""
    parsed = parse_lines(filter_event_file_lines(lines))
    return parsed.filter(col("form") != BLANK).select(*RAW_EVENT_SCHEMA.names)


def _read_lines_with_offsets(
    spark: SparkSession, root: str, hours: Collection[str] | None
) -> DataFrame:
    """Read (path, block, line) rows, where ``block`` is the start of the line's byte range."""
    location = Location(spark, root)
    folders = _list_hour_folders(location, hours)
    paths = (
        [str(location)]
        if hours is None
        else [f"{location}/{folder}" for folder in folders]
    )
    lines = _read_visible_lines(
        spark, spark.read, location, list(map(_escape_glob, paths))
    )
    if (hidden_lines := read_hidden_files(spark, location, folders)) is not None:
        lines = lines.union(hidden_lines)
    return _with_decoded_folder(lines)


def _list_hour_folders(
    root: Location, hours: Collection[str] | None = None
) -> list[str]:
    if not root.exists():
        raise FileNotFoundError(f"There is no landing area at {root}")
    folders = [name for name in root.names() if name.startswith(HOUR_PREFIX)]
    hour_filter = None if hours is None else set(hours)
    return [
        name
        for name in folders
        if hour_filter is None or _parse_folder_hour(name) in hour_filter
    ]


def _parse_folder_hour(folder: str) -> str:
    """Decode ``datehour`` from a folder name. Values with invalid percent-encoding are kept as is."""
    value = folder.removeprefix(HOUR_PREFIX)
    with suppress(UnicodeDecodeError):
        if not re.search("%(?![0-9A-Fa-f]{2})", value):
            return unquote(value, errors="strict").replace("/", "%2F")
    return value


def _read_visible_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    root: Location,
    paths: str | list[str],
) -> DataFrame:
    """Read the non-hidden files one folder below ``root`` with Spark's built-in text reader."""
    with batched_listing_conf(spark):
        lines = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    encoded_path = evaluate_once(substring_index("_metadata.file_path", "/", -2)).alias(
        "path"
    )
    return (
        lines.filter(~col("_metadata.file_name").contains(":"))
        .select(
            "_metadata.file_path", "_metadata.file_block_start", "value", encoded_path
        )
        .filter(col("file_path").endswith(concat(lit(f"{root.encoded_path}/"), "path")))
        .select(_percent_decode(col("path")), "file_block_start", "value")
        .toDF("path", "block", "line")
    )


def _with_decoded_folder(df: DataFrame) -> DataFrame:
    """Percent-decode the folder in ``path``, leaving the file name and encoded slashes unchanged."""
    path = col("path")
    folder = replace(
        _percent_decode(substring_index(path, "/", 1)), lit("/"), lit("%2F")
    )
    decoded_path = concat_ws("/", folder, substring_index(path, "/", -1))
    decoded_path = when(path.contains("%"), decoded_path).otherwise(path)
    return df.withColumn("path", evaluate_once(decoded_path))


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def _extract_hour(path: Column) -> Column:
    return substr(substring_index(path, "/", 1), lit(len(HOUR_PREFIX) + 1))


def _percent_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
