"""Read zip archives of hourly partition folders and extract them on the executors."""

import io
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, split

from assentry.operators.lookup import broadcast_if_small
from assentry.sources.landing import EVENT_FILE_SUFFIX, HOUR_PREFIX
from assentry.workspace import materialize

_CHUNK_BYTES = 1 << 20
_CHUNK_COLUMNS = ("archive_name", "path", "text", "error")


class ExtractedArchives(NamedTuple):
    """(path, line) rows from readable archives and (archive_name, error) rows for corrupt ones."""

    lines: DataFrame
    unreadable: DataFrame


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read (archive_name, content) from a zip file, all zips under a folder, or a Parquet table."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("archive_name", "content")
    files = spark.read.load(
        location, format="binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive_name"), "content")


def unpack(archives: DataFrame) -> ExtractedArchives:
    """Extract the event files from each archive. A corrupt archive is skipped entirely.

    Members are decompressed once, in chunks of about 1 MB that are then materialized. No member
    has to fit in memory, and the lines of one large archive can be parsed by many tasks.
    """
    event_file_pattern = re.compile(
        f"{HOUR_PREFIX}[^/]+/[^/]*{re.escape(EVENT_FILE_SUFFIX)}"
    )

    # Nested helpers are serialized with the task, so executors do not need this package installed.
    def read_text_chunks(content: bytes) -> Iterator[tuple[str, str]]:
        """Yield (path, text) chunks of event files. Other members are read to detect corruption."""
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as stream:
                if event_file_pattern.fullmatch(member.filename):
                    reader = io.TextIOWrapper(stream, "utf-8-sig", "replace", "\n")
                    while chunk := reader.read(_CHUNK_BYTES) + reader.readline():
                        yield member.filename, chunk.removesuffix("\n")
                while stream.read(_CHUNK_BYTES):
                    pass

    def iter_chunk_rows(archive_name: str, content: bytes) -> Iterator[tuple]:
        try:
            for path, text in read_text_chunks(content):
                yield archive_name, path, text, None
        except MemoryError:
            raise
        except Exception as error:
            # Corruption can raise almost any exception type, depending on where it occurs.
            yield archive_name, None, "", f"{type(error).__name__}: {error}"

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, pa.string()) for values in zip(*rows)]
        return pa.record_batch(columns, names=_CHUNK_COLUMNS)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for archive_name, content in zip(batch["archive_name"], batch["content"]):
                for row in iter_chunk_rows(archive_name.as_py(), content.as_py()):
                    buffer.append(row)
                    buffer_size += sum(len(value or "") for value in row)
                    if buffer_size >= _CHUNK_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    schema = ", ".join(f"{name} string" for name in _CHUNK_COLUMNS)
    chunks = materialize(
        archives.select("archive_name", "content").mapInArrow(decompress, schema)
    )
    unreadable = chunks.filter(isnotnull("error")).select("archive_name", "error")
    valid_chunks = chunks.join(
        broadcast_if_small(unreadable.drop("error")), "archive_name", "anti"
    )
    lines = valid_chunks.select("path", explode(split("text", "\n")).alias("line"))
    return ExtractedArchives(lines, unreadable)
