"""Read landed files that Spark's readers skip, using Arrow on the executors.

Spark treats names starting with ``_`` or ``.`` as marker files and cannot open names containing a
colon. Collectors do use such names, so these files are listed separately. As with regular files,
large ones are split into byte ranges and read in parallel.
"""

import io
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from assentry.sources.location import Location
from assentry.workspace import add_package_to_worker_path

# File names that Spark skips or cannot open, as a Hadoop glob and as a regular expression.
_HIDDEN_GLOB = "{[_.]*,*:*,*._COPYING_}"
_HIDDEN = re.compile(r"\A[_.]|:|\._COPYING_\Z")

_LINE_SCHEMA = "path string, block bigint, line string"
_RANGE_BYTES = 128 << 20
_BATCH_BYTES = 1 << 20
_LISTING_THREADS = 16


def read_hidden_files(
    spark: SparkSession, root: Location, folders: Sequence[str]
) -> DataFrame | None:
    """Read (path, block, line) rows from the hidden files in the given folders under ``root``.

    ``block`` is the start offset of the line's byte range. Return None if there is nothing to read.
    """

    def list_file_sizes(folder: str) -> list[tuple[str, int]]:
        sizes = root.file_sizes(folder, _HIDDEN_GLOB)
        return [(f"{folder}/{name}", size) for name, size in sizes.items()]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(uri, **split)

    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        splits = _split_byte_ranges(
            entry for sizes in pool.map(list_file_sizes, folders) for entry in sizes
        )
    if not splits:
        return None
    uri = root.arrow_uri
    num_partitions = min(len(splits), spark.sparkContext.defaultParallelism)
    add_package_to_worker_path(spark)
    splits = spark.createDataFrame(pa.Table.from_pylist(splits))
    return splits.repartition(num_partitions).mapInArrow(read_splits, _LINE_SCHEMA)


def stream_hidden_files(spark: SparkSession, root: Location, suffix: str) -> DataFrame:
    """Stream (path, block, line) from hidden files ending in ``suffix`` one folder below ``root``."""
    add_package_to_worker_path(spark)
    spark.dataSource.register(HiddenFilesDataSource)
    return spark.readStream.format(HiddenFilesDataSource.name()).load(
        uri=root.arrow_uri, suffix=suffix
    )


def iter_files(uri: str, folder: str = "") -> Iterator[tuple[str, FileInfo]]:
    """Yield (relative path, info) for files one folder below ``uri``, or only in ``folder``."""
    fs, root_path = FileSystem.from_uri(uri)
    selector = FileSelector(
        f"{root_path}/{folder}", allow_not_found=True, recursive=not folder
    )
    for info in fs.get_file_info(selector):
        path = info.path[len(root_path) :].lstrip("/")
        if info.is_file and path.count("/") == 1:
            yield path, info


class HiddenFilesDataSource(DataSource):
    """A streaming source whose offset maps each existing hidden file to its size."""

    def schema(self) -> str:
        return _LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _HiddenFilesStreamReader(self.options["uri"], self.options["suffix"])


class _HiddenFilesStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, suffix: str):
        self._uri, self._suffix = uri, suffix

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {
            path: info.size
            for path, info in sorted(iter_files(self._uri))
            if path.endswith(self._suffix) and _HIDDEN.search(info.base_name)
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        splits = _split_byte_ranges(
            (path, size) for path, size in end.items() if not start.get(path)
        )
        return [InputPartition(split) for split in splits or [None]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            yield from _read_range(self._uri, **partition.value)


def _split_byte_ranges(file_sizes: Iterable[tuple[str, int]]) -> list[dict]:
    return [
        {"path": path, "start": start, "end": start + _RANGE_BYTES}
        for path, size in file_sizes
        for start in range(0, size, _RANGE_BYTES)
    ]


def _read_range(uri: str, path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of the lines that begin within the byte range [start, end)."""
    fs, root_path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        fs.open_input_file(f"{root_path}/{path}"), _BATCH_BYTES
    ) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        while (offset := stream.tell()) < end and (
            data := stream.read(min(end - offset, _BATCH_BYTES))
        ):
            data += b"" if data.endswith(b"\n") else stream.readline()
            text = data.decode("utf-8" if offset else "utf-8-sig", "replace")
            lines = text.removesuffix("\n").split("\n")
            source_columns = {
                "path": [path] * len(lines),
                "block": [start] * len(lines),
            }
            yield pa.record_batch({**source_columns, "line": lines})
