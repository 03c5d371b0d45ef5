"""Marker file and directory operations on any Hadoop-compatible file system. No row data I/O."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(uri)
        self._files = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        """Return the fully qualified path, with scheme and host, for Spark readers and writers."""
        return self._path.toString()

    @property
    def arrow_uri(self) -> str:
        """The percent-encoded URI, with Hadoop's ``s3a`` scheme mapped to Arrow's ``s3``."""
        return re.sub("^s3a:", "s3:", self._path.toUri().toASCIIString())

    @property
    def encoded_path(self) -> str:
        """The path component of the URI, without a trailing slash."""
        return self._path.toUri().getRawPath().rstrip("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """List the names of this directory's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def file_sizes(self, subdir: str, glob: str) -> dict[str, int]:
        """Map file name to size in bytes for the files in ``subdir`` that match ``glob``."""
        path = self._path.suffix(f"/{subdir}")
        statuses = self._files.listStatus(path, self._hadoop.GlobFilter(glob))
        files = [
            status
            for status in statuses
            if status.isFile() and not status.getPath().equals(path)
        ]
        return {status.getPath().getName(): status.getLen() for status in files}

    def holds(self, name: str) -> bool:
        """Return whether this directory contains an entry called ``name``."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def read_text(self) -> str:
        """Read a small marker file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small marker file."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a temporary directory just created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._path)
