"""File system operations not covered by DataFrame readers and writers.

The driver uses the session's Hadoop file systems. Python tasks cannot access those, so they open
the same paths through PyArrow.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing

import pyarrow
import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A temporary directory, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the non-empty files at or under a path or glob, skipping hidden entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def walk(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                yield from walk(
                    s for s in children if not _is_hidden(s.getPath().getName())
                )
            elif status.getLen():
                yield status.getPath().toString()

    return walk(fs.globStatus(hadoop_path) or ())


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def open_in_task(uri: str) -> pyarrow.NativeFile:
    """Open a fully qualified URI for random access from inside a task."""
    fs, path = _resolve_arrow_path(uri)
    return fs.open_input_file(path)


def write_in_task(uri: str, content: bytes) -> None:
    """Write a single file from inside a task.

    The content is written to a hidden temporary file and then renamed, so a failed or retried task
    never exposes a partial file to readers.
    """
    fs, path = _resolve_arrow_path(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
