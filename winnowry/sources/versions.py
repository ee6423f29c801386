"""Versioned output directories with atomic commits."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from winnowry import filesystem


class VersionedDirectory:
    """A directory of numbered versions that exposes only committed versions to readers.

    Each write attempt uses its own subdirectory and commits by creating an empty marker file.
    Nothing is renamed or deleted, so this is safe on object stores, and an interrupted run
    leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory.rstrip("/")
        self._markers = f"{self._folder}/_committed"

    def committed(self) -> dict[int, str]:
        """Return a mapping of committed version numbers to paths, in ascending order."""
        names = filesystem.list_names(self._spark, self._markers)
        return {int(name.partition("-")[0]): f"{self._folder}/{name}" for name in names}

    def is_committed(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return (
            filesystem.count_matches(self._spark, f"{self._markers}/{version:010d}-*")
            > 0
        )

    def next_number(self) -> int:
        """Return the version number after the latest committed one, or 0 if there is none."""
        return max(self.committed(), default=-1) + 1

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"{self._folder} holds no finished version")
        return committed[max(committed)]

    def superseded(self) -> list[str]:
        """Return the paths of all committed versions except the latest."""
        return list(self.committed().values())[:-1]

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version."""
        return self._spark.read.parquet(f"{self.latest()}/{table_name}")

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        version = self.next_number() if version is None else version
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self._folder}/{name}"
        filesystem.touch(self._spark, f"{self._markers}/{name}")

    def publish_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish Parquet tables as one new version and return DataFrames backed by its files."""
        with self.publish() as path:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")
        return {
            name: self._spark.read.schema(df.schema).parquet(f"{path}/{name}")
            for name, df in tables.items()
        }
