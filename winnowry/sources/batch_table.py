"""Parquet tables that are appended to or updated in incremental batches."""

from collections.abc import Callable, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.names import named
from winnowry.sources.versions import VersionedDirectory

BATCH_ID_COLUMN = "_batch"

_COMPACTION_TIERS = 3

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for upserts that keeps each key's row from the latest batch."""

    def merge(changes_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(named(name) for name in changes_df.columns if name not in keys)
        )
        latest_df = changes_df.groupBy(*keys).agg(
            F.max_by(value_struct, BATCH_ID_COLUMN).alias("_row")
        )
        return latest_df.select(*keys, "_row.*")

    return merge


def merge_coalesce_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for partial updates, keeping each column's latest non-null value."""

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(
            named(name), F.when(named(name).isNotNull(), F.col(BATCH_ID_COLUMN))
        ).alias(name)

    def merge(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*keys).agg(
            *(get_latest_non_null(c) for c in changes_df.columns if c not in keys)
        )

    return merge


def merge_sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for counters that sums each key's values across batches."""

    def merge(changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes_df.columns if name not in (*keys, BATCH_ID_COLUMN)
        ]
        sum_exprs = [F.sum(name).alias(name) for name in value_columns]
        return changes_df.groupBy(*keys).agg(
            *sum_exprs, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )

    return merge


class BatchTable:
    """A table stored as numbered batches of changes, which ``merge`` combines on read.

    The cost of writing a batch depends on the batch size, not the table size. Writes are idempotent
    by batch ID, which gives ``foreachBatch`` sinks exactly-once semantics. Every ``compact_every``
    batches, the merged state is saved as a snapshot for readers to start from.
    A table without a merge function is append-only and uses tiered compaction: ``compact_every``
    batches are rewritten as one segment, and that many segments as one segment in the next tier.
    This limits both read and write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: MergeFunction | None = None,
        compact_every: int = 64,
    ):
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._compact_every = compact_every
        self._batches = VersionedDirectory(spark, f"{folder}/batches")
        self._snapshots = VersionedDirectory(spark, f"{folder}/snapshots")
        tier_indices = range(0 if merge else _COMPACTION_TIERS)
        self._tiers = [
            self._batches,
            *(
                VersionedDirectory(spark, f"{folder}/tier-{i + 1}")
                for i in tier_indices
            ),
        ]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches.committed())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch with this ID has been committed."""
        return self._batches.is_committed(batch_id)

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch unless its ID is already committed. ``batch_id`` defaults to the next ID."""
        if batch_id is None:
            batch_id = self._batches.next_number()
        elif self.has_batch(batch_id):
            return
        with self._batches.publish(batch_id) as path:
            changes_df.withColumn(
                BATCH_ID_COLUMN, F.lit(batch_id).cast("long")
            ).write.parquet(path)
        if (batch_id + 1) % self._compact_every:
            return
        if self._merge:
            self.compact()
        for source_tier, target_tier in pairwise(self._tiers):
            segment_paths = self._in_use()[source_tier]
            if (
                source_tier is self._batches
                or len(segment_paths) >= self._compact_every
            ):
                with target_tier.publish(batch_id) as path:
                    self._spark.read.parquet(*segment_paths).write.parquet(path)

    def compact(self) -> None:
        """Save a snapshot of the merged state so that superseded rows are never read again."""
        if not self._is_compact():
            with self._snapshots.publish(self._batches.next_number() - 1) as path:
                self._merged().write.parquet(path)

    def changes(self) -> DataFrame:
        """Return the unmerged rows from the latest snapshot and all later batches."""
        paths = list(chain.from_iterable(self._in_use().values()))
        if not paths:
            raise FileNotFoundError(f"{self._folder} holds no finished batch")
        return self._spark.read.parquet(*paths)

    def superseded(self) -> list[str]:
        """Return the paths made obsolete by compaction."""
        active_by_dir = self._in_use().items()
        return [
            path
            for directory, active in active_by_dir
            for path in directory.committed().values()
            if path not in active
        ]

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        return self._merged().drop(BATCH_ID_COLUMN)

    def _in_use(self) -> dict[VersionedDirectory, list[str]]:
        """Return the active paths by directory. A path's version is the last batch ID it covers."""
        last_batch_id, snapshot_path = max(
            self._snapshots.committed().items(), default=(-1, None)
        )
        paths = {self._snapshots: [snapshot_path] if snapshot_path else []}
        for tier in reversed(self._tiers):
            newer_versions = {
                version: path
                for version, path in tier.committed().items()
                if version > last_batch_id
            }
            paths[tier], last_batch_id = list(newer_versions.values()), max(
                newer_versions, default=last_batch_id
            )
        return paths

    def _is_compact(self) -> bool:
        return self._snapshots.next_number() == self._batches.next_number()

    def _merged(self) -> DataFrame:
        if self._merge is None or self._is_compact():
            return self.changes()
        return self._merge(self.changes())
