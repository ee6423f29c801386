"""Exact corpus-wide n-gram counts, joined back to the texts that contain them.

Joining one row per token with a count table shuffles many times the corpus size and skews on
frequent keys such as "the". Instead, the corpus is split into blocks of a few megabytes. Each block
pre-aggregates its keys and sends the partial counts to the shard that owns each key's hash range.
The shard sums them and returns only the totals, in the order it received the keys. This avoids hot
keys, shuffles about nine bytes per key, and limits each task to one block or shard in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.texts import iter_batch_slices
from winnowry.operators.arrays import limit_arrow_batch_size
from winnowry.operators.partitioning import repartition_by_keys, get_parallelism
from winnowry.workspace import materialize

BLOCK_BYTES = 4 << 20

_PARTIAL_COUNTS_SCHEMA = (
    "block long, shard int, keys binary, counts binary, large binary"
)
_TOTAL_COUNTS_SCHEMA = "block long, shard int, counts binary, large binary, shard_keys long, shard_total long"
_SHARDS_PER_TASK = 2
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class KeyTotals:
    """Materialized corpus-wide totals for the keys of each block."""

    answers: DataFrame

    def summary(self) -> tuple[int, int]:
        """Return the number of keys with a positive total and the sum of all totals."""
        n_distinct, total = self.answers.agg(
            F.sum("shard_keys"), F.sum("shard_total")
        ).first()
        return n_distinct or 0, total or 0


class TextBlocks:
    """The rows of a DataFrame with a ``text`` column, materialized as compressed blocks."""

    def __init__(self, df: DataFrame, block_bytes: int = BLOCK_BYTES):
        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], block_bytes):
                    yield pa.record_batch({"content": [_compress(batch[row_slice])]})

        limit_arrow_batch_size(df.sparkSession)
        blocks = df.mapInArrow(split_into_blocks, "content binary")
        self._blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        self._shards = max(
            self._blocks.count(), _SHARDS_PER_TASK * get_parallelism(df.sparkSession)
        )

    def tally(
        self, count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> KeyTotals:
        """Sum key counts across all blocks.

        ``count_fn`` must return a block's distinct keys in ascending order, and their counts.
        """
        n_shards = self._shards

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield _partition_counts(
                        block_id, *count_fn(_decompress(content)), n_shards
                    )

        partial_counts = repartition_by_keys(
            self._blocks.mapInArrow(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA),
            "shard",
        )
        return KeyTotals(
            materialize(
                partial_counts.groupBy("shard").applyInArrow(
                    _aggregate_shard_counts, _TOTAL_COUNTS_SCHEMA
                )
            )
        )

    def map(
        self,
        func: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
        key_totals: Sequence[KeyTotals],
        schema: str,
    ) -> DataFrame:
        """Call ``func(block, totals)`` on each block.

        ``totals`` has one array per entry of ``key_totals``, holding the corpus-wide counts of the
        block's keys in ascending key order.
        """
        n_parts = len(key_totals)

        def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            block_totals = block_totals.sort_by("shard")
            part_ids = block_totals["part"].to_numpy()
            totals = [
                _decode_counts(block_totals.filter(part_ids == part_id))
                for part_id in range(n_parts)
            ]
            return func(_decompress(block["content"][0]), totals)

        tagged_totals = (
            totals.answers.select(
                "block", "shard", "counts", "large", F.lit(part_id).alias("part")
            )
            for part_id, totals in enumerate(key_totals)
        )
        grouped_totals = repartition_by_keys(
            reduce(DataFrame.union, tagged_totals), "block"
        ).groupBy("block")
        grouped_blocks = repartition_by_keys(self._blocks, "block").groupBy("block")
        return grouped_blocks.cogroup(grouped_totals).applyInArrow(
            process_block, schema
        )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(content: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as single bytes, marking the rare overflows and storing them in ``large``."""
    is_overflow = counts >= _OVERFLOW_MARKER
    return {
        "counts": ragged.to_binary(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": ragged.to_binary(
            counts[is_overflow], ragged.lengths_to_bounds(is_overflow)[bounds]
        ),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = ragged.from_binary(table["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = ragged.from_binary(table["large"], np.int64)[0]
    return counts


def _partition_counts(
    block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_shards: int
):
    shard_ids = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]],
            "keys": ragged.to_binary(keys, bounds),
            **_encode_counts(counts, bounds),
        }
    )


def _aggregate_shard_counts(messages: pa.Table) -> pa.Table:
    keys, bounds = ragged.from_binary(messages["keys"], np.uint64)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, _decode_counts(messages)).astype(np.int64)
    is_first_row = np.arange(len(messages)) == 0
    return pa.table(
        {
            "block": messages["block"],
            "shard": messages["shard"],
            **_encode_counts(totals[inverse], bounds),
            "shard_keys": is_first_row * np.int64(np.count_nonzero(totals)),
            "shard_total": is_first_row * totals.sum(),
        }
    )
