"""Pack documents into training sequences using best-fit decreasing with optimality certificates.

Only documents longer than a sequence are split. The pieces are randomly assigned to partitions of
bounded size, which are packed independently. A partition whose sequence count equals its lower bound
is provably optimal and final. Partially filled sequences from the other partitions are reshuffled
and repacked, and the new packing is kept only where it uses fewer sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.bins import best_fit_decreasing, lower_bound
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.texts import iter_batch_slices
from winnowry.llm.tokenizing import broadcast_encoder
from winnowry.operators.arrays import limit_arrow_batch_size
from winnowry.operators.partitioning import (
    repartition_by_keys,
    repartition_if_few_files,
)
from winnowry.workspace import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENTS_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_full boolean,"
    " partition long, sequences_before long, sequences long, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces and the optimality certificates for each partition and round.

    ``certificates`` has ``exchange`` (0 for the initial packing), ``partition``,
    ``sequences_before``, ``sequences`` and ``lower_bound``.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_id``, and split long documents.

    Each piece has ``doc_id``, its index ``piece``, ``start``, ``length`` and ``token_ids`` as
    little-endian uint32 values. Every piece after a document's first holds ``capacity`` ids.

    A null or empty text yields only ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. Every
    row produces its own pieces, including duplicates and null ids. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = get_encoder().encode(batch["text"].fill_null(""))
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
        full_pieces = counts // capacity
        first_length = counts % capacity + 1
        doc_index = ragged.parent_indices(full_pieces + 1)
        piece_index = ragged.concat_ranges(0, full_pieces + 1)
        length = np.where(piece_index == 0, first_length[doc_index], capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": first_length[doc_index] + piece_index * capacity - length,
                "length": length,
                "token_ids": ragged.to_binary(ids, ragged.lengths_to_bounds(length)),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[rows])
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text"))
    return repartition_if_few_files(texts.toDF("doc_id", "text")).mapInArrow(
        split_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_size: int = 50_000,
    exchanges: int = 3,
) -> PackingResult:
    """Pack pieces into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0. Each task packs about ``partition_size``
    pieces. Repacking repeats until the sequence count stops falling, at most ``exchanges`` times.
    It uses only the lengths; other columns are joined back at the end, and the added columns
    replace any of the same name. Each row is placed once, so duplicates get separate placements.
    Pieces of equal length are packed in input order. A ``length`` outside 1 to ``capacity`` raises
    an error, and empty input returns an empty result.
    """
    length = F.col("length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"every length must be from 1 to {capacity}")
    )
    items = materialize(
        alias_passthrough_columns(
            pieces, length=validated_length, item=F.monotonically_increasing_id()
        )
    )
    singletons = items.withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    is_short = F.col("length") < capacity

    pending = singletons.filter(is_short).select(
        "item", "length", "sequence_id", "offset"
    )
    n_pending = pending.count()
    finalized = []
    certificates = []
    for iteration in range(exchanges + 1):
        n_partitions = max(1, -(-n_pending // partition_size))
        repacked = materialize(_repack(pending, capacity, n_partitions, iteration))
        needs_repack = (F.col("sequences") > F.col("lower_bound")) & ~F.col("is_full")
        finalized.append(repacked.filter(~needs_repack).select(pending.columns))
        pending = repacked.filter(needs_repack).select(pending.columns)
        partition_stats = repacked.select(
            "partition", "sequences_before", "sequences", "lower_bound"
        )
        certificates.append(
            partition_stats.distinct().select(F.lit(iteration).alias("exchange"), "*")
        )
        any_improved = F.bool_or(F.col("sequences") < F.col("sequences_before"))
        n_pending, improved = repacked.agg(
            F.count_if(needs_repack), any_improved
        ).first()
        if not n_pending or not improved or n_partitions == 1:
            break

    placements = reduce(DataFrame.union, finalized, pending).drop("length")
    packed = singletons.filter(~is_short).unionByName(
        items.filter(is_short).join(placements, "item")
    )
    return PackingResult(
        restore_passthrough_columns(pieces, packed, "sequence_id", "offset"),
        reduce(DataFrame.union, certificates),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence: its ``token_ids``, plus the ``doc_ids`` and ``offsets``
    of its pieces for masking cross-document attention.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _repack(
    items: DataFrame, capacity: int, n_partitions: int, iteration: int
) -> DataFrame:
    """Hash-partition the pieces by sequence and repack each partition."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        item_ids, lengths, sequence_ids, offsets, partition_ids = (
            c.to_numpy() for c in partition.columns
        )
        first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        n_sequences_before = len(np.unique(sequence_ids))
        if len(np.unique(first_item_indices)) < n_sequences_before:
            sequence_ids = item_ids[first_item_indices]
            offsets = new_offsets
        unique_sequence_ids, inverse = np.unique(sequence_ids, return_inverse=True)
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "is_full": (np.bincount(inverse, lengths) == capacity)[inverse],
                "partition": partition_ids,
                "sequences_before": np.full(len(item_ids), n_sequences_before),
                "sequences": np.full(len(item_ids), len(unique_sequence_ids)),
                "lower_bound": np.full(len(item_ids), lower_bound(lengths, capacity)),
            }
        )

    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_partitions)
    )
    partitioned = repartition_by_keys(
        items.withColumn("partition", partition_id), "partition"
    )
    return partitioned.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENTS_SCHEMA
    )
