"""Batch search over an inverted index that is sharded by sentence ID range.

The number of hits, and even of (search, shard) pairs, scales with the search log size times the
corpus size, so neither is shuffled. Each shard of postings and each block of searches is serialized
into one row. A task matches the blocks against a region of consecutive shards, one pair at a time,
and emits one summary per search. There is one region per core, and more only if the serialized
shards would not fit in a task's memory.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div, index_range
from winnowry.functions.text import idf
from winnowry.operators.arrays import limit_arrow_batch_size
from winnowry.operators.index import InvertedIndex
from winnowry.operators.joins import lookup
from winnowry.workspace import materialize

Summarizer = Callable[[pa.RecordBatch], pa.RecordBatch]

_POSTINGS_PER_SHARD = 2_000_000
_SHARDS_PER_REGION = 32
_TERMS_PER_BLOCK = 250_000
_CANDIDATES_PER_PASS = 250_000


def summarize_hits(
    index: InvertedIndex,
    wanted: DataFrame,
    summarize: Summarizer,
    merge: Summarizer,
    schema: str,
) -> DataFrame:
    """Find and summarize the sentences that contain every term of a search.

    ``wanted`` lists the search terms as ``search_id, term`` rows.

    ``summarize`` receives all hits for a subset of searches in one shard, grouped by search and in
    corpus order. A hit has ``search_id`` and every posting column except ``term``. If the postings
    have ``tf``, it is replaced by ``score``, the summed TF-IDF of the search's terms. ``merge``
    receives the summaries of adjacent shards in the same order, and must return the summary that a
    single combined shard would produce.
    """
    postings = materialize(index.postings)
    shards, n_regions = _shards(postings)
    blocks = (
        _build_search_blocks(wanted, postings, index.n_sentences)
        .withColumn(
            "region", F.explode(index_range(F.lit(n_regions)).cast("array<int>"))
        )
        .repartitionById(n_regions, "region")
    )

    def search_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in batch.to_pylist())
        for _, adjacent_pairs in groupby(pairs, itemgetter("block", "stretch")):
            merged = []
            for pair in adjacent_pairs:
                hits = _Shard(_deserialize_batch(pair["postings"])).hits(
                    _deserialize_batch(pair["searches"])
                )
                if summaries := [*map(summarize, filter(len, hits))]:
                    merged = [
                        merge(
                            pa.concat_batches(merged + summaries).sort_by("search_id")
                        )
                    ]
            yield from merged

    limit_arrow_batch_size(postings.sparkSession)
    return blocks.join(shards.hint("merge"), "region").mapInArrow(search_region, schema)


def _shards(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return the serialized shards, sorted with one ``region`` per partition, and the region count.

    Consecutively numbered shards share a ``stretch`` value (gaps and islands).
    """
    n_postings, min_id, max_id = postings.agg(
        F.count("*"), F.min("sent_id"), F.max("sent_id")
    ).first()
    min_id, max_id = min_id or 0, max_id or 0
    n_cores = postings.sparkSession.sparkContext.defaultParallelism
    n_regions = max(
        math.ceil(n_postings / _POSTINGS_PER_SHARD / _SHARDS_PER_REGION), n_cores
    )
    shards_per_region = math.ceil(n_postings / n_regions / _POSTINGS_PER_SHARD) or 1
    n_shards = n_regions * shards_per_region
    sentences_per_shard = (max_id - min_id) // n_shards + 1
    sharded = postings.withColumn(
        "shard", div(F.col("sent_id") - min_id, sentences_per_shard)
    )
    sorted_shards = (
        _serialize_partitions(sharded, "shard", n_shards, "postings")
        .withColumn("region", div(F.col("shard"), shards_per_region).cast("int"))
        .repartitionById(n_regions, "region")
        .sortWithinPartitions("region", "shard")
        .withColumn("stretch", F.col("shard") - F.monotonically_increasing_id())
    )
    return sorted_shards.drop("shard"), n_regions


def _build_search_blocks(
    wanted: DataFrame, postings: DataFrame, n_sentences: int
) -> DataFrame:
    """Serialize ``searches`` by ``block``, with ``terms`` in ascending document frequency order."""
    n_blocks = math.ceil(wanted.count() / _TERMS_PER_BLOCK) or 1
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("df"))
    term_weight = F.struct("df", "term", idf(n_sentences, F.col("df")).alias("idf"))
    idfs = (
        F.col("weights.idf")
        if "tf" in postings.columns
        else F.array().cast("array<double>")
    )
    searches = (
        lookup(wanted, doc_freqs, ["term"], "left")
        .fillna(0, ["df"])
        .groupBy("search_id")
        .agg(F.sort_array(F.collect_list(term_weight)).alias("weights"))
        .filter(F.col("weights")[0]["df"] > 0)
        .select(
            F.pmod(F.xxhash64("search_id"), F.lit(n_blocks)).alias("block"),
            "search_id",
            F.col("weights.term").alias("terms"),
            idfs.alias("idfs"),
        )
    )
    return _serialize_partitions(searches, "block", n_blocks, "searches")


def _serialize_partitions(
    df: DataFrame, key: str, n_partitions: int, name: str
) -> DataFrame:
    """Repartition by ``key`` and serialize each partition into one binary value in column ``name``.

    ``key`` is used as the partition ID and must be less than ``n_partitions``.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty := [*filter(len, batches)]):
            return
        table = pa.Table.from_batches(non_empty).drop_columns(key)
        if "term" in table.column_names:
            terms = table["term"].dictionary_encode()
            table = table.drop_columns("term").append_column("term", terms)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())
        yield pa.record_batch(
            {key: non_empty[0][key][:1], name: [sink.getvalue().to_pybytes()]}
        )

    partitioned = df.repartitionById(n_partitions, F.col(key).cast("int"))
    return partitioned.mapInArrow(serialize, f"{key} bigint, {name} binary")


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    return pa.concat_batches(list(pa.ipc.open_stream(payload)))


class _Shard:
    """In-memory postings, sorted by a composite integer key of term index and sentence index."""

    def __init__(self, postings: pa.RecordBatch):
        terms = postings["term"]
        sent_ids, sent_idx = np.unique(
            postings["sent_id"].to_numpy(), return_inverse=True
        )
        self._terms = terms.dictionary
        self._n_sentences = len(sent_ids)
        keys = terms.indices.to_numpy().astype(np.int64) * self._n_sentences + sent_idx
        order = np.argsort(keys)
        self._keys = keys[order]
        self._postings = postings.drop_columns("term").take(order)
        self._tf = (
            self._postings["tf"].to_numpy() if "tf" in postings.schema.names else None
        )

    def hits(self, searches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield hits per chunk of searches, using each first term's postings as candidates."""
        term_ids = pc.index_in(searches["terms"].flatten(), self._terms).fill_null(
            len(self._terms)
        )
        term_keys = term_ids.to_numpy().astype(np.int64) * self._n_sentences
        term_offsets = np.append(0, np.cumsum(searches["terms"].value_lengths()))
        idfs = searches["idfs"].flatten().to_numpy()
        first_term_keys = term_keys[term_offsets[:-1]]
        starts = np.searchsorted(self._keys, first_term_keys)
        counts = (
            np.searchsorted(self._keys, first_term_keys + self._n_sentences) - starts
        )
        offsets = np.cumsum(counts) - counts
        split_points = np.flatnonzero(np.diff(offsets // _CANDIDATES_PER_PASS)) + 1

        for chunk in np.split(np.arange(len(searches)), split_points):
            search_idx = np.repeat(chunk, counts[chunk])
            rows = (
                starts[search_idx]
                - offsets[search_idx]
                + offsets[chunk[0]]
                + np.arange(len(search_idx))
            )
            sent_idx = self._keys[rows] % self._n_sentences
            term_cursors = term_offsets[search_idx]
            scores = np.zeros(len(rows))
            active = np.arange(len(rows))
            posting_idx = rows
            term_ends = term_offsets[search_idx + 1]
            while len(active):
                if self._tf is not None:
                    scores[active] += self._tf[posting_idx] * idfs[term_cursors[active]]
                term_cursors[active] += 1
                active = active[term_cursors[active] < term_ends[active]]
                keys = term_keys[term_cursors[active]] + sent_idx[active]
                posting_idx = np.searchsorted(self._keys, keys)
                found = self._keys.take(posting_idx, mode="clip") == keys
                active = active[found]
                posting_idx = posting_idx[found]

            is_hit = term_cursors == term_ends
            hits = self._postings.take(rows[is_hit])
            if self._tf is not None:
                hits = hits.drop_columns("tf").append_column(
                    "score", pa.array(scores[is_hit])
                )
            yield hits.add_column(
                0, "search_id", searches["search_id"].take(search_idx[is_hit])
            )
