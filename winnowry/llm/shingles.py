"""Document shingle sets and their prefixes under several global orderings, for prefix filtering."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from winnowry.llm import ragged
from winnowry.llm.tallies import TextBlocks
from winnowry.llm.texts import duplicate_mask, mix64, split_words, ngram_fingerprints

_PROFILES_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, node long,"
    " shared array<long>, prefixes array<array<int>>"
)


def shingle_profiles(
    blocks: TextBlocks, shingle_size: int, threshold: Fraction, n_orderings: int
) -> DataFrame:
    """Return one shingle profile per document in ``blocks`` (``doc_id``, ``text_key``, ``text``).

    Every ordering starts with the shingles whose document frequency is 1. These cannot match, so
    they are omitted, and a document with too many of them to reach ``threshold`` has a null
    ``node``. Otherwise ``node`` is the fingerprint of the shingle set, shared by all duplicates,
    and one representative per block stores:

    - ``shared``: the remaining shingles in the first ordering, by ascending document frequency.
    - ``prefixes``: the prefix under each additional ordering, a random permutation of all shingles.
      These are only used for filtering, so 32 bits per shingle are enough.
    """

    def count_shingles(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _shingle_sets(block["text"], shingle_size)[0], return_counts=True
        )

    def build_profiles(
        block: pa.RecordBatch, global_counts: list[np.ndarray]
    ) -> pa.Table:
        hashes, doc_indices = _shingle_sets(block["text"], shingle_size)
        doc_freq = global_counts[0][np.unique(hashes, return_inverse=True)[1]]
        set_sizes = np.bincount(doc_indices, minlength=len(block))
        set_fingerprints = np.zeros(len(block), np.int64)
        np.add.at(set_fingerprints, doc_indices, hashes.view(np.int64))

        n_shared = np.bincount(doc_indices[doc_freq > 1], minlength=len(block))
        min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = n_shared - min_overlap + 1
        can_match = (set_sizes > 0) & (prefix_lengths > 0)
        is_representative = np.zeros(len(block), bool)
        is_representative[np.unique(set_fingerprints, return_index=True)[1]] = True
        is_representative &= can_match

        shared_mask = is_representative[doc_indices] & (doc_freq > 1)
        hashes = hashes[shared_mask]
        doc_indices = doc_indices[shared_mask]
        lengths = n_shared * is_representative
        sorted_hashes = hashes[np.lexsort((hashes, doc_freq[shared_mask], doc_indices))]
        prefixes = _random_prefixes(
            hashes,
            doc_indices,
            lengths,
            prefix_lengths * is_representative,
            n_orderings - 1,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_key": block["text_key"],
                "n_shingles": set_sizes,
                "node": pa.array(set_fingerprints, mask=~can_match),
                "shared": _to_list_array(sorted_hashes.view(np.int64), lengths),
                "prefixes": prefixes,
            }
        )

    return blocks.map(build_profiles, [blocks.tally(count_shingles)], _PROFILES_SCHEMA)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each document and the document index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.bounds[:-1], counts)
    hashes = ngram_fingerprints(words.fingerprints(), words.counts, shingle_size)[
        starts
    ]
    doc_indices = ragged.parent_indices(counts)
    is_first = ~duplicate_mask(hashes, doc_indices)
    return hashes[is_first], doc_indices[is_first]


def _random_prefixes(
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    lengths: np.ndarray,
    prefix_lengths: np.ndarray,
    n_orderings: int,
) -> pa.Array:
    prefix_indices = ragged.concat_ranges(
        ragged.lengths_to_bounds(lengths)[:-1], prefix_lengths
    )
    prefixes_by_ordering = []
    for seed in range(n_orderings):
        sorted_hashes = hashes[
            np.lexsort((mix64(hashes + np.uint64(seed)), doc_indices))
        ]
        prefixes_by_ordering.append(
            _to_list_array(
                sorted_hashes[prefix_indices].astype(np.int32), prefix_lengths
            )
        )
    doc_major_indices = (
        np.arange(n_orderings * len(lengths)).reshape(n_orderings, -1).T.ravel()
    )
    return _to_list_array(
        pa.concat_arrays(prefixes_by_ordering).take(doc_major_indices),
        np.full(len(lengths), n_orderings),
    )


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        ragged.lengths_to_bounds(lengths).astype(np.int32), values
    )
