"""Exact token counting, with a fast path for pre-tokens that encode to a single token."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.texts import Spans, make_text_udf
from winnowry.llm.tokenizing import Vocabulary, load_vocabulary, broadcast_encoder


def get_round_trip_tokens(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary strings that, in isolation, encode to exactly their own token ID.

    Vocabulary membership does not guarantee this: the merge rules may segment a string differently.
    """
    token_to_id = vocabulary.strings()
    encodings = vocabulary.merge(list(token_to_id))
    return [
        text
        for (text, token_id), ids in zip(token_to_id.items(), encodings)
        if ids == [token_id]
    ]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to a DataFrame with a ``text`` column.

    ``tokenizer_path`` is a ``tokenizers`` .json or a SentencePiece .model, needed only on the
    driver. Counts match the library's, excluding BOS, EOS and padding tokens.
    `get_round_trip_tokens` runs once before the job; tasks count those tokens directly and encode
    the remaining pre-tokens.

    Null and empty texts have zero bytes and tokens, and long texts are never truncated. Invalid
    UTF-8 is read as U+FFFD. All rows, including duplicates, and all other columns are preserved;
    existing ``n_bytes`` and ``n_tokens`` columns are overwritten. Empty input gives empty output.
    """
    round_trip_tokens = pa.array(
        get_round_trip_tokens(load_vocabulary(tokenizer_path)), pa.string()
    )
    data, offsets = ragged.from_binary(round_trip_tokens, np.uint8)
    single_token_index = pd.Index(
        Spans(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).fingerprints()
    )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        spans = get_encoder().vocabulary.pre_tokens(texts)
        keys = spans.fingerprints()
        unmatched_indices = np.flatnonzero(single_token_index.get_indexer(keys) < 0)
        lengths = np.ones(len(keys), np.int64)
        lengths[unmatched_indices] = get_encoder().lengths(
            spans, keys, unmatched_indices
        )
        return pa.array(ragged.sums(lengths, spans.bounds))

    docs_with_counts = alias_passthrough_columns(
        docs,
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        n_tokens=make_text_udf(count_batch_tokens, "long")(F.make_valid_utf8("text")),
    )
    return restore_passthrough_columns(docs, docs_with_counts, "n_bytes", "n_tokens")
