from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from winnowry.llm import queries
from winnowry.llm.token_counts import count_tokens, get_round_trip_tokens
from winnowry.llm.tokenizing import CachingEncoder, load_vocabulary, get_tokenizer_path

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"   \n\n\r\t\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u3000▁'.,;){é’日🙂\x00",
    *("the", "ing", "s", "ll", "re", "T", "12", "<|endoftext|>", "<s>", "<0x41>", "|>"),
]


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    return CachingEncoder(load_vocabulary(get_tokenizer_path(name)), slots=64)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_splitting_and_caching_preserve_token_ids(name, texts):
    ids, counts = forgetful_encoder(name).encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [library(name)(text) for text in texts]


def test_round_trip_tokens_exclude_tokens_unreachable_by_merges(tmp_path):
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.save(str(tmp_path / "toy.json"))
    assert get_round_trip_tokens(load_vocabulary(str(tmp_path / "toy.json"))) == [
        "a",
        "b",
        "c",
        "ab",
        "bc",
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[3:5]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs = with_conflicting_columns(documents(spark, texts, ids), "N_Tokens", "n_bytes")
    rows = count_tokens(docs, get_tokenizer_path(name)).collect()
    assert [row.doc_id for row in rows] == ids
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(library(name)(text)),
        )


def test_invalid_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    counts_df = count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[0]))
    assert sorted_rows(counts_df, "n_tokens") == [
        (len(library(TOKENIZER_FILES[0])("a�b")),)
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, medium_dir):
    encode = library(TOKENIZER_FILES[0])
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := len(encode(row["text"])),
            n > 4096,
        )
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert sorted_rows(queries.document_token_counts(spark, medium_dir)) == sorted(
        expected
    )
