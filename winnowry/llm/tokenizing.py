"""Batch tokenization that matches the output of the underlying tokenizer library.

Texts are split into pre-tokens at byte pairs that the tokenizer is guaranteed never to merge
across. Each task encodes a distinct pre-token once and caches its token IDs. If no safe split
points can be established for a tokenizer, whole texts are passed to the library.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from winnowry.llm import ragged
from winnowry.llm.texts import Spans

_SPACE_MARKER = "▁"

# Protobuf messages merge when concatenated. Appending this to a SentencePiece model clears its
# character map and disables the dummy prefix and whitespace collapsing.
_NO_NORMALIZATION_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_TOKENIZER_BATCH_SIZE = 4096


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Vocabulary(ABC):
    """Tokenizer interface. ``cuts[a, b]`` is true if splitting between bytes a and b is safe."""

    cuts: np.ndarray

    @abstractmethod
    def strings(self) -> dict[str, int]:
        """Map normalized text to token ID for every token made of complete characters."""

    @abstractmethod
    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode normalized pre-tokens to token IDs with the underlying library."""

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the whole-text normalization that the tokenizer performs before merging."""
        return texts

    def pre_tokens(self, texts: pa.Array) -> Spans:
        """Normalize the texts and split them wherever doing so cannot change their token IDs."""
        data, offsets = ragged.from_binary(self.normalize(texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )


class _SentencePieceVocabulary(Vocabulary):
    """Vocabulary backed by a SentencePiece model.

    Merges only produce vocabulary tokens, so they never cross a byte pair that occurs in no token.
    """

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._bare = sentencepiece.SentencePieceProcessor(
            model_proto=content + _NO_NORMALIZATION_PROTO
        )
        # Without byte fallback, adjacent unknown characters collapse into one token.
        has_byte_fallback = self._model.is_byte(self._model.piece_to_id("<0x00>"))
        self.cuts = np.full((256, 256), has_byte_fallback)
        self.cuts[:, 0x80:0xC0] = False
        _forbid_splits_within_tokens(self.cuts, self.strings())

    def strings(self) -> dict[str, int]:
        model = self._model
        return {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in range(model.get_piece_size())
            if not (
                model.is_byte(token_id)
                or model.is_control(token_id)
                or model.is_unknown(token_id)
            )
        }

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._bare.encode(pre_tokens, num_threads=1)

    def normalize(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.large_string()
        )
        return pc.replace_substring(normalized, _SPACE_MARKER, " ")


class _JsonVocabulary(Vocabulary):
    """Vocabulary backed by a ``tokenizers`` JSON file.

    The byte-level split regex has no lookbehind, and always ends a match between a non-whitespace
    character and whitespace, and between a letter or digit and punctuation.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.cuts = np.zeros((256, 256), bool)
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        if self._is_byte_level:
            whitespace = [
                c for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"
            ]
            non_whitespace = sorted(
                set(range(0xC0)) - {char.encode()[-1] for char in whitespace}
            )
            alphanumeric = list((string.ascii_letters + string.digits).encode())
            self.cuts[np.ix_(non_whitespace, list(string.whitespace.encode()))] = True
            self.cuts[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
            _forbid_splits_within_tokens(
                self.cuts, (token["content"] for token in added_tokens)
            )

    def strings(self) -> dict[str, int]:
        token_ids = range(self._model.get_vocab_size() if self._is_byte_level else 0)
        decoded = self._model.decode_batch(
            [[token_id] for token_id in token_ids], skip_special_tokens=False
        )
        return {
            text: token_id
            for token_id, text in zip(token_ids, decoded)
            if "�" not in text
        }

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        encodings = self._model.encode_batch_fast(pre_tokens, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _forbid_splits_within_tokens(can_split: np.ndarray, tokens) -> None:
    for pair in {pair for token in tokens for pair in pairwise(token.encode())}:
        can_split[pair] = False


def _get_vocabulary_class(path: str) -> type[Vocabulary]:
    classes_by_suffix = {".json": _JsonVocabulary, ".model": _SentencePieceVocabulary}
    if Path(path).suffix not in classes_by_suffix:
        raise ValueError(
            f"expected a tokenizers .json or a SentencePiece .model, not {path}"
        )
    return classes_by_suffix[Path(path).suffix]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` .json or a SentencePiece .model from the local disk."""
    return _get_vocabulary_class(path)(Path(path).read_bytes())


class CachingEncoder:
    """Vocabulary wrapper with a fixed-size cache of encoded pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, slots: int = 1 << 20):
        self.vocabulary = vocabulary
        self._keys = np.zeros(slots, np.uint64)
        self._extents = np.zeros((slots, 2), np.int32)
        self._ids = np.zeros(8 * slots, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        spans = self.vocabulary.pre_tokens(texts)
        starts, lengths = self._merged(
            spans, spans.fingerprints(), np.arange(len(spans.starts))
        )
        return self._ids[ragged.concat_ranges(starts, lengths)], ragged.sums(
            lengths, spans.bounds
        )

    def lengths(
        self, spans: Spans, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return token counts for the pre-tokens at ``indices``.

        ``keys`` holds the fingerprints of all spans, not just the selected ones.
        """
        return self._merged(spans, keys[indices], indices)[1]

    def _merged(
        self, spans: Spans, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return each selected pre-token's cache offset and token count, encoding cache misses."""
        if self._used > 6 * len(self._keys):
            self._keys[:], self._used = 0, 0
        slots = (keys % np.uint64(len(self._keys))).astype(np.int64)
        extents = self._extents.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        extents[misses] = self._append(spans.strings(indices[unique_misses]))[inverse]
        unique_misses = unique_misses[
            np.unique(slots[unique_misses], return_index=True)[1]
        ]
        self._keys[slots[unique_misses]], self._extents[slots[unique_misses]] = (
            keys[unique_misses],
            extents[unique_misses],
        )
        return extents.T

    def _append(self, pre_tokens: list[str]) -> np.ndarray:
        batches = map(list, batched(pre_tokens, _TOKENIZER_BATCH_SIZE))
        encodings = list(chain.from_iterable(map(self.vocabulary.merge, batches)))
        lengths = np.fromiter(map(len, encodings), np.int64, len(encodings))
        bounds = self._used + ragged.lengths_to_bounds(lengths)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[self._used : bounds[-1]] = np.fromiter(
            chain.from_iterable(encodings), np.uint32
        )
        self._used = bounds[-1]
        return np.stack([bounds[:-1], lengths], axis=1)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a getter for the worker-local `CachingEncoder`."""
    vocabulary_cls = _get_vocabulary_class(path)
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_encoder() -> CachingEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                vocabulary_cls(broadcast.value["content"])
            )
        return broadcast.value["encoder"]

    return get_encoder
