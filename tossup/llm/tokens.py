"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tossup.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_by_text_size,
)
from tossup.llm.expressions import text_or_empty

TOKEN_DTYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the start offset of each text.
Encoded = tuple[np.ndarray, np.ndarray]

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 4 << 20
_TEXTS_PER_CALL = 256
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = f"^[{_LETTERS}]+$"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    cached_words: int = 1_500_000,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``max_length``.

    The output columns are ``doc_id``, ``start`` (the piece's token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file and is read on the driver.

    If the tokenizer operates on lowercased words, each Python worker caches the ids of about
    ``cached_words`` words. This is several times faster and gives identical ids. Pass 0 to disable
    the cache.

    A null or empty text yields one piece containing only ``eos_id``, and a long text yields several
    pieces. Duplicate rows each get their own pieces, null document ids are preserved, and extra
    columns are ignored. Empty input yields no rows.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    # Workers reuse broadcast values across tasks, so an encoder cached there is built only once.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _build_encoder(
                broadcast.value["definition"], cached_words
            )
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _build_encoder(definition: str, cached_words: int) -> _TextEncoder | _WordEncoder:
    text_encoder = _TextEncoder(Tokenizer.from_str(definition))
    word_encoder = _WordEncoder(text_encoder, cached_words)
    return word_encoder if cached_words and word_encoder.is_faithful() else text_encoder


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


class _TextEncoder:
    """Encodes full texts directly with the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Encoded:
        return _flatten_ids(self.id_lists(texts))

    def id_lists(self, texts: pa.Array) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                texts.slice(start, _TEXTS_PER_CALL).to_pylist(),
                add_special_tokens=False,
            )
        ]


class _WordEncoder:
    """Encodes each distinct word once and caches the result, clearing the cache when it is full.

    A word of Latin-1 letters with trailing punctuation is cached as two parts: the lowercased
    letters and the punctuation. Uncached letters are passed directly to the tokenizer's model. All
    other words go through the full tokenizer pipeline.
    """

    def __init__(self, text_encoder: _TextEncoder, cached_words: int) -> None:
        self._whole = text_encoder
        self._cached_words = cached_words
        splitter = text_encoder.tokenizer.pre_tokenizer
        self._model_spelling = {
            ord(letter): splitter.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if splitter
        }
        self._forget()

    def is_faithful(self) -> bool:
        """Check that the tokenizer handles whitespace, case and punctuation as assumed here."""
        words = [
            f"{letter}a{letter}{punct}{punct}"
            for letter in _LETTERS
            for punct in _PUNCTUATION
        ]
        probe = pa.array([" ".join(words), " It's 12  o'clock,\n\tsaid\r\nthey . "])
        return np.array_equal(self.encode(probe)[0], self._whole.encode(probe)[0])

    def encode(self, texts: pa.Array) -> Encoded:
        words, codes, word_offsets = split_words(texts.cast(pa.string()))
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD)
        base_words = pc.if_else(is_plain, pc.utf8_lower(stripped), words)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        indices = self._entries(parts.dictionary)[parts.indices.to_numpy()]

        ids, offsets = _take_encoded(
            (self._ids, self._offsets), indices.reshape(2, -1).T.ravel()
        )
        ids, offsets = _take_encoded((ids, offsets[::2]), codes)
        return ids, offsets[word_offsets]

    def _entries(self, parts: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct parts, encoding and caching any that are missing."""
        if len(self._parts) > self._cached_words:
            self._forget()
        matches = pc.index_in(self._parts, parts)
        indices = np.full(len(parts), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(parts.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = misses[is_plain]
        non_plain = misses[~is_plain]
        ids, offsets = _flatten_ids(
            self._model_ids(parts.take(plain))
            + self._whole.id_lists(parts.take(non_plain))
        )
        added = np.concatenate([plain, non_plain])
        indices[added] = len(self._parts) + np.arange(len(added))
        self._parts = pa.concat_arrays([self._parts, parts.take(added)])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return indices

    def _model_ids(self, words: pa.Array) -> list[list[int]]:
        tokenize = self._whole.tokenizer.model.tokenize
        char_map = self._model_spelling
        return [
            [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(char_map)
                )
            ]
            for word in words.to_numpy(zero_copy_only=False)
        ]

    def _forget(self) -> None:
        self._parts = pa.array([], pa.string())
        self._ids, self._offsets = _flatten_ids([])


def _flatten_ids(id_lists: list[list[int]]) -> Encoded:
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE), lengths_to_offsets(
        lengths
    )


def _take_encoded(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, offsets = encoded
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
