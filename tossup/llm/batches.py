"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        )


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row ``weights`` sum to about ``target_weight``."""
    _, starts = np.unique(
        lengths_to_offsets(weights)[:-1] // target_weight, return_index=True
    )
    for start, count in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        yield batch.slice(start, count)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the vocabulary, codes and text offsets.

    Words are separated by ASCII whitespace. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets (see `lengths_to_offsets`)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices
