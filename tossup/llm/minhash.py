"""Task-local MinHash LSH band hashes and exact Jaccard similarity for word n-gram sets."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tossup.llm.batches import (
    get_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_BATCH = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within ``max_hashes`` that meets the target recall."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


def band_hashes(texts: pa.Array, n: int, banding: Banding, seed: int) -> np.ndarray:
    """Return one row per text, with a 64-bit hash for each band of its MinHash signature."""
    ngrams, offsets = _ngram_hashes(texts, n)
    # Multiplying by an odd number permutes the odd 32-bit integers.
    ngrams = ngrams.astype(np.uint32) | 1
    shape = (banding.bands, banding.rows)
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=shape, dtype=np.uint32) | 1
    )
    signature = np.empty((*shape, len(texts)), np.uint64)
    for index in np.ndindex(shape):
        signature[index] = np.minimum.reduceat(
            ngrams * multipliers[index], offsets[:-1]
        )
    hashes = np.zeros((banding.bands, len(texts)), np.uint64)
    for row in range(banding.rows):
        hashes = _mix_hash(hashes + signature[:, row])
    return np.ascontiguousarray(hashes.T).view(np.int64)


def jaccard_matrix(
    texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the texts indexed by ``left`` and ``right``."""
    vocab, word_ids, starts, offsets = _ngram_layout(texts, n)
    ngrams = _ngram_ids(len(vocab), word_ids, starts, n, len(texts))
    ngrams, text_ids = _distinct_ngrams_per_text(ngrams, offsets)
    sizes = np.bincount(text_ids, minlength=len(texts))

    # Only shared n-grams contribute to an intersection; each is a column of an incidence matrix.
    is_first = np.diff(ngrams, prepend=-1) != 0
    is_last = np.diff(ngrams, append=-1) != 0
    is_shared = ~(is_first & is_last)
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    intersection = np.zeros((len(left), len(right)))
    for batch_index in range(math.ceil(n_columns / _NGRAMS_PER_BATCH)):
        start = batch_index * _NGRAMS_PER_BATCH
        entries = slice(*np.searchsorted(columns, [start, start + _NGRAMS_PER_BATCH]))
        incidence = np.zeros(
            (len(texts), min(_NGRAMS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[text_ids[entries], columns[entries] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    similarity = intersection / (sizes[left, None] + sizes[right] - intersection)
    return np.where(left[:, None] == right, 1.0, similarity)


def similarity_to_consensus(texts: pa.Array, n: int) -> tuple[bytes, np.ndarray]:
    """Return a digest of the majority n-gram set and each text's exact Jaccard similarity to it.

    The digest is computed from the n-gram strings, so it is consistent across tasks.
    """
    vocab, word_ids, starts, offsets = _ngram_layout(texts, n)
    ngram_ids = _ngram_ids(len(vocab), word_ids, starts, n, len(texts))
    _, first_indices, ngrams = np.unique(
        ngram_ids, return_index=True, return_inverse=True
    )
    ngrams, text_ids = _distinct_ngrams_per_text(ngrams, offsets)
    is_consensus = np.bincount(ngrams) > len(texts) / 2
    intersection = np.bincount(text_ids, is_consensus[ngrams])
    similarity = intersection / (
        np.bincount(text_ids) + is_consensus.sum() - intersection
    )

    words_by_id = pa.concat_arrays([pa.array([""]), vocab.cast(pa.string())])
    consensus_starts = starts[first_indices[is_consensus]]
    columns = [words_by_id.take(word_ids[consensus_starts + i]) for i in range(n)]
    ngram_strings = pc.binary_join_element_wise(*columns, "\n", " ").sort()
    return hashlib.sha256(get_byte_buffer(ngram_strings)[0]).digest(), similarity


def _ngram_ids(
    vocab_size: int, word_ids: np.ndarray, starts: np.ndarray, n: int, n_texts: int
) -> np.ndarray:
    """Assign collision-free n-gram IDs, small enough to pack with a text index into an int64."""
    ids, id_range = np.zeros(len(starts), np.int64), 1
    for i in range(n):
        if id_range * (vocab_size + 1) * n_texts >= 2**63:
            ids = np.unique(ids, return_inverse=True)[1]
            id_range = len(starts)
        ids = ids * (vocab_size + 1) + word_ids[starts + i]
        id_range = id_range * (vocab_size + 1)
    return ids


def _distinct_ngrams_per_text(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram ID, text index) pairs, sorted by n-gram ID."""
    n_texts = len(offsets) - 1
    pair_keys = np.sort(
        ngrams * n_texts + np.repeat(np.arange(n_texts), np.diff(offsets))
    )
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], n_texts)


def _ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram and each text's offset into those hashes."""
    vocab, word_ids, starts, offsets = _ngram_layout(texts, n)
    encoded = [b"", *vocab.cast(pa.binary()).to_pylist()]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))[
        word_ids
    ]
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for i in range(n):
        ngram_hashes = _mix_hash(ngram_hashes + word_hashes[starts + i])
    return ngram_hashes, offsets


def _ngram_layout(
    texts: pa.Array, n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, 1-based word IDs, n-gram start indices and per-text n-gram offsets.

    A text with fewer than ``n`` words is padded with ID 0 to form a single n-gram.
    """
    vocab, word_ids, offsets = split_words(texts)
    lengths = np.diff(offsets)
    padding = np.maximum(n - lengths, 0)
    padded_ids = np.insert(word_ids + 1, np.repeat(offsets[1:], padding), 0)
    counts = lengths + padding - n + 1
    return (
        vocab,
        padded_ids,
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts),
        lengths_to_offsets(counts),
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))
