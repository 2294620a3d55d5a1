"""Batch word tokenization and hashed character n-gram features, as NumPy arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tossup.llm.batches import lengths_to_offsets, concat_ranges

NGRAM_LENGTHS = (1, 2, 3, 4)

_LETTER, _MARK = 1, 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
# One odd hash multiplier per feature type: n-gram at any position, prefix and suffix.
_ROLES = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64
)


class Alphabet(NamedTuple):
    """Lookup tables from code point to character class (letter or combining mark) and lowercase."""

    kinds: np.ndarray
    lower: np.ndarray


def unicode_alphabet() -> Alphabet:
    """Build an alphabet from this interpreter's Unicode database.

    It is stored with the model so that tokenization is consistent across machines.
    """
    category_to_kind = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter(
        (category_to_kind.get(category[0], 0) for category in categories), np.uint8
    )
    lower = np.arange(len(kinds), dtype=np.uint32)
    letters = np.flatnonzero(kinds == _LETTER)
    lower[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return Alphabet(kinds, lower)


class Vocabulary(NamedTuple):
    """Lowercase words as concatenated code points, with each word's length and 64-bit hash."""

    letters: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def take(self, word_ids: np.ndarray) -> Vocabulary:
        """Return a vocabulary of the words at the given indices."""
        letters = self.letters[
            concat_ranges(
                lengths_to_offsets(self.lengths)[word_ids], self.lengths[word_ids]
            )
        ]
        return Vocabulary(letters, self.lengths[word_ids], self.hashes[word_ids])

    def spelling_features(self, feature_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature hash of every character n-gram.

        Prefixes and suffixes each produce an additional feature.
        """
        char_to_word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        offsets = lengths_to_offsets(self.lengths)
        word_ids, hashes, ngrams = [], [], np.zeros(len(char_to_word) + 1, np.uint64)
        for length in NGRAM_LENGTHS:
            ngrams = ngrams[:-1] * _BASE + self.letters[length - 1 :]
            ngram_starts = np.flatnonzero(
                char_to_word[: len(ngrams)] == char_to_word[length - 1 :]
            )
            has_ngram = self.lengths >= length
            starts_by_type = (
                ngram_starts,
                offsets[:-1][has_ngram],
                offsets[1:][has_ngram] - length,
            )
            word_ids += [char_to_word[starts] for starts in starts_by_type]
            hashes += [
                ngrams[starts] * multiplier
                for starts, multiplier in zip(starts_by_type, _ROLES, strict=True)
            ]
        features = np.concatenate(hashes) >> np.uint64(64 - feature_bits)
        return np.concatenate(word_ids), features.view(np.int64)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``entries`` holds each word's index in ``vocabulary``, and ``starts`` holds its code point
    offset within its text.
    """

    vocabulary: Vocabulary
    entries: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def extract_words(texts: Sequence[str], alphabet: Alphabet) -> Words:
    """Tokenize texts into words: runs of letters and combining marks with at least one letter."""
    kinds, lower = alphabet
    code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
    char_kinds = kinds[code_points]
    boundaries = np.flatnonzero(np.diff(char_kinds > 0, prepend=False, append=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    has_letter = np.logical_or.reduceat(char_kinds == _LETTER, starts)
    starts = starts[has_letter]
    lengths = lengths[has_letter]

    positions = concat_ranges(starts, lengths)
    letters = lower[code_points[positions]]
    powers = np.cumprod(np.full(lengths.max(initial=0), _BASE))
    terms = powers[positions - np.repeat(starts, lengths)] * letters
    hashes = np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1])

    encoded = pa.array(hashes).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[token_ids] = np.arange(len(token_ids))
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    offsets = starts.searchsorted(text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(
        Vocabulary(letters, lengths, hashes).take(unique_idx),
        token_ids,
        relative_starts,
        offsets,
    )
