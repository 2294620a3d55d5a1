"""Split texts into phrases using content-defined chunking.

A text is a sequence of symbols, either bytes or words. An anchor is a short span whose center hash
is a strict local minimum, so identical substrings have the same anchors wherever they occur. A
phrase extends from the start of one anchor to the end of the next, or to a text boundary.

Texts are concatenated and processed in batches. ``offsets`` holds the start of each text followed
by the end of the last one. All positions and lengths are measured in symbols.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tossup.llm.batches import get_byte_buffer, concat_ranges

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS_PER_BATCH = 1 << 16


class WindowRuns(NamedTuple):
    """Runs of ``count`` consecutive windows in a ``text`` with the same first and last phrase."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    first_phrase: np.ndarray
    last_phrase: np.ndarray


@dataclass(frozen=True)
class BytePhraseSplitter:
    """Split texts so that a window of ``window`` bytes contains about three complete phrases."""

    window: int
    symbol_bytes = 1

    @property
    def radius(self) -> int:
        """Positions compared on each side of an anchor's center. Anchor spacing exceeds this."""
        return self.window // 10

    @property
    def anchor_length(self) -> int:
        """Number of symbols needed to identify an anchor."""
        return 2 * self.radius + self._hashed_symbols

    @property
    def most_phrases(self) -> int:
        """Maximum number of complete anchor-to-anchor phrases in a window."""
        return (self.window - self.anchor_length) // (self.radius + 1)

    @property
    def _hashed_symbols(self) -> int:
        return min(8, max(1, self.window // 4))

    def encode(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Encode texts as symbols of ``symbol_bytes`` bytes and return the buffer and offsets."""
        data, offsets = get_byte_buffer(texts)
        return data.tobytes(), offsets

    def anchors(self, symbols: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return anchor start positions, excluding anchors that cross a text boundary."""
        width = self.symbol_bytes
        span = _SYMBOLS_PER_BATCH + self.anchor_length - 1
        starts = range(0, offsets[-1] - self.anchor_length + 1, _SYMBOLS_PER_BATCH)
        batches = [
            i + self._anchors_in(symbols[i * width : (i + span) * width])
            for i in starts
        ]
        anchors = np.concatenate([np.empty(0, np.int64), *batches])
        text_ends = offsets[offsets.searchsorted(anchors, "right")]
        return anchors[anchors + self.anchor_length <= text_ends]

    def phrases(
        self, symbols: bytes, offsets: np.ndarray, anchors: np.ndarray
    ) -> pa.Array:
        """Return the `fingerprints` of all phrases. A text with n anchors has n + 1 phrases."""
        anchor_offsets = anchors.searchsorted(offsets)
        starts = np.insert(anchors, anchor_offsets[:-1], offsets[:-1])
        ends = np.insert(anchors + self.anchor_length, anchor_offsets[1:], offsets[1:])
        return pa.array(self.fingerprints(symbols, starts, ends), pa.binary())

    def fingerprints(
        self, symbols: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Return a 128-bit hash of each symbol range."""
        ranges = zip(
            *((pos * self.symbol_bytes).tolist() for pos in (starts, ends)), strict=True
        )
        return [xxh3_128_digest(symbols[start:end]) for start, end in ranges]

    def stretches(self, offsets: np.ndarray, anchors: np.ndarray) -> WindowRuns:
        """Group all sliding windows into runs, numbering phrases consecutively across texts."""
        slack = self.window - self.anchor_length
        ends = offsets[1:] - self.window + 1
        cuts = np.sort(
            np.concatenate([offsets, ends, anchors + 1, anchors - slack]), kind="stable"
        )
        starts, counts = cuts[:-1], np.diff(cuts)
        text_ids = offsets[1:-1].searchsorted(starts, "right")
        is_valid = (counts > 0) & (starts >= 0) & (starts < ends[text_ids])
        text_ids = text_ids[is_valid]
        starts = starts[is_valid]
        counts = counts[is_valid]
        first = anchors.searchsorted(starts)
        last = anchors.searchsorted(starts + slack, "right")
        return WindowRuns(text_ids, starts, counts, first + text_ids, last + text_ids)

    def _anchors_in(self, symbols: bytes) -> np.ndarray:
        radius = self.radius
        n_starts = len(symbols) // self.symbol_bytes - self.anchor_length + 1
        if not radius:
            return np.arange(n_starts)
        hashes = (self._hashes(symbols) >> np.uint64(32)).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width < radius:
            step = min(width, radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbor_min = np.minimum(rolling_min[:n_starts], rolling_min[radius + 1 :])
        return np.flatnonzero(hashes[radius:-radius] < neighbor_min)

    def _hashes(self, symbols: bytes) -> np.ndarray:
        ngrams = _sliding_uint64_view(symbols)[
            : len(symbols) - self._hashed_symbols + 1
        ]
        return ngrams * (_ODD_MULTIPLIER << np.uint64(64 - 8 * self._hashed_symbols))


class WordPhraseSplitter(BytePhraseSplitter):
    """Split texts into phrases for windows of ``window`` words, delimited by ASCII whitespace."""

    symbol_bytes = 8

    @property
    def _hashed_symbols(self) -> int:
        return min(2, self.window)

    def encode(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Encode each word by hashing every 8-byte block with the remaining length and summing."""
        data, offsets = get_byte_buffer(texts)
        delimited = np.insert(data, offsets[1:], ord(" "))
        is_space = (delimited == ord(" ")) | (
            (delimited >= ord("\t")) & (delimited <= ord("\r"))
        )
        word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        blocks = _sliding_uint64_view(delimited.tobytes())

        def hash_blocks(positions: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
            remaining = (word_ends - positions).view(np.uint64)
            word_bytes = blocks[positions] << 64 - 8 * np.minimum(remaining, 8)
            return _mix_hash(word_bytes + remaining * _ODD_MULTIPLIER)

        hashes = hash_blocks(starts, ends)
        long_words = np.flatnonzero(ends - starts > 8)
        n_extra = (ends[long_words] - starts[long_words] - 1) >> 3
        word = np.repeat(long_words, n_extra)
        block = concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(hashes, word, hash_blocks(starts[word] + 8 * block, ends[word]))
        return hashes.tobytes(), starts.searchsorted(offsets + np.arange(len(offsets)))

    def _hashes(self, symbols: bytes) -> np.ndarray:
        words = np.frombuffer(symbols, np.uint64)
        return words[:-1] * _ODD_MULTIPLIER + words[1:]


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * _ODD_MULTIPLIER
    return values ^ values >> np.uint64(32)
