"""Vectorized CRC-32 feature hashing of word n-grams, without building the n-gram strings."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tossup.llm.batches import get_byte_buffer, split_words

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``longest`` words into ``n_buckets`` buckets.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased,
    so bucket assignment is independent of the Unicode version and locale.
    """

    n_buckets: int = 10_000
    longest: int = 2

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of all n-grams, for n = 1 to ``longest``.

        CRC-32 is linear, so an n-gram's checksum is derived from those of its prefix and last word.
        """
        words, codes, offsets = split_words(_normalize_texts(texts))
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        checksums = np.fromiter(
            map(zlib.crc32, word_bytes), np.uint32, len(word_bytes)
        )[codes]
        yield text_indices, checksums % self.n_buckets

        suffixes = [b" " + word for word in word_bytes]
        suffix_checksums = np.fromiter(
            map(zlib.crc32, suffixes), np.uint32, len(suffixes)
        )
        lengths, length_indices = np.unique([*map(len, suffixes)], return_inverse=True)
        shift_tables = np.array(
            [_checksum_shift_table(length) for length in lengths.tolist()], np.uint32
        ).ravel()
        for prefix_len in range(1, self.longest):
            last_codes = codes[prefix_len:]
            prefix_checksums = checksums[:-1]
            table_offsets = length_indices[last_codes] << 10
            checksums = suffix_checksums[last_codes]
            for byte in range(4):
                checksums ^= shift_tables[
                    table_offsets + (byte << 8) + (prefix_checksums >> 8 * byte & 0xFF)
                ]
            in_same_text = text_indices[prefix_len:] == text_indices[:-prefix_len]
            yield text_indices[prefix_len:][in_same_text], checksums[
                in_same_text
            ] % self.n_buckets


def _normalize_texts(texts: pa.Array) -> pa.Array:
    data, offsets = get_byte_buffer(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(_BYTE_NORMALIZATION_TABLE[data]),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def _checksum_shift_table(length: int) -> np.ndarray:
    """Build the 4 x 256 lookup table that advances each byte of a CRC-32 by ``length`` bytes."""
    zeros = bytes(length)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    is_set = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(is_set * shifted_bits.reshape(4, 1, 8), axis=2)
