"""Encode texts with two tokenizers and find the byte offsets of their shared token boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tossup.llm.batches import get_byte_buffer

# A link is packed into one integer, with the B id in this many low bits and the A id above them.
LINK_BITS = 32

_SPACE = ord(" ")
_SPACE_MARK = "▁"
_TEXTS_PER_CALL = 1024
_WORDS_PER_RUN = 32
_PAGE_WORDS = 30_000
# UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PROBE_TEXTS = [
    "It's one of the  best\n\nof all ;\r\n   in the U.S. , \t 12 345 ! ",
    "  de la ﬁn \u00a0 é 漢 字 \U0001f600 <s> a\n b\n  c",
]


class TokenizerPair:
    """A byte-level tokenizer A and a SentencePiece model B, both encoding with a leading space.

    If neither produces tokens that span word boundaries, each distinct word is aligned once and
    about ``cached_words`` words are cached. Caching does not affect results. Pass 0 to disable it.
    """

    def __init__(self, definition_a: str, model_b: bytes, cached_words: int) -> None:
        self._a = Tokenizer.from_str(definition_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        self._spellings = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        self._cached_words = cached_words
        self._pages: list[tuple[pa.Array, pa.RecordBatch]] = []
        probe = _prepend_space(pa.array(_PROBE_TEXTS))
        self.goes_by_word = cached_words > 0 and self._by_word(probe).equals(
            self._whole(probe)
        )

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's ``a_ids``, ``b_ids``, ``groups`` and group-ending ``links``.

        A text yields no tokens if it is empty or fails to round-trip through either tokenizer.
        """
        prefixed = _prepend_space(texts)
        aligned = (
            self._by_word(prefixed) if self.goes_by_word else self._whole(prefixed)
        )
        has_tokens = pc.and_(
            aligned["is_exact"], pc.greater(pc.binary_length(texts), 0)
        )
        defaults = {"a_ids": [], "b_ids": [], "links": [], "groups": ""}
        return pa.record_batch(
            {
                name: pc.if_else(
                    has_tokens, aligned[name], pa.scalar(default, aligned[name].type)
                )
                for name, default in defaults.items()
            }
        )

    def _whole(self, prefixed: pa.Array, are_words: bool = False) -> pa.RecordBatch:
        encode = self._encoded_in_runs if are_words else self._encoded
        starts = range(0, len(prefixed), _TEXTS_PER_CALL)
        encoded = [encode(prefixed.slice(start, _TEXTS_PER_CALL)) for start in starts]
        a_ids, b_ids = map(pa.concat_arrays, zip(*encoded, strict=True))

        is_exact = np.ones(len(prefixed), bool)
        for ids, token_bytes in zip((a_ids, b_ids), self._spellings, strict=True):
            decoded = _join_parts(token_bytes.take(ids.flatten()), ids.offsets, b"")
            is_exact &= np.asarray(pc.equal(decoded, prefixed.cast(pa.binary())))
        empty_ids = pa.scalar([], a_ids.type)
        a_ids, b_ids = (pc.if_else(is_exact, ids, empty_ids) for ids in (a_ids, b_ids))
        links, groups = self._grouped(a_ids, b_ids)
        return pa.record_batch(
            {
                "is_exact": is_exact,
                "a_ids": a_ids,
                "b_ids": b_ids,
                "links": links,
                "groups": groups,
            }
        )

    def _encoded(self, prefixed: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        texts = prefixed.to_numpy(zero_copy_only=False).tolist()
        a_ids = [
            enc.ids
            for enc in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        return pa.array(a_ids, pa.list_(pa.int32())), pa.array(
            b_ids, pa.list_(pa.int32())
        )

    def _encoded_in_runs(self, words: pa.Array) -> tuple[pa.ListArray, ...]:
        """Like `_encoded`, but concatenate words into runs to amortize the per-text overhead.

        Words are joined only at boundaries where they would be split again. If any word then fails
        to round-trip, fall back to encoding the words individually.
        """
        data, offsets = get_byte_buffer(words)
        is_run_start = ~_is_before_word(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        encoded = self._encoded(_split_at_offsets(data, offsets[is_run_start]))
        ids_per_word = []
        for ids, token_bytes in zip(encoded, self._spellings, strict=True):
            decoded, bounds = get_byte_buffer(token_bytes.take(ids.flatten()))
            word_starts = bounds.searchsorted(offsets)
            if not (
                np.array_equal(decoded, data)
                and np.array_equal(bounds[word_starts], offsets)
            ):
                return self._encoded(words)
            ids_per_word.append(pa.ListArray.from_arrays(word_starts, ids.flatten()))
        return tuple(ids_per_word)

    def _grouped(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> tuple[pa.Array, pa.Array]:
        """Return the links and groups of each text.

        Both id lists decode to the same bytes, so all texts can be aligned as a single sequence.
        """
        flat_a, flat_b = a_ids.flatten(), b_ids.flatten()
        ends_a, ends_b = (
            pc.binary_length(token_bytes).take(ids).to_numpy().cumsum(dtype=np.int64)
            for ids, token_bytes in zip((flat_a, flat_b), self._spellings, strict=True)
        )
        _, last_a, last_b = np.intersect1d(
            ends_a, ends_b, assume_unique=True, return_indices=True
        )
        text_offsets = last_a.searchsorted(a_ids.offsets.to_numpy())
        links = (
            flat_a.to_numpy()[last_a].astype(np.int64) << LINK_BITS
            | flat_b.to_numpy()[last_b]
        )
        id_strings = [
            _join_parts(ids.cast(pa.string()), np.append(0, last + 1), ",")
            for ids, last in ((flat_a, last_a), (flat_b, last_b))
        ]
        groups = _join_parts(
            pc.binary_join_element_wise(*id_strings, "|"), text_offsets, ";"
        )
        return pa.ListArray.from_arrays(text_offsets, links), groups

    def _by_word(self, prefixed: pa.Array) -> pa.RecordBatch:
        words, offsets = _split_before_words(prefixed)
        distinct = words.dictionary_encode()
        aligned = self._recalled(distinct.dictionary).take(distinct.indices)
        is_exact = np.logical_and.reduceat(
            np.asarray(aligned["is_exact"]), offsets[:-1]
        )
        list_columns = {
            name: pa.ListArray.from_arrays(
                aligned[name].offsets.take(offsets), aligned[name].values
            )
            for name in ("a_ids", "b_ids", "links")
        }
        groups = _join_parts(aligned["groups"], offsets, ";")
        return pa.record_batch({"is_exact": is_exact, **list_columns, "groups": groups})

    def _recalled(self, words: pa.Array) -> pa.RecordBatch:
        """Look up the alignments of distinct words, computing and caching any that are missing."""
        # The oldest pages hold the most common words, so evict the newest when the cache is full.
        if sum(len(page_words) for page_words, _ in self._pages) > self._cached_words:
            del self._pages[len(self._pages) // 2 :]
        hits, batches = [np.empty(0, np.int32)], []
        cache_keys = pa.chunked_array(
            [page_words for page_words, _ in self._pages], words.type
        )
        matches = pc.index_in(cache_keys, words)
        for page_words, aligned in self._pages:
            page_matches = matches[: len(page_words)].combine_chunks()
            matches = matches[len(page_words) :]
            hits.append(page_matches.drop_null().to_numpy())
            batches.append(aligned.filter(page_matches.is_valid()))

        misses = np.delete(np.arange(len(words)), np.concatenate(hits))
        if len(misses):
            self._remember(words.take(misses))
            batches.append(self._pages[-1][1][-len(misses) :])
        return pa.concat_batches(batches).take(
            np.argsort(np.concatenate([*hits, misses]))
        )

    def _remember(self, words: pa.Array) -> None:
        aligned = self._whole(words, are_words=True)
        if self._pages and len(self._pages[-1][0]) < _PAGE_WORDS:
            page_words, page_aligned = self._pages.pop()
            words = pa.concat_arrays([page_words, words])
            aligned = pa.concat_batches([page_aligned, aligned])
        self._pages.append((words, aligned))


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), " ")


def _split_before_words(prefixed: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each single space that precedes a word.

    Return the pieces and the offset of each text's first piece.
    """
    data, offsets = get_byte_buffer(prefixed)
    is_boundary = _is_before_word(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries), boundaries.searchsorted(offsets)


def _is_before_word(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-2] = (
        (data[:-2] != _SPACE) & (data[1:-1] == _SPACE) & _IS_WORD_START_BYTE[data[2:]]
    )
    return mask


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _join_parts(
    parts: pa.Array, offsets: pa.Array | np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token id.

    The vocabulary stores printable bytes as themselves and the rest as code points above U+00FF.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    to_byte = dict(enumerate(non_printable, start=256))
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(to_byte).encode("latin-1", "replace") for token in tokens]
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.Array:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARK, " ").encode()

    return pa.array(
        [decode_token(token_id) for token_id in range(model.get_piece_size())]
    )
