from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tossup.llm import jobs
from tossup.llm.packing import assemble_sequences, first_fit, pack
from tossup.llm.tokens import TOKEN_DTYPE, tokenize_into_pieces


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_fuzz_rows() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        *"aAsÉßİΣÿJ1'.,!*<| \n",
        "̌",
        " ",
        "\x1c",
        "'ll",
        "<|endoftext|>",
        "The ",
    ]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 80))), "s")
        for i in range(400)
    ]


def test_first_fit_matches_linear_scan():
    rng = random.Random(4)
    lengths = sorted((rng.randint(0, 100) for _ in range(700)), reverse=True)
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 100) == expected


@pytest.mark.parametrize(
    "name, cached_words",
    [
        ("word_bpe_49k.json", 10**6),
        ("word_bpe_49k.json", 50),
        ("byte_bpe_50k.json", 10**6),
    ],
)
def test_packed_sequences_preserve_all_document_tokens(table, name, cached_words):
    rows = [*make_fuzz_rows(), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows))
    packed_df = pack(
        tokenize_into_pieces(docs_df, get_tokenizer_path(name), 2, 96, cached_words),
        96,
        group_size=300,
    )
    sequences = {
        i: np.frombuffer(token_ids, TOKEN_DTYPE)
        for i, _, token_ids in collect_rows(assemble_sequences(packed_df, 96, 0))
    }
    actual = Counter(
        (doc_id, start, total, *sequences[sequence_id][offset : offset + length])
        for doc_id, start, length, total, _, sequence_id, offset in collect_rows(
            packed_df
        )
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter()
    for doc_id, text, _ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, i, len(token_ids), *token_ids[i : i + 96])
            for i in range(0, len(token_ids), 96)
        )
    assert actual == expected


def test_sequences_are_padded_unless_length_is_power_of_two(table):
    pieces = [
        (length, 0, length, np.ones(length, TOKEN_DTYPE).tobytes()) for length in (3, 4)
    ]
    packed_df = table("sequence_id long, offset long, length long, ids binary", pieces)
    actual = {
        i: np.frombuffer(token_ids, TOKEN_DTYPE).tolist()
        for i, _, token_ids in collect_rows(assemble_sequences(packed_df, 6, 9))
    }
    assert actual == {3: [1, 1, 1, 9, 9, 9], 4: [1, 1, 1, 1]}


def test_job_packs_contiguously_with_low_padding(spark, sample):
    sequences = defaultdict(list)
    for piece in jobs.sequence_packing(spark, sample).collect():
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    total_tokens = 0
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 4096
        total_tokens += sum(lengths)
    assert total_tokens > 0.99 * 4096 * len(sequences)


def test_manifest_checksum_is_crc32_of_token_ids(table):
    text = generate_prose(30, 5)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILE))
    token_ids = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    )
    actual = collect_rows(
        jobs.build_packing_manifest(table(DOCUMENT_SCHEMA, [(7, text, "s")]))
    )
    assert actual == [
        (7, 0, len(token_ids), zlib.crc32(token_ids.tobytes()), len(token_ids), 0, 0)
    ]


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(table):
    schema = "length int, draw string, group string, row string, offset string"
    packed_df = pack(table(schema, [(3, "d", None, "r", "old")] * 2), 8)
    assert sorted(collect_rows(packed_df)) == [
        (3, "d", None, "r", 0, 0),
        (3, "d", None, "r", 0, 3),
    ]
    for length in (None, 9):
        with pytest.raises(ValueError, match="between 0 and 8"):
            pack(table("length int", [(length,)]), 8)


def test_empty_input_returns_empty_manifest(table):
    assert jobs.build_packing_manifest(table(DOCUMENT_SCHEMA, [])).count() == 0
