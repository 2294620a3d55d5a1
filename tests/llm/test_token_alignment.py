from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir
from tossup.llm import jobs
from tossup.llm.token_alignment import align_tokens
from tossup.llm.tokenizer_pair import LINK_BITS, TokenizerPair

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATHS = [str(TOKENIZER_DIR / name) for name in jobs.ALIGNED_TOKENIZER_FILES]


@cache
def tokenizers() -> tuple[Tokenizer, list[bytes], SentencePieceProcessor]:
    """Load tokenizer A, its token bytes and tokenizer B.

    A's token bytes are read from a copy of its vocabulary in tiktoken format.
    """
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    base64_tokens = (TOKENIZER_DIR / "byte_bpe_50k.tiktoken").read_bytes().split()[::2]
    return (
        tokenizer_a,
        [*map(base64.b64decode, base64_tokens)],
        SentencePieceProcessor(model_file=TOKENIZER_PATHS[1]),
    )


def piece_to_bytes(piece: str) -> bytes:
    byte_match = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_match[1]) if byte_match else piece.replace("▁", " ").encode()
    )


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    tokenizer_a, a_vocab, tokenizer_b = tokenizers()
    a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [a_vocab[i] for i in a_ids]
    b_bytes = [piece_to_bytes(tokenizer_b.id_to_piece(i)) for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    b_count_by_end = {
        end: count for count, end in enumerate(accumulate(map(len, b_bytes)), 1)
    }
    groups, a_start, b_start = [], 0, 0
    for count, end in enumerate(accumulate(map(len, a_bytes)), 1):
        if end in b_count_by_end:
            groups.append((a_ids[a_start:count], b_ids[b_start : b_count_by_end[end]]))
            a_start, b_start = count, b_count_by_end[end]
    return groups


def serialize_groups(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    groups_by_doc = [reference_groups(row[1]) for row in rows]
    pair_counts = Counter((a[-1], b[-1]) for groups in groups_by_doc for a, b in groups)
    max_count_by_b = {b: count for (_, b), count in reversed(pair_counts.most_common())}
    documents = [
        (
            row[0],
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            sum(pair_counts[a[-1], b[-1]] == max_count_by_b[b[-1]] for a, b in groups),
            sum(pair_counts[a[-1], b[-1]] for a, b in groups),
            serialize_groups(groups),
        )
        for row, groups in zip(rows, groups_by_doc, strict=True)
    ]
    return documents, [
        (a, b, count, count == max_count_by_b[b])
        for (a, b), count in pair_counts.items()
    ]


@pytest.mark.parametrize("cached_words", [0, 50, 100_000])
def test_word_cache_does_not_affect_alignment(cached_words):
    rng = random.Random(cached_words)
    fragments = [
        *"      \n\r\t\x00\x85\xa0\u2028\u3000.;'é漢😀1«",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    fragments += ["<s>", "<0x41>", ";\r", "Дом"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
    ] + ["a ▁b c"]
    pair = TokenizerPair(
        Path(TOKENIZER_PATHS[0]).read_text(),
        Path(TOKENIZER_PATHS[1]).read_bytes(),
        cached_words,
    )
    assert pair.goes_by_word == bool(cached_words)
    batches = [pa.array(texts).slice(start, 500) for start in range(0, len(texts), 500)]
    actual = [
        row
        for batch in [*batches, batches[-1]]
        for row in pair.align(batch).to_pylist()
    ]
    for text, row in zip([*texts, texts[-1]], actual, strict=True):
        groups = reference_groups(text)
        assert row == {
            "a_ids": [i for a, _ in groups for i in a],
            "b_ids": [i for _, b in groups for i in b],
            "links": [a[-1] << LINK_BITS | b[-1] for a, b in groups],
            "groups": serialize_groups(groups),
        }


def test_word_round_trip_failure_affects_only_its_document():
    texts = [
        generate_prose(90, 1),
        "one bro▁ken word",
        "ends in a space ",
        " starts with one",
        generate_prose(90, 2),
    ]
    pair = TokenizerPair(
        Path(TOKENIZER_PATHS[0]).read_text(),
        Path(TOKENIZER_PATHS[1]).read_bytes(),
        1000,
    )
    actual = pair.align(pa.array(texts))["groups"].to_pylist()
    assert actual == [serialize_groups(reference_groups(text)) for text in texts]
    assert [bool(groups) for groups in actual] == [True, False, True, True, True]


def test_alignment_matches_brute_force_on_duplicates_and_edge_cases(table):
    rows = [
        (i, generate_prose(40, i % 7), "s") for i in range(60)
    ] + make_edge_case_rows(8000)
    rows += [(1000 + i, "Unbelievably 2024 tokenizers!", "s") for i in range(300)]
    rows += [
        (70, "a piece ▁ mark", "s"),
        (71, "<|endoftext|> </s>", "s"),
        (72, "a", "s"),
    ]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)).withColumn(
        "digest", F.lit(1)
    )
    alignment = align_tokens(docs_df.repartition(4), *TOKENIZER_PATHS)
    expected_documents, expected_pairs = reference_alignment(rows)
    assert_same_rows(
        alignment.documents.select("*", "kept.groups").drop("kept"), expected_documents
    )
    assert_same_rows(alignment.pairs, expected_pairs)
    assert (70, 0, 0, 0, 0, 0, "") in expected_documents


def test_invalid_utf8_yields_no_tokens(table):
    docs_df = table("doc_id long, text binary", [(1, b"broken \xff")])
    alignment = align_tokens(
        docs_df.withColumn("text", F.col("text").cast("string")), *TOKENIZER_PATHS
    )
    assert collect_rows(alignment.documents.drop("kept")) == [(1, 0, 0, 0, 0, 0)]


def test_empty_input_returns_no_rows(table):
    assert [
        df.count() for df in align_tokens(table(DOCUMENT_SCHEMA, []), *TOKENIZER_PATHS)
    ] == [0, 0]


def test_job_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (*row[:4], *row[3:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest())
        for row in reference_alignment(rows)[0]
    ]
    assert_same_rows(jobs.tokenizer_alignment(spark, data_dir), expected)
