from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir
from tossup.llm import jobs
from tossup.llm.prefix_doubling import find_repeated_prefixes
from tossup.llm.substring_dedup import remove_duplicate_substrings


def reference_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\x01" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((row[0], len(text), spans, deduplicated))
    return results


def reference_passages(rows: list[tuple], min_words: int) -> list[list[dict]]:
    words_by_doc = [tuple(split_on_whitespace(row[1])) for row in rows]
    ngrams_by_doc = [
        [words[i : i + min_words] for i in range(len(words) - min_words + 1)]
        for words in words_by_doc
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    spans_by_doc = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        shared_mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                shared_mask[i : i + min_words] = b"\x01" * min_words
        spans_by_doc.append(
            [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\x01+", shared_mask)
            ]
        )
    return spans_by_doc


def test_dedup_matches_brute_force_near_length_threshold(table):
    rng = random.Random(1)
    source = generate_prose(30_000, 9004)
    texts = [
        source[-450:],
        source[65_300:65_750],
        "a" * 400,
        "b" * 401,
        "é" * 333,
        "no " * 200,
    ]
    for i in range(150):
        start = rng.randrange(3000)
        size = rng.choice([399, 400, 401, rng.randint(300, 900)])
        prefix, suffix = (
            generate_prose(rng.choice([0, 3, 40]), 2 * i + side) for side in (0, 1)
        )
        texts.append(prefix + source[start : start + size] + suffix)
    for _ in range(20):
        texts.append(
            "".join(
                rng.choice(["to ", "be ", "or "]) * rng.randint(20, 150)
                for _ in range(4)
            )
        )
    texts += [
        source[5000:5250],
        source[5250:5500],
        generate_prose(90, 7) + " again " + generate_prose(90, 7),
    ]
    rows = [*((i, text, "s") for i, text in enumerate(texts)), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)).repartition(3)
    assert_same_rows(remove_duplicate_substrings(docs_df), reference_dedup(rows, 400))


@pytest.mark.parametrize("length", [1, 13, 21])
def test_dedup_matches_brute_force_with_short_thresholds_on_binary_alphabet(
    table, length
):
    rng = random.Random(length)
    size = 2 ** (length // 3 + 2)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(size))), "s") for i in range(30)
    ]
    rows.append((30, "c", "s"))
    assert_same_rows(
        remove_duplicate_substrings(table(DOCUMENT_SCHEMA, rows), length),
        reference_dedup(rows, length),
    )


def test_cross_document_passages_match_brute_force(table):
    rng = random.Random(2)
    source = split_on_whitespace(generate_prose(3000, 1))
    unshared_text = generate_prose(70, 2)
    texts = [
        f"{unshared_text} {unshared_text} {unshared_text}",
        f"{generate_prose(60, 3)} {generate_prose(60, 3)} x",
        generate_prose(55, 3),
    ]
    texts += [
        "no " * 60,
        "yes " * 200,
        "yes\n" * 51,
        " ".join(split_on_whitespace(generate_prose(30_000, 9004))[-51:]),
    ]
    for i in range(150):
        start = rng.randrange(1500)
        size = rng.choice([50, 51, 52, rng.randint(30, 150)])
        passage = rng.choice([" ", "\n", " \t"]).join(source[start : start + size])
        texts.append(
            " ".join(
                [
                    generate_prose(rng.choice([0, 3, 40]), 100 + i),
                    *[passage] * (1 + i % 3),
                ]
            )
        )
    texts += [" ".join(rng.choices("ab", [15, 1], k=300)) for _ in range(10)]
    rows = [*((i, text, "s") for i, text in enumerate(texts)), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)).repartition(3)
    expected = [
        (row[0], spans)
        for row, spans in zip(rows, reference_passages(rows, 51), strict=True)
    ]
    assert_same_rows(
        remove_duplicate_substrings(docs_df, shared_words=51).select(
            "doc_id", "shared"
        ),
        expected,
    )


def test_equal_prefixes_share_rank_and_stop_at_sequence_boundaries(table):
    rows = [(0, i, symbol) for i, symbol in enumerate("bananana")] + [
        (8, 8, "n"),
        (8, 9, "x"),
    ]
    ranks_df = find_repeated_prefixes(
        table("sequence long, position long, symbol string", rows), 7
    )
    ranks_by_level = {
        0: {1: 1, 3: 1, 5: 1, 7: 1, 2: 2, 4: 2, 6: 2, 8: 2},
        1: {1: 1, 3: 1, 5: 1, 2: 2, 4: 2, 6: 2},
        2: {1: 1, 3: 1, 2: 2, 4: 2},
    }
    expected = [
        (level, *position_rank)
        for level, ranks in ranks_by_level.items()
        for position_rank in ranks.items()
    ]
    assert_same_rows(ranks_df.select("level", "position", "rank"), expected)


def test_cross_sequence_mode_drops_prefixes_unique_to_one_sequence(table):
    rows = [(0, i, symbol) for i, symbol in enumerate("banana")] + [
        (6, 6, "n"),
        (6, 7, "a"),
    ]
    symbols_df = table("sequence long, position long, symbol string", rows)
    ranks_df = find_repeated_prefixes(symbols_df, 7, across=True).filter("level > 0")
    assert_same_rows(
        ranks_df.select("level", "position", "rank"), [(1, 2, 2), (1, 4, 2), (1, 6, 2)]
    )


def test_empty_input_returns_no_rows(table):
    assert (
        remove_duplicate_substrings(table(DOCUMENT_SCHEMA, []), shared_words=51).count()
        == 0
    )


def test_job_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    shared_word_counts = [
        sum(s["end"] - s["start"] for s in spans)
        for spans in reference_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            word_count,
        )
        for (doc_id, size, spans, deduplicated), word_count in zip(
            reference_dedup(rows, 400), shared_word_counts, strict=True
        )
    ]
    assert_same_rows(jobs.substring_dedup(spark, data_dir), expected)
