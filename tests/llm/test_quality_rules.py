from __future__ import annotations

import random
from collections import Counter

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    run_reference_sql,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_rows
from tossup.llm import jobs
from tossup.llm.quality_rules import Rule, apply_rules, filter_by_rules

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_repetitive_text_and_edge_cases(table):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "<é>\t", "\n", "a\r\n", "😀\x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60))), "s")
        for i in range(300)
    ]
    rows += make_edge_case_rows()
    actual_df = apply_rules(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        actual_df, [(doc_id, *reference_counts(text)) for doc_id, text, _ in rows]
    )


def test_counts_single_duplicate_line_in_large_document(table):
    text = "a b c d e\n" + "\n".join(map(str, range(500_000))) + "\na b c d e"
    actual_df = apply_rules(table(DOCUMENT_SCHEMA, [(1, text, "s")]))
    assert collect_rows(
        actual_df.select("n_words", "n_dup_lines", "n_repeat_words")
    ) == [(500_010, 1, 10)]


def test_each_rule_flags_only_its_target_defect(table):
    # Each text is constructed to violate exactly one rule.
    words = generate_prose(120, 1).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    texts_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(w if len(w) < 5 else w * 4 for w in words),
        "symbols": " ".join(w if len(w) < 5 else w + "##" for w in words),
        "capitals": " ".join(words).upper(),
        "letterless_words": " ".join(f"{w} {i}" for i, w in enumerate(words)),
        "stuttering": " ".join(f"{w} {w}" for w in words),
        "stop_words": " ".join(w for w in words if len(w) > 5),
        "repeated_lines": "\n".join(f"{line}\nmenu\nmenu" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}… " for line in lines),
    }
    rows = [
        (i, text, "s")
        for i, text in enumerate([*texts_by_rule.values(), generate_prose(120, 1)])
    ]
    actual = collect_rows(
        apply_rules(table(DOCUMENT_SCHEMA, rows)).select("failed_rules", "kept")
    )
    assert actual == [*(([name], False) for name in texts_by_rule), ([], True)]


def test_ratio_threshold_is_inclusive(table):
    filler = [f"w{i}" for i in range(40)]
    rows = [(n, " ".join([*"abcde", *filler[:n], *"abcde"]), "s") for n in (39, 40)]
    rules = [Rule("repeats", "n_repeat_words", "n_words", high=0.2)]
    assert collect_rows(
        filter_by_rules(table(DOCUMENT_SCHEMA, rows), rules).select("doc_id")
    ) == [(40,)]


def test_filter_preserves_columns_and_handles_empty_input(table):
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, make_edge_case_rows()))
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if len(split_on_whitespace(row[1])) >= 10
    ]
    assert filter_by_rules(docs_df).columns == docs_df.columns
    assert_same_rows(filter_by_rules(docs_df), expected)
    assert filter_by_rules(table(DOCUMENT_SCHEMA, [])).count() == 0


def test_job_matches_reference_sql_without_shuffles_or_python_udfs(spark, sample):
    actual_df = jobs.quality_rules(spark, sample)
    assert_same_rows(
        actual_df.drop("kept", "failed_rules"), run_reference_sql("word_counts", sample)
    )
    assert not any(
        node in get_physical_plan(actual_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_kept_flag_agrees_with_quality_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    joined_df = (
        jobs.quality_rules(spark, sample)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    results = collect_rows(joined_df.select("kept", "quality"))
    assert sum(kept == quality for kept, quality in results) >= 0.99 * len(results)
