"""The insults and their obfuscated variants in this module are synthetic test data."""

from __future__ import annotations

import math
import random
import re
import zlib

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    copy_with_flipped_labels,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir
from tossup.llm import jobs
from tossup.llm.lexicon import ENGLISH_ABUSE, Lexicon, TermMatcher
from tossup.llm.toxicity import fit_lexicon, score_toxicity

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You IDIOTS! Stupid, stupid.", {"idiot*": 1, "stupid": 2}),
        ("1d10t l0$er 1oser $túp!d", {"idiot*": 1, "loser": 2, "stupid": 1}),
        ("ѕсum ｍｏｒｏｎ tr​ash", {"scum": 1, "moron*": 1, "trash": 1}),
        ("scum$$$ worthle$$", {"scum": 1, "worthless": 1}),
        ("shut,\n up", {"shut up": 1}),
        (
            "ki11 yourself, k1l1 yourse1f, go to he1l",
            {"kill yourself": 2, "go to hell": 1},
        ),
        ("go to heil, ldlot", {}),
        ("an oxymoron, a closer, a dumbbell", {}),
        ("pond scum in tr4sh cans", {}),
        ("trash can, you trash, pond scum scum", {"trash": 1, "scum": 1}),
    ],
)
def test_matcher_finds_obfuscated_terms_and_ignores_benign_phrases(text, expected):
    terms = list(ENGLISH_ABUSE.weights)
    counts, _ = TermMatcher(terms, ENGLISH_ABUSE.exceptions).count(text)
    assert {terms[term_index]: n for term_index, n in counts.items()} == expected


def test_term_counts_match_reference_regexes():
    rng = random.Random(1)
    terms = ["a", "a*", "ab", "ab*", "a b", "b a b*", "bb"]
    for _ in range(200):
        text = " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(30)
        )
        counts, _ = TermMatcher(terms).count(text)
        patterns = [r"(?=\b" + term.replace("*", r"\w*") + r"\b)" for term in terms]
        assert [counts[i] for i in range(len(terms))] == [
            len(re.findall(p, text)) for p in patterns
        ]


def test_scoring_handles_edge_cases_and_term_at_end_of_text(table):
    rows = [(1, "scum " + "word " * 299, "s"), (None, "word " * 39_899 + "scum", None)]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, rows + make_edge_case_rows())
    )
    logit_contributions = [
        (1, 3 / 2),
        (None, 3 / 20),
        *((doc_id, 0) for doc_id, _, _ in make_edge_case_rows()),
    ]
    expected = [
        (i, 1 / (1 + math.exp(5 - x)), ["scum"] if x else [])
        for i, x in logit_contributions
    ]
    assert_same_rows(score_toxicity(docs_df, Lexicon({"scum": 3})), expected)


def test_fit_lexicon_adds_stem_and_removes_benign_term(table):
    suffixes = {0: "xyqwa xyqwo", 4: "xyqwi xyqwu bystander", 1: "clown"}
    rows = [
        (i, f"{generate_prose(60, i)} {suffixes.get(i % 8, '')}", "s")
        for i in range(240)
    ]
    labels_df = table(
        LABEL_SCHEMA,
        [(i, int(i % 4 == 0)) for i in range(240)] + [(9000, 1), (9004, 0)],
    )
    weights = fit_lexicon(
        table(DOCUMENT_SCHEMA, rows + make_edge_case_rows()), labels_df
    ).weights
    assert set(weights) ^ set(ENGLISH_ABUSE.weights) == {"xyqw*", "clown"}


def test_fit_lexicon_learns_all_predictive_terms_despite_per_pass_limit(table):
    insults = ["xyqwa", "jjwex", "qqhyc", "wcxjo", "hxhxq"]
    rows = [
        (i, f"{generate_prose(40, i)} {[*insults, *[''] * 15][i % 20]}", "s")
        for i in range(300)
    ]
    labels_df = table(LABEL_SCHEMA, [(i, int(i % 20 < 5)) for i in range(300)])
    lexicon = fit_lexicon(
        table(DOCUMENT_SCHEMA, rows), labels_df, Lexicon({}), terms_per_pass=2
    )
    assert set(lexicon.weights) == set(insults)


def test_empty_input_or_non_toxic_labels_leave_lexicon_unchanged(table):
    assert (
        fit_lexicon(table(DOCUMENT_SCHEMA, []), table(LABEL_SCHEMA, []))
        == ENGLISH_ABUSE
    )
    assert (
        fit_lexicon(
            table(DOCUMENT_SCHEMA, make_edge_case_rows()),
            table(LABEL_SCHEMA, [(9001, 0)]),
        )
        == ENGLISH_ABUSE
    )
    assert score_toxicity(table(DOCUMENT_SCHEMA, [])).count() == 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    flipped_dir = copy_with_flipped_labels(
        spark, data_dir, tmp_path, "crc32(string(doc_id)) % 4 = 2"
    )
    assert_same_rows(jobs.toxicity(spark, flipped_dir), jobs.toxicity(spark, data_dir))


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    scored = collect_rows(jobs.toxicity(spark, data_dir))
    true_labels = dict(
        collect_rows(
            spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
        )
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, held_out, _, _ in scored
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predicted = [
            p
            for i, held_out, _, p in scored
            if held_out and true_labels.get(i) == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0
