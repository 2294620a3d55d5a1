"""Language identification tests using three synthetic languages."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir
from tossup.llm import jobs
from tossup.llm.language_id import fit_languages, identify_languages
from tossup.llm.word_crf import TrainingConfig, forward_backward
from tossup.llm.word_features import unicode_alphabet, extract_words

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka ta pa ki ti pu na".split(),
    "bb": "sch ung ber keit en öl".split(),
    "cc": "ом ра ни ка ть".split(),
}


def generate_text(language: str, n_words: int, seed: int) -> str:
    """Generate text in ``language``. Every fifth word is ``so``, shared by all three languages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join("so" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (generate_text(lang, 60, i), lang) for lang in ("aa", "bb") for i in range(300)
    ]
    rows += [(generate_text("cc", 60, i), "cc") for i in range(4)] + [
        (generate_text("aa", 60, 0), "aa")
    ] * 500
    rows += [(None, "xx"), ("12 34", "yy"), ("unlabelled", None)]
    return fit_languages(
        with_conflicting_columns(table(LABELLED_SCHEMA, rows)), max_examples=90
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    transitions = rng.normal(size=(3, 3)) * 2
    label_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    start = 0
    for length in filter(None, lengths):
        paths, row_indices = list(product(range(3), repeat=length)), start + np.arange(
            length
        )
        path_scores = [
            scores[row_indices, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            label_marginals[row_indices, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
        start += length
    result = forward_backward(scores, transitions, lengths)
    assert np.allclose(result.labels, label_marginals) and np.allclose(
        result.transitions, transition_counts
    )


def test_tokenizes_letters_and_combining_marks_case_insensitively():
    words = extract_words(
        ["Été, 1été", "", "\u0301 2", "😀 हिन्दी x"], unicode_alphabet()
    )
    assert words.offsets.tolist() == [0, 2, 2, 2, 4]
    assert words.entries.tolist() == [0, 0, 1, 2]
    assert words.starts.tolist() == [0, 6, 2, 9]
    word_indices, _ = words.vocabulary.spelling_features(20)
    assert np.bincount(word_indices).tolist() == [
        3 + 2 + 1 + 6,
        6 + 5 + 4 + 3 + 8,
        1 + 2,
    ]


def test_fit_learns_rare_language_and_skips_languages_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")
    assert all(len(lexicon) for lexicon in model.lexicons)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_detects_language_switches_and_labels_shared_words_by_context(table, model):
    segments = [("aa", 15), ("cc", 5), ("bb", 40), ("aa", 10)]
    segment_texts = [
        generate_text(lang, n_words, 1000 + n_words) for lang, n_words in segments
    ]
    text = "😀 " + ", ".join(segment_texts)
    [(_, language, score, spans)] = collect_rows(
        identify_languages(table(DOCUMENT_SCHEMA, [(1, text, "s")]), model)
    )
    assert [span["language"] for span in spans] == [lang for lang, _ in segments]
    assert [text[span["start"] : span["end"]] for span in spans] == segment_texts
    assert language == "bb" and 0.5 < score < 0.8


def test_classifies_edge_cases_and_does_not_truncate_long_texts(table, model):
    late_switch_row = (
        1,
        f"{generate_text('aa', 5000, 1)} {generate_text('bb', 25_000, 2)}",
        "s",
    )
    rows = [
        late_switch_row,
        (2, "12 \u0301 !", "s"),
        (3, "ka" * 100_000, "s"),
        *make_edge_case_rows(100),
    ]
    result_df = identify_languages(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), model
    )
    assert "Exchange" not in get_physical_plan(result_df)
    predictions = collect_rows(result_df)
    assert [prediction[0] for prediction in predictions] == [row[0] for row in rows]
    assert [prediction[1] for prediction in predictions[:3]] == ["bb", "und", "aa"]
    for (_, text, _), (_, language, score, spans) in zip(
        rows, predictions, strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1 and spans
        else:
            assert (language, score, spans) == ("und", 0, [])


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ("und", 0)), ([("a", "xx")], ("xx", 1))]
)
def test_handles_fewer_than_two_languages(table, examples, verdict):
    fitted_model = fit_languages(
        table(LABELLED_SCHEMA, examples), plan=TrainingConfig(steps=2)
    )
    result_df = identify_languages(
        table(DOCUMENT_SCHEMA, [(1, "x y", "s")]), fitted_model
    )
    assert_same_rows(result_df.select("language", "score"), [verdict])
    assert identify_languages(table(DOCUMENT_SCHEMA, []), fitted_model).count() == 0


def test_job_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    docs = spark.read.parquet(f"{get_sample_dir('sf0.01')}/documents.parquet")
    result_df = jobs.language_id(spark, get_sample_dir("sf0.01"))
    holdout_df = result_df.filter("held_out").join(docs, "doc_id")
    assert holdout_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97

    masked_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'zz', lang)")
    relabelled_df = docs.withColumns({"lang": masked_lang, "source": F.lit("other")})
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.language_id(spark, str(tmp_path)), result_df.toArrow())
