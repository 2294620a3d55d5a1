"""All credentials in these tests are synthetic; most come from a seeded random generator."""

from __future__ import annotations

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tossup.llm import jobs
from tossup.llm.forest import Forest, fit_forest
from tossup.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    fit_secret_filter,
    classify_candidates,
)

FILE_SCHEMA = "doc_id long, text string, path string"


def make_labelled_files(seed: int, count: int) -> list[tuple]:
    """Generate files with one candidate secret each, using the label as the document ID.

    The negative and positive examples in each pair differ in one signal: context, value or path.
    """
    rng, files = random.Random(seed), []
    for i in range(count):
        hex_token = "7" + "".join(rng.choices("0123456789abcdef", k=39))
        alnum_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(12, 30))
        )
        pairs = [
            [(f"commit {hex_token}", "a.txt"), (f"Bearer {hex_token}", "a.txt")],
            [
                (f"token={''.join(rng.sample(DICTIONARY, 4))}", None),
                (f"token={alnum_token}", None),
            ],
            [
                (f"pwd: {alnum_token}", "tests/fixtures.py"),
                (f"pwd: {alnum_token}", "deploy/prod.env"),
            ],
        ]
        line, path = rng.choice(pairs)[i % 2]
        files.append(
            (
                i % 2,
                f"{generate_prose(9, seed + i)} {line} {generate_prose(9, -i)}",
                path,
            )
        )
    return files


@pytest.fixture(scope="module")
def findings(table):
    candidates_df = find_candidates(table(FILE_SCHEMA, make_labelled_files(1000, 600)))
    return candidates_df.withColumnRenamed("doc_id", "label")


def test_each_rule_reports_matched_value_and_offset(table):
    templates = {
        "provider_key": "id {} ",
        "url_password": "mysql://root:{}@db.example.com ",
        "assignment": 'DB_PASSWORD = "{}", ',
        "long_token": "sha1 {}\n",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
    }
    values = [
        "AKIA" + "MADEUP23" * 2,
        "hunter22",
        "made-up!",
        "0a1b" * 10,
        "bWFkZSB1cA\n" * 5 + "==",
    ]
    text = f"😀 {generate_prose(30_000, 1)} " + "".join(
        map(str.format, templates.values(), values)
    )
    files_df = with_conflicting_columns(
        table(FILE_SCHEMA, [(None, text, None)] * 2 + make_edge_case_rows())
    )
    expected = [
        (None, rule, text.index(value), value)
        for rule, value in zip(templates, values, strict=True)
    ]
    assert_same_rows(
        find_candidates(files_df).select("doc_id", "rule", "start", "value"),
        expected * 2,
    )


def test_forest_removes_false_positives_from_held_out_findings(table, findings):
    held_out_df = find_candidates(table(FILE_SCHEMA, make_labelled_files(5000, 300)))
    classified_df = classify_candidates(held_out_df, fit_secret_filter(findings))
    results = collect_rows(classified_df.select("doc_id", "is_secret"))
    assert (
        len(results) == 300
        and sum(label == prediction for label, prediction in results) >= 294
    )
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Exchange", "Python", "UDF")
    )


def test_compiled_forest_returns_leaf_class_probabilities(table):
    examples_df = table(
        "x double, label int", [(float(i % 3), int(i % 3 == 1)) for i in range(90)]
    )
    forest = fit_forest(examples_df, ["x"], n_trees=3, depth=2, seed=0)
    actual_df = examples_df.select("x", forest.probability()).distinct()
    assert_same_rows(actual_df, [(0.0, 0.0), (1.0, 1.0), (2.0, 0.0)])


def test_compiled_forest_matches_spark_ml_probabilities(table):
    rng = random.Random(3)
    points = [(rng.random(), rng.gauss(0, 1e-6)) for _ in range(300)]
    rows = [(x, y, int(rng.random() < x * (y > 0))) for x, y in points]
    examples_df = table("x double, y double, label int", rows).coalesce(1)
    forest = fit_forest(examples_df, ["x", "y"], n_trees=5, depth=4, seed=1)
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        examples_df
    )
    classifier = RandomForestClassifier(
        numTrees=5, maxDepth=4, minInstancesPerNode=2, seed=1
    )
    model = classifier.fit(features_df)
    scored_df = features_df.select(forest.probability(), "features")
    probability_pairs = [
        (actual, model.predictProbability(features)[1])
        for actual, features in scored_df.head(100)
    ]
    assert len(set(probability_pairs)) > 10 and all(
        actual == pytest.approx(expected) for actual, expected in probability_pairs
    )


def test_job_detects_assignment_syntax_unseen_in_training(
    spark, table, findings, tmp_path
):
    templates = [
        'password  =  "{}"',
        "password\t= {}",
        'password := "{}"',
        "'password' => '{}'",
    ]
    templates += ['config["token"] = "{}"', '"secret"   :   "{}"', "pwd <- '{}'"]
    rng = random.Random(4)
    values = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=18))
        for _ in templates
    ]
    rows = [
        (i, f"{generate_prose(9, i)} {templates[i].format(value)}", None)
        for i, value in enumerate(values)
    ]
    table(DOCUMENT_SCHEMA, rows + make_edge_case_rows(100)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = jobs.secret_scan(spark, str(tmp_path), findings)
    expected = [
        (
            i,
            "assignment",
            text.index(value),
            18,
            hashlib.sha256(value.encode()).hexdigest(),
            True,
        )
        for (i, text, _), value in zip(rows, values, strict=True)
    ]
    assert_same_rows(actual_df.drop("score"), expected)


def test_classification_preserves_extra_columns(table):
    candidates_df = find_candidates(table(FILE_SCHEMA, [(1, "token=made-up", None)]))
    extended_df = candidates_df.selectExpr(
        "*", "'mine' AS digits", "'old' AS score", "1 AS `a.b`"
    )
    classified_df = classify_candidates(
        extended_df, Forest(["if(digits <= 0, 0.25D, 1D)"])
    )
    assert classified_df.columns == [
        *candidates_df.columns,
        "digits",
        "a.b",
        "score",
        "is_secret",
    ]
    assert [row[-4:] for row in collect_rows(classified_df)] == [
        ("mine", 1, 0.25, False)
    ]


@pytest.mark.parametrize("condition, verdict", [("false", True), ("label = 0", False)])
def test_empty_or_single_class_training_data_yields_constant_prediction(
    table, findings, condition, verdict
):
    forest = fit_secret_filter(findings.filter(condition))
    for rows in ([(1, "token=made-up", None)], []):
        classified_df = classify_candidates(
            find_candidates(table(FILE_SCHEMA, rows)), forest
        )
        assert collect_rows(classified_df.select("is_secret")) == [(verdict,)] * len(
            rows
        )
