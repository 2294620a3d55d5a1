from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    copy_with_flipped_labels,
)
from tests.support import assert_same_rows, collect_rows
from tossup.llm import jobs
from tossup.llm.byte_network import CHUNK_SIZE, CHUNK_OVERLAP, ByteNetwork, Chunks
from tossup.llm.examples import sample_examples
from tossup.llm.quality_classifier import fit_quality, score_quality

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained())
    )


@pytest.mark.parametrize(
    "size", [5, CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 120, 121, 5000]
)
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [row.tobytes() for row in Chunks.covering([b"before", text]).data[1:]]
    assert all(
        any(text[i : i + 5] in chunk for chunk in chunks) for i in range(size - 4)
    )


def reference_score(network: ByteNetwork, text: bytes) -> float:
    text = text.ljust(CHUNK_SIZE, b"\xff")
    chunk_starts = [
        *range(0, len(text) - CHUNK_SIZE, CHUNK_SIZE - CHUNK_OVERLAP),
        len(text) - CHUNK_SIZE,
    ]
    max_activations = [
        [
            max(
                sum(
                    weights @ network.embedding[text[position + offset]]
                    for offset, weights in enumerate(kernel)
                )
                for position in range(start, start + CHUNK_SIZE - len(kernel) + 1)
            )
            + bias
            for kernel, bias in zip(network.filters, network.filter_bias, strict=True)
        ]
        for start in chunk_starts
    ]
    pooled = np.concatenate(
        [np.mean(max_activations, axis=0), np.max(max_activations, axis=0)]
    )
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return float(1 / (1 + np.exp(-hidden @ network.output - network.output_bias[0])))


def test_scores_match_reference_convolution(table, network):
    rows = [
        (size, generate_prose(100, size)[:size], "s")
        for size in (0, 3, 64, 65, 120, 121, 300)
    ]
    expected = [(i, reference_score(network, text.encode())) for i, text, _ in rows]
    assert_same_rows(score_quality(table(DOCUMENT_SCHEMA, rows), network), expected)


def test_gradient_matches_finite_differences(network):
    texts = [generate_prose(n, n).encode() for n in (0, 3, 90, 200)]
    labels = np.array([0.0, 1, 0, 1])
    rng = np.random.default_rng(2)
    gradient = network.gradient(texts, labels)

    def compute_perturbed_loss(name: str, step: np.ndarray) -> float:
        scores = network._replace(**{name: getattr(network, name) + step}).predict(
            texts
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, param_gradient in gradient._asdict().items():
        step = rng.normal(0, 1e-7, param_gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert central_difference == pytest.approx(
            (param_gradient * step).sum(), rel=1e-3, abs=0
        ), name


def test_edge_case_scores_depend_only_on_full_text(table, network):
    rows = [
        *make_edge_case_rows(),
        (1, generate_prose(30_000, 9004) + " ### ###", "books"),
    ]
    expected = [
        (i, float(network.predict([(text or "").encode()])[0])) for i, text, _ in rows
    ]
    assert dict(expected)[1] != dict(expected)[9004]
    assert_same_rows(
        score_quality(with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), network),
        expected,
    )


def test_sampling_respects_limit_and_skips_nulls_and_duplicates(table):
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, make_edge_case_rows()))
    labels_df = table(
        LABEL_SCHEMA,
        [(9000, 0), (9001, 0), (9003, None), (None, 1), (9006, 1), (9006, 1)],
    )
    sampled_df = sample_examples(docs_df, labels_df, 10, seed=0).select("text", "label")
    assert_same_rows(
        sampled_df,
        [("", 0), (min(generate_prose(90, 9006), generate_prose(90, 9007)), 1)],
    )
    assert sample_examples(docs_df, labels_df, 1, seed=0).count() == 1


def test_model_fitted_without_labels_scores_one_half(table):
    docs_df = table(DOCUMENT_SCHEMA, [(1, "text", "s")])
    network = fit_quality(docs_df, table(LABEL_SCHEMA, []))
    assert collect_rows(score_quality(docs_df, network)) == [(1, 0.5)]
    assert score_quality(table(DOCUMENT_SCHEMA, []), network).count() == 0


@pytest.fixture(scope="module")
def scored(spark, sample) -> list[tuple]:
    return collect_rows(jobs.quality_classifier(spark, sample))


def test_held_out_labels_do_not_affect_scores(spark, sample, scored, tmp_path):
    flipped_dir = copy_with_flipped_labels(
        spark, sample, tmp_path, "crc32(string(doc_id)) % 5 = 0"
    )
    assert_same_rows(jobs.quality_classifier(spark, flipped_dir), scored)


def test_job_is_accurate_on_held_out_documents(spark, sample, scored):
    true_labels = dict(
        collect_rows(
            spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "quality")
        )
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, held_out, _, _ in scored
    )
    for label in (0, 1):
        predicted = [
            p
            for i, held_out, _, p in scored
            if held_out and true_labels.get(i) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0
