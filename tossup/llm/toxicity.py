"""Score toxicity with a weighted lexicon, and fit such a lexicon from labelled texts.

The log odds that a text is toxic are a low baseline plus the summed weights of its matched terms,
with the sum normalized by a scale that grows with text length. Scoring is map-only and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.llm.batches import split_words, slice_by_text_size
from tossup.llm.examples import sample_examples
from tossup.llm.expressions import text_or_empty
from tossup.llm.lexicon import ENGLISH_ABUSE, Lexicon, TermMatcher, length_scale
from tossup.llm.minhash import Banding, band_hashes
from tossup.operators.bloom import might_match
from tossup.sources.scratch import materialize, materialize_with

# The log odds of a text with no matching terms.
BASE_LOG_ODDS = -5.0

_SLICE_BYTES = 2 << 20
_STEM_LENGTHS = range(3, 10)
_CANDIDATE_WEIGHTS = np.array([0, 1, 2, 3, 4, 5, 6, 8, 12])
# Minimum log-likelihood gain required to add a term to the lexicon or change its initial weight.
_MIN_EVIDENCE = 8.0
_WEIGHT_PENALTY = 0.05


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``terms`` for each input row.

    The score depends only on ``text``, which is never truncated. Null and empty texts match no
    terms. Duplicate rows and null ids are scored like any other row, and extra columns are ignored.
    Empty input yields no rows.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, lexicon.exceptions)
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            counts, n_words = zip(
                *map(matcher.count, batch["text"].to_pylist()), strict=True
            )
            totals = [
                sum(weights[term] * n for term, n in matches.items())
                for matches in counts
            ]
            matched_terms = [
                [terms[term] for term in sorted(matches)] for matches in counts
            ]
            log_odds = BASE_LOG_ODDS + np.array(totals) / length_scale(
                np.array(n_words)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.exp(-np.logaddexp(0, -log_odds)),
                    "terms": pa.array(matched_terms, pa.list_(pa.string())),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, terms array<string>"
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = ENGLISH_ABUSE,
    max_examples: int = 20_000,
    terms_per_pass: int = 500,
    seed: int = 0,
) -> Lexicon:
    """Extend and reweight the ``initial`` lexicon to predict each ``doc_id``'s 0/1 ``label``.

    Fitting uses a random sample of at most ``max_examples`` distinct, untruncated texts, with most
    near-duplicates removed. All words and stems associated with label 1 compete as candidates, so
    a word that merely co-occurs with toxic terms is not selected.

    In each pass, Spark computes every candidate's gain given the current lexicon. The top
    ``terms_per_pass`` are then fitted jointly with the terms already selected. That number only
    controls the work per pass, since fitting continues until no remaining term has a positive gain.

    Null labels are ignored. If there are no examples, ``initial`` is returned unchanged.
    """
    examples = _drop_near_duplicates(
        sample_examples(docs, labels, max_examples, seed), seed
    )
    sample, metrics = materialize_with(examples, F.avg("label").alias("share"))
    if metrics["share"] is None:
        return initial
    candidates = materialize(_find_candidate_terms(sample, metrics["share"]))
    candidate_counts = (
        _sightings(sample).filter(might_match(candidates)).join(candidates, "term")
    )
    candidate_counts = materialize(candidate_counts)

    terms = list(initial.weights)
    occurrences = _match_occurrences(sample, terms, 0, initial.exceptions)
    while True:
        weights = _fit_weights(
            occurrences, np.array([initial.weights.get(t, 0.0) for t in terms])
        )
        added_log_odds = _compute_added_log_odds(
            docs.sparkSession, occurrences, weights
        )
        new_terms = _select_terms_by_gain(
            candidate_counts, added_log_odds, terms, terms_per_pass
        )
        if not new_terms:
            nonzero = {
                t: weight
                for t, weight in zip(terms, weights.tolist(), strict=True)
                if weight
            }
            return Lexicon(nonzero, initial.exceptions)
        new_occurrences = _match_occurrences(
            sample, new_terms, len(terms), initial.exceptions
        )
        terms, occurrences = terms + new_terms, pa.concat_tables(
            [occurrences, new_occurrences]
        )


def _drop_near_duplicates(examples: DataFrame, seed: int) -> DataFrame:
    """Keep one example per MinHash bucket and label."""

    def add_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            buckets = band_hashes(batch["text"], 5, Banding(1, 1), seed).ravel()
            yield batch.append_column("family", pa.array(buckets))

    bucketed = examples.select("draw", "text", "label").mapInArrow(
        add_bucket, "draw long, text string, label int, family long"
    )
    text = F.min_by("text", "draw").alias("text")
    return (
        bucketed.groupBy("family", "label")
        .agg(F.min("draw").alias("draw"), text)
        .drop("family")
    )


def _find_candidate_terms(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Return words and stems strongly overrepresented in toxic texts and found in at least two."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, terms, term_idx, text_idx, _ in _iter_term_counts(batches):
            n_toxic = np.bincount(term_idx, batch["label"].to_numpy()[text_idx]).astype(
                np.int64
            )
            yield pa.record_batch(
                {"term": terms, "texts": np.bincount(term_idx), "toxic": n_toxic}
            )

    counts = sample.mapInArrow(
        count_texts, "term string, texts long, toxic long"
    ).groupBy("term")
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    return counts.filter(f"toxic >= 2 AND toxic >= sqrt({toxic_rate}) * texts").select(
        "term"
    )


def _sightings(sample: DataFrame) -> DataFrame:
    """Return ``draw``, ``label``, ``term`` and ``count`` for every word and stem in each text."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, terms, term_idx, text_idx, counts in _iter_term_counts(batches):
            rows = batch.select(["draw", "label"]).take(text_idx)
            yield rows.append_column("term", terms.take(term_idx)).append_column(
                "count", counts
            )

    return sample.mapInArrow(
        explode_terms, "draw long, label int, term string, count double"
    )


def _iter_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield sparse term counts per batch, once for full words and once for each stem length.

    Each tuple holds the batch, its distinct terms, and parallel arrays of term indices, text
    indices and counts divided by the text's length scale.
    """
    matcher = TermMatcher()
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        normalized = [
            " ".join(matcher.words(text)) for text in batch["text"].to_pylist()
        ]
        words, codes, offsets = split_words(pa.array(normalized))
        row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        for terms in [words, *(_stems(words, length) for length in _STEM_LENGTHS)]:
            terms = terms.dictionary_encode()
            term_idx = terms.indices.fill_null(-1).to_numpy()[codes].astype(np.int64)
            pairs, counts = np.unique(
                (term_idx * len(batch) + row_idx)[term_idx >= 0], return_counts=True
            )
            term_idx, text_idx = np.divmod(pairs, len(batch))
            scaled_counts = pa.array(counts / length_scale(np.diff(offsets))[text_idx])
            yield batch, terms.dictionary, term_idx, text_idx, scaled_counts


def _compute_added_log_odds(
    spark: SparkSession, occurrences: pa.Table, weights: np.ndarray
) -> DataFrame:
    """Return the log odds ``added`` by the weights to each matching example, keyed by ``draw``."""
    contributions = (
        weights[occurrences["term"].to_numpy()] * occurrences["count"].to_numpy()
    )
    draws, example_idx = np.unique(occurrences["draw"].to_numpy(), return_inverse=True)
    sums = np.bincount(example_idx, contributions).astype(np.float64)
    return spark.createDataFrame(pa.table({"draw": draws, "added": sums}))


def _select_terms_by_gain(
    counts: DataFrame, added_log_odds: DataFrame, exclude: list[str], n: int
) -> list[str]:
    """Return the top ``n`` terms not in ``exclude``, by individual penalized likelihood gain."""

    def log_likelihood(weight: float) -> str:
        log_odds = f"({BASE_LOG_ODDS} + zeroifnull(added) + {weight} * count)"
        return f"-log1p(exp(least(if(label = 1, -{log_odds}, {log_odds}), 700)))"

    gains = (
        f"sum({log_likelihood(w)} - {log_likelihood(0)}) - {_MIN_EVIDENCE + _WEIGHT_PENALTY * w}"
        for w in _CANDIDATE_WEIGHTS[1:]
    )
    # Break ties by preferring full words, then longer terms, to reduce false positives.
    order = [
        F.desc("gain"),
        F.col("term").endswith("*"),
        F.desc(F.length("term")),
        "term",
    ]
    term_gains = (
        # Safe to broadcast: there is at most one row per example.
        counts.join(F.broadcast(added_log_odds), "draw", "left")
        .groupBy("term")
        .agg(F.expr(f"round(greatest({', '.join(gains)}), 6) AS gain"))
        .filter("gain > 0")
        .filter(
            ~F.array_contains(typed_literal(exclude, "array<string>"), F.col("term"))
        )
    )
    return [row.term for row in term_gains.orderBy(*order).limit(n).collect()]


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix as a wildcard term, or null if the word is too short."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _match_occurrences(
    sample: DataFrame, terms: list[str], offset: int, exceptions: Collection[str]
) -> pa.Table:
    """Like `_sightings`, but match ``terms`` as scoring does and index them from ``offset``."""
    schema = pa.schema(
        {"draw": "int64", "label": "int32", "term": "int32", "count": "double"}
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            records = []
            for row in batch.to_pylist():
                counts, n_words = matcher.count(row["text"])
                for term, n in counts.items():
                    records.append(
                        row
                        | {"term": offset + term, "count": n / length_scale(n_words)}
                    )
            yield pa.RecordBatch.from_pylist(records, schema)

    matches = sample.mapInArrow(
        count_terms, "draw long, label int, term int, count double"
    ).toArrow()
    return matches.sort_by([("term", "ascending"), ("draw", "ascending")])


def _fit_weights(occurrences: pa.Table, initial: np.ndarray) -> np.ndarray:
    """Fit term weights by greedy coordinate ascent on the penalized log-likelihood."""
    draw, label, term_idx, count = (column.to_numpy() for column in occurrences.columns)
    text_idx = np.unique(draw, return_inverse=True)[1]
    weight_grid = np.column_stack(
        [initial, np.tile(_CANDIDATE_WEIGHTS, (len(initial), 1))]
    )
    delta = np.abs(weight_grid - initial[:, None])
    penalty = _MIN_EVIDENCE * (delta > 0) + _WEIGHT_PENALTY * delta
    terms = np.arange(len(initial))
    selected = np.zeros(len(initial), int)
    log_lik = np.zeros((weight_grid.shape[1], len(term_idx)))
    stale = np.arange(len(term_idx))
    while True:
        weights = weight_grid[terms, selected]
        contributions = weights[term_idx] * count
        other_contrib = (
            np.bincount(text_idx, contributions)[text_idx[stale]] - contributions[stale]
        )
        log_odds = (
            BASE_LOG_ODDS
            + other_contrib
            + weight_grid[term_idx[stale]].T * count[stale]
        )
        log_lik[:, stale] = -np.logaddexp(
            0, np.where(label[stale], -log_odds, log_odds)
        )
        objective = (
            np.column_stack([np.bincount(term_idx, row, len(terms)) for row in log_lik])
            - penalty
        )
        gain = objective - objective[terms, selected, None]
        if gain.max(initial=0) < 1e-6:
            return weights
        best_term, best_weight_idx = np.unravel_index(gain.argmax(), gain.shape)
        selected[best_term] = best_weight_idx
        stale = np.flatnonzero(np.isin(text_idx, text_idx[term_idx == best_term]))
