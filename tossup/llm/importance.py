"""Importance resampling to select the subset of a corpus that best matches a target corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both
corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log ratio of
its n-grams' relative frequencies in the two. Taking the top weights after adding Gumbel noise
gives a sample without replacement.

Texts are scanned twice and never shuffled. The only collected table has one row per bucket.
Weights are integer thousandths of a nat, so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tossup.functions.names import quoted
from tossup.llm.batches import slice_by_text_size
from tossup.llm.expressions import text_or_empty
from tossup.llm.hashed_ngrams import HashedNgrams
from tossup.llm.quickselect import kth_key, with_rank
from tossup.sources.scratch import materialize_with

UNITS_PER_NAT = 1000
DEFAULT_FEATURES = HashedNgrams()

_SLICE_BYTES = 2 << 20


def count_ngrams_by_bucket(
    texts: DataFrame, features: HashedNgrams = DEFAULT_FEATURES
) -> list[int]:
    """Count n-grams per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            for _, buckets in features.buckets(batch["text"]):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select(_text_bytes()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    bucket_counts = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [bucket_counts.get(bucket, 0) for bucket in range(features.n_buckets)]


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = DEFAULT_FEATURES
) -> list[int]:
    """Return the log ratio of each bucket's relative frequency in ``target`` to that in ``docs``.

    Uses add-one smoothing, so either DataFrame may be empty.
    """
    raw_counts = count_ngrams_by_bucket(docs, features)
    target_counts = count_ngrams_by_bucket(target, features)
    n_raw, n_target = (
        float(sum(counts) + len(counts)) for counts in (raw_counts, target_counts)
    )
    return [
        math.floor(
            UNITS_PER_NAT
            * math.log((target_count + 1) * n_raw / ((raw_count + 1) * n_target))
        )
        for raw_count, target_count in zip(raw_counts, target_counts, strict=True)
    ]


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: Sequence[int],
    features: HashedNgrams = DEFAULT_FEATURES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row.

    The weight is the mean log ratio of the text's n-grams, rounded down, or 0 if it has no words.
    Columns listed in ``carry`` are passed through in the ``row`` struct.
    """
    bucket_log_ratios = np.array(log_ratios, np.int64)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            ngram_counts = []
            total = np.zeros(len(batch), np.int64)
            for text_indices, buckets in features.buckets(batch["text"]):
                ngram_counts.append(np.bincount(text_indices, minlength=len(batch)))
                np.add.at(total, text_indices, bucket_log_ratios[buckets])
            result = batch.drop_columns("text").append_column(
                "n_words", pa.array(ngram_counts[0])
            )
            result = result.append_column("n_features", pa.array(sum(ngram_counts)))
            yield result.append_column(
                "weight", pa.array(total // np.maximum(sum(ngram_counts), 1))
            )

    passthrough = [F.struct(*map(quoted, carry)).alias("row")] if carry else []
    texts = docs.select(F.col("doc_id").cast("long"), *passthrough, _text_bytes())
    metrics_schema = StructType.fromDDL("n_words long, n_features long, weight long")
    return texts.mapInArrow(
        score_partition, StructType([*texts.drop("text").schema, *metrics_schema])
    )


def resample(
    weighted_docs: DataFrame,
    share: Fraction | float,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Add a ``score`` to every row and a 1-based ``rank`` to the sampled rows.

    Takes the output of `compute_importance_weights`. The score is the weight plus Gumbel noise
    derived from ``seed`` and ``doc_id``. Among rows with at least ``min_words`` words, the
    top-scoring fraction ``share`` (rounded down) is sampled. The cutoff key is found by
    quickselect, so only the sampled rows are sorted.

    Ties are broken by ascending id, nulls last. A null id is hashed as an empty string for the
    noise. Duplicate rows are sampled individually and get distinct ranks. Null and empty texts have
    no words, long texts are not truncated, extra columns are ignored unless passed through with
    ``carry``, and empty input returns no rows.
    """
    share = Fraction(str(share))
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    sort_key = F.struct(
        (-F.col("score")).alias("loss"),
        F.isnull("doc_id").alias("unnamed"),
        F.zeroifnull("doc_id").alias("doc_id"),
        "n_features",
        "serial",
    )
    is_eligible = F.col("n_words") >= min_words
    numbered = weighted_docs.withColumns(
        {
            "score": F.col("weight") + _gumbel_noise(seed),
            "serial": F.monotonically_increasing_id(),
        }
    )
    scored, metrics = materialize_with(
        numbered, F.count_if(is_eligible).alias("eligible")
    )
    scored = scored.withColumn("key", sort_key)
    ranked = scored.withColumn("rank", F.lit(None).cast("long"))

    if k := math.floor(share * metrics["eligible"]):
        cutoff_key = kth_key(
            scored.filter(is_eligible), metrics["eligible"], k, seed=seed
        )
        is_sampled = is_eligible & (F.col("key") <= cutoff_key)
        ranked = ranked.filter(~is_sampled).unionByName(
            with_rank(scored.filter(is_sampled))
        )
    return ranked.drop("key", "serial")


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    uniform = (
        F.conv(F.left(F.sha2(hash_input, 256), F.lit(8)), 16, 10).cast("long") + 0.5
    ) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))
