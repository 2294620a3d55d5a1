"""Word-level language identification, with support for mixed-language documents.

A conditional random field (CRF) is trained on a bounded sample of labelled documents. The model is
then broadcast, and tasks label every word of every text map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.llm.batches import lengths_to_offsets, slice_by_text_size
from tossup.llm.expressions import text_or_empty
from tossup.llm.word_crf import DEFAULT_TRAINING_CONFIG, TrainingConfig, WordCrf, train
from tossup.llm.word_features import extract_words
from tossup.operators.groups import first_rows
from tossup.sources.scratch import materialize

UNDETERMINED = "und"

_OUTPUT_SCHEMA = (
    "doc_id long, language string, score double, "
    "spans array<struct<start: long, end: long, language: string, confidence: double>>"
)
# Memory per slice scales with its bytes times the number of languages. Below this many languages,
# it scales with its bytes alone.
_FEW_LANGUAGES = 8
_SLICE_BYTES = 2 << 20


def fit_languages(
    docs: DataFrame,
    max_examples: int = 4000,
    max_example_chars: int = 1000,
    plan: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    seed: int = 0,
) -> WordCrf:
    """Train a language identifier on rows with a non-null ``lang`` and a letter in their ``text``.

    Training uses a stratified sample of at most ``max_examples`` distinct texts, with the same
    quota for every language, however rare. Each text contributes a random excerpt of up to
    ``max_example_chars`` characters. Other columns, including the id, do not affect the result.
    With no examples, the model has no languages.
    """
    text = F.make_valid_utf8("text").alias("text")
    labelled = docs.select(F.col("lang").cast("string"), text).dropna()
    hashed = labelled.filter(F.col("text").rlike(r"\p{L}")).select(
        "*", F.xxhash64(F.lit(seed), "text").alias("draw")
    )
    sampled_keys = _sample_per_language(
        hashed.select("lang", "draw").distinct(), max_examples
    )
    max_offset = F.greatest(F.length("text") - max_example_chars, F.lit(0))
    excerpt = F.substr(
        "text", F.pmod("draw", max_offset + 1) + 1, F.lit(max_example_chars)
    )
    sample = (
        hashed.join(F.broadcast(sampled_keys), ["lang", "draw"])
        .groupBy("lang", "draw")
        .agg(F.min(excerpt).alias("text"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist(), plan, seed)


def identify_languages(docs: DataFrame, model: WordCrf) -> DataFrame:
    """Return ``doc_id``, the main ``language``, its ``score`` and ``spans`` for each input row.

    The main language has the largest expected fraction of the text's letters, and the score is that
    fraction; ties are broken alphabetically. ``spans`` are runs of words with the same predicted
    language, with ``start`` and exclusive ``end`` in code points and their mean probability.

    Texts that are null or have no letters are `UNDETERMINED`, with score 0 and no spans, as are all
    texts if the model has no languages. Long texts are not truncated. Duplicate rows and null ids
    get no special handling, extra columns are ignored, and empty input returns no rows.
    """
    # Serialize with cloudpickle, like a task closure, so workers without this package can load it.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    slice_bytes = (
        _SLICE_BYTES * _FEW_LANGUAGES // max(len(model.languages), _FEW_LANGUAGES)
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        crf = cloudpickle.loads(broadcast_model.value)
        for batch in slice_by_text_size(batches, slice_bytes):
            predictions = _predict_languages(crf, batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    text = F.make_valid_utf8(text_or_empty()) if model.languages else F.lit("")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(predict_partition, _OUTPUT_SCHEMA)


def _sample_per_language(keys: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to an equal quota of keys per language.

    Each language is first downsampled to about twice its quota, so that no single task receives
    all rows of a large language.
    """
    keys = materialize(keys)
    counts = keys.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise ValueError(
            f"max_examples={max_examples} leaves some language without an example"
        )
    quota = max_examples // max(len(counts), 1)
    fractions = typed_literal(
        {lang: (2 * quota + 50) / count for lang, count in counts},
        "map<string, double>",
    )
    downsampled = keys.filter(F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("lang")])
    return first_rows(downsampled, ["lang"], ["draw"], quota, "place").drop("place")


def _predict_languages(model: WordCrf, texts: list[str]) -> dict[str, pa.Array]:
    words = extract_words(texts, model.alphabet)
    labels = pa.array([UNDETERMINED, *model.languages])
    # Prepend a zero column for UNDETERMINED, which is the argmax only for texts with no words.
    probs = np.pad(model.label(words), ((0, 0), (1, 0)))
    lengths = words.vocabulary.lengths[words.entries]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    letter_counts = np.stack(
        [
            np.bincount(text_indices, lang_probs * lengths, len(texts))
            for lang_probs in probs.T
        ]
    )

    predicted = probs.argmax(axis=1)
    bounds = np.flatnonzero(
        np.diff(text_indices * len(labels) + predicted, prepend=-1, append=-2)
    )
    first, last = bounds[:-1], bounds[1:] - 1
    confidence = np.add.reduceat(
        probs[np.arange(len(text_indices)), predicted], first
    ) / np.diff(bounds)
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first],
            words.starts[last] + lengths[last],
            labels.take(predicted[first]),
            confidence,
        ],
        ["start", "end", "language", "confidence"],
    )
    span_offsets = lengths_to_offsets(
        np.bincount(text_indices[first], minlength=len(texts))
    )
    return {
        "language": labels.take(letter_counts.argmax(axis=0)),
        "score": pa.array(
            letter_counts.max(axis=0) / np.maximum(letter_counts.sum(axis=0), 1.0)
        ),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
    }
