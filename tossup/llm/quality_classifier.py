"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. It has a few thousand weights and is
serialized in the task closure, so full texts are scored map-side without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.llm.batches import slice_by_text_size
from tossup.llm.byte_network import ByteNetwork, train
from tossup.llm.examples import sample_examples
from tossup.llm.expressions import text_or_empty

_SLICE_BYTES = 1 << 20


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24 << 20,
    max_text_bytes: int = 1 << 20,
    batch_bytes: int = 1 << 18,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the texts in ``docs``, matched by ``doc_id`` to a 0 or 1 ``label``.

    Training uses a random sample of up to ``max_examples`` distinct, untruncated texts, limited to
    ``max_text_bytes`` each and ``max_bytes`` in total. Each step processes about ``batch_bytes``.
    Null labels are excluded. If there are no examples, every text scores 0.5.
    """
    examples = sample_examples(docs, labels, max_examples, seed)
    sample_keys, remaining_bytes = [], max_bytes
    for random_key, size in sorted(
        examples.select("draw", F.octet_length("text")).collect()
    ):
        if size <= min(remaining_bytes, max_text_bytes):
            sample_keys.append(str(random_key))
            remaining_bytes -= size
    sample = (
        examples.filter(f"draw IN ({', '.join(sample_keys) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].cast(pa.binary()).to_pylist()
    return train(texts, sample["label"].to_numpy(), batch_bytes=batch_bytes, seed=seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``docs``.

    The score depends only on ``text``, which is never truncated. Null text is treated as empty.
    Duplicate rows and rows with null IDs are scored normally, and extra columns are ignored.
    Empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            scores = network.predict(batch["text"].to_pylist()).astype(np.float64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(score_batches, "doc_id long, score double")
