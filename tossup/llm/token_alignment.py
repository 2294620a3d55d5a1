"""Align the tokens of two tokenizers over a corpus, e.g. for cross-tokenizer distillation.

Each text is split into groups at the byte offsets where both tokenizers end a token. The last A
token and the last B token of a group form a link. Link frequencies across the corpus indicate which
A token id corresponds to each B token id.

The corpus is deduplicated by shuffling on the full text, with duplicates pre-aggregated map-side,
so each distinct text is tokenized only once. Its links are weighted by its number of occurrences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName
from tossup.llm.batches import lengths_to_offsets, slice_by_weight, slice_by_text_size
from tossup.llm.expressions import text_or_empty
from tossup.llm.tokenizer_pair import LINK_BITS, TokenizerPair
from tossup.session import default_settings
from tossup.sources.scratch import materialize, shuffles_released

_ALIGNED_SCHEMA = (
    "digest binary, copies long, a_ids array<int>, b_ids array<int>, links array<long>, "
    "groups string"
)
_SLICE_BYTES = 1 << 19
_SLICE_LINKS = 1 << 20
# Keep Arrow batches small: the executor and its Python worker hold several off-heap copies of each.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Number of salt values used to spread a text's duplicates across join keys and avoid skew.
_N_SALTS = 4096


class Alignment(NamedTuple):
    """Result of `align_tokens`.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its ``count`` in the corpus.
    ``is_best`` flags the highest count for each ``b_id``, including ties.

    ``documents`` has one row per input row, with its ``doc_id``, token counts ``n_a`` and ``n_b``,
    and ``n_groups``, which equals its number of links. ``n_best`` is the number of those links
    flagged ``is_best``, and ``count_sum`` is the sum of the corpus counts of all its links. The
    ``kept`` struct holds the columns requested through ``keep``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    byte_level_file: str,
    sentencepiece_file: str,
    keep: Sequence[ColumnOrName] = ("a_ids", "b_ids", "groups"),
    cached_words: int = 300_000,
) -> Alignment:
    """Align a byte-level tokenizer A with a SentencePiece model B on every ``text``.

    The files are read on the driver. Both tokenizers encode the text with a leading space and treat
    special tokens as plain text. ``keep`` lists one or more expressions over a text's ``a_ids``,
    ``b_ids`` and ``groups``, where ``groups`` is formatted like ``a1,a2|b1;a3|b2,b3``.

    A text yields no tokens if it is null, empty or invalid UTF-8, or fails to round-trip through
    either tokenizer. Long texts are not truncated. Duplicate rows are each counted and returned,
    null ids are allowed, and extra columns are ignored. Empty input yields two empty DataFrames.
    """
    text = F.coalesce(F.try_validate_utf8(text_or_empty()), F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies"))
    models = (
        Path(byte_level_file).read_text("utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    aligned = _align_texts(
        distinct.select(_digest(), "copies", "text"), *models, cached_words
    ).select(
        "digest",
        "copies",
        "links",
        F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"),
        F.size("links").cast("long").alias("n_groups"),
        F.struct(*keep).alias("kept"),
    )
    with shuffles_released(docs.sparkSession), default_settings(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        aligned = materialize(aligned)
        pairs = materialize(_count_token_pairs(aligned))
        text_stats = materialize(_compute_link_stats(aligned.drop("copies"), pairs))
    documents = _expand_to_duplicates(texts, text_stats)
    return Alignment(
        documents.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "kept"
        ),
        pairs.drop("link"),
    )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _align_texts(
    texts: DataFrame, definition_a: str, model_b: bytes, cached_words: int
) -> DataFrame:
    # Workers reuse broadcast values across tasks, so caching the tokenizers in the broadcast
    # loads them only once per worker.
    broadcast = texts.sparkSession.sparkContext.broadcast(
        {"files": (definition_a, model_b)}
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer multithreading would only waste time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "pair" not in broadcast.value:
            broadcast.value["pair"] = TokenizerPair(
                *broadcast.value["files"], cached_words
            )
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            aligned = broadcast.value["pair"].align(batch["text"])
            columns = [batch["digest"], batch["copies"], *aligned.columns]
            yield pa.record_batch(columns, ["digest", "copies", *aligned.column_names])
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(align_batches, _ALIGNED_SCHEMA)


def _count_token_pairs(aligned: DataFrame) -> DataFrame:
    links = aligned.select(F.explode("links").alias("link"), "copies")
    pairs = links.groupBy("link").agg(F.sum("copies").alias("count"))
    return pairs.select(
        "link",
        F.shiftright("link", LINK_BITS).cast("int").alias("a_id"),
        (F.col("link") % (1 << LINK_BITS)).cast("int").alias("b_id"),
        "count",
    ).withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _compute_link_stats(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replace each text's links with the aggregates ``n_best`` and ``count_sum``.

    Linked tokens end at the same byte, so one is a suffix of the other. The number of pairs is
    therefore roughly bounded by the total bytes in the two vocabularies, regardless of corpus size,
    which makes the pairs safe to broadcast.
    """
    pair_table = pairs.select("link", "is_best", "count").toArrow().combine_chunks()
    broadcast = aligned.sparkSession.sparkContext.broadcast(pair_table)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, is_best, counts = (
            column.combine_chunks() for column in broadcast.value.columns
        )
        slices = (
            slice_by_weight(rows, rows["n_groups"].to_numpy(), _SLICE_LINKS)
            for rows in batches
        )
        for batch in chain.from_iterable(slices):
            pair_indices = pc.index_in(batch["links"].flatten(), links).to_numpy()
            offsets = lengths_to_offsets(batch["n_groups"].to_numpy())
            stats = batch.drop_columns("links")
            for name, values in (("n_best", is_best), ("count_sum", counts)):
                sums = np.diff(
                    lengths_to_offsets(np.asarray(values)[pair_indices])[offsets]
                )
                stats = stats.append_column(name, pa.array(sums))
            yield stats

    schema = aligned.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(compute_stats, schema)


def _expand_to_duplicates(texts: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Join per-text stats to every document on a salted key, replicating only for salts in use."""
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_N_SALTS)).alias(
        "salt"
    )
    salted_docs = materialize(texts.select("doc_id", _digest(), salt))
    salted_stats = text_stats.join(
        salted_docs.select("digest", "salt").distinct(), "digest"
    )
    return salted_docs.join(salted_stats, ["digest", "salt"])
