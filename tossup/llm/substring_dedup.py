"""Remove all long duplicate substrings from a corpus using a sparse suffix array.

Ranking a suffix at every byte would shuffle dozens of times the corpus size in each pass. Instead:

1. Distinct texts are split into content-defined phrases, and only suffixes that start at a phrase
   boundary are ranked, using distributed prefix doubling.
2. A window consists of the end of one phrase, a core of whole phrases and the start of another. Two
   ranks identify its core. If either is unique, so is the window. If the core occurs elsewhere in
   the same context (between the same two phrases), the window is a duplicate. This resolves all
   windows except those at the boundaries of duplicate regions.
3. At those boundaries, the windows around equal cores are compared at each byte offset.

The result matches that of a full suffix array. Phrases and boundary windows are compared by 128-bit
fingerprints. All counts use partial aggregation, so a passage or text that dominates the corpus
does not skew a single task. Only texts that contain a duplicate or its boundary are shuffled.

Passages shared across documents are found with the same steps, applied to words and with ranks that
track which texts they occur in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    slice_by_text_size,
)
from tossup.llm.expressions import let, row_key, text_or_empty
from tossup.llm.phrases import BytePhraseSplitter, WordPhraseSplitter
from tossup.llm.prefix_doubling import find_repeated_prefixes
from tossup.operators.bloom import might_match
from tossup.operators.columns import with_costly_column
from tossup.operators.joins import aggregate_for_skew_join
from tossup.sources.scratch import materialize, materialized_briefly, shuffles_released

_SLICE_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 16
_POSITIONS_PER_TASK = 1 << 36
_CORE_COLUMNS = ["n_phrases", "core_start", "core_end"]
_RUN_COLUMNS = [*_CORE_COLUMNS, "before", "after", "start", "count"]
_RANK_COLUMNS = ["level", "place", "rank"]
_WINDOW_COLUMNS = ["high", "low", "sequence", "places", "copies"]
_UNIQUE = -1
# Two text offsets are packed into one 64-bit integer.
_POSITION_BITS = 32


def remove_duplicate_substrings(
    docs_df: DataFrame, min_length: int = 400, shared_words: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a ``min_length``-byte
    substring that also occurs at another position in any text, including overlapping positions. All
    occurrences are removed, including the first. ``spans`` are the maximal removed ranges, as
    ``start`` and exclusive ``end``. ``kept`` is binary because a span can end inside a character.

    If ``shared_words`` is set, a ``shared`` column is appended with the spans, in word offsets,
    covered by passages of that many words that also occur in another document. Words are separated
    by any run of ASCII whitespace. Repetition within a single text does not count as shared.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Long texts
    are scanned in full. Each row is a separate text, so duplicate rows match each other. IDs may be
    null or duplicated, extra columns are ignored, and empty input returns no rows.
    """
    if min_length < 1 or (shared_words is not None and shared_words < 1):
        raise ValueError("a repeat must be at least one byte or word long")
    texts_df = with_costly_column(docs_df.select("doc_id", "text"), "key", row_key())
    texts_df = texts_df.select("key", text_or_empty().cast("binary").alias("text"))
    with shuffles_released(docs_df.sparkSession):
        keys_df = materialize(texts_df.select("key", "key.digest"))
        distinct_df = _deduplicate_texts(texts_df, keys_df)
        spans_df = _find_duplicate_spans(
            distinct_df, BytePhraseSplitter(min_length), across=False
        )
        if shared_words is not None:
            shared_df = _find_duplicate_spans(
                distinct_df, WordPhraseSplitter(shared_words), across=True
            )
            spans_df = spans_df.join(
                shared_df.withColumnRenamed("spans", "shared"), "digest", "full"
            )
        spans_df = materialize(
            keys_df.join(spans_df, "digest").drop("digest").dropDuplicates(["key"])
        )
    might_have_spans = might_match(spans_df.select("key"))
    candidates_df = texts_df.filter(might_have_spans).join(spans_df, "key", "left")
    return _remove_spans(
        candidates_df.unionByName(
            texts_df.filter(~might_have_spans), allowMissingColumns=True
        )
    )


def _deduplicate_texts(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return distinct texts with ``digest`` and ``is_copied``, shuffling only likely duplicates."""
    duplicate_digests_df = materialize(
        keys_df.groupBy("digest").count().filter("count > 1").drop("count")
    )
    texts_df = texts_df.select("key.digest", "text")
    might_be_duplicate = might_match(duplicate_digests_df)
    deduplicated_df = (
        texts_df.filter(might_be_duplicate)
        .groupBy("digest", "text")
        .agg(F.count("*") > 1)
    )
    unique_df = texts_df.filter(~might_be_duplicate).withColumn(
        "is_copied", F.lit(False)
    )
    return unique_df.union(materialize(deduplicated_df.toDF(*unique_df.columns)))


def _find_duplicate_spans(
    texts_df: DataFrame, splitter: BytePhraseSplitter, across: bool
) -> DataFrame:
    """Return the duplicate spans per digest. With ``across``, only matches in other rows count."""
    full_span = F.expr("array(struct(0L AS start, size AS end)) AS spans")
    with materialized_briefly(_split_into_phrases(texts_df, splitter)) as phrases_df:
        exact_duplicates_df = materialize(
            phrases_df.filter("is_copied").select("digest", full_span)
        )
        symbols_df = phrases_df.select(
            "sequence", F.posexplode("phrases").alias("place", "symbol")
        )
        symbols_df = symbols_df.selectExpr(
            "sequence", "sequence + place AS position", "symbol"
        )
        ranks_df = find_repeated_prefixes(symbols_df, splitter.most_phrases, across)
        candidates_df = materialize(
            _find_candidate_runs(phrases_df, ranks_df, splitter, across)
        )
    with materialized_briefly(_aggregate_core_contexts(candidates_df)) as contexts_df:
        boundaries_df = materialize(
            _find_boundary_runs(contexts_df).join(
                candidates_df["sequence", "digest"], "sequence"
            )
        )
    unique_windows_df = _find_unique_windows(
        _fingerprint_boundary_windows(texts_df, boundaries_df, splitter, across)
    )
    resolved_df = candidates_df.join(exact_duplicates_df, "digest", "left_anti").join(
        unique_windows_df, "sequence", "left"
    )
    return materialize(_build_removal_spans(resolved_df, splitter.window)).union(
        exact_duplicates_df
    )


def _split_into_phrases(texts_df: DataFrame, splitter: BytePhraseSplitter) -> DataFrame:
    """Compute each text's size, anchors and phrases. ``sequence`` is its first phrase's position.

    ``is_sparse`` flags texts with a window that contains no whole phrase, since ranks cannot prove
    such a window unique.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() * _POSITIONS_PER_TASK
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            symbols, text_offsets = splitter.encode(batch["text"])
            anchors = splitter.anchors(symbols, text_offsets)
            anchor_offsets = anchors.searchsorted(text_offsets)
            runs = splitter.stretches(text_offsets, anchors)
            phrase_offsets = anchor_offsets + np.arange(len(text_offsets))
            relative_anchors = (
                anchors - np.repeat(text_offsets[:-1], np.diff(anchor_offsets))
            ).astype(np.int32)
            sparse_text_indices = runs.text[runs.last_phrase - runs.first_phrase < 2]
            phrases = splitter.phrases(symbols, text_offsets, anchors)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "is_copied": batch["is_copied"],
                    "sequence": position + phrase_offsets[:-1],
                    "size": np.diff(text_offsets),
                    "is_sparse": np.bincount(sparse_text_indices, minlength=len(batch))
                    > 0,
                    "anchors": pa.ListArray.from_arrays(
                        anchor_offsets, relative_anchors
                    ),
                    "phrases": pa.ListArray.from_arrays(phrase_offsets, phrases),
                }
            )
            position += len(phrases)

    phrase_schema = (
        "size long, is_sparse boolean, anchors array<int>, phrases array<binary>"
    )
    phrases_df = texts_df.mapInArrow(
        split_batches,
        f"digest binary, is_copied boolean, sequence long, {phrase_schema}",
    )
    return phrases_df.filter(F.col("size") >= splitter.window)


def _find_candidate_runs(
    phrases_df: DataFrame,
    ranks_df: DataFrame,
    splitter: BytePhraseSplitter,
    across: bool,
) -> DataFrame:
    """Return each text's runs of windows not ruled out by a unique rank, as one array per field."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(batch, batch["size"].to_numpy(), _SLICE_BYTES):
                text_indices, fields = _build_run_keys(chunk, splitter, across)
                run_offsets = text_indices.searchsorted(np.arange(len(chunk) + 1))
                result = chunk.select(["digest", "sequence", "size"])
                for name, values in zip(_RUN_COLUMNS, fields, strict=True):
                    result = result.append_column(
                        name, pa.ListArray.from_arrays(run_offsets, values)
                    )
                yield result.filter(np.diff(run_offsets) > 0)

    rank_list = F.expr(
        "collect_list(struct(level, position - sequence AS place, rank)) AS ranked"
    )
    run_schema = ", ".join(f"{name} array<long>" for name in _RUN_COLUMNS)
    return (
        phrases_df.join(ranks_df.groupBy("sequence").agg(rank_list), "sequence", "left")
        .filter("is_sparse OR ranked IS NOT NULL")
        .select(
            "digest",
            "sequence",
            "size",
            "anchors",
            *(f"ranked.{name}" for name in _RANK_COLUMNS),
        )
        .mapInArrow(
            extract_runs, f"digest binary, sequence long, size long, {run_schema}"
        )
    )


def _build_run_keys(
    batch: pa.RecordBatch, splitter: BytePhraseSplitter, across: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each candidate run, and a matrix with one row per run field.

    Each core is covered by two phrase ranges of power-of-two length, one from each end. Windows
    without a whole phrase, as in periodic text, all share the empty core. A unique phrase adjacent
    to the core is keyed by its position. With ``across``, so are the adjacent phrases of a context
    already seen in the same text, so that it does not count as a cross-document duplicate.
    """
    text_offsets = lengths_to_offsets(batch["size"].to_numpy())
    n_anchors = batch["anchors"].value_lengths()
    anchors = batch["anchors"].flatten().to_numpy() + np.repeat(
        text_offsets[:-1], n_anchors
    )
    phrase_offsets = lengths_to_offsets(n_anchors.to_numpy() + 1)
    ranks = np.full(
        (splitter.most_phrases.bit_length() + 1, phrase_offsets[-1] + 1), _UNIQUE
    )
    levels, phrase_indices, rank_values = (
        batch[name].flatten().to_numpy() for name in _RANK_COLUMNS
    )
    n_ranked = batch["rank"].value_lengths().fill_null(0)
    ranks[levels, np.repeat(phrase_offsets[:-1], n_ranked) + phrase_indices] = (
        rank_values
    )

    text_indices, starts, counts, first_phrase, last_phrase = splitter.stretches(
        text_offsets, anchors
    )
    n_phrases = last_phrase - first_phrase - 1
    level = np.log2(np.maximum(n_phrases, 1)).astype(int)
    core_ranks = np.where(
        n_phrases > 0, ranks[level, [first_phrase + 1, last_phrase - (1 << level)]], 0
    )
    neighbors = np.stack([first_phrase, last_phrase])
    fields = np.vstack(
        [
            n_phrases,
            core_ranks,
            ranks[0, neighbors],
            starts - text_offsets[text_indices],
            counts,
        ]
    )
    is_candidate = (core_ranks != _UNIQUE).all(axis=0)
    text_indices = text_indices[is_candidate]
    neighbors = neighbors[:, is_candidate]
    fields = fields[:, is_candidate]

    context_keys = fields[:5]
    neighbor_keys = fields[3:5]
    is_unique = neighbor_keys == _UNIQUE
    if across:
        is_unique |= _first_occurrence_indices(
            np.vstack([context_keys, text_indices])
        ) < np.arange(len(text_indices))
    positions = (
        neighbors + (batch["sequence"].to_numpy() - phrase_offsets[:-1])[text_indices]
    )
    neighbor_keys[is_unique] = positions[is_unique]
    return text_indices, np.ascontiguousarray(fields)


def _first_occurrence_indices(fields: np.ndarray) -> np.ndarray:
    """Return, for each matrix column, the index of the first column equal to it."""
    buffers = [None, pa.py_buffer(fields.T.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(8 * len(fields)), fields.shape[1], buffers)
    codes = packed.dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    return np.maximum.accumulate(codes).searchsorted(codes)


def _aggregate_core_contexts(candidates_df: DataFrame) -> DataFrame:
    """Group runs by core and adjacent phrases, counting ``copies`` and keeping one location."""
    runs_df = candidates_df.select("sequence", F.inline(F.arrays_zip(*_RUN_COLUMNS)))
    return runs_df.groupBy(*_CORE_COLUMNS, "before", "after").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("sequence", "start", "count")),
    )


def _find_boundary_runs(contexts_df: DataFrame) -> DataFrame:
    """Return the runs to fingerprint per text: all contexts of any core with a unique context."""
    cores_df = aggregate_for_skew_join(
        contexts_df.filter("copies = 1"), _CORE_COLUMNS, F.count("*")
    )
    unresolved_df = contexts_df.join(cores_df, _CORE_COLUMNS, "semi")
    boundary_run = F.struct("start", "count", "copies")
    return unresolved_df.groupBy("sequence").agg(
        F.collect_list(boundary_run).alias("edges")
    )


def _fingerprint_boundary_windows(
    texts_df: DataFrame,
    boundaries_df: DataFrame,
    splitter: BytePhraseSplitter,
    across: bool,
) -> DataFrame:
    """Return each boundary window's fingerprint, location and context occurrence count.

    ``places`` packs the window's offset with that of its representative: the window in the same
    text whose result it inherits. By default, a window represents itself. With ``across``, only the
    first of a text's identical windows is compared, and the others get keys that match nothing.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            run_starts, run_lengths, copies = (
                column.flatten().to_numpy() for column in batch.columns[2:]
            )
            run_text_indices = np.repeat(
                np.arange(len(batch)), batch["start"].value_lengths().to_numpy()
            )
            windows = np.stack(
                [
                    concat_ranges(run_starts, run_lengths),
                    *np.repeat([run_text_indices, copies], run_lengths, axis=1),
                ]
            )
            symbols, text_offsets = splitter.encode(batch["text"])
            n_batches = 1 if across else 1 + run_lengths.sum() // _WINDOWS_PER_BATCH
            for starts, text_indices, weights in np.array_split(
                windows, n_batches, axis=1
            ):
                positions = text_offsets[text_indices] + starts
                sequences = batch["sequence"].to_numpy()[text_indices]
                digests = b"".join(
                    splitter.fingerprints(
                        symbols, positions, positions + splitter.window
                    )
                )
                digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                representatives = starts
                if across:
                    first_indices = _first_occurrence_indices(
                        np.vstack([digest_halves, text_indices])
                    )
                    np.maximum.at(weights, first_indices, weights.copy())
                    representatives = starts[first_indices]
                    digest_halves = np.where(
                        representatives == starts, digest_halves, [sequences, starts]
                    )
                    weights[representatives != starts] = 1
                packed_offsets = (starts << _POSITION_BITS) + representatives
                yield pa.record_batch(
                    [*digest_halves, sequences, packed_offsets, weights],
                    _WINDOW_COLUMNS,
                )

    return (
        texts_df.filter(might_match(boundaries_df.select("digest")))
        .join(boundaries_df, "digest")
        .select("sequence", "text", "edges.start", "edges.count", "edges.copies")
        .mapInArrow(
            fingerprint_batches, ", ".join(f"{name} long" for name in _WINDOW_COLUMNS)
        )
    )


def _find_unique_windows(windows_df: DataFrame) -> DataFrame:
    """Collect the ``places`` of each text's unique windows into ``cleared``."""
    aggregations = map(
        F.expr, ["min(sequence) sequence", "min(places) places", "sum(copies) copies"]
    )
    unique_df = (
        windows_df.groupBy("high", "low").agg(*aggregations).filter("copies = 1")
    )
    return unique_df.groupBy("sequence").agg(F.collect_list("places").alias("cleared"))


def _build_removal_spans(resolved_df: DataFrame, window_size: int) -> DataFrame:
    """Return the spans covered by each text's duplicate windows, omitting texts with none."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                _merge_covered_ranges(*row, window_size)
                for row in _rows(batch.drop_columns("digest"))
            ]
            yield pa.record_batch(
                {"digest": batch["digest"], "spans": pa.array(spans, span_type)}
            )

    return (
        resolved_df.select("digest", "size", "start", "count", "cleared")
        .mapInArrow(
            compute_spans, "digest binary, spans array<struct<start: long, end: long>>"
        )
        .filter(F.size("spans") > 0)
    )


def _remove_spans(texts_df: DataFrame) -> DataFrame:
    spans = F.coalesce("spans", F.array())
    n_bytes = F.col("key.bytes").cast("long")
    gap_starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    gap_ends = F.array_append(spans["start"], n_bytes).cast("array<int>")
    gaps = let(
        F.col("text"),
        lambda text: F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substr(text, start + 1, end - start),
        ),
    )
    # Cast to strings to concatenate the gaps in one pass; the casts do not alter the bytes.
    remaining_text = (
        F.concat_ws("", gaps.cast("array<string>")).cast("binary").alias("kept")
    )
    shared_columns = (
        [F.coalesce("shared", F.array()).alias("shared")]
        if "shared" in texts_df.columns
        else []
    )
    return texts_df.select(
        "key.doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_text,
        *shared_columns,
    )


def _merge_covered_ranges(
    text_size: int,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    unique_windows: np.ndarray,
    window_size: int,
) -> list[tuple[int, int]]:
    """Merge the windows of the given runs into maximal ranges, excluding unique windows."""
    deltas = np.zeros(text_size + 1, np.int8)
    deltas[run_starts] += 1
    deltas[run_starts + run_lengths] -= 1
    is_duplicate = deltas.cumsum(dtype=np.int8)
    unmatched, representatives = np.divmod(unique_windows, 1 << _POSITION_BITS)
    is_duplicate[unmatched[unmatched == representatives]] = 0
    is_duplicate[unmatched] = is_duplicate[representatives]
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=np.int8(0))).reshape(-1, 2).T
    )
    ends = stops + window_size - 1
    has_gap = starts[1:] > ends[:-1]
    span_starts = [*starts[:1], *starts[1:][has_gap]]
    span_ends = [*ends[:-1][has_gap], *ends[-1:]]
    return list(zip(span_starts, span_ends, strict=True))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows, with lists as NumPy views. Null lists become empty arrays."""

    def to_values(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        ends = column.value_lengths().fill_null(0).to_numpy().cumsum()
        return np.split(column.flatten().to_numpy(), ends[:-1])

    return zip(*map(to_values, batch.columns), strict=True)
