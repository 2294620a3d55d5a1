"""Track each contest's top-ranked rows in Spark's state store.

No built-in aggregate keeps all rows that tie for a maximum, so a small Python function does this on
JSON-serialized rows. It first pre-aggregates within each input partition to avoid shuffling a
high-volume contest's history, then updates the state of only the contests present in the batch.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tossup.operators.reshape import union_by_name

_CONTEST_CHUNK_SIZE = 50_000
_INT64_MIN = -(2**63)

# Maps each feed to its tiebreak columns, as (name, is_numeric) pairs.
Tiebreaks = Mapping[str, Sequence[tuple[str, bool]]]


class RankedFeed(NamedTuple):
    """A feed's stream of ``rows``, ranked within groups keyed by ``contest`` and ``slot`` columns.

    Rows with the highest ``rank`` (one or two integers) are selected. All ties are retained,
    including duplicates, unless ``tiebreak`` lists string or numeric columns to select a single row.
    Nulls rank lowest. Only the columns listed in ``kept`` are stored.
    """

    rows: DataFrame
    kept: Sequence[str]
    rank: Sequence[Column]
    slot: Sequence[str] = ()
    tiebreak: Sequence[str] = ()


def top_ranked_rows(feeds: Mapping[str, RankedFeed]) -> DataFrame:
    """Emit one row per ``contest`` in each batch, with an array of top-ranked rows per feed."""
    tiebreaks = {
        feed: [(name, dict(df.dtypes)[name] != "string") for name in tiebreak]
        for feed, (df, *_, tiebreak) in feeds.items()
    }

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        rank_state = _ContestRankState(tiebreaks)
        if state.exists:
            rank_state.merge(state.get[0])
        for chunk in chunks:
            for state_json in chunk["standing"]:
                rank_state.merge(state_json)
        state.update((rank_state.as_text(),))
        yield pd.DataFrame({"contest": key, "rows": [rank_state.rows_by_feed()]})

    entries = union_by_name(_entries(feed, ranked) for feed, ranked in feeds.items())
    schemas = {
        feed: ranked.rows.select(*ranked.kept).schema for feed, ranked in feeds.items()
    }
    array_fields = (
        f"{feed} array<{schema.simpleString()}>" for feed, schema in schemas.items()
    )
    return (
        entries.mapInArrow(
            partial(_filter_best_ranked_rows, tiebreaks),
            "contest string, standing string",
        )
        .groupBy("contest")
        .applyInPandasWithState(
            update_state,
            outputStructType="contest string, rows string",
            stateStructType="standing string",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            "contest", F.inline(F.array(F.from_json("rows", ", ".join(array_fields))))
        )
    )


def _entries(feed: str, ranked: RankedFeed) -> DataFrame:
    major, minor, *_ = (
        F.nvl(column, F.lit(_INT64_MIN)) for column in [*ranked.rank, F.lit(0)]
    )
    return ranked.rows.dropna(subset="contest").select(
        "contest",
        F.lit(feed).alias("feed"),
        (F.to_json(F.struct(*ranked.slot)) if ranked.slot else F.lit("")).alias("slot"),
        major.alias("major"),
        minor.alias("minor"),
        F.to_json(F.struct(*ranked.kept), {"ignoreNullFields": "true"}).alias("row"),
    )


def _filter_best_ranked_rows(
    tiebreaks: Tiebreaks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    states: dict[str, _ContestRankState] = defaultdict(
        partial(_ContestRankState, tiebreaks)
    )

    def to_record_batch() -> pa.RecordBatch:
        serialized_states = [rank_state.as_text() for rank_state in states.values()]
        return pa.record_batch({"contest": list(states), "standing": serialized_states})

    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for contest, feed, slot, major, minor, row in zip(*columns, strict=True):
            states[contest].add(feed, slot, [major, minor], row, 1)
        if len(states) > _CONTEST_CHUNK_SIZE:
            yield to_record_batch()
            states.clear()
    if states:
        yield to_record_batch()


class _ContestRankState:
    """One contest's highest rank per feed and slot, with a count of each row at that rank."""

    def __init__(self, tiebreaks: Tiebreaks) -> None:
        self._tiebreaks = tiebreaks
        self._slots: dict[tuple[str, str], tuple[list[int], dict[str, int]]] = {}

    def add(self, feed: str, slot: str, rank: list[int], row: str, count: int) -> None:
        best_rank, rows = self._slots.get((feed, slot), ([], None))
        if rank > best_rank:
            self._slots[feed, slot] = rank, {row: count}
        elif rank == best_rank and self._tiebreaks[feed]:
            self._slots[feed, slot] = rank, {
                max(row, *rows, key=partial(self._order, feed)): 1
            }
        elif rank == best_rank:
            rows[row] = rows.get(row, 0) + count

    def merge(self, state_json: str) -> None:
        for (feed, slot), (rank, rows) in json.loads(state_json):
            for row, count in rows.items():
                self.add(feed, slot, rank, row, count)

    def as_text(self) -> str:
        return json.dumps(list(self._slots.items()))

    def rows_by_feed(self) -> str:
        by_feed = defaultdict(list)
        for (feed, _), (_, rows) in self._slots.items():
            by_feed[feed] += [row for row, count in rows.items() for _ in range(count)]
        return (
            "{"
            + ",".join(f'"{feed}":[{",".join(rows)}]' for feed, rows in by_feed.items())
            + "}"
        )

    def _order(self, feed: str, row: str) -> list[tuple]:
        values = json.loads(row)
        return [
            (
                (float(values[name]) if is_numeric else values[name],)
                if name in values
                else ()
            )
            for name, is_numeric in self._tiebreaks[feed]
        ]
