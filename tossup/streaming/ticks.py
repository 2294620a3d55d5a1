"""Store price series in Spark's state store, windowed to keep state rows small for busy series.

A late tick must be compared with its adjacent ticks, however old they are. Each series is therefore
stored as nested windows: a `MINUTE_WINDOW` holds ticks, a `MONTH_WINDOW` holds minute windows, and
the series holds month windows. A window stores only the opening and closing tick of each *part* (a
tick or child window), which is enough to compare adjacent parts. A tick thus updates one state row
per level and reads no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import from_micros, to_micros
from tossup.functions.numbers import to_cents
from tossup.operators.reshape import union_by_name
from tossup.plans.market import SERIES, TICK_ORDER
from tossup.sources.scratch import materialized_briefly
from tossup.sources.stored import KeyedTable
from tossup.streaming.runner import StreamBuilder, StreamRun
from tossup.streaming.state import StreamStage, update_state_by_key

MINUTE_WINDOW = timedelta(seconds=60)
# Long enough to group many ticks of a sparse series, while capping a busy one at 43,200 parts.
MONTH_WINDOW = timedelta(days=30)

_WINDOW_KEYS = (*SERIES, "start")
_TICK_SCHEMA = "struct<at: bigint, price: double>"
# Among parts with the same start, the highest revision is used. An unpriced part has null ticks.
_PART_SCHEMA = f"struct<start: bigint, revision: array<bigint>, opening: {_TICK_SCHEMA}, closing: {_TICK_SCHEMA}>"


def aggregate_tick_windows(candidates: DataFrame) -> DataFrame:
    """Aggregate `market.tick_candidates` by `MINUTE_WINDOW`, each as a zero-duration part."""

    def to_part(record: Column) -> Column:
        tick = F.struct(record["start"].alias("at"), record["buy_yes"].alias("price"))
        tick = F.when(record["buy_yes"].isNotNull(), tick)
        return _part(
            record["start"], F.array(*(record[name] for name in TICK_ORDER)), tick, tick
        )

    # Flat records are much cheaper to shuffle and store than nested parts.
    ticks = candidates.withColumn("start", to_micros("fetched_at"))
    records = ticks.select(
        *_WINDOW_KEYS, F.struct("start", *TICK_ORDER, "buy_yes").alias("part")
    )
    return aggregate_windows(records, MINUTE_WINDOW).withColumn(
        "parts", F.transform("parts", to_part)
    )


def aggregate_windows(
    parts: DataFrame, duration: timedelta, *aggregates: Column
) -> DataFrame:
    """Collect sorted, distinct ``parts`` and any extra aggregates per series and tumbling window."""
    start = F.col("start") - F.pmod(
        "start", F.lit(duration // timedelta(microseconds=1))
    )
    sorted_parts = F.sort_array(F.collect_set("part")).alias("parts")
    return parts.groupBy(*SERIES, start.alias("start")).agg(sorted_parts, *aggregates)


def latest_priced_parts() -> Column:
    """Filter a window's sorted ``parts`` to the latest revision of each, dropping it if unpriced."""

    def is_latest_and_priced(part: Column, index: Column) -> Column:
        is_superseded = part["start"].eqNullSafe(F.get("parts", index + 1)["start"])
        return ~is_superseded & part["closing"].isNotNull()

    return F.filter("parts", is_latest_and_priced)


def closing_tick() -> Column:
    """Return a window's last priced tick, or null if it has none."""
    return F.try_element_at(latest_priced_parts(), F.lit(-1))["closing"]


class WindowStage(StreamStage):
    """A stage that emits one level's windows as parts of the next, versioned by batch ID."""

    def __init__(self, job: StreamRun, name: str) -> None:
        super().__init__(
            job, name, f"contest string, side string, start bigint, part {_PART_SCHEMA}"
        )

    def pass_on(self, windows: DataFrame, batch_id: int) -> None:
        """Compute and emit the opening and closing ticks of the windows updated by a batch."""
        self.send_ends(_with_opening_and_closing_ticks(windows), batch_id)

    def send_ends(self, windows: DataFrame, batch_id: int) -> None:
        """Emit windows that already have ``opening`` and ``closing`` tick columns."""
        revision = F.array(F.lit(batch_id).cast("long"))
        part = _part(F.col("start"), revision, F.col("opening"), F.col("closing"))
        self.send(windows.select(*_WINDOW_KEYS, part.alias("part")))


class PriceAlerts:
    """Detects ticks at which the price moved by at least ``min_move_cents``.

    Each pair of consecutive ticks is compared in exactly one window, the smallest containing both,
    which stores the alert. The snapshots must be opened on the ``source`` run.
    """

    def __init__(self, run: StreamRun, min_move_cents: int = 5) -> None:
        self._run, self._least_move = run, min_move_cents
        self._seconds = WindowStage(run, "seconds")
        self._days = WindowStage(run, "days")
        self.source = self._seconds.run

    def drain(self, build_candidates: StreamBuilder) -> None:
        """Process a stream of `market.tick_candidates` through all aggregation levels."""
        self._run.in_series(
            partial(
                self._drain_level,
                self._seconds,
                lambda: aggregate_tick_windows(build_candidates()),
            ),
            partial(
                self._drain_level,
                self._days,
                lambda: aggregate_windows(self._seconds.received(), MONTH_WINDOW),
            ),
            self._drain_series,
        )

    def read(self) -> DataFrame:
        """Return the alerts from all aggregation levels."""
        runs = self._seconds.run, self._days.run, self._run
        return union_by_name(_get_alerts_table(run).read() for run in runs).drop(
            "start"
        )

    def _drain_level(self, stage: WindowStage, build_stream: StreamBuilder) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialized_briefly(self._summaries(batch_df)) as summaries:
                _store(stage.run, summaries)
                stage.send_ends(summaries, batch_id)

        stage.run.drain(build_stream, process_batch, "update")

    def _drain_series(self) -> None:
        def build_series_stream() -> DataFrame:
            months = self._days.received().select(*SERIES, "part.*")
            # A state key costs far more than its few parts, so a contest's sides share one key.
            row_schema = f"struct<side: string, parts: array<{_PART_SCHEMA}>>"
            contests = update_state_by_key(
                months, ["contest"], _merge_latest_revisions, row_schema
            )
            return contests.selectExpr("contest", "0L AS start", "inline(rows)")

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with materialized_briefly(self._summaries(batch_df)) as summaries:
                _store(self._run, summaries)

        self._run.drain(build_series_stream, process_batch, "update")

    def _summaries(self, windows: DataFrame) -> DataFrame:
        """Return each window's boundary ticks and the ``jumps`` between adjacent priced parts."""

        def compute_price_move(part: Column, index: Column) -> Column:
            tick = part["opening"]
            prior = F.get("priced", index - 1)["closing"]
            cents = to_cents(tick["price"] - prior["price"]).cast("int")
            return F.struct(
                tick.alias("tick"), prior.alias("prior"), cents.alias("move_cents")
            )

        moves = F.transform("priced", compute_price_move)
        jumps = F.filter(
            moves, lambda move: F.abs(move["move_cents"]) >= self._least_move
        )
        # Parts are never removed, so a single-part window has no alerts to insert or delete.
        jumps = F.when(F.size("parts") > 1, jumps).alias("jumps")
        return _with_opening_and_closing_ticks(windows).select(
            *_WINDOW_KEYS, "opening", "closing", jumps
        )


def _part(start: Column, revision: Column, opening: Column, closing: Column) -> Column:
    ticks = opening.alias("opening"), closing.alias("closing")
    return F.struct(start.alias("start"), revision.alias("revision"), *ticks)


def _with_opening_and_closing_ticks(windows: DataFrame) -> DataFrame:
    """Add `latest_priced_parts` as ``priced``, plus the ``opening`` and ``closing`` ticks."""
    return windows.withColumn("priced", latest_priced_parts()).selectExpr(
        "*",
        "get(priced, 0).opening AS opening",
        "try_element_at(priced, -1).closing AS closing",
    )


def _get_alerts_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, f"{run.folder}/alerts", _WINDOW_KEYS)


def _store(run: StreamRun, summaries: DataFrame) -> None:
    updated_windows = summaries.filter("jumps IS NOT NULL")
    alerts = updated_windows.selectExpr(*_WINDOW_KEYS, "inline(jumps)").select(
        *_WINDOW_KEYS,
        from_micros(F.col("tick.at")).alias("fetched_at"),
        F.col("tick.price"),
        from_micros(F.col("prior.at")).alias("prior_at"),
        F.col("prior.price").alias("prior_price"),
        "move_cents",
    )
    _get_alerts_table(run).upsert(alerts, withdraw=updated_windows)


def _merge_latest_revisions(
    kept: list[dict], arrived: Iterator[dict]
) -> tuple[list[dict], list[dict]]:
    """Keep only each part's latest revision, since a series, unlike a window, is unbounded."""
    latest: dict[tuple, dict] = {}
    for part in chain(kept, arrived):
        window_key = part["side"], part["start"]
        if part["revision"] >= latest.get(window_key, part)["revision"]:
            latest[window_key] = part
    parts = sorted(
        latest.values(), key=lambda p: (p["side"], p["start"] is not None, p["start"])
    )
    parts_by_side = groupby(parts, key=lambda part: part["side"])
    return parts, [
        {"side": side, "parts": list(side_parts)} for side, side_parts in parts_by_side
    ]
