"""Streaming tables of the bookmaker consensus, built from the quoted rows of `odds.consensus`."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.dates import from_micros, interval, to_micros, window_start
from tossup.sources.stored import KeyedTable
from tossup.streaming.runner import StreamBuilder, StreamRun
from tossup.streaming.state import StreamStage, update_state_by_key

WINDOW_STEP = timedelta(hours=6)
STEPS_PER_WINDOW = 4

# Must be at least one day, because lines are aggregated by day.
SESSION_GAP = timedelta(hours=48)

_DAILY_STATS_SCHEMA = "day int, seen_before int, first_at bigint, last_at bigint, max_venues int, scrapes bigint"


def sliding_consensus(quoted_df: DataFrame) -> DataFrame:
    """Compute consensus statistics over 24-hour windows that slide every six hours."""
    start = window_start("scraped_at", WINDOW_STEP) - interval(WINDOW_STEP) * F.col(
        "steps_back"
    )
    return (
        quoted_df.selectExpr(
            "*", f"explode(sequence(0, {STEPS_PER_WINDOW - 1})) AS steps_back"
        )
        .groupBy("contest", "side", start.alias("window_start"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("avg(odds_prob) AS mean_prob"),
            F.expr("min(odds_prob) AS min_prob"),
            F.expr("max(odds_prob) AS max_prob"),
        )
    )


class QuoteSessions:
    """Sessionizes each contest's quotes, splitting on gaps longer than `SESSION_GAP`.

    Sessions are rebuilt from a few aggregates per contest and day rather than from raw scrapes, so
    the cost of a batch is independent of past scrape volume. A scrape that spans several days is
    also grouped by the previous day it appeared on, so each session counts it exactly once.

    The first stream keeps each scrape's lines in the state store and emits a batch's deltas to the
    daily stats, one row per contest. The second keeps the daily stats in the state store. The odds
    stream must be opened on ``source``.
    """

    def __init__(self, run: StreamRun) -> None:
        self._run = run
        schema = f"contest string, batch bigint, changes array<struct<{_DAILY_STATS_SCHEMA}>>"
        self._changes = StreamStage(run, "visits", schema)
        self._sessions = KeyedTable(run.spark, f"{run.folder}/sessions", ["contest"])
        self.source = self._changes.run

    def drain(self, build_stream: StreamBuilder) -> None:
        """Process a stream of quoted lines through both stages."""
        self._run.in_series(
            partial(
                self.source.drain,
                lambda: _updated_scrapes(build_stream()),
                self._pass_on,
                "update",
            ),
            partial(self._run.drain, self._tallies, self._store, "update"),
        )

    def read(self) -> DataFrame:
        """Read all sessions, including each contest's open session."""
        return self._sessions.read()

    def _pass_on(self, scrapes_df: DataFrame, batch_id: int) -> None:
        deltas_df = _daily_stats_deltas(scrapes_df)
        self._changes.send(
            deltas_df.selectExpr("contest", f"{batch_id}L AS batch", "changes")
        )

    def _tallies(self) -> DataFrame:
        deduplicated_df = (
            self._changes.received().dropDuplicates(["contest", "batch"]).drop("batch")
        )
        return update_state_by_key(
            deduplicated_df,
            ["contest"],
            _apply_deltas,
            f"struct<{_DAILY_STATS_SCHEMA}>",
        )

    def _store(self, contests_df: DataFrame, _: int) -> None:
        daily_df = contests_df.selectExpr("contest", "inline(rows)")
        time_cols = {name: from_micros(name) for name in ("first_at", "last_at")}
        daily_df = daily_df.withColumns(
            {**time_cols, "seen_before": F.date_from_unix_date("seen_before")}
        )
        self._sessions.upsert(_sessions(daily_df))


def _updated_scrapes(quoted_df: DataFrame) -> DataFrame:
    """Return each scrape a batch updates, with its sorted ``lines`` and those already ``known``.

    Each line is tagged with its batch timestamp, which Spark preserves when replaying the batch.
    """
    lines_df = quoted_df.withColumns(
        {
            "at": to_micros("scraped_at"),
            "day": F.expr("unix_date(date(scraped_at))"),
            "batch_at": F.current_timestamp(),
        }
    )
    return (
        lines_df.groupBy("contest", "scrape_id")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(at, day, venue_count, batch_at))) AS lines"
            )
        )
        .withColumn("now", F.current_timestamp())
        .selectExpr(
            "contest", "lines", "filter(lines, line -> line.batch_at != now) AS known"
        )
    )


def _daily_stats_deltas(scrapes_df: DataFrame) -> DataFrame:
    """Compute each contest's ``changes`` by retracting and recounting scrapes with new lines."""

    def build_weighted_expr(lines_col: str, weight: int) -> str:
        entry_expr = f"struct(line, get({lines_col}, place - 1).day AS prior, {weight} AS weight)"
        return f"transform({lines_col}, (line, place) -> {entry_expr})"

    entries_expr = f"inline(concat({build_weighted_expr('lines', +1)}, {build_weighted_expr('known', -1)}))"
    deltas_df = (
        scrapes_df.selectExpr("contest", entries_expr)
        .selectExpr("contest", "line.*", "prior", "weight")
        .groupBy(
            "contest", "day", F.expr("if(prior = day, NULL, prior) AS seen_before")
        )
        .agg(
            F.expr("min(at) AS first_at"),
            F.expr("max(at) AS last_at"),
            F.expr("max(venue_count) AS max_venues"),
            F.expr("sum(if(prior = day, 0, weight)) AS scrapes"),
        )
    )
    delta = F.struct(*deltas_df.drop("contest").columns)
    return deltas_df.groupBy("contest").agg(F.collect_list(delta).alias("changes"))


def _apply_deltas(
    tallies: list[dict], batches: Iterator[dict]
) -> tuple[list[dict], list[dict]]:
    """Merge deltas into the daily stats, keeping one row per ``day`` and ``seen_before``."""
    merged: dict[tuple, dict] = {}
    for row in chain(
        tallies, chain.from_iterable(batch["changes"] for batch in batches)
    ):
        if (
            stats := merged.setdefault((row["day"], row["seen_before"]), row)
        ) is not row:
            stats["first_at"] = min(stats["first_at"], row["first_at"])
            stats["last_at"] = max(stats["last_at"], row["last_at"])
            stats["max_venues"] = max(stats["max_venues"], row["max_venues"])
            stats["scrapes"] += row["scrapes"]
    tallies = list(merged.values())
    return tallies, tallies


def _sessions(daily_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("contest").orderBy("first_at", "seen_before")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("first_at") <= previous_end + interval(SESSION_GAP)
    is_first_in_session = "seen_before IS NULL OR seen_before < date(session_start)"
    return (
        daily_df.withColumn(
            "opens_at", F.when(continues_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("session_start", F.max("opens_at").over(window))
        .groupBy("contest", "session_start")
        .agg(
            F.expr("max(last_at) AS session_end"),
            F.expr(f"sum(scrapes) FILTER (WHERE {is_first_in_session}) AS scrapes"),
            F.expr("max(max_venues) AS max_venues"),
        )
    )
