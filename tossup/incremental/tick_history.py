"""Incrementally updated market price history that handles out-of-order snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.operators.joins import join_on_skewed_key, aggregate_for_skew_join
from tossup.operators.reshape import union_by_name
from tossup.plans.market import SERIES, deduplicate_ticks
from tossup.plans.prices import price_periods
from tossup.sources.scratch import materialize_with
from tossup.sources.stored import (
    AppendTable,
    KeyedTable,
    partition_by_hash,
    partition_by_day,
)


class PriceHistory:
    """Stores the validity period of each market price.

    Ticks and periods are partitioned by day. A small third table holds restart points (``marks``)
    per series: its first tick and up to two period starts per day. A merge looks up the last
    restart point before a series' new ticks, then reads and recomputes only the days from then on.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key = ["valid_from", *SERIES]
        self._ticks = AppendTable(
            spark, f"{folder}/ticks", part=partition_by_day("fetched_at")
        )
        self._rows = KeyedTable(
            spark, f"{folder}/rows", key, part=partition_by_day("valid_from")
        )
        self._marks = KeyedTable(
            spark, f"{folder}/marks", SERIES, part=partition_by_hash("contest")
        )

    def merge(self, candidates: DataFrame, batch: int | None = None) -> None:
        """Idempotently merge the output of `market.tick_candidates` into the history."""
        new_ticks = self._ticks.append(deduplicate_ticks(candidates), batch)
        earliest_df = aggregate_for_skew_join(
            new_ticks, SERIES, F.expr("min(fetched_at) AS earliest")
        )
        if not self._marks.exists():
            periods = self._rows.upsert(price_periods(new_ticks), batch=batch)
            self._mark(
                earliest_df.withColumnRenamed("earliest", "mark"), periods, batch
            )
            return

        restart_points = self._marks.read(near=new_ticks)
        restarts_df, metrics = materialize_with(
            earliest_df.join(restart_points, list(SERIES), "left").selectExpr(
                *SERIES,
                "earliest",
                "filter(marks, mark -> mark < earliest) AS kept",
                "coalesce(array_max(kept), earliest) AS restart",
            ),
            F.min(partition_by_day("restart")).alias("restart_day"),
            F.min(partition_by_day("earliest")).alias("earliest_day"),
        )
        if metrics["restart_day"] is None:
            return
        ticks = join_on_skewed_key(
            self._ticks.read_from(metrics["restart_day"]), restarts_df, SERIES
        )
        replay_ticks = deduplicate_ticks(
            ticks.filter("fetched_at >= restart").select(*new_ticks.columns)
        )
        recent_periods = self._rows.read_from(metrics["earliest_day"]).join(
            restarts_df, list(SERIES)
        )
        stale_periods = recent_periods.filter("valid_from >= earliest")
        periods = self._rows.upsert(
            price_periods(replay_ticks), withdraw=stale_periods, batch=batch
        )
        valid_points_expr = (
            "explode(array_append(coalesce(kept, array()), restart)) AS mark"
        )
        self._mark(restarts_df.selectExpr(*SERIES, valid_points_expr), periods, batch)

    def read(self) -> DataFrame:
        """Return the stored price periods."""
        return self._rows.read()

    def _mark(
        self, restart_points: DataFrame, periods: DataFrame, batch: int | None
    ) -> None:
        all_points = union_by_name(
            [restart_points, periods.selectExpr(*SERIES, "valid_from AS mark")]
        )
        by_day = all_points.groupBy(*SERIES, F.to_date("mark"))
        day_bounds = by_day.agg(
            F.expr("array_distinct(array(min(mark), max(mark))) AS marks")
        )
        by_series = day_bounds.groupBy(*SERIES).agg(
            F.expr("flatten(collect_list(marks)) AS marks")
        )
        self._marks.upsert(by_series, batch=batch)
