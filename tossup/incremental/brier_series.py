"""Incrementally updated daily Brier scores for model B."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.operators.groups import latest_row
from tossup.plans import models, scoring
from tossup.sources.stored import AppendTable, KeyedTable, partition_by_day


class BrierSeries:
    """Stores all forecasts alongside the scores, so a day can be rescored when data arrives late.

    For each contest and day, the latest file's forecast is used, with ties broken by the highest
    probability.
    """

    def __init__(
        self, folder: str, codes: DataFrame, called_contests: DataFrame
    ) -> None:
        spark = codes.sparkSession
        self._forecasts = AppendTable(
            spark, f"{folder}/forecasts", part=partition_by_day("day")
        )
        self._series = KeyedTable(spark, f"{folder}/series", ["day"])
        self._codes = codes
        self._called = called_contests

    def exists(self) -> bool:
        """Return whether the series has been written."""
        return self._series.exists()

    def merge(self, runs: DataFrame, batch: int | None = None) -> None:
        """Merge model runs with ``file_id`` and ``landed_at``, rescoring only the affected days."""
        valid_df = (
            models.decoded_runs(runs, self._codes)
            .selectExpr(
                "contest",
                "model_date AS day",
                "landed_at",
                "file_id",
                "projected_win_prob AS prob",
            )
            .filter("contest IS NOT NULL AND day IS NOT NULL AND prob BETWEEN 0 AND 1")
        )
        appended_df = self._forecasts.append(_deduplicate_forecasts(valid_df), batch)
        affected_df = _deduplicate_forecasts(self._forecasts.read(near=appended_df))
        from_files = F.expr("count(file_id) AS from_files")
        self._series.upsert(
            scoring.brier_by_date(affected_df, self._called, from_files), batch=batch
        )

    def read(self) -> DataFrame:
        """Return the series: ``day``, ``contests``, ``from_files`` and ``brier_score``."""
        return self._series.read()


def _deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    return latest_row(forecasts, ["day", "contest"], ["landed_at", "file_id", "prob"])
