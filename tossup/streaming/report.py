"""Incrementally update the comparison report from five independent streaming feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date, to_micros
from tossup.plans import market, models, odds, polls
from tossup.plans.report import KEY, Feeds, LatestViews, comparison_report
from tossup.sources.scratch import materialized_briefly
from tossup.sources.stored import KeyedTable
from tossup.spec import ContestSpec
from tossup.streaming.standings import RankedFeed, top_ranked_rows


def latest_feed_rows(feeds: Feeds, spec: ContestSpec) -> DataFrame:
    """Return each contest's latest rows from the five streams, using `top_ranked_rows`.

    The polls feed must come from `QuestionRelay.leaders`. Rows are retained even if their contest
    has no market data yet.
    """

    def rank_columns(timestamp_col: str, sequence_col: str) -> list[Column]:
        return [to_micros(timestamp_col), F.col(sequence_col)]

    prices = market.market_prices(feeds.contracts, prices=market.BUYING_PRICES)
    lines = odds.consensus(feeds.lines)
    runs = models.labeled_runs(feeds.model_a_runs, spec)
    runs = runs.withColumn("model_date", parse_date("modeldate"))
    forecasts = models.one_sided_model(feeds.model_b_runs, feeds.contest_codes, spec)
    forecasts = forecasts.dropna(subset="model_date")
    question, *tiebreak = polls.RESULT_ORDER
    by_date = [F.unix_date("model_date")]
    by_snapshot = rank_columns(*market.SNAPSHOT_ORDER)
    return top_ranked_rows(
        {
            "market": RankedFeed(prices, [*KEY, *market.BUYING_PRICES], by_snapshot),
            "odds": RankedFeed(
                lines, [*KEY, "odds_prob"], rank_columns(*odds.SCRAPE_ORDER)
            ),
            "poll": RankedFeed(
                feeds.polls, ["*"], [F.col(question)], ["candidate_name"], tiebreak
            ),
            "model_a": RankedFeed(
                runs, ["*"], by_date, models.RUN_KEY, models.RUN_VALUES
            ),
            "model_b": RankedFeed(forecasts, [*KEY, "model_b_prob"], by_date),
        }
    )


class LiveReport:
    """The persisted report. Each micro-batch upserts its own contests and reads no others."""

    def __init__(self, spark: SparkSession, folder: str, spec: ContestSpec) -> None:
        self._report = KeyedTable(spark, f"{folder}/report", ["contest"])
        self._spec = spec

    def update(self, batch_df: DataFrame, _: int) -> None:
        """Upsert the report rows for a micro-batch of `latest_feed_rows`. This is idempotent."""
        with materialized_briefly(batch_df) as contests:
            rows = LatestViews(
                *(contests.select(F.inline(feed)) for feed in LatestViews._fields)
            )
            views = rows._replace(model_a=models.unpivot_run_sides(rows.model_a))
            self._report.upsert(comparison_report(views, self._spec))

    def read(self) -> DataFrame:
        """Return the report for all rows processed so far."""
        return self._report.read()
