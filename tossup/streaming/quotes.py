"""Latest odds quote per venue, updated incrementally from files with varying venue columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tossup.functions.odds import implied_probability, is_valid_quote
from tossup.operators.joins import aggregate_for_skew_join, semi_join
from tossup.plans import odds
from tossup.sources.feed_store import FeedStore
from tossup.sources.scratch import materialize
from tossup.sources.stored import KeyedTable
from tossup.spec import ContestSpec

_QUOTE_KEY = ("contest", "side", "venue")


class LatestQuoteStore:
    """Stores the latest quote and earliest arrival time for each contest, side and venue.

    A row with a null venue tracks the latest file listing the side, even if that file has no quote
    for it. The ``newest`` and ``first`` columns are max and min aggregates, so merges are
    idempotent and independent of file order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: FeedStore, spec: ContestSpec
    ) -> None:
        self._cells = KeyedTable(spark, folder, ["contest"])
        self._store = store
        self._spec = spec

    def merge(self, new_file_ids: DataFrame) -> None:
        """Merge the loaded files with the given ``file_id`` values and upsert their contests."""
        files = self._store.fresh_contents(new_file_ids)
        updates = materialize(self._sightings(files.filter("is_original")))
        contests = updates.select("contest").distinct()
        if (
            not files.filter("NOT is_original")
            .join(new_file_ids, "file_id", "left_anti")
            .isEmpty()
        ):
            # Recompute: a duplicate with a lower ID replaced a file and may have landed earlier.
            updates = semi_join(
                self._sightings(self._store.accepted_originals()), contests
            )
        elif self._cells.exists():
            updates = _merge_quotes(
                updates.unionByName(self._cells.read(only=contests))
            )
        self._cells.upsert(updates)

    def read(self) -> DataFrame:
        """Return the latest quotes.

        A quote is ``withdrawn`` if a newer file lists its contest but omits the quote.
        """
        latest_file = F.max("newest.file").over(Window.partitionBy("contest"))
        quotes = self._cells.read().withColumn(
            "withdrawn", latest_file > F.col("newest.file")
        )
        venues = aggregate_for_skew_join(
            quotes, ["venue"], F.min("first").alias("venue_since")
        )
        return quotes.join(venues, "venue").select(
            *_QUOTE_KEY,
            "newest.quote",
            implied_probability("newest.quote").alias("implied_prob"),
            "newest.file.file_id",
            F.col("newest.file.landed_at").alias("quoted_at"),
            "withdrawn",
            "venue_since",
        )

    def _sightings(self, files: DataFrame) -> DataFrame:
        lines = odds.label_lines(self._store.dated_table("odds", files), self._spec)
        valid_quotes = F.filter("extras", lambda entry: is_valid_quote(entry["value"]))
        with_sentinel = F.array_append(
            valid_quotes, F.lit(None).cast("struct<name string, value string>")
        )
        quotes = odds.main_lines(lines, self._spec).select("*", F.inline(with_sentinel))
        newest_expr = (
            "struct(struct(landed_at, file_id) AS file, value AS quote) AS newest"
        )
        return _merge_quotes(
            quotes.selectExpr(
                "*", "lower(name) AS venue", newest_expr, "landed_at AS first"
            )
        )


def _merge_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*_QUOTE_KEY).agg(
        F.max("newest").alias("newest"), F.min("first").alias("first")
    )
