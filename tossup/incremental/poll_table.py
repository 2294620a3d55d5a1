"""The poll table, upserted from archived and newly downloaded results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.numbers import nan_to_null
from tossup.operators.columns import select_columns
from tossup.operators.groups import latest_row
from tossup.sources.feed_store import with_null_file_metadata
from tossup.sources.scratch import materialize
from tossup.sources.stored import KeyedTable, partition_by_range

KEY = ("question_id", "candidate_name")

# Listed in tie-breaking order.
_VALUE_COLUMNS = ("pct", "state", "pollster", "end_date", "answer")


def get_rejected_polls(polls: DataFrame) -> DataFrame:
    """Return poll rows with a null key column, along with the rejection reason."""
    reason = "if(question_id IS NULL, 'no question_id', 'no candidate_name') AS reason"
    return polls.filter("question_id IS NULL OR candidate_name IS NULL").selectExpr(
        "*", reason
    )


class PollTable:
    """Stores one result per question and candidate name, from the latest file or else the archive.

    Merges only take a maximum, so they are idempotent and order-independent. Only changed keys are
    written. When a file supersedes an archived result, that result is retained as ``displaced``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, folder, KEY, part=partition_by_range("question_id")
        )

    def merge_archive(self, polls: DataFrame) -> None:
        """Upsert archived poll rows."""
        self.merge_downloads(with_null_file_metadata(polls))

    def merge_downloads(self, polls: DataFrame) -> None:
        """Upsert poll rows that include their source file's ``file_id`` and ``landed_at``."""
        order_by = ["landed_at", "file_id", *_VALUE_COLUMNS]
        valid_df = select_columns(polls, [*KEY, *order_by], "the poll feed").dropna(
            subset=KEY
        )
        latest_df = latest_row(
            valid_df.withColumn("pct", nan_to_null("pct")), KEY, order_by
        )
        incoming_df = latest_df.withColumn(
            "result", F.struct(*_VALUE_COLUMNS)
        ).selectExpr(
            *KEY,
            "struct(landed_at, file_id, result) AS winner",
            "if(false, result, NULL) AS displaced",
        )
        self._table.upsert(
            self._changes(incoming_df) if self._table.exists() else incoming_df
        )

    def read(self) -> DataFrame:
        """Return each result with its ``file_id`` and its ``status`` relative to the archive."""
        return self._table.read().selectExpr(
            *KEY,
            *(f"winner.result.{name}" for name in (*_VALUE_COLUMNS[1:], "pct")),
            "winner.file_id",
            """CASE WHEN winner.file_id IS NULL OR displaced = winner.result THEN 'unchanged'
                    WHEN displaced IS NULL THEN 'inserted'
                    ELSE 'updated' END AS status""",
        )

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        incoming_df = materialize(incoming_df.selectExpr(*KEY, "winner AS offer"))
        existing_df = self._table.read(only=incoming_df.select(*KEY))
        return (
            incoming_df.join(existing_df, list(KEY), "left")
            .selectExpr(
                *KEY,
                "struct(winner, displaced) AS old",
                "greatest(winner, offer) AS ahead",
                "least(winner, offer) AS behind",
                "ahead.file_id IS NOT NULL AND behind.file_id IS NULL AS beats_archive",
                "greatest(displaced, if(beats_archive, behind.result, NULL)) AS beaten",
                "struct(ahead AS winner, beaten AS displaced) AS new",
            )
            .filter("new != old")
            .select(*KEY, "new.*")
        )
