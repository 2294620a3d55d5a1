"""Track the latest head-to-head polls when a question's rows can arrive in different batches.

This requires state per question and then per candidate. Spark cannot chain two stateful
aggregations without a watermark, so one stream writes to a staging folder that a second one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.plans.polls import (
    CANDIDATE,
    RESULT_ORDER,
    latest_question_results,
    poll_results,
)
from tossup.sources.folders import make_folder
from tossup.sources.scratch import materialized_briefly
from tossup.spec import ContestSpec
from tossup.streaming.runner import StreamRun

_RESULT_TYPES = {
    "contest": "string",
    "candidate_name": "string",
    "side": "string",
    "question_id": "bigint",
    "pollster": "string",
    "latest_poll_pct": "double",
    "poll_end_date": "string",
}


class PollQuestionProcessor:
    """Emits each candidate's latest result per batch, from questions with more than one row.

    The state store holds each question's row count and first row, which is buffered until a second
    row arrives. A result may be emitted twice, which does not affect the downstream maximum.
    """

    def __init__(self, run: StreamRun, spec: ContestSpec) -> None:
        self._run = run.branch("questions")
        self._spec = spec
        self._folder = make_folder(run.spark, f"{self._run.folder}/leaders")

    def drain(self) -> None:
        """Run the polls stream."""
        self._run.drain(self._results_and_questions, self._pass_on, mode="update")

    def leaders(self) -> DataFrame:
        """Return the emitted results as a stream of `poll_results` rows."""
        return self._run.follow(
            self._folder, ", ".join(map(" ".join, _RESULT_TYPES.items()))
        )

    def _results_and_questions(self) -> DataFrame:
        results_df = poll_results(self._run.open("polls"), self._spec).dropna(
            subset="question_id"
        )
        results_df = results_df.select("question_id", F.struct("*").alias("result"))
        # Stored state is merged before a batch's rows, so the first row is stable across batches.
        questions_df = results_df.groupBy("question_id").agg(
            F.first("result").alias("result"), F.count("*").alias("rows")
        )
        return questions_df.unionByName(results_df, allowMissingColumns=True)

    def _pass_on(self, batch_df: DataFrame, _: int) -> None:
        with materialized_briefly(batch_df) as df:
            eligible_df = df.join(df.filter("rows = 1"), "question_id", "left_anti")
            latest_question_results(eligible_df.select("result.*")).write.mode(
                "append"
            ).parquet(self._folder)


def latest_results(results_df: DataFrame) -> DataFrame:
    """Compute `latest_question_results` as an aggregation that a stream can keep in state."""
    latest_df = results_df.groupBy(*CANDIDATE).agg(
        F.max(F.struct(*RESULT_ORDER)).alias("latest")
    )
    return latest_df.select(*CANDIDATE, "latest.*").select(*results_df.columns)
