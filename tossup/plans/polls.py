"""Polls and published polling averages, labeled by contest and side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date, parse_timestamp
from tossup.functions.numbers import nan_to_null, round_half_even
from tossup.functions.text import replace_chain
from tossup.operators.columns import select_columns
from tossup.operators.filters import is_none_of
from tossup.operators.groups import drop_lone_rows, latest_by_date, latest_row
from tossup.operators.joins import left_join, lookup_map
from tossup.spec import ContestSpec

CANDIDATE = ("contest", "candidate_name")
# Sort key for a candidate's results. The highest value is the latest.
RESULT_ORDER = ("question_id", "latest_poll_pct", "poll_end_date", "pollster", "side")
AVERAGE_MEASURES = ("pct_estimate", "pct_trend_adjusted")

_RESULT_COLUMNS = (
    "question_id",
    "state",
    "pollster",
    "end_date",
    "answer",
    "candidate_name",
    "pct",
)

# A question's metadata comes from a single row, with these columns as tie-breakers. The list
# stops at the last column used in the output.
_DETAILS = (
    "poll_id",
    "state",
    "pollster",
    "sponsors",
    "grade",
    "sample_size",
    "population",
    "methodology",
    "start_date",
    "end_date",
    "created_at",
)


def is_main_row(spec: ContestSpec) -> Column:
    """Build a predicate for rows with a non-null state, a main side and no excluded pollster."""
    in_contest = F.isnotnull("state") & F.col("answer").isin(*spec.sides)
    return in_contest & is_none_of("pollster", spec.excluded_pollsters)


def poll_results(polls: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the main sides' rows for all questions, in the `latest_polls` schema."""
    main_rows = select_columns(polls, _RESULT_COLUMNS, "the poll feed").filter(
        is_main_row(spec)
    )
    return main_rows.select(
        replace_chain("state", spec.poll_contest_rules).alias("contest"),
        "candidate_name",
        F.col("answer").alias("side"),
        "question_id",
        "pollster",
        nan_to_null("pct").alias("latest_poll_pct"),
        F.col("end_date").alias("poll_end_date"),
    )


def latest_question_results(results: DataFrame) -> DataFrame:
    """Return each candidate's latest result by question ID. IDs increase in publication order."""
    return latest_row(results, CANDIDATE, RESULT_ORDER)


def latest_polls(polls: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the latest head-to-head share per contest and candidate name.

    Questions with only one main-side row are dropped because they poll a different matchup.
    """
    return latest_question_results(
        drop_lone_rows(poll_results(polls, spec), "question_id")
    )


def unpaired_questions(
    polls: DataFrame, margins: DataFrame, spec: ContestSpec
) -> DataFrame:
    """Return questions that are eligible for `latest_polls` but missing from ``margins``."""
    results = drop_lone_rows(poll_results(polls, spec), "question_id")
    shares = (
        F.max(F.when(F.col("side") == side, F.col("latest_poll_pct"))).alias(
            f"{role}_pct"
        )
        for role, side in zip(("challenger", "incumbent"), spec.sides, strict=True)
    )
    return (
        results.join(margins, "question_id", "left_anti")
        .groupBy("question_id")
        .agg(
            F.expr("max(contest) AS contest"),
            F.expr("max(pollster) AS pollster"),
            *shares,
        )
    )


def labeled_averages(averages: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the two main sides' published averages, labeled by contest and side."""
    required_cols = ["state", "modeldate", "candidate_name", *AVERAGE_MEASURES]
    selected = select_columns(averages, required_cols, "the feed of averages")
    return (
        lookup_map(selected, "candidate_name", spec.side_by_candidate, "side")
        .dropna(subset=["state", "side"])
        .select(
            replace_chain("state", spec.poll_contest_rules).alias("contest"),
            "side",
            "modeldate",
            *(nan_to_null(measure).alias(measure) for measure in AVERAGE_MEASURES),
        )
    )


def latest_averages(averages: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the latest `labeled_averages` row per contest and side, with its ``average_date``."""
    keys = ["contest", "side"]
    labeled = labeled_averages(averages, spec)
    latest = latest_by_date(
        labeled, keys, "modeldate", AVERAGE_MEASURES, "average_date"
    )
    return latest.select(*keys, "average_date", *AVERAGE_MEASURES)


def with_averages(
    latest_results: DataFrame, averages: DataFrame, spec: ContestSpec
) -> DataFrame:
    """Left join `latest_polls` rows to the latest published average, rounded to two decimals."""
    return left_join(
        latest_results, latest_averages(averages, spec), ["contest", "side"]
    ).select(
        *CANDIDATE,
        "side",
        "latest_poll_pct",
        "poll_end_date",
        "average_date",
        *(round_half_even(measure).alias(measure) for measure in AVERAGE_MEASURES),
    )


def average_margins(averages: DataFrame, spec: ContestSpec) -> DataFrame:
    """Compute the challenger's published average margin per contest and day with both sides."""
    challenger_pct, incumbent_pct = (
        F.max(F.when(F.col("side") == side, F.col("pct_estimate")))
        for side in spec.sides
    )
    return (
        labeled_averages(averages, spec)
        .filter("pct_estimate BETWEEN 0 AND 100")
        .groupBy("contest", parse_date("modeldate").alias("average_date"))
        .agg((challenger_pct - incumbent_pct).alias("average_margin"))
        .dropna()
    )


def poll_margins(
    polls: DataFrame, spec: ContestSpec, check_shares: bool = True
) -> DataFrame:
    """Compute the challenger's margin for each question that has a share for both sides.

    Shares outside 0 to 100 are ignored unless ``check_shares`` is false.
    """
    required_cols = ["question_id", "answer", "pct", *_DETAILS]
    is_challenger = F.col("answer") == spec.challenger.name
    return (
        select_columns(polls, required_cols, "the poll feed")
        .filter(is_main_row(spec))
        .filter("question_id IS NOT NULL")
        .filter("pct BETWEEN 0 AND 100" if check_shares else "pct < double('Infinity')")
        .groupBy("question_id")
        .agg(
            F.max(F.when(is_challenger, F.struct("pct", *_DETAILS))).alias("best"),
            F.max(F.when(~is_challenger, F.col("pct"))).alias("incumbent_pct"),
        )
        .filter("best IS NOT NULL AND incumbent_pct IS NOT NULL")
        .select("question_id", "incumbent_pct", "best.*")
        .select(
            "question_id",
            replace_chain("state", spec.poll_contest_rules).alias("contest"),
            "pollster",
            F.expr("if(sample_size > 0, sample_size, NULL) AS sample_size"),
            parse_date("end_date").alias("end_day"),
            parse_timestamp("created_at", spec.time_formats).alias("published_at"),
            F.expr("pct AS challenger_pct"),
            "incumbent_pct",
            F.expr("pct - incumbent_pct AS margin"),
        )
    )
