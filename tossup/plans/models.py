"""Normalize the two forecast model feeds to one row per contest and side.

Model A reports both sides in one wide row. Model B reports only the challenger and identifies
contests by code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date
from tossup.functions.numbers import nan_to_null
from tossup.functions.text import replace_chain
from tossup.operators.bloom import might_match
from tossup.operators.columns import (
    rename_columns,
    require_columns,
    select_columns,
    with_costly_column,
)
from tossup.operators.groups import latest_by_date, latest_rows
from tossup.operators.joins import lookup_map
from tossup.operators.reshape import (
    expand_with_complement,
    union_by_name,
    unpivot_column_groups,
)
from tossup.sources.schemas import TABLES
from tossup.spec import ContestSpec

RUN_KEY = ("state", "branch")
RUN_VALUES = [
    name for name in TABLES["model_a_runs"] if name not in (*RUN_KEY, "modeldate")
]

_RUN_COLUMNS = TABLES["model_a_runs"]

# Per-side column name templates for model A's wide format, where the role is "inc" or "chal".
_ROLE_COLUMNS = {
    "side": "candidate_{role}",
    "model_a_prob": "winstate_{role}",
    "voteshare": "voteshare_{role}",
    "voteshare_hi": "voteshare_{role}_hi",
    "voteshare_lo": "voteshare_{role}_lo",
    "win_ec_if_win_state": "win_ec_if_win_state_{role}",
    "win_state_if_win_ec": "win_state_if_win_ec_{role}",
}


def labeled_runs(runs: DataFrame, spec: ContestSpec) -> DataFrame:
    """Add ``contest`` to model A's wide rows and replace NaN with null."""
    numeric_cols = {
        name: nan_to_null(name)
        for name, dtype in _RUN_COLUMNS.items()
        if dtype == "double"
    }
    contest = replace_chain("state", spec.model_a_contest_rules)
    wide = select_columns(runs, list(_RUN_COLUMNS), "the feed of model A")
    return wide.withColumns({**numeric_cols, "contest": contest})


def latest_runs(labeled: DataFrame, text_dates: bool = False) -> DataFrame:
    """Return the latest `labeled_runs` row per raw state and branch, with its ``model_date``."""
    return latest_by_date(
        labeled, RUN_KEY, "modeldate", RUN_VALUES, "model_date", not text_dates
    )


def unpivot_run_sides(dated_runs: DataFrame) -> DataFrame:
    """Unpivot each labeled run into incumbent and challenger rows. Requires ``model_date``."""
    columns_by_role = {
        role: {
            name: template.format(role=role) for name, template in _ROLE_COLUMNS.items()
        }
        for role in ("inc", "chal")
    }
    sides = unpivot_column_groups(
        dated_runs, [*RUN_KEY, "contest", "model_date"], "role", columns_by_role
    )
    side, *measures = _ROLE_COLUMNS
    return sides.select(*RUN_KEY, "role", "contest", side, "model_date", *measures)


def two_sided_model(
    runs: DataFrame, spec: ContestSpec, text_dates: bool = False
) -> DataFrame:
    """Return model A's latest forecast for each contest, branch and side."""
    return unpivot_run_sides(latest_runs(labeled_runs(runs, spec), text_dates))


def main_runs(runs: DataFrame, spec: ContestSpec) -> DataFrame:
    """Filter model A's runs to the configured branch and challenger, and add ``day``."""
    is_main = (F.col("branch") == spec.model_a_branch) & (
        F.col("candidate_chal") == spec.challenger.name
    )
    return (
        labeled_runs(runs, spec)
        .filter(is_main)
        .withColumn("day", parse_date("modeldate"))
    )


def decoded_runs(runs: DataFrame, codes: DataFrame) -> DataFrame:
    """Return model B's rows with ``code``, ``model_date`` and ``contest`` (null if unmapped)."""
    return _with_contest(_dated_runs(runs), codes)


def one_sided_model(runs: DataFrame, codes: DataFrame, spec: ContestSpec) -> DataFrame:
    """Expand every model B forecast to both sides, using the complement for the incumbent."""
    return _expand_to_both_sides(decoded_runs(runs, codes), spec)


def latest_forecasts(runs: DataFrame, codes: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the `one_sided_model` rows for each contest's latest parseable date.

    That date is computed from one row per code, so the full history is joined only once.
    """
    dated_runs = _dated_runs(runs)
    max_dates = dated_runs.groupBy("code").agg(F.expr("max(model_date) AS model_date"))
    decoded = _with_contest(max_dates, codes).dropna()
    latest_dates = latest_rows(decoded, ["contest"], ["model_date"], few_ties=True)
    return _expand_to_both_sides(
        dated_runs.join(latest_dates, ["code", "model_date"]), spec
    )


def model_history(
    model_a_runs: DataFrame,
    model_b_runs: DataFrame,
    codes: DataFrame,
    spec: ContestSpec,
) -> DataFrame:
    """Union all runs of both models into one long-format table."""
    dated_runs = labeled_runs(model_a_runs, spec).withColumn(
        "model_date", parse_date("modeldate")
    )
    forecasts = {
        "model_a": unpivot_run_sides(dated_runs),
        "model_b": one_sided_model(model_b_runs, codes, spec),
    }
    combined = union_by_name(
        df.withColumns({"source": F.lit(source), "win_prob": F.col(f"{source}_prob")})
        for source, df in forecasts.items()
    )
    return combined.select(
        "source",
        "contest",
        "code",
        "branch",
        "model_date",
        "side",
        "win_prob",
        "voteshare",
    )


def model_revisions(
    model_a_runs: DataFrame,
    model_b_runs: DataFrame,
    codes: DataFrame,
    spec: ContestSpec,
) -> DataFrame:
    """Find measures with multiple distinct finite values per model, state, branch and day."""
    revisions_a = _revisions(model_a_runs, "model_a_runs", F.col("branch"), "modeldate")
    revisions_b = _revisions(
        model_b_runs, "model_b_runs", F.lit(None).cast("string"), "date"
    )
    revisions = {
        "model_a": revisions_a.withColumn(
            "contest", replace_chain("state", spec.model_a_contest_rules)
        ),
        "model_b": _with_contest(revisions_b.withColumn("code", F.col("state")), codes),
    }
    combined = union_by_name(
        df.withColumn("source", F.lit(name)) for name, df in revisions.items()
    )
    return combined.selectExpr(
        *[
            "source",
            *RUN_KEY,
            "day",
            "measure",
            "contest",
            "versions",
            "low_value",
            "high_value",
        ],
        "high_value - low_value AS spread",
    )


def _revisions(runs: DataFrame, table: str, branch: Column, date_col: str) -> DataFrame:
    """Find one model's revised measures.

    Few days have multiple runs, so rows are prefiltered to those days before unpivoting.
    """
    keys = [*RUN_KEY, "day"]
    measures = [name for name, dtype in TABLES[table].items() if dtype == "double"]
    runs = require_columns(runs, TABLES[table], table).withColumn("branch", branch)
    dated_runs = with_costly_column(runs, "day", parse_date(date_col)).dropna(
        subset=["state", "day"]
    )
    duplicate_keys = dated_runs.groupBy(*keys).count().filter("count > 1").drop("count")
    return (
        dated_runs.filter(might_match(duplicate_keys))
        .unpivot(keys, measures, "measure", "value")
        .filter(F.abs("value") < math.inf)
        .distinct()
        .groupBy(*keys, "measure")
        .agg(
            *map(
                F.expr,
                ["count(*) versions", "min(value) low_value", "max(value) high_value"],
            )
        )
        .filter("versions > 1")
    )


def _dated_runs(runs: DataFrame) -> DataFrame:
    require_columns(
        runs, ["state", "date", "projected_win_prob"], "the feed of model B"
    )
    renamed = rename_columns(runs, {"state": "code"})
    return with_costly_column(renamed, "model_date", parse_date("date"))


def _with_contest(df: DataFrame, codes: DataFrame) -> DataFrame:
    contest_lookup = select_columns(
        codes, ["code", "contest"], "the table of contest codes"
    )
    return lookup_map(df, "code", contest_lookup, "contest")


def _expand_to_both_sides(decoded: DataFrame, spec: ContestSpec) -> DataFrame:
    keys = ["code", "contest", "model_date"]
    prob = nan_to_null("projected_win_prob")
    return expand_with_complement(decoded, keys, prob, spec.sides, "model_b_prob")
