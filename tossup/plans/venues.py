"""Per-venue analysis of margins, fair probabilities and stale quotes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import interval, week_start
from tossup.operators.joins import left_join
from tossup.operators.quantiles import exact_quantiles
from tossup.operators.series import runs_of_equal_values
from tossup.plans.odds import LINE_ORDER, PAGE, main_lines, venue_quotes
from tossup.sources.scratch import materialize
from tossup.spec import ContestSpec

STALE_AFTER = timedelta(hours=72)

# Enough iterations to converge to full double precision, however lopsided the quotes are.
_NEWTON_STEPS = 7


def fair_probabilities(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    """Compute booksum and fair challenger probability per page and venue quoting both sides."""
    prob_aggs = []
    for role, side in zip(("challenger", "incumbent"), spec.sides, strict=True):
        side_row_label = F.when(F.col("side") == side, F.col("row_label"))
        prob_aggs.append(F.max_by("exact_prob", side_row_label).alias(f"{role}_prob"))
    return (
        venue_quotes(main_lines(lines, spec))
        .groupBy(*PAGE, "venue")
        .agg(*prob_aggs)
        .dropna(subset=["challenger_prob", "incumbent_prob"])
        .selectExpr(
            "*",
            "challenger_prob + incumbent_prob AS booksum",
            "try_divide(challenger_prob, booksum) AS fair_prob",
        )
    )


def power_fair_probabilities(fair_probs: DataFrame) -> DataFrame:
    """Remove the margin by raising both probabilities to the power that makes them sum to 1.

    With ``ratio = ln(favorite) / ln(long shot)`` and ``x = -exponent * ln(long shot)``, solve
    ``x + ln(1 - exp(-ratio * x)) = 0``. The left-hand side is concave and increasing in ``x``, so
    Newton's method converges monotonically from ``ln 2`` without overshooting.
    """
    solver_df = fair_probs.filter(
        "challenger_prob < 1 AND incumbent_prob < 1"
    ).selectExpr(
        *PAGE,
        "venue",
        "challenger_prob",
        "ln(least(challenger_prob, incumbent_prob)) AS log_long_shot",
        "ln(greatest(challenger_prob, incumbent_prob)) / log_long_shot AS ratio",
        "ln(2) AS x",
    )
    newton_step = F.expr(
        "x - (x + ln(-expm1(-ratio * x))) / (1 + ratio / expm1(ratio * x))"
    )
    for _ in range(_NEWTON_STEPS):
        solver_df = solver_df.withColumn("x", newton_step)
    return solver_df.selectExpr(
        *PAGE,
        "venue",
        "-x / log_long_shot AS exponent",
        "pow(challenger_prob, exponent) AS power_prob",
    )


def venue_margins(fair_probs: DataFrame) -> DataFrame:
    """Summarize booksums per venue and week, per venue (null week) and overall (both null)."""
    keys = ["venue", "week"]
    week = week_start("scraped_at").alias("week")
    quote_pairs = materialize(fair_probs.select("venue", week, "contest", "booksum"))
    rollup_rows = quote_pairs.selectExpr(
        "stack(3, venue, week, venue, NULL, NULL, NULL) AS (venue, week)",
        "contest",
        "booksum",
    )
    totals = rollup_rows.groupBy(*keys).agg(
        F.expr("count(*) AS pairs"),
        F.expr("count(DISTINCT contest) AS contests"),
        F.expr("avg(booksum) AS mean_booksum"),
        F.expr("min(booksum) AS min_booksum"),
    )
    medians = exact_quantiles(rollup_rows, keys, "booksum", [50], band_width=0.001)
    return left_join(totals, medians, keys, null_safe=keys).selectExpr(
        *keys,
        "pairs",
        "contests",
        "mean_booksum",
        "(lower + upper) / 2 AS median_booksum",
        "min_booksum",
    )


def stale_quotes(
    lines: DataFrame, spec: ContestSpec, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Find periods in which a venue's quote was unchanged for at least ``stale_after``."""
    keys = ["contest", "side", "venue"]
    quotes = venue_quotes(main_lines(lines, spec).distinct())
    return (
        runs_of_equal_values(quotes, keys, LINE_ORDER, ["quote"])
        .filter(F.expr("run_end - run_start") >= interval(stale_after))
        .selectExpr(
            *keys,
            "run_start AS first_seen",
            "run_end AS last_seen",
            "quote",
            "run_rows AS sightings",
        )
    )
