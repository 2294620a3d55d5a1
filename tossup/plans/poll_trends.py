"""Poll trends over time. All functions take the output of `polls.poll_margins`.

Questions are reduced to one row per day before any window is applied, so a contest's partition
size is bounded by the number of days rather than the number of polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.operators.groups import first_rows, latest_row
from tossup.operators.joins import left_join
from tossup.operators.reshape import union_by_name
from tossup.sources.scratch import materialize

# Sampling variance of the margin for a single respondent, in squared percentage points.
RESPONDENT_VARIANCE = 10_000.0


def poll_change(margins: DataFrame) -> DataFrame:
    """Compare each pollster's latest margin per contest and day with its previous margin there."""
    keys = ["contest", "pollster", "end_day"]
    window = Window.partitionBy("contest", "pollster").orderBy("end_day")
    return (
        latest_row(margins.dropna(subset=keys), keys, ["question_id"])
        .select(
            *keys,
            "question_id",
            "margin",
            F.lag("end_day").over(window).alias("prior_end_day"),
            F.lag("margin").over(window).alias("prior_margin"),
        )
        .selectExpr("*", "margin - prior_margin AS margin_change")
    )


def rolling_average(margins: DataFrame, window_days: int = 14) -> DataFrame:
    """Compute daily rolling average shares, weighted by sample size.

    Each question is included for ``window_days`` days, starting on its end date.
    """
    return (
        _daily_totals(margins)
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS days_later")
        .groupBy("contest", F.expr("end_day + days_later AS day"))
        .agg(
            F.expr("sum(questions) AS questions"),
            F.expr("sum(respondents) AS respondents"),
            F.expr("sum(challenger_total) / sum(respondents) AS challenger_avg"),
            F.expr("sum(incumbent_total) / sum(respondents) AS incumbent_avg"),
        )
    )


def poll_trend(margins: DataFrame, process_noise_per_day: float = 0.25) -> DataFrame:
    """Estimate each contest's margin with a Kalman filter whose variance grows between polls.

    No process noise accrues between questions on the same day, so they are equivalent to a single
    poll with their pooled sample. The filter therefore takes one step per day.
    """
    observation_sql = f"""struct(
        end_day,
        questions,
        margin_total / respondents AS trend_margin,
        {RESPONDENT_VARIANCE}D / respondents AS trend_variance
    )"""

    def apply_kalman_step(states: Column, poll: Column) -> Column:
        prev = F.element_at(states, -1)
        process_noise = (
            F.datediff(poll["end_day"], prev["end_day"]) * process_noise_per_day
        )
        variance = prev["trend_variance"] + process_noise
        gain = variance / (variance + poll["trend_variance"])
        estimate = prev["trend_margin"] + gain * (
            poll["trend_margin"] - prev["trend_margin"]
        )
        next_state = F.struct(
            poll["end_day"].alias("end_day"),
            (prev["questions"] + poll["questions"]).alias("questions"),
            estimate.alias("trend_margin"),
            (gain * poll["trend_variance"]).alias("trend_variance"),
        )
        return F.concat(states, F.array(next_state))

    trend = F.aggregate(
        F.expr("slice(days, 2, size(days))"),
        F.expr("slice(days, 1, 1)"),
        apply_kalman_step,
    )
    return (
        _daily_totals(margins)
        .groupBy("contest")
        .agg(F.expr(f"sort_array(collect_list({observation_sql})) AS days"))
        .select("contest", F.inline(trend))
    )


def with_prior_average(margins: DataFrame, average_margins: DataFrame) -> DataFrame:
    """As-of join each question to the latest `polls.average_margins` row before its end date.

    The average is resolved once per contest and day, then equi-joined to the questions.
    """
    keys = ["contest", "end_day"]
    questions = materialize(margins)
    published = average_margins.selectExpr(
        "contest",
        "average_date + 1 AS end_day",
        "struct(average_date, average_margin) AS average",
    )
    cumulative_window = Window.partitionBy("contest").orderBy("end_day")
    prior_averages = (
        union_by_name([questions.select(*keys).dropna().distinct(), published])
        .withColumn("latest", F.max("average").over(cumulative_window))
        .filter("average IS NULL")
        .select(*keys, "latest.*")
    )
    return left_join(questions, prior_averages, keys)


def poll_vs_average(margins: DataFrame, average_margins: DataFrame) -> DataFrame:
    """Compute the difference between each question's margin and the prior published average."""
    questions = margins.select("question_id", "contest", "end_day", "margin")
    joined = with_prior_average(questions, average_margins)
    return joined.selectExpr("*", "margin - average_margin AS surprise")


def review_sample(margins: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of up to ``size`` questions per pollster, with sampling weights.

    Rows are ranked by a hash of the seed and question ID, so the sample is deterministic
    regardless of row order or task retries.
    """
    questions = materialize(
        margins.dropna(subset=["pollster"]).select(
            "question_id", "pollster", "contest", "margin"
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), "question_id")
    sampled = first_rows(
        questions, ["pollster"], [sample_hash, "question_id"], size, "place"
    )
    weights = questions.groupBy("pollster").agg(
        F.expr(f"greatest(count(*) / {size}, 1) AS weight")
    )
    return sampled.join(weights, "pollster").select(*questions.columns, "weight")


def _daily_totals(margins: DataFrame) -> DataFrame:
    return (
        margins.dropna(subset=["end_day", "sample_size"])
        .groupBy("contest", "end_day")
        .agg(
            F.expr("count(*) AS questions"),
            F.expr("sum(sample_size) AS respondents"),
            F.expr("sum(sample_size * challenger_pct) AS challenger_total"),
            F.expr("sum(sample_size * incumbent_pct) AS incumbent_total"),
            F.expr("sum(sample_size * margin) AS margin_total"),
        )
    )
