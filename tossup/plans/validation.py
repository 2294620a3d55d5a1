"""Row-level archive validation: null keys, unparseable dates, invalid values and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date
from tossup.functions.names import quoted
from tossup.functions.odds import is_valid_quote
from tossup.plans.odds import quote_array
from tossup.plans.quality import DATE_COLUMNS

# Inclusive upper bounds by table and column. Values must also be non-null and non-negative.
_UPPER_LIMITS = {
    "polls": {"pct": 100},
    "poll_averages": {"pct_estimate": 100},
    "model_a_runs": {"winstate_inc": 1, "winstate_chal": 1},
    "model_b_runs": {"projected_win_prob": 1},
}
CHECKED_TABLES = (*_UPPER_LIMITS, "odds_scrapes")


def row_rules(table_name: str, df: DataFrame) -> dict[str, Column]:
    """Return a table's validation rules as a mapping of rule name to failure condition."""
    if table_name in _UPPER_LIMITS:
        range_checks = (
            f"{column} BETWEEN 0 AND {limit}"
            for column, limit in _UPPER_LIMITS[table_name].items()
        )
        bad_value = F.expr(f"({' AND '.join(range_checks)}) IS NOT TRUE")
    else:
        bad_value = F.exists(quote_array(df), lambda quote: ~is_valid_quote(quote))
    rules = {"no_state": F.isnull("state"), "bad_value": bad_value}
    if table_name in DATE_COLUMNS:
        rules["bad_date"] = parse_date(DATE_COLUMNS[table_name]).isNull()
    return rules


def check_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules``, ``verdict`` and ``copies`` (the number of input rows represented).

    The first occurrence of a row is validated normally. Its duplicates also fail the ``repeat``
    rule and are collapsed into a single row.
    """
    columns = [quoted(name) for name in df.columns]
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return (
        df.groupBy(*columns)
        .agg(F.expr("count(*) AS _rows"))
        .withColumn("_failed", failed_rules)
        .selectExpr(
            *columns,
            """stack(2, _failed, 1L, concat(_failed, array('repeat')), _rows - 1)
               AS (failed_rules, copies)""",
        )
        .filter("copies > 0")
        .selectExpr("*", "if(size(failed_rules) = 0, 'clean', 'quarantine') AS verdict")
    )


def rule_totals(
    checked_df: DataFrame, table_name: str, rules: dict[str, Column]
) -> DataFrame:
    """Aggregate the output of `check_rows` into checked and failed row counts per rule."""
    rule_names = [*rules, "repeat"]
    failure_counts = (
        f"sum(if(array_contains(failed_rules, '{rule}'), copies, 0))"
        for rule in rule_names
    )
    return (
        checked_df.selectExpr(
            "sum(copies) AS total", f"array({', '.join(failure_counts)}) AS failures"
        )
        .select("total", F.explode(F.map_from_arrays(F.lit(rule_names), "failures")))
        .selectExpr(
            f"'{table_name}' AS table_name",
            "key AS rule_name",
            "coalesce(total, 0) AS rows_checked",
            "coalesce(value, 0) AS rows_failed",
        )
    )
