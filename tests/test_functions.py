"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import copysign, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tossup.functions import dates, numbers, odds, text
from tossup.functions.names import typed_literal


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of a dictionary to its value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        input_df = spark.range(1).select(
            F.explode(typed_literal(list(cases), f"array<{input_type}>")).alias("x")
        )
        actual = input_df.select(expression("x")).toArrow().column(0).to_pylist()
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_replace_chain_applies_literal_replacements_in_order(check):
    rules = [("Democrats", "Belvane"), ("Democrat", "Belvane"), (".", "$1")]
    cases = {
        "Democrats": "Belvane",
        "Democrat x": "Belvane x",
        "a.b": "a$1b",
        "": "",
        None: None,
    }
    check(lambda x: text.replace_chain(x, rules), cases)


def test_strip_whitespace_trims_only_unicode_whitespace(check):
    spaces = "".join(
        c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    preserved = "\N{ZERO WIDTH SPACE}à"
    check(
        text.strip_whitespace,
        {f"{spaces}a\tb{spaces}": "a\tb", spaces: "", preserved: preserved, None: None},
    )


def test_split_once_splits_on_first_separator(check):
    cases = {"7": ["7", None], "7/2/3": ["7", "2/3"], "/": ["", ""], None: [None, None]}
    check(lambda x: F.array(*text.split_once(x, "/")), cases)


def test_extract_between_returns_remainder_without_end_marker(check):
    cases = {"a<é>b>": "é", "a<b<c": "b<c", ">a<b": "b", "<>": "", "ab>": None}
    check(lambda x: text.extract_between(x, "<", ">"), cases)


def test_round_half_even_matches_rint_on_scaled_doubles(check):
    values = np.linspace(-1, 1, 4001)
    check(
        numbers.round_half_even,
        dict(zip(values, np.rint(values * 100) / 100, strict=True)),
        "double",
    )
    check(
        numbers.round_half_even,
        {0.125: 0.12, 0.575: 0.57, 0.545: 0.55, None: None},
        "double",
    )


def test_round_half_even_normalizes_negative_zero(spark):
    assert (
        copysign(
            1, spark.range(1).select(numbers.round_half_even(F.lit(-0.001))).first()[0]
        )
        == 1
    )


def test_nan_becomes_null(check):
    check(numbers.nan_to_null, {nan: None, 0.5: 0.5, None: None}, "double")


def test_parse_double_accepts_only_decimal_numbers(check):
    invalid = dict.fromkeys(
        ["4x.5", "0,5", "--", "1d", "0x10", "Infinity", "NaN", ".", "", None]
    )
    check(numbers.parse_double, {"1.5": 1.5, " -.5e1 ": -5.0, "3.": 3.0, **invalid})


def test_coerce_int_truncates_without_precision_loss(check):
    valid = {
        "12": 12,
        " +150 ": 150,
        "2.5": 2,
        "-2.9": -2,
        "-.5": 0,
        "1.25e2": 125,
        "125E-1": 12,
        "0.99999999999999999999": 0,
        "9007199254740993": 9007199254740993,
        "-9223372036854775808.7": -(2**63),
        "0.000000000000000000000007e24": 7,
        "1e-99999999999": 0,
    }
    invalid = [
        "x",
        "",
        ".",
        "1e",
        "½",
        "٣",
        "1\n",
        "9223372036854775808",
        "1e99999999999",
        None,
    ]
    check(lambda x: numbers.coerce_int(x, -1), {**valid, **dict.fromkeys(invalid, -1)})


def test_row_mean_skips_nulls_and_sums_left_to_right(check):
    cases = {
        (0.1, None, 0.4): 0.25,
        (0.1, 0.2, 0.3): (0.1 + 0.2 + 0.3) / 3,
        (0.3, 0.2, 0.1): (0.3 + 0.2 + 0.1) / 3,
        (None, None): None,
        (): None,
    }
    check(numbers.row_mean, cases, "array<double>")


def test_implied_probability_is_null_for_invalid_quotes(check):
    invalid = [
        "SP",
        "5/0",
        "5/00",
        "2.5",
        "-1",
        "7/",
        "/4",
        "7/2/3",
        " 7",
        "7\n",
        "٧",
        "",
        None,
    ]
    valid = {
        "7": 0.12,
        "7/1": 0.12,
        "1/50": 0.98,
        "04/06": 0.6,
        "0": 1.0,
        "9" * 30: 0.0,
    }
    check(odds.implied_probability, {**valid, **dict.fromkeys(invalid)})


def test_implied_probability_can_coerce_invalid_quotes(check):
    max_int_quote = f"{2**63 - 1}/{2**63 - 1}"
    cases = {
        "SP": 1.0,
        "": 1.0,
        "5/0": 0.17,
        "2.5": 0.33,
        "-120": -0.01,
        "-1": None,
        max_int_quote: 0.5,
    }
    check(lambda x: odds.implied_probability(x, coerce=True), {**cases, None: None})


def test_parse_date_is_strict(check):
    valid = {
        "3/7/21": date(2021, 3, 7),
        "03/07/2021": date(2021, 3, 7),
        "2021-03-07": date(2021, 3, 7),
        "2/29/00": date(2000, 2, 29),
        "12/31/99": date(2099, 12, 31),
    }
    out_of_range = [
        "9/31/2020",
        "2/29/2021",
        "13/1/20",
        "0/1/20",
        "1/1/0000",
        "0000-01-01",
    ]
    malformed = [
        "3/7/021",
        "2021-3-7",
        " 3/7/21",
        "3/7/21\n",
        "3/7/21 9:05",
        "٣/7/21",
        "",
        None,
    ]
    check(dates.parse_date, {**valid, **dict.fromkeys(out_of_range + malformed)})


def test_parse_timestamp_is_strict_and_timezone_naive(check):
    valid = {
        "3/7/21 9:05": datetime(2021, 3, 7, 9, 5),
        "3/7/2021": datetime(2021, 3, 7),
        "2020-10-04 02:30": datetime(2020, 10, 4, 2, 30),
        "3/7/21 23:59": datetime(2021, 3, 7, 23, 59),
    }
    invalid = [
        "3/7/21 24:00",
        "3/7/21 9:60",
        "3/7/21 9:5",
        "3/7/21  9:05",
        "3/7/21 ",
        " 9:05",
        None,
    ]
    check(dates.parse_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_weeks_start_on_monday(check):
    cases = {
        "2020-10-04T23:59:59": date(2020, 9, 28),
        "2020-10-05T00:00:00": date(2020, 10, 5),
    }
    check(dates.week_start, cases, "timestamp_ntz")


def test_windows_are_start_inclusive_and_end_exclusive(check):
    cases = {
        "2020-10-04T05:59:59.999999": datetime(2020, 10, 4),
        "2020-10-04T06:00:00": datetime(2020, 10, 4, 6),
        "1969-12-31T23:00:00": datetime(1969, 12, 31, 18),
    }
    check(lambda x: dates.window_start(x, timedelta(hours=6)), cases, "timestamp_ntz")
