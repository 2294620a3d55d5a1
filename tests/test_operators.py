"""Tests for the basic DataFrame operators."""

from __future__ import annotations

from datetime import date
from math import nan

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tossup.operators import columns, filters, groups, joins, reshape
from tossup.sources.sinks import sort_rows


@pytest.fixture
def wide(table):
    rows = [("a", 1.0, None, "x"), ("b", nan, None, None), (None, None, None, "y")]
    return table("name string, `10bet.eu` double, empty string, note string", rows)


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: columns.select_columns(df, ["name", "gone"]),
        lambda df: columns.drop_columns(df, ["gone"]),
        lambda df: columns.rename_columns(df, {"gone": "other"}),
        lambda df: columns.fill_nulls(df, 0.0, ["gone"]),
        lambda df: columns.mask_where(df, {"gone": F.lit(True)}),
        lambda df: columns.columns_between(df, "name", "gone"),
    ],
)
def test_missing_column_error_includes_column_name(wide, operation):
    with pytest.raises(columns.MissingColumnError, match="gone"):
        operation(wide)


def test_selects_columns_by_name_position_pattern_or_content(wide):
    assert columns.select_columns(wide, ["10bet.eu", "name"]).columns == [
        "10bet.eu",
        "name",
    ]
    assert columns.drop_columns(wide, ["10bet.eu", "empty"]).columns == ["name", "note"]
    assert columns.rename_columns(wide, list("abcd")).columns == list("abcd")
    assert columns.columns_between(wide, "NAME", "note") == ["10bet.eu", "empty"]
    assert columns.select_by_pattern(wide, "^n|bet", ["note"]).columns == [
        "name",
        "10bet.eu",
    ]
    assert columns.drop_all_null_columns(wide).columns == ["name", "10bet.eu", "note"]
    assert columns.drop_all_null_columns(wide, ["note"]).columns == wide.columns


def test_fill_and_mask_affect_only_specified_columns(wide):
    filled_df = columns.fill_nulls(wide, 0.0, ["10bet.eu"])
    masked_df = columns.mask_where(filled_df, {"note": F.col("name") == "a"})
    expected = [("a", 1.0, None, None), ("b", 0.0, None, None), (None, 0.0, None, "y")]
    assert_same_rows(masked_df, expected)


def test_with_differences_rounds_and_propagates_nulls(table):
    prices_df = table("a double, b double", [(0.69, 0.8), (0.5, None)])
    assert_same_rows(
        columns.with_differences(prices_df, {"gap": ("a", "b")}).select("gap"),
        [(-0.11,), (None,)],
        0,
    )


def test_filter_not_equal_keeps_nulls(wide):
    assert_same_rows(
        filters.filter_not_equal(wide, "name", ["a"]).select("name"), [("b",), (None,)]
    )
    assert filters.filter_not_equal(wide, "name", []).count() == 3


def test_filter_contains_matches_literally_unless_regex_is_enabled(table):
    names_df = table(
        "name string", [("who will win?",), ("who will wi",), ("win?",), (None,)]
    )
    assert filters.filter_contains(names_df, "name", ["who", "win?"]).count() == 1
    assert (
        filters.filter_contains(names_df, "name", ["who", "win?"], regex=True).count()
        == 2
    )


def test_left_join_fans_out_duplicate_keys_and_suffixes_overlapping_columns(table):
    left_df = table("k string, v int", [("a", 1), ("b", 2), (None, 3)])
    right_df = table("k string, v int", [("a", 7), ("a", 7), (None, 8)])
    non_null_key_rows = [("a", 1, 7), ("a", 1, 7), ("b", 2, None)]
    assert joins.left_join(left_df, right_df, ["k"]).columns == ["k", "v_x", "v_y"]
    assert_same_rows(
        joins.left_join(left_df, right_df, ["k"]), [*non_null_key_rows, (None, 3, None)]
    )
    assert_same_rows(
        joins.left_join(left_df, right_df, ["k"], ["k"]),
        [*non_null_key_rows, (None, 3, 8)],
    )


def test_lookup_map_requires_exact_match(table):
    codes_df = table("code string", [("AZ",), ("AZX",), (None,)])
    for mapping in (
        {"AZ": "Arizona"},
        table("k string, v string", [("AZ", "Arizona")]),
    ):
        strict_df = joins.lookup_map(codes_df, "code", mapping, "name")
        assert_same_rows(strict_df, [("AZ", "Arizona"), ("AZX", None), (None, None)])
        lenient_df = joins.lookup_map(
            codes_df, "code", mapping, "code", keep_unmapped=True
        )
        assert_same_rows(lenient_df, [("Arizona",), ("AZX",), (None,)])
    assert_same_rows(
        joins.lookup_map(codes_df, "code", {}, "code", keep_unmapped=True), codes_df
    )


def test_opposite_side_value_matches_by_key_not_position(table):
    expected = [
        ("x", "A", 1, 5),
        ("x", "B", 2, 1),
        ("x", "B", 5, 1),
        ("x", "third", 3, None),
        ("alone", "A", 4, None),
    ]
    prices_df = table("k string, side string, v int", [row[:3] for row in expected])
    assert_same_rows(
        joins.opposite_side_value(prices_df, ["k"], ("A", "B"), "v", "out"), expected
    )
    teams_df = prices_df.withColumnRenamed("side", "team")
    paired_df = joins.opposite_side_value(
        teams_df, ["k"], ("A", "B"), "v", "out", side="team"
    )
    assert_same_rows(paired_df, expected)


def test_latest_ranks_nulls_lowest_and_can_keep_ties(table):
    rows = [("a", 2, 1), ("a", 2, 5), ("a", None, 9), (None, None, 3)]
    df = table("k string, id int, v int", rows).repartition(3)
    assert_same_rows(groups.latest_row(df, ["k"], ["id", "v"]), [rows[1], rows[3]])
    assert_same_rows(groups.latest_rows(df, ["k"], ["id"]), [rows[0], rows[1], rows[3]])


@pytest.mark.parametrize(
    ("parse", "day"), [(True, date(2020, 11, 3)), (False, date(2020, 9, 9))]
)
def test_lexicographic_date_order_selects_stale_row(table, parse, day):
    runs_df = table(
        "k int, text string", [(1, "9/9/2020"), (1, "11/3/2020"), (1, None)]
    )
    assert (
        groups.latest_by_date(runs_df, ["k"], "text", [], "day", parse).first().day
        == day
    )


def test_null_keys_are_excluded_from_groups(table):
    df = table("k int", [(1,), (1,), (2,), (None,), (None,)])
    assert_same_rows(
        groups.group_count(df, "k", "n"), [(1, 2), (1, 2), (2, 1), (None, 0), (None, 0)]
    )
    assert_same_rows(groups.drop_lone_rows(df, "k"), [(1,), (1,)])


def test_flatten_nested_skips_null_elements_and_preserves_positions(table):
    rows = [(1, [None, {"v": 7}, {"v": None}]), (2, []), (3, None)]
    nested_df = table("k int, items array<struct<v: int>>", rows)
    flat_df = reshape.flatten_nested(nested_df, "items", "place", {"value": "v"})
    assert_same_rows(flat_df, [(1, 1, 7), (1, 2, None)])


def test_expand_with_complement_emits_both_sides_even_for_nulls(table):
    expanded_df = reshape.expand_with_complement(
        table("p double", [(0.25,), (None,)]), [], "p", ("A", "B"), "p"
    )
    assert_same_rows(expanded_df, [("A", 0.25), ("B", 0.75), ("A", None), ("B", None)])


def test_union_resolves_columns_by_name_and_keeps_duplicates(table):
    first_df = table("a int, b int", [(1, 2)])
    second_df = table("c int, a int", [(3, 4)])
    union_df = reshape.union_by_name([first_df, second_df, first_df])
    assert_same_rows(union_df, [(1, 2, None), (4, None, 3), (1, 2, None)])


@pytest.mark.parametrize("ascending", [True, False])
def test_sort_rows_orders_by_code_point_with_nulls_last(table, ascending):
    names = ["\N{GRINNING FACE}", "a", "～", "Z", "É"]
    df = table("name string", [(name,) for name in [None, *names]])
    actual = [name for (name,) in collect_rows(sort_rows(df, ["name"], ascending))]
    assert actual == [*sorted(names, reverse=not ascending), None]
