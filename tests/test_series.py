"""Test bucketed time-series operators and exact quantiles against brute-force references."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby
from math import ceil

from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_timestamp
from tests.support import assert_same_rows
from tossup.operators import series
from tossup.operators.quantiles import exact_quantiles

SCHEMA = "key string, time timestamp_ntz, value int"

keyed_timestamps = st.tuples(
    st.sampled_from("ab"),
    st.integers(0, 60).map(lambda quarter_hours: make_timestamp(quarter_hours / 4)),
)
observations = st.dictionaries(
    keyed_timestamps, st.sampled_from([1, 1, 1, 2, None]), min_size=50
).map(
    lambda values: [
        (*key_and_time, value) for key_and_time, value in sorted(values.items())
    ]
)
probes = st.lists(keyed_timestamps, min_size=30)
bucket_widths = st.sampled_from(
    [timedelta(minutes=minutes) for minutes in (120, 1, 45, 10_000)]
)


@given(observations, bucket_widths)
def test_lag_and_lead_cross_bucket_boundaries(table, rows, width):
    def get_neighbor(index: int, key: str) -> tuple:
        return (
            rows[index][1:]
            if 0 <= index < len(rows) and rows[index][0] == key
            else (None, None)
        )

    df = series.with_previous(
        table(SCHEMA, rows), ["key"], "time", {"a": "time", "b": "value"}, width
    )
    df = series.with_next(df, ["key"], "time", {"c": "time", "d": "value"}, width)
    expected = [
        (*row, *get_neighbor(i - 1, row[0]), *get_neighbor(i + 1, row[0]))
        for i, row in enumerate(rows)
    ]
    assert_same_rows(df, expected)


@given(observations, bucket_widths)
def test_runs_of_equal_values_are_merged_across_buckets(table, rows, width):
    expected = []
    for (key, value), run in groupby(rows, lambda row: (row[0], row[2])):
        times = [time for _, time, _ in run]
        later_times = [
            time for row_key, time, _ in rows if row_key == key and time > times[-1]
        ]
        expected.append(
            (
                key,
                value,
                times[0],
                times[-1],
                len(times),
                min(later_times, default=None),
            )
        )
    runs_df = series.runs_of_equal_values(
        table(SCHEMA, rows), ["key"], ["time"], ["value"], width
    )
    assert_same_rows(runs_df, expected)


@given(observations, probes, bucket_widths)
def test_asof_join_matches_latest_row_within_tolerance(table, rows, probe_rows, width):
    tolerance = timedelta(minutes=30)
    expected = []
    for key, probe_time in probe_rows:
        matches = [
            row[1:]
            for row in rows
            if row[0] == key and probe_time - tolerance <= row[1] <= probe_time
        ]
        expected.append((key, probe_time, *(matches[-1] if matches else (None, None))))
    left = table("key string, asked timestamp_ntz", probe_rows)
    right = table(SCHEMA, rows)
    assert_same_rows(
        series.asof_join(left, right, ["key"], "asked", "time", tolerance, width),
        expected,
    )


@given(observations, probes, bucket_widths)
def test_cumulative_sums_exclude_rows_at_probe_time(table, rows, probe_rows, width):
    expected = [
        (
            key,
            probe_time,
            sum(
                value or 0
                for row_key, time, value in rows
                if row_key == key and time < probe_time
            ),
        )
        for key, probe_time in probe_rows
    ]
    left = table("key string, asked timestamp_ntz", probe_rows)
    right = table(SCHEMA, rows)
    assert_same_rows(
        series.cumulative_sums_before(left, right, ["key"], "asked", "time", width),
        expected,
    )


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", None]), st.integers(-20, 20).map(float)),
        min_size=12,
    ),
    st.sampled_from([5.0, 0.1, 100.0]),
)
def test_quantiles_are_exact_for_any_bin_width(table, rows, bin_width):
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        for percentile in (0, 25, 50, 100):
            rank = len(values) * percentile / 100
            lower = max(ceil(rank) - 1, 0)
            upper = min(int(rank), len(values) - 1)
            expected.append(
                (key, percentile, len(values), values[lower], values[upper])
            )
    df = table("key string, value double", [*rows, ("a", None)])
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", [0, 25, 50, 100], bin_width), expected
    )
