"""Test helpers for comparing tables and injecting job failures."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tossup.jobs.catalog import load_reference_sql
from tossup.sources import folders, scratch, versions

Table = DataFrame | pa.Table | Iterable[tuple]


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(query))


def get_reference_table(name: str, data_dir: str) -> pa.Table:
    """Return the result of a job's reference SQL as an Arrow table."""
    return run_sql(load_reference_sql(name), data_dir)


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    """Return the result of a job's reference SQL as a list of dictionaries."""
    return get_reference_table(name, data_dir).to_pylist()


def get_reference_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of a job's reference SQL as a pandas DataFrame."""
    return get_reference_table(name, data_dir).to_pandas()


@contextmanager
def stopped_before(path_part: str, completing: bool = False) -> Iterator[None]:
    """Inject a commit failure for a path containing ``path_part`` and assert the block raises.

    The failure occurs after the data is written but before the version pointer is updated.
    If ``completing`` is true, it occurs just after the pointer update instead.
    """

    def failing_replace_note(spark: SparkSession, path: str, text: str) -> None:
        should_fail = path_part in f"{os.path.dirname(path)}/{text.split()[-1]}"
        if completing or not should_fail:
            folders.replace_note(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(versions, "replace_note", failing_replace_note):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def plans_stored_by(module: ModuleType) -> Iterator[list[str]]:
    """Capture the pre-execution physical plan of each DataFrame that a module materializes."""
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return scratch.materialize(df)

    with mock.patch.object(module, "materialize", materialize_spy):
        yield plans


def get_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Return the output columns and row count of each shuffle in an already collected DataFrame."""
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((node.output().toString(), row_count))
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
    return stats


def collect_rows(table: Table) -> list[tuple]:
    """Collect a table's rows as plain tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _describe_columns(actual) == _describe_columns(
            expected
        ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (i, round(v, 7))
        for i, v in enumerate(row)
        if isinstance(v, float) and not math.isnan(v)
    ]
    return non_floats, floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
