"""Tests for stream schemas and batching, with helpers for late data and restarts."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest

from tests import hostile
from tests.builders import (
    make_arrow_table,
    make_timestamp,
    append_table_files,
    make_odds_line,
    make_poll_row,
    make_question_rows,
    make_tick,
    make_zip_archive,
)
from tossup.plans.report import ARCHIVES
from tossup.spec import ContestSpec
from tossup.streaming.runner import TriggerConfig, StreamRun

SINGLE_BATCH = TriggerConfig(batches=1)


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that appends input rows and resumes a stream from its checkpoint."""

    def append_and_resume(job, **rows):
        return job(
            spark,
            append_table_files(tmp_path / "in", **rows),
            f"{tmp_path}/out",
            pace=SINGLE_BATCH,
        )

    return append_and_resume


def make_adversarial_batches() -> list[dict[str, list[dict]]]:
    """Split the adversarial tables into a large initial batch and a small incremental batch."""
    tables = hostile.generate_tables(seed=2)
    static_tables = {name: tables.pop(name) for name in ("contest_codes", "outcomes")}
    initial_batch = {name: rows[12:] for name, rows in tables.items()}
    return [
        {**initial_batch, **static_tables},
        {name: rows[:12] for name, rows in tables.items()},
    ]


def test_stream_schema_includes_declared_venues_before_files_arrive(spark, tmp_path):
    (tmp_path / "odds_scrapes.parquet").mkdir()
    venues = ContestSpec.from_json('{"venues": ["b", "a"]}').venues
    stream_df = StreamRun(spark, str(tmp_path), f"{tmp_path}/out").open(
        "odds_scrapes", venues
    )
    assert stream_df.columns[3:] == ["answer", "b", "a", "state"]


@pytest.mark.parametrize(
    ("pace", "sizes"),
    [
        (TriggerConfig(batches=2), [1_001, 1_001]),
        (TriggerConfig(batches=2, max_files=900), [900, 900, 202]),
    ],
)
def test_large_backlog_adds_batches_only_when_max_files_is_set(
    spark, tmp_path, pace, sizes
):
    input_dir = tmp_path / "in" / "odds"
    batch_sizes = []
    input_dir.mkdir(parents=True)
    for file_number in range(2_002):
        (input_dir / str(file_number)).write_text("x")
    run = StreamRun(spark, str(tmp_path), f"{tmp_path}/out", pace)
    run.drain(
        lambda: run.open_files(f"{tmp_path}/in/*"),
        lambda df, _: batch_sizes.append(df.count()),
    )
    assert batch_sizes == sizes
