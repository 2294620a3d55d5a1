"""Test stored tables under merges, batch replays and interrupted writes."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from math import isnan
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tests.builders import make_poll_row, make_tick, write_tables
from tests.plain_files import read_downloads
from tests.support import (
    assert_same_rows,
    run_sql,
    get_reference_rows,
    get_reference_table,
    stopped_before,
)
from tossup.incremental.day_folders import DayPartitionedTable
from tossup.incremental.poll_table import PollTable
from tossup.incremental.tick_history import PriceHistory
from tossup.jobs.polls import polls_upsert
from tossup.jobs.scoring import brier_series_append
from tossup.plans.market import tick_candidates
from tossup.sources.archive import read_table
from tossup.sources.sinks import publish, read_published
from tossup.sources.stored import (
    AppendTable,
    KeyedTable,
    partition_by_hash,
    partition_by_range,
)
from tossup.sources.versions import current_path, live_versions, obsolete_paths
from tossup.spec import DEFAULT_SPEC

KEY_VALUE_SCHEMA = "k string, v int"


def nulls_first_key(*values: object) -> list[tuple]:
    return [(False, 0) if value is None else (True, value) for value in values]


def read_archive_and_download_rows(
    data_dir: str, table_name: str, feed: str
) -> list[dict]:
    archived = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    downloaded = [
        {**d.file, **row}
        for d in read_downloads(data_dir, feed)
        for row in d.rows or []
    ]
    return [
        {"file_id": None, "landed_at": None, **row} for row in archived
    ] + downloaded


@pytest.mark.parametrize("compact_after", [1, 30])
def test_append_is_idempotent_for_replayed_batches(
    spark, table, tmp_path, compact_after
):
    keys_df = table("v int", [(0,), (2,)])
    for batch_id in (0, 0, 1, 2, 2):
        append_table = AppendTable(spark, str(tmp_path), compact_after)
        assert_same_rows(
            append_table.append(table(KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id),
            [("a", batch_id)],
        )
        assert_same_rows(append_table.earlier(keys_df), [("a", 0)] if batch_id else [])
    assert_same_rows(append_table.read(), [("a", 0), ("a", 1), ("a", 2)])


def test_only_superseded_and_orphaned_versions_are_obsolete(spark, table, tmp_path):
    df = table(KEY_VALUE_SCHEMA, [("a", 1)])
    table_dir = str(tmp_path)
    publish(df, table_dir)
    first_path = current_path(spark, table_dir)
    with stopped_before("whole"):
        publish(df, table_dir)
    assert obsolete_paths(spark, table_dir) == []
    for _ in range(2):
        publish(df, table_dir)
    obsolete = obsolete_paths(spark, table_dir)
    assert (
        len(obsolete) == 3
        and first_path in obsolete
        and current_path(spark, table_dir) not in obsolete
    )


@pytest.mark.parametrize("compact_after", [1, 30])
def test_upsert_replaces_all_rows_for_a_key_atomically(
    spark, table, tmp_path, compact_after
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], compact_after)
    keyed_table.upsert(
        table(
            KEY_VALUE_SCHEMA,
            [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)],
        )
    )
    keyed_table.upsert(
        table(KEY_VALUE_SCHEMA, [("a", 6)]),
        withdraw=table("k string", [("a",), ("b",)]),
    )
    keyed_table.upsert(table(KEY_VALUE_SCHEMA, [(None, 7)]))
    with stopped_before("change"):
        keyed_table.upsert(table(KEY_VALUE_SCHEMA, [("c", 8)]))
    assert_same_rows(keyed_table.read(), [("a", 6), ("c", 4), ("c", 4), (None, 7)])
    assert_same_rows(
        keyed_table.read(only=table("k string", [(None,), ("b",)])), [(None, 7)]
    )


def test_compaction_preserves_deletes_and_limits_live_versions(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["k"], compact_after=1, part=partition_by_hash("k", 2)
    )
    for step in range(8):
        keyed_table.upsert(
            table(KEY_VALUE_SCHEMA, [(str(step), step)]),
            table("k string", [(str(step - 4),)]),
        )
    assert [version.tier for version in live_versions(spark, str(tmp_path))] == [
        2,
        1,
        0,
        0,
    ]
    assert_same_rows(keyed_table.read().select("v"), [(4,), (5,), (6,), (7,)])


def test_key_lookup_prunes_partitions_without_broadcast_joins(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    append_table = AppendTable(
        session, f"{tmp_path}/log", part=partition_by_range("id", 10)
    )
    keyed_table = KeyedTable(
        session, f"{tmp_path}/keyed", ["id"], part=partition_by_range("id", 10)
    )
    for df in (session.range(50), session.range(45, 55)):
        append_table.append(df)
        keyed_table.upsert(df)
    for result_df in (
        append_table.earlier(session.range(31, 33)),
        keyed_table.read(only=session.range(31, 33)),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
        assert filters and all(
            re.search(r"_part#\d+ = 3", predicate) for predicate in filters
        )
        assert_same_rows(result_df, [(31,), (32,)])


def test_key_lookup_finds_rows_after_partition_width_changes(spark, tmp_path):
    def open_table(width: int) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), ["id"], part=partition_by_range("id", width)
        )

    open_table(10).upsert(spark.range(40))
    open_table(100).upsert(spark.range(35, 45))
    assert_same_rows(
        open_table(100).read(only=spark.range(30, 42)), [(i,) for i in range(30, 42)]
    )


def test_new_tick_is_merged_without_reading_earlier_partitions(spark, tmp_path):
    def merge_ticks(*ticks: dict) -> None:
        data_dir = write_tables(tmp_path / "in", market_snapshots=ticks)
        history.merge(
            tick_candidates(
                read_table(spark, data_dir, "market_snapshots"), DEFAULT_SPEC
            )
        )

    history = PriceHistory(spark, f"{tmp_path}/out")
    merge_ticks(*(make_tick(day, 24 * day, 0.1 + day / 10) for day in range(5)))
    original_contents = {
        path: path.read_bytes()
        for name in ("ticks", "rows")
        for path in sorted(tmp_path.glob(f"out/{name}/*/_part=*/*.parquet"))[:4]
    }
    # Temporarily corrupt the earlier partitions' files so that any attempt to read them fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    merge_ticks(make_tick(5, 120, 0.5))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(original_contents) == 8
    assert_same_rows(history.read().select("ticks"), [(1,), (1,), (1,), (1,), (2,)])


def test_backfill_with_outlier_date_writes_a_single_version(spark, table, tmp_path):
    df = table("day date", [(date(2018, 1, 1),), (date(2020, 10, 1),)])
    assert_same_rows(DayPartitionedTable(spark, str(tmp_path)).backfill(df), df)
    assert len(live_versions(spark, str(tmp_path))) == 1


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        KeyedTable(spark, str(tmp_path), ["k"]).read()


def test_backfill_resumes_and_reprocesses_only_requested_days(spark, table, tmp_path):
    def make_rows(run_id: int, *days: int) -> list[tuple]:
        return [(date(2020, 10, day), run_id) for day in days]

    daily_table = DayPartitionedTable(spark, str(tmp_path))
    schema = "day date, run int"
    daily_table.backfill(table(schema, make_rows(1, 1, 2)))
    with stopped_before("fill"):
        daily_table.backfill(table(schema, make_rows(9, 1, 2, 3, 4, 5)))
    committed_paths = daily_table.paths()
    assert sorted(day.day for day in committed_paths) == [1, 2]

    resumed_df = daily_table.backfill(table(schema, make_rows(2, 1, 2, 3, 4, 5)))
    assert_same_rows(resumed_df, make_rows(1, 1, 2) + make_rows(2, 3, 4, 5))
    assert committed_paths.items() <= daily_table.paths().items()

    reprocess_range = (date(2020, 10, 2), date(2020, 10, 3))
    reprocessed_df = daily_table.backfill(
        table(schema, make_rows(3, 1, 2, 4, 5)), reprocess_range
    )
    assert_same_rows(
        reprocessed_df, make_rows(1, 1) + make_rows(3, 2) + make_rows(2, 4, 5)
    )


def test_price_history_is_independent_of_batching_and_replays(
    spark, hostile_tables, tmp_path
):
    snapshots_df = read_table(spark, hostile_tables, "market_snapshots")
    history = PriceHistory(spark, str(tmp_path))
    for batch_filter in (
        "snapshot_id BETWEEN 20 AND 970",
        "snapshot_id > 970",
        "snapshot_id < 20",
        "snapshot_id > 970",
    ):
        history.merge(tick_candidates(snapshots_df.filter(batch_filter), DEFAULT_SPEC))
    assert_same_rows(
        history.read(), get_reference_table("price_change_history", hostile_tables)
    )


@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_polls_upsert_keeps_latest_row_per_key_after_interruption(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    value_cols = ("pct", "state", "pollster", "end_date", "answer")
    rows_by_key, null_key_count = defaultdict(list), 0
    for row in read_archive_and_download_rows(data_dir, "polls", "polls"):
        row["pct"] = None if row["pct"] is None or isnan(row["pct"]) else row["pct"]
        if row["question_id"] is None or row["candidate_name"] is None:
            null_key_count += 1
        else:
            rows_by_key[row["question_id"], row["candidate_name"]].append(row)
    expected = []
    for key, rows in rows_by_key.items():
        rows.sort(
            key=lambda row: nulls_first_key(
                *(row[c] for c in ("landed_at", "file_id", *value_cols))
            )
        )
        latest, archived = rows[-1], [row for row in rows if row["file_id"] is None]
        is_unchanged = archived and all(
            latest[name] == archived[-1][name] for name in value_cols
        )
        status = "unchanged" if is_unchanged else "updated" if archived else "inserted"
        expected.append(
            (
                *key,
                *(latest[name] for name in (*value_cols[1:], "pct", "file_id")),
                status,
            )
        )

    with stopped_before("table/00000002"):
        polls_upsert(spark, data_dir, str(tmp_path))
    assert_same_rows(polls_upsert(spark, data_dir, str(tmp_path)), expected)
    assert (
        read_published(spark, f"{tmp_path}/polls_upsert/quarantine").count()
        == null_key_count
    )


def test_archive_can_be_merged_in_batches_after_downloads(spark, tmp_path):
    rows = [
        make_poll_row(1, "Belvane", 50),
        make_poll_row(1, "Belvane", 51),
        make_poll_row(2, "Belvane", 40),
    ]
    polls_df = read_table(spark, write_tables(tmp_path, polls=rows), "polls")
    poll_table = PollTable(spark, f"{tmp_path}/table")
    downloads_df = polls_df.selectExpr(
        "*", "7L AS file_id", "TIMESTAMP_NTZ '2020-11-03' AS landed_at"
    )
    poll_table.merge_downloads(downloads_df.filter("pct < 51"))
    for batch_filter in ("pct = 51", "pct < 51"):
        poll_table.merge_archive(polls_df.filter(batch_filter))
    result_df = poll_table.read().select("pct", "file_id", "status")
    assert_same_rows(result_df, [(50.0, 7, "updated"), (40.0, 7, "unchanged")])


@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_brier_series_uses_latest_file_for_each_day(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    runs = read_archive_and_download_rows(data_dir, "model_b_runs", "model_b")
    dates_dir = write_tables(tmp_path / "dates", model_b_runs=runs)
    parsed_dates = {
        row["text"]: row["day"]
        for row in get_reference_rows("readable_dates", dates_dir)
    }
    outcomes_sql = "SELECT * FROM contest_codes JOIN outcomes USING (contest) WHERE winner IS NOT NULL"
    outcomes_by_code = {
        row["code"]: row for row in run_sql(outcomes_sql, data_dir).to_pylist()
    }

    scores_by_day = defaultdict(dict)
    valid_runs = [
        run
        for run in runs
        if run["projected_win_prob"] is not None and 0 <= run["projected_win_prob"] <= 1
    ]
    for run in sorted(
        valid_runs,
        key=lambda r: nulls_first_key(
            r["landed_at"], r["file_id"], r["projected_win_prob"]
        ),
    ):
        if run["date"] in parsed_dates and (
            outcome := outcomes_by_code.get(run["state"])
        ):
            loss = (run["projected_win_prob"] - (outcome["winner"] == "Belvane")) ** 2
            scores_by_day[parsed_dates[run["date"]]][outcome["contest"]] = (
                run["file_id"] is not None,
                loss,
            )
    expected = [
        (
            day,
            len(scores),
            sum(score[0] for score in scores.values()),
            mean(score[1] for score in scores.values()),
        )
        for day, scores in scores_by_day.items()
    ]
    for _ in range(2):
        assert_same_rows(brier_series_append(spark, data_dir, str(tmp_path)), expected)
