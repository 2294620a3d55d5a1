"""Test the comparison report: a hand-computed example, settings, output files and refreshes."""

from __future__ import annotations

import csv
import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.csv import read_csv

from tests import builders as make
from tests.plain_files import read_downloads
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_table,
    stopped_before,
)
from tossup import cli
from tossup.incremental.report_history import ReportHistory
from tossup.jobs import odds, report
from tossup.operators.columns import MissingColumnError
from tossup.plans.odds import venue_columns
from tossup.presets import US_2020
from tossup.sources.archive import read_table
from tossup.sources.schemas import PRICE_FIELDS, TABLES
from tossup.sources.sinks import publish_report
from tossup.sources.stored import KeyedTable
from tossup.sources.versions import current_path
from tossup.spec import ReportRules


def poll(
    question_id: int, biden_pct: float, trump_pct: float | None, **columns
) -> list[dict]:
    shares = {"Biden": biden_pct, "Trump": trump_pct}
    columns = {"state": "Arizona", **columns}
    return [
        make.make_poll_row(question_id, side, pct, **columns)
        for side, pct in shares.items()
        if pct
    ]


# The names are real, but all numbers are synthetic.
CANDIDATE_NAMES = {"candidate_inc": "Trump", "candidate_chal": "Biden"}
SECOND_LINE = {"row_label": 1, "answer": "Republicans"}
MARKETS = [
    make.market(
        "Arizona",
        make.make_contract("Democratic", 0.8, 0.21),
        make.make_contract("Republican", 0.22, 0.79),
    ),
    {
        "name": "Which party will win ME-02 in the  2020 presidential election?",
        "contracts": [
            make.make_contract("Democratic", 0.45, 0.57),
            make.make_contract("Republican", None, 0.46),
        ],
    },
    {"name": "Will it rain?", "contracts": [make.make_contract("Yes", 0.5, 0.5)]},
]
ARCHIVES = {
    "market_snapshots": [
        make.make_snapshot(2, 5, *MARKETS),
        make.make_tick(3, 4, 0.1, "Arizona"),
    ],
    "polls": [
        *poll(100, 49, 45, end_date="10/20/20"),
        *poll(90, 40, 50, end_date="10/25/20"),
        *poll(110, 60, 30, pollster="SurveyMonkey"),
        *poll(120, 55, None),
        *poll(105, 47, 46, end_date="10/18/20", state="Maine CD-2"),
        *poll(130, 52, 43, state=None),
    ],
    "model_a_runs": [
        make.make_model_a_run("Arizona", "10/9/2020", 0.69, **CANDIDATE_NAMES),
        make.make_model_a_run("Arizona", "9/9/2020", 0.6, **CANDIDATE_NAMES),
        make.make_model_a_run("ME-2", "10/9/2020", 0.48, **CANDIDATE_NAMES),
    ],
    "model_b_runs": [make.make_model_b_run("AZ", "2020-10-09", 0.74)],
    "odds_scrapes": [
        make.make_odds_line(1, 0, "1/10", "1/19", None, "1/7", "SP", state="Arizona"),
        make.make_odds_line(
            1, 0, "7", "11/2", None, "9/2", "5/0", state="Arizona", **SECOND_LINE
        ),
    ],
    "contest_codes": [{"code": "AZ", "contest": "Arizona"}],
}
EXPECTED = [
    (
        "Arizona",
        "Biden",
        49.0,
        "10/20/20",
        0.69,
        0.74,
        0.8,
        0.79,
        0.91,
        0.11,
        -0.11,
        -0.22,
        -0.05,
    ),
    (
        "Arizona",
        "Trump",
        45.0,
        "10/20/20",
        0.31,
        0.26,
        0.22,
        0.21,
        0.15,
        -0.07,
        0.09,
        0.16,
        0.05,
    ),
    (
        "ME-02",
        "Biden",
        47.0,
        "10/18/20",
        0.48,
        None,
        0.45,
        0.46,
        None,
        None,
        0.03,
        None,
        None,
    ),
    (
        "ME-02",
        "Trump",
        46.0,
        "10/18/20",
        0.52,
        None,
        0.0,
        0.57,
        None,
        None,
        0.52,
        None,
        None,
    ),
]


@pytest.fixture
def archives(tmp_path) -> str:
    return make.write_tables(tmp_path / "in", **ARCHIVES)


def test_report_matches_hand_computed_rows(spark, archives):
    assert_same_rows(report.comparison_report(spark, archives, spec=US_2020), EXPECTED)


def test_cli_builds_same_report_from_raw_files(spark, tmp_path):
    files = {
        "market/all.json": json.dumps({"markets": MARKETS}),
        "polls/polls.csv": make.make_csv_text(TABLES["polls"], ARCHIVES["polls"]),
        "model_a/runs.csv": make.make_csv_text(
            TABLES["model_a_runs"], ARCHIVES["model_a_runs"]
        ),
        "model_b/runs.zip": make.make_zip_archive(
            make.make_csv_text(TABLES["model_b_runs"], ARCHIVES["model_b_runs"])
        ),
        "odds/odds.csv": make.make_csv_text(
            ["", "answer", *make.VENUES, "state"], ARCHIVES["odds_scrapes"]
        ),
    }
    for name, content in files.items():
        path = tmp_path / "feed_files" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)

    argv = [
        "comparison_report_from_files",
        str(tmp_path),
        f"{tmp_path}/out",
        "--settings",
        "us_2020",
    ]
    for _ in range(2):
        assert_same_rows(
            read_parquet_rows(cli.run_job(spark, cli.parse_arguments(argv))), EXPECTED
        )


def test_report_rules_and_excluded_pollsters_are_configurable(spark, archives):
    spec = replace(US_2020, excluded_pollsters=())
    df = report.comparison_report(
        spark, archives, spec=spec, rules=ReportRules(text_dates=True)
    )
    arizona_df = df.filter("contest = 'Arizona'").select(
        "latest_poll_pct", "model_a_prob"
    )
    assert_same_rows(arizona_df, [(60.0, 0.6), (30.0, 0.4)])


def test_missing_price_stays_null_without_fill_value(spark, archives):
    rules = ReportRules(null_price=None)
    df = report.comparison_report(spark, archives, spec=US_2020, rules=rules)
    null_price_df = df.filter("market_yes IS NULL").select(
        "contest", "side", "model_a_minus_market"
    )
    assert_same_rows(null_price_df, [("ME-02", "Trump", None)])


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("market_snapshots", "fetched_at"),
        ("polls", "pollster"),
        ("model_a_runs", "winstate_chal"),
        ("model_b_runs", "projected_win_prob"),
        ("odds_scrapes", "answer"),
        ("contest_codes", "code"),
    ],
)
def test_missing_required_column_raises_error_with_column_name(
    spark, archives, name, column
):
    path = f"{archives}/{name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnError, match=column):
        report.comparison_report(spark, archives)


def test_checks_every_file_schema_on_hadoop_only_filesystem(spark, tmp_path):
    data_dir = make.append_table_files(tmp_path, polls=[])
    for file_number in (1, 2):
        polls = make.make_arrow_table("polls", []).drop_columns(
            ["pollster"][: 2 - file_number]
        )
        pq.write_table(polls, f"{data_dir}/polls.parquet/{file_number}.parquet")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.feeds.link./data", tmp_path.as_uri())
    columns = read_table(spark, "viewfs://feeds/data", "polls").columns
    assert set(TABLES["polls"]) - set(columns) == {"pollster"}


def test_partition_columns_count_as_present_in_every_file(spark, tmp_path):
    codes = make.make_arrow_table(
        "contest_codes", [{"code": "AZ", "contest": "Arizona"}]
    )
    pq.write_to_dataset(
        codes, tmp_path / "contest_codes.parquet", partition_cols=["code"]
    )
    stored_df = read_table(spark, str(tmp_path), "contest_codes")
    assert collect_rows(stored_df.select("code", "contest")) == [("AZ", "Arizona")]


def read_parquet_rows(directory: str) -> list[tuple]:
    part_files = sorted(Path(directory.removeprefix("file:")).glob("part-*"))
    return [row for path in part_files for row in collect_rows(pq.read_table(path))]


def test_parquet_and_csv_reports_are_sorted(spark, hostile_tables, tmp_path):
    report_rows = collect_rows(
        report.comparison_report(spark, hostile_tables, str(tmp_path))
    )
    output_dir = current_path(spark, f"{tmp_path}/comparison_report").removeprefix(
        "file:"
    )
    keys = sorted(
        (row[:2] for row in report_rows), key=lambda k: (k[0], k[1] is None, k[1] or "")
    )
    assert [row[:2] for row in read_parquet_rows(f"{output_dir}/parquet")] == keys

    part_files = sorted(Path(output_dir, "csv").glob("part-*"))
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines(True))
    ]
    assert [(row["contest"], row["side"] or None) for row in csv_rows] == keys


def test_publish_report_reuses_sort_across_formats_and_splits_hot_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(9000).selectExpr(
        "if(id % 3 = 0, 4000, id * 7 % 9000) AS key", "id"
    )
    publish_report(df, str(tmp_path), ["key"])
    output_dir = Path(current_path(spark, str(tmp_path)).removeprefix("file:"))

    parquet_parts = [
        collect_rows(pq.read_table(path))
        for path in sorted(output_dir.glob("parquet/part-*"))
    ]
    csv_parts = [
        collect_rows(read_csv(path)) for path in sorted(output_dir.glob("csv/part-*"))
    ]
    assert csv_parts == parquet_parts and max(map(len, csv_parts)) < 2000
    assert [key for part in csv_parts for key, _ in part] == sorted(
        key for key, _ in collect_rows(df)
    )


def test_completed_rerun_replaces_report_but_interrupted_rerun_does_not(
    spark, archives, empty_tables, tmp_path
):
    def read_published_rows() -> list[tuple]:
        (commit_marker,) = (tmp_path / "comparison_report").rglob("_*")
        (version_dir,) = commit_marker.read_text().split()
        return read_parquet_rows(f"{commit_marker.parent}/{version_dir}/parquet")

    report.comparison_report(spark, archives, str(tmp_path), spec=US_2020)
    with stopped_before("comparison_report"):
        report.comparison_report(spark, empty_tables, str(tmp_path))
    assert_same_rows(read_published_rows(), EXPECTED)
    report.comparison_report(spark, empty_tables, str(tmp_path))
    assert read_published_rows() == []


def reference_download_report(data_dir: str, output_dir: Path) -> pa.Table:
    """Build archive tables from the downloads without Spark and run the reference SQL report."""

    def read_feed_rows(feed: str) -> list[dict]:
        originals = [
            d for d in read_downloads(data_dir, feed) if d.first_id == d.file["file_id"]
        ]
        return [{**d.file, **row} for d in originals for row in d.rows or []]

    def to_snapshot(row: dict) -> dict:
        contract = {
            "name": row["contract_name"],
            **{f: row[p] for p, f in PRICE_FIELDS.items()},
        }
        markets = [{"name": row["market_name"], "contracts": [contract]}]
        return {
            "snapshot_id": row["file_id"],
            "fetched_at": row["landed_at"],
            "markets": markets,
        }

    archive_dir = make.write_tables(
        output_dir,
        market_snapshots=map(to_snapshot, read_feed_rows("market")),
        polls=read_feed_rows("polls"),
        model_a_runs=read_feed_rows("model_a"),
        model_b_runs=read_feed_rows("model_b"),
        contest_codes=pq.read_table(f"{data_dir}/contest_codes.parquet").to_pylist(),
    )
    lines = read_feed_rows("odds")
    venue_indices = range(max(len(line["quotes"]) for line in lines))
    scrapes = [
        {
            "scrape_id": line["file_id"],
            "scraped_at": line["landed_at"],
            "row_label": row_index,
            "answer": line["answer"],
            **{
                f"venue_{i}": line["quotes"][i][1] if i < len(line["quotes"]) else None
                for i in venue_indices
            },
            "state": line["state"],
        }
        for row_index, line in enumerate(lines)
    ]
    pq.write_table(pa.Table.from_pylist(scrapes), f"{archive_dir}/odds_scrapes.parquet")
    return get_reference_table("comparison_report", archive_dir)


@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_report_from_downloads_matches_report_from_archives(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = reference_download_report(data_dir, tmp_path)
    assert_same_rows(report.comparison_report_from_files(spark, data_dir), expected)


def reference_changes(old: pa.Table, new: pa.Table) -> list[tuple]:
    value_sets = [defaultdict(set), defaultdict(set)]
    for run_values, run in zip(value_sets, (old, new), strict=True):
        for row in run.to_pylist():
            for field in run.column_names[2:]:
                run_values[row["contest"], row["side"], field] |= {row[field]} - {None}
    changes = []
    for key in value_sets[0].keys() | value_sets[1].keys():
        before, after = (run_values.get(key, set()) for run_values in value_sets)
        change_conditions = {
            "line_added": key not in value_sets[0],
            "line_removed": key not in value_sets[1],
            "filled": not before,
            "emptied": not after,
            "moved": True,
        }
        max_values = [max(before, default=None), max(after, default=None)]
        values = (
            [None, None, *max_values]
            if key[2] == "poll_end_date"
            else [*max_values, None, None]
        )
        delta = None if None in values[:2] else values[1] - values[0]
        if before != after:
            change_type = max(change_conditions, key=change_conditions.get)
            changes.append((*key, change_type, len(before), len(after), *values, delta))
    return changes


def test_report_changes_diffs_any_two_stored_versions(spark, hostile_tables, tmp_path):
    old = get_reference_table("comparison_report", hostile_tables)
    new = reference_download_report(hostile_tables, tmp_path / "in")
    changes_df = report.report_changes(spark, hostile_tables, str(tmp_path))
    assert_same_rows(changes_df, reference_changes(old, new))

    history = ReportHistory(spark, f"{tmp_path}/report_changes/reports")
    assert history.store("archives", history.read(1).repartition(3)) == 1
    assert history.store("archives", history.read(1).limit(0)) == 3
    assert_same_rows(history.read(1), old)
    changes_df = report.report_changes(
        spark, hostile_tables, str(tmp_path), versions=(3, 2)
    )
    assert_same_rows(changes_df, reference_changes(old[:0], new))


def test_refresh_replaces_entire_contests_atomically(spark, hostile_tables, tmp_path):
    old = collect_rows(get_reference_table("comparison_report", hostile_tables))
    new = collect_rows(reference_download_report(hostile_tables, tmp_path / "in"))
    unchanged = [row for row in old if row[0] not in {contest for contest, *_ in new}]
    assert unchanged and len(unchanged) < len(old)

    with stopped_before("report_refresh_merge/00000002"):
        report.report_refresh_merge(spark, hostile_tables, str(tmp_path))
    keyed_table = KeyedTable(spark, f"{tmp_path}/report_refresh_merge", ["contest"])
    assert_same_rows(keyed_table.read(), [(*row, False) for row in old])

    expected = [(*row, False) for row in unchanged] + [(*row, True) for row in new]
    for _ in range(2):
        assert_same_rows(
            report.report_refresh_merge(spark, hostile_tables, str(tmp_path)), expected
        )
