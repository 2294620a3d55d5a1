"""Test incremental ingestion jobs against reference implementations on the same synthetic files."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests import hostile
from tests.plain_files import read_named_fields, read_downloads, cast_record
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_table,
    stopped_before,
)
from tossup.jobs import ingest, market
from tossup.sources.archive import read_table
from tossup.sources.daily_archives import PARTITION_DATE_COLUMNS, DailyArchives
from tossup.sources.feed_store import FeedStore, complete_layouts
from tossup.sources.schemas import ARCHIVE_OF_FEED, PRICE_FIELDS, TABLES
from tossup.streaming.downloads import stream_downloads
from tossup.streaming.runner import TriggerConfig, StreamRun

SINGLE_BATCH = TriggerConfig(batches=1)
UPSERT_KEYS = {
    "polls": ["question_id"],
    "poll_averages": ["state", "day", "candidate_name"],
    "model_a_runs": ["state", "day", "branch"],
    "model_b_runs": ["state", "day"],
}


def get_partition_date(table: str, row: dict) -> date | None:
    value = row[PARTITION_DATE_COLUMNS[table]]
    if not isinstance(value, str):
        return value and value.date()
    time_pattern = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d)?" if table == "polls" else ""
    match = re.fullmatch(
        rf"(\d\d?/\d\d?/\d\d(?:\d\d)?|\d{{4}}-\d\d-\d\d){time_pattern}", value, re.ASCII
    )
    parts = re.split("[/-]", match[1] if match else "0-0-0")
    year, month, day = (
        (f"20{parts[2]}"[-4:], *parts[:2]) if match and "/" in value else parts
    )
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def get_unique_downloads(data_dir: str, feed: str) -> list:
    downloads = read_downloads(data_dir, feed)
    accepted = [
        d for d in downloads if d.rows is not None and d.first_id == d.file["file_id"]
    ]
    return sorted(accepted, key=lambda d: (d.file["landed_at"], d.file["file_id"]))


def reference_rollover(
    data_dir: str, feed: str, pooled: bool = False
) -> list[tuple[dict, bool]]:
    """Merge each download into the archived rows in order and return (row, is_downloaded) pairs.

    If ``pooled`` is true, downloads replace only archived rows, never rows from other downloads.
    """
    table = ARCHIVE_OF_FEED[feed]
    rows = [
        (row, False) for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]

    def get_upsert_key(row: dict) -> tuple:
        return tuple(
            {**row, "day": get_partition_date(table, row)}[name]
            for name in UPSERT_KEYS[table]
        )

    for file, *_ in get_unique_downloads(data_dir, feed):
        if feed == "market":
            snapshot = {
                "snapshot_id": file["file_id"],
                "fetched_at": file["landed_at"],
                "markets": [],
            }
            new_rows = [snapshot]
        elif feed == "odds":
            metadata = {
                "scrape_id": file["file_id"],
                "scraped_at": file["landed_at"],
                "row_label": 0,
            }
            new_rows = [
                metadata | dict(enumerate(record.values()))
                for record in read_named_fields(file)[1]
            ]
        else:
            new_rows = [
                cast_record(record, TABLES[table])
                for record in read_named_fields(file)[1]
            ]
            incoming_keys = {
                key for key in map(get_upsert_key, new_rows) if None not in key
            }
            rows = [
                entry
                for entry in rows
                if get_upsert_key(entry[0]) not in incoming_keys
                or (pooled and entry[1])
            ]
        rows += [(row, True) for row in new_rows]
    return rows


def reference_day_counts(data_dir: str) -> list[tuple]:
    counts = defaultdict(Counter)
    for feed, table in ARCHIVE_OF_FEED.items():
        for row, is_downloaded in reference_rollover(data_dir, feed):
            n_populated = sum(
                value is not None and value == value for value in row.values()
            )
            counts[table, get_partition_date(table, row)].update(
                rows=1, files=is_downloaded, filled=n_populated
            )
    return [
        (*key, n["rows"], int(n["files"]), n["filled"]) for key, n in counts.items()
    ]


@pytest.fixture
def deliveries(tmp_path) -> tuple[str, list[dict]]:
    """Write the edge-case tables, withholding the half of the downloads with the lower IDs.

    Return the data directory and the withheld downloads.
    """
    tables = hostile.generate_tables(seed=3)
    files = sorted(tables.pop("feed_files"), key=lambda file: file["file_id"])
    data_dir = make.append_table_files(
        tmp_path / "in", **tables, feed_files=files[len(files) // 2 :]
    )
    return data_dir, files[: len(files) // 2]


def test_archive_rollover_is_atomic_and_independent_of_load_order(
    spark, deliveries, tmp_path
):
    (data_dir, late_files), archive_dir = (
        deliveries,
        f"{tmp_path}/archive_rollover/archives",
    )

    def run_rollover():
        return ingest.archive_rollover(
            spark, data_dir, str(tmp_path), pace=SINGLE_BATCH
        )

    def list_archive_files() -> set[str]:
        return {
            path
            for name in PARTITION_DATE_COLUMNS
            for path in read_table(spark, archive_dir, name).inputFiles()
        }

    assert_same_rows(run_rollover(), reference_day_counts(data_dir))
    files_before = list_archive_files()
    odds_csv = ",answer,Newcomer,scrape_id,state\nshort\n0,Democrats,3,4,Arlo\n"
    market_json = json.dumps(
        {"markets": [make.market("Newhaven", make.make_contract("Green", 0.5, "x"))]}
    )
    new_files = [
        make.make_download(500, "odds", odds_csv),
        make.make_download(501, "market", market_json),
    ]
    make.append_table_files(Path(data_dir), feed_files=late_files + new_files)
    with stopped_before("/archives/"):
        run_rollover()
    assert list_archive_files() == files_before

    assert_same_rows(run_rollover(), reference_day_counts(data_dir))
    assert files_before - list_archive_files() and any(
        "/00000001_" in path for path in list_archive_files()
    )
    scrapes_df = DailyArchives(spark, archive_dir).read("odds_scrapes")
    assert scrapes_df.columns[-4:-1] == ["newcomer", "venue_scrape_id", "state"]
    new_venue_df = scrapes_df.filter("newcomer IS NOT NULL").select(
        "scrape_id", "row_label", "newcomer"
    )
    assert collect_rows(new_venue_df) == [(500, 1, "3")]
    prices_df = market.market_prices(spark, archive_dir).filter("contest = 'Newhaven'")
    assert collect_rows(prices_df.select("snapshot_id", "buy_yes", "buy_no")) == [
        (501, 0.5, 0.0)
    ]


def reference_full_report(data_dir: str, output_dir: Path) -> pa.Table:
    """Run the report's reference SQL on the archives merged with the downloads.

    File IDs are offset so that they are higher than any archived ID.
    """

    def build_metadata(download, id_col: str, timestamp_col: str) -> dict:
        return {
            id_col: 10**6 + download.file["file_id"],
            timestamp_col: download.file["landed_at"],
        }

    def build_market(row: dict) -> dict:
        contract = {
            "name": row["contract_name"],
            **{f: row[p] for p, f in PRICE_FIELDS.items()},
        }
        return {"name": row["market_name"], "contracts": [contract]}

    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    snapshots = [
        build_metadata(d, "snapshot_id", "fetched_at")
        | {"markets": [*map(build_market, d.rows)]}
        for d in get_unique_downloads(data_dir, "market")
    ]
    odds_rows = [
        make.make_odds_line(
            0, 0, *(quote for _, quote in row.pop("quotes")), row_label=row_index, **row
        )
        | build_metadata(d, "scrape_id", "scraped_at")
        for d in get_unique_downloads(data_dir, "odds")
        for row_index, row in enumerate(d.rows)
    ]
    merged_tables = {
        ARCHIVE_OF_FEED[feed]: [
            row for row, _ in reference_rollover(data_dir, feed, pooled=True)
        ]
        for feed in ("polls", "model_a", "model_b")
    }
    archive_dir = make.write_tables(
        output_dir,
        market_snapshots=read_rows("market_snapshots") + snapshots,
        odds_scrapes=read_rows("odds_scrapes") + odds_rows,
        contest_codes=read_rows("contest_codes"),
        **merged_tables,
    )
    return get_reference_table("comparison_report", archive_dir)


def test_download_batch_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    n_files = 40 + 10 * spark.sparkContext.defaultParallelism
    csv_template = ",answer,book,state\n0,Democrats,{},Arlo\n"
    files = [
        make.make_download(file_id, "odds", csv_template.format(file_id))
        for file_id in range(n_files)
    ]

    def record_task_counts(_) -> None:
        for job_id in tracker.getJobIdsForGroup(session.streams.active[0].runId):
            stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
            task_counts.extend(stage.numTasks for stage in stages if stage)

    run = StreamRun(
        session,
        make.append_table_files(tmp_path / "in", feed_files=files),
        f"{tmp_path}/out",
    )
    store = FeedStore(session, f"{run.folder}/downloads")
    stream_downloads(run, store, record_task_counts, ["odds"])
    assert store.table("odds").count() == n_files
    assert max(task_counts) < n_files


def test_batch_file_paths_use_few_tasks_with_small_max_partition_bytes(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    max_tasks_per_batch = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    n_files = 40 + 10 * spark.sparkContext.defaultParallelism
    csv_template = ",answer,book,state\n0,Democrats,{},Arlo\n"
    files = [
        make.make_download(file_id, "odds", csv_template.format(file_id))
        for file_id in range(n_files)
    ]

    def record_max_task_count(_) -> None:
        jobs = map(
            tracker.getJobInfo,
            tracker.getJobIdsForGroup(session.streams.active[0].runId),
        )
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        max_tasks_per_batch.append(max(stage.numTasks for stage in stages if stage))

    data_dir = make.append_table_files(
        tmp_path / "in", feed_files=[*files, make.make_download(n_files, "odds", "")]
    )
    run = StreamRun(session, data_dir, f"{tmp_path}/out", SINGLE_BATCH)
    store = FeedStore(session, f"{run.folder}/downloads")
    stream_downloads(run, store, record_max_task_count, ["odds"])
    assert (store.table("odds").count(), store.quarantine().count()) == (n_files, 1)
    assert len(max_tasks_per_batch) == 1 and max_tasks_per_batch[0] < n_files / 2


def reference_schema_drift(data_dir: str) -> list[tuple]:
    file_counts = Counter()
    seen_at = defaultdict(list)
    values = defaultdict(list)
    for file in (d.file for d in read_downloads(data_dir) if d.rows is not None):
        if file["feed"] == "market":
            markets = [
                m for m in json.loads(file["content"])["markets"] if isinstance(m, dict)
            ]
            contracts = [c for m in markets for c in m.pop("contracts", None) or []]
            objects = [("market", m) for m in markets] + [
                ("contract", c or {}) for c in contracts
            ]
            records = [
                {f"{kind}.{k}": v for k, v in obj.items()} for kind, obj in objects
            ]
            field_names = {name for record in records for name in record}
        else:
            field_names, records = read_named_fields(file)
        file_counts[file["feed"]] += 1
        for name in field_names:
            seen_at[file["feed"], name].append(file["landed_at"])
            values[file["feed"], name] += [
                r[name] for r in records if r.get(name) is not None
            ]
    return [
        (
            *key,
            len(times),
            file_counts[key[0]] - len(times),
            min(times),
            max(times),
            len(values[key]),
        )
        + (None if key[0] == "market" else len(set(values[key])),)
        for key, times in seen_at.items()
    ]


def test_schema_drift_preserves_and_counts_fields_added_in_later_loads(
    spark, deliveries, tmp_path
):
    data_dir, late_files = deliveries
    assert_same_rows(
        ingest.feed_layout_drift(spark, data_dir, str(tmp_path)),
        reference_schema_drift(data_dir),
    )
    market_json = """{"markets": [{"Tag": 1, "Tag": null, "contracts": [{"id": 3, "deep": {"a": "_b"}}]},
                             {"tag": "x"}]}"""
    runs_zip = make.make_zip_archive(
        "state,date,projected_win_prob,Note ,NOTE ,empty\nAZ,?,0.50,NA,x,\n"
    )
    new_files = [
        make.make_download(500, "market", market_json),
        make.make_download(501, "model_b", runs_zip),
    ]
    make.append_table_files(Path(data_dir), feed_files=late_files + new_files)
    assert_same_rows(
        ingest.feed_layout_drift(spark, data_dir, str(tmp_path)),
        reference_schema_drift(data_dir),
    )

    store = FeedStore(
        spark, f"{tmp_path}/feed_layout_drift", layouts=complete_layouts()
    )
    contract_df = store.table("market").filter("file_id = 500 AND contract_id = 3")
    extra_fields = collect_rows(contract_df.selectExpr("inline(extras)"))
    assert {name: json.loads(text) for name, text in extra_fields} == {
        "id": 3,
        "deep": {"a": "_b"},
    }
