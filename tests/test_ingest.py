"""Tests for feed ingestion. All input files are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import io
import json
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from tests.builders import make_download, write_tables, make_zip_archive
from tests.plain_files import read_downloads
from tests.support import assert_same_rows, collect_rows, stopped_before
from tossup.jobs import ingest, steps
from tossup.sources import feed_store, zip_members
from tossup.sources.archive import read_table
from tossup.sources.csv_files import CsvLayout, scan_csv
from tossup.sources.feed_store import FeedStore
from tossup.sources.json_files import scan_json_feed
from tossup.sources.landing import read_files, read_landed
from tossup.sources.task_files import TaskFiles
from tossup.sources.versions import live_versions
from tossup.spec import DEFAULT_SPEC

MODEL_B_CSV = "state,date,projected_win_prob\nAZ,2020-11-03,0.74\n"


@pytest.fixture
def load(spark, tmp_path):
    """Load files into a test-scoped feed store, assigning file IDs from 1."""

    def load_files(feed: str, *contents: bytes | str, **overrides) -> FeedStore:
        files = [
            make_download(n, feed, content, **overrides)
            for n, content in enumerate(contents, start=1)
        ]
        data_dir = write_tables(tmp_path / "in", feed_files=files)
        store = FeedStore(spark, f"{tmp_path}/the store")
        store.load(read_table(spark, data_dir, "feed_files"), [feed])
        return store

    return load_files


@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_all_feeds_match_reference_parser(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    output_dir = str(tmp_path)
    expected_audit = [
        (
            file["file_id"],
            file["feed"],
            len(file["content"]),
            None if first_id == file["file_id"] else first_id,
            rows is not None,
            len(rows or []),
            bad_records,
        )
        for file, rows, bad_records, first_id in read_downloads(data_dir)
    ]
    assert_same_rows(
        ingest.feed_file_audit(spark, data_dir, output_dir), expected_audit
    )

    def get_expected_rows(feed: str) -> list[tuple]:
        downloads = read_downloads(data_dir, feed)
        return [
            (d.file["file_id"], *row.values())
            for d in downloads
            for row in d.rows or []
        ]

    assert_same_rows(
        ingest.ingest_market_json(spark, data_dir, output_dir),
        get_expected_rows("market"),
    )
    assert_same_rows(
        ingest.ingest_polls_csv(spark, data_dir, output_dir), get_expected_rows("polls")
    )
    assert_same_rows(
        ingest.ingest_model_a_csv(spark, data_dir, output_dir),
        get_expected_rows("model_a"),
    )
    assert_same_rows(
        ingest.ingest_model_b_zip(spark, data_dir, output_dir),
        get_expected_rows("model_b"),
    )
    averages_df = ingest.ingest_averages_csv(spark, data_dir, output_dir)
    assert_same_rows(averages_df.drop("model_date"), get_expected_rows("averages"))
    expected_odds = [
        (*row, len(quotes), ";".join(map("=".join, quotes)))
        for *row, quotes in get_expected_rows("odds")
    ]
    assert_same_rows(ingest.ingest_odds_csv(spark, data_dir, output_dir), expected_odds)


@pytest.mark.parametrize(
    ("scan", "feed"),
    [
        (steps.scanned_market_files, "market"),
        (steps.scanned_poll_files, "polls"),
        (steps.scanned_model_b_archives, "model_b"),
        (steps.scanned_odds_files, "odds"),
    ],
)
def test_scans_directory_without_feed_store(spark, hostile_tables, scan, feed):
    expected = [
        tuple(row.values())
        for d in read_downloads(hostile_tables, feed)
        for row in d.rows or []
    ]
    if feed == "odds":
        expected = [
            (state, answer, *quote)
            for state, answer, quotes in expected
            for quote in quotes
        ]
    scanned_df = scan(spark, hostile_tables).drop("file")
    assert_same_rows(
        scanned_df.select(scanned_df.columns[: len(expected[0])]), expected
    )


def test_csv_resolves_columns_by_name_and_preserves_text(spark, tmp_path):
    long_name = "x" * 200_000
    content = (
        "\N{BYTE ORDER MARK}"
        "PCT_ESTIMATE,extra,State,candidate_name,modeldate,pct_trend_adjusted\r\n"
        "\r\n"
        '1.5,?," a,""b""\n\\",NA,11/3/20,4x.5\r\n'
        f"N/A,?,na,{long_name},soon,NaN"
    )
    data_dir = write_tables(
        tmp_path, feed_files=[make_download(1, "averages", content)]
    )
    expected = [
        (1, ' a,"b"\n\\', "11/3/20", date(2020, 11, 3), None, 1.5, None),
        (1, "na", "soon", None, long_name, None, None),
    ]
    assert_same_rows(ingest.ingest_averages_csv(spark, data_dir), expected)


def test_csv_preserves_bare_carriage_returns_and_undeclared_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,n,Note\r\nx\ry,1,"p\r\nq"\r\nz,2,end\r')
    (tmp_path / "2.csv").write_bytes(b"n,a,path,more\n3,w,elsewhere,m\n")
    actual_df = scan_csv(spark, str(tmp_path), {"a": "string", "n": "int"}).drop("path")
    assert actual_df.columns == ["a", "n", "note", "more"]
    expected = [
        ("x\ry", 1, "p\r\nq", None),
        ("z", 2, "end\r", None),
        ("w", 3, None, "m"),
    ]
    assert_same_rows(actual_df, expected)


def test_chunked_csv_has_one_file_status_and_preserves_record_numbers(spark, tmp_path):
    # Synthetic files, deliberately corrupted.
    records = b"1,2\n" * 50
    (tmp_path / "good").write_bytes(b"a,b\n" + records + b"\nshort\n" + records)
    (tmp_path / "latin").write_bytes(b"a,b\n" + records + b"\xe9,2\n")
    (tmp_path / "other").write_bytes(b"c,b\n" + records)
    parsed_df = CsvLayout({"a": "int"}, part_bytes=40).parse(
        read_files(spark, str(tmp_path))
    )
    assert_same_rows(
        parsed_df.selectExpr(
            "substring_index(path, '/', -1)", "_kind", "_reason", "_record"
        ),
        [
            *[("good", "row", None, None)] * 100,
            ("good", "bad_record", "1 fields where the header has 2", 51),
            ("good", "file", None, None),
            ("latin", "file", "not UTF-8", None),
            ("other", "file", "the header lacks a", None),
        ],
    )


def test_audits_all_drop_folder_files_in_arrival_order(spark, tmp_path):
    def write_and_audit(**files: tuple[bytes, float]) -> list[tuple]:
        for name, (content, mtime) in files.items():
            path = tmp_path / "in 100%" / "feed_files" / "model_b" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (mtime, mtime))
        audit_df = ingest.feed_file_audit(
            spark, f"{tmp_path}/in 100%", f"{tmp_path}/out"
        )
        return sorted(collect_rows(audit_df.select("file_id", "copy_of", "accepted")))

    first_id = 5 * 10**9 + 1
    empty_id = 5 * 10**9 + 2
    duplicate_id = 9 * 10**9 + 1
    expected = [
        (first_id, None, True),
        (empty_id, None, False),
        (duplicate_id, first_id, True),
    ]
    assert (
        write_and_audit(
            z=(make_zip_archive(MODEL_B_CSV), 5),
            y=(b"", 5.5),
            a=(make_zip_archive(MODEL_B_CSV), 9),
        )
        == expected
    )
    assert write_and_audit(b=(b"late", 5)) == sorted(
        [*expected, (empty_id + 1, None, False)]
    )


def test_quarantines_malformed_files_and_records_with_reason(load):
    single_slash_member = DEFAULT_SPEC.model_b_member.replace("//", "/")
    valid_zip = make_zip_archive(MODEL_B_CSV * 9)
    store = load(
        "model_b",
        make_zip_archive(MODEL_B_CSV + "AZ,short\nAZ,a,b,long\n"),
        make_zip_archive(MODEL_B_CSV, single_slash_member),
        valid_zip[:-30],
        valid_zip[:95] + bytes(9) + valid_zip[104:],
        make_zip_archive("state,date\nAZ,2020-11-03\n"),
        make_zip_archive(MODEL_B_CSV.encode("utf-16")),
        b"",
    )
    assert_same_rows(store.table("model_b"), [(1, "AZ", "2020-11-03", 0.74)])
    assert_same_rows(
        store.quarantine().drop("feed"),
        [
            (1, "2 fields where the header has 3", 2, ["AZ", "short"]),
            (1, "4 fields where the header has 3", 3, ["AZ", "a", "b", "long"]),
            (2, f"the archive lacks {DEFAULT_SPEC.model_b_member}", None, None),
            (3, "not a readable ZIP archive", None, None),
            (4, "not a readable ZIP archive", None, None),
            (5, "the header lacks projected_win_prob", None, None),
            (6, "not UTF-8", None, None),
            (7, "empty file", None, None),
        ],
    )


def test_load_fails_on_read_error_and_succeeds_on_retry(load, monkeypatch):
    class TimeoutStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            raise TimeoutError("the store timed out")

    class TimeoutTaskFiles(TaskFiles):
        def open(self, path: str) -> pa.NativeFile:
            return pa.PythonFile(TimeoutStream(super().open(path).read()), "r")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the store timed out"
    ):
        patch.setattr(zip_members, "TaskFiles", TimeoutTaskFiles)
        load("model_b", make_zip_archive(MODEL_B_CSV))
    store = load("model_b", make_zip_archive(MODEL_B_CSV))
    assert_same_rows(store.table("model_b"), [(1, "AZ", "2020-11-03", 0.74)])
    assert store.quarantine().count() == 0


@pytest.mark.parametrize("is_cut_short", [False, True])
def test_any_failed_archive_read_raises_storage_error(is_cut_short):
    class FaultyStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            read_calls.append(size)
            if len(read_calls) != fail_on_call:
                return super().read(size)
            if is_cut_short:
                return super().read(size - 1)
            raise ConnectionResetError

    def read_member() -> bytes:
        archive = pa.PythonFile(FaultyStream(make_zip_archive(MODEL_B_CSV)), "r")
        return b"".join(
            zip_members.iter_member_blocks(archive, DEFAULT_SPEC.model_b_member)
        )

    read_calls, fail_on_call = [], 0
    assert read_member() == MODEL_B_CSV.encode() and len(read_calls) > 3
    for fail_on_call in range(1, len(read_calls) + 1):
        read_calls.clear()
        with pytest.raises(zip_members.StorageReadError):
            read_member()


def test_archive_corruption_is_never_treated_as_storage_error(spark, tmp_path):
    valid_zip = make_zip_archive(MODEL_B_CSV)
    for offset in range(len(valid_zip)):
        corrupted_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        (tmp_path / f"flipped {offset}").write_bytes(corrupted_zip)
        (tmp_path / f"cut {offset}").write_bytes(valid_zip[:offset])
    column_types = {"state": "string", "projected_win_prob": "double"}
    layout = CsvLayout(column_types, zip_member=DEFAULT_SPEC.model_b_member)
    rows = collect_rows(
        layout.parse(read_files(spark, str(tmp_path))).select("_kind", *column_types)
    )
    assert set(rows) == {("file", None, None), ("row", "AZ", 0.74)}
    assert rows.count(("file", None, None)) == 2 * len(valid_zip) - 1


def test_market_file_must_be_single_object_with_markets_array(load):
    valid_doc = '{"markets": [{"contracts": [{}]}]}'
    invalid_docs = [
        valid_doc + " x",
        valid_doc + valid_doc,
        f"{valid_doc},{valid_doc}",
        valid_doc + "]",
        valid_doc + ',"end of file"',
        valid_doc + ',{"ended": true}',
        valid_doc + ',{"ended": true}]',
        valid_doc.replace('"', "'"),
        valid_doc[:-1],
        f"[{valid_doc}]",
        valid_doc.encode("utf-16"),
        "\N{BYTE ORDER MARK}" * 2 + valid_doc,
        valid_doc.encode().replace(b"{}", b'{"name": "\xe9"}'),
        '{"markets": null}',
        '{"markets": {}}',
        '{"markets": "[]"}',
        '{"Markets": []}',
        " ",
    ]
    duplicate_key_doc = (
        '{"note": 1, "note": 2, "markets": [{"x": 1, "x": 2, "contracts": [{}]}]}'
    )
    bom_doc = f"\N{BYTE ORDER MARK}\n {valid_doc}\r\n"
    store = load("market", bom_doc, '{"markets": []}', duplicate_key_doc, *invalid_docs)
    accepted_df = store.manifest().filter("reason IS NULL").select("file_id")
    assert_same_rows(accepted_df, [(1,), (2,), (3,)])
    assert store.table("market").count() == 2


def test_loads_all_contracts_from_150_mib_market_document(spark, tmp_path):
    contracts = [
        {"id": n, "name": "c" * 1000, "bestBuyYesCost": 0.5} for n in range(10)
    ]
    markets = ",".join([json.dumps({"id": 1, "contracts": contracts})] * 15_100)
    assert (tmp_path / "all.json").write_text(
        f'{{"markets": [{markets}]}}'
    ) > 150 * 2**20
    totals_df = scan_json_feed(spark, str(tmp_path)).selectExpr(
        "count(*)", "sum(buy_yes)"
    )
    assert collect_rows(totals_df) == [(151_000, 75_500.0)]


def test_scan_json_feed_accepts_custom_schema(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"id": 7, "tags": ["a", "b"], "other": 1}')
    (tmp_path / "trailing.json").write_text('{"id": 8} x')
    actual_df = scan_json_feed(spark, str(tmp_path), "id bigint, tags array<string>")
    assert collect_rows(actual_df.drop("path")) == [(7, ["a", "b"])]


def test_invalid_price_or_entry_does_not_affect_valid_data(load):
    content = """{"markets": [7, {"id": 1, "contracts": 3}, {"name": "m", "new": 1, "contracts": [
        "{}", null, {"id": 9007199254740993, "name": "_\\"c\\\\", "bestBuyYesCost": "0.5",
                    "bestBuyNoCost": 1, "bestSellYesCost": true, "bestSellNoCost": 25e-2}]}]}"""
    expected = [(1, 2, 2, None, "m", 9007199254740993, '_"c\\', None, 1.0, None, 0.25)]
    assert_same_rows(load("market", content).table("market"), expected)


def test_file_id_is_loaded_exactly_once_after_interruption(load):
    load("model_b", make_zip_archive(MODEL_B_CSV))
    with stopped_before("load"):
        load("model_b", make_zip_archive(MODEL_B_CSV), make_zip_archive(MODEL_B_CSV))
    store = load(
        "model_b", make_zip_archive(MODEL_B_CSV), make_zip_archive(MODEL_B_CSV)
    )
    assert_same_rows(store.table("model_b").select("file_id"), [(1,), (2,)])
    assert store.manifest().count() == 2


def test_incremental_loads_are_compacted(spark, tmp_path):
    files = [
        make_download(n, "model_b", make_zip_archive(MODEL_B_CSV + "short\n"))
        for n in range(3)
    ]
    downloads_df = read_table(
        spark, write_tables(tmp_path, feed_files=files), "feed_files"
    )
    store = FeedStore(spark, f"{tmp_path}/store", compact_after=1)
    for max_file_id in range(3):
        store.load(downloads_df.filter(f"file_id <= {max_file_id}"), ["model_b"])
    assert [version.tier for version in live_versions(spark, f"{tmp_path}/store")] == [
        1,
        0,
    ]
    for df in (store.table("model_b"), store.manifest(), store.quarantine()):
        assert_same_rows(df.select("file_id"), [(0,), (1,), (2,)])


def test_landing_preserves_content_and_prevents_path_traversal(load, tmp_path):
    store = load(
        "model_b", make_zip_archive(MODEL_B_CSV), file_name="../../_x y.gz._COPYING_"
    )
    (landed_path,) = Path(tmp_path).glob("the store/*/landing/model_b/1_*")
    assert landed_path.read_bytes() == make_zip_archive(MODEL_B_CSV)
    assert store.table("model_b").count() == 1


def test_load_fails_if_landed_file_is_missing(load, monkeypatch):
    monkeypatch.setattr(
        feed_store, "read_landed", lambda *args: read_landed(*args).limit(0)
    )
    with pytest.raises(Exception, match="a landed file has vanished: model_b/1_"):
        load("model_b", make_zip_archive(MODEL_B_CSV))
