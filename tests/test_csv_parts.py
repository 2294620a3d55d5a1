"""Tests for reading CSV files in splits. The files are synthetic, many deliberately malformed."""

from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_rows
from tossup.sources import csv_files, csv_parts
from tossup.sources.csv_files import CsvLayout, scan_csv
from tossup.sources.landing import read_files
from tossup.sources.task_files import TaskFiles

BOM = "\N{BYTE ORDER MARK}"


def reference_lines(file_name: str, text: str) -> list[tuple]:
    """Build the expected rows with one sequential parse, masking bare carriage returns as ``@``."""
    masked = text.removeprefix(BOM).replace("\r", "@").replace("@\n", "\r\n")
    records = filter(None, csv.reader(io.StringIO(masked, newline="")))
    header, *records = (
        [field.replace("@", "\r") for field in record] for record in records
    )
    return [(file_name, "file", None, header, None)] + [
        (
            (file_name, "row", None, None, fields[1] or None)
            if len(fields) == 2
            else (file_name, "bad_record", record_number, fields, None)
        )
        for record_number, fields in enumerate(records, start=1)
    ]


@pytest.mark.parametrize("part_bytes", [1, 7, 40, 1000])
def test_split_read_matches_sequential_read_for_any_split_size_and_quoting(
    spark, tmp_path, part_bytes
):
    rng = Random(part_bytes)
    tokens = [*'""",,,\n\n\raé', "\r\n", BOM]
    expected = []
    for file_index in range(150):
        header = rng.choice(
            ["a,b\n", f'{BOM}"a\n\n",b\r\n', f"{BOM}\n\r\na,b\n", 'a",b\n']
        )
        text = header + "".join(rng.choices(tokens, k=rng.choice([0, 3, 80, 80])))
        text = f'{text}a"{rng.choice(tokens)}' if file_index else "a,b"
        (tmp_path / str(file_index)).write_bytes(text.encode())
        expected += reference_lines(str(file_index), text)
    files_df = read_files(spark, str(tmp_path))
    parsed_df = CsvLayout({"b": "string"}, part_bytes=part_bytes).parse(files_df)
    name_expr = "substring_index(path, '/', -1)"
    record_expr = "if(_kind = 'row', NULL, _record)"
    assert_same_rows(
        parsed_df.selectExpr(name_expr, "_kind", record_expr, "_fields", "b"), expected
    )


def test_records_are_read_exactly_once_when_one_spans_multiple_splits(spark, tmp_path):
    long_field = "long\n" * 1_500_000
    text = "a,b\nshort\n" + "1,2\n" * 600_000 + f'3,"{long_field}"\n4,5,6\n7,8'
    (tmp_path / "file.csv").write_text(text)
    parsed_df = CsvLayout({"b": "string"}, part_bytes=2**20).parse(
        read_files(spark, str(tmp_path))
    )
    assert_same_rows(
        parsed_df.selectExpr(
            "b", "if(_kind = 'row', NULL, _record) AS record", "_fields"
        )
        .groupBy("b", "record", "_fields")
        .count(),
        [
            (None, None, ["a", "b"], 1),
            (None, 1, ["short"], 1),
            ("2", None, None, 600_000),
            (long_field, None, None, 1),
            (None, 600_003, ["4", "5", "6"], 1),
            ("8", None, None, 1),
        ],
    )


def test_large_file_read_is_split_across_tasks(spark, tmp_path, monkeypatch):
    path = tmp_path / "file.csv"
    log_dir = tmp_path / "reads"
    log_dir.mkdir()
    records = (f'{row_id},"{"x" * 500}\n{"y" * 500}"\n' for row_id in range(40_000))
    file_size = path.write_text("n,note\n" + "".join(records))

    class ByteCountingFile(io.FileIO):
        delivered = 0

        def read(self, size: int = -1) -> bytes:
            data = super().read(size)
            self.delivered += len(data)
            return data

        def close(self) -> None:
            if not self.closed:
                (log_dir / f"{uuid4().hex}.{self.delivered}").touch()
            super().close()

    class ByteCountingTaskFiles(TaskFiles):
        def open(self, _: str) -> pa.NativeFile:
            return pa.PythonFile(ByteCountingFile(path), "r")

    for module in (csv_parts, csv_files):
        monkeypatch.setattr(module, "TaskFiles", ByteCountingTaskFiles)
    actual = scan_csv(spark, str(path), {"n": "int"}).filter("length(note) = 1001")
    row_ids, partition_ids = zip(
        *collect_rows(actual.selectExpr("n", "spark_partition_id()")), strict=True
    )
    assert sorted(row_ids) == list(range(40_000))
    assert len(set(partition_ids)) == min(3, spark.sparkContext.defaultParallelism)

    bytes_read = [int(entry.suffix[1:]) for entry in Path(log_dir).iterdir()]
    assert (
        max(bytes_read) < 1.05 * CsvLayout.part_bytes
        and sum(bytes_read) < 2.05 * file_size
    )
