"""Split CSV files on record boundaries without requiring any task to read a whole file.

Whether a line feed ends a record depends on every preceding quote, but a byte range can only start
in one of two states: inside or outside a quoted field. Tasks scan all ranges in parallel for both
states, then a prefix scan over each file's results resolves the actual state. Only the scan
results are shuffled: one small row per range, regardless of file size.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tossup.sources.csv_records import parse_fields, find_record_ends
from tossup.sources.task_files import TaskFiles

_BOUNDARY_SCAN_TYPE = "struct<records: long, last_end: long, stays_open: int>"
_RANGE_SCAN_SCHEMA = f"is_utf8 boolean, header array<string>, head long, outside {_BOUNDARY_SCAN_TYPE}, inside {_BOUNDARY_SCAN_TYPE}"
_FILE_WINDOW_PREFIX = (
    "PARTITION BY file ORDER BY offset ROWS BETWEEN UNBOUNDED PRECEDING AND"
)
_EARLIER, _SO_FAR, _ALL = (
    f"OVER ({_FILE_WINDOW_PREFIX} {end})"
    for end in ("1 PRECEDING", "CURRENT ROW", "UNBOUNDED FOLLOWING")
)


def plan_csv_splits(files: DataFrame, part_bytes: int, num_tasks: int) -> DataFrame:
    """Plan splits of about ``part_bytes`` that cover each record after the header exactly once.

    ``files`` has a ``file`` identifier, ``path``, ``length`` and a nullable rejection ``reason``.
    Each split has the same columns except ``length``, plus the file's ``header``, ``start`` and
    ``end`` byte offsets, and the preceding record count in ``before``. ``is_first`` marks each
    file's first split, which is the only one returned for a rejected (e.g. non-UTF-8) file.
    """
    offsets_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0), {part_bytes})) AS offset"
    )
    ranges = files.selectExpr(
        "file", "path", "length", "reason", offsets_expr
    ).repartition(num_tasks)
    scan_schema = StructType.fromDDL(_RANGE_SCAN_SCHEMA)
    scanned_ranges = ranges.mapInArrow(
        partial(_scan_ranges, part_bytes, to_arrow_type(scan_schema)),
        StructType(list(ranges.schema)).add("survey", scan_schema),
    )
    return (
        _resolve_quote_state(scanned_ranges.selectExpr("*", "survey.*"))
        .selectExpr(
            "file",
            "path",
            f"coalesce(reason, if(bool_and(is_utf8) {_ALL}, NULL, 'not UTF-8')) AS reason",
            f"first(header) {_SO_FAR} AS header",
            f"greatest(first(head) {_SO_FAR}, max(answer.last_end) {_EARLIER}) AS start",
            f"if(offset + {part_bytes} < length, answer.last_end, length) AS end",
            f"greatest(sum(answer.records) {_EARLIER} - 1, 0) AS before",
            "offset = 0 AS is_first",
        )
        .where("is_first OR (reason IS NULL AND start < end)")
    )


def _resolve_quote_state(ranges: DataFrame) -> DataFrame:
    """Select the scan result that matches each range's actual starting quote state.

    A range preserves, flips or unconditionally sets the state. The starting state is therefore the
    last one set (outside quotes by default), toggled once for each subsequent flip.
    """
    sets_state = "outside.stays_open = inside.stays_open"
    with_flip_counts = ranges.selectExpr(
        "*", f"count_if(outside.stays_open > inside.stays_open) {_EARLIER} AS flips"
    )
    last_set_state = (
        f"last(if({sets_state}, outside.stays_open - flips, NULL), true) {_EARLIER}"
    )
    starts_in_quotes = f"(flips + coalesce({last_set_state}, 0)) % 2 = 1"
    return with_flip_counts.selectExpr(
        "*", f"if({starts_in_quotes}, inside, outside) AS answer"
    )


def _scan_ranges(
    size: int, kind: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = TaskFiles()

    def open_and_scan(
        path: str, length: int, offset: int, reason: str | None
    ) -> dict | None:
        if reason:
            return None
        with io.BufferedReader(files.open(path)) as file:
            return _scan_range(file, offset, size, is_last=offset + size >= length)

    for batch in batches:
        ranges = batch.select(["path", "length", "offset", "reason"]).to_pylist()
        yield batch.append_column(
            "survey", pa.array([open_and_scan(**row) for row in ranges], kind)
        )


def _scan_range(file: BinaryIO, offset: int, size: int, is_last: bool) -> dict:
    """Scan lines starting in a byte range for the header, UTF-8 validity and record boundaries."""
    if offset:
        file.seek(offset - 1)
        start = offset - 1 + len(file.readline(size + 1))
        result = {}
    else:
        start = len(codecs.BOM_UTF8) if file.read(3) == codecs.BOM_UTF8 else 0
        file.seek(start)
        result = {"header": parse_fields(_read_first_record(file)), "head": file.tell()}
        file.seek(start)
    lines = file.read(max(offset + size - start, 0))
    # The line after a byte order mark counts as starting at 0, so it belongs to the first range.
    if (lines or not offset) and not lines.endswith(b"\n"):
        lines += file.readline()
    result["is_utf8"] = _is_utf8(lines)
    # The last split ends at EOF, and no later split depends on its record boundaries.
    if is_last:
        return result

    for state, (record_ends, ends_in_quotes) in zip(
        ("outside", "inside"), find_record_ends(lines), strict=True
    ):
        last_end = start + int(record_ends[-1]) if len(record_ends) else None
        result[state] = {
            "records": len(record_ends),
            "last_end": last_end,
            "stays_open": int(ends_in_quotes),
        }
    return result


def _read_first_record(file: BinaryIO) -> bytes:
    lines, in_quotes = [], False
    for line in file:
        if in_quotes or line not in (b"\n", b"\r\n"):
            lines.append(line)
            in_quotes = (
                find_record_ends(line)[in_quotes][1] if b'"' in line else in_quotes
            )
            if not in_quotes:
                break
    return b"".join(lines)


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True
