"""Executor-side CSV helpers that find record boundaries and parse records into fields."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

# Parsers treat a bare CR as a record terminator, so mask it with a unique token while parsing.
_BARE_CR_PLACEHOLDER = uuid4().hex


def find_record_ends(lines: bytes) -> list[tuple[np.ndarray, bool]]:
    """Return exclusive record end offsets in complete lines, and whether they end inside quotes.

    There is one result per starting state: first outside a quoted field, then inside one.
    """
    data = np.frombuffer(b"\n" + lines + b" ", np.uint8)
    is_quote = data == ord('"')
    is_newline = data == ord("\n")
    before_run, run_end = np.flatnonzero(is_quote[1:] != is_quote[:-1]).reshape(-1, 2).T
    # An even-length run of quotes preserves the quote state. An odd-length run flips it after a
    # separator; elsewhere it closes a field or is literal text, and ends outside quotes either way.
    odd_runs = before_run[(run_end - before_run) % 2 == 1]
    flips = is_newline[odd_runs] | (data[odd_runs] == ord(","))
    newlines = np.flatnonzero(is_newline)[1:]
    newlines = newlines[
        ~(
            is_newline[newlines - 1]
            | ((data[newlines - 1] == ord("\r")) & is_newline[newlines - 2])
        )
    ]
    runs_before = odd_runs.searchsorted(newlines)
    results = []
    for in_quotes in (False, True):
        flip_counts = in_quotes + flips.cumsum()
        is_open = np.append(
            in_quotes,
            (flip_counts - np.maximum.accumulate(flip_counts * ~flips)) % 2 == 1,
        )
        results.append((newlines[~is_open[runs_before]], bool(is_open[-1])))
    return results


def parse_records(
    records: bytes, num_columns: int, positions: Sequence[int]
) -> tuple[list[pa.Array], list[tuple[int, str]]]:
    """Return the columns at ``positions`` for valid records, and a list of malformed records.

    Records without exactly ``num_columns`` fields are listed as (1-based record number, text).
    """
    bad_records = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        bad_records.append((row.number, row.text))
        return "skip"

    names = [str(position) for position in range(num_columns)]
    column_types = {names[position]: pa.string() for position in positions}
    masked = _mask_bare_carriage_returns(records)
    # Prepend a blank line so that Arrow doesn't strip a leading character as a byte order mark.
    table = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + masked),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(masked) + 2, column_names=names
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=column_types, include_columns=list(column_types)
        ),
    )
    columns = [table[names[position]].combine_chunks() for position in positions]
    if masked is not records:
        columns = [
            pc.replace_substring(column, _BARE_CR_PLACEHOLDER, "\r")
            for column in columns
        ]
    return columns, bad_records


def parse_fields(record: bytes) -> list[str]:
    """Parse a single CSV record into its fields."""
    csv.field_size_limit(2**31 - 1)
    buffer = io.StringIO(
        _mask_bare_carriage_returns(record).decode(errors="replace"), newline=""
    )
    return [
        field.replace(_BARE_CR_PLACEHOLDER, "\r")
        for field in next(csv.reader(buffer), [])
    ]


def _mask_bare_carriage_returns(data: bytes) -> bytes:
    if b"\r" not in data or data.count(b"\r") == data.count(b"\r\n"):
        return data
    placeholder = _BARE_CR_PLACEHOLDER.encode()
    return data.replace(b"\r", placeholder).replace(placeholder + b"\n", b"\r\n")
