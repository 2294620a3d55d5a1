"""Single-process reference parser for downloaded feed files, used to verify the ingest jobs."""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections.abc import Iterator
from math import isfinite
from typing import NamedTuple

import pyarrow.parquet as pq

from tossup.sources.feed_store import feed_layouts
from tossup.sources.schemas import PRICE_FIELDS
from tossup.spec import DEFAULT_SPEC

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')
_TYPE_CONVERTERS = {"string": str, "bigint": int, "int": int, "double": float}


class Download(NamedTuple):
    """A `feed_files` record and its parsed rows. `rows` is None if the file was rejected."""

    file: dict
    rows: list[dict] | None
    bad_records: int
    first_id: int


def read_downloads(data_dir: str, feed: str | None = None) -> Iterator[Download]:
    """Yield parsed downloads in `file_id` order, optionally filtered to one feed."""
    first_ids: dict[tuple, int] = {}
    for file in (
        pq.read_table(f"{data_dir}/feed_files.parquet").sort_by("file_id").to_pylist()
    ):
        if feed in (None, file["feed"]):
            first_id = first_ids.setdefault(
                (file["feed"], file["content"]), file["file_id"]
            )
            try:
                yield Download(file, *_parse(file["feed"], file["content"]), first_id)
            except (TypeError, ValueError, LookupError, zipfile.BadZipFile):
                yield Download(file, None, 0, first_id)


def read_named_fields(file: dict) -> tuple[list[str], list[dict]]:
    """Return an accepted CSV file's distinct lowercase column names and well-formed records.

    Non-null values are left as strings.
    """
    header, *records = _read_csv(file["feed"], file["content"])
    start_index = 1 if file["feed"] == "odds" else 0
    column_names = [name.lower() for name in header]
    column_indices = {
        name: column_names.index(name, start_index)
        for name in column_names[start_index:]
    }
    return list(column_indices), [
        {
            name: _parse_value(record[index], "string")
            for name, index in column_indices.items()
        }
        for record in records
        if len(record) == len(header)
    ]


def cast_record(record: dict, column_types: dict[str, str]) -> dict:
    """Select and cast the given columns of a record returned by `read_named_fields`."""
    return {
        name: _parse_value(record.get(name) or "", data_type)
        for name, data_type in column_types.items()
    }


def _read_csv(feed: str, content: bytes) -> Iterator[list[str]]:
    if feed == "model_b":
        content = zipfile.ZipFile(io.BytesIO(content)).read(DEFAULT_SPEC.model_b_member)
    return _parse_records(content.decode("utf-8-sig"))


def _parse(feed: str, content: bytes) -> tuple[list[dict], int]:
    if feed == "market":
        return list(_flatten_contracts(json.loads(content.decode())["markets"])), 0
    header, *records = _read_csv(feed, content)
    column_types = feed_layouts()[feed].columns
    column_indices = {
        name: [cell.lower() for cell in header].index(name) for name in column_types
    }
    rows = []
    for record in records:
        if len(record) == len(header):
            row = {
                name: _parse_value(record[index], column_types[name])
                for name, index in column_indices.items()
            }
            if feed == "odds":
                cells = list(zip(header, record, strict=True))[1:]
                row["quotes"] = [
                    (column, quote)
                    for column, quote in cells
                    if column.lower() not in column_types
                    and _parse_value(quote, "string")
                ]
            rows.append(row)
    return rows, len(records) - len(rows)


def _parse_records(text: str) -> Iterator[list[str]]:
    record = []
    for quoted, unquoted, delimiter in _CSV_FIELD_PATTERN.findall(text):
        record.append(unquoted or quoted.replace('""', '"'))
        if delimiter != ",":
            if record != [""]:
                yield record
            record = []


def _parse_value(text: str, data_type: str) -> object:
    try:
        value = (
            None
            if text in ("", "NA", "N/A", "NaN")
            else _TYPE_CONVERTERS[data_type](text)
        )
    except ValueError:
        return None
    # float() also accepts strings such as "nan", so treat non-finite values as null.
    return None if isinstance(value, float) and not isfinite(value) else value


def _flatten_contracts(markets: list) -> Iterator[dict]:
    for market_pos, market in enumerate(markets):
        for contract_pos, contract in enumerate((market or {}).get("contracts") or []):
            if contract is not None:
                prices = {
                    name: contract.get(field) for name, field in PRICE_FIELDS.items()
                }
                yield {
                    "market_pos": market_pos,
                    "contract_pos": contract_pos,
                    "market_id": market.get("id"),
                    "market_name": market.get("name"),
                    "contract_id": contract.get("id"),
                    "contract_name": contract.get("name"),
                    **{
                        name: price if isinstance(price, int | float) else None
                        for name, price in prices.items()
                    },
                }
