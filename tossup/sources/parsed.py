"""The output format shared by all file parsers, which yields data and parse errors in one pass.

In addition to the file identifier and the data columns, every output row has:

``_kind``
    `ROW` for data, `BAD_RECORD` for a rejected record, and `FILE` for each file's status row.
``_reason``
    Why the record or file was rejected; null if it was accepted.
``_record``, ``_fields``
    A rejected record's number (1-based, excluding the header) and its fields. For a CSV file's
    status row, ``_fields`` holds the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROW = "row"
BAD_RECORD = "bad_record"
FILE = "file"

PARSE_ERROR_SCHEMA = "_reason string, _record bigint, _fields array<string>"


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Filter parser output to data rows and drop the status columns."""
    return parsed_df.filter(f"_kind = '{ROW}'").drop(
        "_kind", "_reason", "_record", "_fields"
    )
