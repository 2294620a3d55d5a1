"""Column expressions that parse feed dates and group timestamps into weeks, windows and buckets.

Timestamps are ``TIMESTAMP_NTZ``, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, as_column
from tossup.functions.text import split_once

_SLASH_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{2}(?:[0-9]{2})?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``M/d/yy``, ``M/d/yyyy`` or ``yyyy-MM-dd``; other text and invalid dates yield null.

    A two-digit year is interpreted as 20yy. The input is not trimmed.
    """
    text = as_column(text)
    year = F.lpad(F.substring_index(text, "/", -1), 4, "20")
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    normalized = F.when(
        text.rlike(_SLASH_DATE_PATTERN), F.concat_ws("-", year, month_and_day)
    )
    return normalized.when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date in any `parse_date` format, optionally followed by a space and ``H:mm``.

    Other text falls back to the Spark datetime patterns in ``formats``, tried in order.
    """
    date_part, time_part = split_once(text, " ")
    midnight = parse_date(date_part).cast("timestamp_ntz")
    valid_time = F.when(time_part.isNull(), "0:00").when(
        time_part.rlike(_TIME_PATTERN), time_part
    )
    hours = F.substring_index(valid_time, ":", 1).try_cast("int")
    minutes = F.substring_index(valid_time, ":", -1).try_cast("int")
    fallbacks = (
        F.when(
            F.try_to_timestamp(text, pattern).isNotNull(),
            F.to_timestamp_ntz(text, pattern),
        )
        for pattern in map(F.lit, formats)
    )
    return F.coalesce(
        midnight + F.make_dt_interval(hours=hours, mins=minutes), *fallbacks
    )


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday on or before a date or timestamp."""
    return F.trunc(as_column(time).cast("date"), "week")


def time_bucket_index(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(seconds_between(F.expr(_EPOCH), time) / width.total_seconds())


def window_start(time: ColumnOrName, width: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Windows restart daily at midnight."""
    time = as_column(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    window_index = F.floor(seconds_between(midnight, time) / width.total_seconds())
    return midnight + interval(width) * window_index


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds. Unlike ``timestampdiff``, ignores time zones."""
    return ((as_column(time) - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "long"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return F.expr(_EPOCH) + interval(timedelta(microseconds=1)) * as_column(micros)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")
