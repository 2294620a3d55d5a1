"""Column expressions that parse, validate, round and average numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, as_column

# A decimal number, optionally space-padded. Groups: sign, integer part, fraction, exponent.
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_BIGINT_DIGITS = 19


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN highest and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def to_cents(value: ColumnOrName) -> Column:
    """Multiply by 100 and round half to even, returning an integer-valued double."""
    return F.rint(as_column(value) * 100.0)


def round_half_even(value: ColumnOrName, places: int = 2) -> Column:
    """Scale as a double, round half to even and scale back; never returns negative zero.

    ``round`` and ``bround`` work on the decimal digits instead, and differ on values like 0.575.
    """
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale + 0.0


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; anything else, including ``Infinity``, yields null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def coerce_int(text: ColumnOrName, default: int = 0) -> Column:
    """Truncate a decimal string toward zero; return ``default`` if invalid or beyond 64 bits.

    The decimal point is shifted within the digit string to avoid losing precision.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.nullif(F.concat(integer_part, fraction), F.lit(""))
    point_pos = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    width = F.greatest(
        F.least(point_pos, F.length(digits) + _BIGINT_DIGITS), F.lit(0)
    ).cast("int")
    number = F.concat(sign, F.lit("0"), F.rpad(digits, width, "0")).try_cast("bigint")
    return F.coalesce(number, F.lit(default))


def row_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null values, or null if there are none.

    Values are summed left to right. Mean prices often fall on a half cent, where a different
    summation order would change the rounded result.
    """
    total = F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + F.zeroifnull(value)
    )
    return F.try_divide(total, F.array_size(F.array_compact(values)))
