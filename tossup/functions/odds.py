"""Column expressions that convert fractional odds to probabilities.

Odds of ``n/d`` win ``n`` for a stake of ``d``, so they break even at ``d / (n + d)``.
A bare ``n`` is treated as ``n/1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, as_column
from tossup.functions.numbers import coerce_int, round_half_even
from tossup.functions.text import split_once

_VALID_QUOTE_PATTERN = r"\A[0-9]++(?:/0*+[1-9][0-9]*+)?\z"


def is_valid_quote(quote: ColumnOrName) -> Column:
    """Check whether the entire string is ``n`` or ``n/d`` in ASCII digits, with ``d > 0``."""
    return as_column(quote).rlike(_VALID_QUOTE_PATTERN)


def break_even_probability(valid_quote: ColumnOrName) -> Column:
    """Return the unrounded implied probability of an already validated quote."""
    quote = as_column(valid_quote)
    profit = _parse_digits(F.substring_index(quote, "/", 1))
    stake = F.when(
        quote.contains("/"), _parse_digits(F.substring_index(quote, "/", -1))
    ).otherwise(1.0)
    return F.try_divide(stake, profit + stake)


def coerce_fraction(quote: ColumnOrName) -> tuple[Column, Column]:
    """Parse any text as a numerator and denominator, defaulting to 0 and 1 respectively."""
    numerator, denominator = (coerce_int(part) for part in split_once(quote, "/"))
    return numerator, F.coalesce(F.nullifzero(denominator), F.lit(1))


def implied_probability(quote: ColumnOrName, coerce: bool = False) -> Column:
    """Return a quote's implied probability rounded to two decimals, or null for a null quote.

    Invalid quotes also yield null unless ``coerce`` is set. They are then parsed with
    `coerce_fraction`, so a placeholder such as ``SP`` gets a probability of 1.
    """
    if not coerce:
        return F.when(
            is_valid_quote(quote), round_half_even(break_even_probability(quote))
        )
    profit, stake = coerce_fraction(quote)
    payout = (profit.cast("decimal(20,0)") + stake).cast("double")
    return F.when(F.isnotnull(quote), round_half_even(F.try_divide(stake, payout)))


def implied_probabilities(quotes: ColumnOrName, coerce: bool = False) -> Column:
    """Apply `implied_probability` to an array of quotes, dropping nulls and preserving order."""
    if coerce:
        return F.array_compact(
            F.transform(quotes, lambda quote: implied_probability(quote, True))
        )
    valid_quotes = F.filter(quotes, is_valid_quote)
    return F.transform(
        valid_quotes, lambda quote: round_half_even(break_even_probability(quote))
    )


def _parse_digits(text: Column) -> Column:
    """Parse digits as a double, trying bigint first as it is much faster and rarely overflows."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double"))
