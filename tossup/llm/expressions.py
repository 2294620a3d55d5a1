"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Schema of the column returned by `row_key`.
ROW_KEY = "key struct<unnamed: boolean, doc_id: long, digest: binary, bytes: int>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def is_full_match(pattern: str, text: Column) -> Column:
    """Return whether a regex matches the entire text."""
    return text.rlike(rf"^(?:{pattern})\z")


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the code points covered by the matches of a regex."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or null."""
    chain = F
    for condition, value in cases:
        chain = chain.when(condition, value)
    return chain


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    text = text_or_empty()
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest"),
        F.octet_length(text).alias("bytes"),
    ).alias("key")
