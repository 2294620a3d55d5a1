"""Column expressions that clean and split labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def replace_chain(
    text: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Apply ``(old, new)`` substring replacements in order, each to the previous result."""
    result = as_column(text)
    for old, new in replacements:
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace, including tabs and no-break spaces, from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def text_before(text: ColumnOrName, separator: str) -> Column:
    """Return the text before the first separator, or the entire text if there is none."""
    return F.substring_index(text, separator, 1)


def text_after(text: ColumnOrName, separator: str) -> Column:
    """Return the text after the first separator, or null if there is none."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def split_once(text: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Split on the first separator. The second part is null if the separator is not found."""
    return text_before(text, separator), text_after(text, separator)


def extract_between(text: ColumnOrName, start: str, end: str) -> Column:
    """Extract the text after the first ``start``, up to the next ``end`` or the end of the text."""
    return text_before(text_after(text, start), end)
