"""Helpers for safely using identifiers and literals from data or settings in expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so dots, spaces and dashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal of the given type from a list or dict, even if nested or empty."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
