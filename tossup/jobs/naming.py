"""Rename output columns using the side names in the contest spec."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tossup.operators.columns import rename_columns
from tossup.spec import ContestSpec


def rename_side_columns(df: DataFrame, spec: ContestSpec) -> DataFrame:
    """Replace role prefixes with side names, e.g. ``challenger_pct`` becomes ``belvane_pct``."""
    prefixes = {
        role: re.sub(r"\W+", "_", side.lower())
        for role, side in zip(("challenger", "incumbent"), spec.sides, strict=True)
    }
    parts = (name.partition("_") for name in df.columns)
    return rename_columns(
        df, [prefixes.get(head, head) + sep + tail for head, sep, tail in parts]
    )
