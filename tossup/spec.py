"""Configuration for one election: its two sides and each feed's naming conventions."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

Replacements = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Side:
    """One of the two main sides in every contest, with the labels that the feeds use for it.

    Market and odds labels are replaced as substrings in the order given, so a label must come
    after any longer label that contains it. Full names require an exact match.
    """

    name: str
    market_labels: tuple[str, ...] = ()
    odds_labels: tuple[str, ...] = ()
    full_names: tuple[str, ...] = ()


@dataclass(frozen=True)
class ContestSpec:
    """Settings that normalize the feeds to the shared ``(contest, side)`` join key.

    The market's contest names are canonical. Each ``*_rules`` setting lists ``(old, new)``
    substring replacements that are applied from left to right. One-sided metrics, such as model
    B's forecast and all margins, are expressed from the challenger's perspective.
    """

    challenger: Side = Side(
        "Belvane",
        market_labels=("Democratic",),
        odds_labels=("Democratic", "Democrats", "Democrat"),
        full_names=("Quillon R. Belvane Jr.",),
    )
    incumbent: Side = Side(
        "Tarwick",
        market_labels=("Republican",),
        odds_labels=("Republicans",),
        full_names=("Dorsa Tarwick",),
    )

    # Substrings used to parse market names. The markers deliberately omit the last letter, so
    # names match regardless of their ending.
    market_markers: tuple[str, ...] = (
        "Which party will win",
        "2020 presidential electio",
    )
    market_name_rules: Replacements = (("in the  2020", "in the 2020"),)
    contest_start: str = "Which party will win"
    contest_end: str = "in the 2020 presidential electio"

    # Per-feed replacements that map contest names to the market's canonical names.
    poll_contest_rules: Replacements = (
        ("Maine CD-1", "ME-01"),
        ("Maine CD-2", "ME-02"),
        ("Nebraska CD-2", "NE-02"),
    )
    model_a_contest_rules: Replacements = (
        ("District of Columbia", "DC"),
        ("ME-1", "ME-01"),
        ("ME-2", "ME-02"),
        ("NE-1", "NE-01"),
        ("NE-2", "NE-02"),
        ("NE-3", "NE-03"),
    )
    odds_contest_rules: Replacements = (
        ("-", " "),
        ("Washington Dc", "DC"),
        ("Washington State", "Washington"),
    )

    excluded_pollsters: tuple[str, ...] = ("Pollwhistle",)
    odds_spacer_labels: tuple[str, ...] = ("\n\n",)
    model_a_branch: str = "President"
    model_b_member: str = "output/site_data//state_averages_and_predictions_topline.csv"

    # Maps model B's codes to contests. If set, this overrides the code lookup table.
    contest_codes: Replacements = ()
    # Venues that an odds stream reads even if no file contains them at startup.
    venues: tuple[str, ...] = ()
    # Spark datetime patterns for publication times not formatted as a date plus ``H:mm``.
    time_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.challenger.name == self.incumbent.name:
            raise ValueError(f"both sides are named {self.challenger.name!r}")

    @property
    def sides(self) -> tuple[str, str]:
        """The names of the challenger and the incumbent, in that order."""
        return self.challenger.name, self.incumbent.name

    @property
    def market_side_rules(self) -> Replacements:
        """Replacements that map a market contract name to a side."""
        sides = (self.incumbent, self.challenger)
        return tuple(
            (label, side.name) for side in sides for label in side.market_labels
        )

    @property
    def odds_side_rules(self) -> Replacements:
        """Replacements that map an odds line label to a side."""
        sides = (self.incumbent, self.challenger)
        return tuple((label, side.name) for side in sides for label in side.odds_labels)

    @property
    def side_by_candidate(self) -> dict[str, str]:
        """A mapping from each full or short candidate name to its side."""
        sides = (self.incumbent, self.challenger)
        return {
            name: side.name for side in sides for name in (*side.full_names, side.name)
        }

    @classmethod
    def from_json(cls, text: str) -> ContestSpec:
        """Parse settings from a JSON object, using defaults for omitted fields."""
        values = _freeze(json.loads(text))
        for role in ("challenger", "incumbent"):
            if role in values:
                values[role] = Side(**values[role])
        return cls(**values)


@dataclass(frozen=True)
class ReportRules:
    """Rules for handling data quality issues in the report.

    Three flags restore legacy report behavior for migration testing: ``text_dates`` selects model
    A's latest run by comparing dates as strings, ``coerce_quotes`` coerces any quote to a number,
    and ``match_null_sides`` treats null sides as equal. ``null_price`` is the default price of a
    share with no offer; None leaves its price and gaps null.
    """

    text_dates: bool = False
    coerce_quotes: bool = False
    match_null_sides: bool = False
    null_price: float | None = 0.0


def _freeze(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_freeze(item) for item in value)
    if isinstance(value, dict):
        return {key: _freeze(item) for key, item in value.items()}
    return value


DEFAULT_SPEC = ContestSpec()
CURRENT_RULES = ReportRules()
LEGACY_RULES = ReportRules(text_dates=True, coerce_quotes=True, match_null_sides=True)
