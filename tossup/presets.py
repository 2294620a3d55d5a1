"""Preset configurations for real elections."""

from __future__ import annotations

from tossup.spec import ContestSpec, Side

# Maps the postal codes of the states and the District of Columbia to the names the market uses.
US_POSTAL_CODES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "DC",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# The 2020 United States presidential election. Uses the default market wording and contest
# spellings.
US_2020 = ContestSpec(
    challenger=Side(
        "Biden",
        market_labels=("Democratic",),
        odds_labels=("Democratic", "Democrats", "Democrat"),
        full_names=("Joseph R. Biden Jr.",),
    ),
    incumbent=Side(
        "Trump",
        market_labels=("Republican",),
        odds_labels=("Republicans",),
        full_names=("Donald Trump",),
    ),
    excluded_pollsters=("SurveyMonkey",),
    contest_codes=tuple(US_POSTAL_CODES.items()),
)

PRESETS = {"us_2020": US_2020}
