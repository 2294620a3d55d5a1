"""Random low-cardinality input tables with frequent ties, duplicates and boundary values.

All data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import nan
from random import Random

from tests.builders import (
    FULL_NAMES,
    VENUES,
    make_timestamp,
    make_csv_text,
    make_download,
    make_zip_archive,
)
from tossup.sources.schemas import PRICE_FIELDS, TABLES

CONTESTS = ["Arlo", "Bex Hill", "Çara", "DC", "ME-02", "\N{GRINNING FACE}", "～"]
CODES = {f"K{i}": contest for i, contest in enumerate([*CONTESTS[:5], "Arlo"])}

_STATES = [
    *CONTESTS,
    "Arlo",
    "Maine CD-2",
    "ME-2",
    "District of Columbia",
    "ARLO",
    "",
    None,
]
_VALID_DATES = [f"10/{day}/2020" for day in range(1, 10)] + [
    "10/02/20",
    "2020-10-04",
    "9/28/20",
]
_DATES = [
    *_VALID_DATES * 2,
    "9/31/2020",
    "10/4/2020 ",
    "10/4/202",
    "2020-10-4",
    "TBD",
    "",
    None,
]
_TIME_SUFFIXES = [" 0:00", " 2:30", " 06:00", " 12:00", "", " 24:00", " 9:5"]
_PROBABILITIES = [
    0.125,
    0.3,
    0.4,
    0.5,
    0.545,
    0.6,
    0.7,
    0.9,
    0.0,
    1.0,
    55.0,
    -0.1,
    nan,
    None,
]
_PRICES = [0.35, 0.4, 0.4, 0.4, 0.445, 0.5, 0.6, 1.0, 0.0, 1.5, nan, None]
_SHARES = [44.0, 45.125, 47.0, 47.0, 52.5, 0.0, 100.0, 470.0, -1.0, nan, None]
_QUOTES = [
    "7",
    "1/2",
    "1",
    "13/2",
    "04/06",
    "0",
    "SP",
    "5/0",
    "2.5",
    "-1",
    "7\n",
    " 7/2",
    "1e1/3",
    "",
]
_MARKET_NAMES = [
    *["Which party will win {} in the 2020 presidential election?"] * 6,
    "Which party will win {} in the  2020 presidential election?",
    " Which party will win\t{}\N{NO-BREAK SPACE} in the 2020 presidential electio",
    "2020 presidential election: Which party will win {}",
    "which party will win {} in the 2020 Presidential Election?",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    draw = Random(seed)
    archives = {
        "market_snapshots": [
            _random_snapshot(draw, snapshot_id)
            for snapshot_id in draw.sample(range(999), 400)
        ],
        "odds_scrapes": _add_duplicates(
            draw, [row for n in range(220) for row in _random_scrape(draw, n)]
        ),
        "polls": _add_duplicates(
            draw, [row for n in range(250) for row in _random_question(draw, n)]
        ),
        "poll_averages": _add_duplicates(
            draw, [_random_poll_average(draw) for _ in range(300)]
        ),
        "model_a_runs": _add_duplicates(
            draw, [_random_model_a_run(draw) for _ in range(350)]
        ),
        "model_b_runs": _add_duplicates(
            draw, [_random_model_b_run(draw) for _ in range(200)]
        ),
    }
    outcomes = [
        ("Belvane", 52.5, 44.0, 7),
        ("Tarwick", 45.125, 47.0, 3),
        ("Oskerly", 0.0, 0.0, None),
        (None, 47.0, nan, 11),
        ("Belvane", None, 44.0, 1),
    ]
    columns = ("contest", "winner", "dem_pct", "rep_pct", "electors")
    return {
        **archives,
        "feed_files": _random_downloads(draw, archives),
        "contest_codes": [
            {"code": code, "contest": contest} for code, contest in CODES.items()
        ],
        "outcomes": [
            dict(zip(columns, (contest, *outcome), strict=True))
            for contest, outcome in zip(CONTESTS, outcomes, strict=False)
        ],
    }


def _add_duplicates(draw: Random, rows: list[dict]) -> list[dict]:
    rows = rows + draw.choices(rows, k=len(rows) // 10)
    return draw.sample(rows, len(rows))


def _random_timestamp(draw: Random) -> datetime:
    jitter_us = draw.choice([0, 0, 0, 0, 1, -1, 9_000_000_000])
    return make_timestamp(6 * draw.randrange(40)) + timedelta(microseconds=jitter_us)


def _entries(draw: Random, factory, max_size: int) -> list | None:
    if draw.random() < 0.03:
        return None
    return [
        factory(draw) if draw.random() > 0.05 else None
        for _ in range(draw.randint(0, max_size))
    ]


def _random_contract(draw: Random) -> dict:
    names = [*["Democratic", "Republican"] * 4, "\tRepublican\n", "Independent", None]
    prices = {field: draw.choice(_PRICES) for field in PRICE_FIELDS.values()}
    return {"id": draw.choice([*range(9), None]), "name": draw.choice(names), **prices}


def _random_market(draw: Random) -> dict:
    name = draw.choice(_MARKET_NAMES).format(
        draw.choice([*CONTESTS, "Arlo", "Arlo", ""])
    )
    contracts = _entries(draw, _random_contract, 4)
    return {
        "id": draw.choice([1, 2, None]),
        "name": draw.choice([name] * 20 + [None]),
        "contracts": contracts,
    }


def _random_snapshot(draw: Random, snapshot_id: int) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": _random_timestamp(draw),
        "markets": _entries(draw, _random_market, 4),
    }


def _random_scrape(draw: Random, scrape_id: int) -> list[dict]:
    answers = [
        *["Democrats", "Republicans"] * 4,
        "Democrat",
        "Independent",
        "\n\n",
        None,
    ]
    states = [*CONTESTS, "Arlo", "Arlo", "Bex-Hill", "Washington-Dc", None]
    state = draw.choice(states)
    scraped_at = _random_timestamp(draw)
    return [
        {
            "scrape_id": scrape_id,
            "scraped_at": (
                scraped_at if draw.random() < 0.85 else _random_timestamp(draw)
            ),
            "row_label": label,
            "answer": draw.choice(answers),
            **{
                venue: draw.choice([*_QUOTES, *_QUOTES[:5] * 3, *[None] * 9])
                for venue in VENUES
            },
            "book_b": draw.choice(["5/6"] * 9 + ["1", None, None, None, None]),
            "divider": None,
            "state": state if draw.random() < 0.9 else draw.choice(states),
        }
        for label in range(draw.randint(1, 4))
    ]


def _random_question(draw: Random, question_id: int) -> list[dict]:
    def random_metadata() -> dict:
        day = draw.choice(_DATES)
        return {
            "poll_id": draw.choice([1, 2, None]),
            "state": draw.choice(_STATES),
            "pollster": draw.choice(
                ["Acme", "Acme", "Bolt", "Émile", "Pollwhistle", None]
            ),
            "sample_size": draw.choice([400, 1000, 2_000_000_000, 0, None]),
            "end_date": draw.choice(_DATES),
            "created_at": day and day + draw.choice(_TIME_SUFFIXES),
        }

    shared_metadata = random_metadata()
    answers = ["Belvane", "Tarwick", "Belvane", "Tarwick", "Oskerly", "belvane", None]
    return [
        {
            "question_id": question_id if draw.random() > 0.03 else None,
            **(shared_metadata if draw.random() < 0.7 else random_metadata()),
            "answer": answer,
            "candidate_name": draw.choice(
                [FULL_NAMES.get(answer)] * 30 + [answer, None]
            ),
            "pct": draw.choice([*_SHARES, *_SHARES[:5] * 2]),
        }
        for answer in draw.sample(answers, draw.randint(1, 5))
    ]


def _random_poll_average(draw: Random) -> dict:
    return {
        "cycle": 2020,
        "state": draw.choice(_STATES),
        "modeldate": draw.choice(_DATES),
        "candidate_name": draw.choice(
            [*FULL_NAMES, *FULL_NAMES.values(), "Wenna Oskerly", None]
        ),
        "pct_estimate": draw.choice(_SHARES),
        "pct_trend_adjusted": draw.choice(_SHARES),
    }


def _random_model_a_run(draw: Random) -> dict:
    double_columns = [
        name
        for name, sql_type in TABLES["model_a_runs"].items()
        if sql_type == "double"
    ]
    return {
        "state": draw.choice(_STATES),
        "branch": draw.choice(["President"] * 20 + ["Polls only", None]),
        "modeldate": draw.choice(_DATES),
        "candidate_inc": draw.choice(["Tarwick", "Tarwick", None]),
        "candidate_chal": draw.choice(["Belvane"] * 9 + ["Sandrevel", None]),
        **{
            name: draw.choice(_SHARES if "vote" in name else _PROBABILITIES)
            for name in double_columns
        },
    }


def _random_model_b_run(draw: Random) -> dict:
    double_columns = [
        name
        for name, sql_type in TABLES["model_b_runs"].items()
        if sql_type == "double"
    ]
    return {
        "state": draw.choice([*CODES, "??", None]),
        "date": draw.choice(_DATES),
        **{name: draw.choice(_PROBABILITIES) for name in double_columns},
    }


def _random_downloads(draw: Random, archives: dict[str, list[dict]]) -> list[dict]:
    def make_shuffled_csv(table_name: str, rows: list[dict]) -> str:
        header = draw.sample(list(TABLES[table_name]), len(TABLES[table_name]))
        return make_csv_text(header, rows) + draw.choice(["", "too,short\n", "\n\n"])

    def make_odds_csv() -> str:
        header = ["", "answer", *draw.sample(VENUES, 4), "state"]
        return make_csv_text(header, draw.sample(archives["odds_scrapes"], 9))

    def make_market_json() -> str:
        markets = [_random_market(draw) for _ in range(3)]
        return json.dumps({"markets": [None, *markets]}).replace("NaN", '"n.a."')

    content_factories = {
        "market": make_market_json,
        "odds": make_odds_csv,
        "polls": lambda: make_shuffled_csv(
            "polls", [row for n in range(235, 265) for row in _random_question(draw, n)]
        ),
        "averages": lambda: make_shuffled_csv(
            "poll_averages", [_random_poll_average(draw) for _ in range(9)]
        ),
        "model_a": lambda: make_shuffled_csv(
            "model_a_runs", [_random_model_a_run(draw) for _ in range(9)]
        ),
        "model_b": lambda: make_zip_archive(
            make_shuffled_csv(
                "model_b_runs", [_random_model_b_run(draw) for _ in range(9)]
            )
        ),
    }
    files = [
        (feed, factory())
        for feed, factory in content_factories.items()
        for _ in range(3)
    ]
    files += draw.sample(files, 6)
    files += [
        (feed, draw.choice(["", "<html>Busy</html>", b"\xff\xfe"]))
        for feed in content_factories
    ]
    files += [("weather", "sunny")]
    file_ids = draw.sample(range(-5, 99), len(files))
    return [
        make_download(file_id, feed, content, hours=draw.randrange(2))
        for file_id, (feed, content) in zip(file_ids, files, strict=True)
    ]
