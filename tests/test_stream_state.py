"""Input batches and timestamp conversion tests for streams with multi-level state."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta

import pytest

from tests.builders import make_timestamp, append_table_files, make_odds_line, make_tick
from tests.support import assert_same_rows
from tossup.functions.dates import from_micros, to_micros
from tossup.plans.report import ARCHIVES
from tossup.streaming.runner import TriggerConfig

SINGLE_BATCH = TriggerConfig(batches=1)
# Hour offsets that fall within the same second, window or day, as well as days apart.
HOURS = [
    day * 24 + hour + n / 10_000
    for day in (0, 1, 4, 9)
    for hour in (0, 7)
    for n in range(6)
]


def make_input_batches() -> list[dict[str, list[dict]]]:
    """Build three batches that update the same few timestamps, with scrapes spanning days."""
    rng = random.Random(3)
    row_ids = random.Random(4).sample(range(1000), 150)
    prices = [None, 0.4, 0.42, 0.5, 0.9]
    scrape_ids = [-5, 1, 2, 3, 1 << 20, 1 << 40]
    ticks = [
        make_tick(row_id, rng.choice(HOURS), rng.choice(prices)) for row_id in row_ids
    ]
    lines = [
        make_odds_line(
            rng.choice(scrape_ids),
            rng.choice(HOURS),
            str(row_id % 7 + 1),
            row_label=row_id,
        )
        for row_id in row_ids[:36]
    ]
    return [
        {"market_snapshots": ticks[i::3], "odds_scrapes": lines[i::3]} for i in range(3)
    ]


def test_microsecond_conversion_ignores_session_timezone_dst_gap(table):
    timestamps = [
        make_timestamp(74.5),
        make_timestamp(75.25),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    df = table("time timestamp_ntz", [(t,) for t in timestamps])
    expected = [
        ((t - datetime(1970, 1, 1)) // timedelta(microseconds=1), t) for t in timestamps
    ]
    assert_same_rows(
        df.select(to_micros("time"), from_micros(to_micros("time"))), expected
    )
