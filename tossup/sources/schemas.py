"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Maps the column names for a contract's four best prices to the market feed's field names.
PRICE_FIELDS = {
    "buy_yes": "bestBuyYesCost",
    "buy_no": "bestBuyNoCost",
    "sell_yes": "bestSellYesCost",
    "sell_no": "bestSellNoCost",
}


def markets_type(price_columns: Iterable[str] = PRICE_FIELDS) -> str:
    """Return the DDL type of the feed's nested ``markets`` array with the selected price fields."""
    identity_fields = "id: bigint, name: string"
    price_fields = "".join(
        f", {PRICE_FIELDS[column]}: double" for column in price_columns
    )
    return f"array<struct<{identity_fields}, contracts: array<struct<{identity_fields}{price_fields}>>>>"


TABLES: Mapping[str, Mapping[str, str]] = {
    "polls": {
        "question_id": "bigint",
        "poll_id": "bigint",
        "state": "string",
        "pollster": "string",
        "sponsors": "string",
        "grade": "string",
        "sample_size": "int",
        "population": "string",
        "methodology": "string",
        "start_date": "string",
        "end_date": "string",
        "created_at": "string",
        "notes": "string",
        "url": "string",
        "answer": "string",
        "candidate_name": "string",
        "pct": "double",
    },
    "poll_averages": {
        "cycle": "int",
        "state": "string",
        "modeldate": "string",
        "candidate_name": "string",
        "pct_estimate": "double",
        "pct_trend_adjusted": "double",
    },
    "model_a_runs": {
        "state": "string",
        "branch": "string",
        "modeldate": "string",
        "candidate_inc": "string",
        "candidate_chal": "string",
        "winstate_inc": "double",
        "winstate_chal": "double",
        "voteshare_inc": "double",
        "voteshare_chal": "double",
        "voteshare_inc_hi": "double",
        "voteshare_chal_hi": "double",
        "voteshare_inc_lo": "double",
        "voteshare_chal_lo": "double",
        "win_ec_if_win_state_inc": "double",
        "win_ec_if_win_state_chal": "double",
        "win_state_if_win_ec_inc": "double",
        "win_state_if_win_ec_chal": "double",
    },
    "model_b_runs": {
        "state": "string",
        "date": "string",
        "projected_win_prob": "double",
        "dem_average_low": "double",
        "dem_average_mean": "double",
        "dem_average_high": "double",
        "projected_vote_low": "double",
        "projected_vote_mean": "double",
        "projected_vote_high": "double",
    },
    # A variable number of venue columns, all strings, appear between answer and state.
    "odds_scrapes": {
        "scrape_id": "bigint",
        "scraped_at": "timestamp_ntz",
        "row_label": "int",
        "answer": "string",
        "state": "string",
    },
    "market_snapshots": {
        "snapshot_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "markets": markets_type(),
    },
    "feed_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
}

ARCHIVE_OF_FEED = {
    "market": "market_snapshots",
    "polls": "polls",
    "averages": "poll_averages",
    "model_a": "model_a_runs",
    "model_b": "model_b_runs",
    "odds": "odds_scrapes",
}


def column_types(table: str, *names: str) -> dict[str, str]:
    """Return the declared types of the named columns, in the order given."""
    return {name: TABLES[table][name] for name in names}
