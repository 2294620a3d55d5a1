"""Builders for test rows and tables. All names and numbers are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tossup.sources.schemas import PRICE_FIELDS, TABLES
from tossup.spec import DEFAULT_SPEC

START = datetime(2020, 10, 1)
VENUES = ("book_a", "book_b", "divider", "10 bet.eu", "exchange_1")
FULL_NAMES = {"Belvane": "Quillon R. Belvane Jr.", "Tarwick": "Dorsa Tarwick"}

_CONTRACT_TYPE = pa.struct(
    {
        "id": pa.int64(),
        "name": pa.string(),
        **dict.fromkeys(PRICE_FIELDS.values(), pa.float64()),
    }
)
_MARKET_TYPE = pa.struct(
    {"id": pa.int64(), "name": pa.string(), "contracts": pa.list_(_CONTRACT_TYPE)}
)
_ARROW_TYPES_BY_SQL_TYPE = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["market_snapshots"]["markets"]: pa.list_(_MARKET_TYPE),
}
_TABLE_SCHEMAS = {
    **TABLES,
    "odds_scrapes": {
        **{
            name: sql_type
            for name, sql_type in TABLES["odds_scrapes"].items()
            if name != "state"
        },
        **dict.fromkeys((*VENUES, "state"), "string"),
    },
    "contest_codes": {"code": "string", "contest": "string"},
    "outcomes": {
        "contest": "string",
        "winner": "string",
        "dem_pct": "double",
        "rep_pct": "double",
        "electors": "int",
    },
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table in Arrow, filling missing columns with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES_BY_SQL_TYPE[sql_type]
            for column, sql_type in _TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write each input table as a single Parquet file; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in _TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_files(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Add a Parquet file to each given table's directory, simulating a feed collector."""
    for table_name, new_rows in rows.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, new_rows), table_dir / f"{file_index}.parquet"
        )
    return str(data_dir)


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of October 2020."""
    return START + timedelta(hours=hours)


def make_contract(
    name: str | None,
    yes_price: float | None,
    no_price: float | None = None,
    contract_id: int = 1,
) -> dict:
    """Build a market contract with its Yes and No buy prices."""
    return {
        "id": contract_id,
        "name": name,
        "bestBuyYesCost": yes_price,
        "bestBuyNoCost": no_price,
    }


def market(contest: str, *contracts: dict | None) -> dict:
    """Build a prediction market for the winner of a contest."""
    name = f"Which party will win {contest} in the 2020 presidential election?"
    return {"id": 1, "name": name, "contracts": list(contracts)}


def make_snapshot(snapshot_id: int, hours: float, *markets: dict | None) -> dict:
    """Build a market feed snapshot."""
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": make_timestamp(hours),
        "markets": list(markets),
    }


def make_tick(
    snapshot_id: int, hours: float, yes_price: float | None, contest: str = "Arlo"
) -> dict:
    """Build a snapshot containing only the challenger's Yes price for one contest."""
    return make_snapshot(
        snapshot_id, hours, market(contest, make_contract("Democratic", yes_price))
    )


def make_odds_line(
    scrape_number: int,
    hours: float,
    *quotes: str | None,
    answer: str = "Democrats",
    **columns: object,
) -> dict:
    """Build a scraped odds row, assigning quotes to ``VENUES`` in order."""
    row = {
        "scrape_id": scrape_number,
        "scraped_at": make_timestamp(hours),
        "row_label": 0,
        "answer": answer,
    }
    return {
        **row,
        **dict(zip(VENUES, quotes, strict=False)),
        "state": "Arlo",
        **columns,
    }


def make_poll_row(
    question_id: int | None, answer: str, pct: float | None, **columns: object
) -> dict:
    """Build a poll row with one candidate's share for a question."""
    result = {
        "answer": answer,
        "candidate_name": FULL_NAMES.get(answer, answer),
        "pct": pct,
    }
    return {
        "question_id": question_id,
        "state": "Arlo",
        "pollster": "Acme",
        **result,
        **columns,
    }


def make_question_rows(
    question_id: int, belvane_pct: float, tarwick_pct: float, **columns: object
) -> list[dict]:
    """Build both rows of a head-to-head poll question."""
    shares = {"Belvane": belvane_pct, "Tarwick": tarwick_pct}
    return [
        make_poll_row(question_id, candidate, pct, **columns)
        for candidate, pct in shares.items()
    ]


def make_model_a_run(
    state: str | None, day: str | None, win_prob: float, **columns: object
) -> dict:
    """Build a model A run with the given challenger win probability."""
    metadata = {
        "branch": "President",
        "candidate_inc": "Tarwick",
        "candidate_chal": "Belvane",
    }
    probabilities = {"winstate_inc": round(1 - win_prob, 6), "winstate_chal": win_prob}
    return {"state": state, "modeldate": day, **metadata, **probabilities, **columns}


def make_model_b_run(
    contest_code: str | None, day: str | None, win_prob: float | None
) -> dict:
    """Build a model B run."""
    return {"state": contest_code, "date": day, "projected_win_prob": win_prob}


def make_download(
    file_id: int, feed: str, content: bytes | str, hours: float = 0, **columns
) -> dict:
    """Build a ``feed_files`` row for a downloaded file."""
    data = content.encode() if isinstance(content, str) else content
    metadata = {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{feed}.dat",
        "landed_at": make_timestamp(hours),
    }
    return {**metadata, "content": data, **columns}


def make_csv_text(header: Sequence[str], rows: Iterable[dict]) -> str:
    """Serialize rows to CSV text, including only the columns in ``header``."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(header), extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_zip_archive(text: str, member: str = DEFAULT_SPEC.model_b_member) -> bytes:
    """Build an in-memory ZIP archive with a single member."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(zipfile.ZipInfo(member), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
