"""Look up jobs by name and load the reference SQL that defines their expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tossup.jobs import (
    daily,
    ingest,
    learning,
    market,
    models,
    odds,
    polls,
    quality,
    report,
    scoring,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    report,
    ingest,
    market,
    odds,
    polls,
    models,
    daily,
    scoring,
    quality,
    learning,
    streams,
    steps,
)
_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in `_JOB_MODULES` order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def has_reference_sql(name: str) -> bool:
    """Return whether a job has a query that `load_reference_sql` can load."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Build a single DuckDB query over the input tables from ``sql/<name>.sql``.

    The SQL files are simple reference implementations that the jobs are tested against.
    A ``-- uses: a, b`` line includes other files as CTEs of the same name.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text("utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
