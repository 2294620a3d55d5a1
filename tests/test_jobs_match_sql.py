"""Compare job outputs with their reference SQL on realistic and adversarial inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, get_reference_table
from tossup.jobs.catalog import get_all_jobs, has_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_reference_sql(name)]

# These jobs report on every table or venue column, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"feed_validation": 19, "live_venues": 5}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs concurrently, since each spends most of its time waiting."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["tables"]): pool.submit(
            run_job, params["name"], request.getfixturevalue(params["tables"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_job_matches_reference_sql(request, results, name, tables):
    expected = get_reference_table(name, request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_job_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
