"""Compare each built-in job that has an exact result with its SQL statement and the brute-force reference."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedloom.queries import sql
from feedloom.queries.index import jobs_by_name
from tests.brute_force import Expected, frozen, parse_json
from tests.support import assert_same_rows, collect_rows, run_sql

JOBS = jobs_by_name()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a (columns, rows) future per selected job. Small jobs are latency-bound, so they run concurrently."""

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return result.columns, collect_rows(result)

    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name) for name in sorted(job_names, reverse=True)
        }


@pytest.fixture(scope="module")
def expected(data_dir):
    return Expected(data_dir)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(results, data_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(sql.load_statement(name), data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(Expected, name)])
def test_job_matches_brute_force(results, expected, name):
    columns, rows = results[name].result()
    if columns[-1] == "record_json":
        rows = [(*row[:-1], frozen(parse_json(row[-1]))) for row in rows]
    assert_same_rows(rows, getattr(expected, name)())
