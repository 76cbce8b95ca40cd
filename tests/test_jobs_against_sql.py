"""Compare each job with its reference SQL, where available, on typical and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stationmart.plans.catalog import JOBS
from stationmart.plans.sql import has_sql, build_job_sql
from tests.support import assert_same_rows, connect_duckdb, rows_of

CASES = [
    (dataset, job)
    for dataset in ("ordinary", "awkward")
    for job in JOBS
    if has_sql(job)
]


@pytest.fixture(scope="module")
def data_dirs(data_root, awkward_dir):
    return {"ordinary": data_root / "sf0.001", "awkward": awkward_dir}


@pytest.fixture(scope="module")
def databases(data_dirs):
    return {
        dataset: connect_duckdb(data_dir) for dataset, data_dir in data_dirs.items()
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Submit the selected jobs up front and yield their futures. These small jobs mostly wait, so run them concurrently."""

    def run_job(tables, job):
        result_df = JOBS[job](spark, str(data_dirs[tables]))
        return result_df.columns, rows_of(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["job"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_sql(results, databases, tables, job):
    columns, rows = results[tables, job].result()
    expected = databases[tables].sql(build_job_sql(job))
    assert columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
