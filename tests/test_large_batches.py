"""Test load jobs whose output partitions are large enough to be sharded across multiple write tasks."""

import pytest

from stationmart.plans.catalog import JOBS
from stationmart.plans.sql import has_sql, build_job_sql
from stationmart.sources import tables
from stationmart.warehouse import census
from tests.support import assert_same_rows, connect_duckdb, rows_of

LOAD_JOBS = [
    "csv_folder_to_report",
    "hourly_fact_load",
    "daily_aggregate_load",
    "load_batch",
    "load_and_report",
    "load_csv_batches",
    "load_batch_into_store",
    "resume_interrupted_load",
    "reload_resent_batches",
]


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_sharding_output_partitions_preserves_results(
    spark, awkward_dir, monkeypatch, job
):
    if has_sql(job):
        expected = connect_duckdb(awkward_dir).sql(build_job_sql(job)).fetchall()
    else:
        expected = rows_of(JOBS[job](spark, str(awkward_dir)))
    monkeypatch.setattr(census, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_SHARD", 0.5)
    assert_same_rows(JOBS[job](spark, str(awkward_dir)), expected)
