"""Test physical plan properties that determine whether a job scales but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stationmart.plans.catalog import JOBS


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plans(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a job and returns the plan of each Parquet write, followed by the result's plan."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        write_plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    def capture_plans(job):
        result_df = JOBS[job](spark, str(awkward_dir))
        return [*write_plans, get_query_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "job",
    [
        "clean_observations",
        "load_csv_batches",
        "site_version_history",
        "nearby_site_fill",
        "site_level_shifts",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(plans, job):
    for plan in plans(job):
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
        )


def test_scan_prunes_columns_and_pushes_down_hour_filter(plans):
    [plan] = plans("late_rows_restatement")
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "dt",
        "forecast_site_code",
        "observation_time",
        "observation_date",
        "screen_temperature",
    ]
    assert "GreaterThanOrEqual(observation_time,8)" in plan


def test_date_filter_prunes_fact_partitions(spark, awkward_dir):
    facts_df = JOBS["date_clustered_sink"](spark, str(awkward_dir))
    assert re.search(
        r"PartitionFilters: .*2024-01-03",
        get_query_plan(facts_df.where("observation_date = '2024-01-03'")),
    )


def test_surrogate_keys_are_hashed_after_deduplication(plans):
    _, merge_plan, _ = plans("site_dimension_load")
    assert merge_plan.index("partial_min") < merge_plan.index("md5(")
