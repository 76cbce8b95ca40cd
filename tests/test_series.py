from pyspark.sql import functions as F

from stationmart.analysis.sensors import find_stuck_runs
from stationmart.analysis.series import reported_hours
from stationmart.operators import tasks
from tests.support import assert_same_rows, make_observations, make_report


def test_partition_size_stays_bounded_as_site_count_grows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 200)
    observations_df = make_observations(
        spark,
        (make_report(site, hour, 1.0) for site in range(1000) for hour in range(6)),
    )
    partition_sizes = [
        row[1]
        for row in find_stuck_runs(observations_df)
        .groupBy(F.spark_partition_id())
        .sum("n_hours")
        .collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 400


def test_keeps_latest_non_null_reading_per_hour_regardless_of_partitioning(spark):
    same_hour_reports = [make_report(1, 8, float(n)) for n in range(50)] + [
        make_report(1, 8, None)
    ] * 20
    observations_df = make_observations(
        spark, [*same_hour_reports, make_report(1, 9, -99.0)]
    ).repartition(7)
    assert_same_rows(
        reported_hours(observations_df).select("observation_time", "temperature"),
        [(8, 49.0), (9, None)],
    )
