"""Test the streaming jobs one micro-batch at a time, including batches that are retried after a failure."""

import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stationmart.plans.sql import build_job_sql
from stationmart.sources.csv_folder import read_delivered_lines
from stationmart.sources.tables import read_table
from stationmart.streaming import star_load
from stationmart.streaming.ingest import CsvIngest, DistinctReports
from stationmart.streaming.job import read_report_stream
from stationmart.streaming.replay import replay_csv_files, replay_reports
from stationmart.streaming.sequences import FrostEpisodes, NeighborFill
from stationmart.streaming.star_load import StarLoad
from stationmart.streaming.summaries import (
    CurrentConditions,
    DaytimeMeans,
    MonthlyHottestDays,
)
from stationmart.warehouse.loading import load_batches
from stationmart.warehouse.store import StarStore
from tests.support import (
    assert_same_rows,
    collect_store_rows,
    connect_duckdb,
    make_observations,
    make_report,
    create_isolated_session,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends reports to the input, runs a new job instance and returns its result."""
    row_ids = count()
    input_dir = str(tmp_path / "inbox")

    def run_job(job_factory, *reports):
        reports_with_ids = [row | {"row_id": next(row_ids)} for row in reports]
        make_observations(spark, reports_with_ids).write.mode("append").parquet(
            input_dir
        )
        job = job_factory(spark, tmp_path / "job")
        job.catch_up(read_report_stream(spark, input_dir))
        return job.result()

    return run_job


def make_fail_once_job(job_class):
    """Return a job subclass that fails once after writing its second micro-batch, before Spark commits it."""

    class FailOnceJob(job_class):
        failures = 0

        def apply(self, changes_df, batch_id):
            super().apply(changes_df, batch_id)
            if batch_id == 1 and not self.failures:
                self.failures += 1
                raise ConnectionError("planned failure")

        def catch_up(self, stream_df):
            try:
                super().catch_up(stream_df)
            except StreamingQueryException as error:
                assert "planned failure" in str(error)
                super().catch_up(stream_df)

    return FailOnceJob


def make_timestamp(hour):
    return datetime.datetime(2024, 2, 1, hour)


def test_csv_ingest_is_idempotent_on_retry(spark, awkward_dir, tmp_path):
    job = make_fail_once_job(CsvIngest)(spark, tmp_path)
    replay_csv_files(job, read_table(spark, awkward_dir, "csv_lines"))
    assert job.failures == 1
    assert_same_rows(
        job.result(),
        connect_duckdb(awkward_dir).sql(build_job_sql("stream_csv_ingest")).fetchall(),
    )


def test_late_report_rewrites_only_affected_partitions(spark, deliver, tmp_path):
    def list_data_files():
        return {
            path
            for table in ("hourly_fact", "daily_aggregate")
            for path in star_dir.glob(f"{table}/*/*/*.parquet")
        }

    star_dir = tmp_path / "job/star"
    reports = [
        make_report(1, 9, 2.0, "2024-01-31", dt="20240201"),
        make_report(1, 9, None, "2024-02-02"),
        make_report(1, 24, 0.0),
    ]
    reports += [
        make_report(1, 9, 4.0, "2024-02-05"),
        make_report(2, 9, 5.0, "2024-02-10", region="Edge", country="B"),
    ]
    reports += [
        make_report(2, 9, 6.0, "2024-02-11", region="Edge", country=None),
        make_report(3, 9, 7.0, "2024-02-20"),
    ]
    deliver(StarLoad, *reports)
    for late_report, affected_days in [
        (make_report(1, 9, 8.0, "2024-02-03"), ["02", "03"]),
        (
            make_report(2, 9, 1.0, "2024-02-12", region="Edge", country="A"),
            ["11", "12"],
        ),
        (make_report(3, 9, 1.0, "2024-02-21", latitude=51.0), ["20", "21"]),
        (make_report(1, 23, None, "2024-02-01"), ["01", "02"]),
    ]:
        files_before = list_data_files()
        reports.append(late_report)
        deliver(StarLoad, late_report)
        rewritten_partitions = {
            path.parent.name.partition("=")[2]
            for path in list_data_files() ^ files_before
        }
        assert rewritten_partitions == {
            "2024-02",
            *(f"2024-02-{day}" for day in affected_days),
        }
        batch_store = StarStore(spark, tmp_path / f"batch-{len(reports)}")
        load_batches(make_observations(spark, reports), batch_store)
        assert collect_store_rows(StarStore(spark, star_dir)) == collect_store_rows(
            batch_store
        )


def test_deduplicates_reports_with_frozen_clock(deliver):
    class FrozenClockJob(DistinctReports):
        def clock(self):
            return F.lit(0).cast("long")

    deliver(FrozenClockJob, make_report(1, 1, None))
    assert_same_rows(
        deliver(
            FrozenClockJob, make_report(1, 1, -99.0), make_report(1, 2, 3.0)
        ).select("observation_time"),
        [(1,), (2,)],
    )


def test_frost_episodes_extend_across_months_without_reading_unrelated_partitions(
    deliver, tmp_path
):
    make_compacting_job = partial(FrostEpisodes, fold_every=1)
    deliver(
        make_compacting_job,
        make_report(1, 23, -1.0, "2024-01-31"),
        make_report(1, 5, -9.0, "2023-11-15"),
    )
    deliver(make_compacting_job, make_report(1, 1, -2.0))
    [november_file] = tmp_path.glob(
        "job/frost_episodes/months=2023-11_2023-11/*.parquet"
    )
    original_bytes = november_file.read_bytes()
    # Corrupt the file on purpose so that any micro-batch that reads this partition fails.
    november_file.write_bytes(b"damaged")
    deliver(make_compacting_job, make_report(1, 4, -3.0))
    deliver(make_compacting_job, make_report(1, 20, -4.0, "2024-01-31"))
    november_file.write_bytes(original_bytes)
    episodes_df = deliver(make_compacting_job, make_report(1, 5, 0.0))
    assert_same_rows(
        episodes_df.select("frost_hours", "min_temp"), [(1, -9.0), (4, -4.0)]
    )


def test_hottest_day_is_replaced_when_its_mean_drops(deliver):
    hottest_df = deliver(
        MonthlyHottestDays, make_report(1, 8, 20.0), make_report(2, 8, 15.0)
    )
    assert_same_rows(hottest_df.select("forecast_site_code", "avg_temp"), [(1, 20.0)])
    hottest_df = deliver(MonthlyHottestDays, make_report(1, 9, None))
    assert_same_rows(hottest_df.select("forecast_site_code", "avg_temp"), [(2, 15.0)])


def test_late_report_merges_two_frost_episodes(deliver):
    episodes_df = deliver(
        FrostEpisodes,
        make_report(1, 1, -1.0),
        make_report(1, 7, -2.0),
        make_report(1, 4, 0.0),
    )
    assert_same_rows(
        episodes_df,
        [
            (1, make_timestamp(1), make_timestamp(1), 1, -1.0),
            (1, make_timestamp(7), make_timestamp(7), 1, -2.0),
        ],
    )
    episodes_df = deliver(
        FrostEpisodes, make_report(1, 4, -0.5), make_report(1, 1, -3.0)
    )
    assert_same_rows(episodes_df, [(1, make_timestamp(1), make_timestamp(7), 3, -3.0)])


def test_gap_stays_pending_across_batches_until_next_reading_from_same_site(deliver):
    assert deliver(NeighborFill, make_report(1, 1, 10.0)).isEmpty()
    assert deliver(NeighborFill, make_report(1, 2, None)).isEmpty()
    assert deliver(NeighborFill, make_report(None, 3, 5.0)).isEmpty()
    assert_same_rows(deliver(NeighborFill, make_report(1, 3, 20.0)), [(1, 1, 3, 15.0)])


def test_late_report_does_not_overwrite_current_conditions(deliver):
    deliver(CurrentConditions, make_report(1, 9, None, wind_speed=9))
    conditions_df = deliver(
        CurrentConditions, make_report(1, 5, 3.0, wind_speed=5, pressure=1000)
    )
    assert_same_rows(
        conditions_df, [(1, make_timestamp(9), 9, None, make_timestamp(5), 3.0, 2)]
    )


def test_running_job_picks_up_new_files(spark, folder, tmp_path):
    job = CsvIngest(spark, tmp_path / "job")
    query = job.start(
        read_delivered_lines(spark.readStream, (folder / "inbox").create())
    )
    try:
        for dt, text in (
            ("20240201", "1,8,2024-02-01T00:00:00" + "," * 12),
            ("20240301", "1,8"),
        ):
            (tmp_path / "upload").write_text(text)
            (tmp_path / "upload").rename(tmp_path / f"inbox/weather.{dt}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("20240201", "weather.20240201.csv", "loaded", 1),
        ("20240301", "weather.20240301.csv", "malformed", 1),
    ]
    assert_same_rows(job.result(), expected)


def test_landed_reports_with_outlier_dates_are_read_without_skew_or_revalidation(
    spark, tmp_path, monkeypatch
):
    session = create_isolated_session(spark, {"spark.sql.files.minPartitionNum": "8"})
    partition_sizes = []
    plans = []
    original_fill = star_load.filled_gaps

    def measure_and_fill(reports_df, adjacency):
        partition_sizes.extend(
            row["count"]
            for row in reports_df.groupBy(F.spark_partition_id()).count().collect()
        )
        plans.append(reports_df._jdf.queryExecution().optimizedPlan().toString())
        return original_fill(reports_df, adjacency)

    monkeypatch.setattr(star_load, "filled_gaps", measure_and_fill)
    daily_df = make_observations(
        session, [make_report(1, 8, 1.0, f"2024-02-0{day}") for day in range(1, 9)]
    )
    replicated_df = daily_df.withColumn(
        "n", F.explode(F.sequence(F.lit(10), F.lit(60_000)))
    )
    bulk_df = replicated_df.withColumns(
        {"row_id": F.expr("8 * n + row_id"), "screen_temperature": F.rand(0)}
    ).drop("n")
    outlier_df = make_observations(
        session,
        [make_report(1, 8, 1.0, f"{1980 + n}-02-01", dt="20240201") for n in range(40)],
    )
    replay_reports(
        StarLoad(session, tmp_path), bulk_df.union(outlier_df), n_deliveries=1
    )
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
    assert "RLIKE" not in plans[0]
