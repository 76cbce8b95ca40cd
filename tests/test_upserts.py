from pyspark.sql import functions as F

from stationmart.operators import tasks
from stationmart.sources.tables import Table, read_table
from stationmart.warehouse.corrections import (
    current_hours_table,
    diff_resent_batches,
    upsert_hours,
)
from stationmart.warehouse.site_history import current_sites_table, upsert_sites
from tests.support import assert_same_rows, make_observations, make_report


def test_upsert_hours_replaces_whole_row_and_preserves_measures_on_rerun(spark, folder):
    table = current_hours_table(folder)
    upsert_hours(
        table,
        make_observations(
            spark,
            [
                make_report(1, 8, 1.0, dt="20240301", pressure=990),
                make_report(1, 9, 2.0),
            ],
        ),
    )
    corrections_df = make_observations(
        spark,
        [make_report(1, 8, 7.0), make_report(1, 8, -99.0), make_report(1, 10, 3.0)],
    )
    for expected_action in ("inserted", "updated"):
        upsert_hours(table, corrections_df)
        hours_df = table.read().select(
            "observation_time", "screen_temperature", "pressure", "merge_action"
        )
        assert_same_rows(
            hours_df,
            [
                (8, None, None, "updated"),
                (9, 2.0, None, "kept"),
                (10, 3.0, None, expected_action),
            ],
        )


def test_upsert_sites_uses_latest_attributes_and_preserves_them_on_rerun(spark, folder):
    table = current_sites_table(folder)
    reports = [
        make_report(1, 9, 1.0, site_name="NEW (1)"),
        make_report(1, 8, 1.0),
        make_report(1, 10, 1.0, latitude=None),
    ]
    for expected_action in ("inserted", "unchanged"):
        upsert_sites(table, make_observations(spark, reports))
        assert_same_rows(
            table.read().select("site_name", "merge_action"), [("NEW", expected_action)]
        )


def test_identical_resent_batch_has_empty_diff(spark, awkward_dir):
    observations_df = read_table(spark, awkward_dir, "observations")
    assert diff_resent_batches(observations_df, observations_df).isEmpty()


def test_upsert_hours_scales_partition_count_with_input_size(
    spark, folder, monkeypatch
):
    partition_sizes, original_stage = [], Table.stage

    def measure_and_stage(table, df, label):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_stage(table, df, label)

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(Table, "stage", measure_and_stage)
    reports = [
        make_report(site, hour, 1.0) for site in range(1000) for hour in range(6)
    ]
    hot_key_reports = [make_report(0, 0, float(n)) for n in range(500)]
    table = current_hours_table(folder)
    upsert_hours(
        table, make_observations(spark, reports + hot_key_reports).repartition(7)
    )
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 400
    assert_same_rows(
        table.read().groupBy("screen_temperature").count(), [(1.0, 5999), (499.0, 1)]
    )
