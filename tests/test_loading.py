import csv
import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationmart.sources.tables import read_table
from stationmart.warehouse.archive import write_archive
from stationmart.warehouse.dimensions import GEO, SITES
from stationmart.warehouse.loading import LoadOptions, load_batches, resume_load
from stationmart.warehouse.reporting import (
    IncompleteStoreWarning,
    load_then_report,
    report_store,
)
from stationmart.warehouse.store import StarStore
from stationmart.warehouse.validation import RejectedBatchError
from tests.awkward_tables import decimal_md5
from tests.support import (
    assert_same_rows,
    collect_store_rows,
    make_observations,
    make_report,
    rows_of,
)

JANUARY_REPORTS = [
    make_report(1, 9, 6.0, "2024-01-30"),
    make_report(1, 8, 4.0, "2024-01-30"),
    make_report(1, 8, 2.0, "2024-01-31"),
    make_report(1, 24, 1.0, "2024-01-31"),
]
# Site 1 has moved, and one of its reports is a month late.
FEBRUARY_REPORTS = [
    make_report(1, 8, 7.0, latitude=51.0),
    make_report(1, 10, 3.0, "2024-01-31", dt="20240201"),
    make_report(2, 9, 1.0),
]


class SimulatedCrash(Exception):
    pass


def crash_after(table_name):
    def after_write(table, batch_ids):
        if table == table_name:
            raise SimulatedCrash

    return LoadOptions(after_write=after_write)


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@pytest.fixture
def store(spark, tmp_path):
    return StarStore(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared store with the January and February batches loaded. Tests must not modify it."""
    store = StarStore(spark, tmp_path_factory.mktemp("loaded"))
    load_batches(make_observations(spark, JANUARY_REPORTS + FEBRUARY_REPORTS), store)
    return store


def test_relocated_site_duplicates_facts_from_that_batch_onward(loaded):
    counts_df = loaded.facts().groupBy("dt", "fk_site_id").count()
    site_1_key = decimal_md5("1")
    site_2_key = decimal_md5("2")
    assert_same_rows(
        counts_df,
        [
            ("20240101", site_1_key, 3),
            ("20240201", site_1_key, 4),
            ("20240201", site_2_key, 1),
        ],
    )
    assert loaded.daily().count() == 5


def test_invalid_reports_are_quarantined_with_source_columns(loaded):
    assert_same_rows(
        loaded.quarantine.read().select("row_id", "site_name", "reason"),
        [(3, "HILL (1)", "bad_hour")],
    )


def test_facts_are_partitioned_by_date_and_sorted_by_hour(loaded):
    [file] = Path(loaded.root.path).glob(
        "hourly_fact/dt=20240101/observation_date=2024-01-30/*.parquet"
    )
    assert pq.ParquetFile(file).read()["observation_time"].to_pylist() == [
        "08:00",
        "09:00",
    ]


def test_incremental_load_is_idempotent_and_matches_full_load(spark, store, loaded):
    for dt in ("20240101", "20240201", "20240201"):
        load_batches(
            make_observations(spark, JANUARY_REPORTS + FEBRUARY_REPORTS), store, [dt]
        )
    assert collect_store_rows(store) == collect_store_rows(loaded)


@pytest.mark.parametrize(
    ("resent", "days"),
    [([make_report(1, 8, 5.0, "2024-01-29")], [29]), (JANUARY_REPORTS[-1:], [])],
)
def test_reloaded_batch_drops_stale_dates_and_preserves_other_batches(
    spark, store, resent, days
):
    load_batches(make_observations(spark, JANUARY_REPORTS + FEBRUARY_REPORTS), store)
    february_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(store.root.path).items()
        if "dt=20240201" in file.parts
    }
    load_batches(make_observations(spark, resent), store)
    # The site now has two dimension rows, so each resent report produces two fact rows.
    for df, n_copies in ((store.facts(), 2), (store.daily(), 1)):
        assert [
            row.observation_date.day for row in df.filter("dt = '20240101'").collect()
        ] == days * n_copies
    assert (
        february_mtimes
        and february_mtimes.items() <= get_file_mtimes(store.root.path).items()
    )


def test_replace_month_also_removes_its_late_arriving_rows(spark, store):
    load_batches(make_observations(spark, FEBRUARY_REPORTS), store)
    load_batches(
        make_observations(spark, JANUARY_REPORTS),
        store,
        options=LoadOptions(replace_month=True),
    )
    expected = [
        ("20240101", 5.0),
        ("20240101", 2.0),
        ("20240201", 7.0),
        ("20240201", 1.0),
    ]
    assert_same_rows(store.daily().select("dt", "avg_temp"), expected)


@pytest.mark.parametrize("table", ["site_dimension", "hourly_fact", "daily_aggregate"])
def test_resumed_multi_batch_load_matches_uninterrupted_load(
    spark, store, loaded, table
):
    observations_df = make_observations(spark, JANUARY_REPORTS + FEBRUARY_REPORTS)
    with pytest.raises(SimulatedCrash):
        load_batches(observations_df, store, options=crash_after(table))
    assert resume_load(observations_df, store) == ["20240101", "20240201"]
    assert collect_store_rows(store) == collect_store_rows(loaded)


@pytest.mark.parametrize(
    "table",
    ["quarantine", "geo_dimension", "site_dimension", "hourly_fact", "daily_aggregate"],
)
def test_new_batch_after_failed_load_preserves_referential_integrity(
    spark, store, table
):
    with pytest.raises(SimulatedCrash):
        load_batches(
            make_observations(spark, [make_report(2, 9, 30.0, region="West")]),
            store,
            options=crash_after(table),
        )
    rows_before = {
        dimension.name: set(store.dimension(dimension).collect())
        for dimension in (GEO, SITES)
    }
    load_batches(
        make_observations(spark, [make_report(3, 9, 1.0, "2024-03-01")]), store
    )

    for dimension in (GEO, SITES):
        rows = store.dimension(dimension).collect()
        foreign_keys_df = (
            store.facts()
            .select(dimension.foreign_key)
            .union(store.daily().select(dimension.foreign_key))
        )
        assert rows_before[dimension.name] <= set(rows)
        assert {key for [key] in foreign_keys_df.collect()} <= {
            row[dimension.key] for row in rows
        }
    with pytest.warns(IncompleteStoreWarning, match="20240201"):
        [top_row] = report_store(store).collect()
    assert None not in top_row


def test_earlier_batch_reuses_site_dimension_row_from_failed_load(spark, store):
    with pytest.raises(SimulatedCrash):
        load_batches(
            make_observations(spark, [make_report(2, 9, 3.0)]),
            store,
            options=crash_after("site_dimension"),
        )
    load_batches(
        make_observations(spark, [make_report(2, 9, 1.0, "2024-01-01")]), store
    )
    assert_same_rows(
        store.facts().select("dt", "fk_site_id"), [("20240101", decimal_md5("2"))]
    )
    assert store.dimension(SITES).count() == 1


def test_location_with_two_surrogate_keys_counts_once_in_mean(spark, store):
    store.adopt_dimension(
        GEO, spark.createDataFrame([("North", "LAND", "second")], GEO.schema)
    )
    # The last two locations differ, but their keys collide once region and country are concatenated.
    reports = [
        make_report(1, 8, 10.0),
        make_report(1, 9, 0.0, region="South"),
        make_report(1, 9, 5.0, region="Sou", country="thLAND"),
    ]
    load_batches(make_observations(spark, reports), store)
    expected = [
        (key, 5.0, [("08:00", 10.0)]) for key in ("second", decimal_md5("NorthLAND"))
    ]
    expected.append((decimal_md5("SouthLAND"), 5.0, [("09:00", 5.0)]))
    assert_same_rows(
        store.daily().select("fk_location_id", "avg_temp", "temperature"), expected
    )


def test_resume_loads_only_incomplete_batches(spark, store):
    observations_df = make_observations(spark, JANUARY_REPORTS + FEBRUARY_REPORTS)
    load_batches(observations_df, store)
    with pytest.raises(SimulatedCrash):
        load_batches(observations_df, store, ["20240201"], crash_after("hourly_fact"))
    assert resume_load(observations_df, store) == ["20240201"]
    mtimes_after_resume = get_file_mtimes(store.root.path)
    assert resume_load(observations_df, store) == []
    assert get_file_mtimes(store.root.path) == mtimes_after_resume


@pytest.mark.parametrize(
    ("reports", "arguments", "error"),
    [
        (
            JANUARY_REPORTS + FEBRUARY_REPORTS,
            {"options": LoadOptions(strict=True)},
            RejectedBatchError,
        ),
        (FEBRUARY_REPORTS, {"batch_ids": ["20240201", "20240301"]}, ValueError),
        ([make_report(1, 8, 1.0, dt="../other")], {}, ValueError),
    ],
)
def test_rejected_load_writes_nothing(spark, store, reports, arguments, error):
    with pytest.raises(error):
        load_batches(make_observations(spark, reports), store, **arguments)
    assert not store.root.exists()


def test_daily_aggregate_handles_duplicate_hours_multiple_locations_and_nulls(
    spark, store
):
    reports = [
        make_report(1, 8, 4.0),
        make_report(1, 8, 6.0),
        make_report(1, 9, None),
        make_report(1, 10, None, country="OTHER"),
    ]
    reports += [
        make_report(2, 8, None),
        make_report(2, 9, None),
        make_report(3, 8, 30.0, region="Sea", country=None),
    ]
    load_batches(make_observations(spark, reports), store)
    expected = [
        (decimal_md5("NorthLAND"), 2.5, [("08:00", 6.0), ("09:00", None)]),
        (decimal_md5("NorthOTHER"), 2.5, [("10:00", None)]),
    ]
    assert_same_rows(
        store.daily().select("fk_location_id", "avg_temp", "temperature"), expected
    )
    assert store.facts().filter("fk_location_id is null").count() == 1


def test_report_keeps_ties_and_overwrites_previous_report(spark, tmp_path):
    load_then_report(make_observations(spark, JANUARY_REPORTS), str(tmp_path))
    hourly_temps = [11.8, 12.0, 13.0, 13.9, 14.4, 15.1, 14.6, 15.1, 14.9]
    reports = [
        make_report(site, hour, value, "2024-02-21")
        for site in (7, 8)
        for hour, value in enumerate(hourly_temps, 8)
    ]
    result_df = load_then_report(make_observations(spark, reports[::-1]), str(tmp_path))

    expected = [
        (site, datetime.date(2024, 2, 21), 13.866666666666665) for site in (7, 8)
    ]
    assert (
        rows_of(result_df.select("forecast_site_code", "observation_date", "avg_temp"))
        == expected
    )
    csv_rows = [
        row
        for file in tmp_path.glob("report/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(row["forecast_site_code"] for row in csv_rows) == ["7", "8"]
    assert json.loads(csv_rows[0]["temperature"]) == {
        f"{hour:02d}:00": t for hour, t in enumerate(hourly_temps, 8)
    }


@pytest.mark.parametrize("reports", [[], [make_report(1, 23, 5.0)]])
def test_report_is_empty_without_daytime_observations(spark, tmp_path, reports):
    assert (
        load_then_report(make_observations(spark, reports), str(tmp_path)).count() == 0
    )


def test_archive_is_sorted_within_and_across_files(spark, awkward_dir, folder):
    raw_df = read_table(spark, awkward_dir, "observations")
    files = sorted(Path(write_archive(raw_df, folder).folder.path).glob("*.parquet"))
    assert len(files) > 1
    positions = [
        n for file in files for n in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert positions == list(range(1, raw_df.count() + 1))
