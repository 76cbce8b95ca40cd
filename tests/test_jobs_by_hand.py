"""Test catalog jobs on small boundary-case inputs against hand-calculated results."""

import datetime
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from stationmart.plans.catalog import JOBS
from stationmart.schemas import CSV_HEADER
from stationmart.sources.tables import INPUT_SCHEMAS
from tests.support import assert_same_rows, make_report

NAN = float("nan")
# One degree of a great circle.
KM_PER_DEGREE = 111.194927


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given input tables and selects the requested columns."""

    def run_job(job, *columns, **tables):
        for name, rows in tables.items():
            rows_with_ids = [row | {"row_id": i} for i, row in enumerate(rows)]
            table = pa.Table.from_pylist(
                rows_with_ids, to_arrow_schema(INPUT_SCHEMAS[name])
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return JOBS[job](spark, str(tmp_path)).select(*columns or "*")

    return run_job


def feb_date(day):
    """Return the given day of February 2024. Days below 1 or above 29 roll over into January or March."""
    return datetime.date(2024, 1, 31) + datetime.timedelta(day)


def feb_timestamp(hour, day=1):
    return datetime.datetime.combine(feb_date(day), datetime.time(hour))


def daily(site_id, day, avg_temp, location="L", readings=()):
    entries = [{"hour_label": label, "reading": reading} for label, reading in readings]
    keys = {
        "fk_location_id": location,
        "fk_site_id": site_id,
        "observation_date": feb_date(day),
    }
    return keys | {"avg_temp": avg_temp, "temperature": entries}


def make_fact_row(site_id, day, hour, temperature=None, location="L", **measures):
    keys = {
        "dt": "20240201",
        "fk_location_id": location,
        "fk_site_id": site_id,
        "observation_date": feb_date(day),
    }
    return (
        keys
        | {"observation_time": f"{hour:02d}:00", "screen_temperature": temperature}
        | measures
    )


def make_geo_row(location_id, region="North", country="LAND"):
    return {"region": region, "country": country, "location_id": location_id}


def make_site_row(site_id, site_code=1, name="HILL", latitude=50.0, longitude=-3.0):
    return {
        "site_id": site_id,
        "forecast_site_code": site_code,
        "site_name": name,
        "latitude": latitude,
        "longitude": longitude,
    }


def series(site_code, temperatures):
    return [
        make_report(site_code, hour, temperature)
        for hour, temperature in enumerate(temperatures)
    ]


def test_daytime_spans_hours_eight_through_sixteen(run):
    reports = [
        make_report(1, 7, None),
        make_report(1, 8, 6.0),
        make_report(1, 16, -99.0),
        make_report(1, 17, NAN),
    ]
    expected = [
        (1, feb_date(1), "D", 2, 1, 3.0, 6.0),
        (1, feb_date(1), "N", 2, 0, None, None),
    ]
    assert_same_rows(run("day_night_means", observations=reports), expected)


def test_rolling_window_includes_six_preceding_days_across_month_boundary(run):
    daily_rows = [
        daily("a", 0, 2.0),
        daily("a", 6, 4.0),
        daily("a", 7, 9.0),
        daily("a", 7, 1.0, "M"),
        daily("a", 5, NAN),
    ]
    expected = [
        ("a", feb_date(0), 2.0, 1, 2.0, None),
        ("a", feb_date(6), 4.0, 2, 3.0, None),
        ("a", feb_date(7), 9.0, 2, 6.5, 5.0),
    ]
    assert_same_rows(run("rolling_weekly_mean", stored_daily=daily_rows), expected)


def test_hour_profile_ignores_missing_readings_and_invalid_labels(run):
    first_day = daily(
        "a",
        1,
        0.0,
        readings=[("08:00", 2.0), ("09:00", NAN), ("8:00", 50.0), ("17:00", 50.0)],
    )
    second_day = daily(
        "a", 2, 0.0, readings=[("08:00", 5.0), ("16:00", 1.0), ("16:00", None)]
    )
    daily_rows = [first_day, first_day, second_day, daily("a", 0, 1.0)]
    result_df = run(
        "daytime_hour_profile",
        "obs_month",
        "n_readings",
        "t08",
        "t09",
        "t16",
        stored_daily=daily_rows,
    )
    assert_same_rows(
        result_df, [("2024-02", 4, 3.0, None, 1.0), ("2024-01", 0, None, None, None)]
    )


def test_daily_summary_ignores_sentinels_and_breaks_ties_by_lowest_weather_code(run):
    facts = [
        make_fact_row(
            "a",
            1,
            1,
            -99.0,
            wind_speed=4,
            pressure=-99,
            visibility=-99,
            significant_weather_code=9,
        ),
        make_fact_row(
            "a",
            1,
            2,
            3.0,
            wind_speed=7,
            pressure=1000,
            visibility=50,
            significant_weather_code=2,
        ),
        *[make_fact_row("a", 1, 3, -1.0, wind_gust=30, significant_weather_code=-99)]
        * 2,
    ]
    expected = [("a", feb_date(1), 4, -1.0, 3.0, 30, 50, 5.5, 1000.0, 2)]
    assert_same_rows(run("daily_site_summary", stored_facts=facts), expected)


def test_rollup_counts_each_fact_once_per_level(run):
    facts = [
        make_fact_row("a", 0, 1, 2.0),
        make_fact_row("a", 1, 1, 4.0),
        make_fact_row("b", 1, 1, NAN, "unknown"),
    ]
    matched_stats = (2, 1, 2, 3.0, 2.0, 4.0)
    unmatched_stats = (1, 1, 0, None, None, None)
    expected = [
        ("month", "LAND", "North", "2024-01", 1, 1, 1, 2.0, 2.0, 2.0),
        ("month", "LAND", "North", "2024-02", 1, 1, 1, 4.0, 4.0, 4.0),
        ("month", None, None, "2024-02", *unmatched_stats),
        ("region", "LAND", "North", None, *matched_stats),
        ("region", None, None, None, *unmatched_stats),
        ("country", "LAND", None, None, *matched_stats),
        ("country", None, None, None, *unmatched_stats),
        ("all", None, None, None, 3, 2, 2, 3.0, 2.0, 4.0),
    ]
    result_df = run(
        "temperature_rollup",
        stored_facts=facts,
        stored_geo=[make_geo_row("L", "South"), make_geo_row("L")],
    )
    assert_same_rows(result_df, expected)


def test_wind_rose_bins_by_direction_and_speed(run):
    winds = [(0, 9), (0, 10), (15, 29), (15, 30), (15, 70), (16, 5), (0, -1), (None, 5)]
    facts = [
        make_fact_row(
            "a", 1, 1, wind_direction=direction, wind_speed=speed, wind_gust=speed + 1
        )
        for direction, speed in winds
    ]
    expected = [
        (0, 0, 1, 0.2, 10),
        (0, 10, 1, 0.2, 11),
        (15, 20, 1, 0.2, 30),
        (15, 30, 2, 0.4, 71),
    ]
    assert_same_rows(run("wind_rose", stored_facts=facts).drop("fk_site_id"), expected)


def test_hottest_day_per_month_keeps_ties_and_ignores_nan(run):
    daily_rows = [
        daily("a", 0, 1.0),
        daily("a", 1, 5.0),
        daily("a", 2, 5.0),
        daily("a", 3, NAN),
        daily("a", 4, 4.9),
    ]
    tables = {
        "stored_daily": daily_rows,
        "stored_geo": [make_geo_row("L")],
        "stored_sites": [make_site_row("a")],
    }
    result_df = run(
        "hottest_day_per_month", "obs_month", "observation_date", "site_name", **tables
    )
    assert_same_rows(
        result_df,
        [
            ("2024-01", feb_date(0), "HILL"),
            ("2024-02", feb_date(1), "HILL"),
            ("2024-02", feb_date(2), "HILL"),
        ],
    )


def test_hottest_days_per_region_keeps_ties_at_rank_ten(run):
    means = [20.0, 20.0, 18.0, 17.0, 16.0, 15.0, 14.0, 13.0, 12.0, 11.0, 11.0, 10.0]
    daily_rows = [daily("a", day, mean) for day, mean in enumerate(means)] + [
        daily("a", 0, 19.0),
        daily("b", 1, 50.0, "?"),
    ]
    result_df = run(
        "hottest_days_per_region",
        "avg_temp",
        "day_rank",
        stored_daily=daily_rows,
        stored_geo=[make_geo_row("L")],
    )
    assert_same_rows(result_df, zip(means, [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]))


def test_hottest_region_is_ranked_by_mean_across_sites(run):
    daily_rows = [
        daily("a", 1, 10.0),
        daily("a", 1, 10.0),
        daily("b", 1, 0.0),
        daily("c", 1, 6.0, "M"),
    ]
    daily_rows += [daily("a", 2, 3.0), daily("c", 2, 3.0, "M")]
    result_df = run(
        "hottest_region_per_day",
        stored_daily=daily_rows,
        stored_geo=[make_geo_row("L"), make_geo_row("M", "South")],
    )
    assert_same_rows(
        result_df,
        [
            (feb_date(1), "South", 1, 6.0),
            (feb_date(2), "North", 1, 3.0),
            (feb_date(2), "South", 1, 3.0),
        ],
    )


def test_drilldown_includes_night_hours_without_fan_out_across_locations(run):
    daily_rows = [daily("a", 1, 9.0), daily("a", 1, 9.0, "M"), daily("a", 2, 8.0)]
    facts = [
        make_fact_row("a", 1, 3, 1.0),
        make_fact_row("a", 1, 12, 9.0),
        make_fact_row("a", 2, 12, 30.0),
    ]
    result_df = run(
        "hottest_day_drilldown",
        "observation_time",
        "avg_temp",
        stored_daily=daily_rows,
        stored_facts=facts,
    )
    assert_same_rows(result_df, [("03:00", 9.0), ("12:00", 9.0)])


def test_days_above_benchmark_excludes_equal_values(run):
    daily_rows = [
        daily("a", 1, 0.1),
        daily("a", 2, 0.2),
        daily("a", 3, 0.3),
        daily("a", 30, 40.0),
    ]
    assert_same_rows(
        run("days_above_benchmark", stored_daily=daily_rows),
        [("a", feb_date(3), 0.3, 0.2, 0.1)],
    )


def test_peak_readings_keep_ties_and_ignore_sentinels(run):
    reports = series(1, [5.0, -99.0, 5.0, -2.0]) + [
        make_report(1, 0, 5.0),
        make_report(1, 24, 90.0),
    ]
    result_df = run(
        "peak_readings",
        "extreme",
        "observation_time",
        "temperature",
        observations=reports,
    )
    assert_same_rows(
        result_df, [("highest", 0, 5.0), ("highest", 2, 5.0), ("lowest", 3, -2.0)]
    )


def test_warm_spell_requires_three_consecutive_days(run):
    # The threshold is the 54th of 60 sorted values, so the seven warmest days qualify.
    warm_temps_by_day = {
        -1: 20.0,
        0: 25.0,
        1: 21.0,
        10: 30.0,
        11: 30.0,
        13: 30.0,
        14: 30.0,
    }
    daily_rows = [
        daily("a", day, warm_temps_by_day.get(day, 5.0))
        for day in range(-20, 41)
        if day != 12
    ]
    assert_same_rows(
        run("warm_spells", stored_daily=daily_rows),
        [("a", feb_date(-1), feb_date(1), 3, 20.0, 25.0)],
    )


def test_record_high_must_exceed_previous_record(run):
    daily_rows = [
        daily("a", day, mean) for day, mean in enumerate([3.0, 3.0, NAN, 1.0, 4.0])
    ]
    expected = [
        ("a", feb_date(0), 3.0, None, None),
        ("a", feb_date(4), 4.0, 3.0, feb_date(0)),
    ]
    assert_same_rows(run("record_high_days", stored_daily=daily_rows), expected)


def test_within_site_imputation_crosses_batches_but_not_sites(run):
    reports = [
        make_report(1, 23, 2.0, "2024-01-31"),
        *series(1, [-99.0, 6.0]),
        *series(2, [None, 8.0]),
    ]
    result_df = run(
        "neighbor_fill_within_site",
        "row_id",
        "prev_temp",
        "next_temp",
        "filled_temp",
        observations=reports,
    )
    assert_same_rows(result_df, [(1, 2.0, 6.0, 4.0), (3, None, 8.0, None)])


def test_imputation_backtest_requires_three_consecutive_readings(run):
    reports = series(1, [0.0, 4.0, 2.0, 2.0, None, 9.0]) + series(2, [1.0, 2.0])
    assert_same_rows(
        run("imputation_backtest", observations=reports),
        [(1, 2, -1.0, 2.0, math.sqrt(5))],
    )


def test_interpolates_between_readings_at_most_six_hours_apart(run):
    reports = [
        make_report(1, 0, 99.0),
        make_report(1, 0, 0.0),
        make_report(1, 6, 12.0),
        make_report(1, 6, None),
        make_report(1, 13, 1.0),
    ]
    expected = [
        (1, feb_timestamp(hour), 2.0 * hour, 0 < hour < 6) for hour in range(7)
    ] + [(1, feb_timestamp(13), 1.0, False)]
    assert_same_rows(run("hourly_gap_interpolation", observations=reports), expected)


def test_spatial_imputation_uses_only_three_nearest_sites(run):
    readings = [None, 2.0, -99.0, 4.0, 50.0]
    reports = [
        make_report(site, 1, value, latitude=float(site**2))
        for site, value in enumerate(readings)
    ]
    result_df = run(
        "nearby_site_fill",
        observations=[*reports, make_report(0, 2, None, latitude=0.0)],
    )
    assert_same_rows(
        result_df,
        [
            (0, feb_date(1), 1, 2, 3.0),
            (2, feb_date(1), 1, 2, 3.0),
            (0, feb_date(1), 2, 0, None),
        ],
    )


def test_peer_correlation_requires_three_days(run):
    daily_rows = [daily("a", day, 2.0 * day) for day in (1, 2, 3, 4)] + [
        daily("b", day, -1.0 * day) for day in (1, 2, 3)
    ]
    daily_rows += [
        daily(site, day, day + offset, "M")
        for site, offset in (("c", 0.0), ("d", 1.0))
        for day in (1, 2)
    ]
    expected = [
        ("a", 3, 6.0, -1.0),
        ("b", 3, -6.0, -1.0),
        ("c", 2, -1.0, None),
        ("d", 2, 1.0, None),
    ]
    assert_same_rows(
        run("site_peer_comparison", stored_daily=daily_rows).drop("fk_location_id"),
        expected,
    )


def test_level_shift_detection_requires_twenty_days(run):
    daily_rows = [
        daily(site, day, step * (day >= 10), location)
        for location, n_days in (("L", 20), ("M", 19))
        for site, step in (("a", 3.0), ("b", 0.0))
        for day in range(n_days)
    ]
    expected = [
        ("L", site, 20, feb_date(10), shift, 3 * math.sqrt(5))
        for site, shift in (("a", 3.0), ("b", -3.0))
    ]
    assert_same_rows(run("site_level_shifts", stored_daily=daily_rows), expected)


def test_outage_requires_more_than_24_hours_between_reports(run):
    reports = [
        make_report(1, 5, 1.0),
        make_report(1, 5, None, "2024-02-02"),
        make_report(1, 6, 1.0, "2024-02-03"),
    ]
    assert_same_rows(
        run("site_outages", observations=reports),
        [(1, feb_timestamp(5, 2), feb_timestamp(6, 3), 24)],
    )


def test_spike_requires_change_greater_than_five_degrees(run):
    reports = (
        series(1, [3.3, 8.3, 3.3])
        + series(2, [3.3, -1.8, 3.3])
        + series(3, [0.0, 9.0, None, 0.0])
    )
    assert_same_rows(
        run("temperature_spikes", observations=reports),
        [(2, feb_timestamp(1), -1.8, 3.3, 3.3)],
    )


def test_stuck_sensor_requires_six_consecutive_equal_readings(run):
    reports = series(1, [1.0] * 5 + [2.0] * 6 + [3.0] * 3 + [None] + [3.0] * 3)
    assert_same_rows(
        run("stuck_sensor_runs", observations=reports),
        [(1, feb_timestamp(5), feb_timestamp(10), 6, 2.0)],
    )


def test_dimension_key_conflicts_include_unreferenced_keys(run):
    geo_rows = [make_geo_row("L"), make_geo_row("M", "A"), make_geo_row("M", "B")]
    site_rows = [make_site_row("a"), make_site_row("a", name="TOP"), make_site_row("b")]
    result_df = run(
        "dimension_key_conflicts",
        stored_facts=[make_fact_row("a", 1, 1)] * 3,
        stored_geo=geo_rows,
        stored_sites=site_rows,
    )
    assert_same_rows(result_df, [("geo_location", "M", 2, 0), ("site", "a", 2, 3)])


def test_foreign_key_audit_counts_nulls_and_orphans_separately(run):
    facts = [
        make_fact_row("a", 1, 1, location=None),
        make_fact_row("x", 1, 1),
        make_fact_row("x", 2, 1),
    ]
    tables = {
        "stored_daily": [daily("a", 0, 1.0)],
        "stored_geo": [make_geo_row("L")],
        "stored_sites": [make_site_row("a")] * 2,
    }
    expected = [
        ("stored_facts", "fk_location_id", "2024-02", 3, 1, 0, 0),
        ("stored_facts", "fk_site_id", "2024-02", 3, 0, 2, 1),
        ("stored_daily", "fk_location_id", "2024-01", 1, 0, 0, 0),
        ("stored_daily", "fk_site_id", "2024-01", 1, 0, 0, 0),
    ]
    assert_same_rows(run("foreign_key_audit", stored_facts=facts, **tables), expected)


def test_aggregate_reconciliation_and_repair(run):
    facts = [
        make_fact_row(site, 1, hour, value)
        for site in "abc"
        for hour, value in ((8, 6.0), (8, 3.0), (16, NAN), (17, 9.0))
    ]
    daily_rows = [
        daily("a", 1, 3 + 5e-7),
        daily("b", 1, 3 + 2e-6, "M"),
        daily("d", 1, 1.0),
        daily("d", 2, 1.0),
    ]
    findings_df = run(
        "aggregate_reconciliation",
        "fk_site_id",
        "finding",
        stored_facts=facts,
        stored_daily=daily_rows,
    )
    assert_same_rows(
        findings_df, [("b", "differs"), ("c", "missing"), ("d", "unexpected")]
    )

    rebuilt_rows = [
        ("L", site, feb_date(1), 3.0, [("08:00", 6.0), ("16:00", None)], True)
        for site in "bc"
    ]
    unchanged_rows = [
        ("L", "a", feb_date(1), 3 + 5e-7, [], False),
        ("L", "d", feb_date(2), 1.0, [], False),
    ]
    assert_same_rows(run("aggregate_repair"), rebuilt_rows + unchanged_rows)


def test_fact_date_layout_summarizes_each_date_partition(run):
    facts = [
        make_fact_row("a", 1, 23, 1.0),
        make_fact_row("a", 1, 23, 1.0),
        make_fact_row("b", 1, 4, NAN),
        make_fact_row("a", 0, 9),
    ]
    expected = [
        (feb_date(1), 3, 2, 2, "04:00", "23:00"),
        (feb_date(0), 1, 1, 0, "09:00", "09:00"),
    ]
    assert_same_rows(run("fact_date_layout", stored_facts=facts).drop("dt"), expected)


def test_measure_profile_counts_nulls_and_sentinels_separately(run):
    profile_df = run(
        "measure_profile", observations=series(1, [None, NAN, -99.0, 1.0, 1.0, 4.0])
    )
    expected = [
        ("screen_temperature", 2, 1, 3, 2, 1.0, 4.0, 2.0),
        ("pressure", 6, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(
        profile_df.where("measure in ('screen_temperature', 'pressure')").drop("dt"),
        expected,
    )


def test_complete_day_requires_readings_for_all_nine_daytime_hours(run):
    reports = [make_report(1, hour, 1.0) for hour in [*range(8, 17), 8]]
    reports += [
        make_report(1, hour, None if hour == 16 else 1.0, "2024-02-02")
        for hour in range(8, 17)
    ]
    expected = [(1, "2024-02", 2, 18, 17, 1, 1, 17 / (24 * 29))]
    assert_same_rows(run("site_completeness", observations=reports), expected)


def test_heavy_hitters_include_site_at_two_percent_but_not_below_one_percent(run):
    reports = [make_report(1, 24, 1.0)] * 4 + [
        make_report(site, 1, 1.0) for site in [None, *range(2, 198)]
    ]
    assert_same_rows(
        run("heavy_hitter_sites", observations=reports), [("20240201", 1, 4, 200)]
    )


def test_only_late_arriving_rows_restate_means(run):
    reports = [
        make_report(1, 8, 6.0),
        make_report(1, 9, None, dt="20240101"),
        make_report(1, 10, 9.0, dt="20240301"),
    ]
    reports += [
        make_report(2, 8, 1.0, dt="20240301"),
        make_report(3, 8, 1.0, dt="20240215"),
        make_report(4, 7, 1.0, dt="20240301"),
    ]
    expected = [(1, feb_date(1), 2, 1, 3.0, 5.0), (2, feb_date(1), 0, 1, None, 1.0)]
    assert_same_rows(run("late_rows_restatement", observations=reports), expected)


def test_version_history_and_as_of_lookup_handle_reverted_site_name(run):
    hourly_names = [
        (2, "OLD (1)"),
        (3, None),
        (5, "BRIEF (1)"),
        (5, "NEW (1)"),
        (6, "NEW (1)"),
        (9, "OLD (1)"),
    ]
    reports = [make_report(1, hour, 1.0, site_name=name) for hour, name in hourly_names]
    versions_df = run("site_version_history", observations=reports).drop(
        "forecast_site_code", "latitude", "longitude"
    )
    expected = [
        (1, "OLD", feb_timestamp(2), feb_timestamp(5), 1),
        (2, "BRIEF", feb_timestamp(5), feb_timestamp(5), 1),
        (3, "NEW", feb_timestamp(5), feb_timestamp(9), 2),
    ]
    assert_same_rows(versions_df, [*expected, (4, "OLD", feb_timestamp(9), None, 1)])

    resent_reports = [make_report(1, hour, 1.0) for hour in (1, 2, 4, 5, 5, 23, 24)] + [
        make_report(2, 5, 1.0)
    ]
    as_of_df = run(
        "site_as_of_lookup", "row_id", "version_no", resent_observations=resent_reports
    )
    assert_same_rows(
        as_of_df, [(0, None), (1, 1), (2, 1), (3, 3), (4, 3), (5, 4), (7, None)]
    )


def test_batch_validation_fails_on_errors_but_not_warnings(run):
    error_reports = [
        make_report(None, 24, 1.0, "2024-01-32", site_name=None, region=None)
    ]
    warning_reports = [
        make_report(1, 1, 1.0, site_name=""),
        make_report(1, 1, 1.0),
        make_report(1, 1, 1.0, "2024-03-01", dt="20240201"),
    ]
    expected = [
        ("20240101", 1, 1, 1, 1, 1, 1, 0, 0, False),
        ("20240201", 3, 0, 0, 0, 0, 0, 1, 1, True),
    ]
    assert_same_rows(
        run("batch_validation_gate", observations=error_reports + warning_reports),
        expected,
    )


def test_region_country_mode_flags_ties(run):
    reports = [
        make_report(1, 1, 1.0, country=country)
        for country in ("B", "A", None, None, None)
    ]
    reports.append(make_report(1, 1, 1.0, region="Sea", country=None))
    expected = [("North", "A", 1, 2, 3, True), ("Sea", None, 0, 0, 1, False)]
    assert_same_rows(
        run("region_country_mode", observations=reports).drop("dt"), expected
    )


def test_csv_audit_detects_header_only_on_first_line(run):
    # The malformed lines are synthetic test data.
    file_lines = [
        ("a", "\ufeff" + CSV_HEADER),
        ("a", "," * 14),
        ("a", "," * 13),
        ("a", "x" + "," * 14),
    ]
    file_lines += [("b", ""), ("b", CSV_HEADER)]
    line_rows = [
        dict(zip(INPUT_SCHEMAS["csv_lines"].names, (i, "20240201", *line)))
        for i, line in enumerate(file_lines)
    ]
    expected = [("a", True, 4, 1, 1, 1, 1), ("b", False, 2, 2, 0, 0, 0)]
    assert_same_rows(run("csv_file_audit", csv_lines=line_rows).drop("dt"), expected)


def test_country_from_nearest_site_searches_across_antimeridian(run):
    sites = [(1, 179.5, None), (2, -179.5, "EAST"), (3, 178.0, "WEST")]
    reports = [
        make_report(site, 1, 1.0, latitude=0.0, longitude=lon, country=country)
        for site, lon, country in sites
    ]
    assert_same_rows(
        run("country_from_nearest_site", observations=reports),
        [(1, 2, "EAST", KM_PER_DEGREE)],
    )


def test_stream_key_lookup_does_not_fan_out_on_duplicate_site_keys(run):
    reports = [
        make_report(1, 1, 1.0),
        make_report(1, 2, 1.0, country=None),
        make_report(2, 1, 1.0),
        make_report(1, 24, 1.0),
    ]
    tables = {
        "observations": reports,
        "stored_geo": [make_geo_row("L")],
        "stored_sites": [make_site_row("a"), make_site_row("a", 1, "B")],
    }
    result_df = run(
        "stream_key_lookup",
        "row_id",
        "fk_location_id",
        "fk_site_id",
        "resolved",
        **tables,
    )
    assert_same_rows(
        result_df, [(0, "L", "a", True), (1, None, "a", False), (2, "L", None, False)]
    )


def test_temperature_grid_wraps_at_antimeridian_and_covers_pole(run):
    site_rows = [
        make_site_row(site_id, 1, "", *position)
        for site_id, position in zip("abc", [(0.0, 180.0), (0.0, 179.5), (90.0, 0.0)])
    ]
    daily_rows = [daily("a", 1, 10.0), daily("b", 1, 20.0), daily("c", 2, -30.0)]
    grid_df = run(
        "daily_temperature_grid", stored_daily=daily_rows, stored_sites=site_rows
    )
    weight = (KM_PER_DEGREE / 2) ** -2
    antimeridian_row = (
        feb_date(1),
        0.0,
        -180.0,
        2,
        0.0,
        (10 + 20 * weight) / (1 + weight),
    )
    assert_same_rows(
        grid_df.where("grid_latitude = 0 and abs(grid_longitude) = 180"),
        [antimeridian_row],
    )
    assert_same_rows(
        grid_df.where("grid_latitude > 1").groupBy("grid_latitude").count(),
        [(89.5, 720), (90.0, 720)],
    )
