"""Test jobs without SQL against brute force where results are exact, otherwise by holdout accuracy or injected faults."""

import datetime
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationmart.analysis import profiling
from stationmart.models import (
    anomalies,
    climate_types,
    forecast,
    gap_model,
    normals,
    warmth,
    weather_codes,
)
from stationmart.models.homogenization import homogenize
from stationmart.schemas import (
    DAILY_AGGREGATE,
    DOUBLE,
    LONG,
    SITE,
    SITE_DIMENSION,
    TEMPERATURE,
    schema,
)
from stationmart.sources.tables import read_table
from stationmart.warehouse.validation import get_valid_reports
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_observations,
    make_report,
)

NAN = float("nan")
FIRST_DAY = datetime.date(2023, 6, 1)


@pytest.fixture(scope="module")
def network(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "observations")


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "stored_daily")


def rmse(errors):
    return math.sqrt((errors**2).mean())


def create_daily_aggregate_df(spark, values):
    """Create a daily aggregate DataFrame from (location, site, day offset, mean) tuples."""
    rows = (
        (location, site, FIRST_DAY + datetime.timedelta(day), mean, [])
        for location, site, day, mean in values
    )
    return make_dataframe(
        spark, (dict(zip(DAILY_AGGREGATE.names, row)) for row in rows), DAILY_AGGREGATE
    )


def generate_correlated_reports(seed, n_sites=8, n_days=20):
    """Generate reports with shared daily weather and per-site offsets, followed by four edge-case rows."""
    rng = random.Random(seed)
    weather = [rng.gauss(5, 4) for _ in range(n_days)]
    reports = [
        make_report(
            site,
            hour,
            weather[day] + site + hour / 4 + rng.gauss(0, 0.3),
            f"2024-02-{day + 1:02d}",
        )
        for site in range(n_sites)
        for day in range(n_days)
        for hour in range(0, 24, 2)
    ]
    edge_cases = [
        make_report(99, 3, NAN, region=None),
        make_report(1, 3, -99.0, "2000-01-02"),
        make_report(None, 3, 1.0),
        make_report(1, 24, 1.0),
    ]
    return reports + edge_cases


@pytest.mark.filterwarnings("ignore:invalid value encountered")
def test_sigma_clipping_matches_reference_and_leaves_no_scratch_copy_of_readings(spark):
    rng = random.Random(1)
    samples = {
        1: [0.1] * 30,
        2: [7.0],
        3: [0.0] * 9 + [10.0],
        4: [0.3] * 40 + [50.0, 1000.0],
        5: [round(rng.gauss(5, 2), 1) for _ in range(300)] + [15.0, 30.0, -40.0, 900.0],
        6: [rng.expovariate(1) for _ in range(500)],
        8: [2.9] * 60 + [math.inf],
    }
    expected = []
    for site, values in samples.items():
        inliers, n_iterations = np.array(values), 0
        while (
            outliers := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~outliers]
            n_iterations = n_iterations + 1
        expected.append(
            (
                site,
                "2024-02",
                len(values),
                len(inliers),
                n_iterations,
                float(inliers.mean()),
                float(inliers.std()),
            )
        )
    assert max(row[4] for row in expected) >= 3

    reports = [
        make_report(site, 12, value)
        for site, values in samples.items()
        for value in values
    ]
    reports += [
        make_report(1, 7, 99.0),
        make_report(1, 12, -99.0),
        make_report(7, 12, NAN),
        make_report(None, 12, 1.0),
    ]
    assert_same_rows(
        normals.clipped_normals(make_observations(spark, reports)), expected
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not list(scratch_dir.glob("*-survivors-*")) and list(
        scratch_dir.glob("*-moments-*")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_site_offsets_match_pandas_reference(spark, awkward_dir, max_broadcast_bytes):
    daily_df = read_table(spark, awkward_dir, "stored_daily")
    site_keys = ["fk_location_id", "fk_site_id"]
    day_keys = ["fk_location_id", "observation_date"]
    pdf = (
        daily_df.drop("temperature")
        .toPandas()
        .dropna()
        .groupby([*site_keys, "observation_date"], as_index=False)
        .max()
    )
    pdf["offset"] = 0.0
    for _ in range(10):
        pdf["level"] = (
            pdf.assign(rest=pdf.avg_temp - pdf.offset)
            .groupby(day_keys)
            .rest.transform("mean")
        )
        pdf["offset"] = (
            pdf.assign(rest=pdf.avg_temp - pdf.level)
            .groupby(site_keys)
            .rest.transform("mean")
        )
    expected = [
        (
            *key,
            len(group),
            float(group.offset.iloc[0]),
            rmse(group.avg_temp - group.level - group.offset),
        )
        for key, group in pdf.groupby(site_keys)
    ]
    assert_same_rows(
        warmth.fit_site_offsets(daily_df, max_broadcast_bytes=max_broadcast_bytes),
        expected,
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(2)
    samples = {
        "North": [rng.gauss(0, 5) for _ in range(30_000)],
        None: [1.0, 2.0, 2.0],
        "": [4.0],
    }
    reports = [
        make_report(1, 1, value, region=region)
        for region, values in samples.items()
        for value in values
    ]
    reports += [
        make_report(1, 1, missing, region="Sea") for missing in (None, NAN, -99.0)
    ]
    result = profiling.temperature_quantiles(
        make_observations(spark, reports)
    ).collect()
    assert {row.region: row.n_readings for row in result} == {
        region: len(v) for region, v in samples.items()
    }
    for row in result:
        sorted_values, n = sorted(samples[row.region]), row.n_readings
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert any(
                abs(rank - quantile * n) <= 0.01 * n + 1
                for rank, v in enumerate(sorted_values, 1)
                if v == estimate
            )


def test_cumulative_coverage_merges_per_batch_sketches(spark, folder):
    table = profiling.coverage_table(folder)
    for dt, sites in (("20240201", range(3000)), ("20240301", range(2000, 4000))):
        reports = [
            make_report(site, hour, None, dt=dt)
            for site in sites
            for hour in (1, 2, 2, 24)
        ]
        profiling.write_coverage_sketches(table, make_observations(spark, reports))
    first, second = sorted(
        profiling.compute_cumulative_coverage(table.read()).collect()
    )
    assert (first.n_rows, second.n_rows) == (9000, 6000)
    assert first[2:] == pytest.approx((3000, 6000, 3000, 6000), rel=0.03)
    assert second[2:] == pytest.approx((2000, 4000, 4000, 8000), rel=0.03)


def test_gap_estimates_beat_site_mean_baseline_on_holdout(network):
    estimates_pdf = gap_model.estimate_gaps(
        network, gap_model.last_digit_holdout()
    ).toPandas()
    assert np.isfinite(estimates_pdf.predicted_temp).all()
    train_df = get_valid_reports(network).where(~gap_model.last_digit_holdout())
    site_means = dict(
        train_df.groupBy("forecast_site_code").avg("screen_temperature").collect()
    )
    holdout_pdf = estimates_pdf.dropna()
    baseline_rmse = rmse(
        holdout_pdf.forecast_site_code.map(site_means) - holdout_pdf.actual_temp
    )
    assert (
        len(holdout_pdf) > 1000
        and rmse(holdout_pdf.predicted_temp - holdout_pdf.actual_temp)
        < 0.6 * baseline_rmse
    )


def test_holdout_temperatures_do_not_leak_into_gap_estimates(spark):
    def estimate_with_holdout(reports):
        return gap_model.estimate_gaps(
            make_observations(spark, reports), gap_model.last_digit_holdout()
        )

    def is_held_out(row):
        return str(row["forecast_site_code"])[-1] == row["observation_date"][9]

    reports = generate_correlated_reports(3)
    original_df = estimate_with_holdout(reports)
    altered_df = estimate_with_holdout(
        [
            row | {"screen_temperature": 70.0} if is_held_out(row) else row
            for row in reports
        ]
    )
    assert_same_rows(original_df.drop("actual_temp"), altered_df.drop("actual_temp"))
    pdf = original_df.toPandas()
    assert len(pdf) == 8 * 2 * 12 + 2 and np.isfinite(pdf.predicted_temp).all()
    assert rmse(pdf.predicted_temp - pdf.actual_temp) < 1


def test_gap_estimates_are_finite_without_any_reading(spark):
    estimates_df = gap_model.estimate_gaps(
        make_observations(spark, [make_report(1, 1, None)])
    )
    assert [row.predicted_temp for row in estimates_df.collect()] == [0]


def test_forecast_beats_persistence_baseline(history):
    pdf = forecast.forecast_next_day(history).toPandas()
    assert len(pdf) > 500 and {day.month for day in pdf.observation_date} == {11, 12}
    assert rmse(pdf.predicted_temp - pdf.actual_temp) < 0.95 * rmse(
        pdf.previous_temp - pdf.actual_temp
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    rng = random.Random(4)
    values = [
        ("L", site, day, rng.gauss(10, 3))
        for site in "abcd"
        for day in range(120)
        if day != 70
    ]
    values += [("L", "a", 80, NAN), ("M", "a", 81, 30.0), ("L", "lone", 119, 1.0)]
    altered_values = [
        (location, site, day, mean + 50 * (day >= 100))
        for location, site, day, mean in values
    ]
    cutoff_filter = F.col("observation_date") <= FIRST_DAY + datetime.timedelta(100)
    original_df, altered_df = (
        forecast.forecast_next_day(create_daily_aggregate_df(spark, rows))
        for rows in (values, altered_values)
    )
    assert_same_rows(
        original_df.where(cutoff_filter).drop("actual_temp"),
        altered_df.where(cutoff_filter).drop("actual_temp"),
    )
    pdf = original_df.toPandas()
    assert len(pdf) == 4 * (120 - 61 - 2)
    assert rmse(pdf.predicted_temp - pdf.actual_temp) < 0.85 * rmse(
        pdf.previous_temp - pdf.actual_temp
    )


def test_forecast_falls_back_to_previous_day_without_training_data(spark):
    result_df = forecast.forecast_next_day(
        create_daily_aggregate_df(spark, [("L", "a", 0, 4.0), ("L", "a", 1, 6.0)])
    )
    assert_same_rows(result_df.drop("observation_date"), [("a", 4.0, 6.0, 4.0)])


def test_weather_code_predictions_beat_majority_class_baseline(network):
    pdf = (
        weather_codes.predict_latest_batch(network)
        .toPandas()
        .dropna(subset="actual_code")
    )
    baseline_accuracy = pdf.actual_code.value_counts(normalize=True).max()
    assert (pdf.predicted_code == pdf.actual_code).mean() > baseline_accuracy + 0.25


def test_weather_code_predictions_are_independent_of_partitioning_and_holdout_labels(
    network,
):
    masked_label = F.when(
        F.col("dt") < network.agg(F.max("dt")).first()[0],
        F.col(weather_codes.LABEL_COLUMN),
    )
    altered_df = network.withColumn(
        weather_codes.LABEL_COLUMN, masked_label
    ).repartition(5)
    assert_same_rows(
        *(
            weather_codes.predict_latest_batch(df).drop("actual_code")
            for df in (network, altered_df)
        )
    )


def test_weather_code_model_trains_on_earlier_batches_only(spark):
    def make_labeled_report(visibility, code, **overrides):
        return make_report(
            1, 1, NAN, visibility=visibility, significant_weather_code=code, **overrides
        )

    train_reports = [
        make_labeled_report(300, 6),
        make_labeled_report(40_000, 1),
        make_labeled_report(None, 30),
        make_labeled_report(500, None),
    ] * 20
    latest_reports = [
        make_labeled_report(v, code, dt="20240301", latitude=None)
        for v, code in ((300, 99), (40_000, None), (-99, 1))
    ]
    predictions_df = weather_codes.predict_latest_batch(
        make_observations(spark, latest_reports + train_reports)
    )
    assert_same_rows(predictions_df, [(0, 99, 6), (1, None, 1), (2, 1, 30)])
    untrained_df = weather_codes.predict_latest_batch(
        make_observations(spark, latest_reports)
    )
    assert_same_rows(untrained_df, [(0, 99, None), (1, None, None), (2, 1, None)])


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(5).normal(size=(400, 2)) * (3, 1),
        [(0.0, 0.0)] * 60 + [(0.0, 1.0), (5.0, 0.0), (0.0, -9.0)],
        [(1.0, 1.0), (1.0, 1.0), (2.0, 0.0)],
    ],
)
def test_clustering_converges_and_is_no_worse_than_temperature_quartiles(spark, points):
    def compute_inertia(labels):
        return sum(
            ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
            for n in set(labels)
        )

    points = np.array(points)
    feature_schema = schema(
        forecast_site_code=LONG, mean_temp=DOUBLE, day_night_gap=DOUBLE
    )
    features_df = make_dataframe(
        spark,
        (
            dict(zip(feature_schema.names, (n, *point)))
            for n, point in enumerate(points.tolist())
        ),
        feature_schema,
    )
    labels = np.array(
        [
            row.cluster_id
            for row in sorted(climate_types.cluster_sites(features_df).collect())
        ]
    )

    n_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(n_clusters))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(n_clusters)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    quartile_labels = (
        4 * np.argsort(np.argsort(points[:, 0], kind="stable")) // len(points)
    )
    assert compute_inertia(labels) <= compute_inertia(quartile_labels) + 1e-9


def test_clustering_terminates_with_infinite_feature_values(spark):
    points = [(n, float(n), 0.0) for n in range(9)] + [(9, math.inf, math.inf)]
    features_df = spark.createDataFrame(
        points, "forecast_site_code long, mean_temp double, day_night_gap double"
    )
    clustered = sorted(climate_types.cluster_sites(features_df).collect())
    assert [row[:3] for row in clustered] == points
    assert {row.cluster_id for row in clustered[:9]} == {0, 1, 2} and clustered[
        9
    ].cluster_id == 3


def test_flags_multivariate_outlier_with_individually_normal_values(spark):
    rng = random.Random(6)
    z_scores = [rng.gauss(0, 1) for _ in range(2000)]
    reports = [
        make_report(1, 12, 5 + 4 * z + rng.gauss(0, 0.5), pressure=round(1010 + 10 * z))
        for z in z_scores
    ]
    reports += [
        make_report(2, 12, rng.gauss(30, 2), region="South") for _ in range(200)
    ]
    injected_reports = [
        make_report(1, 12, 10.0, pressure=998),
        make_report(1, 12, 30.0),
    ]
    injected_reports += [make_report(1, 12, NAN, pressure=-99), make_report(3, 1, 9.0)]
    scored_rows = sorted(
        anomalies.score_reports(
            make_observations(spark, injected_reports + reports)
        ).collect()
    )

    mismatch, spike, all_missing, singleton = scored_rows[:4]
    assert (
        mismatch.needs_review
        and spike.needs_review
        and spike.oddest_measure == "screen_temperature"
    )
    assert (
        all_missing.anomaly_score is None
        and not all_missing.needs_review
        and not singleton.needs_review
    )
    assert (
        len(scored_rows) == 2204
        and sum(row.needs_review for row in scored_rows[4:]) <= 3
    )


def test_spike_within_seasonal_range_is_flagged_as_regional_departure(spark):
    reports = generate_correlated_reports(8)
    coldest_idx = min(range(240), key=lambda n: reports[n]["screen_temperature"])
    reports[coldest_idx]["screen_temperature"] += 6
    scored_df = anomalies.score_reports(make_observations(spark, reports))
    invalid_rows = [
        (len(reports) - 2, None, "no_site"),
        (len(reports) - 1, None, "bad_hour"),
    ]
    flagged_df = scored_df.where("needs_review").select(
        "row_id", "oddest_measure", "reason"
    )
    assert_same_rows(
        flagged_df, [(coldest_idx, "regional_departure", None), *invalid_rows]
    )
    assert scored_df.count() == len(reports)


def test_gusts_weather_codes_and_directions_are_scored(spark):
    rng, (snow, rain) = random.Random(9), (24, 12)
    reports = generate_correlated_reports(9)[:-4]
    for row in reports:
        row["significant_weather_code"] = (
            snow if row["screen_temperature"] < 7 else rain
        )
        row["wind_direction"] = rng.choice([15, 0, 0, 0, 1])
        row["wind_gust"] = (
            rng.randint(25, 45)
            if row["forecast_site_code"] and rng.random() < 0.1
            else None
        )
    warmest_idx = max(
        range(len(reports)), key=lambda n: reports[n]["screen_temperature"]
    )
    # Site 0 has never reported a gust before.
    injected_faults = {
        5: ("wind_gust", 190),
        300: ("wind_gust", 900),
        600: ("wind_direction", 8),
    }
    injected_faults[warmest_idx] = ("significant_weather_code", snow)
    for row_id, (measure, value) in injected_faults.items():
        reports[row_id][measure] = value

    scored_pdf = (
        anomalies.score_reports(make_observations(spark, reports))
        .toPandas()
        .set_index("row_id")
    )
    assert [scored_pdf.oddest_measure[row_id] for row_id in injected_faults] == [
        measure for measure, _ in injected_faults.values()
    ]
    assert (
        scored_pdf.needs_review[[5, 300, warmest_idx]].all()
        and scored_pdf.needs_review.sum() <= 10
    )


def test_high_volume_biased_site_does_not_dominate_baseline(spark):
    clean_reports = generate_correlated_reports(10)[:-4]
    biased_reports = [
        row | {SITE: 50, TEMPERATURE: row[TEMPERATURE] + 18}
        for row in clean_reports[:240]
    ]
    scored_pdf = anomalies.score_reports(
        make_observations(spark, clean_reports + 30 * biased_reports)
    ).toPandas()
    flag_rates = scored_pdf.groupby("forecast_site_code").needs_review.mean()
    assert flag_rates[50] > 0.95 and flag_rates.drop(50).max() < 0.01


def test_homogenization_converges_when_every_site_has_breakpoints(spark):
    rng = random.Random(11)
    weather = [10 * math.sin(day / 50) + rng.gauss(0, 3) for day in range(240)]
    level_shifts = {
        str(site): {
            start + rng.randrange(10): rng.choice([-1, 1]) * rng.uniform(1.5, 4)
            for start in rng.sample(range(20, 220, 25), rng.randint(1, 3))
        }
        for site in range(100)
    }
    values = [
        (
            "L",
            site,
            day,
            weather[day]
            + rng.gauss(0, 0.5)
            + sum(size * (day >= start) for start, size in site_shifts.items()),
        )
        for site, site_shifts in level_shifts.items()
        for day in range(240)
    ]
    site_rows = [
        {"site_id": site, "latitude": 50 + rng.random(), "longitude": rng.random()}
        for site in level_shifts
    ]
    break_rows = (
        homogenize(
            create_daily_aggregate_df(spark, values),
            make_dataframe(spark, site_rows, SITE_DIMENSION),
        )
        .where("is_break")
        .collect()
    )

    detected_breaks = [
        (row.fk_site_id, (row.observation_date - FIRST_DAY).days) for row in break_rows
    ]
    true_positives = {
        (site, start)
        for site, day in detected_breaks
        for start in level_shifts[site]
        if abs(start - day) <= 3
    }
    assert len(true_positives) >= 0.95 * max(
        len(detected_breaks), sum(map(len, level_shifts.values()))
    )


def test_homogenization_corrects_injected_shifts_and_leaves_clean_sites_unchanged(
    spark,
):
    rng = random.Random(7)
    weather = [10 * math.sin(day / 50) + rng.gauss(0, 3) for day in range(240)]
    level_shifts = {"0": {80: 2.0, 170: -3.0}, "1": {120: -1.5}, "unplaced": {100: 5.0}}
    site_ids = [*map(str, range(10)), "unplaced"]

    def simulate_error(site, day):
        noise = rng.gauss(0, 0.4) + 15 * (rng.random() < 0.01)
        return noise + sum(
            size for start, size in level_shifts.get(site, {}).items() if day >= start
        )

    values = [
        ("L", site, day, weather[day] + offset + simulate_error(site, day))
        for offset, site in enumerate(site_ids)
        for day in range(240)
        if rng.random() < 0.95
    ]
    edge_cases = [values[0], ("L", "0", 300, NAN), ("L", "brief", 5, 1.0)]
    values += [
        ("M", "remote", day, weather[day] + 5 * (day >= 100)) for day in range(240)
    ]
    sites_with_coords = [*site_ids[:10], "brief"]
    site_rows = [
        {"site_id": site, "latitude": 50 + n / 10, "longitude": 0.0}
        for n, site in enumerate(sites_with_coords)
    ]
    rows = sorted(
        homogenize(
            create_daily_aggregate_df(spark, values + edge_cases),
            make_dataframe(spark, site_rows * 2, SITE_DIMENSION),
        ).collect()
    )

    assert len(rows) == len(values) + 1
    detected_breaks = [
        (row.fk_site_id, (row.observation_date - FIRST_DAY).days)
        for row in rows
        if row.is_break
    ]
    assert detected_breaks == [
        (site, pytest.approx(day, abs=3))
        for site in level_shifts
        for day in level_shifts[site]
    ]
    first_adjustments = {row.fk_site_id: row.adjustment for row in reversed(rows)}
    total_shifts = {
        site: sum(level_shifts.get(site, {}).values())
        for site in (*site_ids, "brief", "remote")
    }
    assert first_adjustments == pytest.approx(total_shifts, abs=0.25)
    assert all(row.adjusted_temp == row.avg_temp + row.adjustment for row in rows)
