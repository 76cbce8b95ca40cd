import datetime

import pytest

from stationmart.schemas import CSV_FIELDS, CSV_HEADER, OBSERVATIONS
from stationmart.sources.csv_folder import read_batch_lines
from stationmart.sources.csv_lines import filter_valid_lines, parse_and_materialize
from stationmart.warehouse.cleaning import Adjacency, clean
from tests.support import (
    assert_same_rows,
    collect_column,
    make_observations,
    make_report,
)

# One site's readings for the hours 0 to 23 of a winter day.
WINTER_DAY_TEMPERATURES = [2.1, 1.2, 1.3, 2.7, 3.4, 2.5, 3.2, 3.8, 5.6, 6.7, 7.0, 7.9]
WINTER_DAY_TEMPERATURES += [7.0, 7.9, 6.4, 5.9, 5.4, 5.5, 5.5, 4.9, 4.4, 4.6, 5.6, 5.7]
NULL_COUNTRY_OVERRIDES = {7: {"country": None}, 17: {"country": None}}


def collect_cleaned_temperatures(spark, reports, **adjacency_options):
    return collect_column(
        clean(make_observations(spark, reports), Adjacency(**adjacency_options)),
        "screen_temperature",
    )


@pytest.mark.parametrize(
    ("damage", "at_eleven", "day_mean"),
    [
        ({}, 7.9, 6.644444444),
        (NULL_COUNTRY_OVERRIDES, 7.9, 6.644444444),
        (
            NULL_COUNTRY_OVERRIDES | {11: {"screen_temperature": -99.0}},
            7.0,
            6.544444444,
        ),
    ],
)
def test_cleans_full_day_from_csv(folder, tmp_path, damage, at_eleven, day_mean):
    def make_other_measures(hour):
        wind = {
            "wind_direction": hour % 16,
            "wind_speed": hour + 1,
            "wind_gust": None if hour % 5 else hour + 30,
        }
        return wind | {
            "visibility": 1000 * hour,
            "pressure": 990 + hour,
            "significant_weather_code": hour + 2,
        }

    reports = [
        make_report(3002, hour, temp, **make_other_measures(hour))
        | damage.get(hour, {})
        for hour, temp in enumerate(WINTER_DAY_TEMPERATURES)
    ]
    lines = (
        ",".join(
            "" if row[name] is None else str(row[name]) for name in CSV_FIELDS.names
        )
        for row in reports
    )
    (tmp_path / "weather.20240201.csv").write_text(
        "\n".join([CSV_HEADER, *lines]), "utf-8-sig"
    )
    parsed_df = filter_valid_lines(
        parse_and_materialize(read_batch_lines(folder, ["20240201"]))
    )
    cleaned_df = clean(parsed_df.select(*OBSERVATIONS.names)).drop("row_id", "dt")

    expected = []
    for hour, value in enumerate(WINTER_DAY_TEMPERATURES):
        row = make_report(
            3002,
            f"{hour:02d}:00",
            at_eleven if hour == 11 else value,
            **make_other_measures(hour),
        )
        row |= {"observation_date": datetime.date(2024, 2, 1), "site_name": "HILL"}
        period_stats = ("D", day_mean, 9) if 8 <= hour <= 16 else ("N", 3.76, 15)
        expected.append((*(row[name] for name in CSV_FIELDS.names), *period_stats))
    assert cleaned_df.columns == [
        *CSV_FIELDS.names,
        "day_night",
        "avg_temp",
        "count_temp",
    ]
    assert_same_rows(cleaned_df, expected)


def test_imputes_only_single_row_gaps_regardless_of_time_to_neighbors(spark):
    values = [None, 10.0, -99.0, 20.0, float("nan"), None, 5.0, None]
    reports = [
        make_report(1, hour, value)
        for hour, value in zip([0, 1, 2, 9, 10, 11, 12, 13], values)
    ]
    assert collect_cleaned_temperatures(spark, reports) == [
        None,
        10.0,
        15.0,
        20.0,
        None,
        None,
        5.0,
        None,
    ]


@pytest.mark.parametrize(("across_sites", "filled"), [(True, 15.0), (False, None)])
def test_across_sites_controls_imputation_from_previous_site(
    spark, across_sites, filled
):
    reports = [
        make_report(9, 23, 10.0),
        make_report(10, 0, None),
        make_report(10, 1, 20.0),
    ]
    assert collect_cleaned_temperatures(spark, reports, across_sites=across_sites) == [
        10.0,
        filled,
        20.0,
    ]


def test_does_not_impute_across_batches(spark):
    reports = [
        make_report(1, 1, 10.0),
        make_report(1, 2, None),
        make_report(1, 3, 20.0, dt="20240301", country=None),
    ]
    cleaned_df = clean(make_observations(spark, reports))
    assert collect_column(cleaned_df, "screen_temperature") == [10.0, None, 20.0]
    assert collect_column(cleaned_df, "country") == ["LAND", "LAND", None]


@pytest.mark.parametrize(("repeats_by_value", "filled"), [(False, 6.0), (True, 2.0)])
def test_duplicate_sort_order_determines_imputation_neighbors(
    spark, repeats_by_value, filled
):
    reports = [
        make_report(1, 1, 0.0),
        make_report(1, 2, 8.0),
        make_report(1, 2, None),
        make_report(1, 2, 4.0),
    ]
    assert (
        collect_cleaned_temperatures(spark, reports, repeats_by_value=repeats_by_value)[
            2
        ]
        == filled
    )


def test_missing_readings_count_as_zero_unless_all_are_missing(spark):
    reports = [
        make_report(1, 8, 9.0),
        make_report(1, 9, None),
        make_report(1, 10, None),
        make_report(1, 20, None),
    ]
    means_df = clean(make_observations(spark, reports)).select(
        "day_night", "avg_temp", "count_temp"
    )
    assert_same_rows(means_df, [("D", 3.0, 1)] * 3 + [("N", None, 0)])


def test_country_imputation_breaks_ties_alphabetically_and_preserves_existing_values(
    spark,
):
    locations = [
        ("Border", "B"),
        ("Border", "A"),
        ("Border", None),
        ("Sea", None),
        (None, "A"),
        (None, None),
    ]
    reports = [
        make_report(1, 1, 1.0, region=region, country=country)
        for region, country in locations
    ]
    assert collect_column(clean(make_observations(spark, reports)), "country") == [
        "B",
        "A",
        "A",
        None,
        "A",
        None,
    ]


def test_imputation_ignores_invalid_reports_and_preserves_non_temperature_sentinels(
    spark,
):
    reports = [
        make_report(1, 22, 2.0, pressure=-99),
        make_report(1, 23, None),
        make_report(1, 24, 50.0),
        make_report(2, 0, 4.0),
    ]
    cleaned_df = clean(make_observations(spark, reports)).select(
        "row_id", "screen_temperature", "pressure"
    )
    assert_same_rows(cleaned_df, [(0, 2.0, -99), (1, 3.0, None), (3, 4.0, None)])
