import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationmart.functions import keys, measures, readings, sphere, times
from stationmart.schemas import DOUBLE, HOURLY_READINGS, INT, STRING, schema
from tests.awkward_tables import decimal_md5
from tests.support import make_dataframe, create_isolated_session


def apply(spark, column_fn, data_type, values):
    df = make_dataframe(
        spark, ({"value": value} for value in values), schema(value=data_type)
    )
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_md5_decimal_matches_integer_digest(spark):
    inputs = ["", "Ærø 📡", *map(str, range(5000))]
    expected = list(map(decimal_md5, inputs))
    assert {len(key) for key in expected} >= {36, 37, 38, 39}
    assert apply(spark, keys.md5_decimal, STRING, [*inputs, None]) == [*expected, None]


def test_separator_prevents_surrogate_key_collision(spark):
    def compute_key(region, country, **options):
        return (
            spark.range(1)
            .select(keys.surrogate_key(F.lit(region), F.lit(country), **options))
            .first()[0]
        )

    assert compute_key("AB", "C") == compute_key("A", "BC") == decimal_md5("ABC")
    assert compute_key("AB", "C", separator="|") == decimal_md5("AB|C")
    assert compute_key("AB", None) is None


def test_trimmed_name_truncates_by_site_code_suffix_length(spark):
    names = [
        "HILL (3002)",
        "HILL [3002]",
        "LONG MEADOW",
        "📡📡 (3002)",
        "HILL",
        "",
        None,
    ]
    trimmed = apply(
        spark, lambda name: keys.trimmed_name(name, F.lit(3002)), STRING, names
    )
    assert trimmed == ["HILL", "HILL", "LONG", "📡📡", "", "", None]


def test_report_date_parses_only_valid_dates_in_expected_format(spark):
    valid_inputs = [
        "2024-02-29T00:00:00",
        "0001-01-01 anything",
        "9999-12-31\n\n\n\n\n\n\n\n📡",
    ]
    invalid_inputs = [
        "2023-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2024-2-29 T00:00:00",
        "2024-02-29",
        valid_inputs[0] + "\n",
        "",
        None,
    ]
    expected_dates = [datetime.date(2024, 2, 29), datetime.date.min, datetime.date.max]
    assert apply(
        spark, times.report_date, STRING, valid_inputs + invalid_inputs
    ) == expected_dates + [None] * len(invalid_inputs)


def test_daytime_bounds_are_inclusive(spark):
    assert apply(spark, times.day_night, INT, [0, 7, 8, 16, 17, 23]) == list("NNDDNN")


def test_hour_labels(spark):
    assert apply(spark, times.hour_label, INT, [0, 9, 23]) == [
        "00:00",
        "09:00",
        "23:00",
    ]


@pytest.mark.parametrize("hour", [-1, 24, None])
def test_hour_label_raises_on_invalid_hour(spark, hour):
    with pytest.raises(PySparkException, match="Not an hour"):
        apply(spark, times.hour_label, INT, [hour])


def test_timestamps_ignore_dst_in_session_time_zone(spark):
    london_spark = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Europe/London"}
    )
    dst_start_date = F.lit("2024-03-31").cast("date")
    timestamps = apply(
        london_spark,
        lambda hour: times.hour_timestamp(times.epoch_hour(dst_start_date, hour)),
        INT,
        [0, 1, 2],
    )
    assert timestamps == [datetime.datetime(2024, 3, 31, hour) for hour in (0, 1, 2)]


def test_sentinel_and_nan_become_null(spark):
    values = [-99.0, float("nan"), None, -98.9, 0.0]
    assert apply(spark, measures.measured, DOUBLE, values) == [
        None,
        None,
        None,
        -98.9,
        0.0,
    ]


def test_readings_serialize_to_sorted_json_object(spark):
    pairs = [
        ("09:00", 1.0),
        (None, 2.0),
        ("08:00", 12.0),
        ("10:00", float("nan")),
        ("09:00", None),
    ]
    entries = [{"hour_label": label, "reading": reading} for label, reading in pairs]
    json_strings = apply(
        spark, readings.readings_to_json, HOURLY_READINGS, [entries, []]
    )
    assert json_strings == ['{"08:00":12.0,"09:00":null,"10:00":null}', "{}"]


@pytest.mark.parametrize(
    ("one", "other", "km"),
    [
        ((0, 179.5), (0, -179.5), 111.194927),
        ((90, 0), (90, 77), 0.0),
        ((0, 0), (0, 180), 20015.086796),
    ],
)
def test_great_circle_distance(spark, one, other, km):
    unit_vectors = (
        sphere.unit_vector(*map(F.lit, position)) for position in (one, other)
    )
    assert spark.range(1).select(sphere.distance_km(*unit_vectors)).first()[0] == km
