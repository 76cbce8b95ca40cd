import pytest

from stationmart.schemas import GEO_DIMENSION, LONG, SITE_DIMENSION, STRING, schema
from stationmart.warehouse.dimensions import attach_key
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture(scope="module")
def tables(spark):
    geo_rows = [{"region": "North", "country": "LAND", "location_id": "11"}]
    site_rows = [
        {"forecast_site_code": 1, "site_name": name, "site_id": "22"}
        for name in ("OLD", "NEW")
    ]
    return {
        "geo_location": make_dataframe(spark, geo_rows, GEO_DIMENSION),
        "site": make_dataframe(spark, site_rows, SITE_DIMENSION),
    }


@pytest.fixture(scope="module")
def rows(spark):
    values = [(1, "North", "LAND"), (2, "north", "LAND"), (None, "North", None)]
    input_schema = schema(station=LONG, area=STRING, nation=STRING)
    return make_dataframe(
        spark, (dict(zip(input_schema.names, row)) for row in values), input_schema
    )


def test_attach_key_uses_column_mapping_and_custom_key_name(rows, tables):
    keyed_df = attach_key(
        rows,
        tables,
        "geo_location",
        columns={"region": "area", "country": "nation"},
        key_name="place",
    )
    assert keyed_df.columns == ["station", "area", "nation", "place"]
    assert_same_rows(
        keyed_df.select("station", "place"), [(1, "11"), (2, None), (None, None)]
    )


def test_duplicate_natural_key_causes_join_fan_out(rows, tables):
    keyed_df = attach_key(
        rows, tables, "site", columns={"forecast_site_code": "station"}
    )
    expected = [(1, "OLD", "22"), (1, "NEW", "22"), (2, None, None), (None, None, None)]
    assert_same_rows(keyed_df.select("station", "site_name", "fk_site_id"), expected)


def test_require_unique_rejects_duplicate_natural_key(rows, tables):
    with pytest.raises(ValueError, match="several rows"):
        attach_key(
            rows,
            tables,
            "site",
            columns={"forecast_site_code": "station"},
            require_unique=True,
        )


def test_unknown_dimension_raises(rows, tables):
    with pytest.raises(ValueError, match="Unknown dimension 'sensor'"):
        attach_key(rows, tables, "sensor")


@pytest.mark.parametrize(
    "columns", [None, {}, {"region": "area"}, {"region": "area", "country": "absent"}]
)
def test_column_mapping_must_cover_natural_key(rows, tables, columns):
    with pytest.raises(ValueError, match="country"):
        attach_key(rows, tables, "geo_location", columns=columns)
