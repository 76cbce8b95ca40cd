"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationmart.schemas import OBSERVATIONS
from stationmart.sources.tables import INPUT_SCHEMAS
from stationmart.warehouse.dimensions import GEO, SITES
from stationmart.warehouse.store import StarStore


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table in `data_dir` loaded under its own name."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own config, so other tests are unaffected."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_report(
    site: int | None,
    hour: int | None,
    temperature: float | None,
    day: str = "2024-02-01",
    **overrides,
) -> dict:
    """Build a raw report with valid defaults in the monthly batch for `day`, then apply `overrides`."""
    return {
        "dt": day[:4] + day[5:7] + "01",
        "forecast_site_code": site,
        "observation_time": hour,
        "observation_date": f"{day}T00:00:00",
        "screen_temperature": temperature,
        "site_name": f"HILL ({site})",
        "latitude": 50.0,
        "longitude": -3.0,
        "region": "North",
        "country": "LAND",
    } | overrides


def make_observations(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Build an observations DataFrame, defaulting each report's `row_id` to its position in the input."""
    return make_dataframe(
        spark, ({"row_id": n} | row for n, row in enumerate(reports)), OBSERVATIONS
    )


def collect_column(result: DataFrame, column: str, order_by: str = "row_id") -> list:
    return [
        row[column] for row in sorted(result.collect(), key=lambda row: row[order_by])
    ]


def rows_of(result: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as a sorted list of tuples, converting nested lists and structs to tuples."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_sort_key)


def collect_store_rows(store: StarStore) -> list[list[tuple]]:
    tables = (
        store.dimension(GEO),
        store.dimension(SITES),
        store.facts(),
        store.daily(),
        store.quarantine.read(),
    )
    return list(map(rows_of, tables))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and with a float tolerance of 1e-9."""
    actual, expected = rows_of(actual), rows_of(expected)
    first_mismatch = next(
        (pair for pair in zip(actual, expected) if not _approx_equal(*pair)), None
    )
    assert first_mismatch is None
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (2, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value + math.pi * 1e-8, 6))
    return (0, 0) if value is None else (2, value)


def _approx_equal(one, other) -> bool:
    if one == other:
        return True
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_approx_equal, one, other))
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return False
