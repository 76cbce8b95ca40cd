"""Daily temperature maps, built by interpolating site values onto a regular grid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.series import SITE_KEY, daily_series
from stationmart.functions.sphere import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_position,
    unit_vector,
)
from stationmart.operators.grouping import last_per_group
from stationmart.schemas import DAY
from stationmart.sources.scratch import materialize

# Clamp distances to this minimum so that a site exactly on a grid point does not get an infinite weight.
MIN_DISTANCE_KM = 1.0
_POSITION_COLUMNS = ["latitude", "longitude"]


def temperature_grid(
    daily: DataFrame, sites: DataFrame, cells_per_deg: int = 2, radius_km: float = 100.0
) -> DataFrame:
    """Interpolate daytime means per date and grid point from sites within `radius_km`, weighted by 1 / distance^2.

    Nearby grid points are computed once per site, and daily values are partially aggregated into them before the
    shuffle. The dimension has no effective dates, so a relocated site uses its northernmost position.
    """
    valid_sites = sites.filter(
        is_valid_position(*map(F.col, _POSITION_COLUMNS))
    ).withColumnRenamed("site_id", SITE_KEY)
    positions = last_per_group(
        valid_sites, [SITE_KEY], _POSITION_COLUMNS, _POSITION_COLUMNS
    )
    nearby_points = materialize(
        positions.select(
            SITE_KEY,
            _grid_points_within_radius(cells_per_deg, radius_km).alias("points"),
        ),
        "reach",
    )
    weight = F.pow(F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)), -2)
    return (
        daily_series(daily)
        .join(nearby_points, SITE_KEY)
        .select(DAY, "avg_temp", F.inline("points"))
        .groupBy(DAY, "grid_latitude", "grid_longitude")
        .agg(
            F.count("*").alias("n_sites"),
            F.min("distance_km").alias("nearest_km"),
            (F.sum(weight * F.col("avg_temp")) / F.sum(weight)).alias("grid_temp"),
        )
    )


def _grid_points_within_radius(cells_per_deg: int, radius_km: float) -> Column:
    """Return an array of the grid points within `radius_km` of the row's position.

    The bounding box widens towards the poles and spans all longitudes when it contains a pole.
    """
    latitude, longitude = map(F.col, _POSITION_COLUMNS)
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    half_grid_width = 180 * cells_per_deg
    sin_lon_delta = F.try_divide(
        F.lit(math.sin(math.radians(radius_deg))), F.cos(F.radians(latitude))
    )
    lon_delta = F.when(
        F.abs(latitude) + radius_deg < 90 - 1e-6, F.degrees(F.asin(sin_lon_delta))
    ).otherwise(180.0)

    def get_grid_indices(center: Column, delta: Column | float) -> Column:
        return F.sequence(
            F.floor((center - delta) * cells_per_deg),
            F.ceil((center + delta) * cells_per_deg),
        )

    def make_point(row: Column, column: Column) -> Column:
        grid_lat = row / cells_per_deg
        grid_lon = column / cells_per_deg
        distance = distance_km(
            unit_vector(latitude, longitude), unit_vector(grid_lat, grid_lon)
        )
        return F.struct(
            grid_lat.alias("grid_latitude"),
            grid_lon.alias("grid_longitude"),
            distance.alias("distance_km"),
        )

    def wrap_lon_index(column: Column) -> Column:
        return (
            F.pmod(column + half_grid_width, F.lit(2 * half_grid_width))
            - half_grid_width
        )

    rows = F.filter(
        get_grid_indices(latitude, radius_deg),
        lambda row: 2 * F.abs(row) <= half_grid_width,
    )
    columns = F.array_distinct(
        F.transform(get_grid_indices(longitude, lon_delta), wrap_lon_index)
    )
    candidates = F.flatten(
        F.transform(
            rows,
            lambda row: F.transform(columns, lambda column: make_point(row, column)),
        )
    )
    return F.filter(candidates, lambda candidate: candidate.distance_km <= radius_km)
