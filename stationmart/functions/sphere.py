"""Great-circle distance expressions.

Distance bounds use bounding boxes of 3D unit vectors, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Exceeds the floating-point error of a unit-sphere chord length, but is far below a millimetre on Earth.
_CHORD_TOLERANCE = 1e-13


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def unit_vector(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an (x, y, z) struct on the unit sphere."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def distance_km(point: Column, other: Column) -> Column:
    """Return the great-circle distance between two unit vectors, rounded to six decimal places."""
    return _chord_to_arc_km(
        _euclidean_norm([point[axis] - other[axis] for axis in AXES])
    )


def point_box(point: Column) -> Column:
    """Return the degenerate bounding box of a single unit vector."""
    return _box([point[axis] for axis in AXES], [point[axis] for axis in AXES])


def bounding_box(point: Column) -> Column:
    """Aggregate a group's unit vectors into their axis-aligned bounding box."""
    return _box(
        [F.min(point[axis]) for axis in AXES], [F.max(point[axis]) for axis in AXES]
    )


def min_box_distance_km(box: Column, other: Column) -> Column:
    """Return a lower bound on `distance_km` between any point in `box` and any point in `other`."""
    gaps = [
        F.greatest(
            box[f"low_{axis}"] - other[f"high_{axis}"],
            other[f"low_{axis}"] - box[f"high_{axis}"],
            F.lit(0.0),
        )
        for axis in AXES
    ]
    return _chord_to_arc_km(
        F.greatest(_euclidean_norm(gaps) - _CHORD_TOLERANCE, F.lit(0.0))
    )


def max_box_distance_km(point: Column, box: Column) -> Column:
    """Return an upper bound on `distance_km` between `point` and any point in `box`."""
    max_deltas = [
        F.greatest(point[axis] - box[f"low_{axis}"], box[f"high_{axis}"] - point[axis])
        for axis in AXES
    ]
    return _chord_to_arc_km(_euclidean_norm(max_deltas) + _CHORD_TOLERANCE)


def _box(low: list[Column], high: list[Column]) -> Column:
    field_names = (f"{bound}_{axis}" for bound in ("low", "high") for axis in AXES)
    return F.struct(
        *(value.alias(name) for name, value in zip(field_names, low + high))
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _chord_to_arc_km(chord: Column) -> Column:
    return (
        F.rint(2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))) * 1e6) / 1e6
    )
