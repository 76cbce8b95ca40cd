"""Single-linkage clustering of locations with a distance threshold."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.functions import sphere
from stationmart.operators.components import connected_components
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.operators.nearest import nearest
from stationmart.sources.scratch import materialize

# A cube ID encodes the three grid coordinates as digits in this base.
_CUBE_ID_BASE = 2**21
MIN_RADIUS_KM, MAX_RADIUS_KM = 0.02, 1000.0


def group_by_proximity(locations: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Group locations that are connected by hops of at most `radius_km`.

    Returns each `key` with its `group_code` (the smallest key in the group) and `group_size`.

    Space is divided into cubes small enough that all locations in a cube are linked without pairwise comparison.
    Edges are then found between nearby cubes, and the groups are the connected components of that much smaller graph.
    """
    if not MIN_RADIUS_KM <= radius_km <= MAX_RADIUS_KM:
        raise ValueError(
            f"The radius must be between {MIN_RADIUS_KM} and {MAX_RADIUS_KM} km"
        )
    points = locations.withColumn(
        "point", sphere.unit_vector(F.col("latitude"), F.col("longitude"))
    )
    points = materialize(
        points.withColumn("cube", _cube_for_point(F.col("point"), radius_km)), "places"
    )

    components = connected_components(_find_linked_cubes(points, key, radius_km))
    members = lookup_join(
        points, components.withColumnRenamed("node", "cube"), ["cube"], "left"
    )
    members = members.select(key, F.coalesce("component", "cube").alias("group"))
    groups = members.groupBy("group").agg(
        F.min(key).alias("group_code"), F.count("*").alias("group_size")
    )
    return materialize_and_join(members, groups, ["group"]).drop("group")


def _cube_for_point(point: Column, radius_km: float) -> Column:
    """Return the ID of the cube containing `point`.

    A cube's diagonal is slightly less than the radius, so linked locations are at most two cubes apart.
    """
    side_length = 0.99 * radius_km / sphere.EARTH_RADIUS_KM / math.sqrt(3)
    return _encode_cube_id(
        *(F.floor(point[axis] / side_length) for axis in sphere.AXES)
    )


def _encode_cube_id(x, y, z):
    return (x * _CUBE_ID_BASE + y) * _CUBE_ID_BASE + z


def _find_linked_cubes(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return the cube pairs (`a`, `b`) where a point in `a` is within `radius_km` of a point in `b`."""
    cubes = points.groupBy("cube").agg(
        sphere.bounding_box(F.col("point")).alias("box"),
        F.min_by("point", key).alias("point"),
    )
    cubes = materialize(cubes, "cubes")
    id_offsets = [
        id_offset
        for offset in product(range(-2, 3), repeat=3)
        if (id_offset := _encode_cube_id(*offset)) > 0
    ]
    neighbors = cubes.select(
        F.col("cube").alias("a"), F.explode(F.lit(id_offsets)).alias("step")
    )
    occupied = lookup_join(
        neighbors.withColumn("b", F.col("a") + F.col("step")),
        cubes.toDF("b", "box_b", "point_b"),
        ["b"],
    )
    candidates = (
        occupied.join(cubes.toDF("a", "box_a", "point_a"), "a")
        .filter(sphere.min_box_distance_km(F.col("box_a"), F.col("box_b")) <= radius_km)
        .select(
            "a",
            "b",
            (sphere.distance_km(F.col("point_a"), F.col("point_b")) <= radius_km).alias(
                "sure"
            ),
        )
    )
    candidates = materialize(candidates, "cube-pairs")
    linked = candidates.filter("sure").drop("sure")
    unresolved = candidates.filter("not sure").drop("sure")
    if unresolved.isEmpty():
        return linked

    # The representative points were inconclusive for these pairs, so find the nearest point in `b` for each one in `a`.
    unique_points = points.groupBy("cube", "latitude", "longitude").agg(
        F.min(key).alias("place")
    )
    origins = lookup_join(
        unique_points.withColumns(
            {"a": F.col("cube"), "origin": F.struct("cube", "place")}
        ),
        unresolved,
        ["a"],
    )
    targets = unique_points.withColumnsRenamed({"cube": "b", "place": "target"}).join(
        unresolved, "b", "left_semi"
    )
    matches = nearest(origins, targets, 1, scope=["b"]).filter(
        F.col("distance_km") <= radius_km
    )
    return linked.unionByName(
        matches.select(F.col("origin.cube").alias("a"), "b").distinct()
    )
