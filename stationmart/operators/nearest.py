"""Exact k-nearest-neighbor search on the globe, implemented as a short chain of equi-joins.

Targets are indexed in a hierarchical latitude-longitude grid. The smallest cell that contains an origin and
enough targets bounds that origin's search radius. The search starts at the coarsest level. At each level, it
joins the remaining candidate cells to their children and prunes those that are outside the radius or cannot
improve on the k-th best target so far. Each origin therefore visits a few dozen cells per level, however far
away its neighbors are, and dense cells are subdivided instead of being compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.functions import sphere
from stationmart.operators.lookup import lookup_join, salted_join
from stationmart.sources.scratch import materialize

# A cell has 4 x 4 children. Cells at the finest level are small enough to be treated as a single location.
BITS_PER_LEVEL = 2
FINEST_LEVEL = 25
# Approximate maximum number of rows that a cell expands to in one join.
FAN_OUT = 32
# Levels with at most this many cells are broadcast. A cell takes about 200 bytes.
MAX_BROADCAST_CELLS = 100_000


def nearest(
    origins: DataFrame, targets: DataFrame, k: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` nearest targets for each origin, breaking ties by the smaller `target`.

    `origins` has the columns `origin`, `latitude` and `longitude`, and `targets` has `target`, `latitude`
    and `longitude`. If `scope` is given, origins only match targets with equal values in those columns. Returns
    `scope`, `origin`, `rank` (1-based), `target` and `distance_km`.
    """
    points = materialize(_eligible_points(targets, k, scope), "points")
    n_cells, levels = _plan_search_levels(points, scope)
    cells = materialize(_summarize_cells(points, scope, levels), "cells")

    distance_window = Window.partitionBy(*scope, "origin").orderBy(
        "distance_km", "target"
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_best = F.nth_value(F.struct("distance_km", "target"), k).over(full_window)
    distance = sphere.distance_km(F.col("here"), F.col("point"))
    min_distance = sphere.min_box_distance_km(
        sphere.point_box(F.col("here")), F.col("box")
    )
    lower_bound = F.struct(F.col("closest").alias("distance_km"), "target")

    frontier = _build_initial_frontier(origins, cells, k, scope, levels)
    for level in levels[1:]:
        frontier = (
            _join_children(
                frontier, cells.filter(F.col("level") == level), scope, n_cells[level]
            )
            .withColumns({"closest": min_distance, "distance_km": distance})
            .filter(F.col("closest") <= F.col("reach"))
            .withColumn("to_beat", kth_best)
            .filter(F.col("to_beat").isNull() | (lower_bound <= F.col("to_beat")))
            .select(*scope, "origin", "here", "reach", F.col("cell").alias("parent"))
        )
    leaves = points.withColumn("parent", _cell_at_level(F.lit(levels[-1])))
    return (
        _join_children(frontier, leaves, scope, k * n_cells.get(FINEST_LEVEL, 0))
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= F.col("reach"))
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
        .select(*scope, "origin", "rank", "target", "distance_km")
    )


def find_nearest_neighbors(
    locations: DataFrame, key: str, k: int, among: DataFrame | None = None
) -> DataFrame:
    """Find each location's `k` nearest neighbors in `among` (default: `locations`), excluding itself.

    Returns `key`, `neighbor_rank`, `neighbor` and `distance_km`.
    """
    targets = (locations if among is None else among).withColumnRenamed(key, "target")
    candidates = nearest(locations.withColumnRenamed(key, "origin"), targets, k + 1)
    rank = F.row_number().over(
        Window.partitionBy("origin").orderBy("distance_km", "target")
    )
    return (
        candidates.filter(F.col("origin") != F.col("target"))
        .withColumn("neighbor_rank", rank)
        .filter(F.col("neighbor_rank") <= k)
        .select(
            F.col("origin").alias(key),
            "neighbor_rank",
            F.col("target").alias("neighbor"),
            "distance_km",
        )
    )


def _with_grid_location(locations: DataFrame, *keys: str) -> DataFrame:
    """Return `keys` with each location's unit vector (`point`) and finest-level grid cell (`spot`).

    The grid spans 512 degrees, so level 0 is a single cell.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cells_per_degree = 2.0 ** (BITS_PER_LEVEL * FINEST_LEVEL) / 512
    north = F.floor((latitude + 90) * cells_per_degree)
    east = F.floor((longitude + 180) * cells_per_degree)
    cell = F.struct(north.alias("north"), east.alias("east"))
    return locations.select(
        *keys,
        sphere.unit_vector(latitude, longitude).alias("point"),
        cell.alias("spot"),
    )


def _cell_at_level(level: Column) -> Column:
    """Return the grid cell at `level` that contains the row's `spot`."""
    shift = (FINEST_LEVEL - level) * BITS_PER_LEVEL
    return F.struct(
        *(
            F.call_function("shiftright", f"spot.{axis}", shift).alias(axis)
            for axis in ("north", "east")
        )
    )


def _eligible_points(targets: DataFrame, k: int, scope: Sequence[str]) -> DataFrame:
    """Keep the `k` smallest target keys per finest-level cell, since the rest can never be among the `k` nearest."""
    rank = F.row_number().over(Window.partitionBy(*scope, "spot").orderBy("target"))
    return (
        _with_grid_location(targets, *scope, "target")
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .drop("place")
    )


def _plan_search_levels(
    points: DataFrame, scope: Sequence[str]
) -> tuple[dict[int, int], list[int]]:
    """Return the number of occupied cells per level and the levels to search.

    The search runs from level 0 to the first with at most `FAN_OUT` points per cell, skipping those that add few cells.
    """
    stats_df = (
        points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
        .groupBy("level", *scope, _cell_at_level(F.col("level")))
        .count()
        .groupBy("level")
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
    )
    level_stats = sorted(stats_df.collect())
    last_level = next(
        (row.level for row in level_stats if row.fullest <= FAN_OUT),
        len(level_stats) - 1,
    )
    n_cells = {row.level: row.cells for row in level_stats}
    levels = [0]
    for level in range(1, last_level + 1):
        if level == last_level or n_cells[level + 1] - n_cells[levels[-1]] > FAN_OUT:
            levels.append(level)
    return n_cells, levels


def _summarize_cells(
    points: DataFrame, scope: Sequence[str], levels: list[int]
) -> DataFrame:
    """Return each occupied cell in `levels` with its bounding box and its smallest target as a representative."""
    level_pairs = F.arrays_zip(F.lit(levels), F.lit([0, *levels[:-1]]))
    points_by_level = points.select(
        "*", F.inline(level_pairs).alias("level", "level_above")
    )
    cell = _cell_at_level(F.col("level")).alias("cell")
    parent = _cell_at_level(F.col("level_above")).alias("parent")
    return points_by_level.groupBy(*scope, "level", parent, cell).agg(
        F.count("*").alias("n_targets"),
        sphere.bounding_box(F.col("point")).alias("box"),
        F.min("target").alias("target"),
        F.min_by("point", "target").alias("point"),
    )


def _build_initial_frontier(
    origins: DataFrame,
    cells: DataFrame,
    k: int,
    scope: Sequence[str],
    levels: list[int],
) -> DataFrame:
    """Pair each origin with the root cell and a search radius (`reach`) that covers its `k` nearest targets."""
    origin_cells = (
        _with_grid_location(origins, *scope, "origin")
        .withColumnRenamed("point", "here")
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumns(
            {"cell": _cell_at_level(F.col("level")), "parent": _cell_at_level(F.lit(0))}
        )
    )
    join_keys = [*scope, "level", "cell"]
    eligible_cells = cells.filter(F.col("n_targets") >= k).select(*join_keys, "box")
    max_distance = sphere.max_box_distance_km(F.col("here"), F.col("box"))
    radius = F.min(
        F.when(F.col("box").isNull(), float("inf")).otherwise(max_distance)
    ).alias("reach")
    return (
        lookup_join(origin_cells, eligible_cells, join_keys, "left")
        .groupBy(*scope, "origin", "here", "parent")
        .agg(radius)
    )


def _join_children(
    frontier: DataFrame, children: DataFrame, scope: Sequence[str], n_children: int
) -> DataFrame:
    if n_children <= MAX_BROADCAST_CELLS:
        return frontier.join(F.broadcast(children), [*scope, "parent"])
    return salted_join(materialize(frontier, "frontier"), children, [*scope, "parent"])
