"""Homogenization: remove the step changes that relocations and sensor changes cause in a site's daily series.

Nearby sites share the same weather, so a step in the difference between two neighbors is artificial, though it
does not identify which site caused it (Menne and Williams, Journal of Climate 2009). A site's break appears in
most of its pairs at once. Breaks are therefore chosen greedily to reduce a cost: the number of unexplained steps,
plus a penalty per break of half the pairs that could have detected it. Every iteration lowers that cost, so the
search terminates.

Each series is stored as one row of arrays with one entry per day, so the date range bounds task memory per pair.
"""

from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.analysis.series import LOCATION_KEY, SITE_KEY
from stationmart.functions.measures import finite
from stationmart.functions.sphere import is_valid_position
from stationmart.models import breaks
from stationmart.operators.grouping import last_per_group
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.operators.nearest import find_nearest_neighbors
from stationmart.schemas import DAY
from stationmart.sources.scratch import materialize, release

# Pickle the `breaks` module by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(breaks)

# Because of noise, a site's pairs may detect the same break up to this many days early or late.
BREAK_TOLERANCE_DAYS = 4

_STEP_KEYS = ["pair", "step_day"]
_BREAK_KEYS = [SITE_KEY, "day", "rises"]


def homogenize(daily: DataFrame, sites: DataFrame, n_neighbors: int = 6) -> DataFrame:
    """Return each site-day with its `adjustment` and `adjusted_temp`; `is_break` marks the start of a new segment.

    The latest segment of a series is the reference. A site is left unadjusted if its position cannot be
    determined, or if fewer than two neighbors overlap it in time.
    """
    series = materialize(_series_as_arrays(daily), "series")
    comparable = series.filter(F.size("days") >= 2 * breaks.MIN_SEGMENT_DAYS)
    neighbors = _neighbor_pairs(
        comparable.select(SITE_KEY, LOCATION_KEY), sites, n_neighbors
    )
    detected_breaks = _attribute_breaks(
        materialize(_compare_pairs(series, neighbors), "comparisons")
    )
    breaks_by_site = detected_breaks.groupBy(SITE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "shift"))).alias("breaks")
    )

    site_days = series.join(breaks_by_site, SITE_KEY, "left").select(
        SITE_KEY,
        F.coalesce("breaks", F.array()).alias("breaks"),
        F.inline(F.arrays_zip("days", "temps")),
    )
    later_breaks = F.filter(
        "breaks", lambda site_break: site_break.start > F.col("days")
    )
    adjustment = F.aggregate(
        later_breaks, F.lit(0.0), lambda acc, site_break: acc + site_break.shift
    )
    return site_days.select(
        SITE_KEY,
        F.date_from_unix_date("days").alias(DAY),
        F.col("temps").alias("avg_temp"),
        F.array_contains("breaks.start", F.col("days")).alias("is_break"),
        adjustment.alias("adjustment"),
        (F.col("temps") + adjustment).alias("adjusted_temp"),
    )


def _series_as_arrays(daily: DataFrame) -> DataFrame:
    location = F.min(LOCATION_KEY).alias(LOCATION_KEY)
    valid = daily.filter(finite("avg_temp").isNotNull())
    site_days = valid.groupBy(SITE_KEY, DAY).agg(
        F.max("avg_temp").alias("temp"), location
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.unix_date(DAY).alias("day"), "temp"))
    )
    return site_days.groupBy(SITE_KEY).agg(
        entries["day"].alias("days"), entries["temp"].alias("temps"), location
    )


def _neighbor_pairs(eligible_sites: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Find each eligible site's `k` nearest eligible neighbors, imputing missing positions from the same location.

    The site dimension has no effective dates for relocated sites, so an arbitrary but deterministic row is used.
    """
    position_columns = ["latitude", "longitude"]
    valid_positions = sites.filter(
        is_valid_position(*map(F.col, position_columns))
    ).withColumnRenamed("site_id", SITE_KEY)
    positions = last_per_group(
        valid_positions, [SITE_KEY], position_columns, position_columns
    )
    all_sites = materialize(
        eligible_sites.join(positions, SITE_KEY, "left"), "positions"
    )
    with_position = all_sites.filter("latitude is not null")
    missing_position = all_sites.filter("latitude is null").drop(*position_columns)
    imputed = materialize_and_join(
        missing_position,
        last_per_group(with_position, [LOCATION_KEY], [SITE_KEY], position_columns),
        [LOCATION_KEY],
    )
    return find_nearest_neighbors(
        with_position.unionByName(imputed), SITE_KEY, k, among=with_position
    ).select(SITE_KEY, "neighbor")


def _compare_pairs(series: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Run `breaks.compare_series` once per distinct `pair` of sites, on the first site's series minus the second's."""

    @F.arrow_udf("first int, last int, steps array<struct<day: int, shift: double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        step_type = pa.struct({"day": pa.int32(), "shift": pa.float64()})
        results = [
            breaks.compare_series(*(array.values.to_numpy() for array in row))
            for row in zip(*columns)
        ]
        return pa.array(
            results,
            pa.struct(
                {"first": pa.int32(), "last": pa.int32(), "steps": pa.list_(step_type)}
            ),
        )

    pair_columns = F.least(SITE_KEY, "neighbor").alias("one"), F.greatest(
        SITE_KEY, "neighbor"
    ).alias("other")
    paired_series = pairs = materialize(
        neighbors.select(*pair_columns).distinct(), "pairs"
    )
    for side in pairs.columns:
        side_series = series.select(SITE_KEY, "days", "temps").toDF(
            side, f"{side}_days", f"{side}_temps"
        )
        paired_series = lookup_join(
            paired_series, side_series, [side], key_counts=pairs.groupBy(side).count()
        )
    comparison = compare("one_days", "one_temps", "other_days", "other_temps")
    return paired_series.select(
        F.array("one", "other").alias("pair"), comparison.alias("found")
    ).select("pair", "found.*")


def _attribute_breaks(comparisons: DataFrame) -> DataFrame:
    """Attribute pairwise steps to individual sites, and return the breaks (site, `start`, `shift`)."""
    sides = comparisons.select("*", F.posexplode("pair").alias("side", SITE_KEY))
    spans = sides.groupBy(SITE_KEY, "first", "last").count()
    spans = spans.groupBy(SITE_KEY).agg(
        F.collect_list(F.struct("first", "last", "count")).alias("spans")
    )
    spans = materialize(spans, "compared-spans")
    steps = sides.select(
        "pair", "side", SITE_KEY, F.inline("steps").alias("step_day", "shift")
    )
    steps = steps.withColumn("shift", F.col("shift") * (1 - 2 * F.col("side"))).drop(
        "side"
    )

    explained_batches = []
    while True:
        explained_batches.append(
            materialize(_explained_steps(steps, spans), "explained")
        )
        if explained_batches[-1].isEmpty():
            break
        previous_steps = steps
        steps = materialize(
            steps.join(explained_batches[-1], _STEP_KEYS, "left_anti"), "unexplained"
        )
        release(previous_steps)
    release(steps, spans)
    return (
        reduce(DataFrame.unionByName, explained_batches)
        .groupBy(*_BREAK_KEYS)
        .agg(
            F.percentile_approx("step_day", 0.5).alias("start"),
            F.percentile_approx("shift", 0.5).alias("shift"),
        )
    )


def _explained_steps(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Run one iteration: return the steps of each cost-reducing break that outranks all others sharing those steps.

    The best candidate overall is always selected, so the result is empty only if no break lowers the cost.
    """
    candidate_day = F.explode(
        F.sequence(
            F.col("step_day") - BREAK_TOLERANCE_DAYS,
            F.col("step_day") + BREAK_TOLERANCE_DAYS,
        )
    )
    matches = steps.withColumns({"day": candidate_day, "rises": F.col("shift") > 0})
    candidate_breaks = matches.groupBy(*_BREAK_KEYS).agg(
        F.count("*").alias("n_steps"),
        F.sum(-F.abs(F.col("day") - F.col("step_day"))).alias("closeness"),
    )
    covering_spans = F.filter(
        "spans", lambda span: F.col("day").between(span["first"], span["last"])
    )
    n_pairs = F.aggregate(
        covering_spans, F.lit(0).cast("long"), lambda acc, span: acc + span["count"]
    )
    gain = (F.col("n_steps") - F.greatest((n_pairs - 1) / 2, F.lit(1.0))).alias("gain")
    eligible_breaks = (
        candidate_breaks.join(spans, SITE_KEY)
        .select(*_BREAK_KEYS, "n_steps", "closeness", gain)
        .filter("gain > 0")
    )

    rank_key = F.struct("gain", "closeness", *_BREAK_KEYS)
    scored_matches = matches.join(eligible_breaks, _BREAK_KEYS).withColumn(
        "best", F.max(rank_key).over(Window.partitionBy(*_STEP_KEYS))
    )
    best_matches = scored_matches.filter(rank_key == F.col("best"))
    selected_breaks = (
        best_matches.groupBy(*_BREAK_KEYS, "n_steps").count().filter("count = n_steps")
    )
    return best_matches.join(selected_breaks, _BREAK_KEYS, "left_semi").select(
        *_BREAK_KEYS, *_STEP_KEYS, "shift"
    )
