"""Climate types: k-means clustering of sites by mean temperature and day-night temperature difference.

Centers are initialized from equal-sized temperature buckets rather than from random sites, which MLlib's KMeans
does not support. The result is therefore deterministic, and never fits worse than those buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.functions.times import is_daytime
from stationmart.operators.ordering import sort_with_position
from stationmart.schemas import HOUR, SITE, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.validation import get_valid_reports

FEATURES = ("mean_temp", "day_night_gap")
# Infinite feature values are clipped to this magnitude, so that all distances stay comparable.
_MAX_MAGNITUDE = 1e100
Centers = list[list[float]]


def compute_site_features(observations: DataFrame) -> DataFrame:
    """Compute each site's mean temperature and daytime mean minus night mean. Drop sites missing either."""
    temperature = F.col(TEMPERATURE)
    daytime = is_daytime(HOUR)
    day_night_gap = F.avg(F.when(daytime, temperature)) - F.avg(
        F.when(~daytime, temperature)
    )
    sites = get_valid_reports(observations).groupBy(SITE)
    return sites.agg(
        F.avg(temperature).alias("mean_temp"), day_night_gap.alias("day_night_gap")
    ).dropna()


def cluster_sites(
    site_features: DataFrame, k: int = 4, min_stable_fraction: float = 0.99
) -> DataFrame:
    """Add a `cluster_id`, numbered from the coldest cluster.

    Iteration stops once `min_stable_fraction` of the sites are nearest to their own cluster's mean. Each
    iteration before that lowers the total squared distance, so convergence is guaranteed.
    """
    site_features = materialize(site_features, "traits")
    clipped_features = {
        name: F.greatest(F.least(name, F.lit(_MAX_MAGNITUDE)), F.lit(-_MAX_MAGNITUDE))
        for name in FEATURES
    }
    sites = site_features.withColumn("given", F.struct("*")).withColumns(
        clipped_features
    )
    n_sites = sites.count()
    if n_sites == 0:
        return site_features.withColumn("cluster_id", F.lit(0))
    ranked = sort_with_position(sites, ["mean_temp", SITE], "position")
    buckets = ranked.groupBy(F.floor((F.col("position") - 1) * k / n_sites)).avg(
        *FEATURES
    )
    centers = sorted(list(bucket[1:]) for bucket in buckets.collect())

    means, _ = _update_centers(sites, centers, centers)
    while True:
        next_centers = [means.get(i, center) for i, center in enumerate(centers)]
        if len(means) < k and (outlier := _farthest_site(sites, list(means.values()))):
            centers = [*means.values(), outlier]
            means, _ = _update_centers(sites, centers, centers)
            continue
        next_means, n_unchanged = _update_centers(sites, next_centers, centers)
        if n_unchanged >= min_stable_fraction * n_sites:
            break
        centers, means = next_centers, next_means

    clusters_by_temp = F.lit(sorted(means, key=means.get))
    cluster_id = F.array_position(clusters_by_temp, _nearest_center(centers).index) - 1
    return sites.select("given.*", cluster_id.cast("int").alias("cluster_id"))


def _nearest_center(centers: Centers) -> Column:
    """Return a struct of the squared `distance` to the nearest center and that center's `index`."""
    # An array literal is not inlined in the generated code, so that code is compiled once for all iterations.
    distances = F.transform(
        F.lit(centers),
        lambda center, index: F.struct(
            sum(
                F.pow(F.col(name) - center[axis], 2)
                for axis, name in enumerate(FEATURES)
            ).alias("distance"),
            index.alias("index"),
        ),
    )
    return F.array_min(distances)


def _update_centers(
    sites: DataFrame, centers: Centers, previous_centers: Centers
) -> tuple[dict[int, list[float]], int]:
    """Assign sites to `centers`, and return the cluster means and the number of unchanged assignments."""
    assigned = sites.withColumns(
        {
            "cluster": _nearest_center(centers).index,
            "before": _nearest_center(previous_centers).index,
        }
    )
    clusters = assigned.groupBy("cluster").agg(
        F.array(*map(F.avg, FEATURES)).alias("mean"),
        F.count_if(F.col("cluster") == F.col("before")).alias("stayed"),
    )
    rows = sorted(clusters.collect())
    return {row.cluster: row.mean for row in rows}, sum(row.stayed for row in rows)


def _farthest_site(sites: DataFrame, centers: Centers) -> list[float] | None:
    """Return the farthest site's features, to seed an empty cluster, or None if every site is at a center."""
    tolerance = 1e-24 * (1 + sum(F.pow(name, 2) for name in FEATURES))
    candidates = sites.select(
        _nearest_center(centers).distance.alias("distance"), *FEATURES
    ).filter(F.col("distance") > tolerance)
    farthest = candidates.orderBy(F.desc("distance"), *FEATURES).first()
    return list(farthest[1:]) if farthest else None
