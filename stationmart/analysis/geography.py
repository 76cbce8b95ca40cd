"""Nearest-neighbor and proximity queries on site positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.functions.sphere import is_valid_position
from stationmart.operators.grouping import group_mode
from stationmart.operators.lookup import lookup_join
from stationmart.operators.nearest import nearest, find_nearest_neighbors
from stationmart.operators.proximity import group_by_proximity
from stationmart.schemas import SITE
from stationmart.sources.scratch import materialize


def get_latest_site_positions(observations: DataFrame) -> DataFrame:
    """Return each site's last delivered valid position, even if that report has an invalid hour or date."""
    valid_rows = observations.filter(
        F.col(SITE).isNotNull()
        & is_valid_position(F.col("latitude"), F.col("longitude"))
    )
    return valid_rows.groupBy(SITE).agg(
        *(F.max_by(c, "row_id").alias(c) for c in ("latitude", "longitude"))
    )


def find_nearest_sites(observations: DataFrame, k: int = 3) -> DataFrame:
    """Find the `k` nearest other sites for each site, with no distance limit."""
    positions = materialize(get_latest_site_positions(observations), "positions")
    return find_nearest_neighbors(positions, SITE, k).withColumnRenamed(
        "neighbor", "neighbor_code"
    )


def suggest_countries(observations: DataFrame) -> DataFrame:
    """For each site that never reports a country, find the nearest site that does and its most frequent country."""
    with_country = observations.dropna(subset=[SITE, "country"])
    countries = group_mode(with_country, [SITE], "country").select(SITE, "country")
    sites = materialize(
        get_latest_site_positions(observations).join(countries, SITE, "left"), "sites"
    )
    missing_country = sites.filter(F.col("country").isNull()).withColumnRenamed(
        SITE, "origin"
    )
    candidates = sites.filter(F.col("country").isNotNull()).withColumnRenamed(
        SITE, "target"
    )
    suggestions = lookup_join(
        materialize(nearest(missing_country, candidates, 1), "donors"),
        candidates,
        ["target"],
    )
    return (
        missing_country.select("origin")
        .join(suggestions, "origin", "left")
        .select(
            F.col("origin").alias(SITE),
            F.col("target").alias("donor_code"),
            "country",
            "distance_km",
        )
    )


def find_colocated_sites(observations: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Cluster sites that are within `radius_km` of each other, directly or transitively."""
    return group_by_proximity(get_latest_site_positions(observations), SITE, radius_km)
