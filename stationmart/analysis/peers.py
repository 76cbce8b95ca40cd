"""Compare each site with the other sites in its location.

The peer mean is a leave-one-out mean derived from the location total. This avoids a pairwise self-join, so it
scales even when one location contains most of the sites.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.series import LOCATION_KEY, SITE_KEY, daily_series
from stationmart.functions.measures import TOLERANCE
from stationmart.operators.changepoints import find_best_splits
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import DAY

_SERIES_KEYS = [LOCATION_KEY, SITE_KEY]
_LOCATION_DAY_KEYS = [LOCATION_KEY, DAY]


def with_peer_mean(daily: DataFrame) -> DataFrame:
    """Return each site's daily value with the `peer_mean` for its location and date. Drop days with no peers."""
    site_days = daily_series(daily, LOCATION_KEY)
    totals = site_days.groupBy(*_LOCATION_DAY_KEYS).agg(
        F.sum("avg_temp").alias("total"), F.count("*").alias("n")
    )
    joined = materialize_and_join(site_days, totals.filter("n > 1"), _LOCATION_DAY_KEYS)
    peer_mean = (F.col("total") - F.col("avg_temp")) / (F.col("n") - 1)
    return joined.select(*site_days.columns, peer_mean.alias("peer_mean"))


def compare_with_peers(daily: DataFrame) -> DataFrame:
    """Compute the bias and correlation against the peer mean per location and site."""
    site_temp = F.col("avg_temp")
    peer_mean = F.col("peer_mean")
    both_vary = (
        F.least(
            F.max(site_temp) - F.min(site_temp), F.max(peer_mean) - F.min(peer_mean)
        )
        >= TOLERANCE
    )
    correlation = F.try_divide(
        F.covar_pop(site_temp, peer_mean),
        F.stddev_pop(site_temp) * F.stddev_pop(peer_mean),
    )
    return (
        with_peer_mean(daily)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("n_days"),
            F.avg(site_temp - peer_mean).alias("bias"),
            F.when((F.count("*") >= 3) & both_vary, correlation).alias("correlation"),
        )
    )


def find_level_shifts(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Find the strongest changepoint in the deviation from the peer mean per location and site."""
    deviations = with_peer_mean(daily).withColumn(
        "departure", F.col("avg_temp") - F.col("peer_mean")
    )
    splits = find_best_splits(deviations, _SERIES_KEYS, DAY, "departure", min_days)
    return splits.select(
        *_SERIES_KEYS,
        F.col("n").alias("n_days"),
        F.col(DAY).alias("shift_date"),
        "shift",
        "score"
    )
