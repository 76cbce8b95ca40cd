"""Monthly normals by sigma clipping, which iteratively discards readings far from the mean.

Each round is one distributed aggregation, so a site-month may be of any size. A round rewrites readings only for
the site-months that still have outliers, and their number drops quickly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.functions.measures import TOLERANCE, finite
from stationmart.functions.times import is_daytime, month_of
from stationmart.operators.lookup import lookup_join
from stationmart.schemas import DAY, HOUR, SITE, TEMPERATURE
from stationmart.sources.scratch import materialize, release
from stationmart.warehouse.validation import get_valid_reports

CLIP_SIGMAS = 3
_SITE_MONTH_KEYS = [SITE, "obs_month"]


def clipped_normals(observations: DataFrame) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of daytime readings per site and month.

    `rounds` counts the rounds that discarded readings. An infinite reading makes the standard deviation of its
    site-month undefined, so nothing is discarded there.
    """
    daytime = get_valid_reports(observations).filter(
        is_daytime(HOUR) & F.col(TEMPERATURE).isNotNull()
    )
    readings = daytime.select(
        SITE, month_of(DAY).alias("obs_month"), F.col(TEMPERATURE).alias("value")
    )
    remaining, round_stats = readings, []
    while True:
        monthly_stats = remaining.groupBy(*_SITE_MONTH_KEYS).agg(
            F.count("*").alias("n_kept"),
            F.lit(len(round_stats)).alias("rounds"),
            F.avg("value").alias("mean_temp"),
            F.stddev_pop("value").alias("stddev_temp"),
            F.array(F.min("value"), F.max("value")).alias("ends"),
        )
        round_stats.append(
            materialize(
                monthly_stats.withColumn("unsettled", F.exists("ends", _is_outlier)),
                "moments",
            )
        )
        unconverged = round_stats[-1].filter("unsettled")
        if unconverged.isEmpty():
            break
        with_stats = lookup_join(
            remaining,
            unconverged,
            _SITE_MONTH_KEYS,
            key_counts=round_stats[-1].withColumnRenamed("n_kept", "count"),
        )
        inliers = with_stats.filter(~_is_outlier(F.col("value"))).select(
            *readings.columns
        )
        previous = remaining
        remaining = materialize(inliers, "survivors")
        release(previous)
    release(remaining)

    totals = round_stats[0].select(
        *_SITE_MONTH_KEYS, F.col("n_kept").alias("n_readings")
    )
    converged = (
        reduce(DataFrame.unionByName, round_stats)
        .filter("not unsettled")
        .drop("ends", "unsettled")
    )
    return totals.join(converged, _SITE_MONTH_KEYS)


def _is_outlier(value: Column) -> Column:
    exceeds_threshold = (
        F.abs(value - F.col("mean_temp"))
        > CLIP_SIGMAS * finite("stddev_temp") + TOLERANCE
    )
    return F.coalesce(exceeds_threshold, F.lit(False))
