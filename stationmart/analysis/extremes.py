"""Temperature extremes by day, region and reading. Ties are always kept, and NaN never counts as an extreme."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.analysis.series import (
    LOCATION_KEY,
    SITE_KEY,
    site_day_window,
    daily_series,
)
from stationmart.functions.measures import TOLERANCE
from stationmart.functions.times import month_of
from stationmart.operators.grouping import top_ranks, top_with_ties
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.operators.runs import RUN_ID, assign_run_ids
from stationmart.schemas import (
    DAILY_AGGREGATE,
    DAY,
    HOUR,
    MEASURES,
    SITE_HOUR,
    TEMPERATURE,
)
from stationmart.warehouse.dimensions import GEO, join_dimension_attributes
from stationmart.warehouse.validation import get_valid_reports


def hottest_by_month(daily: DataFrame, geo: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each month's aggregate rows with the highest daytime mean, including readings, region and site."""
    with_month = daily.select(month_of(DAY).alias("obs_month"), *DAILY_AGGREGATE.names)
    return join_dimension_attributes(
        top_with_ties(with_month, "avg_temp", ["obs_month"]), geo, sites
    )


def rank_days_by_region(daily: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """Return the site-days ranked among the `k` hottest in their region."""
    ranked = top_ranks(
        _regional_series(daily, geo), "avg_temp", ["region"], k, "day_rank"
    )
    return ranked.select("region", SITE_KEY, DAY, "avg_temp", "day_rank")


def find_hottest_regions(daily: DataFrame, geo: DataFrame) -> DataFrame:
    """For each date, find the region whose sites have the highest average daytime mean."""
    grouped = _regional_series(daily, geo).groupBy(DAY, "region")
    means = grouped.agg(
        F.count("*").alias("n_sites"), F.avg("avg_temp").alias("region_mean")
    )
    # Each date has one row per region, so window partition size is bounded by the number of regions.
    diff_from_max = F.max("region_mean").over(Window.partitionBy(DAY)) - F.col(
        "region_mean"
    )
    return (
        means.withColumn("behind", diff_from_max)
        .filter(F.col("behind") <= TOLERANCE)
        .drop("behind")
    )


def get_hottest_day_facts(daily: DataFrame, facts: DataFrame) -> DataFrame:
    """Return all hourly facts for the hottest day per site and month."""
    monthly_max = F.max("avg_temp").over(
        Window.partitionBy(SITE_KEY, F.trunc(DAY, "month"))
    )
    hottest_days = (
        daily_series(daily)
        .withColumn("best", monthly_max)
        .filter("avg_temp = best")
        .drop("best")
    )
    return materialize_and_join(facts, hottest_days, [SITE_KEY, DAY]).select(
        SITE_KEY, DAY, "avg_temp", HOUR, *MEASURES
    )


def find_days_above_monthly_mean(daily: DataFrame) -> DataFrame:
    """Find days when a site's daytime mean exceeded its average for that month (`benchmark`)."""
    monthly_mean = F.avg("avg_temp").over(
        Window.partitionBy(SITE_KEY, F.trunc(DAY, "month"))
    )
    site_days = daily_series(daily).withColumn("benchmark", monthly_mean)
    return site_days.withColumn(
        "excess", F.col("avg_temp") - F.col("benchmark")
    ).filter(F.col("excess") > TOLERANCE)


def find_extreme_readings(observations: DataFrame) -> DataFrame:
    """Find the site and time of the highest and lowest readings per region and month."""
    # Wrapping the join key in a struct makes the join null-safe on region.
    group_key = F.struct("region", F.trunc(DAY, "month").alias("month")).alias("group")
    readings = get_valid_reports(observations).select(
        group_key, *SITE_HOUR, F.col(TEMPERATURE).alias("temperature")
    )
    min_max = readings.groupBy("group").agg(
        F.max("temperature").alias("highest"), F.min("temperature").alias("lowest")
    )
    extremes = min_max.unpivot("group", ["highest", "lowest"], "extreme", "temperature")
    extreme_readings = materialize_and_join(
        readings, extremes, ["group", "temperature"]
    )
    month = month_of(DAY).alias("obs_month")
    return extreme_readings.select(
        "group.region", month, "extreme", *SITE_HOUR, "temperature"
    ).distinct()


def find_warm_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least `min_days` consecutive days at or above the site's 90th percentile."""
    rank_window = Window.partitionBy(SITE_KEY).orderBy("avg_temp")
    site_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_top_decile = 10 * F.row_number().over(rank_window) >= 9 * F.count("*").over(
        site_window
    )
    warm_days = (
        daily_series(daily)
        .withColumn("candidate", F.when(in_top_decile, F.col("avg_temp")))
        .withColumn("threshold", F.min("candidate").over(site_window))
        .filter("avg_temp >= threshold")
    )
    is_consecutive = F.datediff(DAY, F.lag(DAY).over(site_day_window())) == 1
    runs = assign_run_ids(warm_days, site_day_window(), is_consecutive).groupBy(
        SITE_KEY, RUN_ID
    )
    spells = runs.agg(
        F.min(DAY).alias("start_date"),
        F.max(DAY).alias("end_date"),
        F.count("*").alias("n_days"),
        F.min("threshold").alias("threshold"),
        F.max("avg_temp").alias("peak_temp"),
    )
    return spells.filter(F.col("n_days") >= min_days).drop(RUN_ID)


def find_record_highs(daily: DataFrame) -> DataFrame:
    """Find days when a site's daytime mean set a record high, along with the previous record."""
    preceding_window = site_day_window().rowsBetween(Window.unboundedPreceding, -1)
    site_days = daily_series(daily).withColumn(
        "previous_record", F.max("avg_temp").over(preceding_window)
    )
    record_highs = site_days.filter(
        "previous_record is null or avg_temp > previous_record"
    )
    return record_highs.withColumn("previous_date", F.lag(DAY).over(site_day_window()))


def _regional_series(daily: DataFrame, geo: DataFrame) -> DataFrame:
    regions = geo.select("region", F.col(GEO.key).alias(LOCATION_KEY))
    return daily_series(lookup_join(daily, regions, [LOCATION_KEY]), "region")
