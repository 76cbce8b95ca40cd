"""Weather summaries by day, week, hour of day and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.analysis.series import (
    LOCATION_KEY,
    SITE_KEY,
    daily_series,
    lookback_window,
    with_day_no,
)
from stationmart.functions.measures import measured, nan_to_null, zero_filled_mean
from stationmart.functions.times import DAYTIME_LABELS, day_night, month_of
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import DAY, HOUR, MEASURES, SITE, TEMPERATURE
from stationmart.warehouse.dimensions import GEO
from stationmart.warehouse.validation import get_valid_reports

SPEED_BAND_WIDTH = 10
TOP_SPEED_BAND = 30


def compute_day_night_means(observations: DataFrame) -> DataFrame:
    """Compute day and night mean temperatures per site and date, both zero-filling and ignoring nulls."""
    grouped = get_valid_reports(observations).groupBy(
        SITE, DAY, day_night(HOUR).alias("day_night")
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count(TEMPERATURE).alias("count_temp"),
        zero_filled_mean(TEMPERATURE).alias("avg_temp"),
        F.avg(TEMPERATURE).alias("plain_mean"),
    )


def compute_rolling_weekly_means(daily: DataFrame) -> DataFrame:
    """Compute each site-day's trailing mean over seven calendar days and its day-over-day change."""
    week_window = lookback_window(6, 0)
    previous_day_window = lookback_window(1, 1)
    return with_day_no(daily_series(daily)).select(
        SITE_KEY,
        DAY,
        "avg_temp",
        F.count("*").over(week_window).cast("int").alias("week_days"),
        F.avg("avg_temp").over(week_window).alias("week_mean"),
        (F.col("avg_temp") - F.max("avg_temp").over(previous_day_window)).alias(
            "day_change"
        ),
    )


def compute_hourly_profile(daily: DataFrame) -> DataFrame:
    """Compute mean temperatures per location and month, pivoted by daytime hour into columns t08 to t16."""
    with_month = daily.withColumn("obs_month", month_of(DAY))
    exploded = with_month.select(
        LOCATION_KEY, "obs_month", F.inline_outer("temperature")
    )
    label = F.col("hour_label")
    reading = nan_to_null("reading")
    return exploded.groupBy(LOCATION_KEY, "obs_month").agg(
        F.count(F.when(label.isin(DAYTIME_LABELS), reading)).alias("n_readings"),
        *(
            F.avg(F.when(label == hour, reading)).alias(f"t{hour[:2]}")
            for hour in DAYTIME_LABELS
        ),
    )


def summarize_site_days(facts: DataFrame) -> DataFrame:
    """Summarize each site-day: temperature, gust and visibility extremes, means and most frequent weather code."""
    code = F.col("significant_weather_code")
    mean_columns = ("wind_speed", "pressure")
    per_code = (
        facts.withColumns({name: measured(name) for name in MEASURES})
        .groupBy(SITE_KEY, DAY, code)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(TEMPERATURE).alias("min_temp"),
            F.max(TEMPERATURE).alias("max_temp"),
            F.max("wind_gust").alias("max_gust"),
            F.min("visibility").alias("min_visibility"),
            *(_partial_mean(F.col(name)).alias(name) for name in mean_columns),
        )
    )
    most_frequent = F.min_by(
        code, F.when(code.isNotNull(), F.struct(-F.col("n_rows"), code))
    )
    return per_code.groupBy(SITE_KEY, DAY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("max_gust").alias("max_gust"),
        F.min("min_visibility").alias("min_visibility"),
        *(_merge_partial_means(name).alias(f"mean_{name}") for name in mean_columns),
        most_frequent.alias("prevailing_code"),
    )


def roll_up_temperatures(facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Roll up temperatures by region-month, region, country and overall. Each fact counts once per level."""
    reading = nan_to_null(TEMPERATURE)
    site_months = facts.groupBy(
        LOCATION_KEY, SITE_KEY, F.trunc(DAY, "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        _partial_mean(reading).alias("readings"),
        F.min(reading).alias("min_temp"),
        F.max(reading).alias("max_temp"),
    )
    min_location = F.min(F.struct("region", "country")).alias("place")
    locations = (
        geo.groupBy(F.col(GEO.key).alias(LOCATION_KEY))
        .agg(min_location)
        .select(LOCATION_KEY, "place.*")
    )
    joined = materialize_and_join(
        site_months, locations, [LOCATION_KEY], "left"
    ).withColumn("obs_month", month_of("month"))
    level = F.get(
        F.lit(["month", "region", "country", "all"]), F.bit_count(F.grouping_id())
    )
    rollup = joined.rollup("country", "region", "obs_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct(SITE_KEY).alias("n_sites"),
        F.sum("readings.n").alias("n_readings"),
        _merge_partial_means("readings").alias("mean_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        level.alias("rollup_level"),
    )
    return rollup.select("rollup_level", *rollup.columns[:-1])


def tabulate_winds(facts: DataFrame) -> DataFrame:
    """Compute the count, share of the site's total and maximum gust per site, wind direction and speed band."""
    speed = F.col("wind_speed")
    band = F.least(speed - speed % SPEED_BAND_WIDTH, F.lit(TOP_SPEED_BAND)).alias(
        "speed_band"
    )
    valid_winds = facts.filter(F.col("wind_direction").between(0, 15) & (speed >= 0))
    wind_bins = valid_winds.groupBy(SITE_KEY, "wind_direction", band).agg(
        F.count("*").alias("n_rows"), F.max("wind_gust").alias("max_gust")
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(SITE_KEY))
    return wind_bins.select(
        SITE_KEY,
        "wind_direction",
        "speed_band",
        "n_rows",
        share.alias("share"),
        "max_gust",
    )


def _partial_mean(value: Column) -> Column:
    return F.struct(F.sum(value).alias("total"), F.count(value).alias("n"))


def _merge_partial_means(column_name: str) -> Column:
    return F.try_divide(F.sum(f"{column_name}.total"), F.sum(f"{column_name}.n"))
