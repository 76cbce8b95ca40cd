"""Sensor fault detection: outages, spikes and stuck readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.series import site_hour_window, hourly_series
from stationmart.functions.times import epoch_hour, hour_timestamp
from stationmart.operators.runs import RUN_ID, assign_run_ids
from stationmart.schemas import DAY, HOUR, SITE
from stationmart.warehouse.validation import get_valid_reports


def find_outages(observations: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a site's consecutive reports.

    Such a gap cannot fall within a single day, so only each day's first and last reported hours are shuffled.
    """
    hour = epoch_hour(DAY, HOUR)
    site_days = get_valid_reports(observations).groupBy(SITE, DAY)
    gaps = site_days.agg(
        F.min(hour).alias("hour"), F.max(hour).alias("last_hour")
    ).select(SITE, F.lag("last_hour").over(site_hour_window()).alias("before"), "hour")
    interval_hours = F.col("hour") - F.col("before")
    return gaps.filter(interval_hours > 24).select(
        SITE,
        hour_timestamp("before").alias("last_seen"),
        hour_timestamp("hour").alias("next_seen"),
        (interval_hours - 1).cast("long").alias("silent_hours"),
    )


def find_spikes(observations: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find readings more than `threshold` degrees above both adjacent hours, or below both."""
    hour = F.col("hour")
    temperature = F.col("temperature")
    window = site_hour_window()
    with_neighbors = hourly_series(observations).select(
        SITE,
        "hour",
        "temperature",
        F.when(
            F.lag(hour).over(window) == hour - 1, F.lag(temperature).over(window)
        ).alias("prev_temp"),
        F.when(
            F.lead(hour).over(window) == hour + 1, F.lead(temperature).over(window)
        ).alias("next_temp"),
    )
    prev_diff, next_diff = (
        F.round(temperature - F.col(name), 6) for name in ("prev_temp", "next_temp")
    )
    spikes = with_neighbors.filter(
        ((prev_diff > threshold) & (next_diff > threshold))
        | ((prev_diff < -threshold) & (next_diff < -threshold))
    )
    return spikes.select(
        SITE,
        hour_timestamp(hour).alias("observed_at"),
        temperature,
        "prev_temp",
        "next_temp",
    )


def find_stuck_runs(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a site reported an identical temperature."""
    hour = F.col("hour")
    temperature = F.col("temperature")
    window = site_hour_window()
    is_unchanged = (F.lag(hour).over(window) == hour - 1) & (
        F.lag(temperature).over(window) == temperature
    )
    runs = assign_run_ids(hourly_series(observations), window, is_unchanged).groupBy(
        SITE, RUN_ID
    )
    run_stats = runs.agg(
        hour_timestamp(F.min(hour)).alias("run_start"),
        hour_timestamp(F.max(hour)).alias("run_end"),
        F.count("*").alias("n_hours"),
        F.min(temperature).alias("temperature"),
    )
    return run_stats.filter(F.col("n_hours") >= min_hours).drop(RUN_ID)
