"""Alternative imputation methods for missing temperatures, and a backtest of the method used at load time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.geography import find_nearest_sites
from stationmart.analysis.series import site_hour_window, hourly_series, reported_hours
from stationmart.concurrency import run_concurrently
from stationmart.functions.times import hour_timestamp
from stationmart.operators.ordering import OrderedBlocks
from stationmart.schemas import DAY, HOUR, SITE, SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.cleaning import NEXT_TEMP, PREVIOUS_TEMP, neighbor_mean
from stationmart.warehouse.validation import get_valid_reports


def fill_within_site(observations: DataFrame) -> DataFrame:
    """For each report missing a temperature, return the same site's adjacent readings and their mean."""
    gaps = _with_adjacent_readings(observations).filter(F.col(TEMPERATURE).isNull())
    return gaps.select(
        "row_id",
        *SITE_HOUR,
        F.col(PREVIOUS_TEMP).alias("prev_temp"),
        F.col(NEXT_TEMP).alias("next_temp"),
        neighbor_mean().alias("filled_temp"),
    )


def backtest_neighbor_fill(observations: DataFrame) -> DataFrame:
    """Compute per-site bias, MAE and RMSE of neighbor-mean imputation against known readings."""
    error = F.col("error")
    trials = _with_adjacent_readings(observations).withColumn(
        "error", neighbor_mean() - F.col(TEMPERATURE)
    )
    metrics = trials.groupBy(SITE).agg(
        F.count(error).alias("n_trials"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    return metrics.filter(F.col("n_trials") > 0)


def interpolate_hours(
    observations: DataFrame, max_interval_hours: int = 6
) -> DataFrame:
    """Linearly interpolate each site's hourly series between readings at most `max_interval_hours` apart."""
    hour = F.col("hour")
    temperature = F.col("temperature")
    step = F.col("step")
    interval_hours = F.col("apart")
    temp_delta = F.col("rise")
    intervals = hourly_series(observations).withColumns(
        {
            "apart": F.lead(hour).over(site_hour_window()) - hour,
            "rise": F.lead(temperature).over(site_hour_window()) - temperature,
        }
    )
    steps = F.sequence(
        F.lit(0),
        F.when(interval_hours <= max_interval_hours, interval_hours - 1).otherwise(0),
    )
    return intervals.withColumn("step", F.explode(steps)).select(
        SITE,
        hour_timestamp(hour + step).alias("observed_at"),
        F.when(step > 0, temperature + temp_delta * step / interval_hours)
        .otherwise(temperature)
        .alias("temperature"),
        (step > 0).alias("interpolated"),
    )


def fill_from_nearby_sites(observations: DataFrame, k: int = 3) -> DataFrame:
    """Impute reported hours that have no reading with the mean of the `k` nearest sites for the same hour."""
    site_hours, neighbors = run_concurrently(
        observations.sparkSession,
        lambda: materialize(reported_hours(observations), "site-hours"),
        lambda: materialize(
            find_nearest_sites(observations, k).select(SITE, "neighbor_code"),
            "neighbors",
        ),
    )
    gaps = site_hours.filter(F.col("temperature").isNull()).select(*SITE_HOUR)
    neighbor_readings = site_hours.filter(
        F.col("temperature").isNotNull()
    ).withColumnRenamed(SITE, "neighbor_code")
    return (
        gaps.join(neighbors, SITE, "left")
        .join(neighbor_readings, ["neighbor_code", DAY, HOUR], "left")
        .groupBy(*SITE_HOUR)
        .agg(
            F.count("temperature").cast("int").alias("n_donors"),
            F.avg("temperature").alias("filled_temp"),
        )
    )


def _with_adjacent_readings(observations: DataFrame) -> DataFrame:
    """Return valid reports with the temperatures of the same site's previous and next reports, across batches."""
    reports = get_valid_reports(observations).select("row_id", *SITE_HOUR, TEMPERATURE)
    blocks = OrderedBlocks.cut(
        reports, [*SITE_HOUR, "row_id"], n_rows=observations.count()
    )
    return blocks.with_neighbors([TEMPERATURE], within=[SITE]).rows
