"""Time series at site-hour and site-day grain.

Aggregating to these grains deduplicates a site's rows before they are shuffled to one partition. Series length is
then bounded by the date range rather than the input row count, so downstream windows partitioned by site stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationmart.functions.times import epoch_hour
from stationmart.operators.grouping import aggregate_duplicates
from stationmart.schemas import DAY, HOUR, SITE, SITE_HOUR, TEMPERATURE
from stationmart.warehouse.validation import get_valid_reports

SITE_KEY = "fk_site_id"
LOCATION_KEY = "fk_location_id"


def latest_non_null(value: Column) -> Column:
    """Return an aggregate expression for the latest non-null `value` in delivery order (`row_id`)."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("row_id")))


def reported_hours(observations: DataFrame) -> DataFrame:
    """Deduplicate valid reports to one row per site-hour, with the latest non-null `temperature`, if any.

    The output is partitioned by site into tasks of bounded size, so a window by site needs no further shuffle.
    """
    reading = F.col("temperature")
    readings = get_valid_reports(observations).select(
        *SITE_HOUR, "row_id", F.col(TEMPERATURE).alias("temperature")
    )
    latest_row_id = F.max(F.when(reading.isNotNull(), F.col("row_id")))
    agg_exprs = [
        latest_non_null(reading).alias("temperature"),
        latest_row_id.alias("row_id"),
    ]
    return aggregate_duplicates(
        readings, SITE_HOUR, agg_exprs, observations.count(), together=[SITE]
    ).drop("row_id")


def hourly_series(observations: DataFrame) -> DataFrame:
    """Return the site, `hour` (since the Unix epoch) and `temperature` for each site-hour with a reading."""
    readings = reported_hours(observations).filter(F.col("temperature").isNotNull())
    return readings.select(SITE, epoch_hour(DAY, HOUR).alias("hour"), "temperature")


def site_hour_window() -> WindowSpec:
    return Window.partitionBy(SITE).orderBy("hour")


def daily_series(daily: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one `avg_temp` per site and date, taking the maximum if the day is duplicated or split across rows."""
    site_days = daily.filter(~F.isnan("avg_temp")).groupBy(*extra_keys, SITE_KEY, DAY)
    return site_days.agg(F.max("avg_temp").alias("avg_temp"))


def site_day_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by `extra_keys` and site, ordered by date."""
    return Window.partitionBy(*extra_keys, SITE_KEY).orderBy(DAY)


def lookback_window(start_days_ago: int, end_days_ago: int) -> WindowSpec:
    """Return a per-site range window from `start_days_ago` to `end_days_ago` calendar days before the current row."""
    return (
        Window.partitionBy(SITE_KEY)
        .orderBy("day_no")
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def with_day_no(series: DataFrame) -> DataFrame:
    """Add the `day_no` column that `lookback_window` orders by."""
    return series.withColumn("day_no", F.unix_date(DAY))
