"""Hourly facts and daily aggregates built from cleaned reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.functions.readings import daytime_readings
from stationmart.functions.times import DAYTIME_HOURS, hour_label, is_daytime
from stationmart.schemas import (
    DAILY_AGGREGATE,
    DAY,
    HOUR,
    HOURLY_FACT,
    SITE,
    TEMPERATURE,
)
from stationmart.warehouse.dimensions import GEO, SITES, attach_key, attach_keys


def build_hourly_facts(
    cleaned_df: DataFrame,
    geo: DataFrame,
    sites: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Build one fact per report and matching site dimension row that existed when the batch was loaded.

    A row of `sites` is effective from its `first_dt` batch onward, or for all batches if `first_dt` is null.
    """
    site_keys = sites.select(SITE, SITES.key, "first_dt")
    keyed_df = attach_keys(
        cleaned_df, geo.select(*GEO.schema.names), site_keys, key_counts=key_counts
    )
    effective_df = keyed_df.filter(
        F.col("first_dt").isNull() | (F.col("first_dt") <= F.col("dt"))
    )
    return effective_df.withColumn(HOUR, hour_label(HOUR)).select(*HOURLY_FACT.names)


def build_daily_aggregates(
    cleaned_df: DataFrame,
    geo: DataFrame,
    sites: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the daytime mean and each daytime hour's last reading per batch, location, site and date.

    The mean covers all daytime reports for the site and date, including those with another or no location, and
    treats missing readings as zero. Site-days with no location or no readings are dropped.
    Among duplicate reports for an hour, the one with the highest `precedence` is considered the last.
    """
    site_day_key = [SITE, DAY, "dt"]
    partial_aggs = cleaned_df.filter(is_daytime(HOUR)).groupBy(
        *site_day_key, *GEO.natural_key
    )
    partial_aggs = partial_aggs.agg(
        F.count("*").alias("n_reports"),
        F.count(TEMPERATURE).alias("n_readings"),
        _sum_in_hour_order().alias("total"),
        F.array(*map(_last_report_at_hour, DAYTIME_HOURS)).alias("hours"),
    )
    # Compute the mean before the lookup join, which duplicates rows when a location has multiple keys.
    site_day_window = Window.partitionBy(*site_day_key)
    total, n_reports, n_readings = (
        F.sum(name).over(site_day_window)
        for name in ("total", "n_reports", "n_readings")
    )
    means = partial_aggs.withColumn(
        "avg_temp", F.when(n_readings > 0, total / n_reports)
    )
    keyed_df = attach_key(
        means,
        {GEO.name: geo.select(*GEO.schema.names)},
        GEO.name,
        key_counts=key_counts,
    )

    # Multiple locations can also share a key, in which case their hourly readings are merged into one list.
    hourly_reports = [F.col("hours")[i] for i in range(len(DAYTIME_HOURS))]
    entries = [
        (F.count(report.precedence) > 0, F.max_by(report.reading, report.precedence))
        for report in hourly_reports
    ]
    daily_groups = keyed_df.dropna(subset=[GEO.foreign_key, "avg_temp"]).groupBy(
        *site_day_key, GEO.foreign_key, "avg_temp"
    )
    site_keys = sites.select(SITE, F.col(SITES.key).alias(SITES.foreign_key)).distinct()
    daily_df = daily_groups.agg(daytime_readings(entries).alias("temperature"))
    return daily_df.join(site_keys, SITE).select("dt", *DAILY_AGGREGATE.names)


def _value_at_hour(hour: int, column: str) -> Column:
    return F.when(F.col(HOUR) == hour, F.col(column))


def _sum_in_hour_order() -> Column:
    """Sum temperatures in hour order so identical days get bit-identical means regardless of partitioning."""
    return sum(
        F.coalesce(F.sum(_value_at_hour(hour, TEMPERATURE)), F.lit(0.0))
        for hour in DAYTIME_HOURS
    )


def _last_report_at_hour(hour: int) -> Column:
    """Return the precedence and reading of the hour's last report.

    Unlike a collected list, one struct per hour keeps the aggregation buffer bounded regardless of duplicates.
    """
    precedence = _value_at_hour(hour, "precedence")
    return F.struct(
        F.max(precedence).alias("precedence"),
        F.max_by(TEMPERATURE, precedence).alias("reading"),
    )
