"""Weather reporting jobs, most of which read from the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.analysis import climate, extremes, maps
from stationmart.sources.csv_export import write_csv
from stationmart.sources.scratch import materialize, create_scratch_folder
from stationmart.sources.tables import read_table, read_tables
from stationmart.warehouse.dimensions import join_dimension_attributes
from stationmart.warehouse.reporting import find_hottest_site_days, publish_csv

DAILY_STAR_TABLES = ("stored_daily", "stored_geo", "stored_sites")


def hottest_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the site-day with the highest daytime mean as CSV, including its readings and region."""
    report = materialize(
        find_hottest_site_days(*read_tables(spark, data_dir, *DAILY_STAR_TABLES)),
        "winners",
    )
    write_csv(report, create_scratch_folder(spark, "report"), "report")
    return report


def daily_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full daily aggregate with region and site attributes as CSV, then read it back."""
    enriched_daily = join_dimension_attributes(
        *read_tables(spark, data_dir, *DAILY_STAR_TABLES)
    )
    return publish_csv(
        enriched_daily, create_scratch_folder(spark, "export"), "daily_star"
    )


def hottest_day_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's hottest site-day with its readings, region and site."""
    return extremes.hottest_by_month(*read_tables(spark, data_dir, *DAILY_STAR_TABLES))


def hottest_days_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest site-days per region, including ties."""
    return extremes.rank_days_by_region(
        *read_tables(spark, data_dir, "stored_daily", "stored_geo")
    )


def hottest_region_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's hottest region, ranked by the average of its sites' daytime means."""
    return extremes.find_hottest_regions(
        *read_tables(spark, data_dir, "stored_daily", "stored_geo")
    )


def hottest_day_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daytime and nighttime measures for each site's hottest day of each month."""
    return extremes.get_hottest_day_facts(
        *read_tables(spark, data_dir, "stored_daily", "stored_facts")
    )


def days_above_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a site's daytime mean exceeded its monthly average."""
    return extremes.find_days_above_monthly_mean(
        read_table(spark, data_dir, "stored_daily")
    )


def peak_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest and lowest readings per region and month in the raw reports."""
    return extremes.find_extreme_readings(read_table(spark, data_dir, "observations"))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive unusually warm days at each site."""
    return extremes.find_warm_spells(read_table(spark, data_dir, "stored_daily"))


def record_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a site's daytime mean exceeded its previous record."""
    return extremes.find_record_highs(read_table(spark, data_dir, "stored_daily"))


def rolling_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's trailing seven-day average of daytime means and the day-over-day change."""
    return climate.compute_rolling_weekly_means(
        read_table(spark, data_dir, "stored_daily")
    )


def daytime_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daytime temperature profile per location and month, with one column per hour."""
    return climate.compute_hourly_profile(read_table(spark, data_dir, "stored_daily"))


def day_night_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's day and night means, both zero-filling and excluding missing readings."""
    return climate.compute_day_night_means(read_table(spark, data_dir, "observations"))


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature extremes, wind, visibility, pressure and prevailing weather per site-day."""
    return climate.summarize_site_days(read_table(spark, data_dir, "stored_facts"))


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly temperatures from region and month to region, country and network level."""
    return climate.roll_up_temperatures(
        *read_tables(spark, data_dir, "stored_facts", "stored_geo")
    )


def daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day's daytime means onto a half-degree grid to show hot areas regardless of region boundaries."""
    return maps.temperature_grid(
        *read_tables(spark, data_dir, "stored_daily", "stored_sites")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind frequency distribution by direction and speed."""
    return climate.tabulate_winds(read_table(spark, data_dir, "stored_facts"))
