"""Jobs that impute missing values from the same site's other reports or from nearby sites."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.analysis import gaps, geography
from stationmart.sources.tables import read_table


def neighbor_fill_within_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill isolated temperature gaps from the same site's adjacent reports, including across batch boundaries."""
    return gaps.fill_within_site(read_table(spark, data_dir, "observations"))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's neighbor-mean imputation error against known readings."""
    return gaps.backtest_neighbor_fill(read_table(spark, data_dir, "observations"))


def hourly_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly temperature series per site, linearly interpolating short gaps."""
    return gaps.interpolate_hours(read_table(spark, data_dir, "observations"))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbors."""
    return geography.find_nearest_sites(read_table(spark, data_dir, "observations"))


def nearby_site_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures from the three nearest sites' readings for the same hour."""
    return gaps.fill_from_nearby_sites(read_table(spark, data_dir, "observations"))


def country_from_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a country for each site that never reports one, using the nearest site that does."""
    return geography.suggest_countries(read_table(spark, data_dir, "observations"))


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster site codes transitively with a 2 km distance threshold to avoid double-counting locations."""
    return geography.find_colocated_sites(read_table(spark, data_dir, "observations"))
