"""Jobs that audit the stored star schema and the quality of station data."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.analysis import integrity, peers, sensors
from stationmart.sources.tables import read_table, read_tables


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the dimensions and count the fact rows each would fan out in a join."""
    return integrity.find_key_conflicts(
        *read_tables(spark, data_dir, "stored_facts", "stored_geo", "stored_sites")
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys in both fact tables, per month."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("stored_facts", "stored_daily")
    }
    return integrity.audit_foreign_keys(
        tables, *read_tables(spark, data_dir, "stored_geo", "stored_sites")
    )


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site-days where the daily aggregate does not match the hourly facts."""
    return integrity.reconcile_aggregate(
        *read_tables(spark, data_dir, "stored_facts", "stored_daily")
    )


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a site sent no reports for more than a day."""
    return sensors.find_outages(read_table(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour spikes and dips of more than five degrees, which would distort a daytime mean."""
    return sensors.find_spikes(read_table(spark, data_dir, "observations"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a thermometer reported the same value for six hours or more."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "observations"))


def site_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's bias and correlation relative to the other sites in its location."""
    return peers.compare_with_peers(read_table(spark, data_dir, "stored_daily"))


def site_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each site's strongest level shift relative to its peers, such as after a relocation."""
    return peers.find_level_shifts(read_table(spark, data_dir, "stored_daily"))
