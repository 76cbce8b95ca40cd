"""Individual load steps exposed as standalone jobs, so each step's output can be inspected in isolation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.functions import keys, measures, times
from stationmart.functions.readings import readings_to_json
from stationmart.operators import grouping
from stationmart.operators.lookup import materialize_and_join
from stationmart.operators.ordering import sort_with_position
from stationmart.schemas import (
    CSV_FIELDS,
    DAY,
    HOUR,
    MEASURES,
    SITE,
    SITE_HOUR,
    TEMPERATURE,
)
from stationmart.sources import csv_lines
from stationmart.sources.scratch import materialize, create_scratch_folder
from stationmart.sources.tables import Table, read_table, read_tables
from stationmart.warehouse import cleaning, dimensions
from stationmart.warehouse.dimensions import GEO, SITES, Dimension
from stationmart.warehouse.loading import collect_batch_ids, load_batches
from stationmart.warehouse.reporting import find_hottest_site_days, publish_csv
from stationmart.warehouse.star import derive_star
from stationmart.warehouse.store import StarStore
from stationmart.warehouse.validation import get_valid_reports

# Reading and writing


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CSV lines into typed columns, keeping the source line ID."""
    parsed_lines = csv_lines.parse_lines(read_table(spark, data_dir, "csv_lines"))
    return csv_lines.filter_valid_lines(parsed_lines).select(
        "line_id", *CSV_FIELDS.names
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily aggregate with its declared schema."""
    return read_table(spark, data_dir, "stored_daily")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid, typed reports to a named Parquet table and read them back."""
    reports = _read_valid_reports(spark, data_dir)
    table = Table(
        create_scratch_folder(spark, "tables"), "valid_reports", reports.schema
    )
    table.write(reports)
    return table.read()


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily aggregate to CSV, serializing its readings as JSON, and read it back."""
    return publish_csv(
        read_table(spark, data_dir, "stored_daily"),
        create_scratch_folder(spark, "export"),
        "daily",
    )


def date_clustered_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored facts partitioned by batch and date, and read them back."""
    return _create_store_with_facts(spark, data_dir).facts()


def fact_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact partitions of resent batches and return all stored facts."""
    store = _create_store_with_facts(spark, data_dir)
    resent_reports = _read_observations(spark, data_dir).filter(
        F.col("dt").isin(store.fact_table.partition_values())
    )
    store.fact_table.replace_partitions(
        derive_star(resent_reports).facts(), collect_batch_ids(resent_reports)
    )
    return store.facts()


def geo_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the original and resent deliveries into a new geography dimension, recording each row's load number."""
    return _merge_deliveries(spark, data_dir, GEO, dimensions.geo_rows)


def site_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the original and resent deliveries into a new site dimension, recording each row's load number."""
    return _merge_deliveries(spark, data_dir, SITES, dimensions.site_rows)


# Cleaning


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw temperature and its cleaned reading, with -99 and NaN replaced by null."""
    reading = measures.measured(TEMPERATURE).alias("reading")
    return _read_observations(spark, data_dir).select("row_id", TEMPERATURE, reading)


def strip_code_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distinct names, with and without the site code suffix."""
    site_names = (
        _read_observations(spark, data_dir).select(SITE, "site_name").distinct()
    )
    return site_names.withColumn("trimmed_name", keys.trimmed_name("site_name", SITE))


def date_from_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its row count and parsed date, or null if invalid."""
    date_counts = (
        _read_observations(spark, data_dir)
        .groupBy(DAY)
        .agg(F.count("*").alias("n_rows"))
    )
    return date_counts.withColumn("parsed_date", times.report_date(DAY))


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid report's hour as HH:00."""
    return _read_valid_reports(spark, data_dir).select(
        "row_id", times.hour_label(HOUR).alias("hour_label")
    )


def day_night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each valid report as day (D) or night (N)."""
    return _read_valid_reports(spark, data_dir).select(
        "row_id", HOUR, times.day_night(HOUR).alias("day_night")
    )


def batch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's row count and calendar month."""
    batch_counts = (
        _read_observations(spark, data_dir)
        .groupBy("dt")
        .agg(F.count("*").alias("n_rows"))
    )
    return batch_counts.withColumn("batch_month", times.batch_month("dt"))


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's most frequent country across all batches."""
    reports = _read_valid_reports(spark, data_dir).dropna(subset=["region", "country"])
    return grouping.group_mode(reports, ["region"], "country").select(
        "region", "country", "mode_rows"
    )


def fill_with_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing countries in valid reports with the mode for their batch and region."""
    reports = _read_valid_reports(spark, data_dir)
    filled_reports = cleaning.fill_countries(
        reports, cleaning.materialize_country_modes(reports)
    )
    return filled_reports.select("row_id", "region", "country")


def fill_with_neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports missing a temperature, with the value imputed from adjacent reports in the same batch."""
    reports = _read_valid_reports(spark, data_dir).select(
        "row_id", "dt", *SITE_HOUR, TEMPERATURE
    )
    return cleaning.filled_gaps(reports).withColumnRenamed(TEMPERATURE, "filled_temp")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing temperatures, giving each valid report's contribution to the mean without neighbor fill."""
    return (
        _read_valid_reports(spark, data_dir)
        .select("row_id", TEMPERATURE)
        .fillna({TEMPERATURE: 0.0})
    )


def group_mean_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned report with its site's day or night mean, treating missing readings as zero."""
    return cleaning.clean(_read_observations(spark, data_dir)).select(
        "row_id", "day_night", "avg_temp"
    )


def group_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned report with its site's day or night count of non-null readings after imputation."""
    return cleaning.clean(_read_observations(spark, data_dir)).select(
        "row_id", "day_night", "count_temp"
    )


def null_if_empty_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site-day's zero-filled mean over all hours, or null if it has no readings."""
    site_days = _read_valid_reports(spark, data_dir).groupBy(SITE, DAY)
    mean = measures.zero_filled_mean(TEMPERATURE)
    return site_days.agg(
        F.count(TEMPERATURE).alias("count_temp"), mean.alias("avg_temp")
    )


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's position in the sort order used to find adjacent reports."""
    sort_keys = ["dt", *SITE_HOUR, "row_id"]
    return sort_with_position(
        _read_valid_reports(spark, data_dir).select(*sort_keys),
        sort_keys,
        "sort_position",
    )


# Dimensions and keys


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of site code, untrimmed name and coordinates."""
    return (
        _read_valid_reports(spark, data_dir)
        .select(SITE, "site_name", "latitude", "longitude")
        .distinct()
    )


def natural_key_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region-country pair with the concatenated natural key that is hashed into its surrogate key."""
    locations = _read_valid_reports(spark, data_dir).select(*GEO.natural_key).distinct()
    return locations.withColumn("natural_key", keys.natural_key(*GEO.natural_key))


def md5_decimal_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a surrogate key for each site code."""
    return (
        _read_valid_reports(spark, data_dir)
        .select(SITE)
        .distinct()
        .withColumn(SITES.key, keys.surrogate_key(SITE))
    )


def geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build geography dimension rows with their surrogate keys and the batch in which each first appears."""
    return dimensions.geo_rows(_read_valid_reports(spark, data_dir)).select(
        *GEO.schema.names, "first_dt"
    )


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site dimension rows with their surrogate keys and the batch in which each first appears."""
    return dimensions.site_rows(_read_valid_reports(spark, data_dir)).select(
        *SITES.schema.names, "first_dt"
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate stored and incoming sites to preview the loaded dimension without writing it."""
    stored_sites = read_table(spark, data_dir, "stored_sites")
    incoming_sites = site_dimension(spark, data_dir)
    return dimensions.deduplicate_dimension(
        stored_sites.unionByName(incoming_sites.drop("first_dt")), SITES
    )


def geo_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw report's location key in the stored geography dimension."""
    reports = _read_observations(spark, data_dir).select("row_id", *GEO.natural_key)
    return dimensions.attach_key(
        reports, {GEO.name: read_table(spark, data_dir, "stored_geo")}, GEO.name
    )


def site_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw report's site key, name and coordinates in the stored dimension, with one row per match."""
    reports = _read_observations(spark, data_dir).select("row_id", SITE)
    return dimensions.attach_key(
        reports, {SITES.name: read_table(spark, data_dir, "stored_sites")}, SITES.name
    )


# Facts, aggregation and reporting


def project_drop_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact columns from valid reports, renaming `dt` to `batch_id`."""
    return _read_valid_reports(spark, data_dir).select(
        F.col("dt").alias("batch_id"), *SITE_HOUR, *MEASURES
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a non-null region and country, which feed the geography dimension."""
    return (
        _read_valid_reports(spark, data_dir).select("row_id", *GEO.natural_key).dropna()
    )


def filter_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from 08:00 to 16:00, the only hours included in the daily aggregate."""
    return (
        _read_valid_reports(spark, data_dir)
        .filter(times.is_daytime(HOUR))
        .select("row_id", *SITE_HOUR, TEMPERATURE)
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's distinct dates, which determine its fact partitions."""
    return _read_valid_reports(spark, data_dir).select("dt", DAY).distinct()


def hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly facts that a load would write."""
    return derive_star(_read_observations(spark, data_dir)).facts()


def daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregate that a load would write."""
    return derive_star(_read_observations(spark, data_dir)).daily()


def collect_hourly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each site-day's daytime readings as the hour-to-temperature JSON map used in reports."""
    daily = daily_aggregate(spark, data_dir).drop("avg_temp")
    return daily.withColumn("temperature", readings_to_json("temperature"))


def filter_exclude_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored aggregate rows outside the months that pending batches will overwrite."""
    batch_months = batch_month(spark, data_dir)
    stored_daily = read_table(spark, data_dir, "stored_daily").withColumn(
        "batch_month", times.month_of(DAY)
    )
    return materialize_and_join(
        stored_daily, batch_months, ["batch_month"], "left_anti"
    ).drop("batch_month")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored aggregate rows for unaffected months with the rows from pending batches."""
    return filter_exclude_month(spark, data_dir).unionByName(
        daily_aggregate(spark, data_dir).drop("dt")
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored aggregate to its dimensions, replacing foreign keys with region and site attributes."""
    return dimensions.join_dimension_attributes(
        *read_tables(spark, data_dir, "stored_daily", "stored_geo", "stored_sites")
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest daytime mean in the stored aggregate."""
    daily = read_table(spark, data_dir, "stored_daily")
    return daily.agg(F.max(measures.nan_to_null("avg_temp")).alias("max_avg_temp"))


def top1_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored aggregate rows tied for the highest daytime mean."""
    return grouping.top_with_ties(
        read_table(spark, data_dir, "stored_daily"), "avg_temp"
    )


def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the earliest batch into an empty store and return the daily aggregate."""
    observations = _read_observations(spark, data_dir)
    store = StarStore(spark, create_scratch_folder(spark, "store").path)
    load_batches(observations, store, collect_batch_ids(observations)[:1])
    return store.daily()


def hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hottest site-day in the raw reports, matching a full load's result without persisting a store."""
    star = derive_star(_read_observations(spark, data_dir))
    return find_hottest_site_days(
        materialize(star.daily(), "daily"), star.geo, star.sites, measures.TOLERANCE
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_reports(_read_observations(spark, data_dir))


def _create_store_with_facts(spark: SparkSession, data_dir: str) -> StarStore:
    store = StarStore(spark, create_scratch_folder(spark, "store").path)
    store.adopt_facts(read_table(spark, data_dir, "stored_facts"))
    return store


def _merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    store = StarStore(spark, create_scratch_folder(spark, "store").path)
    for load_no, observations in enumerate(
        read_tables(spark, data_dir, "observations", "resent_observations"), 1
    ):
        store.merge_dimension(
            dimension, derive(get_valid_reports(observations)), load_no
        )
    return store.dimension_table(dimension).read().drop("first_dt")
