"""Jobs that build or update the star schema."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.analysis.integrity import date_inventory, site_day_inventory
from stationmart.schemas import SITE
from stationmart.sources.csv_folder import write_staged_files
from stationmart.sources.scratch import create_scratch_folder
from stationmart.sources.tables import read_table, read_tables
from stationmart.warehouse.cleaning import clean
from stationmart.warehouse.corrections import current_hours_table, upsert_hours
from stationmart.warehouse.dimensions import (
    GEO,
    SITE_ATTRIBUTES,
    SITES,
    Dimension,
    attach_keys,
    geo_rows,
    site_rows,
)
from stationmart.warehouse.loading import (
    LoadOptions,
    collect_batch_ids,
    load_batches,
    load_csv_folder,
    load_month,
    resume_load,
)
from stationmart.warehouse.repair import repair_aggregate
from stationmart.warehouse.reporting import load_then_report, report_csv_folder
from stationmart.warehouse.site_history import current_sites_table, upsert_sites
from stationmart.warehouse.star import derive_star
from stationmart.warehouse.store import ADOPTED_LOAD_ID, StarStore
from stationmart.warehouse.validation import get_valid_reports


class _SimulatedFailure(Exception):
    """Raised to interrupt a load and test recovery."""


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load all batches into an empty store and export the hottest site-day as CSV."""
    return load_then_report(
        read_table(spark, data_dir, "observations"),
        create_scratch_folder(spark, "store").path,
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with trimmed names, imputed countries and temperatures, and day and night means."""
    return clean(read_table(spark, data_dir, "observations"))


def attach_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw reports to the stored dimensions to add foreign keys, site names and coordinates."""
    observations, geo, sites = read_tables(
        spark, data_dir, "observations", "stored_geo", "stored_sites"
    )
    report_columns = ["row_id", SITE, *GEO.natural_key]
    keyed_reports = attach_keys(observations.select(*report_columns), geo, sites)
    return keyed_reports.select(
        *report_columns, GEO.foreign_key, SITES.foreign_key, *SITE_ATTRIBUTES
    )


def hourly_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into an empty store and return the hourly facts."""
    return _create_loaded_store(spark, data_dir).facts()


def daily_aggregate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into an empty store and return the daily aggregate."""
    return _create_loaded_store(spark, data_dir).daily()


def load_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of CSV files into an empty store and return the daily aggregate."""
    input_folder = create_scratch_folder(spark, "delivery") / "files"
    store = _create_scratch_store(spark)
    write_staged_files(read_table(spark, data_dir, "csv_lines"), input_folder)
    load_csv_folder(input_folder, store, input_folder.partition_values("dt"))
    return store.daily()


def csv_folder_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of CSV files using their headers and report the hottest site-day with the source column names."""
    folder = create_scratch_folder(spark, "delivery")
    write_staged_files(read_table(spark, data_dir, "csv_lines"), folder / "files")
    return report_csv_folder(
        folder / "files",
        (folder / "store").path,
        (folder / "files").partition_values("dt"),
    )


def load_batch_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load for the earliest pending batch, overwriting its provisional data, and return all facts."""
    store = _create_scratch_store(spark)
    store.adopt(
        *read_tables(
            spark,
            data_dir,
            "stored_geo",
            "stored_sites",
            "stored_facts",
            "stored_daily",
        )
    )
    observations = read_table(spark, data_dir, "observations")
    if pending_batch_ids := collect_batch_ids(observations):
        load_month(observations, store.root.path, min(pending_batch_ids))
    return store.facts()


def reload_resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, overwrite those that were resent, and return the site-day inventory."""
    store = _create_loaded_store(spark, data_dir)
    load_batches(read_table(spark, data_dir, "resent_observations"), store)
    return site_day_inventory(store.facts(), store.daily())


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail between the last batch's fact and aggregate writes, resume the load, and return the site-day inventory."""
    observations = read_table(spark, data_dir, "observations")
    store = _create_scratch_store(spark)
    last_batch = collect_batch_ids(observations)[-1:]

    def fail_after_last_fact_write(table: str, batch_ids: Sequence[str]) -> None:
        if table == store.fact_table.name and batch_ids == last_batch:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        resume_load(
            observations, store, LoadOptions(after_write=fail_after_last_fact_write)
        )
    reopened_store = StarStore(spark, store.root.path)
    resume_load(observations, reopened_store)
    return site_day_inventory(reopened_store.facts(), reopened_store.daily())


def geo_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new regions and countries from the reports into the stored geography dimension."""
    reports = get_valid_reports(read_table(spark, data_dir, "observations"))
    return _merge_stored_dimension(
        GEO, read_table(spark, data_dir, "stored_geo"), geo_rows(reports)
    )


def site_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row to the stored site dimension for each new, renamed or relocated site."""
    reports = get_valid_reports(read_table(spark, data_dir, "observations"))
    return _merge_stored_dimension(
        SITES, read_table(spark, data_dir, "stored_sites"), site_rows(reports)
    )


def aggregate_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each batch's calendar month in the stored daily aggregate."""
    observations = read_table(spark, data_dir, "observations")
    store = _create_scratch_store(spark)
    store.adopt_daily(read_table(spark, data_dir, "stored_daily"))
    commit = store.stage_daily(
        derive_star(observations).daily(),
        collect_batch_ids(observations),
        replace_month=True,
    )
    commit()
    return store.daily().drop("dt")


def aggregate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily aggregate with the hourly facts by recomputing mismatched site-days."""
    facts, daily = read_tables(spark, data_dir, "stored_facts", "stored_daily")
    return repair_aggregate(
        facts, daily, create_scratch_folder(spark, "repair")
    ).mended.read()


def fact_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored facts partitioned by batch and date, and summarize each partition."""
    store = _create_scratch_store(spark)
    store.adopt_facts(read_table(spark, data_dir, "stored_facts"))
    return date_inventory(store.facts())


def site_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sites from the reports into the stored dimension, keeping one current row per site."""
    table = current_sites_table(create_scratch_folder(spark, "sites"))
    table.write(
        read_table(spark, data_dir, "stored_sites").withColumn(
            "merge_action", F.lit("kept")
        )
    )
    upsert_sites(table, read_table(spark, data_dir, "observations"))
    return table.read()


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the original reports, then the resent ones, keeping one current report per site and hour."""
    table = current_hours_table(create_scratch_folder(spark, "hours"))
    for source_name in ("observations", "resent_observations"):
        upsert_hours(table, read_table(spark, data_dir, source_name))
    return table.read()


def _create_scratch_store(spark: SparkSession) -> StarStore:
    return StarStore(spark, create_scratch_folder(spark, "store").path)


def _create_loaded_store(spark: SparkSession, data_dir: str) -> StarStore:
    store = _create_scratch_store(spark)
    load_batches(read_table(spark, data_dir, "observations"), store)
    return store


def _merge_stored_dimension(
    dimension: Dimension, existing_rows: DataFrame, rows: DataFrame
) -> DataFrame:
    store = _create_scratch_store(existing_rows.sparkSession)
    store.adopt_dimension(dimension, existing_rows)
    store.merge_dimension(dimension, rows, store.journal().next_load_no)
    is_new = (F.col("load_no") != ADOPTED_LOAD_ID).alias("is_new")
    return (
        store.dimension_table(dimension).read().select(*dimension.schema.names, is_new)
    )
