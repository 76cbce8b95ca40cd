"""Jobs that read and inspect deliveries before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.analysis import profiling
from stationmart.schemas import CSV_FIELDS, DAY, HOUR, SITE
from stationmart.sources import csv_lines
from stationmart.sources.csv_folder import read_staged_lines, write_staged_files
from stationmart.sources.csv_headers import infer_columns
from stationmart.sources.scratch import create_scratch_folder
from stationmart.sources.tables import Table, read_table, read_tables
from stationmart.warehouse import cleaning, corrections, site_history, validation
from stationmart.warehouse.archive import write_archive


def csv_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed CSV lines into typed rows and quarantine the malformed ones."""
    folder = create_scratch_folder(spark, "delivery")
    write_staged_files(read_table(spark, data_dir, "csv_lines"), folder / "files")
    parsed = csv_lines.parse_and_materialize(
        read_staged_lines(spark.read, folder / "files")
    )
    Table(folder, "malformed_lines", csv_lines.MALFORMED_LINES).write(
        csv_lines.malformed_lines(parsed)
    )
    return csv_lines.filter_valid_lines(parsed).select(
        "dt", "file_name", *CSV_FIELDS.names
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header, and count its valid lines and its malformed lines by error type."""
    return csv_lines.audit_files(read_table(spark, data_dir, "csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema to detect reordered, unknown or retyped columns before a load."""
    return infer_columns(read_table(spark, data_dir, "csv_lines"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw reports into loadable and quarantine tables, and return each quarantined row with its reason."""
    observations = read_table(spark, data_dir, "observations")
    _, quarantine = validation.write_loadable_and_quarantine(
        observations, create_scratch_folder(spark, "split")
    )
    return quarantine.read().select("row_id", "dt", SITE, HOUR, DAY, "reason")


def batch_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's validation failures and whether a load with `LoadOptions(strict=True)` would accept it."""
    return validation.check_batches(read_table(spark, data_dir, "observations"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, sentinels and value range per batch and measure, to detect missing sensors and scale changes."""
    return profiling.profile_measures(read_table(spark, data_dir, "observations"))


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness per site and month, to identify means based on sparse data."""
    return profiling.monthly_completeness(read_table(spark, data_dir, "observations"))


def region_country_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modal country that cleaning uses to fill blanks per batch and region, and how dominant it is."""
    return cleaning.compute_country_modes(
        validation.get_valid_reports(read_table(spark, data_dir, "observations"))
    )


def site_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each site's name and position, with validity periods."""
    return site_history.build_site_versions(read_table(spark, data_dir, "observations"))


def site_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resent report to its site's name and position as of the report hour."""
    original, resent = read_tables(
        spark, data_dir, "observations", "resent_observations"
    )
    return site_history.join_versions_as_of(
        resent, site_history.build_site_versions(original)
    )


def resent_batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-by-hour changes that would result from replacing the original files with the resent ones."""
    original, resent = read_tables(
        spark, data_dir, "observations", "resent_observations"
    )
    return corrections.diff_resent_batches(original, resent)


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and restated daytime means for site-days with late-arriving reports in a later month's file."""
    return corrections.compute_restated_means(
        read_table(spark, data_dir, "observations")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, median and high temperature percentiles per region and month."""
    return profiling.temperature_quantiles(read_table(spark, data_dir, "observations"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites and site-hours, per batch and cumulatively, from a stored sketch per batch."""
    sketches = profiling.coverage_table(create_scratch_folder(spark, "coverage"))
    profiling.write_coverage_sketches(
        sketches, read_table(spark, data_dir, "observations")
    )
    return profiling.compute_cumulative_coverage(sketches.read())


def heavy_hitter_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with a disproportionate share of a batch's rows, such as from a logger that keeps resending."""
    return profiling.find_heavy_hitter_sites(
        read_table(spark, data_dir, "observations")
    )


def site_ordered_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw reports globally sorted by site, date and hour, and return each report's sort position."""
    archive = write_archive(
        read_table(spark, data_dir, "observations"),
        create_scratch_folder(spark, "archive"),
    )
    return archive.read().select("row_id", "sort_position", SITE, DAY, HOUR)
