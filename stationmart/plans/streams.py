"""Streaming jobs that replay a stored table in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.schemas import MEASURES, SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import create_scratch_folder
from stationmart.sources.tables import read_table, read_tables
from stationmart.streaming import ingest, sequences, summaries
from stationmart.streaming.job import StreamJob
from stationmart.streaming.replay import replay_csv_files, replay_reports
from stationmart.streaming.star_load import StarLoad


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load streaming reports into a star schema and return the daily aggregate."""
    job = StarLoad(spark, _create_scratch_root(spark))
    replay_reports(
        job, read_table(spark, data_dir, "observations"), order=("dt", "row_id")
    )
    return job.result()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving CSV files and return per-file counts of loaded lines and of quarantined lines by reason."""
    job = ingest.CsvIngest(spark, _create_scratch_root(spark))
    replay_csv_files(job, read_table(spark, data_dir, "csv_lines"))
    return job.result()


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, regardless of how late duplicates arrive."""
    return _replay_job(
        ingest.DistinctReports(spark, _create_scratch_root(spark)), data_dir, *MEASURES
    )


def stream_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts by joining streaming reports to the stored dimensions, flagging unmatched keys."""
    geo, sites = read_tables(spark, data_dir, "stored_geo", "stored_sites")
    job = ingest.KeyLookup(spark, _create_scratch_root(spark), geo, sites)
    return _replay_job(job, data_dir, TEMPERATURE, "region", "country")


def stream_neighbor_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing temperature in the stream once the site's next report arrives."""
    return _replay_job(
        sequences.NeighborFill(spark, _create_scratch_root(spark)),
        data_dir,
        TEMPERATURE,
    )


def stream_frost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's frost episodes, extending and merging them as reports arrive."""
    return _replay_job(
        sequences.FrostEpisodes(spark, _create_scratch_root(spark)),
        data_dir,
        TEMPERATURE,
    )


def stream_daytime_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each site-day's daytime mean, including late-arriving reports."""
    return _replay_job(
        summaries.DaytimeMeans(spark, _create_scratch_root(spark)),
        data_dir,
        TEMPERATURE,
    )


def stream_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's hottest site-day, as published after the final batch."""
    return _replay_job(
        summaries.MonthlyHottestDays(spark, _create_scratch_root(spark)),
        data_dir,
        TEMPERATURE,
    )


def stream_site_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest report and last known temperature."""
    job = summaries.CurrentConditions(spark, _create_scratch_root(spark))
    return _replay_job(job, data_dir, TEMPERATURE, "wind_speed", "pressure")


def _create_scratch_root(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path


def _replay_job(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    """Replay each report's row ID, site, date, hour and extra `columns` through the job, and return its result."""
    replay_reports(
        job,
        read_table(job.root.spark, data_dir, "observations").select(
            "row_id", *SITE_HOUR, *columns
        ),
    )
    return job.result()
