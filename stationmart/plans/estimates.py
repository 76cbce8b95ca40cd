"""Jobs that fit a model. Prediction jobs also return the actual value where it is known."""

from pyspark.sql import DataFrame, SparkSession

from stationmart.models import (
    anomalies,
    climate_types,
    forecast,
    gap_model,
    homogenization,
    normals,
    warmth,
    weather_codes,
)
from stationmart.sources.tables import read_table, read_tables


def clipped_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly daytime temperature normal, iteratively removing outliers until none remain."""
    return normals.clipped_normals(read_table(spark, data_dir, "observations"))


def site_warmth_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's temperature offset, controlling for the daily weather at its location."""
    return warmth.fit_site_offsets(read_table(spark, data_dir, "stored_daily"))


def series_homogenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenize each site's daily series by detecting and correcting artificial breakpoints."""
    return homogenization.homogenize(
        *read_tables(spark, data_dir, "stored_daily", "stored_sites")
    )


def temperature_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing temperatures, and predict temperatures for a 10% holdout of the site-days."""
    observations = read_table(spark, data_dir, "observations")
    return gap_model.estimate_gaps(
        observations, held_out=gap_model.last_digit_holdout()
    )


def next_day_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daytime mean one day ahead for the latest two months, training on earlier months."""
    return forecast.forecast_next_day(read_table(spark, data_dir, "stored_daily"))


def weather_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weather codes for the latest batch from its other measures, training on earlier batches."""
    return weather_codes.predict_latest_batch(
        read_table(spark, data_dir, "observations")
    )


def site_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites into four climate types by temperature and day-night temperature difference."""
    return climate_types.cluster_sites(
        climate_types.compute_site_features(read_table(spark, data_dir, "observations"))
    )


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each report is for its site and season, and flag those that need review."""
    return anomalies.score_reports(read_table(spark, data_dir, "observations"))
