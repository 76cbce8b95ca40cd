"""Validate raw reports and assign rejection reasons to invalid ones.

A report is valid if it has a site code, an hour in 0-23 and a valid calendar date. No other rules apply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.functions.measures import measured, nan_to_null
from stationmart.functions.times import (
    batch_month,
    date_part,
    is_valid_hour,
    month_of,
    report_date,
)
from stationmart.schemas import (
    DAY,
    HOUR,
    OBSERVATIONS,
    SITE,
    SITE_HOUR,
    STRING,
    TEMPERATURE,
    schema,
)
from stationmart.sources.folders import Folder
from stationmart.sources.tables import Table

QUARANTINE = schema(OBSERVATIONS, reason=STRING)


class RejectedBatchError(ValueError):
    """Raised when a batch fails validation during a strict load."""


def _rejection_conditions() -> dict[str, Column]:
    return {
        "no_site": F.col(SITE).isNull(),
        "bad_hour": ~is_valid_hour(HOUR),
        "bad_date": report_date(DAY).isNull(),
    }


def rejection_reason() -> Column:
    """Return a raw report's first failed check (no_site, bad_hour or bad_date), or null if it is valid."""
    return F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in _rejection_conditions().items()
        )
    )


def is_valid() -> Column:
    no_site, bad_hour, bad_date = _rejection_conditions().values()
    return ~no_site & ~bad_hour & ~bad_date


def get_valid_reports(observations: DataFrame) -> DataFrame:
    """Return the valid reports with `normalize_types` applied."""
    return normalize_types(observations.filter(is_valid()))


def normalize_types(observations: DataFrame) -> DataFrame:
    """Parse the date and convert missing temperatures and coordinates to null."""
    conversions = {
        DAY: date_part(DAY),
        TEMPERATURE: measured(TEMPERATURE),
        "latitude": nan_to_null("latitude"),
        "longitude": nan_to_null("longitude"),
    }
    return observations.withColumns(
        {
            name: conversions[name]
            for name in observations.columns
            if name in conversions
        }
    )


def get_invalid_reports(observations: DataFrame) -> DataFrame:
    """Return the invalid reports with their original values and a `reason` column."""
    return observations.filter(~is_valid()).withColumn("reason", rejection_reason())


def write_loadable_and_quarantine(
    observations: DataFrame, folder: Folder
) -> tuple[Table, Table]:
    """Write valid reports to `loadable` and invalid reports to `quarantine`, preserving their raw values."""
    loadable = Table(folder, "loadable", OBSERVATIONS)
    quarantine = Table(folder, "quarantine", QUARANTINE)
    loadable.write(observations.filter(is_valid()))
    quarantine.write(get_invalid_reports(observations))
    return loadable, quarantine


def check_batches(observations: DataFrame) -> DataFrame:
    """Return each batch's error counts, two warning counts, and whether a strict load would accept it."""
    error_conditions = {
        **_rejection_conditions(),
        "no_name": F.col("site_name").isNull(),
        "country_without_region": F.col("country").isNotNull()
        & F.col("region").isNull(),
    }
    flagged = observations.withColumns({**error_conditions, DAY: report_date(DAY)})
    hourly_counts = flagged.groupBy("dt", *SITE_HOUR).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(name).alias(name) for name in error_conditions),
    )
    row_count = F.col("n_rows")
    is_valid_group = sum(map(F.col, _rejection_conditions())) == 0
    batch_counts = hourly_counts.groupBy("dt").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", *error_conditions)),
        F.sum(
            F.when(
                is_valid_group & (month_of(DAY) != batch_month("dt")), row_count
            ).otherwise(0)
        ).alias("outside_month"),
        F.sum(F.when(is_valid_group, row_count - 1).otherwise(0)).alias(
            "repeated_hours"
        ),
    )
    return batch_counts.withColumn("accepted", sum(map(F.col, error_conditions)) == 0)


def require_valid_batches(observations: DataFrame) -> None:
    """Raise `RejectedBatchError` for the earliest batch that `check_batches` does not accept."""
    rejected = check_batches(observations).filter("not accepted").orderBy("dt").first()
    if rejected:
        raise RejectedBatchError(f"Batch {rejected.dt} has faults: {rejected.asDict()}")
