"""Data profiling for incoming batches: measure ranges, network coverage and heavy-hitter sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stationmart.functions.measures import SENTINEL, measured, nan_to_null
from stationmart.functions.times import DAYTIME_HOURS, month_of
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import (
    DAY,
    HOUR,
    LONG,
    MEASURES,
    SITE,
    SITE_HOUR,
    STRING,
    TEMPERATURE,
    schema,
)
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import Table
from stationmart.warehouse.validation import get_valid_reports

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, for a standard error under 1%.
SKETCH_BITS = 14
# The quantile rank error is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def profile_measures(observations: DataFrame) -> DataFrame:
    """Profile each measure per batch: null and sentinel counts, and exact distinct count, range and mean of the rest."""
    numeric = observations.select(
        "dt", *(nan_to_null(F.col(m).cast("double")).alias(m) for m in MEASURES)
    )
    histogram = (
        numeric.unpivot("dt", MEASURES, "measure", "raw")
        .groupBy("dt", "measure", "raw")
        .count()
    )
    raw = F.col("raw")
    value = measured("raw")
    count = F.col("count")
    n_values = F.sum(F.when(value.isNotNull(), count).otherwise(0))
    return histogram.groupBy("dt", "measure").agg(
        F.sum(F.when(raw.isNull(), count).otherwise(0)).alias("n_null"),
        F.sum(F.when(raw == SENTINEL, count).otherwise(0)).alias("n_sentinel"),
        n_values.alias("n_values"),
        F.count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(F.sum(value * count), n_values).alias("mean_value"),
    )


def monthly_completeness(observations: DataFrame) -> DataFrame:
    """Compute the days and hours reported, and the fraction of all hours with a reading, per site and month.

    Each day's hours are encoded as a bitmask, so two plain aggregations produce all the distinct counts.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), F.col(HOUR))
    daytime_mask = sum(1 << hour for hour in DAYTIME_HOURS)
    site_days = (
        get_valid_reports(observations)
        .groupBy(SITE, DAY)
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or(hour_bit).alias("reported"),
            F.bit_or(
                F.when(F.col(TEMPERATURE).isNotNull(), hour_bit).otherwise(0)
            ).alias("read"),
        )
    )
    hours_reported = F.sum(F.bit_count("reported"))
    hours_with_reading = F.sum(F.bit_count("read"))
    return site_days.groupBy(SITE, month_of(DAY).alias("obs_month")).agg(
        F.count("*").alias("days_reported"),
        hours_reported.alias("hours_reported"),
        hours_with_reading.alias("hours_with_reading"),
        F.count_if(F.col("read").bitwiseAND(daytime_mask) == daytime_mask).alias(
            "full_days"
        ),
        (F.sum("n_rows") - hours_reported).alias("surplus_rows"),
        (hours_with_reading / (24 * F.dayofmonth(F.last_day(F.min(DAY))))).alias(
            "completeness"
        ),
    )


def temperature_quantiles(observations: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th temperature percentiles per region and month with a mergeable sketch."""
    readings = get_valid_reports(observations).filter(F.col(TEMPERATURE).isNotNull())
    quantiles = F.percentile_approx(TEMPERATURE, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return readings.groupBy("region", month_of(DAY).alias("obs_month")).agg(
        F.count("*").alias("n_readings"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
    )


def find_heavy_hitter_sites(
    observations: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find sites with at least `min_share` of a batch's rows. Map-side aggregation keeps exact counts cheap."""
    grouped = observations.filter(F.col(SITE).isNotNull()).groupBy("dt", SITE)
    counts = materialize(grouped.agg(F.count("*").alias("est_rows")), "site-counts")
    totals = counts.groupBy("dt").agg(F.sum("est_rows").alias("batch_rows"))
    return materialize_and_join(counts, totals, ["dt"]).filter(
        F.col("est_rows") >= min_share * F.col("batch_rows")
    )


def coverage_table(folder: Folder) -> Table:
    table_schema = schema(
        dt=STRING, n_rows=LONG, sites=BinaryType(), site_hours=BinaryType()
    )
    return Table(folder, "coverage_sketches", table_schema, ("dt",))


def write_coverage_sketches(table: Table, observations: DataFrame) -> None:
    """Overwrite each input batch's partition with fixed-size HyperLogLog sketches of its sites and site-hours."""
    sketches = (
        get_valid_reports(observations)
        .groupBy("dt")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(SITE, SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64(*SITE_HOUR), SKETCH_BITS).alias("site_hours"),
        )
    )
    table.replace_partitions(sketches)


def compute_cumulative_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of sites and site-hours from one sketch row per batch."""
    running_window = Window.orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch_columns = ("sites", "site_hours")
    return sketches.select(
        "dt",
        "n_rows",
        *(F.hll_sketch_estimate(c).alias(f"batch_{c}") for c in sketch_columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(c).over(running_window)).alias(
                f"total_{c}"
            )
            for c in sketch_columns
        ),
    )
