"""Referential integrity and reconciliation checks for the star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.series import LOCATION_KEY, SITE_KEY
from stationmart.functions.measures import nan_to_null, zero_filled_mean
from stationmart.functions.times import DAYTIME_LABELS, month_of
from stationmart.schemas import DAY, HOUR, TEMPERATURE
from stationmart.warehouse.dimensions import GEO, SITES


def find_key_conflicts(facts: DataFrame, geo: DataFrame, sites: DataFrame) -> DataFrame:
    """Find duplicate surrogate keys in the dimensions and count the fact rows that would fan out in a join."""
    conflicts = []
    for dimension, table in ((GEO, geo), (SITES, sites)):
        grouped = table.groupBy(F.col(dimension.key).alias("surrogate_key"))
        duplicate_keys = grouped.agg(F.count("*").alias("dimension_rows")).filter(
            F.col("dimension_rows") > 1
        )
        fact_counts = facts.groupBy(
            F.col(dimension.foreign_key).alias("surrogate_key")
        ).count()
        conflicts.append(
            duplicate_keys.join(fact_counts, "surrogate_key", "left").select(
                F.lit(dimension.name).alias("dimension_name"),
                "surrogate_key",
                "dimension_rows",
                F.coalesce("count", F.lit(0)).alias("fact_rows"),
            )
        )
    return reduce(DataFrame.unionByName, conflicts)


def audit_foreign_keys(
    tables: dict[str, DataFrame], geo: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count rows with null or orphaned foreign keys per table, key column and month."""
    key_columns = [LOCATION_KEY, SITE_KEY]
    tagged_tables = (
        df.select(F.lit(name).alias("table_name"), DAY, *key_columns)
        for name, df in tables.items()
    )
    key_counts = (
        reduce(DataFrame.unionByName, tagged_tables)
        .unpivot(["table_name", DAY], key_columns, "key_column", "key")
        .groupBy(
            "table_name", "key_column", F.trunc(DAY, "month").alias("month"), "key"
        )
        .count()
    )
    dimension_keys = geo.select(F.lit(LOCATION_KEY), GEO.key).union(
        sites.select(F.lit(SITE_KEY), SITES.key)
    )
    dimension_keys = (
        dimension_keys.toDF("key_column", "key")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    row_count = F.col("count")
    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()
    return (
        key_counts.join(dimension_keys, ["key_column", "key"], "left")
        .groupBy("table_name", "key_column", month_of("month").alias("obs_month"))
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(F.col("key").isNull(), row_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def reconcile_aggregate(
    facts: DataFrame, daily: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return site-days where the aggregate and facts disagree, labeled `missing`, `unexpected` or `differs`.

    Only dates present in the facts are checked, since the aggregate may retain a longer history.
    """
    expected = (
        facts.filter(F.col(HOUR).isin(DAYTIME_LABELS))
        .groupBy(SITE_KEY, DAY)
        .agg(
            F.when(
                F.count(LOCATION_KEY) > 0, zero_filled_mean(nan_to_null(TEMPERATURE))
            ).alias("fact_mean")
        )
    )
    # Safe to broadcast: four-digit years allow at most 3.7 million distinct dates.
    fact_dates = F.broadcast(facts.select(DAY).distinct())
    mean = nan_to_null("avg_temp")
    stored = (
        daily.join(fact_dates, DAY, "left_semi")
        .groupBy(SITE_KEY, DAY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(mean).alias("stored_min"),
            F.max(mean).alias("stored_max"),
            F.bool_or(mean.isNull()).alias("any_nan"),
        )
    )
    site_days = expected.join(stored, [SITE_KEY, DAY], "full").fillna(
        {"stored_rows": 0}
    )
    is_expected = F.col("fact_mean").isNotNull()
    is_stored = F.col("stored_rows") > 0
    error = F.greatest(
        *(
            F.abs(F.col(name) - F.col("fact_mean"))
            for name in ("stored_min", "stored_max")
        )
    )
    finding = (
        F.when(is_expected & ~is_stored, "missing")
        .when(is_stored & ~is_expected, "unexpected")
        .when(F.col("any_nan") | (error > tolerance), "differs")
    )
    return site_days.filter(finding.isNotNull()).select(
        SITE_KEY,
        DAY,
        finding.alias("finding"),
        "fact_mean",
        "stored_rows",
        "stored_min",
        "stored_max",
    )


def date_inventory(facts: DataFrame) -> DataFrame:
    """Return fact, site and reading counts, plus the first and last hour, per batch and date."""
    return facts.groupBy("dt", DAY).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct(SITE_KEY).alias("n_sites"),
        F.count(nan_to_null(TEMPERATURE)).alias("n_readings"),
        F.min(HOUR).alias("first_hour"),
        F.max(HOUR).alias("last_hour"),
    )


def site_day_inventory(facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Summarize both fact tables for each batch, site and date in `facts`, for comparing two stores."""
    keys = ["dt", SITE_KEY, DAY]
    hourly_stats = facts.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"), F.max(TEMPERATURE).alias("max_temp")
    )
    daily_stats = daily.groupBy(*keys).agg(
        F.count("*").alias("aggregate_rows"), F.max("avg_temp").alias("avg_temp")
    )
    return hourly_stats.join(daily_stats, keys, "left").fillna({"aggregate_rows": 0})
