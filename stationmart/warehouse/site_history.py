"""Alternative models for site name and position changes: current values (SCD Type 1) or versions (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.functions.keys import surrogate_key, trimmed_name
from stationmart.functions.measures import nan_to_null
from stationmart.functions.times import epoch_hour, hour_timestamp
from stationmart.operators.grouping import last_per_group
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.operators.ordering import OrderedBlocks
from stationmart.schemas import DAY, HOUR, SITE, SITE_DIMENSION, STRING, schema
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import Table
from stationmart.warehouse.dimensions import SITE_ATTRIBUTES
from stationmart.warehouse.validation import get_valid_reports


def current_sites_table(folder: Folder) -> Table:
    return Table(folder, "current_sites", schema(SITE_DIMENSION, merge_action=STRING))


def upsert_sites(table: Table, observations: DataFrame) -> None:
    """Upsert site attributes from raw reports into a `current_sites_table`."""
    table.merge(observations, current_sites)


def current_sites(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per site code from its latest report with complete attributes, falling back to stored values.

    `merge_action` is `inserted`, `updated`, `unchanged`, or `kept` if the site has no such report.
    """
    attributes = F.struct(*SITE_ATTRIBUTES)
    latest = last_per_group(
        _reports_with_site_attributes(observations),
        [SITE],
        ["hour", "row_id"],
        SITE_ATTRIBUTES,
    )
    existing = (
        stored.filter(F.col(SITE).isNotNull())
        .withColumns({name: nan_to_null(name) for name in ("latitude", "longitude")})
        .groupBy(SITE)
        .agg(
            F.min(attributes).alias("least"),
            F.max(attributes).alias("greatest"),
            F.min("site_id").alias("id"),
        )
    )
    reported = F.col("reported")
    stored_min = F.col("least")
    stored_max = F.col("greatest")
    merge_action = (
        F.when(stored_max.isNull(), "inserted")
        .when(reported.isNull(), "kept")
        .when((reported == stored_min) & (reported == stored_max), "unchanged")
        .otherwise("updated")
    )
    return existing.join(
        latest.select(SITE, attributes.alias("reported")), SITE, "full"
    ).select(
        SITE,
        *(
            F.coalesce(reported, stored_max)[name].alias(name)
            for name in SITE_ATTRIBUTES
        ),
        F.coalesce("id", surrogate_key(SITE)).alias("site_id"),
        merge_action.alias("merge_action"),
    )


def build_site_versions(observations: DataFrame) -> DataFrame:
    """Group a site's consecutive reports with the same name and position into versions, each valid until the next."""
    segments = materialize(
        _collapse_uniform_site_days(_reports_with_site_attributes(observations)),
        "stretches",
    )
    is_version_start = ~F.col("was").eqNullSafe(F.col("previous_was"))
    versioned = (
        OrderedBlocks.cut(
            segments.withColumn("was", F.struct(*SITE_ATTRIBUTES)),
            [SITE, "hour", "row_id"],
        )
        .with_neighbors(["was", "hour"], within=[SITE])
        .with_running_sum("version_no", is_version_start.cast("int"), within=[SITE])
    )
    is_version_end = F.col("was") != F.col("next_was")
    return versioned.rows.groupBy(SITE, "version_no", *SITE_ATTRIBUTES).agg(
        hour_timestamp(F.min("hour")).alias("valid_from"),
        hour_timestamp(F.max(F.when(is_version_end, F.col("next_hour")))).alias(
            "valid_to"
        ),
        F.sum("n_rows").alias("n_rows"),
    )


def join_versions_as_of(observations: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per valid report with the site version in effect at observation time, or nulls if none was.

    `versions` is the output of `build_site_versions`. The as-of join runs on distinct site-hours, and at most
    one version with a non-empty validity interval starts per hour. Each site's window partition is therefore
    bounded by the time range, regardless of the number of reports or attribute changes.
    """
    observed_at = hour_timestamp(epoch_hour(DAY, HOUR)).alias("observed_at")
    reports = get_valid_reports(observations).select("row_id", SITE, observed_at)
    join_keys = [SITE, "observed_at"]
    effective_versions = versions.filter(
        "valid_to is null or valid_to > valid_from"
    ).select(
        SITE,
        F.col("valid_from").alias("observed_at"),
        F.struct("version_no", "valid_from", *SITE_ATTRIBUTES).alias("version"),
    )
    timeline = (
        reports.select(*join_keys)
        .distinct()
        .unionByName(effective_versions, allowMissingColumns=True)
    )
    latest_version = F.max("version").over(
        Window.partitionBy(SITE).orderBy("observed_at")
    )
    version_lookup = (
        timeline.withColumn("held", latest_version)
        .filter("version is null")
        .select(*join_keys, "held.*")
    )
    return materialize_and_join(reports, version_lookup, join_keys).select(
        "row_id", *version_lookup.columns
    )


def _collapse_uniform_site_days(reports: DataFrame) -> DataFrame:
    """Collapse each site-day with constant attributes to one row to reduce sort input. Keep all other reports."""
    site_days = reports.groupBy(SITE, DAY, *SITE_ATTRIBUTES).agg(
        F.min("hour").alias("hour"),
        F.min("row_id").alias("row_id"),
        F.count("*").alias("n_rows"),
    )
    site_days = materialize(site_days, "described-days")
    mixed_days = materialize(
        site_days.groupBy(SITE, DAY).count().filter("count > 1"), "mixed-days"
    )
    mixed_reports = lookup_join(
        reports, mixed_days, [SITE, DAY], "left_semi"
    ).withColumn("n_rows", F.lit(1))
    return lookup_join(site_days, mixed_days, [SITE, DAY], "left_anti").unionByName(
        mixed_reports.select(*site_days.columns)
    )


def _reports_with_site_attributes(observations: DataFrame) -> DataFrame:
    complete_reports = get_valid_reports(observations).dropna(subset=SITE_ATTRIBUTES)
    return complete_reports.withColumns(
        {"site_name": trimmed_name("site_name", SITE), "hour": epoch_hour(DAY, HOUR)}
    )
