"""Cleaning of hourly reports. Each batch is cleaned independently, even when several share a DataFrame."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.concurrency import run_concurrently
from stationmart.functions.keys import trimmed_name
from stationmart.functions.times import day_night, hour_label
from stationmart.operators.grouping import group_mode
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.operators.ordering import OrderedBlocks
from stationmart.schemas import DAY, HOUR, SITE, SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.census import Census
from stationmart.warehouse.validation import get_valid_reports

PREVIOUS_TEMP = f"previous_{TEMPERATURE}"
NEXT_TEMP = f"next_{TEMPERATURE}"

_BATCH_REGION_KEY = ["dt", "region"]
_DAY_PART_KEY = ["dt", SITE, DAY, "day_night"]


@dataclass(frozen=True)
class Adjacency:
    """Defines neighboring reports within a batch, ordered by site, date and hour regardless of the time between them.

    across_sites: the ordering continues across site boundaries, so a gap in a site's first report can be filled
        using the previous site's last report.
    repeats_by_value: duplicate reports for a site-hour are ordered by temperature, nulls first,
        instead of by `row_id`. Use this for input with no arrival order.
    """

    across_sites: bool = True
    repeats_by_value: bool = False

    def order(self) -> list[str]:
        return [
            "dt",
            *SITE_HOUR,
            *([TEMPERATURE] if self.repeats_by_value else []),
            "row_id",
        ]

    def series(self) -> list[str]:
        return ["dt"] if self.across_sites else ["dt", SITE]

    def precedence(self) -> Column:
        """Return a numeric sort key that is highest for a site-hour's last report, as ordered before gap filling."""
        return (
            F.coalesce(TEMPERATURE, F.lit(float("-inf")))
            if self.repeats_by_value
            else F.col("row_id")
        )


def compute_country_modes(reports: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the most frequent country per batch and region, with counts showing how dominant it is."""
    modes = group_mode(
        reports.filter(F.col("region").isNotNull()),
        _BATCH_REGION_KEY,
        "country",
        weight,
    )
    return modes.withColumnsRenamed(
        {
            "mode_rows": "country_rows",
            "n_values": "n_countries",
            "null_rows": "blank_rows",
        }
    )


def materialize_country_modes(
    reports: DataFrame, weight: str | None = None
) -> DataFrame:
    """Materialize the countries selected by `compute_country_modes` as a scratch table."""
    modes = compute_country_modes(reports, weight).select(
        *_BATCH_REGION_KEY, F.col("country").alias("usual_country")
    )
    return materialize(modes, "countries")


def fill_countries(
    reports: DataFrame, country_modes: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Fill null countries with the mode for their batch and region from `materialize_country_modes`, if any."""
    joined_df = lookup_join(
        reports, country_modes, _BATCH_REGION_KEY, "left", key_counts
    )
    return joined_df.withColumn(
        "country", F.coalesce("country", "usual_country")
    ).select(*reports.columns)


def neighbor_mean() -> Column:
    """Return the mean temperature of the previous and next reports, or null if either is missing."""
    return (F.col(PREVIOUS_TEMP) + F.col(NEXT_TEMP)) / 2


def filled_gaps(
    reports: DataFrame, adjacency: Adjacency = Adjacency(), census: Census | None = None
) -> DataFrame:
    """Return only the reports with a null temperature, imputed with the mean of their two neighbors.

    Imputation uses the original neighbor values, so consecutive gaps stay null. Finding neighbors requires sorting
    all reports, but only the few gap rows carry their remaining columns through the shuffle.
    """
    required_columns = list(dict.fromkeys([*adjacency.order(), TEMPERATURE]))
    payload = F.struct(
        *(name for name in reports.columns if name not in required_columns)
    )
    narrow_df = reports.select(
        *required_columns, F.when(F.col(TEMPERATURE).isNull(), payload).alias("others")
    )
    stats_kwargs = (
        {"n_rows": census.n_rows, "sample": census.sample()} if census else {}
    )
    blocks = OrderedBlocks.cut(narrow_df, adjacency.order(), **stats_kwargs)
    gaps = blocks.with_neighbors([TEMPERATURE], within=adjacency.series()).rows.filter(
        F.col(TEMPERATURE).isNull()
    )
    return (
        gaps.withColumn(TEMPERATURE, neighbor_mean())
        .select("*", "others.*")
        .select(*reports.columns)
    )


def with_gaps_filled(reports: DataFrame, gaps: DataFrame) -> DataFrame:
    """Replace null-temperature reports with the output of `filled_gaps`. No sort runs if `gaps` is materialized."""
    return reports.filter(F.col(TEMPERATURE).isNotNull()).unionByName(gaps)


def clean(observations: DataFrame, adjacency: Adjacency = Adjacency()) -> DataFrame:
    """Return one cleaned row per valid report.

    Strips site codes from names, fills null countries and isolated temperature gaps, and formats the hour as HH:00.
    Adds `day_night`, plus `avg_temp` and `count_temp` per batch, site, date and `day_night`. `count_temp` counts
    non-null readings after filling. `avg_temp` treats missing readings as zero, and is null if all are missing.
    """
    reports = get_valid_reports(observations)
    day_part = day_night(HOUR).alias("day_night")
    temperature_aggs = F.sum(TEMPERATURE).alias("total"), F.count(TEMPERATURE).alias(
        "count_temp"
    )
    census = Census.take(
        observations, [SITE, DAY, day_part, "region", "country"], *temperature_aggs
    )
    gaps, country_modes = run_concurrently(
        observations.sparkSession,
        lambda: materialize(filled_gaps(reports, adjacency, census), "gaps"),
        lambda: materialize_country_modes(census.groups, weight="count"),
    )
    # The census row counts already include gap rows, so imputed values only add to `total` and `count_temp`.
    imputed_totals = gaps.groupBy("dt", SITE, DAY, day_part).agg(*temperature_aggs)
    means = census.groups.unionByName(imputed_totals, allowMissingColumns=True).groupBy(
        *_DAY_PART_KEY
    )
    means = means.agg(
        (F.sum("total") / F.sum("count")).alias("avg_temp"),
        F.sum("count_temp").alias("count_temp"),
    )

    filled_df = fill_countries(
        with_gaps_filled(reports, gaps), country_modes, census.groups
    ).select("*", day_part)
    enriched_df = materialize_and_join(
        filled_df, means, _DAY_PART_KEY, key_counts=census.groups
    )
    formatted_columns = {
        HOUR: hour_label(HOUR),
        "site_name": trimmed_name("site_name", SITE),
    }
    return enriched_df.select(*filled_df.columns, "avg_temp", "count_temp").withColumns(
        formatted_columns
    )
