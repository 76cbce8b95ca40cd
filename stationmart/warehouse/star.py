"""Transform raw reports into the four tables of the star schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationmart.concurrency import run_concurrently
from stationmart.schemas import SITE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.census import Census
from stationmart.warehouse.cleaning import (
    Adjacency,
    fill_countries,
    filled_gaps,
    materialize_country_modes,
    with_gaps_filled,
)
from stationmart.warehouse.dimensions import (
    GEO,
    SITE_ATTRIBUTES,
    SITES,
    Dimension,
    geo_rows,
    site_rows,
)
from stationmart.warehouse.facts import build_daily_aggregates, build_hourly_facts
from stationmart.warehouse.validation import get_valid_reports

# Row counts grouped by these columns are enough to build both dimensions and impute missing countries.
DIMENSION_COLUMNS = [SITE, *SITE_ATTRIBUTES, *GEO.natural_key]


@dataclass(frozen=True)
class StarSchema:
    """Both dimensions, plus the cleaned reports and key frequencies used to build the two fact tables."""

    geo: DataFrame
    sites: DataFrame
    cleaned: DataFrame
    key_counts: DataFrame

    def facts(self) -> DataFrame:
        return build_hourly_facts(self.cleaned, self.geo, self.sites, self.key_counts)

    def daily(self) -> DataFrame:
        return build_daily_aggregates(
            self.cleaned, self.geo, self.sites, self.key_counts
        )


def _materialize_dimension(dimension: Dimension, rows: DataFrame) -> DataFrame:
    return materialize(rows, dimension.table)


def derive_star(
    observations: DataFrame,
    adjacency: Adjacency = Adjacency(),
    write_dimension: Callable[
        [Dimension, DataFrame], DataFrame
    ] = _materialize_dimension,
    census: Census | None = None,
) -> StarSchema:
    """Derive the star schema for any number of batches.

    Pass a `census` grouped by `DIMENSION_COLUMNS` to avoid recomputing it.
    `write_dimension` persists the dimension rows derived from the reports and returns the table used for key
    lookups. The default returns only those rows, as if the store were empty.
    """
    census = census or Census.take(observations, DIMENSION_COLUMNS)
    measures = (
        get_valid_reports(observations)
        .drop(*SITE_ATTRIBUTES)
        .withColumn("precedence", adjacency.precedence())
    )
    gap_fills, geo, sites, country_modes = run_concurrently(
        observations.sparkSession,
        lambda: materialize(filled_gaps(measures, adjacency, census), "gaps"),
        lambda: write_dimension(GEO, geo_rows(census.groups)),
        lambda: write_dimension(SITES, site_rows(census.groups)),
        lambda: materialize_country_modes(census.groups, weight="count"),
    )
    return assemble_star(
        geo, sites, with_gaps_filled(measures, gap_fills), country_modes, census.groups
    )


def assemble_star(
    geo: DataFrame,
    sites: DataFrame,
    reports: DataFrame,
    country_modes: DataFrame,
    counts: DataFrame,
) -> StarSchema:
    """Build a `StarSchema`, imputing countries in both `reports` and their `counts` by `DIMENSION_COLUMNS`."""
    return StarSchema(
        geo,
        sites,
        fill_countries(reports, country_modes, counts),
        fill_countries(counts, country_modes, counts),
    )
