"""Row derivation and key and attribute lookups for the two hash-keyed dimensions.

A site's surrogate key hashes only its code, while dimension rows are compared on all columns. A renamed or moved
site therefore has multiple rows with the same key, and joining to them fans out its facts. `require_unique` rejects
such a dimension, and `site_history.current_sites` maintains one that avoids the fan-out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationmart.functions.keys import surrogate_key, trimmed_name
from stationmart.functions.measures import nan_to_null
from stationmart.operators.lookup import lookup_join, sample_key_counts
from stationmart.schemas import DOUBLE, GEO_DIMENSION, SITE, SITE_DIMENSION


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    schema: StructType
    natural_key: Sequence[str]
    key: str
    foreign_key: str


GEO = Dimension(
    "geo_location",
    "geo_dimension",
    GEO_DIMENSION,
    ("region", "country"),
    "location_id",
    "fk_location_id",
)
SITES = Dimension(
    "site", "site_dimension", SITE_DIMENSION, (SITE,), "site_id", "fk_site_id"
)
SITE_ATTRIBUTES = ["site_name", "latitude", "longitude"]
DIMENSIONS = {dimension.name: dimension for dimension in (GEO, SITES)}


def geo_rows(reports: DataFrame, separator: str = "") -> DataFrame:
    """Return distinct (region, country) pairs from valid reports, with surrogate key and first-seen batch."""
    by_location = reports.dropna(subset=list(GEO.natural_key)).groupBy(*GEO.natural_key)
    first_seen_df = by_location.agg(F.min("dt").alias("first_dt"))
    return first_seen_df.withColumn(
        GEO.key, surrogate_key(*GEO.natural_key, separator=separator)
    )


def site_rows(reports: DataFrame) -> DataFrame:
    """Return distinct (code, trimmed name, coordinates) from valid reports, with surrogate key and first-seen batch."""
    by_version = reports.groupBy(
        SITE,
        trimmed_name("site_name", SITE).alias("site_name"),
        "latitude",
        "longitude",
    )
    return by_version.agg(F.min("dt").alias("first_dt")).withColumn(
        SITES.key, surrogate_key(SITE)
    )


def deduplicate_dimension(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert NaN to null and drop duplicate rows in an externally produced dimension."""
    columns = (
        nan_to_null(f.name).alias(f.name) if f.dataType == DOUBLE else f.name
        for f in dimension.schema
    )
    return dimension_df.select(*columns).distinct()


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows of `df` missing from `existing_df`, using a null-safe comparison of all dimension columns.

    The outer join is intentional. The optimizer would push an anti join below the aggregate that deduplicates
    `df`, which would hash and shuffle every report.
    """
    row_struct = F.struct(*dimension.schema.names)
    existing_row = F.col("_stored")
    return (
        df.join(
            existing_df.select(row_struct.alias("_stored")),
            row_struct == existing_row,
            "left",
        )
        .filter(existing_row.isNull())
        .drop(existing_row)
    )


def attach_key(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    name: str,
    *,
    columns: Mapping[str, str] | None = None,
    key_name: str | None = None,
    require_unique: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of dimension `name`, along with any other attributes in `tables[name]`.

    `columns` maps each natural-key column of the dimension to the corresponding column of `df`; by default
    the names are the same. Dimension attributes replace input columns of the same name. Unmatched rows get
    nulls, and rows with multiple matches appear once per match. `key_counts` is passed to `lookup_join`.
    """
    if name not in DIMENSIONS or name not in tables:
        raise ValueError(
            f"Unknown dimension {name!r}; choose from {sorted(DIMENSIONS.keys() & tables.keys())}"
        )
    dimension, dimension_df = DIMENSIONS[name], tables[name]
    if columns is None:
        columns = {column: column for column in dimension.natural_key}
    if missing_columns := [
        column
        for column in dimension.natural_key
        if columns.get(column) not in df.columns
    ]:
        raise ValueError(
            f"Dimension {name!r} needs an input column for each of {missing_columns}"
        )
    if require_unique and (
        duplicate := dimension_df.groupBy(*dimension.natural_key)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"Dimension {name!r} has several rows for one natural key: {duplicate.asDict()}"
        )

    join_keys = [columns[column] for column in dimension.natural_key]
    rename_map = {
        **dict(zip(dimension.natural_key, join_keys)),
        dimension.key: key_name or dimension.foreign_key,
    }
    dimension_df = dimension_df.toDF(
        *(rename_map.get(column, column) for column in dimension_df.columns)
    )
    added_columns = [
        column for column in dimension_df.columns if column not in join_keys
    ]
    base_df = df.drop(*added_columns)
    return lookup_join(base_df, dimension_df, join_keys, "left", key_counts).select(
        *base_df.columns, *added_columns
    )


def attach_keys(
    df: DataFrame,
    geo: DataFrame,
    sites: DataFrame,
    *,
    require_unique: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add `fk_location_id` and `fk_site_id` by joining on each dimension's natural-key column names."""
    tables = {GEO.name: geo, SITES.name: sites}
    key_counts = sample_key_counts(df) if key_counts is None else key_counts
    for name in tables:
        df = attach_key(
            df, tables, name, require_unique=require_unique, key_counts=key_counts
        )
    return df


def join_dimension_attributes(
    df: DataFrame, geo: DataFrame, sites: DataFrame
) -> DataFrame:
    """Replace both foreign keys with their dimension attributes, which are null for unmatched keys."""
    output_columns = [
        column
        for column in df.columns
        if column not in (GEO.foreign_key, SITES.foreign_key)
    ]
    key_counts = sample_key_counts(df)
    for dimension, dimension_df in ((GEO, geo), (SITES, sites)):
        join_key = dimension.foreign_key
        df = lookup_join(
            df,
            dimension_df.withColumnRenamed(dimension.key, join_key),
            [join_key],
            "left",
            key_counts,
        )
        output_columns += [
            column for column in dimension.schema.names if column != dimension.key
        ]
    return df.select(*output_columns)
