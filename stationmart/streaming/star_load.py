"""A streaming job that incrementally updates the star schema, rewriting only the dates affected by each delivery."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stationmart.concurrency import run_concurrently
from stationmart.functions.times import date_part, month_of
from stationmart.operators.lookup import materialize_and_join
from stationmart.operators.ordering import OrderedBlocks
from stationmart.schemas import (
    DATE,
    DAY,
    HOUR,
    LONG,
    OBSERVATIONS,
    SITE,
    TEMPERATURE,
    schema,
)
from stationmart.session import tuned
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import SHARD, Table
from stationmart.streaming.job import StreamJob
from stationmart.warehouse.cleaning import (
    Adjacency,
    filled_gaps,
    materialize_country_modes,
    with_gaps_filled,
)
from stationmart.warehouse.dimensions import (
    GEO,
    SITE_ATTRIBUTES,
    SITES,
    geo_rows,
    site_rows,
)
from stationmart.warehouse.loading import validate_batch_ids
from stationmart.warehouse.star import DIMENSION_COLUMNS, assemble_star
from stationmart.warehouse.store import StarStore
from stationmart.warehouse.validation import (
    get_invalid_reports,
    is_valid,
    normalize_types,
)

# Maps a batch id to a list of dates in yyyy-MM-dd format.
DatesByBatch = dict[str, list[str]]

_ADJACENCY = Adjacency()
# Columns needed to use a report as a neighbor in gap filling, in addition to its batch, site and date.
_BOUNDARY_COLUMNS = [HOUR, "row_id", TEMPERATURE]
# Sparse dates create many small files. With the default 4 MB open cost, Spark would pack the large files into a few tasks.
_BALANCED_SCAN_CONF = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "8m",
}


class StarLoad(StreamJob):
    """Maintains a star schema equal to a batch load of all reports so far. Deliveries must arrive in batch id order.

    `landing` stores raw reports partitioned by date. `outline` summarizes each delivery and site-day with its
    dimension attributes and its first and last report. It identifies the dates affected by a delivery: dates with
    new reports, gaps adjacent to new reports, null countries whose regional mode changed, or changed sites.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = StarStore(spark, (self.root / "star").path)
        landing_schema = schema(OBSERVATIONS, delivery=LONG, day=DATE)
        self.landing = Table(
            self.root, "landing", landing_schema, ("dt", "delivery", "day")
        )
        dimension_schema, boundary_schema = (
            StructType([OBSERVATIONS[name] for name in names])
            for names in (["dt", *DIMENSION_COLUMNS], _BOUNDARY_COLUMNS)
        )
        outline_schema = schema(
            dimension_schema,
            observation_date=DATE,
            count=LONG,
            ends=ArrayType(boundary_schema),
            delivery=LONG,
        )
        self.outline = Table(
            self.root, "outline", outline_schema, ("dt", "delivery"), regroup=False
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("day", F.when(is_valid(), date_part(DAY)))

    def apply(self, changes: DataFrame, delivery: int) -> None:
        with tuned(self.root.spark, _BALANCED_SCAN_CONF):
            self._load(changes, delivery)

    def result(self) -> DataFrame:
        """Return the daily aggregate. The other tables are available through `store`."""
        return self.store.daily()

    def _load(self, changes: DataFrame, delivery: int) -> None:
        spark = self.root.spark
        store = self.store
        journal = self.store.journal()
        if journal.has_finished(f"delivery-{delivery}"):
            return
        batch_ids = self._land(
            changes.withColumn("delivery", F.lit(delivery)), delivery
        )
        if not batch_ids:
            return
        journal.begin(batch_ids)
        landing_df = self.landing.read_partitions(batch_ids)
        outline_df = self.outline.read_partitions(batch_ids)
        country_modes = materialize_country_modes(outline_df, weight="count")
        changed_dates, geo, sites, _ = run_concurrently(
            spark,
            lambda: _collect_changed_dates(outline_df, country_modes, delivery),
            lambda: store.grow_dimension(GEO, geo_rows(outline_df), journal),
            lambda: store.grow_dimension(SITES, site_rows(outline_df), journal),
            lambda: self._quarantine(landing_df.filter("day is null"), delivery),
        )
        if changed_dates:
            star = assemble_star(
                geo,
                sites,
                _refill_gaps(landing_df, outline_df, changed_dates),
                country_modes,
                outline_df,
            )
            shard = store.fact_table.shard_of(
                landing_df.filter(_matches_batch_dates(changed_dates, "day")).select(
                    "dt", F.col("day").alias(DAY)
                )
            )
            run_concurrently(
                spark,
                lambda: store.fact_table.replace_inner_partitions(
                    star.facts().withColumn(SHARD, shard)
                ),
                lambda: self._replace_days(
                    materialize(star.daily(), "daily"), changed_dates
                ),
            )
        journal.finish(f"delivery-{delivery}")

    def _land(self, changes: DataFrame, delivery: int) -> list[str]:
        """Write a delivery to the `landing` and `outline` tables and return its batch ids."""
        batch_ids = validate_batch_ids(self.landing.replace_inner_partitions(changes))
        reports = _parse_landed_reports(
            self.landing.read_partitions(batch_ids).filter(
                F.col("delivery") == delivery
            )
        )
        boundaries = F.array_distinct(
            F.array(
                F.min(F.struct(*_BOUNDARY_COLUMNS)), F.max(F.struct(*_BOUNDARY_COLUMNS))
            )
        ).alias("ends")
        # This is a sort-based aggregation, which is fastest when the first grouping key has high cardinality.
        site_days = reports.groupBy(*DIMENSION_COLUMNS, DAY, "dt", "delivery").agg(
            F.count("*").alias("count"), boundaries
        )
        self.outline.replace_inner_partitions(site_days)
        return batch_ids

    def _quarantine(self, invalid_df: DataFrame, delivery: int) -> None:
        if not invalid_df.filter(F.col("delivery") == delivery).isEmpty():
            self.store.quarantine.replace_partitions(get_invalid_reports(invalid_df))

    def _replace_days(self, daily_df: DataFrame, dates_by_batch: DatesByBatch) -> None:
        """Replace the given dates in the daily aggregate's month partitions, preserving all other dates."""
        for dt, dates in dates_by_batch.items():
            updates_df = (
                daily_df.filter(F.col("dt") == dt)
                .drop("dt")
                .withColumn("obs_month", month_of(DAY))
            )
            dates_df = self.root.spark.range(1).select(
                F.explode(F.lit(dates)).alias(DAY)
            )

            def replace_dates(existing_df: DataFrame, _: DataFrame) -> DataFrame:
                return existing_df.filter(
                    ~F.col(DAY).cast("string").isin(dates)
                ).unionByName(updates_df)

            self.store.daily_table.partition(dt).merge(
                dates_df.select(month_of(DAY).alias("obs_month")), replace_dates
            )


def _parse_landed_reports(landing_df: DataFrame) -> DataFrame:
    """Return valid reports with normalized types, reusing the `day` partition value set by validation on landing."""
    return (
        normalize_types(landing_df.filter("day is not null"))
        .withColumn(DAY, F.col("day"))
        .drop("day")
    )


def _collect_changed_dates(
    outline_df: DataFrame, country_modes: DataFrame, delivery: int
) -> DatesByBatch:
    """Collect the dates affected by a delivery. The driver receives at most one value per batch and date."""
    is_new = F.col("delivery") == delivery
    boundary_df = _boundary_reports(outline_df).withColumn("is_new", is_new)
    boundary_df = (
        OrderedBlocks.cut(boundary_df, _ADJACENCY.order())
        .with_neighbors(["is_new"], within=_ADJACENCY.series())
        .rows
    )
    is_affected_gap = F.col(TEMPERATURE).isNull() & (
        F.col("previous_is_new") | F.col("next_is_new")
    )

    changed_modes = country_modes.subtract(
        materialize_country_modes(outline_df.filter(~is_new), weight="count")
    )
    site_versions = outline_df.groupBy("dt", SITE, *SITE_ATTRIBUTES).agg(
        F.min("delivery").alias("delivery")
    )
    affected_dfs = [
        boundary_df.filter(is_new | is_affected_gap),
        materialize_and_join(
            outline_df.filter("country is null"),
            changed_modes,
            ["dt", "region"],
            "left_semi",
        ),
        outline_df.join(site_versions.filter(is_new), ["dt", SITE], "left_semi"),
    ]
    changed_df = reduce(DataFrame.union, (df.select("dt", DAY) for df in affected_dfs))
    return dict(
        changed_df.groupBy("dt").agg(F.collect_set(F.col(DAY).cast("string"))).collect()
    )


def _refill_gaps(
    landing_df: DataFrame, outline_df: DataFrame, dates_by_batch: DatesByBatch
) -> DataFrame:
    """Return all reports for the given dates with temperature gaps filled.

    From other dates, only the first and last report of each site-day can be neighbors, so only those are read.
    """
    reports = _parse_landed_reports(
        landing_df.filter(_matches_batch_dates(dates_by_batch, "day"))
    ).drop(*SITE_ATTRIBUTES, "delivery")
    boundary_df = _boundary_reports(
        outline_df.filter(~_matches_batch_dates(dates_by_batch, DAY))
    ).drop("delivery")
    gaps = filled_gaps(
        reports.unionByName(boundary_df, allowMissingColumns=True), _ADJACENCY
    ).filter(_matches_batch_dates(dates_by_batch, DAY))
    return with_gaps_filled(reports, materialize(gaps, "gaps")).withColumn(
        "precedence", _ADJACENCY.precedence()
    )


def _boundary_reports(outline_df: DataFrame) -> DataFrame:
    return outline_df.select("dt", "delivery", SITE, DAY, F.inline("ends"))


def _matches_batch_dates(dates_by_batch: DatesByBatch, day: str) -> Column:
    return F.concat_ws("/", "dt", day).isin(
        [f"{dt}/{date}" for dt, dates in dates_by_batch.items() for date in dates]
    )
