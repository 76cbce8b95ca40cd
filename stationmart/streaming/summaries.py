"""Streaming aggregates, upserted into tables.

Spark partially aggregates each delivery before the shuffle and keeps fixed-size state per key, so a high-volume
site needs no more state than any other. Only the keys updated by a delivery reach the sink, with their new
totals, which makes the writes idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.functions.measures import TOLERANCE, zero_filled_mean
from stationmart.functions.times import epoch_hour, hour_timestamp, is_daytime, month_of
from stationmart.operators.grouping import top_with_ties
from stationmart.schemas import (
    DATE,
    DAY,
    DOUBLE,
    HOUR,
    INT,
    LONG,
    SITE,
    STRING,
    TEMPERATURE,
    TIMESTAMP,
    schema,
)
from stationmart.sources.tables import Table
from stationmart.streaming.job import StreamJob
from stationmart.streaming.upserts import UpsertTable
from stationmart.warehouse.validation import get_valid_reports


class DaytimeMeans(StreamJob):
    """Maintains the mean daytime temperature for each site-day."""

    FIELDS = schema(
        forecast_site_code=LONG,
        observation_date=DATE,
        n_rows=LONG,
        count_temp=LONG,
        avg_temp=DOUBLE,
        max_temp=DOUBLE,
    )

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 10):
        super().__init__(spark, root)
        table = Table(
            self.root,
            "daytime_means",
            schema(self.FIELDS, obs_month=STRING),
            ("obs_month",),
        )
        self.means = UpsertTable(table, ["obs_month", SITE, DAY], fold_every)

    def changes(self, feed: DataFrame) -> DataFrame:
        by_site_day = (
            get_valid_reports(feed).filter(is_daytime(HOUR)).groupBy(SITE, DAY)
        )
        return by_site_day.agg(
            F.count("*").alias("n_rows"),
            F.count(TEMPERATURE).alias("count_temp"),
            zero_filled_mean(TEMPERATURE).alias("avg_temp"),
            F.max(TEMPERATURE).alias("max_temp"),
            month_of(DAY).alias("obs_month"),
        )

    def apply(self, changes: DataFrame, delivery: int) -> None:
        self.means.upsert(changes, delivery)

    def result(self) -> DataFrame:
        return self.means.read().select(*self.FIELDS.names)


class MonthlyHottestDays(DaytimeMeans):
    """Extends `DaytimeMeans` to publish each month's hottest site-days.

    Usually the current top rows only need to be compared with the updated site-days. However, a late report can
    lower a top row's mean, so the whole month is re-ranked whenever one of its top rows is updated.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 10):
        super().__init__(spark, root, fold_every)
        leaders_schema = schema(
            obs_month=STRING,
            forecast_site_code=LONG,
            observation_date=DATE,
            avg_temp=DOUBLE,
        )
        self.leaders = Table(self.root, "leaders", leaders_schema, ("obs_month",))

    def apply(self, changes: DataFrame, delivery: int) -> None:
        super().apply(changes, delivery)
        self.leaders.merge(
            self.means.recent.partition(delivery).read(), self._choose_leaders
        )

    def _choose_leaders(self, leaders: DataFrame, changes: DataFrame) -> DataFrame:
        months_to_rerank = (
            leaders.join(changes, self.means.key).select("obs_month").distinct()
        )
        needs_rerank = F.col("obs_month").isin(
            [row.obs_month for row in months_to_rerank.collect()]
        )
        incremental_candidates = leaders.unionByName(
            changes.select(*leaders.columns)
        ).filter(~needs_rerank)
        candidates = incremental_candidates.unionByName(
            self.means.read().filter(needs_rerank).select(*leaders.columns)
        )
        return top_with_ties(candidates, "avg_temp", ["obs_month"], TOLERANCE)

    def result(self) -> DataFrame:
        return self.leaders.read()


class CurrentConditions(StreamJob):
    """Maintains each site's latest report and latest non-null temperature, by event time."""

    FIELDS = schema(
        forecast_site_code=LONG,
        last_report_at=TIMESTAMP,
        wind_speed=INT,
        pressure=INT,
        last_temp_at=TIMESTAMP,
        last_temp=DOUBLE,
        n_rows=LONG,
    )

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 10):
        super().__init__(spark, root)
        self.board = UpsertTable(
            Table(self.root, "current_conditions", self.FIELDS), [SITE], fold_every
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        by_site = (
            get_valid_reports(feed)
            .withColumn("hour", epoch_hour(DAY, HOUR))
            .groupBy(SITE)
        )
        has_reading = F.col(TEMPERATURE).isNotNull()
        latest_df = by_site.agg(
            F.max(F.struct("hour", "row_id", "wind_speed", "pressure")).alias("report"),
            F.max(F.when(has_reading, F.struct("hour", "row_id", TEMPERATURE))).alias(
                "reading"
            ),
            F.count("*").alias("n_rows"),
        )
        return latest_df.select(
            SITE,
            hour_timestamp("report.hour").alias("last_report_at"),
            "report.wind_speed",
            "report.pressure",
            hour_timestamp("reading.hour").alias("last_temp_at"),
            F.col("reading")[TEMPERATURE].alias("last_temp"),
            "n_rows",
        )

    def apply(self, changes: DataFrame, delivery: int) -> None:
        self.board.upsert(changes, delivery)

    def result(self) -> DataFrame:
        return self.board.read()
