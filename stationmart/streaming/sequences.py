"""Stateful streaming jobs that process each site's reports in order.

Per-key state functions would send all reports for a skewed site to a single Python call. These jobs instead
store state in tables and merge it with each micro-batch using evenly distributed batch operations.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stationmart.analysis.series import site_hour_window
from stationmart.functions.times import epoch_hour, hour_timestamp, month_of
from stationmart.operators.ordering import OrderedBlocks
from stationmart.operators.runs import RUN_ID, assign_run_ids
from stationmart.schemas import (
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
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import Table
from stationmart.streaming.job import StreamJob
from stationmart.streaming.upserts import DELETED, UpsertTable
from stationmart.warehouse.cleaning import NEXT_TEMP, PREVIOUS_TEMP
from stationmart.warehouse.validation import get_valid_reports

# Frost hours that are at most this many hours apart belong to the same episode.
MAX_THAW_HOURS = 3


class NeighborFill(StreamJob):
    """Imputes missing temperatures, emitting each affected report once the site's next report arrives.

    `filled_temp` is the mean of the previous and next readings by `row_id`, which must increase across
    micro-batches. The state holds each site's latest report and the preceding reading.
    """

    FIELDS = schema(
        row_id=LONG, forecast_site_code=LONG, next_row_id=LONG, filled_temp=DOUBLE
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.fills = self.delivery_table("fills", self.FIELDS)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_reports(stream_df).select(SITE, "row_id", TEMPERATURE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = (
            self._last_reports(batch_id - 1)
            .read()
            .unionByName(batch_df, allowMissingColumns=True)
        )
        blocks = OrderedBlocks.cut(reports_df, [SITE, "row_id"]).with_neighbors(
            ["row_id", TEMPERATURE], [SITE]
        )
        previous_temp = F.coalesce(PREVIOUS_TEMP, "reading_before")
        is_last = F.col("next_row_id").isNull()
        imputed_df = blocks.rows.select(
            *batch_df.columns,
            previous_temp.alias("reading_before"),
            "next_row_id",
            ((previous_temp + F.col(NEXT_TEMP)) / 2).alias("filled_temp"),
        )
        last_or_missing_df = materialize(
            imputed_df.filter(is_last | F.col(TEMPERATURE).isNull()), "gaps"
        )
        self.fills.partition(batch_id).write(last_or_missing_df.filter(~is_last))
        self._last_reports(batch_id).write(last_or_missing_df.filter(is_last))

    def result(self) -> DataFrame:
        return self.fills.read().select(*self.FIELDS.names)

    def _last_reports(self, batch_id: int) -> Table:
        """Return the state table written by a batch. Two tables alternate so a retry reads the same input state."""
        state_schema = schema(
            forecast_site_code=LONG,
            row_id=LONG,
            screen_temperature=DOUBLE,
            reading_before=DOUBLE,
        )
        return Table(self.root, f"last_reports_{batch_id % 2}", state_schema)


class FrostEpisodes(StreamJob):
    """Maintains each site's frost episodes. Late reports may extend or merge episodes, or lower their `min_temp`.

    Each episode stores its frost hours, so duplicate hours are counted once. A micro-batch recomputes and
    upserts only the episodes near its own frost hours, combining their stored hours with the new ones.
    The table is partitioned by `months` range, such as 2024-01_2024-02, and unaffected partitions are pruned on read.
    """

    FIELDS = schema(
        forecast_site_code=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        frost_hours=LONG,
        min_temp=DOUBLE,
    )

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 10):
        super().__init__(spark, root)
        table_schema = schema(self.FIELDS, hours=ArrayType(INT), months=STRING)
        table = Table(self.root, "frost_episodes", table_schema, ("months",))
        self.episodes = UpsertTable(table, ["months", SITE, "first_at"], fold_every)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        frost_df = get_valid_reports(stream_df).filter(F.col(TEMPERATURE) < 0)
        return frost_df.select(
            SITE,
            epoch_hour(DAY, HOUR).alias("hour"),
            F.col(TEMPERATURE).alias("min_temp"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_hours_df = materialize(
            batch_df.groupBy(SITE, "hour").agg(F.min("min_temp").alias("min_temp")),
            "frost",
        )
        affected_df = materialize(
            _find_nearby_episodes(self.episodes.read_before(batch_id), new_hours_df),
            "reopened",
        )
        existing_hours_df = affected_df.withColumn("hour", F.explode("hours")).select(
            *new_hours_df.columns
        )
        merged_df = _build_episodes(existing_hours_df.unionByName(new_hours_df))
        # Delete affected episodes whose key is absent from the merged result: they are now part of a longer episode.
        updates_df = merged_df.join(
            affected_df.select(*self.episodes.key), self.episodes.key, "full"
        )
        self.episodes.upsert(
            updates_df.withColumn(DELETED, F.col("hours").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.episodes.read().select(*self.FIELDS.names)


def _find_nearby_episodes(episodes_df: DataFrame, hours_df: DataFrame) -> DataFrame:
    """Return episodes within `MAX_THAW_HOURS` of a day on which the same site has a frost hour in `hours_df`."""

    def to_day(hour: Column) -> Column:
        return F.floor(hour / 24)

    days = F.sequence(
        to_day(F.array_min("hours") - MAX_THAW_HOURS),
        to_day(F.array_max("hours") + MAX_THAW_HOURS),
    )
    frost_days_df = hours_df.select(SITE, to_day(F.col("hour")).alias("day")).distinct()
    months = F.array(
        _month_from_epoch_hour(F.col("hour") - MAX_THAW_HOURS),
        _month_from_epoch_hour(F.col("hour") + MAX_THAW_HOURS),
    )
    start = F.substring_index("months", "_", 1)
    end = F.substring_index("months", "_", -1)
    overlaps = [
        F.lit(row[0]).between(start, end)
        for row in hours_df.select(F.explode(months)).distinct().collect()
    ]
    candidates_df = episodes_df.filter(reduce(or_, overlaps, F.lit(False)))
    nearby_df = candidates_df.withColumn("day", F.explode(days)).join(
        frost_days_df, [SITE, "day"], "left_semi"
    )
    return nearby_df.drop("day").distinct()


def _build_episodes(hours_df: DataFrame) -> DataFrame:
    is_same_episode = (
        F.col("hour") - F.lag("hour").over(site_hour_window()) <= MAX_THAW_HOURS
    )
    runs = assign_run_ids(hours_df, site_hour_window(), is_same_episode).groupBy(
        SITE, RUN_ID
    )
    return runs.agg(
        hour_timestamp(F.min("hour")).alias("first_at"),
        hour_timestamp(F.max("hour")).alias("last_at"),
        F.size(F.collect_set("hour")).cast("long").alias("frost_hours"),
        F.min("min_temp").alias("min_temp"),
        F.collect_set("hour").alias("hours"),
        F.concat_ws(
            "_",
            _month_from_epoch_hour(F.min("hour")),
            _month_from_epoch_hour(F.max("hour")),
        ).alias("months"),
    )


def _month_from_epoch_hour(hour: Column) -> Column:
    return month_of(hour_timestamp(hour))
