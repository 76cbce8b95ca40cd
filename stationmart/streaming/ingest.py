"""Streaming ingestion jobs for CSV parsing, deduplication and dimension key lookup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.functions.times import hour_label
from stationmart.schemas import (
    BOOLEAN,
    CSV_FIELDS,
    DATE,
    DOUBLE,
    HOUR,
    LONG,
    MEASURE_FIELDS,
    SITE,
    SITE_HOUR_FIELDS,
    STRING,
    TEMPERATURE,
    schema,
)
from stationmart.sources.csv_lines import GOOD, SKIPPED, parse_lines
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import Table
from stationmart.streaming.job import StreamJob
from stationmart.warehouse.dimensions import GEO, SITES, attach_keys
from stationmart.warehouse.validation import rejection_reason, get_valid_reports


class CsvIngest(StreamJob):
    """Routes each line of a CSV file stream to the typed `loaded` table or the `quarantine` table.

    The input stream comes from `csv_folder.read_delivered_lines` or `csv_folder.read_staged_lines`. Quarantined
    lines have an `outcome` of malformed, no_site, bad_hour or bad_date.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        source_fields = schema(dt=STRING, file_name=STRING)
        self.loaded = self.delivery_table("loaded", schema(source_fields, CSV_FIELDS))
        self.quarantine = self.delivery_table(
            "quarantine", schema(source_fields, line_text=STRING, outcome=STRING)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        quarantine_reason = F.when(F.col("status") != GOOD, "malformed").otherwise(
            rejection_reason()
        )
        parsed_df = (
            parse_lines(stream_df)
            .filter(F.col("status") != SKIPPED)
            .withColumn("outcome", quarantine_reason)
        )
        return parsed_df.withColumn(
            "line_text", F.when(F.col("outcome").isNotNull(), F.col("line_text"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df, "parsed")
        self.loaded.partition(batch_id).write(
            parsed_df.filter(F.col("outcome").isNull())
        )
        self.quarantine.partition(batch_id).write(
            parsed_df.filter(F.col("outcome").isNotNull())
        )

    def result(self) -> DataFrame:
        """Return line counts by file and outcome."""
        loaded_df = self.loaded.read().withColumn("outcome", F.lit("loaded"))
        lines_df = loaded_df.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("dt", "file_name", "outcome").agg(
            F.count("*").alias("n_lines")
        )


class DistinctReports(StreamJob):
    """Deduplicates reports, appending each once regardless of how often or how late it is resent.

    The deduplication key is site, date, hour and all measures. `dropDuplicates` would shuffle every duplicate
    of a report to one task. An aggregation combines them before the shuffle and keeps the timestamp of the
    report's first trigger in state. Reports seen again with a different timestamp are dropped. Micro-batches
    can share a timestamp, so each is also anti-joined against only the earlier batches with that timestamp.
    """

    FIELDS = schema(SITE_HOUR_FIELDS, MEASURE_FIELDS)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        table_schema = schema(self.FIELDS, seen=LONG, delivery=LONG)
        self.reports = Table(
            self.root,
            "distinct_reports",
            table_schema,
            ("seen", "delivery"),
            regroup=False,
        )

    def clock(self) -> Column:
        return F.unix_millis(F.current_timestamp())

    def changes(self, stream_df: DataFrame) -> DataFrame:
        grouped = (
            get_valid_reports(stream_df)
            .withColumn("now", self.clock())
            .groupBy(*self.FIELDS.names)
        )
        return grouped.agg(
            F.min("now").alias("seen"), F.max("now").alias("last_seen")
        ).filter("seen = last_seen")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df, "fresh")
        dedup_key = F.struct(*self.FIELDS.names)
        if row := new_df.select("seen").first():
            ts_partition = self.reports.partition(row.seen)
            existing_df = (
                ts_partition.read()
                .filter(F.col("delivery") < batch_id)
                .select(dedup_key.alias("stored"))
            )
            ts_partition.partition(batch_id).write(
                new_df.join(existing_df, dedup_key == F.col("stored"), "left_anti")
            )

    def result(self) -> DataFrame:
        return self.reports.read().select(*self.FIELDS.names)


class KeyLookup(StreamJob):
    """Appends one fact with dimension keys per valid report. `resolved` is false if its site or location is unmatched.

    Dimensions are read as of job creation. Multiple dimension rows for a site never cause join fan-out.
    Keys are looked up per micro-batch, not in a stream-static join, so skewed site keys can be detected and salted.
    """

    FIELDS = schema(
        row_id=LONG,
        observation_date=DATE,
        observation_time=STRING,
        screen_temperature=DOUBLE,
        fk_location_id=STRING,
        fk_site_id=STRING,
        resolved=BOOLEAN,
    )

    def __init__(
        self, spark: SparkSession, root: str, geo: DataFrame, sites: DataFrame
    ):
        super().__init__(spark, root)
        self.geo = geo
        self.site_keys = materialize(
            sites.groupBy(SITE).agg(F.min(SITES.key).alias(SITES.key)), "site-keys"
        )
        self.facts = self.delivery_table("keyed_facts", self.FIELDS)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reports_df = get_valid_reports(stream_df).withColumn(HOUR, hour_label(HOUR))
        return reports_df.select(
            "row_id", *SITE_HOUR_FIELDS.names, TEMPERATURE, *GEO.natural_key
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_resolved = (
            F.col(GEO.foreign_key).isNotNull() & F.col(SITES.foreign_key).isNotNull()
        )
        facts_df = attach_keys(batch_df, self.geo, self.site_keys)
        self.facts.partition(batch_id).write(
            facts_df.withColumn("resolved", is_resolved)
        )

    def result(self) -> DataFrame:
        return self.facts.read().select(*self.FIELDS.names)
