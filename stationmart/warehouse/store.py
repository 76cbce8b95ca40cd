"""Storage layout of the star schema, and the overwrite and append operations for its tables.

    <root>/geo_dimension/load_no=N/                    rows inserted by load N
    <root>/site_dimension/load_no=N/
    <root>/hourly_fact/dt=.../observation_date=.../    sorted by hour
    <root>/daily_aggregate/dt=.../obs_month=.../
    <root>/quarantine/dt=.../                          invalid reports, with the rejection reason
    <root>/malformed_lines/dt=.../                     CSV lines that could not be parsed as reports
    <root>/journal/                                    load completion records
    <root>/_incoming/, <root>/_replaced/               staged output and replaced output

A store supports one writer at a time. Writes are not atomic across tables: a batch is consistent once the
journal marks it complete. Dimensions are append-only, so even an interrupted load leaves no orphan keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.concurrency import run_concurrently
from stationmart.functions.times import month_of
from stationmart.schemas import (
    DAILY_AGGREGATE,
    DAY,
    HOUR,
    HOURLY_FACT,
    INT,
    STRING,
    schema,
)
from stationmart.sources.csv_lines import MALFORMED_LINES
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import materialize
from stationmart.sources.tables import SHARD, Table
from stationmart.warehouse.dimensions import (
    GEO,
    SITES,
    Dimension,
    find_new_rows,
    deduplicate_dimension,
)
from stationmart.warehouse.journal import LoadJournal
from stationmart.warehouse.validation import QUARANTINE

# Load number assigned to dimension rows imported from another store.
ADOPTED_LOAD_ID = 0


class StarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self.fact_table = Table(
            self.root, "hourly_fact", HOURLY_FACT, ("dt", DAY), sort_by=(HOUR,)
        )
        daily_schema = schema(schema(dt=STRING), DAILY_AGGREGATE, obs_month=STRING)
        self.daily_table = Table(
            self.root, "daily_aggregate", daily_schema, ("dt", "obs_month")
        )
        self.quarantine = Table(self.root, "quarantine", QUARANTINE, ("dt",))
        self.malformed_lines = Table(
            self.root, "malformed_lines", MALFORMED_LINES, ("dt",)
        )

    def journal(self) -> LoadJournal:
        return LoadJournal(self.root / "journal")

    def facts(self) -> DataFrame:
        return self.fact_table.read()

    def daily(self) -> DataFrame:
        return self.daily_table.read().drop("obs_month")

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.dimension_table(dimension).read().select(*dimension.schema.names)

    def dimension_table(self, dimension: Dimension) -> Table:
        """Return the dimension table, including the batch (`first_dt`) and load (`load_no`) that inserted each row."""
        table_schema = schema(dimension.schema, first_dt=STRING, load_no=INT)
        return Table(self.root, dimension.table, table_schema, ("load_no",))

    def merge_dimension(
        self, dimension: Dimension, incoming: DataFrame, load_no: int
    ) -> None:
        """Insert the `incoming` rows not present in earlier loads, creating the dimension if needed.

        Files from earlier loads are never modified. A retried load overwrites its own partition, so the
        merge is idempotent.
        """
        table = self.dimension_table(dimension)
        existing = table.read().filter(F.col("load_no") < load_no)
        table.partition(load_no).write(find_new_rows(incoming, existing, dimension))

    def grow_dimension(
        self, dimension: Dimension, incoming: DataFrame, journal: LoadJournal
    ) -> DataFrame:
        """Merge `incoming` as the journal's next load, and return the full dimension as visible to that load.

        In the result, `first_dt` is the first batch a row is visible to, or null if it is visible to all. A row
        becomes visible to all once its source batch is loaded, so a resumed load matches an uninterrupted one.
        """
        self.merge_dimension(dimension, incoming, journal.next_load_no)
        unrepaired_keys = [f"{load_no}/{dt}" for load_no, dt in journal.unrepaired()]
        is_current_load = F.col("load_no") == journal.next_load_no
        is_pending = is_current_load | F.concat_ws("/", "load_no", "first_dt").isin(
            unrepaired_keys
        )
        merged = (
            self.dimension_table(dimension)
            .read()
            .withColumn("first_dt", F.when(is_pending, F.col("first_dt")))
        )
        if not unrepaired_keys:
            return merged
        # An earlier batch in this load may need a row that an interrupted load inserted for a later batch.
        earliest_dt = F.when(
            F.every(F.col("first_dt").isNotNull()), F.min("first_dt")
        ).alias("first_dt")
        combined = merged.drop("load_no").unionByName(incoming)
        return materialize(
            combined.groupBy(*dimension.schema.names).agg(earliest_dt), dimension.table
        )

    def stage_daily(
        self, daily: DataFrame, batch_ids: Sequence[str], replace_month: bool
    ) -> Callable[[], None]:
        """Stage the aggregate rows for these batches, and return a commit callback that replaces the old rows.

        With `replace_month`, each batch, in order, also overwrites its calendar month across all other batches.
        Precedence is resolved before writing: a new row is skipped if a later batch overwrites its month.
        """
        last_batch_by_month = (
            {f"{dt[:4]}-{dt[4:6]}": dt for dt in sorted(batch_ids)}
            if replace_month
            else {}
        )
        df = daily.withColumn("obs_month", month_of(DAY))
        if last_batch_by_month:
            last_batch_map = F.map_from_arrays(
                F.lit(list(last_batch_by_month)),
                F.lit(list(last_batch_by_month.values())),
            )
            df = df.filter(
                F.col("dt") >= F.coalesce(last_batch_map[F.col("obs_month")], "dt")
            )
        staged = self.daily_table.stage(df)

        def commit() -> None:
            for dt in set(self.daily_table.partition_values()).difference(batch_ids):
                batch_partition = self.daily_table.partition(dt)
                for month in last_batch_by_month:
                    batch_partition.partition(month).clear()
            self.daily_table.commit_partitions(staged, batch_ids)

        return commit

    def adopt(
        self, geo: DataFrame, sites: DataFrame, facts: DataFrame, daily: DataFrame
    ) -> None:
        """Initialize a new store by importing an external star schema."""
        run_concurrently(
            self.root.spark,
            lambda: self.adopt_dimension(GEO, geo),
            lambda: self.adopt_dimension(SITES, sites),
            lambda: self.adopt_facts(facts),
            lambda: self.adopt_daily(daily),
        )

    def adopt_dimension(self, dimension: Dimension, source: DataFrame) -> None:
        """Initialize a dimension from an external table, dropping duplicate rows."""
        deduplicated = deduplicate_dimension(source, dimension).withColumn(
            "first_dt", F.lit(None).cast(STRING)
        )
        self.dimension_table(dimension).create(
            deduplicated.withColumn("load_no", F.lit(ADOPTED_LOAD_ID))
        )

    def adopt_facts(self, facts: DataFrame) -> None:
        """Initialize the hourly facts from an external table."""
        self.fact_table.create(facts.withColumn(SHARD, self.fact_table.shard_of(facts)))

    def adopt_daily(self, daily: DataFrame) -> None:
        """Initialize the aggregate from an external table, using the first day of each row's month as its batch ID."""
        month = month_of(DAY)
        batch_id = F.concat(F.replace(month, F.lit("-")), F.lit("01"))
        self.daily_table.create(daily.withColumns({"dt": batch_id, "obs_month": month}))
