"""Read named Parquet inputs from a data folder and manage the partitioned tables that jobs write."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationmart import schemas
from stationmart.sources import swapping
from stationmart.sources.folders import Folder, validate_folder_name

INPUT_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "resent_observations": schemas.OBSERVATIONS,
    "csv_lines": schemas.CSV_LINES,
    "stored_geo": schemas.GEO_DIMENSION,
    "stored_sites": schemas.SITE_DIMENSION,
    "stored_facts": schemas.HOURLY_FACT,
    "stored_daily": schemas.DAILY_AGGREGATE,
}

# Optional salt column, used alongside the partition columns when rebalancing. It is not written to the table.
SHARD = "_shard"
MIN_ROWS_PER_SHARD = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).filter(F.lit(False))


@dataclass(frozen=True)
class Table:
    """A Parquet table at `<root>/<name>`. Only one application may write to it at a time.

    Every write is fully staged before it is committed, so its query can safely read from the same table.
    With `regroup`, rows are first rebalanced by the partition columns to produce fewer, larger files; Spark
    splits any partition that is too large for one task.
    """

    root: Folder
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    regroup: bool = True

    def __post_init__(self):
        validate_folder_name(self.name)

    @property
    def folder(self) -> Folder:
        return self.root / self.name

    def read(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        spark = self.root.spark
        if not self.folder.exists():
            return empty_dataframe(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given top-level partitions without listing the files of any other partition."""
        paths = [
            self.partition(value).folder.path
            for value in self.partition_values()
            if value in values
        ]
        if not paths:
            return empty_dataframe(self.root.spark, self.schema)
        reader = self.root.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def partition(self, value: object) -> "Table":
        """Return one top-level partition as a `Table`, without that partition column."""
        column, *subpartition_cols = self.partition_by
        fields = StructType([field for field in self.schema if field.name != column])
        return replace(
            self,
            name=f"{self.name}/{column}={value}",
            schema=fields,
            partition_by=subpartition_cols,
        )

    def partition_values(self) -> list[str]:
        return self.folder.partition_values(self.partition_by[0])

    def shard_of(self, sample_df: DataFrame, fraction: float = 1.0) -> Column:
        """Build a `SHARD` salt that spreads large partitions across tasks, based on row counts in `sample_df`.

        `sample_df` represents the given `fraction` of the data. Spark's own skew handling uses compressed size, so
        it misses large partitions of near-identical rows. Collects one count per partition folder to the driver.
        """
        key = F.concat_ws(
            "/", *(F.col(name).cast("string") for name in self.partition_by)
        )
        counts = dict(
            sample_df.groupBy(*self.partition_by)
            .count()
            .select(key, F.col("count") / fraction)
            .collect()
        )
        n_tasks = int(self.root.spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(sum(counts.values()) / n_tasks, MIN_ROWS_PER_SHARD)
        shard_counts = {
            name: math.ceil(size / rows_per_task)
            for name, size in counts.items()
            if size > rows_per_task
        }
        if not shard_counts:
            return F.lit(0)
        n_shards = F.from_json(F.lit(json.dumps(shard_counts)), "map<string,int>")[key]
        return F.pmod(F.spark_partition_id(), F.coalesce(n_shards, F.lit(1)))

    def create(self, rows: DataFrame) -> None:
        """Write a new table, raising `FileExistsError` if it already exists."""
        if self.folder.exists():
            raise FileExistsError(self.folder.path)
        self.write(rows)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        swapping.swap_in(self.stage(rows), self.root, self.name)

    def clear(self) -> None:
        swapping.retire_folder(self.root, self.name)

    def replace_partitions(self, rows: DataFrame, values: Sequence[str] = ()) -> None:
        """Overwrite the top-level partitions present in `rows` or listed in `values`, leaving the rest unchanged.

        Unlike a dynamic partition overwrite, this removes all existing subpartitions of a replaced partition.
        """
        self.commit_partitions(self.stage(rows), values)

    def stage(self, rows: DataFrame, label: str = "write") -> Folder:
        """Write `rows` in the table's layout to a staging folder hidden from readers. This is the expensive phase."""
        if self.partition_by and self.regroup:
            rows = rows.hint(
                "rebalance", *self.partition_by, *{SHARD}.intersection(rows.columns)
            )
        rows = rows.select(*self.schema.names)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        staging_folder = swapping.new_staging_folder(self.root, label)
        rows.write.partitionBy(*self.partition_by).parquet(staging_folder.path)
        return staging_folder

    def commit_partitions(
        self, staging_folder: Folder, values: Sequence[str] = ()
    ) -> None:
        """Move staged partitions into the table. This is the fast commit phase of `replace_partitions`."""
        if not self.partition_by:
            swapping.swap_in(staging_folder, self.root, self.name)
            return
        column = self.partition_by[0]
        staged_values = staging_folder.partition_values(column)
        for value in set(values).difference(staged_values):
            self.partition(value).clear()
        for value in staged_values:
            swapping.swap_in(
                staging_folder / f"{column}={value}",
                self.root,
                self.partition(value).name,
            )
        self.folder.create()
        swapping.clean_up_staging_folder(staging_folder)

    def replace_inner_partitions(self, rows: DataFrame) -> list[str]:
        """Overwrite the second-level partitions present in `rows` and return the affected top-level values."""
        outer, inner = self.partition_by[:2]
        staging_folder = self.stage(rows)
        values = staging_folder.partition_values(outer)
        for value in values:
            subfolder = staging_folder / f"{outer}={value}"
            for part in subfolder.partition_values(inner):
                swapping.swap_in(
                    subfolder / f"{inner}={part}",
                    self.root,
                    self.partition(value).partition(part).name,
                )
        swapping.clean_up_staging_folder(staging_folder)
        return values

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge_fn(existing_df, updates_df)`.

        If the application fails mid-commit, the next merge completes that commit first, so no existing rows
        are lost. `updates_df` is read twice.
        """
        self.finish_merge()
        affected_values = []
        if self.partition_by and self.folder.exists():
            keys_df = updates_df.select(self.partition_by[0]).distinct()
            affected_values = [
                row[0]
                for row in keys_df.select(
                    F.col(self.partition_by[0]).cast("string")
                ).collect()
            ]
        existing_df = (
            self.read_partitions(affected_values) if self.partition_by else self.read()
        )
        self.commit_partitions(
            self.stage(merge_fn(existing_df, updates_df), self._merge_label),
            affected_values,
        )

    def finish_merge(self) -> None:
        for staging_folder in swapping.list_completed_staging_folders(
            self.root, self._merge_label
        ):
            self.commit_partitions(staging_folder)

    @property
    def _merge_label(self) -> str:
        return f"merge-{self.name.replace('/', '-')}"
