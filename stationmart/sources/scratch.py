"""Scratch space in the shared folder that `spark.checkpoint.dir` names, or else in the session's warehouse.

Intermediate results are written there as Parquet. Unlike a cache, a written table outlives any executor,
cuts the lineage, and has a size that Spark checks before it chooses to broadcast it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stationmart.sources.folders import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a uniquely named folder that is deleted when its `scratch_scope` or the application exits."""
    folder = (
        _get_shared_folder(spark) / f"stationmart-{label}-{uuid.uuid4().hex}"
    ).create()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        fs, path = folder.hadoop()
        fs.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. DataFrames that read them must not be evaluated later."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it."""
    folder = create_scratch_folder(df.sparkSession, label)
    path = (folder / "rows").path
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def _get_shared_folder(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Folder(spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir"))
