"""Detection of runs of consecutive rows in a series (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RUN_ID = "_run"


def assign_run_ids(
    df: DataFrame, series_window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a `_run` ID that increments over `series_window` at each row where `continues_run` is false or null.

    Each series is sorted in a single task. Use this on data already aggregated to one row per hour or day, so the
    date range bounds its size. For raw rows, use `OrderedBlocks.with_running_sum`.
    """
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = df.withColumn(RUN_ID, F.when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn(RUN_ID, F.sum(RUN_ID).over(running_window))
