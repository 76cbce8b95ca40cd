"""Single change point detection for the mean of a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.functions.measures import TOLERANCE


def find_best_splits(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    value_col: str,
    min_size: int,
) -> DataFrame:
    """Return the first row after the best split of each series, with `n`, `shift` and `score`.

    `shift` is the mean after the split minus the mean before it. With k of n values before the split, `score` is
    |shift| * sqrt(k (n - k) / n). Ties go to the earliest split, and each segment needs at least `min_size` values.
    One running sum scores all splits. Each series is sorted in a single task, so it should have one row per time step.
    """
    series_window = Window.partitionBy(*series_cols).orderBy(time_col)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    k = F.col("_k")
    n = F.col("n")
    prefix_sum = F.col("_earlier")
    total = F.col("_total")
    shift = (total - prefix_sum) / (n - k) - prefix_sum / k
    window_aggs = {
        "_k": F.count("*").over(preceding_window),
        "n": F.count("*").over(full_window),
        "_earlier": F.sum(value_col).over(preceding_window),
        "_total": F.sum(value_col).over(full_window),
    }
    return (
        df.withColumns(window_aggs)
        .filter((k >= min_size) & (n - k >= min_size))
        .withColumns({"shift": shift, "score": F.abs(shift) * F.sqrt(k * (n - k) / n)})
        .withColumn("_behind", F.max("score").over(full_window) - F.col("score"))
        .filter(F.col("_behind") <= TOLERANCE)
        .withColumn("_place", F.row_number().over(series_window))
        .filter(F.col("_place") == 1)
        .select(*df.columns, "n", "shift", "score")
    )
