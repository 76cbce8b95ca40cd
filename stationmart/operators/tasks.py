"""Task sizing: scale the number of tasks with the input so that task size stays bounded."""

import math

from pyspark.sql import SparkSession

# A task needs just over 100 MB to sort or group this many full report rows.
ROWS_PER_TASK = 500_000


def tasks_needed(n_rows: float) -> int:
    return math.ceil(n_rows / ROWS_PER_TASK)


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks needed for `n_rows`, with a minimum of one per core."""
    return max(spark.sparkContext.defaultParallelism, tasks_needed(n_rows))
