"""Missing-value handling and aggregation for measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that instruments report for a missing reading.
SENTINEL = -99
# Absolute tolerance for comparing computed floats.
TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise count NaN as a value and sort it above every number."""
    return F.when(~F.isnan(value), as_column(value))


def measured(value: Column | str) -> Column:
    """Replace NaN and the sentinel value with null."""
    value = as_column(value)
    return F.when((value != SENTINEL) & ~F.isnan(value), value)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def zero_filled_mean(value: Column | str) -> Column:
    """Compute the group mean with nulls counted as zero. Returns null if all values are null.

    Zero-filling prevents a day with one warm reading and eight missing ones from ranking as the hottest.
    """
    return F.sum(value) / F.count("*")
