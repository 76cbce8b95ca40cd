"""Per-group aggregation and row selection, using partial aggregation to keep skewed groups cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.operators.lookup import materialize_and_join
from stationmart.operators.tasks import task_count


def aggregate_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    n_rows: int,
    together: Sequence[str] = (),
) -> DataFrame:
    """Aggregate about `n_rows` rows with mostly unique keys in two stages, keeping task size bounded.

    A plain aggregate would buffer each task's entire input and barely reduce it. Instead, the rows are repartitioned
    first, splitting a hot key into one partial group per input partition. The partial results are aggregated again,
    so `aggs` must accept their own output. Groups with equal values in the `together` columns share a partition.
    """
    n_tasks = task_count(df.sparkSession, n_rows)
    partial_keys = [*keys, "_part"]
    partials = (
        df.withColumn("_part", F.spark_partition_id())
        .repartition(n_tasks, *partial_keys)
        .groupBy(*partial_keys)
        .agg(*aggs)
    )
    return partials.repartition(n_tasks, *(together or keys)).groupBy(*keys).agg(*aggs)


def group_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the most frequent non-null `value_col` per group, breaking ties by the smallest value.

    Also returns `mode_rows`, `n_values` (distinct), `null_rows` and `tied` to show how dominant the mode is.
    If `weight_col` is given, it is used as each row's frequency weight.
    """
    counts = df.groupBy(*keys, value_col).agg(F.sum(weight_col or F.lit(1)).alias("n"))
    has_value = F.col(value_col).isNotNull()
    min_mode = F.min(F.when(has_value, F.struct(-F.col("n"), value_col)))[value_col]
    max_mode = F.max(F.when(has_value, F.struct("n", value_col)))[value_col]
    return counts.groupBy(*keys).agg(
        min_mode.alias(value_col),
        F.max(F.when(has_value, F.col("n")).otherwise(0)).alias("mode_rows"),
        F.count(value_col).alias("n_values"),
        F.sum(F.when(has_value, 0).otherwise(F.col("n"))).alias("null_rows"),
        (~min_mode.eqNullSafe(max_mode)).alias("tied"),
    )


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return `columns` from the last row of each group by `order`, including null values."""
    last_row = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def top_with_ties(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), tolerance: float = 0.0
) -> DataFrame:
    """Return all rows whose `value_col` is within `tolerance` of the group maximum, ignoring null and NaN."""
    df = df.filter(~F.isnan(value_col))
    threshold = (F.max(value_col) - tolerance).alias("_threshold")
    if not keys:
        return df.filter(F.col(value_col) >= F.lit(df.agg(threshold).first()[0]))
    joined = materialize_and_join(df, df.groupBy(*keys).agg(threshold), keys)
    return joined.filter(F.col(value_col) >= F.col("_threshold")).select(*df.columns)


def top_ranks(
    df: DataFrame, value_col: str, keys: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked in the top `k` of their group by descending `value_col`. Ties share a rank.

    Ranks are computed on the `k` largest distinct values of each group, which each task pre-filters
    before the shuffle. This avoids sending a large number of tied rows to a single task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(F.col("_place") <= k)
        .withColumn(rank_col, F.sum("count").over(rank_window) - F.col("count") + 1)
        .filter(F.col(rank_col) <= k)
        .select(*keys, value_col, F.col(rank_col).cast("int"))
    )
    return materialize_and_join(df, ranks, [*keys, value_col])
