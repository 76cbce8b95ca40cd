"""Skew-tolerant joins from a large DataFrame to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.operators.tasks import tasks_needed
from stationmart.sources.scratch import materialize, release

# Parquet compresses so well that the row count is also checked before a broadcast, unless the files are tiny.
MAX_BROADCAST_ROWS = 1_500_000
TINY_BYTES = 64 << 10
# Fraction of rows sampled to detect hot keys. The sample only affects load balancing; all rows are joined.
SAMPLE_FRACTION = 0.01
# A key with fewer rows than this is never worth salting.
MIN_HOT_KEY_ROWS = 5_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting `lookup_df` if it is small and salting hot keys otherwise.

    `lookup_df` should be read from files, since Spark's size estimates are unreliable otherwise. `key_counts` holds
    the `on` columns and an approximate row `count`. Pass it to avoid evaluating an expensive `df` just to sample it.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, key_counts)


def materialize_and_join(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Materialize `summary_df` so that its size is known, then join to it with `lookup_join`."""
    return lookup_join(df, materialize(summary_df, "summary"), on, how, key_counts)


def sample_key_counts(df: DataFrame) -> DataFrame:
    """Return a weighted sample to use as `key_counts` for any columns of `df`. Chained joins on `df` can reuse it."""
    return df.sample(SAMPLE_FRACTION, seed=0).withColumn(
        "count", F.lit(round(1 / SAMPLE_FRACTION))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` across tasks in proportion to its row count.

    Only the `lookup_df` rows with hot keys are replicated. Adaptive query execution also splits skewed partitions,
    but it uses compressed size and so misses skew from near-identical rows. The sort-merge hint stops Spark from
    broadcasting `df`, whose size it underestimates after an explode. The partition count is increased if the
    session has too few shuffle partitions for the input.
    """
    join_key = F.struct(*on)
    key_counts = sample_key_counts(df) if key_counts is None else key_counts
    counts = materialize(
        key_counts.groupBy(join_key.alias("_key")).agg(F.sum("count").alias("count")),
        "keys",
    )
    n_rows, max_key_rows = counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, tasks_needed(n_rows))
    rows_per_task = max(n_rows / n_tasks, MIN_HOT_KEY_ROWS)

    def sort_merge_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if n_tasks > n_partitions:
            left = left.repartition(n_tasks, *keys)
            right = right.repartition(n_tasks, *keys)
        return left.join(right.hint("merge"), keys, how)

    if max_key_rows <= rows_per_task:
        release(counts)
        return sort_merge_join(df, lookup_df, list(on))

    # Fewer than `n_tasks` keys can exceed `rows_per_task`, which bounds the size of this broadcast.
    hot_keys = counts.filter(F.col("count") > rows_per_task).select(
        "_key", F.ceil(2 * F.col("count") / rows_per_task).alias("_salts")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), join_key == F.col("_key"), "left"
        ).select(*side.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(_deterministic_salt(df), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return sort_merge_join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that spreads even duplicate rows and, unlike a random salt, is stable across task retries."""
    return F.xxhash64("row_id") if "row_id" in df.columns else F.spark_partition_id()


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold` and the row limit."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= max_bytes and (
        size_bytes <= TINY_BYTES or df.count() <= MAX_BROADCAST_ROWS
    )
