import pytest
from pyspark.sql import functions as F

from stationmart.operators import tasks
from stationmart.operators.lookup import lookup_join
from stationmart.sources.scratch import materialize
from tests.support import assert_same_rows, create_isolated_session

N_ROWS = 90_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so Spark does not mitigate skew itself."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "16",
    }
    return create_isolated_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(N_ROWS, numPartitions=24).select(
        F.col("id").alias("row_id"), key.alias("key")
    )


def table(spark):
    """Return a materialized lookup table with two rows for each key below 500."""
    return materialize(
        spark.range(1000).select(
            (F.col("id") % 500).alias("key"), F.col("id").alias("value")
        ),
        "table",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("columns", [["row_id", "key"], ["key"]])
def test_salted_join_matches_unsalted_join(spark, shuffling, how, columns):
    def count_by_value(joined_df):
        return joined_df.groupBy(*joined_df.drop("row_id").columns).count()

    salted_df = lookup_join(
        skewed_df(shuffling).select(*columns), table(shuffling), ["key"], how
    )
    assert_same_rows(
        count_by_value(salted_df),
        count_by_value(
            skewed_df(spark).select(*columns).join(table(spark), ["key"], how)
        ),
    )


@pytest.mark.parametrize("columns", [["row_id", "key"], ["key"]])
def test_hot_and_null_keys_are_spread_across_partitions_even_for_identical_rows(
    shuffling, columns
):
    joined_df = lookup_join(
        skewed_df(shuffling).select(*columns), table(shuffling), ["key"], "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_precomputed_key_counts_avoid_scanning_input_for_hot_keys(shuffling):
    failing_df = skewed_df(shuffling).filter(
        F.raise_error("the rows were run").isNull()
    )
    joined_df = lookup_join(
        failing_df,
        table(shuffling),
        ["key"],
        key_counts=skewed_df(shuffling).groupBy("key").count(),
    )
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    def get_join_plan(threshold):
        session = create_isolated_session(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        )
        return (
            lookup_join(skewed_df(session), table(session), ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "SortMergeJoin" not in get_join_plan("1m")
    assert "SortMergeJoin" in get_join_plan("1k")


@pytest.mark.parametrize("kept", ["true", "key != 7"])
def test_join_increases_parallelism_when_shuffle_partitions_are_too_few(
    spark, monkeypatch, kept
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 3000)
    session = create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    )
    joined_df = lookup_join(
        skewed_df(session).filter(kept), table(session), ["key"], "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == skewed_df(spark).filter(kept).join(table(spark), ["key"], "left").count()
    )
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
