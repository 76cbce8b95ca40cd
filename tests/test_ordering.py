import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from stationmart.operators.ordering import BLOCK, OrderedBlocks, sort_with_position
from stationmart.schemas import DOUBLE, LONG, STRING, schema
from tests.support import assert_same_rows, make_dataframe

FIELDS = schema(key=STRING, time=DOUBLE, id=LONG, value=LONG)
SORT_COLUMNS = ["key", "time", "id"]


def generate_skewed_rows(n):
    """Generate n rows, about half of which share the same key and time."""
    rng = random.Random(n)
    keys = [None, "", "a", "a ", 'q"\\', "Ｚ", "😀"]
    times = [None, -1e300, 0.1, 1 / 3, float("inf")]
    key_time_pairs = [
        ("hot", 2.0) if rng.random() < 0.5 else (rng.choice(keys), rng.choice(times))
        for _ in range(n)
    ]
    ids = rng.sample(range(-(2**61), 2**61), n)
    return [
        dict(key=key, time=time, id=i, value=rng.randrange(9))
        for (key, time), i in zip(key_time_pairs, ids)
    ]


def sort_rows(rows, nulls_last=False):
    return sorted(
        rows,
        key=lambda row: [
            ((row[name] is None) == nulls_last, row[name]) for name in SORT_COLUMNS
        ],
    )


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize(
    ("n_rows", "n_blocks"), [(0, 4), (1, 4), (9, 1), (9, 50), (6000, 7)]
)
def test_lag_lead_and_running_sum_match_in_memory_reference(
    spark, n_rows, n_blocks, within
):
    rows = generate_skewed_rows(n_rows)
    expected = []
    for _, group in groupby(
        sort_rows(rows), key=lambda row: [row[name] for name in within]
    ):
        ids, values = zip(*((row["id"], row["value"]) for row in group))
        expected += zip(ids, (None, *ids), (*ids[1:], None), accumulate(values))

    blocks = OrderedBlocks.cut(
        make_dataframe(spark, rows, FIELDS), SORT_COLUMNS, n_blocks=n_blocks
    )
    result_df = (
        blocks.with_neighbors(["id"], within)
        .with_running_sum("total", F.col("value"), within)
        .rows
    )
    assert_same_rows(
        result_df.select("id", "previous_id", "next_id", "total"), expected
    )


def test_hot_key_is_distributed_evenly_across_blocks(spark):
    blocks = OrderedBlocks.cut(
        make_dataframe(spark, generate_skewed_rows(20_000), FIELDS),
        SORT_COLUMNS,
        n_blocks=16,
    )
    block_sizes = [row["count"] for row in blocks.rows.groupBy(BLOCK).count().collect()]
    assert len(block_sizes) == 16
    assert max(block_sizes) < 1.4 * 20_000 / 16


def test_block_ids_follow_sort_order_with_thousands_of_blocks(spark):
    blocks = OrderedBlocks.cut(spark.range(30_000), ["id"], n_blocks=5000)
    block_ids = [block_id for _, block_id in sorted(blocks.rows.collect())]
    assert block_ids == sorted(block_ids)
    assert set(block_ids) == set(range(5000))


def test_positions_put_nulls_last_and_match_physical_order(spark):
    rows = generate_skewed_rows(3000)
    result = sort_with_position(
        make_dataframe(spark, rows, FIELDS), SORT_COLUMNS, "position"
    ).collect()
    assert [row.id for row in result] == [
        row["id"] for row in sort_rows(rows, nulls_last=True)
    ]
    assert [row.position for row in result] == list(range(1, 3001))


def test_block_size_stays_bounded_as_row_count_grows(spark):
    blocks = OrderedBlocks.cut(
        spark.range(1_000_000 * spark.sparkContext.defaultParallelism), ["id"]
    )
    assert (
        max(row["count"] for row in blocks.rows.groupBy(BLOCK).count().collect())
        < 750_000
    )
