"""Skew-tolerant window calculations over a global sort order.

A window partitioned by site would send all rows of a hot site to one task, and an unpartitioned window would
send the whole dataset there. Instead, the rows are range-partitioned into blocks of about equal size, splitting
a key if necessary, and each block is sorted by one task. Adjacent blocks overlap slightly so that lag and lead
work at the boundaries, and one offset per block carries running sums across them.

The boundaries come from a sample, but they only affect load balancing, never the results. They are literals
in the query plan, so a retried task assigns every row to the same block.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stationmart.operators.tasks import task_count

BLOCK = "_block"
# These limit the size of the sample, the boundary list, and the per-block summary that is broadcast.
MAX_BLOCKS = 65_536
MAX_SAMPLES = 1_000_000
SAMPLES_PER_BLOCK = 200


class BlockBoundary(NamedTuple):
    """Two consecutive sampled keys. A block starts at `after`, and both blocks see the rows between the keys."""

    before: dict
    after: dict


class Sample(NamedTuple):
    """A uniform sample of rows and its approximate sampling fraction (`share`)."""

    rows: DataFrame
    share: float


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows with a `_block` number that is non-decreasing when sorted by `order`.

    The order is ascending with nulls first and must have no ties. `rows` is evaluated more than once, so it
    must be deterministic. In all methods, `within` must be a prefix of `order`.
    """

    rows: DataFrame
    order: Sequence[str]
    cuts: Sequence[BlockBoundary]
    shuffled: bool = False

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        *,
        n_blocks: int | None = None,
        n_rows: int | None = None,
        sample: Sample | None = None,
    ) -> OrderedBlocks:
        """Split `rows` into at most `n_blocks` blocks, defaulting to the `task_count` for the input size.

        Passing an approximate `n_rows` saves one scan of the input, and passing a `sample` saves another.
        """
        n_rows = rows.count() if n_rows is None else n_rows
        n_blocks = min(n_blocks or task_count(rows.sparkSession, n_rows), MAX_BLOCKS)
        sample_df, fraction = sample or Sample(rows, 1.0)
        return cls(
            rows,
            order,
            _choose_block_boundaries(sample_df, order, n_blocks, n_rows * fraction),
        )._numbered()

    def with_neighbors(
        self, columns: Sequence[str], within: Sequence[str] = ()
    ) -> OrderedBlocks:
        """Add `previous_<column>` (lag) and `next_<column>` (lead), partitioned by `within`."""
        sort_key = F.struct(*self.order)
        block = F.col(BLOCK)
        near_start = sort_key <= F.get(
            self._keys([boundary.after for boundary in self.cuts]), block - 1
        )
        near_end = sort_key >= F.get(
            self._keys([boundary.before for boundary in self.cuts]), block
        )
        block_ids = F.sequence(
            block - F.when(near_start, 1).otherwise(0),
            block + F.when(near_end, 1).otherwise(0),
        )
        overlapping = self.rows.withColumn("_home", block).withColumn(
            BLOCK, F.explode(block_ids)
        )

        block_window = self._along(within)
        neighbors = {
            f"previous_{name}": F.lag(name).over(block_window) for name in columns
        }
        neighbors |= {
            f"next_{name}": F.lead(name).over(block_window) for name in columns
        }
        rows = (
            self._shuffle(overlapping)
            .withColumns(neighbors)
            .filter(block == F.col("_home"))
            .drop("_home")
        )
        return replace(self, rows=rows, shuffled=True)

    def with_running_sum(
        self, output_col: str, value: Column, within: Sequence[str] = ()
    ) -> OrderedBlocks:
        """Add the inclusive running sum of a non-null `value`, partitioned by `within`."""
        running_window = self._along(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset_window = (
            Window.partitionBy(*within)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_key = F.struct(BLOCK, *within)
        # Only a block's first series can continue from earlier blocks, so there is at most one offset per block.
        offsets = (
            self.rows.groupBy(BLOCK, *within)
            .agg(F.sum(value).alias(output_col))
            .select(
                segment_key.alias("_piece"),
                F.sum(output_col).over(offset_window).alias("_carry"),
            )
            .filter(F.col("_carry").isNotNull())
        )
        rows = (
            (self.rows if self.shuffled else self._shuffle(self.rows))
            .withColumn(output_col, F.sum(value).over(running_window))
            .join(F.broadcast(offsets), segment_key == F.col("_piece"), "left")
            .withColumn(output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0)))
        )
        return replace(self, rows=rows.drop(*offsets.columns), shuffled=True)

    def _numbered(self) -> OrderedBlocks:
        """Assign block numbers by binary search over the boundaries, adding one bit per step."""
        start_keys = [boundary.after for boundary in self.cuts]
        sort_key = F.struct(*self.order)
        block = F.col(BLOCK)
        rows = self.rows.withColumn(BLOCK, F.lit(0))
        for bit in reversed(range(len(start_keys).bit_length())):
            pivots = self._keys(start_keys[2**bit - 1 :: 2 ** (bit + 1)])
            rows = rows.withColumn(
                BLOCK,
                block * 2 + F.when(sort_key >= F.get(pivots, block), 1).otherwise(0),
            )
        return replace(self, rows=rows)

    def _keys(self, keys: Sequence[dict]) -> Column:
        """Build a constant array of keys. Using one JSON string sends even thousands to Spark in a single call."""
        key_type = StructType([self.rows.schema[name] for name in self.order])
        return F.from_json(F.lit(json.dumps(keys)), ArrayType(key_type))

    def _along(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(BLOCK, *within).orderBy(*self.order[len(within) :])

    def _shuffle(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(len(self.cuts) + 1, BLOCK)


def sort_with_position(
    rows: DataFrame, order: Sequence[str], position_col: str
) -> DataFrame:
    """Sort globally in ascending order with nulls last, and add a 1-based row number as `position_col`."""
    null_flags = {f"_no_{name}": F.col(name).isNull() for name in order}
    sort_cols = [column for pair in zip(null_flags, order) for column in pair]
    blocks = OrderedBlocks.cut(
        rows.withColumns(null_flags), sort_cols
    ).with_running_sum(position_col, F.lit(1))
    return blocks.rows.sortWithinPartitions(BLOCK, *sort_cols).select(
        *rows.columns, position_col
    )


def _choose_block_boundaries(
    rows: DataFrame, order: Sequence[str], n_blocks: int, n_rows: float
) -> list[BlockBoundary]:
    """Choose boundaries at the quantiles of a sample. Only the boundaries are collected to the driver."""
    if n_blocks == 1 or n_rows == 0:
        return []
    fraction = min(1.0, min(n_blocks * SAMPLES_PER_BLOCK, MAX_SAMPLES) / n_rows)
    sample = rows.select(*order).sample(fraction, seed=0)
    sorted_keys = sample.agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("keys")
    )
    block_ids = F.sequence(F.lit(1), F.lit(n_blocks - 1))
    quantile_indices = F.transform(
        block_ids, lambda block: (block / n_blocks * F.size("keys")).cast("int")
    )
    pairs = F.transform(
        F.array_except(quantile_indices, F.lit([0])),
        lambda index: F.slice("keys", index, 2),
    )
    return [
        BlockBoundary(*pair)
        for pair in json.loads(sorted_keys.select(F.to_json(pairs)).first()[0])
    ]
