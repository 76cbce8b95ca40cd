"""Sharding by minimax contiguous partition: minimize the largest shard while preserving the order of the groups.

The minimum feasible capacity is found by binary search with a greedy feasibility check. The search uses only the
total sizes of runs of adjacent groups and assumes that a multi-group run can be split anywhere, which gives a lower
bound. Runs that contain a split point are then subdivided until every split point falls on a group boundary and
the bound is exact. This takes only a few aggregations over the sizes, regardless of the number of groups.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    text_of,
    unwrap_documents,
)
from stationmart.operators.ordering import OrderedBlocks
from stationmart.sources.scratch import materialize

# Each pass refines at most three runs per split point, each into at most 2**SPLIT_BITS subruns.
SPLIT_BITS = 10


class Run(NamedTuple):
    """The groups with keys from `first` to `last` inclusive, and their total size."""

    first: int
    last: int
    size: int


class Partition(NamedTuple):
    """The size of the largest shard, and the starting group key of each shard after the first."""

    capacity: int
    cuts: list[int]


def shard_documents(
    docs: DataFrame, n_shards: int, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return each row's `columns` with its `size`, `shard` and `slot` (a consecutive 0-based index in the shard).

    The size is the text's UTF-8 byte length plus one for a separator. Identical texts form one group and share a
    shard; null and empty texts count as identical. Groups are ordered by text hash, which shuffles the corpus
    deterministically. Duplicate rows and rows with a null id each get their own slot. If there are fewer groups than
    shards, the trailing shards are empty.
    """
    size = (F.octet_length(text_of()) + F.lit(1).cast("long")).alias("size")
    sized_docs = docs.select(
        F.struct(*columns).alias("doc"),
        *identity_columns(),
        F.xxhash64(text_of()).alias("group_key"),
        size
    )
    sized_docs = materialize(sized_docs, "sizes")
    sharded_docs = sized_docs.withColumn(
        "shard",
        _shard_for_key(
            F.col("group_key"), minimax_partition(sized_docs, n_shards).cuts
        ),
    )
    blocks = OrderedBlocks.cut(sharded_docs, ["shard", "group_key", *IDENTITY_COLUMNS])
    numbered_docs = blocks.with_running_sum("position", F.lit(1), within=["shard"]).rows
    return unwrap_documents(
        numbered_docs,
        {"size": F.col("size"), "shard": F.col("shard"), "slot": F.col("position") - 1},
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents as Parquet partitioned by `shard`. `path` must not already exist."""
    shard_documents(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def minimax_partition(
    items: DataFrame, n_shards: int, split_bits: int = SPLIT_BITS
) -> Partition:
    """Return the contiguous partition that minimizes the largest shard.

    `items` must have a long `group_key` and a positive `size`. It is scanned multiple times.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    runs = _collect_run_sizes(items, F.shiftright("group_key", 64 - split_bits))
    if not runs:
        return Partition(0, [])
    while True:
        bounds = [0, *accumulate(run.size for run in runs)]
        capacity = _min_feasible_capacity(runs, bounds, n_shards)
        split_points = [
            (bisect_right(bounds, end) - 1, end)
            for end in _fill_greedily(runs, bounds, capacity, n_shards)
        ]
        split_run_indices = [
            index for index, end in split_points if bounds[index] != end
        ]
        if not split_run_indices:
            starts = _balanced_shard_starts(bounds, capacity, n_shards)
            return Partition(
                capacity, [runs[index].first for index in starts if index < len(runs)]
            )
        # Refining a run can shift its split point slightly, so refine the adjacent runs as well.
        runs_to_refine = {
            run
            for index in split_run_indices
            for run in runs[max(index - 1, 0) : index + 2]
            if run.first < run.last
        }
        runs = sorted(
            set(runs)
            .difference(runs_to_refine)
            .union(_collect_run_sizes(items, _subrun_id(runs_to_refine, split_bits)))
        )


def _min_feasible_capacity(runs: list[Run], bounds: list[int], n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        return _fill_greedily(runs, bounds, capacity, n_shards)[-1] == bounds[-1]

    return bisect_left(range(bounds[-1] + 1), True, key=is_feasible)


def _fill_greedily(
    runs: list[Run], bounds: list[int], capacity: int, n_shards: int
) -> list[int]:
    """Return the cumulative size at the end of each shard, filling greedily without splitting single-group runs."""
    ends = [0]
    for _ in range(n_shards):
        end = min(ends[-1] + capacity, bounds[-1])
        index = bisect_right(bounds, end) - 1
        ends.append(
            bounds[index]
            if index == len(runs) or runs[index].first == runs[index].last
            else end
        )
    return ends[1:]


def _balanced_shard_starts(
    bounds: list[int], capacity: int, n_shards: int
) -> list[int]:
    """Return the starting run index of each shard after the first, as close to an even split as `capacity` allows.

    Greedy filling would leave the trailing shards undersized, or empty if one very large group sets the capacity.
    """
    n_runs = len(bounds) - 1
    min_starts = [n_runs]
    for _ in range(n_shards - 1):
        min_starts.append(bisect_left(bounds, bounds[min_starts[-1]] - capacity))
    starts = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        assigned_size = bounds[starts[-1]]
        target = assigned_size + (bounds[-1] - assigned_size) // (n_remaining + 1)
        upper_index = bisect_left(bounds, target)
        nearest = min(
            upper_index,
            max(upper_index - 1, 0),
            key=lambda index: abs(bounds[index] - target),
        )
        max_start = min(
            bisect_right(bounds, assigned_size + capacity) - 1, n_runs - n_remaining
        )
        starts.append(
            max(
                min(nearest, max_start),
                min_starts[n_remaining],
                min(starts[-1] + 1, n_runs),
            )
        )
    return starts[1:]


def _collect_run_sizes(items: DataFrame, run_id: Column) -> list[Run]:
    """Collect the key range and total size for each non-null `run_id`, in key order."""
    run_items = items.select(run_id.alias("run"), "group_key", "size").filter(
        F.col("run").isNotNull()
    )
    totals = run_items.groupBy("run").agg(
        F.min("group_key"), F.max("group_key"), F.sum("size")
    )
    return sorted(Run(*row) for row in totals.drop("run").collect())


def _subrun_id(runs: set[Run], split_bits: int) -> Column:
    """Return each key's subrun id, or null if it is outside `runs`. A run covers all keys with a given bit prefix."""
    prefixes = defaultdict(list)
    for run in runs:
        suffix_bits = (run.first ^ run.last).bit_length()
        prefixes[suffix_bits].append(run.first >> suffix_bits)
    key = F.col("group_key")
    cases = (
        F.when(
            F.shiftright(key, suffix_bits).isin(values),
            key.bitwiseAND(-1 << max(suffix_bits - split_bits, 0)),
        )
        for suffix_bits, values in prefixes.items()
    )
    return F.coalesce(*cases)


def _shard_for_key(
    key: Column, split_keys: Sequence[int], first_shard: int = 0
) -> Column:
    if not split_keys:
        return F.lit(first_shard)
    mid = len(split_keys) // 2
    upper_shard = _shard_for_key(key, split_keys[mid + 1 :], first_shard + mid + 1)
    return F.when(
        key < split_keys[mid], _shard_for_key(key, split_keys[:mid], first_shard)
    ).otherwise(upper_shard)
