"""Approximate nearest neighbor search by Euclidean distance, using an inverted multi-index.

Entries are ordered by cell and split into shards of roughly equal size, so a large cell spans several shards.
Each query probes cells nearest first and is routed to their shards, where candidates are reranked using the
original vectors. The required search depth depends on the data and is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from stationmart.llm.codebooks import Codebooks, squared_distances
from stationmart.llm.documents import materialize_with_shuffle_cleanup
from stationmart.sources.scratch import release

# Caps the index at 512 * 512 cells, which bounds the per-cell counts collected to the driver and sent to tasks.
MAX_CENTROIDS = 512
ENTRIES_PER_CELL = 16
SHARD_SIZE = 2048
QUERIES_PER_BLOCK = 1024
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell long"


class MultiIndex(NamedTuple):
    """An inverted multi-index of `entries` (`vec_id`, `vector`, `cell`, `shard`). Cell `c` starts at `cell_offsets[c]`."""

    codebooks: Codebooks
    entries: DataFrame
    cell_offsets: np.ndarray
    shard_size: int

    @property
    def n_entries(self) -> int:
        return int(self.cell_offsets[-1])

    @property
    def n_dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)


def build_index(
    vectors: DataFrame, max_training: int = 20_000, shard_size: int = SHARD_SIZE
) -> MultiIndex:
    """Index `vectors` (`vec_id`, `embedding`), fitting the codebooks on up to `max_training` rows sampled by hash.

    A row is skipped if its id is null, or if its vector is null, all zeros, contains a null or non-finite value, or
    is not of the most common dimension. Duplicate ids keep their smallest vector. Other columns are ignored.
    """
    prepared = materialize_with_shuffle_cleanup(_prepare_vectors(vectors), "vectors")
    n_dimensions = (
        prepared.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    valid_vectors = prepared.filter(F.size("vector") == n_dimensions)
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id"))
        .limit(max_training)
        .toArrow()["vector"]
    )
    n_centroids = min(
        math.isqrt(valid_vectors.count() // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(
        _to_matrix(sample) if len(sample) else np.zeros((1, n_dimensions)), n_centroids
    )

    @F.arrow_udf("long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(_to_matrix(batch)))

    entries = materialize_with_shuffle_cleanup(
        valid_vectors.withColumn("cell", assign_cells("vector")), "entries"
    )
    release(prepared)
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        counts["cell"].to_numpy(), counts["count"].to_numpy(), codebooks.n_cells
    ).astype(np.int64)
    offsets = lengths_to_offsets(cell_sizes)
    cells = vectors.sparkSession.createDataFrame(
        counts.append_column("first", [offsets[counts["cell"].to_numpy()]])
    )
    shard = F.floor(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "count")) / shard_size
    ).alias("shard")
    entries = entries.join(F.broadcast(cells), "cell").select(
        "vec_id", "vector", "cell", shard
    )
    return MultiIndex(codebooks, entries, offsets, shard_size)


def search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    """Find each query's `k` nearest neighbors, excluding its own id, by probing enough cells to cover `depth` entries.

    Returns `query_id`, a 1-based `rank`, `vec_id`, the exact distance as `score`, and the entry's `cell`. Ties go to
    the smaller id. Queries (`vec_id`, `embedding`) are filtered and deduplicated as in `build_index`.
    """
    return _search(
        index,
        _prepare_vectors(queries).filter(F.size("vector") == index.n_dimensions),
        k,
        depth,
    )


def depth_for_recall(
    index: MultiIndex, k: int, recall: float = 0.98, n_queries: int = 128
) -> int:
    """Return the minimum search depth that reaches `recall` at `k` for `n_queries` entries sampled by hash."""
    queries = (
        index.entries.orderBy(F.desc(F.xxhash64("vec_id")))
        .limit(n_queries)
        .select("vec_id", "vector")
    )
    queries = materialize_with_shuffle_cleanup(queries, "trials")
    ground_truth = (
        _search(index, queries, k, index.n_entries)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    true_cells = dict(ground_truth.collect())
    cell_sizes = np.diff(index.cell_offsets)
    required_depths = [1]
    for query in queries.collect():
        probe_order = np.fromiter(
            index.codebooks.walk(np.array(query.vector)), np.int64
        )
        entries_before = lengths_to_offsets(cell_sizes[probe_order])[
            probe_order.argsort()
        ]
        required_depths.extend(entries_before[true_cells.get(query.vec_id, [])] + 1)
    release(queries)
    return int(np.quantile(required_depths, recall, method="higher"))


def _search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    """Run the search, cogrouping by shard and query block so that both sides of each group are bounded in size."""
    n_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    layout = {
        "codebooks": index.codebooks,
        "offsets": index.cell_offsets,
        "shard_size": index.shard_size,
    }
    route = partial(_route_queries, depth=max(depth, k + 1), **layout)
    # Repartition explicitly: routing is expensive relative to query size, so Spark would size these tasks poorly.
    partitioned = queries.repartition(n_blocks, "vec_id")
    probes = partitioned.mapInArrow(
        route, "query_id long, query array<double>, shard long, cells array<long>"
    )
    probes = materialize_with_shuffle_cleanup(
        probes.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))),
        "probes",
    )
    shard_blocks = probes.groupBy("shard").agg(F.collect_set("block").alias("blocks"))
    entries = (
        index.entries.join(shard_blocks, "shard")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )

    def rerank(group_probes: pa.Table, group_entries: pa.Table) -> pa.Table:
        return _rerank(group_probes, group_entries, k)

    group_keys = ["shard", "block"]
    candidates = (
        probes.groupBy(*group_keys)
        .cogroup(entries.groupBy(*group_keys))
        .applyInArrow(rerank, _RESULT_SCHEMA)
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score", "cell").filter(
        F.col("rank") <= k
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    offsets: np.ndarray,
    shard_size: int,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query for each shard that contains cells the query probes."""
    cell_sizes = np.diff(offsets).tolist()
    for batch in batches:
        for row_index, query in enumerate(_to_matrix(batch["vector"])):
            probed_cells, n_candidates = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.walk(query)):
                probed_cells.append(cell)
                if (n_candidates := n_candidates + cell_sizes[cell]) >= depth:
                    break
            cells = np.sort(np.array(probed_cells, np.int64))
            first = offsets[cells] // shard_size
            last = (offsets[cells + 1] - 1) // shard_size
            shards = concat_ranges(first, last - first + 1)
            cells = np.repeat(cells, last - first + 1)
            starts = run_starts(shards)
            cell_lists = pa.ListArray.from_arrays(np.append(starts, len(cells)), cells)
            query_rows = batch.take(np.full(len(starts), row_index))
            yield pa.record_batch(
                [*query_rows.columns, shards[starts], cell_lists],
                ["query_id", "query", "shard", "cells"],
            )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Shortlist each query's candidates with per-cell matrix products, then return the top `k` by exact distance."""
    results = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int64),
        )
    ]
    if len(probes) and len(entries):
        query_ids = probes["query_id"].to_numpy()
        queries = _to_matrix(probes["query"])
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["vector"])
        cells = entries["cell"].to_numpy()
        cell_lists = probes["cells"].combine_chunks()
        probe_rows = cell_lists.value_parent_indices().to_numpy()
        probed_cells = cell_lists.flatten().to_numpy()
        approx_distances = np.full((len(queries), len(vectors)), np.inf)
        for cell in np.unique(probed_cells):
            query_rows = probe_rows[probed_cells == cell]
            entry_rows = np.flatnonzero(cells == cell)
            approx_distances[np.ix_(query_rows, entry_rows)] = squared_distances(
                queries[query_rows], vectors[entry_rows]
            )
        approx_distances[query_ids[:, None] == ids] = np.inf

        for query_id, query, distances in zip(query_ids, queries, approx_distances):
            kth = np.partition(distances, min(k, len(distances)) - 1)[:k].max()
            shortlist = np.flatnonzero(
                (distances <= kth + 1e-9 * (abs(kth) + query @ query))
                & (distances < np.inf)
            )
            scores = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[shortlist], scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[shortlist[top_k]],
                    scores[top_k],
                    cells[shortlist[top_k]],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "cell"],
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
