"""Connected components by local contraction: each task contracts the components in its partition of the edges.

Each iteration shrinks the graph by at least a constant fraction, and by much more in dense regions such as
near-duplicate clusters. Duplicate graphs therefore converge quickly, and no task holds more than its own partition.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.llm.batches import mix_bits
from stationmart.llm.documents import materialize_with_shuffle_cleanup
from stationmart.operators.lookup import lookup_join
from stationmart.sources.scratch import release

LINKS_PER_TASK = 500_000


def label_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` to its component's representative node (`label`), given undirected edges (`a`, `b`) of long IDs."""
    mappings = []
    edges = materialize_with_shuffle_cleanup(edges, "links")
    while n_edges := edges.count():
        mapping = materialize_with_shuffle_cleanup(
            _merge_locally(
                edges, math.ceil(n_edges / links_per_task), seed=len(mappings)
            ),
            "merges",
        )
        mappings.append(mapping)
        if n_edges <= links_per_task:
            release(edges)
            break
        relabeled = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a != b"
        )
        contracted = relabeled.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        previous_df = edges
        edges = materialize_with_shuffle_cleanup(contracted, "links")
        release(previous_df)

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        previous_df = labels
        labels = materialize_with_shuffle_cleanup(
            _relabel(mapping, "label", labels), "labels"
        )
        release(previous_df, mapping)
    return labels


def local_components(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their labels. A label is the component's lowest-ranked node under `seed`."""
    endpoints = np.concatenate([src, dst])
    _, unique_indices, inverse = np.unique(
        _permute_nodes(endpoints, seed), return_index=True, return_inverse=True
    )
    parent, (left, right) = np.arange(len(unique_indices)), inverse.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return endpoints[unique_indices], endpoints[unique_indices[parent]]


def _permute_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Permute node IDs with a per-iteration seed. With a fixed order, a path might shrink by only one edge at a time."""
    return mix_bits(mix_bits(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)


def _merge_locally(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    def label_partition(partition: pa.Table) -> pa.Table:
        nodes, labels = local_components(
            partition["a"].to_numpy(), partition["b"].to_numpy(), seed
        )
        return pa.table(
            {"node": nodes, "label": labels, "rank": _permute_nodes(labels, seed)}
        )

    grouped_edges = edges.withColumn(
        "share", F.pmod(F.xxhash64("a", "b", F.lit(seed)), F.lit(n_partitions))
    ).groupBy("share")
    candidate_labels = grouped_edges.applyInArrow(
        label_partition, "node long, label long, rank long"
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("label", "rank").alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )
