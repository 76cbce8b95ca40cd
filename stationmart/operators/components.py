"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.operators.lookup import lookup_join, sample_key_counts
from stationmart.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration merges every node into the neighbor with the lowest hash, then into that neighbor's own merge
    target. The graph shrinks by a constant fraction per iteration, so even a long chain converges quickly.
    """
    merge_history = []
    edges = materialize(edges, "edges")
    while not edges.isEmpty():
        merges = _choose_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merges)
        relabeled = _relabel_nodes(edges, ["a", "b"], merges).filter(
            F.col("a") != F.col("b")
        )
        remaining = relabeled.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        previous_df = edges
        edges = materialize(remaining.distinct(), "edges")
        release(previous_df)

    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merges in reversed(merge_history):
        previous_df = labels
        labels = materialize(_relabel_nodes(merges, ["component"], labels), "labels")
        release(previous_df, merges)
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    incident_edges = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    direct_targets = (
        incident_edges.select("node", F.explode("ends").alias("option"))
        .groupBy("node")
        .agg(F.min_by("option", F.xxhash64("option", F.lit(seed))).alias("component"))
    )
    direct_targets = materialize(direct_targets, "choices")
    merges = materialize(
        _relabel_nodes(direct_targets, ["component"], direct_targets), "merges"
    )
    release(direct_targets)
    return merges


def _relabel_nodes(df: DataFrame, columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in `columns` with their labels, leaving unlabeled nodes unchanged."""
    relabeled = df
    for column in columns:
        joined = lookup_join(
            relabeled,
            labels.toDF(column, "_label"),
            [column],
            "left",
            sample_key_counts(df),
        )
        relabeled = joined.withColumn(column, F.coalesce("_label", column)).select(
            *df.columns
        )
    return relabeled
