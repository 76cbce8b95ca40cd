import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationmart.llm import queries
from stationmart.llm.codebooks import Codebooks
from stationmart.llm.neighbors import build_index, depth_for_recall, search
from tests.support import assert_same_rows


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        dict.fromkeys(["vector", "cell", "shard", "score", "rank"], F.lit("extra"))
    )


def brute_force_neighbors(vectors: dict, query_ids, k):
    for query_id in query_ids:
        neighbors = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbors[:k], 1)
        )


def recall(result, expected) -> float:
    true_pairs = {(row[0], row[2]) for row in expected}
    return len(
        true_pairs & {(row.query_id, row.vec_id) for row in result.collect()}
    ) / len(true_pairs)


def test_walk_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    distances = [
        math.dist(query, [*front, *back])
        for front in codebooks.front
        for back in codebooks.back
    ]
    assert list(codebooks.walk(query)) == list(np.argsort(distances))
    assert codebooks.cells_of(query[None]) == np.argmin(distances)


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: (rng.normal(size=7) + 1000).tolist() if n % 3 else [1000.5] * 7
        for n in range(600)
    }
    vectors_df = table(spark, list(vectors.items()))
    index = build_index(vectors_df, shard_size=40)

    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] < 80
    result = search(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, index.n_entries
    ).drop("cell")
    assert_same_rows(result, brute_force_neighbors(vectors, range(0, 600, 50), 10))


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 5, size=(40, 16))
    vectors = {n: (centers[n % 40] + rng.normal(size=16)).tolist() for n in range(4000)}
    vectors_df = table(spark, list(vectors.items()))
    index = build_index(vectors_df, max_training=1000, shard_size=300)
    depth = depth_for_recall(index, 10)

    assert index.n_entries == 4000 and depth < 800
    assert (
        recall(
            search(index, vectors_df.filter("vec_id < 60"), 10, depth),
            brute_force_neighbors(vectors, range(60), 10),
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [4.0, 4.0]}
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    invalid_rows += [
        (10, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [7.0, 7.0]),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *invalid_rows])
    index = build_index(vectors_df)
    assert_same_rows(
        search(index, vectors_df, 10, depth_for_recall(index, 10)).drop("cell"),
        brute_force_neighbors(valid_vectors, valid_vectors, 10),
    )


def test_empty_index_returns_no_neighbors(spark):
    index = build_index(table(spark, []))
    assert (
        search(
            index, table(spark, [(1, [1.0])]), 10, depth_for_recall(index, 10)
        ).collect()
        == []
    )


def test_recall_on_stored_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_neighbors(vectors, [n for n in vectors if n % 100 == 0], 10)
    assert (
        recall(queries.nearest_embeddings(spark, str(data_root / "sf0.1")), expected)
        >= 0.9
    )
