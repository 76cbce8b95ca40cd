import random
from itertools import combinations

import pytest
import xxhash

from stationmart.llm import queries
from stationmart.llm.components import label_components
from stationmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    read_documents,
    with_conflicting_columns,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "radius, tile_size, sheet_size",
    [(2, 512, 16_384), (2, 4, 50), (3, 7, 100), (0, 4, 50)],
)
def test_tiled_comparison_yields_same_components_as_all_pairs(
    spark, radius, tile_size, sheet_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, radius, tile_size, sheet_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_labels_chain_and_star_components_spanning_many_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    nodes = {node for edge in edges for node in edge}
    labels = dict(
        label_components(
            spark.createDataFrame(edges, "a long, b long"), links_per_task=60
        ).collect()
    )
    assert set(labels) == nodes and len(set(labels.values())) == 3
    assert reference_components(nodes, labels.items()) == reference_components(
        nodes, edges
    )


def test_matches_brute_force_and_keeps_one_document_per_group(spark):
    rows = [
        (n, generate_text(n % 10, 900) + " " + generate_text(n, n % 7))
        for n in range(60)
    ]
    rows += [
        (70, "One  TWO"),
        (71, "one\ttwo\n"),
        (72, "É"),
        (73, "é"),
        *edge_case_documents(),
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    min_id_by_group = {
        group: min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
    }
    docs = with_conflicting_columns(make_corpus(spark, rows))

    expected = [
        (doc_id, value, min_id_by_group[group])
        for doc_id, value in doc_fingerprints
        for group in groups
        if value in group
    ]
    assert len(groups) < len(fingerprints)
    assert to_row_multiset(
        find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    ) == to_row_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_row_multiset(deduplicated_df, "doc_id") == to_row_multiset(
        (doc_id,) for doc_id in min_id_by_group.values()
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_stored_corpus_groups_match_brute_force(spark, data_root):
    fingerprints = {
        doc_id: reference_fingerprint(text) % 2**64
        for doc_id, text in read_documents(data_root / "sf0.01")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in reference_components(fingerprints, edges)
        for doc_id in group
    ]
    assert to_row_multiset(
        queries.near_duplicate_groups(spark, str(data_root / "sf0.01")), "*"
    ) == to_row_multiset(expected)
