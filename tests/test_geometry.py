"""Compare nearest-neighbor search and proximity grouping with brute-force pairwise results."""

import random

import numpy as np
import pytest

from stationmart.operators.components import connected_components
from stationmart.operators.nearest import nearest, find_nearest_neighbors
from stationmart.operators.proximity import group_by_proximity
from stationmart.schemas import DOUBLE, LONG, schema
from tests.support import assert_same_rows, make_dataframe


def make_places(spark, positions, key_col="code", start_id=0):
    rows = (
        {key_col: i, "latitude": lat, "longitude": lon}
        for i, (lat, lon) in enumerate(positions, start_id)
    )
    return make_dataframe(
        spark, rows, schema(**{key_col: LONG}, latitude=DOUBLE, longitude=DOUBLE)
    )


def haversine_distances(origins, targets):
    (lat, lon), (target_lat, target_lon) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    lon_term = np.cos(lat) * np.cos(target_lat) * np.sin((target_lon - lon) / 2) ** 2
    haversine = np.minimum(1, np.sin((target_lat - lat) / 2) ** 2 + lon_term)
    return np.round(2 * 6371 * np.arcsin(np.sqrt(haversine)), 6)


def generate_positions(rng, n, lat, lon, spread):
    return [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for _ in range(n)
    ]


def generate_skewed_positions(seed):
    """Generate duplicate points, clusters of varying density, a line, polar and antimeridian points, and outliers."""
    rng = random.Random(seed)
    positions = (
        [(48.0, 2.0)] * 300
        + generate_positions(rng, 150, 48, 2, 1e-4)
        + generate_positions(rng, 300, 48.1, 2, 0.2)
    )
    positions += [(10.0, 20 + step * 0.0178) for step in range(80)]
    positions += [(90.0, lon) for lon in (-180.0, 0.0, 45.0)] + [
        (89.99, 10.0),
        (89.999, -170.0),
        (-90.0, 0.0),
    ]
    positions += [
        (5.0, 180.0),
        (5.0, -180.0),
        (5.001, 179.999),
        (5.0, -179.985),
        (-48.0, -178.1),
    ]
    positions += generate_positions(rng, 60, 0, 0, 85)
    rng.shuffle(positions)
    return positions


def reference_component_labels(adjacency_matrix):
    labels = {}
    for start in range(len(adjacency_matrix)):
        frontier = [] if start in labels else [start]
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = [
                node
                for node in np.flatnonzero(
                    adjacency_matrix[frontier].any(axis=0)
                ).tolist()
                if node not in labels
            ]
    return labels


@pytest.mark.parametrize("max_broadcast_cells", [100_000, 100])
def test_three_nearest_neighbors_match_brute_force(
    spark, monkeypatch, max_broadcast_cells
):
    monkeypatch.setattr(
        "stationmart.operators.nearest.MAX_BROADCAST_CELLS", max_broadcast_cells
    )
    positions = generate_skewed_positions(1)
    expected = []
    for code, distances in enumerate(
        haversine_distances(positions, positions).tolist()
    ):
        neighbors = sorted(
            (km, neighbor_code)
            for neighbor_code, km in enumerate(distances)
            if neighbor_code != code
        )[:3]
        expected += [
            (code, rank, neighbor_code, km)
            for rank, (km, neighbor_code) in enumerate(neighbors, 1)
        ]
    assert_same_rows(
        find_nearest_neighbors(make_places(spark, positions), "code", 3), expected
    )


def test_finds_nearest_target_in_distant_cluster(spark):
    rng = random.Random(2)
    origins = generate_positions(rng, 400, 40, 0, 0.5)
    targets = generate_positions(rng, 2000, 45, 9, 0.01)
    distance_matrix = haversine_distances(origins, targets)
    expected = [
        (i, 1, int(row.argmin()), float(row.min()))
        for i, row in enumerate(distance_matrix)
    ]
    assert_same_rows(
        nearest(
            make_places(spark, origins, "origin"),
            make_places(spark, targets, "target"),
            1,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("n_places", "n_pairs"), [(0, 0), (1, 0), (2, 2), (3, 6), (5, 15)]
)
def test_neighbor_count_is_limited_by_available_points(spark, n_places, n_pairs):
    assert (
        find_nearest_neighbors(
            make_places(spark, [(1.0, 1.0)] * n_places), "code", 3
        ).count()
        == n_pairs
    )


def test_two_km_proximity_groups_match_brute_force(spark):
    positions = generate_skewed_positions(3)
    labels = reference_component_labels(haversine_distances(positions, positions) <= 2)
    group_sizes = np.bincount(list(labels.values())).tolist()
    assert 80 in group_sizes
    expected = [(code, label, group_sizes[label]) for code, label in labels.items()]
    assert_same_rows(
        group_by_proximity(make_places(spark, positions), "code", 2.0), expected
    )


def test_isolated_points_form_singleton_groups(spark):
    groups_df = group_by_proximity(
        make_places(spark, [(0.0, 0.0), (0.0, 0.018)]), "code", 2.0
    )
    assert_same_rows(groups_df, [(0, 0, 1), (1, 1, 1)])


def test_connected_components_of_long_path_and_star_graphs(spark):
    pairs = (
        [(n, n + 1) for n in range(2000)]
        + [(5000, n) for n in range(5001, 6000)]
        + [(7000, 7000)]
    )
    edges_df = make_dataframe(
        spark, ({"a": a, "b": b} for a, b in pairs), schema(a=LONG, b=LONG)
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(2001)),
        list(range(5000, 6000)),
        [7000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
