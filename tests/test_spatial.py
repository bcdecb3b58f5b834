import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.operators import maps
from tarnflow.operators.components import connected_components
from tarnflow.operators.nearest import find_nearest_neighbors
from tarnflow.operators.neighborhoods import assign_neighborhoods
from tarnflow.sources.tables import create_small_df
from tests.building import NAN, records, collect_sorted_rows, sites


def generate_positions() -> list[tuple[float, float]]:
    """Generate mixed-density clusters, duplicates, and points near the antimeridian and north pole."""
    rng = random.Random(7)

    def generate_cluster(latitude, longitude, stddev, count):
        return [
            (
                rng.gauss(latitude, stddev),
                (rng.gauss(longitude, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    positions = [
        *generate_cluster(45, 7, 0.3, 120),
        *generate_cluster(-20, 180, 0.05, 80),
        *generate_cluster(45, 7, 1e-5, 60),
        *generate_cluster(10, 10, 3e-4, 40),
        *generate_cluster(10.0194, 10, 3e-4, 40),
        *generate_cluster(30, 10, 3e-4, 40),
        *generate_cluster(30.0188, 10, 3e-4, 40),
        *[(89.9 + rng.random() / 10, rng.uniform(-180, 180)) for _ in range(40)],
        *[(45.1, 7.1)] * 20,
        (0.0, 0.0),
    ]
    return rng.sample(positions, len(positions))


def pairwise_haversine_km(positions) -> np.ndarray:
    lat, lon = np.radians(positions).T
    lon_term = np.sin((lon[:, None] - lon) / 2) ** 2 * np.outer(
        np.cos(lat), np.cos(lat)
    )
    return (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


def make_site_positions(spark, positions):
    rows = [(f"s{index:04}", *position) for index, position in enumerate(positions)]
    sites_df = create_small_df(
        spark, rows, "site_id string, latdd double, londd double"
    )
    return maps.site_positions(sites_df)


def test_grid_map_counts_site_once_at_minimum_valid_position(spark):
    coordinates = [
        (-0.5, 3.2),
        (-0.5, 2.9),
        (7.0, 1.0),
        (-91.0, 0.0),
        (-80.0, NAN),
        (-70.0, None),
    ]
    sites_df = sites(
        spark,
        *({"site_id": "a", "latdd": lat, "londd": lon} for lat, lon in coordinates),
    )
    grid_df = maps.grid_map(
        records(spark, {"site_id": "a"}, {"site_id": "b"}), sites_df
    )
    assert collect_sorted_rows(
        grid_df, "lat_cell", "lon_cell", "site_count", "sample_count"
    ) == [(-1, 2, 1, 1)]


def test_nearest_neighbors_match_brute_force_search(spark, either_join):
    positions = generate_positions()
    distances = pairwise_haversine_km(positions)
    np.fill_diagonal(distances, np.inf)
    expected = [
        (
            (
                f"s{site:04}",
                f"s{row.argmin():04}",
                pytest.approx(row.min(), rel=1e-9, abs=1e-10),
            )
            if row.min() <= 10
            else (f"s{site:04}", None, None)
        )
        for site, row in enumerate(distances)
    ]
    positions_df = make_site_positions(spark, positions).select(
        F.col("site_id").alias("site"), "point"
    )
    assert collect_sorted_rows(find_nearest_neighbors(positions_df, 10.0)) == expected


def test_nearest_neighbors_break_ties_by_id(spark):
    positions_df = make_site_positions(
        spark, [(50.0, 20.01), (50.0, 20.0), (50.0, 19.99), (0, 180), (0, -180)]
    )
    neighbors_df = find_nearest_neighbors(
        positions_df.select(F.col("site_id").alias("site"), "point"), 10.0
    )
    assert [row[1][-1] for row in collect_sorted_rows(neighbors_df)] == [
        "1",
        "0",
        "1",
        "4",
        "3",
    ]


@pytest.mark.parametrize("witness_count", [2, 16])
def test_neighborhoods_match_transitive_closure(spark, witness_count):
    positions = generate_positions()
    adjacency = pairwise_haversine_km(positions) <= 2
    labels = np.arange(len(positions))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    expected = [
        (f"s{n:04}", f"s{label:04}", (labels == label).sum())
        for n, label in enumerate(labels)
    ]
    assert (
        collect_sorted_rows(
            assign_neighborhoods(
                make_site_positions(spark, positions), 2.0, witness_count
            )
        )
        == expected
    )


def test_dense_cluster_does_not_require_all_pairs_comparison(spark):
    grid_size = 200
    positions = [
        (45 + row * 1e-5, 7 + col * 2e-5)
        for row in range(grid_size)
        for col in range(grid_size)
    ]
    positions_df = make_site_positions(spark, positions)
    neighbors_df = find_nearest_neighbors(
        positions_df.select(F.col("site_id").alias("site"), "point"), 10.0
    )
    summary = neighbors_df.agg(F.count("neighbor"), F.max("distance_km")).first()
    assert summary == (
        grid_size**2,
        pytest.approx(pairwise_haversine_km([(0, 0), (1e-5, 0)]).max()),
    )
    sizes_df = (
        assign_neighborhoods(positions_df, 2.0)
        .select("neighborhood_id", "site_count")
        .distinct()
    )
    assert collect_sorted_rows(sizes_df) == [("s0000", grid_size**2)]


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(8).sample(range(300), 300)
    edges = [*zip(nodes, nodes[1:]), (1000, 1001), (1001, 1000), (2000, 2000)]
    labels = dict(
        connected_components(create_small_df(spark, edges, "a int, b int")).collect()
    )
    assert len({labels[node] for node in nodes}) == 1 and labels[0] in nodes
    assert labels[1000] == labels[1001] >= 1000 and labels[2000] == 2000
