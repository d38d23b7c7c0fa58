"""Tests for radius search and DBSCAN clustering, checked against a full great-circle distance matrix."""

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest

from photolocus.operators import components, dbscan, radius
from tests.support import haversine_matrix, to_sorted_tuples


def make_photos_df(spark, points):
    latitude, longitude = np.array(points, float).T
    return spark.createDataFrame(
        pa.table(
            {
                "photo_id": np.arange(len(latitude)),
                "latitude": latitude,
                "longitude": longitude,
            }
        )
    )


def make_edge_case_points(seed: int) -> np.ndarray:
    """Generate coordinates covering spatial edge cases.

    Includes dense blobs about one search radius apart, a heavily duplicated point, a sparse region,
    and points around the North Pole and the antimeridian.
    """
    rng = np.random.default_rng(seed)
    blobs = [
        (40 + 0.0172 * n, 7) + rng.uniform(-0.002, 0.002, (30, 2)) for n in range(12)
    ]
    duplicates = np.full((150, 2), (40.0, 7.0))
    sparse = rng.uniform(-0.11, 0.11, (250, 2))
    polar = np.column_stack(
        [np.minimum(rng.uniform(89.96, 90.01, 60), 90), rng.uniform(-180, 180, 60)]
    )
    antimeridian = np.column_stack(
        [rng.uniform(-20.05, -20, 50), (rng.uniform(-0.03, 0.03, 50) % 360) - 180]
    )
    return np.vstack([*blobs, duplicates, sparse, polar, antimeridian])


def propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Label connected components by propagating the minimum label along edges until convergence."""
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def test_clusters_connect_transitively_and_across_antimeridian(spark):
    photos = make_photos_df(
        spark, [(0, 0), (0, 0.01), (0, 0.02), (0, 0.04), (10, -179.999), (10, 179.999)]
    )
    representatives = dbscan.select_representatives(photos)
    assert to_sorted_tuples(
        representatives.select("cluster_id", "n_photos", "photo_id")
    ) == [(0, 3, 1), (1, 1, 3), (2, 2, 4)]
    assert to_sorted_tuples(dbscan.summarise_compression(representatives)) == [
        (6, 3, 50.0)
    ]


def test_clusters_match_brute_force_with_subdivided_cells(spark):
    points = make_edge_case_points(1)
    min_labels = propagate_min_labels(
        haversine_matrix(points, points) <= 1.5, np.lexsort(points.T[::-1]).argsort()
    )
    _, labels, sizes = np.unique(min_labels, return_inverse=True, return_counts=True)
    actual = dbscan.assign_clusters(
        make_photos_df(spark, points), leaf_points=8
    ).select("photo_id", "cluster_id", "n_photos")
    assert 1 < len(set(labels[:360])) < 12
    assert to_sorted_tuples(actual) == list(
        zip(range(len(points)), labels, sizes[labels], strict=True)
    )


def test_neighbour_counts_match_brute_force_with_subdivided_cells(spark, nothing_fits):
    candidates = make_edge_case_points(2)
    probes = np.vstack([make_edge_case_points(3)[::3], [(-60.0, 60.0)]])
    distances = haversine_matrix(probes, candidates)
    actual = (
        radius.count_neighbours(
            make_photos_df(spark, probes),
            make_photos_df(spark, candidates),
            leaf_points=8,
        )
        .toArrow()
        .sort_by("photo_id")
    )
    assert actual["n_neighbours"].to_pylist() == (distances <= 1.5).sum(axis=1).tolist()
    expected_km = [km if km <= 1.5 else None for km in distances.min(axis=1).tolist()]
    assert actual["nearest_km"].to_pylist() == pytest.approx(expected_km, abs=1e-6)


def test_returns_each_pair_within_custom_radius_once(spark):
    points = np.unique(make_edge_case_points(4).round(2) + 0.0, axis=0)
    expected_pairs = np.argwhere(np.triu(haversine_matrix(points, points) <= 2.5, k=1))
    actual = radius.find_nearby_pairs(make_photos_df(spark, points), km=2.5).drop(
        "distance_km"
    )
    assert to_sorted_tuples(actual) == [
        (*points[a], *points[b]) for a, b in expected_pairs
    ]


def test_grid_rejects_radius_below_minimum():
    with pytest.raises(ValueError, match="at least"):
        radius.Grid(0.001)


def test_components_span_many_small_blocks(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    monkeypatch.setattr(components, "BLOCK_EDGES", 1)
    nodes = np.random.default_rng(5).permutation(600).tolist()
    chain = nodes[:300]
    star = nodes[300:500]
    paired_nodes = nodes[500:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *batched(paired_nodes, 2),
    ]
    labels = dict(
        components.connected_components(
            spark.createDataFrame(edges, "source long, target long")
        ).collect()
    )
    assert len(labels) == 600 and len(set(labels.values())) == 52
    assert all(labels[source] == labels[target] for source, target in edges)
    assert all(labels[root] == root for root in labels.values())


def test_leaf_search_aggregates_per_probe_across_batches(spark, monkeypatch):
    monkeypatch.setattr(radius, "PARTY_PROBES", 40)
    points, probes = (
        np.random.default_rng(n).uniform(10, 10.03, (n, 2)) for n in (4000, 300)
    )
    n_rows = []
    original_search = radius.CellTree._search_leaves

    def search_spy(tree, visits):
        n_rows.append((matches_df := original_search(tree, visits)).count())
        return matches_df

    monkeypatch.setattr(radius.CellTree, "_search_leaves", search_spy)
    counts_df = radius.count_neighbours(
        make_photos_df(spark, probes), make_photos_df(spark, points)
    )
    _, counts, nearest_km = zip(
        *to_sorted_tuples(counts_df.select("photo_id", "n_neighbours", "nearest_km")),
        strict=True,
    )
    distances = haversine_matrix(probes, points)
    assert list(counts) == (distances <= 1.5).sum(axis=1).tolist()
    assert nearest_km == pytest.approx(distances.min(axis=1), abs=1e-6)
    assert n_rows[0] < sum(counts) / 20


def test_cells_are_replicated_to_about_half_of_adjacent_tiles(spark, monkeypatch):
    tree = radius.CellTree(
        make_photos_df(spark, np.random.default_rng(5).uniform(40, 41, (1000, 2)))
    )
    join_row_counts = []
    original_join = radius.Lookup.join

    def join_spy(lookup, df, *args):
        join_row_counts.append(df.count())
        return original_join(lookup, df, *args)

    monkeypatch.setattr(radius.Lookup, "join", join_spy)
    assert tree.linked_roots().selectExpr("bool_and(source < target)").first()[0]
    assert sum(join_row_counts) < 4.5 * tree.root_count()
