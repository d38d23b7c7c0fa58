"""Tests for k-means against a brute-force NumPy reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photolocus.functions.geo import POINT_COLUMNS
from photolocus.kernels.centres import TiledPoints
from photolocus.operators import clusters, kmeans
from photolocus.plans import clustering
from photolocus.plans.common_sql import LOCATED_PHOTOS
from photolocus.sources.tables import Workspace
from tests.support import (
    assert_same_rows,
    columns,
    run_duckdb_query,
    to_sorted_tuples,
    read_output_records,
)

CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")
WHITENED_COLUMNS = ("white_latitude", "white_longitude")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def run_lloyd_step(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def lloyd_step_improvement(points: np.ndarray, centroids: np.ndarray) -> float:
    cost_before, cost_after = (
        squared_distances(points, candidates).min(axis=1).sum()
        for candidates in (centroids, run_lloyd_step(points, centroids))
    )
    return 1 - cost_after / cost_before


@pytest.fixture(scope="module")
def points(data_dir) -> np.ndarray:
    return columns(
        run_duckdb_query(data_dir, f"FROM {LOCATED_PHOTOS} ORDER BY photo_id"),
        *POINT_COLUMNS,
    )


def assert_labelled_by_nearest_centre(
    result: pa.Table, points: np.ndarray
) -> np.ndarray:
    assigned_centroids = columns(result, *CENTRE_COLUMNS)
    centroids = np.unique(columns(result, "cluster_id", *CENTRE_COLUMNS), axis=0)
    assert len(centroids) == len(set(centroids[:, 0]))
    assert np.square(points - assigned_centroids).sum(axis=1) == pytest.approx(
        squared_distances(points, centroids[:, 1:]).min(axis=1)
    )
    return centroids[:, 1:]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 3000),
    st.integers(1, 200),
    st.sampled_from([2, 15, 10**6]),
)
def test_tiled_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    seed, n_points, n_centroids, grid_size
):
    points, centroids = (
        np.random.default_rng(seed + n).integers(grid_size, size=(n, 2)) / 10
        for n in (n_points, n_centroids)
    )
    indexes, distances = TiledPoints(points).nearest(centroids)
    assert np.array_equal(indexes, squared_distances(points, centroids).argmin(axis=1))
    assert np.array_equal(distances, squared_distances(points, centroids).min(axis=1))


def test_kmeans_regions_returns_ten_converged_clusters(result_of, points):
    result = result_of(clustering.kmeans_regions).sort_by("photo_id")
    assert np.array_equal(columns(result, *POINT_COLUMNS), points)
    assert set(result["cluster_id"].to_pylist()) == set(range(10))
    assert (
        lloyd_step_improvement(
            points, assert_labelled_by_nearest_centre(result, points)
        )
        < 0.005
    )


def test_whitened_kmeans_converges_from_sampled_initialization(result_of, points):
    result = result_of(clustering.kmeans_whitened_sampled_start).sort_by("photo_id")
    whitened = points / points.std(axis=0)
    assert columns(result, *WHITENED_COLUMNS) == pytest.approx(whitened)
    assert set(result["cluster_id"].to_pylist()) <= set(range(400))
    assert (
        lloyd_step_improvement(
            whitened, assert_labelled_by_nearest_centre(result, whitened)
        )
        < 0.01
    )


def test_returns_best_of_fifty_restarts(result_of, outputs_of, points):
    result = result_of(clustering.kmeans_whitened_best_of).sort_by("cluster_id")
    whitened = points / points.std(axis=0)
    centroids, (distortion,) = columns(result, *WHITENED_COLUMNS), set(
        result["distortion"].to_pylist()
    )
    assert (
        result["n_photos"].to_pylist()
        == np.bincount(squared_distances(whitened, centroids).argmin(axis=1)).tolist()
    )
    assert distortion == pytest.approx(
        np.sqrt(squared_distances(whitened, centroids).min(axis=1)).mean()
    )
    assert (
        np.sqrt(
            squared_distances(whitened, run_lloyd_step(whitened, centroids)).min(axis=1)
        ).mean()
        > 0.98 * distortion
    )

    run_distortions = [
        float(run["distortion"])
        for run in read_output_records(outputs_of(clustering.kmeans_whitened_best_of))
    ]
    assert len(set(run_distortions)) == 50 and min(run_distortions) == distortion


def test_seeded_fit_is_independent_of_partitioning(spark, data_dir):
    photos_df = Workspace(spark, data_dir).located_photos()
    assert_same_rows(
        kmeans.fit_from_sample(photos_df.repartition(7), 20, steps=2),
        kmeans.fit_from_sample(photos_df, 20, steps=2),
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    photos_df = spark.createDataFrame(
        [(0.1, 0.7)] * 3 + [(5.0, 5.0)], "latitude double, longitude double"
    )
    assert to_sorted_tuples(
        kmeans.fit_to_convergence(photos_df, k=10).select(*POINT_COLUMNS)
    ) == [(0.1, 0.7), (5.0, 5.0)]


def test_fit_is_unchanged_when_centroids_exceed_broadcast_limit(
    spark, data_dir, monkeypatch
):
    workspace = Workspace(spark, data_dir)
    photos_df = workspace.located_photos()
    centroids_df = workspace.table("map_centroids")
    expected = kmeans.refine_centroids(photos_df, centroids_df, steps=2)
    monkeypatch.setattr(clusters, "MAX_LOCAL_CENTROIDS", 10)
    assert_same_rows(
        kmeans.refine_centroids(photos_df, centroids_df, steps=2), expected
    )
