"""Tests for nearest-neighbour search over dense vectors, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photolocus.kernels.approximations import build_quantized_tiles, find_knn_candidates
from photolocus.kernels.arrays import to_lists
from photolocus.kernels.neighbours import summed_minima, top_k
from photolocus.operators import dense_neighbours, neighbour_graph
from photolocus.operators.dense_neighbours import (
    MANHATTAN,
    SQUARED_EUCLIDEAN,
    DenseIndex,
    nearest_other,
)
from photolocus.plans.neighbours import approx_dense_neighbours, knn_dense_manhattan
from tests.support import (
    assert_same_rows,
    nearest_by_brute_force,
    read_table,
    measure_shuffle_bytes,
    to_sorted_tuples,
)


def make_clustered_vectors(seed: int, n_rows: int, n_dims: int = 6) -> np.ndarray:
    """Generate vectors on a coarse grid at widely varying scales. About a third are zero vectors."""
    rng = np.random.default_rng(seed)
    return rng.integers(-4, 5, (n_rows, n_dims)) * rng.choice(
        [0, 0, 2.0**-33, 2.0**-10, 1, 1], (n_rows, 1)
    )


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": to_lists(vectors)})
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 900),
    st.integers(1, 30),
    st.integers(1, 3),
    st.sampled_from([1, 2]),
)
def test_top_k_matches_brute_force(seed, n_candidates, n_dims, k, power):
    queries = make_clustered_vectors(seed, 40, n_dims)
    candidates = make_clustered_vectors(seed + 1, n_candidates, n_dims)
    distances = (np.abs(queries[:, None] - candidates) ** power).sum(axis=2).round(9)
    top_distances, ids = top_k(
        queries, np.full(40, np.inf), candidates, np.arange(n_candidates), k, power, 9
    )
    assert np.array_equal(
        ids[:, :n_candidates], distances.argsort(axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(top_distances[:, :n_candidates], np.sort(distances)[:, :k])


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 900),
    st.integers(1, 300),
    st.integers(1, 3),
    st.sampled_from([1, 2]),
)
def test_quantized_bounds_hold_and_never_prune_true_neighbours(
    seed, n_candidates, n_dims, k, power
):
    queries = make_clustered_vectors(seed, 20, n_dims)
    candidates = make_clustered_vectors(seed + 1, n_candidates, n_dims)
    distances = (np.abs(queries[:, None] - candidates) ** power).sum(axis=2).round(9)
    nearest = distances.argsort(axis=1, kind="stable")[:, :k]
    bounds = np.where(
        np.arange(20) % 2, np.inf, distances[np.arange(20), nearest[:, -1]]
    )
    tiles = build_quantized_tiles(candidates, np.arange(n_candidates), power)
    rows, ids, lower_bounds, upper_bounds = find_knn_candidates(
        queries, bounds, tiles, k, power, 9
    )
    assert (
        (lower_bounds <= distances[rows, ids]) & (distances[rows, ids] <= upper_bounds)
    ).all()
    assert all(
        set(expected_ids) <= set(ids[rows == row])
        for row, expected_ids in enumerate(nearest)
    )


@pytest.mark.parametrize(("scale", "most_survivors"), [(1, 4), (1e-13, 1)])
def test_prunes_most_candidates_even_when_rounded_distances_tie(scale, most_survivors):
    vectors = scale * np.random.default_rng(0).normal(size=(5200, 64))
    tiles = build_quantized_tiles(vectors[200:], np.arange(5000), MANHATTAN)
    assert (
        len(
            find_knn_candidates(
                vectors[:200], np.full(200, np.inf), tiles, 1, MANHATTAN, 9
            )[0]
        )
        <= 200 * most_survivors
    )


def test_shuffle_size_scales_linearly_without_bounding_box_pruning(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    shuffle_ratios = []
    for n_rows in (2000, 16_000):
        df, actual = table(spark, vectors[:n_rows]), []
        n_bytes = measure_shuffle_bytes(
            spark,
            lambda: actual.extend(to_sorted_tuples(nearest_other(df))),
            tmp_path / str(n_rows),
        )
        shuffle_ratios.append(n_bytes / vectors[:n_rows].nbytes)
        expected_ids = [
            np.abs(vectors[:n_rows] - vector).sum(axis=1).argsort()[1]
            for vector in vectors[:200]
        ]
        assert [neighbour_id for _, neighbour_id, _ in actual[:200]] == expected_ids
    assert shuffle_ratios[1] < 1.2 * shuffle_ratios[0] < 12


@pytest.mark.parametrize(("metric", "k"), [(MANHATTAN, 3), (SQUARED_EUCLIDEAN, 1)])
def test_search_across_cells_and_slices_matches_brute_force(
    spark, monkeypatch, metric, k
):
    monkeypatch.setattr(dense_neighbours, "SLICE_QUERIES", 40)
    monkeypatch.setattr(dense_neighbours, "MAX_SLICE_CANDIDATES", 50)
    candidates = make_clustered_vectors(1, 1200)
    queries = make_clustered_vectors(2, 300)
    index = DenseIndex(table(spark, candidates), k, metric, cell_size=20)
    actual = index.nearest(table(spark, queries))
    assert (
        len(index._levels) > 1
        and index._candidates.groupBy("cell").count().filter("count > 40").isEmpty()
    )
    distances = (np.abs(queries[:, None] - candidates) ** metric).sum(axis=2)
    assert_same_rows(actual, nearest_by_brute_force(distances, k, "id"))


@pytest.mark.parametrize(
    "search", [nearest_other, neighbour_graph.nearly_nearest_other]
)
def test_single_vector_has_no_neighbour_and_duplicates_match_each_other(spark, search):
    assert to_sorted_tuples(search(table(spark, np.ones((1, 4))))) == [(0, None, None)]
    vectors = np.array([[1.0, 1], [1, 1], [4, 0]])
    assert to_sorted_tuples(search(table(spark, vectors))) == [
        (0, 1, 0),
        (1, 0, 0),
        (2, 0, 4),
    ]


def test_exact_search_is_subquadratic_on_projected_tags(spark, monkeypatch):
    n_pairs = []
    original_scan = DenseIndex._scan
    rng = np.random.default_rng(1)

    def scan_spy(index, visits):
        n_pairs[-1] += visits.join(index._candidates.select("cell"), "cell").count()
        return original_scan(index, visits)

    monkeypatch.setattr(DenseIndex, "_scan", scan_spy)
    weights = (rng.random((8000, 300)) < 0.4 / np.arange(1, 301)) * np.log(
        np.arange(3, 303)
    )
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)
    vectors = weights @ np.linalg.eigh(weights.T @ weights)[1][:, -20:]
    for n_rows in (1000, 8000):
        n_pairs.append(0)
        DenseIndex(table(spark, vectors[:n_rows]), k=2, cell_size=32).nearest(
            table(spark, vectors[:n_rows])
        )
    assert n_pairs[1] < 24 * n_pairs[0]


def test_approximate_search_is_subquadratic_on_random_vectors(spark, monkeypatch):
    n_pairs = []
    original_compare = neighbour_graph._compare

    def compare_spy(groups, degree):
        n_pairs[-1] += groups.selectExpr(
            "sum(size(members) * (size(members) - 1) / 2)"
        ).first()[0]
        return original_compare(groups, degree)

    monkeypatch.setattr(neighbour_graph, "_compare", compare_spy)
    for n_rows in (1000, 8000):
        n_pairs.append(0)
        vectors = np.random.default_rng(n_rows).normal(size=(n_rows, 64))
        actual = to_sorted_tuples(
            neighbour_graph.nearly_nearest_other(table(spark, vectors))
        )[:1000]
        exact_distances = [
            np.partition(np.abs(vectors - vector).sum(axis=1), 1)[1]
            for vector in vectors[:1000]
        ]
        assert (
            np.mean(
                [
                    row[2] <= 1.1 * exact
                    for row, exact in zip(actual, exact_distances, strict=True)
                ]
            )
            >= 0.9
        )
    assert n_pairs[1] < 24 * n_pairs[0]


def test_approximate_neighbours_are_valid_and_90_percent_are_within_tolerance(
    result_of, data_dir
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(data_dir, "embeddings").to_pylist()
    }
    approx_rows = to_sorted_tuples(result_of(approx_dense_neighbours))
    exact_rows = to_sorted_tuples(result_of(knn_dense_manhattan))
    assert [row[0] for row in approx_rows] == [row[0] for row in exact_rows]
    for vec_id, neighbour_id, distance in approx_rows:
        assert vec_id != neighbour_id
        assert distance == pytest.approx(
            np.abs(np.subtract(vectors[vec_id], vectors[neighbour_id])).sum(), abs=1e-8
        )
    assert (
        np.mean(
            [
                approx[2] <= 1.1 * exact[2]
                for approx, exact in zip(approx_rows, exact_rows, strict=True)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("kind", "sums"),
    [(np.uint8, np.uint16), (np.uint8, np.uint32), (np.uint16, np.uint16)],
)
def test_summed_minima_is_correct_across_member_batches(kind, sums):
    members, queries = (
        np.random.default_rng(n).integers(0, 256, (9, n)).astype(kind)
        for n in (70, 5000)
    )
    expected = np.minimum(members[:, :, None], queries[:, None]).sum(axis=0)
    assert np.array_equal(summed_minima(members, queries, sums), expected)


def test_queries_are_not_shuffled_once_per_visited_leaf(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    candidates, queries = np.split(
        np.random.default_rng(2).normal(size=(3200, 64)), [3000]
    )
    index = DenseIndex(table(spark, candidates), cell_size=64)
    queries_df = table(spark, queries)
    results = []
    monkeypatch.setattr(dense_neighbours, "MAX_SLICE_VALUES", 10_000)
    n_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(index.nearest(queries_df).toArrow()),
        tmp_path / "log",
    )
    distances = np.array([np.abs(candidates - query).sum(axis=1) for query in queries])
    assert_same_rows(results[0], nearest_by_brute_force(distances, 1, "id"))
    assert n_bytes < 15 * queries.nbytes
