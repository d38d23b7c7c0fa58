"""Tests for the shuffle size of approximate nearest-neighbour search over many dense vectors."""

import numpy as np

from photolocus.operators.neighbour_graph import nearly_nearest_other
from tests.support import measure_shuffle_bytes, to_sorted_tuples
from tests.test_dense_neighbours import table


def test_search_over_random_vectors_is_accurate_with_bounded_shuffle(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(16_000, 64))
    matches = []
    vectors_df = table(spark, vectors)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: matches.extend(to_sorted_tuples(nearly_nearest_other(vectors_df))),
        tmp_path / "log",
    )
    exact_distances = [np.abs(vectors - vector).sum(axis=1) for vector in vectors[:300]]
    assert all(
        query_id != neighbour_id
        and abs(exact_distances[query_id][neighbour_id] - distance) < 1e-8
        for query_id, neighbour_id, distance in matches[:300]
    )
    assert (
        np.mean(
            [
                distance <= 1.1 * np.partition(exact_distances[query_id], 1)[1]
                for query_id, _, distance in matches[:300]
            ]
        )
        >= 0.9
    )
    assert shuffle_bytes < 80 * vectors.nbytes
