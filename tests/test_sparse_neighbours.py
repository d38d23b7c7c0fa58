"""Tests that compare pruned nearest-neighbour search over tag vectors with brute-force search."""

import os

import numpy as np
import pyarrow as pa
import pytest
from photolocus.plans.neighbours import approx_tag_neighbours
from photolocus.plans.text_sql import tag_vector_ctes
from tests.support import (
    columns,
    run_duckdb_query,
    to_sorted_tuples,
)

N_TERMS = 40


def random_weights(seed: int, n_rows: int, allow_empty: bool = True) -> np.ndarray:
    """Generate term weights with term 0 in about half the rows and few distinct values to force duplicates and ties."""
    rng = np.random.default_rng(seed)
    term_mask = rng.random((n_rows, N_TERMS)) < 0.5 / np.arange(1, N_TERMS + 1) ** 0.8
    term_mask[~term_mask[:, :-3].any(axis=1), 1] = not allow_empty
    return (
        term_mask
        * rng.choice([1.0, 1.0, 2.0], term_mask.shape)
        * (1 + np.arange(N_TERMS) // 8)
    )


def make_postings_df(spark, weights: np.ndarray, document_weights: np.ndarray):
    doc_freq = (document_weights > 0).sum(axis=0)
    rows = [
        {
            "photo_id": photo_id,
            "term_id": term_id,
            "tf_idf": weights[photo_id, term_id],
            "doc_freq": doc_freq[term_id],
        }
        for photo_id, term_id in np.argwhere(weights)
    ]
    rows += [
        {"photo_id": photo_id} for photo_id in np.flatnonzero(~weights.any(axis=1))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def l2_normalize(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


def test_approx_tag_neighbours_returns_correct_similarities_and_coordinates(
    result_of, data_dir
):
    query = f"""
    WITH {tag_vector_ctes()},
    pairs AS (
        SELECT q.id AS photo_id, d.id AS neighbour_id, sum(q.weight * d.weight) AS true_cosine
        FROM query_weights q JOIN document_weights d USING (term) GROUP BY ALL)
    SELECT count(*) = (SELECT count(*) FROM test_photos) AS is_whole,
        bool_and((cosine IS NULL) = (best IS NULL)) AS abstains_rightly,
        bool_and(abs(cosine - true_cosine) < 1e-8 AND (lt_predicted, lng_predicted) = (latitude, longitude))
            FILTER (cosine IS NOT NULL) AS is_true,
        bool_and(cosine >= 0.9 * best) FILTER (best >= 0.5) AS is_close
    FROM found LEFT JOIN pairs USING (photo_id, neighbour_id)
    LEFT JOIN (SELECT photo_id, max(true_cosine) AS best FROM pairs GROUP BY photo_id) USING (photo_id)
    LEFT JOIN documents d ON d.photo_id = neighbour_id"""
    assert to_sorted_tuples(
        run_duckdb_query(data_dir, query, found=result_of(approx_tag_neighbours))
    ) == [(True,) * 4]
