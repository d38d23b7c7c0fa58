"""Tests for region prediction when many regions share a high-frequency term."""

import numpy as np
import pyarrow as pa

from photolocus.operators import regions
from photolocus.operators.regions import RegionModel
from tests.support import (
    assert_same_rows,
    nearest_by_brute_force,
    measure_shuffle_bytes,
)

N_TERMS = 60


def random_term_counts(seed: int, n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    term_mask = rng.random((n_rows, N_TERMS)) < 1 / np.arange(1, N_TERMS + 1)
    return term_mask * rng.integers(1, 4, term_mask.shape)


def photos(spark, term_counts: np.ndarray):
    tags = [
        " ".join(f"tag{term_id}" for term_id in np.arange(N_TERMS).repeat(row))
        for row in term_counts
    ]
    return spark.createDataFrame(
        pa.table({"photo_id": np.arange(len(term_counts)), "photo_tags": tags})
    )


def fit_model(spark, term_counts: np.ndarray) -> RegionModel:
    train_df = photos(spark, term_counts).selectExpr(
        "*", "photo_id AS region", "0D AS latitude", "0D AS longitude"
    )
    return RegionModel.fit(train_df, train_df, "region")


def predict_regions(spark, model: RegionModel, term_counts: np.ndarray) -> pa.Table:
    predictions_df = model.place_singly(photos(spark, term_counts))
    return predictions_df.selectExpr(
        "photo_id", "region AS neighbour_id", "sq_distance AS distance"
    ).toArrow()


def expected_nearest_regions(
    region_counts: np.ndarray, query_counts: np.ndarray
) -> pa.Table:
    idf = (
        np.log((1 + len(region_counts)) / (1 + np.count_nonzero(region_counts, axis=0)))
        + 1
    )
    documents, queries = (
        tf * idf / np.linalg.norm(tf * idf, axis=1, keepdims=True)
        for tf in (region_counts, query_counts)
    )
    return nearest_by_brute_force(
        2 - 2 * queries @ documents.T, 1, "photo_id"
    ).drop_columns("rank_no")


def test_region_postings_are_not_shuffled_once_per_photo(spark, configure, tmp_path):
    region_counts = random_term_counts(1, 2000)
    query_counts = random_term_counts(2, 1000)
    results = []
    model = fit_model(spark, region_counts)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(predict_regions(spark, model, query_counts)),
        tmp_path / "placing",
    )
    assert_same_rows(results[0], expected_nearest_regions(region_counts, query_counts))
    assert shuffle_bytes < 200 * (
        np.count_nonzero(region_counts) + np.count_nonzero(query_counts)
    )


def test_partitioned_search_finds_nearest_region_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "CELL_POSTINGS", 150)
    region_counts = random_term_counts(3, 60).repeat(2, axis=0)
    query_counts = random_term_counts(4, 200)
    assert_same_rows(
        predict_regions(spark, fit_model(spark, region_counts), query_counts),
        expected_nearest_regions(
            region_counts, query_counts * region_counts.any(axis=0)
        ),
    )
