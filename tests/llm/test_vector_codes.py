"""Test product quantization against brute-force k-means that compares every point with every centroid."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from photolocus.llm import jobs, vector_codes
from photolocus.llm.hilbert_blocks import Blocks, hilbert_index, hilbert_keys
from photolocus.llm.vector_codes import ProductQuantizer
from tests.llm.corpus import (
    make_df,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
    sha256,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - codebook).sum(axis=2)


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    scaled_vectors = np.array(
        [
            [math.floor(4096 * float(np.float32(x))) for x in vector]
            for _, vector, _ in rows
        ]
    )
    codes, errors, components = [], 0, []
    for points in np.hsplit(scaled_vectors, 8):
        codebook = points[:16].copy()
        for _ in range(6):
            assignments = squared_distances(points, codebook).argmin(axis=1)
            for centroid_id in set(assignments):
                codebook[centroid_id] = (
                    points[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
        codes.append(squared_distances(points, codebook).argmin(axis=1))
        errors += squared_distances(points, codebook).min(axis=1)
        components += codebook.ravel().tolist()
    error_by_label = Counter()
    digest = sha256(",".join(map(str, components)))
    for (_, _, label), error in zip(rows, errors.tolist(), strict=True):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            rows, np.transpose(codes).tolist(), errors.tolist(), strict=True
        )
    ]


def run_job(spark, rows: list[tuple], data_dir) -> list[tuple]:
    make_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/embeddings.parquet")
    return sort_rows(jobs.embedding_codes(spark, str(data_dir)))


def test_job_matches_brute_force(spark):
    expected = brute_force(
        read_sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert sort_rows(jobs.embedding_codes(spark, get_sample_dir())) == sort_rows(
        expected
    )


def test_handles_ties_duplicates_and_null_keys_and_drops_invalid_vectors(
    spark, tmp_path, nothing_fits
):
    # Low-cardinality values produce many ties, and duplicates among the lowest IDs leave some centroids unused.
    vectors = (
        np.random.default_rng(0).integers(-3, 3, (400, 16)) / 4096 + 1e-5
    ).tolist()
    rows = [
        (i - 5, vectors[i if i % 3 else 0], [None, 1, 2][i % 7 % 3]) for i in range(400)
    ]
    rows += [(None, vectors[7], 1), (-4, vectors[9], None), rows[2]]
    invalid_vectors = [
        None,
        [],
        [0.5] * 15,
        [0.5] * 8,
        *([0.5] * 15 + [value] for value in (None, math.nan, -math.inf)),
    ]
    assert run_job(
        spark, rows + [(-9, vector, 1) for vector in invalid_vectors], tmp_path
    ) == sort_rows(brute_force(rows))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_vectors_than_centroids(spark, tmp_path, n_rows):
    rows = [(i, [i / 7] * 8, 1) for i in range(n_rows)]
    assert run_job(spark, rows, tmp_path) == (brute_force(rows) if rows else [])


def test_encoding_reports_reconstruction_error_and_preserves_columns(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 6))
    embeddings_df = make_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    quantizer = ProductQuantizer.fit(
        embeddings_df, n_parts=3, n_entries=200, n_rounds=1, block_points=5
    )
    encoded_df = quantizer.encode(embeddings_df)
    assert encoded_df.columns == [*embeddings_df.columns, "error"]
    decoded_col = quantizer.decode(F.when(F.col("vec_id") > 0, F.col("code")))
    null_code_row, *decoded_rows = (
        encoded_df.orderBy("vec_id").select("embedding", decoded_col, "error").collect()
    )
    assert null_code_row[1] is None
    for original, reconstructed, error in decoded_rows:
        assert (
            np.square(
                np.floor(np.multiply(original, 4096))
                - np.floor(np.multiply(reconstructed, 4096))
            ).sum()
            == error
        )
    with pytest.raises(PythonException, match="smaller scale"):
        quantizer.encode(make_df(spark, [(1, [1e30] * 6, 0)], SCHEMA)).collect()


def test_duplicate_vectors_do_not_skew_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "6")
    duplicates_df = spark.range(6000).selectExpr("array(0.5F, 0.25F) AS embedding")
    blocks_df = vector_codes.build_sorted_blocks(duplicates_df, 4096, 1, (0, 4096), 64)
    partition_sizes = [
        size
        for _, size in blocks_df.groupBy(F.input_file_name()).sum("sizes").collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


@pytest.mark.parametrize(("n_axes", "n_bits"), [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(product(range(2**n_bits), repeat=n_axes)))
    indices = hilbert_index(cells, n_bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_centroid_pruning_is_exact_and_leaves_fewer_candidates_with_more_points():
    rng = np.random.default_rng(2)
    mean_candidate_counts = []
    codebook = rng.integers(-500, 500, (16, 4))
    for n_points in (2_000, 200_000):
        points = rng.integers(-500, 500, (n_points, 4))
        blocks = Blocks.cut(points[np.argsort(hilbert_keys(points, -500, 500))], 64)
        assignments = squared_distances(points, codebook).argmin(axis=1)
        expected = [
            [
                *points[assignments == centroid_id].sum(axis=0),
                (assignments == centroid_id).sum(),
            ]
            for centroid_id in range(16)
        ]
        assert blocks.totals(codebook).tolist() == expected
        mean_candidate_counts.append(blocks.shortlists(codebook).sum(axis=1).mean())
    assert mean_candidate_counts[1] < mean_candidate_counts[0] / 2 < 8
