"""Tests that compare coordinate formatting and hotspot ranking with a pure Python reference."""

import random
from collections import Counter, defaultdict

import pyarrow as pa

from photolocus.functions.geo import format_coordinate
from photolocus.operators.locations import rank_points_by_frequency
from photolocus.plans import spatial
from photolocus.plans.ingest_sql import ACCEPTED_COORDINATES
from tests.support import run_duckdb_query, to_sorted_tuples


def test_format_coordinate_rounds_near_ties_by_exact_binary_value(spark):
    rng = random.Random(1)
    near_ties = [
        float(f"{rng.randrange(-180, 180)}.{rng.randrange(10**6):06}5")
        for _ in range(20_000)
    ]
    values = [
        *near_ties,
        *[i / 128 for i in range(-300, 300)],
        -0.0,
        -5e-7,
        5e-7,
        -1e-300,
        5e-324,
    ]
    formatted_df = spark.createDataFrame(pa.table({"value": values})).select(
        format_coordinate("value")
    )
    assert formatted_df.toArrow()[0].to_pylist() == [f"{value:.6f}" for value in values]


def test_truth_file_hotspots_counts_every_accepted_line(result_of, data_dir):
    counts_by_file = defaultdict(Counter)
    for _, file_name, kind, _, latitude, longitude in to_sorted_tuples(
        run_duckdb_query(data_dir, ACCEPTED_COORDINATES)
    ):
        if kind == "truth":
            counts_by_file[file_name][f"{latitude:.6f}", f"{longitude:.6f}"] += 1
    assert to_sorted_tuples(result_of(spatial.truth_file_hotspots)) == sorted(
        (file_name, *point, n_lines, rank, n_lines >= 8)
        for file_name, point_counts in counts_by_file.items()
        for rank, (point, n_lines) in enumerate(point_counts.most_common(), start=1)
    )
