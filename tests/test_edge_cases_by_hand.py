"""End-to-end job tests with hand-computed results for noisy tags and points on the antimeridian."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from photolocus.plans import (
    cleaning,
    clustering,
    images,
    neighbours,
    profiling,
    scoring,
    spatial,
    text,
)
from tests.support import read_table, run_concurrently, to_sorted_tuples

PHOTO_COLUMNS = ["photo_id", "latitude", "longitude", "user_id", "photo_tags"]
TRAIN = [
    (1, 0, 0, "ann", "Tower tower river"),
    (2, 0, 0.01, "ann", "river"),
    (3, 0, 0.02, "bob", "second 30sec harbour geolat51 sea"),
    (4, 0, 180, None, "geo:lat=5.5 geo:lon=7"),
    (5, 0, -180, "cy", "geolat=5 geolon=7"),
    (6, 60, 90, "cy", None),
    (7, 95, 0, "cy", "river"),
]
TABLES = {
    "train_photos": (PHOTO_COLUMNS, TRAIN[0], *TRAIN),
    "test_photos": (
        PHOTO_COLUMNS,
        (101, 0, 179.5, "ann", "Tower2009 river RIVER"),
        (102, 0, 0, "dee", "tower harbour 30sec"),
        (103, 10, 10, None, None),
    ),
    "photo_metadata": (PHOTO_COLUMNS,),
    "run_predictions": (
        ["line_id", "run_name", "photo_id", "lt_predicted", "lng_predicted"],
        *[(1, "a", 101, 5, 5), (2, "a", 101, 0, -179.5), (3, "a", 101, 91, 0)],
        *[(4, "a", 102, 0, 1), (5, "a", 103, -10, -170), (6, "b", 999, 0, 0)],
    ),
    "embeddings": (
        ["vec_id", "embedding"],
        (1, [0.1015625, -0.0]),
        (2, None),
        (3, [math.nan]),
        (4, []),
    ),
}
RADII = [0.00001, 0.0001, 0.01, 0.1, 1, 10, 100, 400]

EXPECTED = {
    profiling.preview_head_and_tail: [
        (end, row_number, *photo[:4], None, photo[4], None)
        for end, photos in {"head": TRAIN[:5], "tail": TRAIN[:1:-1]}.items()
        for row_number, photo in enumerate(photos, 1)
    ],
    profiling.user_overlap: [("ann", 1, 3, 3)],
    cleaning.strip_tag_noise: [
        ("test", 101, 0, 179.5, "ann", "Tower river RIVER", None),
        ("test", 102, 0, 0, "dee", "tower harbour ", None),
        *[("train", 1, 0, 0, "ann", "Tower tower river", None)] * 2,
        ("train", 2, 0, 0.01, "ann", "river", None),
        ("train", 3, 0, 0.02, "bob", "harbour", None),
        ("train", 4, 0, 180, None, "geo:lat=. geo:lon=", None),
        ("train", 5, 0, -180, "cy", "= =", None),
        ("train", 7, 95, 0, "cy", "river", None),
    ],
    cleaning.tag_coordinate_failure_rate: [
        ("decimal", 3, 1, 1 / 3),
        ("integer", 3, 2, 2 / 3),
    ],
    text.clean_vocabulary: [("harbour", 0), ("river", 1), ("tower", 2)],
    text.bag_of_words: [
        *[(101, "river", 2, 2), (101, "tower2009", 4, 1)],
        *[(102, "30sec", 0, 1), (102, "harbour", 1, 1), (102, "tower", 3, 1)],
    ],
    text.tfidf_learned_vocabulary: [
        *[
            (1, "river", 1, 3, 0.334348),
            (1, "tower", 2, 1, 0.942450),
            (2, "river", 1, 3, 1),
        ],
        *[
            (3, term, 1, 1, 0.447214)
            for term in ("30sec", "geolat51", "harbour", "sea", "second")
        ],
        *[
            (4, "geo", 2, 1, 0.816497),
            (4, "lat", 1, 1, 0.408248),
            (4, "lon", 1, 1, 0.408248),
        ],
        *[
            (5, "geolat", 1, 1, 0.707107),
            (5, "geolon", 1, 1, 0.707107),
            (7, "river", 1, 3, 1),
        ],
    ],
    # "tower2009" adds "tower" to the vocabulary but is itself out of vocabulary.
    text.tfidf_fixed_vocabulary: [
        *[
            ("test", 101, "river", 1),
            ("test", 102, "harbour", 0.707107),
            ("test", 102, "tower", 0.707107),
        ],
        *[("train", 1, "river", 0.374105), ("train", 1, "tower", 0.927386)],
        *[("train", 2, "river", 1), ("train", 3, "harbour", 1)],
    ],
    # Photo 4 has no in-vocabulary terms, so its zero vector is closer to photo 101 than photo 1 is.
    neighbours.knn_tags_top2: [
        *[(101, 1, 2, 0), (101, 2, 4, 1), (102, 1, 3, 0.585786), (102, 2, 1, 0.688478)],
        *[(103, 1, 4, 0), (103, 2, 5, 0)],
    ],
    neighbours.knn_tags_manhattan: [(101, 2, 0), (102, 3, 1), (103, 4, 0)],
    spatial.whiten_coordinates: [
        *[(1, 0, 0), (2, 0, 0.000092), (3, 0, 0.000183)],
        *[(4, 0, 1.648337), (5, 0, -1.648337), (6, 2.683282, 0.824169)],
    ],
    spatial.quadtree_assign: [
        *[(photo_id, 4, 0, "200") for photo_id in (1, 2, 3)],
        *[(4, 7, 0, "222"), (5, 0, 0, "000"), (6, 6, 7, "331")],
    ],
    spatial.radius_join_locations: [
        (0, -180, 0, 180, 0),
        (0, 0, 0, 0.01, 1.111951),
        (0, 0.01, 0, 0.02, 1.111951),
    ],
    clustering.dbscan_labels: [
        *[(1, 0, 0, 1, 3), (2, 0, 0.01, 1, 3), (3, 0, 0.02, 1, 3)],
        *[(4, 0, 180, 0, 2), (5, 0, -180, 0, 2), (6, 60, 90, 2, 1)],
    ],
    scoring.run_errors_km: [
        ("a", 101, 0, -179.5, 0, 179.5, 111.194927),
        ("a", 102, 0, 1, 0, 0, 111.194927),
        ("a", 103, -10, -170, 10, 10, 20015.086796),
    ],
    scoring.run_accuracy_degrees: [
        *[
            ("a", radius, 3, n, n / 3)
            for radius, n in zip(RADII, [0, 0, 0, 0, 0, 1, 1, 3], strict=True)
        ],
        *[("b", radius, 3, 0, 0) for radius in RADII],
    ],
    images.feature_records_to_text: [
        ("1_avg_pool", "1_avg_pool, 1.01562e-01,-0.00000e+00")
    ],
}
# For large results: the expected row count, followed by a subset of the expected rows.
EXPECTED_SUBSETS = {
    profiling.profile_columns: (
        35,
        ("train_photos", "photo_id", 8, 0, 8),
        ("train_photos", "photo_tags", 8, 1, 7),
        ("test_photos", "photo_link", 3, 3, 0),
        ("photo_metadata", "user_id", 0, 0, 0),
    ),
    spatial.quadtree_cells: (
        26,
        ("", 0, -180, 180, -180, 180, 6),
        ("32", 2, 0, 90, 90, 180, 2),
        ("1000000", 7, 0, 2.8125, -180, -177.1875, 1),
        ("3000000", 7, 0, 2.8125, 0, 2.8125, 3),
        ("3210101", 7, 59.0625, 61.875, 90, 92.8125, 1),
        ("3222222", 7, 0, 2.8125, 177.1875, 180, 1),
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory) -> dict:
    input_dir = tmp_path_factory.mktemp("edges")
    for name, (columns, *rows) in TABLES.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, read_table(data_dir, name).schema),
            input_dir / f"{name}.parquet",
        )
    return run_concurrently(
        lambda job: to_sorted_tuples(job(spark, str(input_dir))),
        EXPECTED | EXPECTED_SUBSETS,
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == [
        pytest.approx(row, abs=1e-6) for row in EXPECTED[job]
    ]


@pytest.mark.parametrize("job", EXPECTED_SUBSETS)
def test_large_result_contains_expected_rows(results, job):
    (n_rows, *expected_subset), actual = EXPECTED_SUBSETS[job], results[job].result()
    assert len(actual) == n_rows and set(expected_subset) <= set(actual)
