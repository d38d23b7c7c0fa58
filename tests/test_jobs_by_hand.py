"""End-to-end job tests on a small synthetic dataset with hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from photolocus.cli import main
from photolocus.plans import text
from tests.support import read_table, to_sorted_tuples, read_output_records

PHOTO_COLUMNS = ["photo_id", "latitude", "longitude", "user_id", "photo_tags"]
TABLES = {
    "train_photos": (
        PHOTO_COLUMNS,
        *[(photo_id, 10, 20, "ann", "Tower the") for photo_id in (1, 1, 2, 3, 4, 5)],
        (6, 10, 20, "bob", "river tower"),
        (7, 10, 20, "bob", "river"),
        (8, 10, 20, "cy", "river bridge"),
        (9, 10.001, 20, "ann", "Tower the"),
        (10, 50, 60, None, "geo:lat=50 geo:lon=60 alps"),
        (11, 0, 0, "bob", None),
        (12, 120, 40, "bob", "iso=200"),
    ),
    "test_photos": (
        [*PHOTO_COLUMNS, "test_set"],
        (101, 10, 20, "ann", "river", 1),
        (102, 50, 60, "dee", "alps", 2),
        (103, 11, 20, "dee", "bridge", 2),
    ),
    "run_predictions": (
        ["line_id", "run_name", "photo_id", "lt_predicted", "lng_predicted"],
        (1, "a", 101, 0, 0),
        (2, "a", 101, 10, 20),
        (3, "a", 102, 51, 60),
    ),
    "map_centroids": (
        ["cluster_id", "latitude", "longitude"],
        (1, 10, 20),
        (2, 50, 60),
        (3, 0, 0),
    ),
    "stop_words": (["word"], ("the",)),
}
DEGREE_KM = pytest.approx(111.194927)
HALF_DEGREE_KM = pytest.approx(55.597463)


@pytest.fixture(scope="module")
def small_dir(data_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("small")
    defaults = {"photo_link": "l", "date_taken": "d", "shard": 1}
    for name, (columns, *rows) in TABLES.items():
        records = [defaults | dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, read_table(data_dir, name).schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def test_cluster_terms_exclude_terms_common_to_many_clusters(spark, tmp_path):
    tags = [
        "alps alps alps lake lake lake lake city",
        "city English",
        "city",
        "city",
        "city of42 Rome",
    ]
    points = {"latitude": [10.0 * i for i in range(5)], "longitude": [0.0] * 5}
    pq.write_table(
        pa.table({"cluster_id": range(5), **points}), tmp_path / "map_centroids.parquet"
    )
    pq.write_table(
        pa.table({"photo_id": range(5), "photo_tags": tags, **points}),
        tmp_path / "train_photos.parquet",
    )
    assert to_sorted_tuples(text.cluster_corpus_terms(spark, str(tmp_path))) == [
        (0, "alps", 3, 1, pytest.approx(0.6)),
        (0, "lake", 4, 1, pytest.approx(0.8)),
        (4, "rome", 1, 1, 1),
    ]


def test_place_command_processes_only_requested_test_set(spark, small_dir, tmp_path):
    main(["place", "2", "--data", small_dir, "--output", str(tmp_path)])
    predictions = read_output_records(tmp_path / "test_set=2/predictions")
    assert [path.name for path in tmp_path.iterdir()] == ["test_set=2"]
    assert {row["photo_id"]: row["neighbour_id"] for row in predictions} == {
        "102": "10",
        "103": "8",
    }
