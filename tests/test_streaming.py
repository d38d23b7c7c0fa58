"""Streams that are stopped, fed more files and resumed."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from photolocus.operators.dedup import UPLOAD_KEY
from photolocus.plans.cleaning_sql import BULK_DEDUPLICATED_PHOTOS
from photolocus.plans.common_sql import snap_to_grid
from photolocus.sources.tables import SCHEMAS, Workspace
from photolocus.sources.versioned import VersionedTable
from photolocus.streaming import flows, jobs
from photolocus.streaming.runner import (
    BATCH_BYTES_SETTING,
    for_each_batch,
    replay_table,
    read_parquet_stream,
)
from tests.support import (
    assert_same_rows,
    read_table,
    run_concurrently,
    run_duckdb_query,
    to_sorted_tuples,
)


class FileStreamSource:
    """A folder in which files with rows of one table arrive, and the stream of them."""

    def __init__(self, spark, data_dir: str, parent: Path, table: str):
        self.folder = parent / table
        self.schema = read_table(data_dir, table).schema
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), SCHEMAS[table], n_bytes=1
        )

    def receive(self, *rows: dict) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), self.schema), self.folder / name
        )


@pytest.fixture
def inbox(spark, data_dir, tmp_path):
    return lambda table: FileStreamSource(spark, data_dir, tmp_path, table)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "stream")


def make_photo(photo_id: int, **changes) -> dict:
    usual = {
        "latitude": 1.0,
        "longitude": 2.0,
        "user_id": "u",
        "photo_link": "l",
        "photo_tags": "Sea",
        "date_taken": "d",
    }
    return {
        "photo_id": photo_id,
        "date_uploaded": datetime(2010, 5, 1),
        **usual,
        **changes,
    }


def test_the_replayed_table_yields_one_real_photo_per_bulk_upload(
    result_of, outputs_of, data_dir
):
    result = result_of(jobs.stream_dedup_bulk_uploads)
    assert_same_rows(
        result.select(UPLOAD_KEY),
        run_duckdb_query(data_dir, BULK_DEDUPLICATED_PHOTOS).select(UPLOAD_KEY),
    )
    invented = f"FROM kept EXCEPT SELECT {snap_to_grid()}, user_id, photo_tags, photo_id FROM train_photos"
    assert len(run_duckdb_query(data_dir, invented, kept=result)) == 0
    assert (
        len(
            list(
                (
                    outputs_of(jobs.stream_dedup_bulk_uploads) / "progress" / "commits"
                ).glob("[0-9]*")
            )
        )
        == 3
    )


def test_batches_are_bounded_by_bytes_and_no_setting_is_changed(
    spark, data_dir, configure, folder, tmp_path
):
    photos = read_table(data_dir, "train_photos")
    table = tmp_path / "train_photos.parquet"
    table.mkdir()
    for number in range(2):
        pq.write_table(photos[number::2], table / f"{number}.parquet")
    configure(BATCH_BYTES_SETTING, "1000")
    sizes, settings = [], spark.conf.getAll
    stream = replay_table(Workspace(spark, str(tmp_path)), "train_photos", folder)
    for_each_batch(stream, folder, lambda batch, _: sizes.append(batch.count()))
    assert (
        len(sizes) == 6 and sum(sizes) == len(photos) and spark.conf.getAll == settings
    )


def test_every_stream_takes_in_files_that_arrive_between_runs_however_old(
    spark, data_dir, result_of, tmp_path
):
    growing = [
        "train_photos",
        "test_photos",
        "photo_coords",
        "photo_metadata",
        "run_predictions",
        "photo_images",
    ]

    def resumed(job) -> pa.Table:
        tables = tmp_path / job.__name__
        streamed = (
            ["test_photos"]
            if job is jobs.stream_place_by_cluster
            else growing[:1] + growing[2:]
        )
        for name in SCHEMAS:
            (tables / f"{name}.parquet").mkdir(parents=True)
            if name not in streamed:
                pq.write_table(
                    read_table(data_dir, name),
                    tables / f"{name}.parquet" / "all.parquet",
                )
        for numbers in ([0], [1], [2, 3]):
            for name in streamed:
                for number in numbers:
                    file = tables / f"{name}.parquet" / f"{number}.parquet"
                    pq.write_table(read_table(data_dir, name)[number::4], file)
                    os.utime(
                        file, (0, time.time() - (30 * 86_400 if number == 3 else 0))
                    )
            result = job(spark, str(tables), str(tables / "out"))
        return result.toArrow()

    streams = [job for name, job in vars(jobs).items() if name.startswith("stream_")]
    for job, outcome in run_concurrently(resumed, streams).items():
        # Which photo of a bulk upload comes first depends on the order of arrival.
        names = (
            UPLOAD_KEY
            if job is jobs.stream_dedup_bulk_uploads
            else result_of(job).column_names
        )
        assert_same_rows(outcome.result().select(names), result_of(job).select(names))


def test_streams_take_more_stop_words_and_centroids_than_a_task_may_hold(
    spark, inbox, tmp_path
):
    photos = inbox("train_photos")
    photos.receive(make_photo(1, photo_tags="the Sea"), make_photo(2, latitude=50.0004))
    stop_words = spark.range(5001).selectExpr(
        "if(id = 5000, 'the', 'word' || id) AS word"
    )
    cleaned = flows.clean_tags(photos.stream, stop_words, str(tmp_path / "cleaning"))
    assert to_sorted_tuples(cleaned.select("photo_id", "photo_tags")) == [
        (1, "sea"),
        (2, "sea"),
    ]
    centroids = spark.range(100_001).selectExpr(
        "id AS cluster_id", "id / 1000 - 10 AS latitude", "2D AS longitude"
    )
    counts = flows.count_uploads(photos.stream, centroids, str(tmp_path / "counting"))
    assert to_sorted_tuples(counts) == [(11_000, "2010-05", 1), (60_000, "2010-05", 1)]


@pytest.mark.parametrize(
    "job", [jobs.stream_place_by_cluster, jobs.stream_image_labels]
)
def test_a_finished_replay_is_not_done_again(
    spark, data_dir, output_dir, result_of, outputs_of, job
):
    parts = set(outputs_of(job).rglob("part-*"))
    assert_same_rows(job(spark, data_dir, str(output_dir)), result_of(job))
    assert set(outputs_of(job).rglob("part-*")) == parts


def test_cleaned_photos_are_appended_once(spark, inbox, folder):
    photos = inbox("train_photos")
    stop_words = spark.createDataFrame([("the",)], "word string")
    photos.receive(make_photo(1), make_photo(2, photo_tags="the"))
    flows.clean_tags(photos.stream, stop_words, folder)
    photos.receive(make_photo(3, photo_tags="The Sky"))
    cleaned = flows.clean_tags(photos.stream, stop_words, folder)
    assert to_sorted_tuples(cleaned.select("photo_id", "photo_tags")) == [
        (1, "sea"),
        (3, "sky"),
    ]


def test_seen_uploads_are_remembered_across_a_restart(inbox, folder):
    photos = inbox("train_photos")
    photos.receive(make_photo(5), make_photo(6, photo_tags=None))
    flows.suppress_bulk_uploads(photos.stream, folder)
    photos.receive(
        make_photo(1, latitude=1.004),
        make_photo(2, photo_tags=None),
        make_photo(3, photo_tags=""),
    )
    assert to_sorted_tuples(
        flows.suppress_bulk_uploads(photos.stream, folder).select("photo_id")
    ) == [(3,), (5,), (6,)]


def test_a_redelivered_photo_counts_once_and_a_late_one_counts(spark, inbox, folder):
    photos = inbox("train_photos")
    centroids = spark.createDataFrame([(7, 0.0, 0.0)], SCHEMAS["map_centroids"])
    photos.receive(make_photo(1), make_photo(1), make_photo(2, latitude=None))
    flows.count_uploads(photos.stream, centroids, folder)
    photos.receive(
        make_photo(1), make_photo(3), make_photo(4, date_uploaded=datetime(2001, 1, 1))
    )
    assert to_sorted_tuples(flows.count_uploads(photos.stream, centroids, folder)) == [
        (7, "2001-01", 1),
        (7, "2010-05", 2),
    ]


def test_unmatched_rows_wait_across_a_restart_and_old_records_overwrite_nothing(
    inbox, folder
):
    coordinates = inbox("photo_coords")
    metadata = inbox("photo_metadata")
    coordinates.receive(make_photo(1, record_no=9, latitude=None))
    metadata.receive(make_photo(2, record_no=1))
    assert (
        to_sorted_tuples(
            flows.merge_coordinates(coordinates.stream, metadata.stream, folder)
        )
        == []
    )
    coordinates.receive(make_photo(1, record_no=8), make_photo(2, record_no=7))
    metadata.receive(
        make_photo(1, record_no=2), make_photo(2, record_no=3, photo_tags=None)
    )
    merged = flows.merge_coordinates(coordinates.stream, metadata.stream, folder)
    assert to_sorted_tuples(merged.select("photo_id", "latitude", "photo_tags")) == [
        (1, None, "Sea"),
        (2, 1.0, None),
    ]


def test_a_scoreboard_survives_a_crash_between_its_two_writes(
    spark, inbox, folder, monkeypatch
):
    def guess(line_id, run_name, photo_id, longitude):
        return {
            "line_id": line_id,
            "run_name": run_name,
            "photo_id": photo_id,
            "lt_predicted": 0.0,
            "lng_predicted": longitude,
        }

    def upsert_and_crash(table, rows, version, upsert=VersionedTable.upsert):
        upsert(table, rows, version)
        raise InterruptedError

    guesses = inbox("run_predictions")
    truth = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0)],
        "photo_id long, latitude double, longitude double",
    )
    guesses.receive(
        guess(5, "a", 1, 0.0), guess(6, "a", 2, 50.0), guess(7, "b", 9, 0.0)
    )
    flows.update_scoreboard(guesses.stream, truth, folder)
    guesses.receive(guess(1, "a", 1, 50.0), guess(8, "a", 2, 0.05))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(VersionedTable, "upsert", upsert_and_crash)
        flows.update_scoreboard(guesses.stream, truth, folder)
    board = flows.update_scoreboard(guesses.stream, truth, folder)
    assert to_sorted_tuples(board) == [
        ("a", 2, 2, 1, 2, 2, pytest.approx(5.559746 / 2)),
        ("b", 1, 0, 0, 0, 0, None),
    ]
