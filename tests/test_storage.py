"""Tests for storage round trips and recovery from interrupted writes."""

from itertools import count, product
from types import SimpleNamespace

import pyarrow as pa
import pytest

from photolocus.execution import get_shared_dir
from photolocus.sources import sequence_files
from photolocus.sources.corpus import read_labelled_corpus
from photolocus.sources.csv_files import read_csv, write_and_reload_csv, write_csv
from photolocus.sources.sequence_files import read_sequence_files, write_sequence_files
from photolocus.sources.stages import StageStore
from photolocus.sources.tables import Workspace
from photolocus.sources.versioned import VersionedTable
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


def test_csv_round_trip_preserves_special_text_nulls_and_numbers(
    spark, data_dir, tmp_path
):
    photos = Workspace(spark, data_dir).table("train_photos")
    for _ in range(2):
        write_csv(photos, str(tmp_path / "photos"))
    assert_same_rows(read_csv(spark, str(tmp_path / "photos"), photos.schema), photos)


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    alphabet = "a ,\"'\\#\r\n\t\0\x1a\x85\u2028\ufeff\uffff"
    texts = [None] + [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = pa.table({"photo_id": range(len(texts)), "inner": texts, "last": texts})
    assert_same_rows(
        write_and_reload_csv(spark.createDataFrame(rows), str(tmp_path / "texts")), rows
    )


def test_csv_shards_are_read_with_specified_encoding(spark, tmp_path):
    for shard in (1, 2):
        (tmp_path / f"shard_{shard}.csv").write_bytes(
            f'{shard},"café ""x"""\r\n'.encode("latin-1")
        )
    (tmp_path / "shard_3.csv.tmp").write_text("3,leftover")
    shards = read_csv(
        spark,
        str(tmp_path),
        "id int, tags string",
        header=False,
        encoding="ISO-8859-1",
        line_end=None,
    )
    assert to_sorted_tuples(shards) == [(1, 'café "x"'), (2, 'café "x"')]


def test_writes_are_committed_when_spark_success_markers_are_disabled(
    spark, configure, tmp_path
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    df = spark.range(3)
    stages = StageStore(spark, str(tmp_path / "stages"))
    table = VersionedTable(spark, str(tmp_path / "table"), df.schema, ["id"])
    table.upsert(df)
    stages.table("first", lambda: df)
    assert (
        table.read().count()
        == stages.table("first", lambda: spark.range(9)).count()
        == 3
    )
    with pytest.raises(OSError, match="cannot be found"):
        stages.output("lost", lambda path: None)


def test_sequence_files_are_block_compressed_and_overwritten_on_rerun(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not part of the output")
    for n_partitions, rows in [
        (3, [("old", b"x")] * 9),
        (1, [("1", b""), ("1", bytes(range(256)))]),
    ]:
        df = spark.createDataFrame(rows, "key string, value binary")
        write_sequence_files(df.repartition(n_partitions), str(tmp_path))
    assert (
        sorted(spark.sparkContext.sequenceFile(f"{tmp_path}/part*").collect()) == rows
    )
    assert to_sorted_tuples(read_sequence_files(spark, [str(tmp_path)])) == rows
    assert sorted(entry.name for entry in tmp_path.glob("_*")) == [
        "_SUCCESS",
        "_notes.txt",
    ]
    header = next(tmp_path.rglob("part-r-*")).read_bytes()
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.BytesWritable\x01\x01" in header
    )


@pytest.mark.parametrize("n_moves", range(7))
def test_interrupted_sequence_file_commit_leaves_one_complete_run(
    spark, tmp_path, monkeypatch, n_moves
):
    def write_run(label: str) -> None:
        write_sequence_files(
            spark.range(0, 6, 1, 3).selectExpr("id", f"'{label}'"), str(tmp_path)
        )

    def read_run_labels() -> list[str]:
        return [
            label
            for _, label in to_sorted_tuples(
                read_sequence_files(spark, [str(tmp_path)], "string")
            )
        ]

    def move_until_interrupted(
        *args, original_move=sequence_files._move, move_counter=count()
    ) -> None:
        if next(move_counter) >= n_moves:
            raise InterruptedError
        original_move(*args)

    write_run("old")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sequence_files, "_move", move_until_interrupted)
        write_run("new")
    expected_labels = ["new" if n_moves else "old"] * 6
    assert read_run_labels() == expected_labels
    published_labels = (
        spark.sparkContext.sequenceFile(f"{tmp_path}/part*").values().collect()
    )
    assert len(set(published_labels)) == 1 or not (tmp_path / "_SUCCESS").exists()

    assert sequence_files.finish_publishing(spark, str(tmp_path)) == (n_moves > 0)
    assert (
        spark.sparkContext.sequenceFile(f"{tmp_path}/part*").values().collect()
        == expected_labels
    )
    assert [entry.name for entry in tmp_path.glob("_*") if entry.is_file()] == [
        "_SUCCESS"
    ]


def test_corpus_labels_are_parsed_from_plain_and_hive_style_directories(
    spark, tmp_path
):
    for dir_name in ("7", "cluster_id=8"):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "tags.txt").write_text("sea\nsky")
    assert to_sorted_tuples(read_labelled_corpus(spark, str(tmp_path))) == [
        ("7", "sea"),
        ("7", "sky"),
        ("8", "sea"),
        ("8", "sky"),
    ]


def test_versioned_table_reads_only_committed_writes(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, value string")

    table = VersionedTable(spark, str(tmp_path), make_df().schema, ["key"])
    assert to_sorted_tuples(table.read()) == []
    table.replace(make_df((1, "a"), (2, "b")))
    table.upsert(make_df((2, None), (3, "c")))
    uncommitted_dir = tmp_path / "changes" / "version=2"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, None), (3, "c")]

    table.upsert(make_df((3, "d")))
    table.compact()
    table.upsert(make_df((3, "repeated")), version=2)
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, None), (3, "d")]
    assert all("snapshots" in file for file in table.read().inputFiles())


def test_stage_store_rejects_changed_inputs(spark, tmp_path):
    stages = StageStore(spark, str(tmp_path / "stages"))
    input_file = tmp_path / "delivery.csv"
    input_file.write_text("1")
    for _ in range(2):
        stages.claim([str(input_file)])
    input_file.write_text("1\n2")
    with pytest.raises(ValueError, match="other inputs"):
        stages.claim([str(input_file)])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(Workspace(spark, data_dir).located_photos())
    assert (
        "ReadSchema: struct<photo_id:bigint,latitude:double,longitude:double>" in plan
    )
    assert "LessThanOrEqual(latitude,90.0)" in plan


def test_outputs_default_to_shared_dir(spark, data_dir):
    assert Workspace(spark, data_dir).folder("job").startswith(get_shared_dir(spark))


def test_cluster_requires_checkpoint_dir_or_shared_warehouse():
    def make_fake_session(warehouse_dir: str) -> SimpleNamespace:
        checkpoint_dirs = [None]
        sc = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=sc
        )

    assert (
        get_shared_dir(make_fake_session("hdfs:///warehouse"))
        == "hdfs:///warehouse/checkpoints"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("file:/home/warehouse"))
