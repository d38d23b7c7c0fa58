"""Hadoop SequenceFiles with text keys and binary or text values. Spark supports this format only through RDDs.

Hadoop's writer requires a new directory, so each run writes its part files to a staging directory and then moves
them over the previous output. Before the first move, it writes a commit marker pointing to the staging directory and
renames the ``_SUCCESS`` marker. A failure before the commit leaves the previous output intact. After the commit, the
new output is complete but may be partly in staging: this module's readers follow the commit marker, external tools
see no ``_SUCCESS`` marker, and the next writer or :func:`finish_publishing` completes the moves.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from photolocus.sources.folders import (
    exists,
    resolve_hadoop_path,
    list_names,
    read_json,
    write_json,
)

COMMIT_MARKER = "_PUBLISHING"
MAX_CONCURRENT_MOVES = 16

_MARKER = "_SUCCESS"
_WITHDRAWN_MARKER = "_WITHDRAWN"
_TEXT_CLASS = "org.apache.hadoop.io.Text"
_BYTES_WRITABLE_CLASS = "org.apache.hadoop.io.BytesWritable"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_BLOCK_COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.DefaultCodec",
}


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.startswith("part-r-")]


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source), (_, target) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    # FileSystem.rename is much faster, but some file systems do not let it overwrite an existing file.
    if fs.exists(target) or not fs.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(source, target, rename_options)


def _find_committed_staging_dir(spark: SparkSession, path: str) -> str | None:
    """Return the staging directory of a committed but not fully published run, if any."""
    marker_path = f"{path}/{COMMIT_MARKER}"
    return (
        f"{path}/{read_json(spark, marker_path)['staging']}"
        if exists(spark, marker_path)
        else None
    )


def finish_publishing(spark: SparkSession, path: str) -> bool:
    """Publish a pending commit's remaining part files and return whether a commit was pending. Safe to retry."""
    if (staging_dir := _find_committed_staging_dir(spark, path)) is None:
        return False

    def rename_if_exists(name: str, new_name: str) -> None:
        if exists(spark, f"{path}/{name}"):
            _move(spark, f"{path}/{name}", f"{path}/{new_name}")

    rename_if_exists(_MARKER, _WITHDRAWN_MARKER)
    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        list(
            pool.map(
                lambda name: _move(spark, f"{staging_dir}/{name}", f"{path}/{name}"),
                _list_part_files(spark, staging_dir),
            )
        )
    rename_if_exists(_WITHDRAWN_MARKER, _MARKER)
    rename_if_exists(COMMIT_MARKER, _MARKER)
    return True


def write_sequence_files(df: DataFrame, path: str) -> None:
    """Write ``(key, value)`` rows as block-compressed SequenceFiles directly in ``path``, overwriting previous output.

    Surplus part files from a previous run are overwritten with empty ones. Other files in ``path`` are left
    untouched. Concurrent writes to the same directory are not supported.
    """
    spark, (key_col, value_col) = df.sparkSession, df.columns
    finish_publishing(spark, path)
    value_class = (
        _BYTES_WRITABLE_CLASS
        if df.schema[value_col].dataType == BinaryType()
        else _TEXT_CLASS
    )
    rdd = df.select(df[key_col].cast("string"), value_col).rdd.map(tuple)
    if (n_surplus := len(_list_part_files(spark, path)) - rdd.getNumPartitions()) > 0:
        rdd = rdd.union(spark.sparkContext.parallelize([], n_surplus))
    staging_name = f"_staging-{uuid.uuid4().hex}"
    rdd.saveAsNewAPIHadoopFile(
        f"{path}/{staging_name}",
        _OUTPUT_FORMAT,
        _TEXT_CLASS,
        value_class,
        conf=_BLOCK_COMPRESSION,
    )
    write_json(
        spark, f"{path}/{staging_name}/{COMMIT_MARKER}", {"staging": staging_name}
    )
    _move(spark, f"{path}/{staging_name}/{COMMIT_MARKER}", f"{path}/{COMMIT_MARKER}")
    finish_publishing(spark, path)
    fs, staging_path = resolve_hadoop_path(spark, f"{path}/{staging_name}")
    fs.delete(staging_path, True)


def _list_committed_paths(spark: SparkSession, folder: str) -> list[str]:
    if (staging_dir := _find_committed_staging_dir(spark, folder)) is None:
        return [folder]
    latest_paths = {
        name: f"{parent}/{name}"
        for parent in (folder, staging_dir)
        for name in _list_part_files(spark, parent)
    }
    return list(latest_paths.values())


def read_sequence_files(
    spark: SparkSession, folders: list[str], value_type: str = "binary"
) -> DataFrame:
    """Read each directory's last committed output as ``binary`` or ``string`` records, even after a failed write."""
    rdd = spark.sparkContext.sequenceFile(
        ",".join(
            path for folder in folders for path in _list_committed_paths(spark, folder)
        )
    )
    return spark.createDataFrame(
        rdd, f"key string, value {value_type}", verifySchema=False
    )
