"""Hadoop FileSystem helpers for any storage that Spark writes to. None of them delete files."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VERSION_PREFIX = "version="


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Ensure that ``path`` has a ``_SUCCESS`` marker, even if the session disables Spark's own markers."""
    fs, marker = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    if exists(spark, path) and not fs.exists(marker):
        fs.create(marker).close()
    if not is_complete(spark, path):
        raise OSError(f"What was just written to {path} cannot be found there")


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small dict to a JSON file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the file and directory names directly under ``path``. Return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_version_path(path: str, version: int) -> str:
    """Return the directory for ``version`` under ``path``."""
    return f"{path}/{_VERSION_PREFIX}{version}"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in list_names(spark, path)
        if name.startswith(_VERSION_PREFIX)
    )


def list_complete_versions(
    spark: SparkSession, path: str, after: int = -1
) -> list[int]:
    """List the committed versions under ``path`` that are greater than ``after``, in ascending order."""
    versions = _list_versions(spark, path)
    return [
        version
        for version in versions
        if version > after and is_complete(spark, get_version_path(path, version))
    ]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next unused version path. It becomes visible to readers only if the block exits without an error."""
    version_path = get_version_path(
        path, max(_list_versions(spark, path), default=-1) + 1
    )
    yield version_path
    mark_complete(spark, version_path)


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version under ``path``."""
    if not (versions := list_complete_versions(spark, path)):
        raise FileNotFoundError(f"Nothing has been stored completely in {path}")
    return get_version_path(path, versions[-1])
