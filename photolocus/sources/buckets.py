"""Bucketed Parquet tables, which avoid a shuffle when joined or grouped on the bucket key.

Spark reads bucketing metadata only from its catalog, so the bucket spec is saved in a sidecar file and the table
is registered temporarily to obtain a DataFrame. The table is external, so dropping it does not delete its files.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import create_scratch_dir, get_shuffle_partitions
from photolocus.sources.folders import resolve_hadoop_path, read_json, write_json

MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

_LAYOUT_FILE = "_layout.json"


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at Spark's maximum bucket count."""
    return min(get_shuffle_partitions(spark), int(spark.conf.get(MAX_BUCKETS_SETTING)))


def _load_via_temp_table(
    spark: SparkSession, path: str, create_table: Callable[[str, str], None]
) -> DataFrame:
    table_name, (fs, hadoop_path) = (
        f"photolocus_{uuid.uuid4().hex}",
        resolve_hadoop_path(spark, path),
    )
    create_table(table_name, fs.makeQualified(hadoop_path).toString())
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_bucketed(
    df: DataFrame, key: str, n_buckets: int, path: str | None = None
) -> DataFrame:
    """Write ``df`` as a bucketed table in a new directory (a scratch directory by default) and return the table.

    Each task writes one file per bucket it holds, so repartition into ``n_buckets`` by ``key`` first.
    This is left to the caller so that an aggregation can reuse the same shuffle.
    """
    spark = df.sparkSession
    path, writer = path or f"{create_scratch_dir(spark)}/rows", df.write.bucketBy(
        n_buckets, key
    )
    writer = writer.option("compression", "zstd")
    table = _load_via_temp_table(
        spark,
        path,
        lambda table_name, uri: writer.saveAsTable(table_name, "parquet", path=uri),
    )
    write_json(
        spark,
        f"{path}/{_LAYOUT_FILE}",
        {"schema": table.schema.toDDL(), "key": key, "n_buckets": n_buckets},
    )
    return table


def read_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count of the table at ``path``."""
    return read_json(spark, f"{path}/{_LAYOUT_FILE}")["n_buckets"]


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this or an earlier session."""
    layout = read_json(spark, f"{path}/{_LAYOUT_FILE}")
    table_ddl = "({schema}) USING parquet CLUSTERED BY (`{key}`) INTO {n_buckets} BUCKETS".format(
        **layout
    )

    def create_table(table_name: str, uri: str) -> None:
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table_name} {table_ddl} LOCATION '{escaped_uri}'")

    return _load_via_temp_table(spark, path, create_table)
