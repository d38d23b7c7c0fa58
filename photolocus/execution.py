"""Helpers for checkpointing, caching, partitioning and running Spark actions concurrently."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from photolocus.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or else one in Spark's warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        warehouse_dir = spark.conf.get(WAREHOUSE_SETTING).rstrip("/")
        if (
            not configured_dir
            and warehouse_dir.startswith("file:")
            and not _is_local(spark)
        ):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or f"{warehouse_dir}/checkpoints")
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/photolocus/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the checkpointed DataFrame, followed by the aggregate ``metrics`` observed while writing it."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation,
            *[metric.alias(f"total_{i}") for i, metric in enumerate(metrics)],
        )
    )
    return checkpointed_df, *observation.get.values()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a :func:`checkpoint` and allows column pruning."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block, typically around a loop."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_num_partitions(rows: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint. On other plans, this can trigger execution."""
    return rows.rdd.getNumPartitions()


def get_num_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles whose small but expensive partitions AQE must not coalesce.

    Spark's default of 200 is meant for a cluster, so a local session with no explicit setting gets one per core.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return get_num_cores(spark)
    return int(spark.conf.get(SHUFFLE_SETTING))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, so that expensive per-row work uses every core."""
    num_cores = get_num_cores(rows.sparkSession)
    return rows.repartition(num_cores) if get_num_partitions(rows) < num_cores else rows


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan or checkpoint by a unique ``key``, so that downstream per-key steps share one shuffle."""
    return rows.repartition(
        max(get_num_partitions(rows), get_num_cores(rows.sparkSession)), key
    )


def sort_for_partitioned_write(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort before a partitioned write, to limit the files per key and the keys per task."""
    return rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def task_salt(n_buckets: int = 512) -> Column:
    """Return a salt based on the partition id, for two-stage aggregation of large partial results."""
    return F.pmod(F.spark_partition_id(), F.lit(n_buckets))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
