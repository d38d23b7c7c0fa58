"""Helpers for reading file streams and running checkpointed, restartable streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from photolocus.execution import get_num_cores
from photolocus.sources.folders import exists, size_in_bytes
from photolocus.sources.tables import SCHEMAS, Workspace

BATCH_BYTES_SETTING = "spark.photolocus.batchBytes"
BYTES_PER_TASK = 128 << 20
REPLAY_BATCHES = 3

# By default, Spark skips files that are more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes, defaulting to ``BYTES_PER_TASK`` per core."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, str(get_num_cores(spark) * BYTES_PER_TASK))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, n_bytes: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files, regardless of age, in micro-batches of about ``n_bytes``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.option(
        "maxBytesPerTrigger", n_bytes or get_batch_bytes(spark)
    ).parquet(path)


def replay_table(
    workspace: Workspace, table: str, base_dir: str, tasks_per_batch: int = 1
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, as in a backfill.

    A micro-batch consists of whole files, and the source files can be any size. Each run therefore
    repartitions new files, exactly once, into evenly sized staging files in ``base_dir`` and streams those.
    """
    spark = workspace.spark
    path = workspace.path(table)
    max_bytes = get_batch_bytes(workspace.spark)
    n_tasks = max(
        tasks_per_batch,
        math.ceil(
            min(max_bytes, size_in_bytes(spark, path) / REPLAY_BATCHES) / BYTES_PER_TASK
        ),
    )
    # Spark can only stream from a single file if the path is a glob pattern.
    source_df = read_parquet_stream(
        spark, f"{path[:-1]}[{path[-1]}]", SCHEMAS[table], REPLAY_BATCHES * max_bytes
    )
    append_to_table(
        source_df.repartition(REPLAY_BATCHES * n_tasks), f"{base_dir}/arrivals/{table}"
    )
    staging_dir = f"{base_dir}/arrivals/{table}/table"
    return read_parquet_stream(
        spark,
        staging_dir,
        SCHEMAS[table],
        min(max_bytes, size_in_bytes(spark, staging_dir) // REPLAY_BATCHES),
    )


def _run_available_now(writer: DataStreamWriter, base_dir: str) -> None:
    """Process all available input, resuming from the checkpoint in ``base_dir``."""
    writer.option("checkpointLocation", f"{base_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def _read_sink_table(stream_df: DataFrame, path: str) -> DataFrame:
    reader = stream_df.sparkSession.read.schema(stream_df.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*([path] if exists(stream_df.sparkSession, path) else []))


def append_to_table(stream_df: DataFrame, base_dir: str) -> DataFrame:
    """Append new rows exactly once to the Parquet table at ``<base_dir>/table`` and return that table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{base_dir}/table"),
        base_dir,
    )
    return _read_sink_table(stream_df, f"{base_dir}/table")


def for_each_batch(
    stream_df: DataFrame, base_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent for retries."""
    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch), base_dir
    )


def append_transformed(
    stream_df: DataFrame, base_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like :func:`append_to_table`, but apply a schema-preserving ``transform`` to each micro-batch first.

    Each micro-batch has its own directory, so a retry after a restart overwrites its earlier output.
    """
    for_each_batch(
        stream_df,
        base_dir,
        lambda batch_df, batch_id: transform(batch_df).write.parquet(
            f"{base_dir}/table/{batch_id}", "overwrite"
        ),
    )
    return _read_sink_table(stream_df, f"{base_dir}/table")
