"""Tree aggregation for iterative fitting: each task computes a fixed-size partial sum, and the sums are merged."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from photolocus.execution import get_num_partitions, task_salt

CHUNK_VALUES = 1 << 17
MAX_COLLECTED_VALUES = 1 << 20
MERGE_FAN_IN = 64

_CHUNK_SCHEMA = StructType().add("chunk", LongType()).add("values", BinaryType())


def _to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"chunk": pa.array(list(chunks), pa.int64()), "values": values}
    )


def _sum_chunks(rows: Iterator[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    totals = {}
    for chunk_id, values in rows:
        totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(values)
    return totals


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``aggregate_batch`` over all Arrow batches of a scan or checkpoint.

    The amount collected to the driver is bounded regardless of input size: when there are too many partitions,
    a tree aggregation first merges their partial sums chunk by chunk.
    """
    size = math.prod(shape)
    n_chunks = max(1, math.ceil(size / CHUNK_VALUES))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(batch)
        yield _to_batch(dict(enumerate(np.array_split(total.ravel(), n_chunks))))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_batch(
            _sum_chunks(
                tuple(row.values()) for batch in batches for row in batch.to_pylist()
            )
        )

    partials = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    n_partials = get_num_partitions(df)
    max_partials = max(1, MAX_COLLECTED_VALUES // max(size, 1))
    while n_partials > max_partials:
        n_partials = max(max_partials, math.ceil(n_partials / MERGE_FAN_IN))
        salted = partials.withColumn("lane", task_salt(n_partials)).repartition(
            "chunk", "lane"
        )
        partials = salted.drop("lane").mapInArrow(merge_partials, _CHUNK_SCHEMA)
    totals = _sum_chunks(partials.collect())
    return (
        np.concatenate([totals[chunk_id] for chunk_id in range(n_chunks)]).reshape(
            shape
        )
        if totals
        else np.zeros(shape)
    )
