"""Group many small rows into bounded partitions, batching them to reduce shuffle size.

Spark shuffles row by row, using eight bytes per field and a header per array. Rows with the same target partition
are much smaller when serialised as one compressed Parquet buffer, called a *parcel*.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from photolocus.execution import checkpoint

# A task flushes its buffered batches once they reach this size.
MAX_CHUNK_BYTES = 32 << 20
# Above this partition count, parcels hold too few rows to justify the serialisation overhead.
MAX_PACKED_PARTS = 2048


def _serialise_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    is_numeric = not {pa.binary(), pa.large_binary()} & set(table.schema.types)
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_byte_stream_split=is_numeric,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _serialise_by_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks().sort_by("part")
    partition_ids, offsets, counts = np.unique(
        table["part"].to_numpy(), return_index=True, return_counts=True
    )
    payload = table.drop_columns("part")
    parcels = [
        _serialise_rows(payload.slice(offset, count))
        for offset, count in zip(offsets, counts, strict=True)
    ]
    return pa.record_batch({"part": partition_ids, "parcel": parcels})


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group non-empty batches into chunks, flushing whenever a chunk reaches ``MAX_CHUNK_BYTES``."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= MAX_CHUNK_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_serialise_by_partition, chunk_batches(batches))


def _deserialise_rows(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(parcel.as_buffer()).read(use_threads=False)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parcel in batch["parcel"]:
            yield from _deserialise_rows(parcel).to_batches()


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack each partition into size-bounded parcels. Columns must be binary, numeric, or numeric arrays or structs."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"parcel": [_serialise_rows(pa.Table.from_batches(chunk))]}
            )

    return df.mapInArrow(pack_partition, "parcel binary")


def repartition_and_pack(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition evenly into ``n_partitions``, pack the rows into parcels and checkpoint the result."""
    return checkpoint(pack_rows(df.repartition(n_partitions)))


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to every pair of deserialised ``left`` and ``right`` parcels.

    Nothing is shuffled or written to disk: a task reads one partition from each side and buffers the right one.
    """

    def process_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcels in zip(*batch.columns, strict=True):
                yield from func(*map(_deserialise_rows, parcels))

    return (
        left.toDF("left")
        .crossJoin(right.toDF("right").hint("shuffle_replicate_nl"))
        .mapInArrow(process_pairs, schema)
    )


def map_partitions_by_id(
    df: DataFrame,
    part: Column,
    n_parts: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Repartition by ``part``, an id below ``n_parts``, and apply ``func`` to each partition in its own task.

    Row order is not guaranteed. Columns must be numeric, or numeric arrays or structs, and each partition must fit
    in a task's memory.
    """
    is_packed = n_parts <= MAX_PACKED_PARTS
    df = df.withColumn("part", part.cast("int"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_data := list(_unpack_batches(batches) if is_packed else batches):
            partition_data = pa.Table.from_batches(partition_data).combine_chunks()
            yield from func(partition_data)

    shuffle_input = (
        df.mapInArrow(_pack_batches, "part int, parcel binary") if is_packed else df
    )
    return (
        shuffle_input.repartitionById(n_parts, "part")
        .drop("part")
        .mapInArrow(process_partition, schema)
    )
