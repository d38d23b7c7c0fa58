"""Helpers for tasks that process Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices whose ``sizes`` sum to less than ``limit`` plus the size of one row."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes.fill_null(0)) // limit, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch[start:end]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a task processes about ``n_bytes`` of the ``text`` column at a time."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), n_bytes)
        # Workers are reused, and Arrow would otherwise retain their largest buffers across later jobs.
        pa.default_memory_pool().release_unused()


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups along with each group's start offset. Input must be sorted by non-null ``keys``."""

    def with_group_starts(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        key_values = np.array([table[key] for key in keys])
        return table.combine_chunks(), np.flatnonzero(
            np.append(True, (key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
        )

    buffered = []
    for batch in filter(len, batches):
        table, starts = with_group_starts(
            pa.concat_tables([*buffered, pa.table(batch)])
        )
        buffered = [table[starts[-1] :]]
        if len(starts) > 1:
            yield table[: starts[-1]], starts[:-1]
    yield from map(with_group_starts, buffered)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
