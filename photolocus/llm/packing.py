"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, as are bins with equal free space. Best-fit decreasing therefore
runs on the length histogram, whose size depends only on the capacity, and a single segment tree lookup places
a whole range of pieces. Each piece's bin is then derived from its rank among pieces of the same length. The
result is identical to packing the whole corpus on one machine, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.execution import store
from photolocus.llm.batches import (
    expand_counts,
    broadcast_per_worker,
    split_text_batches,
)
from photolocus.llm.tokenizing import library_encoder, read_tokenizer_definition
from photolocus.operators.joins import Lookup
from photolocus.operators.ranking import number_within

MAX_SEQUENCE_LENGTH = 2048
# Bytes of text a worker encodes per batch, and caches token ids for. Memory usage is roughly ten times higher.
SLICE_BYTES, REMEMBERED_BYTES = 2 << 20, 4 << 20

_TOKEN_DTYPE = np.dtype("<u4")


class OpenBins:
    """Ranges of consecutive bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._runs = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the ``(free_space, bins)`` with the least free space that fits ``length``, or return None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins


class PackingStep(NamedTuple):
    """Assigns equal-length pieces ranked in ``[first_rank, end_rank)`` to consecutive bins, ``per_bin`` to each."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


def best_fit_steps(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingStep]:
    """Yield the best-fit decreasing packing steps for a histogram of piece lengths.

    Each length adds at most three bin ranges, and each range holds at most ``sqrt(2 * capacity)`` distinct lengths,
    so there are fewer than ``5 * capacity ** 1.5`` steps for any number of pieces.
    """
    open_bins, n_opened = OpenBins(capacity), 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := n_pieces - n_placed:
            if not (best_fit := open_bins.take_tightest(length)):
                n_new = -(-n_remaining // (capacity // length))
                best_fit = (capacity, range(n_opened, n_opened + n_new))
                n_opened = n_opened + n_new
            free_space, bins = best_fit
            # A bin that just received a piece remains the best fit as long as it has space for another.
            per_bin = min(free_space // length, n_remaining)
            filled = bins[: n_remaining // per_bin]
            yield PackingStep(
                length,
                n_placed,
                n_placed + per_bin * len(filled),
                filled.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space - per_bin * length, filled)
            open_bins.add(free_space, bins[len(filled) :])
            n_placed += per_bin * len(filled)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Every piece after a document's first has ``capacity`` tokens. ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields only ``eos_id``. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are dropped.
    """
    encoder = broadcast_per_worker(
        documents.sparkSession,
        library_encoder,
        read_tokenizer_definition(tokenizer_path),
        REMEMBERED_BYTES,
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            encoded = encoder().encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            tokens = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                _TOKEN_DTYPE
            )
            n_full, first_length = np.divmod(np.diff(offsets), capacity)
            rows, pieces = expand_counts(n_full + 1)
            lengths = np.where(pieces == 0, first_length[rows] + 1, capacity)
            buffers = [
                None,
                pa.py_buffer(np.append(0, np.cumsum(lengths)) * _TOKEN_DTYPE.itemsize),
                pa.py_buffer(tokens),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": first_length[rows] + 1 + pieces * capacity - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(rows), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each ``(doc_id, piece, length, ...)`` row a ``sequence_id`` and an ``offset`` within that sequence.

    Existing columns with those names are overwritten, and all others are preserved. Pieces of equal length are
    placed in ``doc_id`` and ``piece`` order, and duplicate rows are placed separately. Raises ``ValueError`` if
    a length is null or not between 1 and ``capacity``. Empty input returns an empty result.
    """
    pieces = store(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    steps = np.array(list(best_fit_steps(histogram, capacity)), np.int64).reshape(
        -1, len(PackingStep._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(steps.T), PackingStep._fields)
    )

    rows = pieces.select(F.struct("*").alias("row"), "length")
    ranked = number_within(
        rows, ["length"], ["row.doc_id", "row.piece"], "rank", start=0
    )
    placed = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_bin + (rank - first_rank) DIV per_bin"))
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % per_bin * length")
        )
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, keeping the ``doc_ids`` and ``lengths`` of its pieces for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def build_packed_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack and assemble the output of :func:`tokenize_and_split` without sorting token ids during packing.

    Equivalent to :func:`pack_pieces` followed by :func:`assemble_sequences`, but only the lengths are packed.
    Pieces that fill a whole sequence stay in their partition, and the rest are shuffled once.
    """
    pieces = store(pieces.withColumn("row_no", F.monotonically_increasing_id()))
    assignments = pack_pieces(
        pieces.select("row_no", "doc_id", "piece", "length"), capacity
    )
    packed_pieces = Lookup.stored(
        assignments.select("row_no", "sequence_id", "offset"), "row_no"
    ).join(pieces)
    is_full = F.col("length") == capacity
    full_sequences = packed_pieces.filter(is_full).selectExpr(
        "sequence_id", "ids", "array(doc_id)", "array(length)"
    )
    return assemble_sequences(
        packed_pieces.filter(~is_full).repartition("sequence_id")
    ).union(full_sequences)
