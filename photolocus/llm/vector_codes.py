"""Compress embeddings to a few bytes each using product quantization in exact integer arithmetic.

Each vector is split into subvectors (``part``), and each subvector is encoded as the index of the nearest centroid in
its subspace's codebook. Codebooks are trained on all vectors with k-means. Subvectors are sorted along a Hilbert curve
once and stored in blocks, so each iteration is a single scan in which tasks emit only a sum and a count per centroid.
With more vectors, block bounding boxes get tighter and fewer points need a distance computation.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from photolocus.execution import get_shuffle_partitions, store
from photolocus.functions.numbers import is_finite_vector
from photolocus.kernels.arrays import to_lists, to_matrix
from photolocus.llm.batches import split_batch
from photolocus.llm.hilbert_blocks import Blocks, hilbert_keys

SCALE = 4096
N_PARTS, N_ENTRIES, N_ROUNDS = 8, 16, 6
# Each centroid index must fit in one byte of the code.
MAX_CODEBOOK_SIZE = 256
BLOCK_POINTS = 64
# Number of values a task processes at a time.
CHUNK_VALUES = 1 << 20

_BLOCK_SCHEMA = "part int, sizes long, lows array<long>, highs array<long>, sums array<long>, points binary"


def _split(vectors: pa.Array, scale: int, n_parts: int) -> list[np.ndarray]:
    """Scale vectors to integers and split them by subspace. Raise ValueError if a squared distance could overflow."""
    values = np.floor(to_matrix(vectors).astype(np.float64) * scale)
    limit = math.isqrt(np.iinfo(np.int64).max // values.shape[1]) // 2
    if np.abs(values).max() > limit:
        raise ValueError(
            f"Components must be within ±{limit / scale:g}; choose a smaller scale"
        )
    return np.hsplit(values.astype(np.int64), n_parts)


def _split_by_subspace(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    parts = batch["part"].to_numpy()
    return ((part, batch.filter(parts == part)) for part in np.unique(parts))


def build_sorted_blocks(
    vectors: DataFrame,
    scale: int,
    n_parts: int,
    extent: tuple[float, float],
    block_points: int,
) -> DataFrame:
    """Sort the ``embedding`` subvectors along a Hilbert curve over ``extent`` and materialize one row per block."""

    def to_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for part, points in enumerate(_split(batch["embedding"], scale, n_parts)):
                columns = [
                    np.full(len(batch), part, np.int32),
                    hilbert_keys(points, *extent),
                    batch["turn"],
                ]
                yield pa.record_batch(
                    [*columns, to_lists(points.astype(np.int32))],
                    ["part", "key", "turn", "point"],
                )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in (
            group for batch in batches for group in _split_by_subspace(batch)
        ):
            points = to_matrix(rows["point"])
            sizes, *summaries, _ = Blocks.cut(points.astype(np.int64), block_points)
            serialized = [
                block.tobytes() for block in np.split(points, np.cumsum(sizes)[:-1])
            ]
            columns = [
                np.full(len(sizes), part),
                sizes,
                *map(to_lists, summaries),
                serialized,
            ]
            yield pa.record_batch(columns, ["part", *Blocks._fields])

    # Duplicate vectors share a key, so salt it with "turn". Sorting first keeps the salt stable across task retries.
    salted = vectors.select("embedding").sortWithinPartitions(F.xxhash64("embedding"))
    salted = salted.withColumn("turn", F.hash(F.monotonically_increasing_id()))
    points = salted.mapInArrow(
        to_points, "part int, key long, turn int, point array<int>"
    )
    partitioned = points.repartitionByRange(
        get_shuffle_partitions(vectors.sparkSession), "part", "key", "turn"
    )
    return store(
        partitioned.sortWithinPartitions("part", "key")
        .select("part", "point")
        .mapInArrow(to_blocks, _BLOCK_SCHEMA)
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_parts, n_entries, width = codebooks.shape
    totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
    for batch in batches:
        n_values = pa.array((batch["sizes"].to_numpy() + n_entries) * width)
        for part, rows in (
            group
            for chunk in split_batch(batch, n_values, CHUNK_VALUES)
            for group in _split_by_subspace(chunk)
        ):
            points = np.frombuffer(
                b"".join(rows["points"].to_pylist()), np.int32
            ).reshape(-1, width)
            summaries = (to_matrix(rows[name]) for name in ("lows", "highs", "sums"))
            totals[part] += Blocks(rows["sizes"].to_numpy(), *summaries, points).totals(
                codebooks[part]
            )
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"slot": flat_indices, "total": totals.flat[flat_indices]})


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Update each centroid to the floored mean of its assigned points. Centroids with no points are unchanged."""
    totals = np.zeros(np.add(codebooks.shape, (0, 0, 1)), np.int64)
    partial_sums = blocks.mapInArrow(
        partial(_compute_partial_sums, codebooks=codebooks), "slot long, total long"
    )
    for flat_index, total in partial_sums.groupBy("slot").sum("total").collect():
        totals.flat[flat_index] = total
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


@dataclass(frozen=True)
class ProductQuantizer:
    """Integer ``codebooks`` indexed by subspace, centroid and dimension. Components map to ``floor(scale * x)``."""

    codebooks: np.ndarray
    scale: int = SCALE

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_parts: int = N_PARTS,
        n_entries: int = N_ENTRIES,
        n_rounds: int = N_ROUNDS,
        scale: int = SCALE,
        block_points: int = BLOCK_POINTS,
    ) -> "ProductQuantizer":
        """Train codebooks on all ``(vec_id, embedding)`` rows, initializing from the vectors with the smallest ids.

        Vectors are skipped if they are null or empty, contain a null or non-finite component, or have a length not
        divisible by ``n_parts``. Only the most common length is used, with ties going to the longest. Null ids sort
        last, equal ids are ordered by vector, and rows are not deduplicated. Fewer than ``n_entries`` vectors give
        smaller codebooks, and empty input gives empty ones. ``block_points`` does not affect the result.
        """
        if not 0 < n_entries <= MAX_CODEBOOK_SIZE:
            raise ValueError(f"A codebook holds 1 to {MAX_CODEBOOK_SIZE} entries")
        width = F.size("embedding").alias("width")
        vectors = embeddings.select("vec_id", "embedding").filter(
            is_finite_vector("embedding") & (width % n_parts == 0)
        )
        # Bound the Hilbert curve by the mean per-vector min and max so that a few outliers cannot stretch it.
        mean_bounds = [
            F.avg(bound_fn("embedding")) * scale
            for bound_fn in (F.array_min, F.array_max)
        ]
        stats_by_width = vectors.groupBy(width).agg(
            F.count("*").alias("n"), *mean_bounds
        )
        if (
            stats := stats_by_width.orderBy(F.desc("n"), F.desc("width")).first()
        ) is None:
            return cls(np.zeros((n_parts, 0, 0), np.int64), scale)

        vectors = vectors.filter(width == stats.width)
        seed_vectors = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(n_entries)
            .toArrow()
        )
        codebooks = np.array(_split(seed_vectors["embedding"], scale, n_parts))
        blocks = build_sorted_blocks(vectors, scale, n_parts, stats[2:], block_points)
        for _ in range(n_rounds):
            codebooks = _update_codebooks(blocks, codebooks)
        return cls(codebooks, scale)

    @property
    def width(self) -> int:
        """The dimension of the vectors this quantizer can encode."""
        return self.codebooks.shape[0] * self.codebooks.shape[2]

    def sha256(self) -> str:
        """Hash the codebook values as comma-separated decimals, to identify which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add ``code`` (one byte per subspace) and the squared ``error`` on the integer scale, without a shuffle.

        Ties go to the lowest centroid index. Rows without a finite vector of the fitted dimension are dropped,
        duplicates are kept, and existing ``code`` or ``error`` columns are overwritten.
        """

        def encode_batch(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), len(self.codebooks)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            for part, points in enumerate(
                _split(vectors, self.scale, len(self.codebooks))
            ):
                order = np.argsort(hilbert_keys(points, points.min(), points.max()))
                blocks = Blocks.cut(points[order], BLOCK_POINTS)
                codebook = self.codebooks[part]
                codes[order, part], distances = blocks.nearest(
                    codebook, blocks.shortlists(codebook)
                )
                errors[order] += distances
            return pa.StructArray.from_arrays(
                [pa.array(map(bytes, codes), pa.binary()), errors], ["code", "error"]
            )

        encoded = F.arrow_udf(
            encode_batch, StructType.fromDDL("code binary, error long")
        )("embedding")
        valid_embeddings = embeddings.filter(
            is_finite_vector("embedding") & (F.size("embedding") == self.width)
        )
        output_columns = {name: F.col("code")[name] for name in ("code", "error")}
        return valid_embeddings.withColumn("code", encoded).withColumns(output_columns)

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector for a code, on the original scale. A null code returns null."""
        n_parts = len(self.codebooks)

        def decode_batch(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, n_parts)
            vectors = self.codebooks[np.arange(n_parts), centroid_ids].reshape(
                len(centroid_ids), self.width
            )
            is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
            return to_lists((vectors + 0.5) / self.scale).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        return F.arrow_udf(decode_batch, ArrayType(DoubleType()))(code)
