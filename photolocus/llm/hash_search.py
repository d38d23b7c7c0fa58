"""Approximate maximum inner product search (MIPS) using multi-index hashing.

Each vector gets a learned binary code, and the codes are partitioned into *cells* by nearest pivot. A query is routed
to every cell that the triangle inequality cannot prune, where :mod:`~photolocus.llm.binary_codes` retrieves all codes
within a Hamming radius. This stage shuffles only ids and codes. Embeddings are stored once, bucketed by id, and are
fetched only for the candidates, which are then reranked by exact score.

The radius is the smallest that meets the target recall against a brute-force search of all rows. The code length is
doubled until that radius yields few candidates, so larger datasets get longer codes and more structured ones shorter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from photolocus.execution import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from photolocus.kernels.arrays import to_lists, to_matrix
from photolocus.llm.binary_codes import (
    WORD_BITS,
    CodeBook,
    MultiIndexHashTables,
    pairwise_hamming,
)
from photolocus.operators.joins import Lookup, bucketed_join, salt_skewed_keys
from photolocus.operators.ranking import top_k_per_group
from photolocus.operators.sampling import weighted_sample
from photolocus.sources.buckets import get_default_bucket_count, write_bucketed

# Sample sizes for learning the rotations and for calibrating the radius against exact neighbours.
TRAINING_SAMPLE, CALIBRATION_SAMPLE = 20_000, 400
# A code is long enough when its radius yields at most this many candidates per requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 8
# Limits on code length, per dimension and in total, regardless of the candidate count.
MAX_BITS_PER_VALUE, MAX_CODE_BITS = 8, 2048
# Target number of indexed codes and of queries per task. Larger cells are split by salting.
CELL_CODES, CELL_QUERIES = 1 << 14, 1024
MAX_PIVOTS = 4096
# Number of codes compared with all pivots per chunk.
CODES_PER_CHUNK = 256

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RETRIEVAL_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "n_postings": pa.int64()}
)


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors).astype(np.float64)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    valid_rows = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _resize_embeddings(rows: DataFrame, n_dims: int) -> DataFrame:
    padded = F.concat(
        "embedding",
        F.array_repeat(F.lit(0).cast("float"), n_dims - F.size("embedding")),
    )
    return rows.withColumn("embedding", F.slice(padded, 1, n_dims))


def _encode_embedding(codebook: CodeBook) -> Column:
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return to_lists(codebook.encode(_to_float_matrix(vectors)))

    return F.arrow_udf(encode_vectors, ArrayType(LongType()))("embedding")


def _nearest_pivot(pivots: np.ndarray) -> Column:
    """Return a struct of the nearest pivot's ``cell`` and its Hamming ``distance`` from the row's code."""

    def assign_cells(codes: pa.Array) -> pa.Array:
        chunks = np.array_split(
            to_matrix(codes), math.ceil(len(codes) / CODES_PER_CHUNK)
        )
        nearest = [
            (dists.argmin(axis=1), dists.min(axis=1))
            for dists in (pairwise_hamming(chunk, pivots) for chunk in chunks)
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack(nearest)), ["cell", "distance"]
        )

    return F.arrow_udf(assign_cells, StructType.fromDDL("cell long, distance long"))(
        "code"
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by smallest id."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort([ids[candidates], -scores[candidates]])[:k]]


def _exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, embedding)`` for the exact top ``k`` neighbours of each of a small set of ``queries``."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_float_matrix(queries["embedding"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores = (
                batch["vec_id"].to_numpy(),
                query_vectors @ _to_float_matrix(batch["embedding"]).T,
            )
            top_indices = np.array([_top_k_indices(row, ids, k + 1) for row in scores])
            query_idx = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            item_idx = top_indices.ravel()
            yield pa.record_batch(
                [query_ids[query_idx], ids[item_idx], scores[query_idx, item_idx]],
                schema=_MATCH_SCHEMA,
            )

    matches = rows.mapInArrow(
        score_batches, "query_id long, vec_id long, score double"
    ).filter("query_id <> vec_id")
    return (
        rows.join(F.broadcast(_top_k_per_query(matches, k)), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )


def _calibrate(
    sample: np.ndarray,
    queries: pa.Table,
    ground_truth: pa.Table,
    recall: float,
    candidate_fraction: float,
) -> tuple[CodeBook, int, float]:
    """Return the codebook, radius and recall of the shortest code that meets ``recall`` and ``candidate_fraction``."""
    codebook = CodeBook.learn(sample)
    max_bits = min(MAX_BITS_PER_VALUE * sample.shape[1], MAX_CODE_BITS)
    is_neighbour = (
        queries["vec_id"].to_numpy()[:, None] == ground_truth["query_id"].to_numpy()
    )
    while True:
        query_codes = codebook.for_queries().encode(
            _to_float_matrix(queries["embedding"])
        )
        distances = pairwise_hamming(
            query_codes, codebook.encode(_to_float_matrix(ground_truth["embedding"]))
        )[is_neighbour]
        radius = int(np.quantile(distances, recall, method="inverted_cdf"))
        if (
            2 * codebook.n_bits > max_bits
            or np.mean(pairwise_hamming(query_codes, codebook.encode(sample)) <= radius)
            <= candidate_fraction
        ):
            return codebook, radius, float(np.mean(distances <= radius))
        codebook = codebook.extended(sample, 2 * codebook.n_bits // WORD_BITS)


@dataclass(frozen=True)
class HashIndex:
    """An index of encoded ``items`` for top-``k`` search, with the ``recall`` measured at its Hamming ``radius``.

    Input rows are ``(vec_id, embedding)``; other columns are ignored. An item or query is dropped if its id is
    null or its vector is null, zero, or contains a null or non-finite value. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded. For each cell, ``pivots`` holds its
    pivot and ``reaches`` holds the maximum distance from that pivot to any code in the cell.
    """

    items: DataFrame
    book: CodeBook
    k: int
    radius: int
    recall: float
    pivots: np.ndarray
    reaches: np.ndarray
    cell_codes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        recall: float = 0.96,
        training_sample: int = TRAINING_SAMPLE,
        calibration_sample: int = CALIBRATION_SAMPLE,
        cell_codes: int = CELL_CODES,
    ) -> "HashIndex":
        """Fit the codebook and radius for ``recall`` and index the vectors. ``cell_codes`` does not affect results."""
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can appear in results.
        rows = top_k_per_group(
            _clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).select("vec_id", "embedding")
        rows, n_rows, n_dims = checkpoint_with_metrics(
            rows, F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        )
        rows = _resize_embeddings(rows, n_dims)
        if n_rows > 1:
            sampled_rows = weighted_sample(
                rows, training_sample, n_rows, ["vec_id"]
            ).toArrow()
            sample = _to_float_matrix(sampled_rows["embedding"])
            queries = sampled_rows[:calibration_sample]
            ground_truth = _exact_neighbours(rows, queries, k)
            candidate_fraction = CANDIDATES_PER_NEIGHBOUR * k / n_rows
            codebook, radius, recall = _calibrate(
                sample, queries, ground_truth, recall, candidate_fraction
            )
        else:
            sample = np.zeros((1, n_dims))
            codebook = CodeBook.learn(sample)
            radius = WORD_BITS
            recall = 1.0

        pivots = codebook.encode(sample[: min(n_rows // cell_codes + 1, MAX_PIVOTS)])
        n_buckets = get_default_bucket_count(vectors.sparkSession)
        encoded = (
            rows.repartition(n_buckets, "vec_id")
            .withColumn("code", _encode_embedding(codebook))
            .withColumn("home", _nearest_pivot(pivots))
        )
        items = write_bucketed(
            encoded.select("vec_id", "embedding", "code", "home.*"), "vec_id", n_buckets
        )
        radius_by_cell = dict(items.groupBy("cell").max("distance").collect())
        cell_radii = np.array(
            [radius_by_cell.get(cell, -np.inf) for cell in range(len(pivots))]
        )
        return cls(items, codebook, k, radius, recall, pivots, cell_radii, cell_codes)

    def coded_queries(self, queries: DataFrame) -> DataFrame:
        """Clean and resize ``queries``, and add their binary ``code``."""
        return _resize_embeddings(
            _clean_vectors(queries), len(self.book.centre)
        ).withColumn("code", _encode_embedding(self.book.for_queries()))

    def _visits(self, encoded_queries: DataFrame, radius: int) -> DataFrame:
        """Route each query's id and code to every ``cell`` that could contain a code within ``radius``."""
        pivots, cell_radii = self.pivots, self.reaches

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(start, CODES_PER_CHUNK)
                    for start in range(0, len(batch), CODES_PER_CHUNK)
                ):
                    distances = pairwise_hamming(to_matrix(chunk["code"]), pivots)
                    # A matching code is at least as close to its own pivot as to the query's nearest pivot.
                    upper_bounds = (
                        np.minimum(
                            cell_radii, distances.min(axis=1, keepdims=True) + radius
                        )
                        + radius
                    )
                    query_idx, cells = np.nonzero(distances <= upper_bounds)
                    yield chunk.take(query_idx).append_column("cell", pa.array(cells))

        return encoded_queries.select("vec_id", "code").mapInArrow(
            route_queries, "vec_id long, code array<long>, cell long"
        )

    def retrieve(self, encoded_queries: DataFrame, radius: int) -> DataFrame:
        """Return the other ``vec_ids`` within ``radius`` and ``n_postings`` read, per ``query_id`` and probed cell."""

        def probe_cell(queries: pa.Table, items: pa.Table) -> pa.Table:
            if not len(queries) or not len(items):
                return _RETRIEVAL_SCHEMA.empty_table()
            tables = MultiIndexHashTables(to_matrix(items["code"]), radius)
            ids = items["vec_id"].to_numpy()
            codes, results = to_matrix(queries["code"]), []
            for query_id, code, buckets in zip(
                queries["vec_id"].to_numpy(), codes, tables.buckets(codes), strict=True
            ):
                rows, n_postings = tables.within_radius(code, buckets)
                results.append((query_id, ids[rows][ids[rows] != query_id], n_postings))
            return pa.table(list(zip(*results, strict=True)), schema=_RETRIEVAL_SCHEMA)

        probes = self._visits(encoded_queries, radius)
        entries = self.items.select("vec_id", "code", "cell")
        *sides, keys = salt_skewed_keys(
            probes, entries, ["cell"], CELL_QUERIES, 2 * self.cell_codes
        )
        probes, entries = (
            side.repartition(get_shuffle_partitions(side.sparkSession), *keys).groupBy(
                *keys
            )
            for side in sides
        )
        return probes.cogroup(entries).applyInArrow(
            probe_cell, "query_id long, vec_ids array<long>, n_postings long"
        )

    def best_within(self, encoded_queries: DataFrame, radius: int) -> DataFrame:
        """Return each query's top ``k`` items by inner product within Hamming ``radius``, excluding self-matches."""
        candidates = self.retrieve(encoded_queries, radius).selectExpr(
            "query_id", "explode(vec_ids) AS vec_id"
        )
        candidate_vectors = bucketed_join(
            candidates,
            self.items.select("vec_id", "embedding"),
            "vec_id",
            encoded_queries.count(),
        )
        query_lookup = Lookup(
            encoded_queries.selectExpr("vec_id AS query_id", "embedding AS query"),
            "query_id",
        )
        score = "aggregate(zip_with(query, embedding, (a, b) -> double(a) * b), 0D, (total, item) -> total + item)"
        return _top_k_per_query(
            query_lookup.join(candidate_vectors).selectExpr(
                "query_id", "vec_id", f"{score} AS score"
            ),
            self.k,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``, or all items if fewer.

        Self-matches are excluded by id, and ties are broken by smallest id. Queries with too few candidates are
        retried with a larger radius. The result is empty if either the index or ``queries`` is empty.
        """
        pending, n_pending = checkpoint_with_metrics(
            self.coded_queries(queries), F.count("*")
        )
        results, radius = [], self.radius
        while n_pending and radius < self.book.n_bits:
            matches = checkpoint(self.best_within(pending, radius))
            completed = matches.filter(F.col("rank") == self.k).selectExpr(
                "query_id AS served_id"
            )
            results.append(
                matches.join(completed, F.expr("query_id = served_id"), "left_semi")
            )
            pending = pending.join(completed, F.expr("vec_id = served_id"), "left_anti")
            pending, n_pending = checkpoint_with_metrics(pending, F.count("*"))
            radius += self.book.n_bits // WORD_BITS << len(results)
        if n_pending or not results:
            results.append(self.best_within(pending, self.book.n_bits))
        return reduce(DataFrame.unionByName, results).select(
            "query_id", "rank", "vec_id", "score"
        )
