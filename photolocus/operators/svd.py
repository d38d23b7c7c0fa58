"""Truncated, uncentred SVD of TF-IDF vectors that scales with both photo count and vocabulary size.

MLlib keeps a vocabulary-by-k matrix in one process. Here the basis vectors are stored in a table with a row per term,
and a thick-restart block Lanczos iteration runs on the full matrix. Each pass joins one block of search directions
to bounded chunks of photos, multiplies within each chunk, and sums the partial products by term. Ritz pairs are then
computed over the accumulated Krylov subspace, and their residuals form the next block. On a flat spectrum this takes
a third to a half fewer passes than subspace iteration. Only one small square matrix is collected to the driver
per pass.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from photolocus.execution import cached, checkpoint, get_num_cores, run_concurrently
from photolocus.kernels.arrays import to_lists, to_matrix
from photolocus.operators.joins import Lookup
from photolocus.operators.partial_sums import sum_over_batches
from photolocus.sources.buckets import get_default_bucket_count

# A term's directions are replicated once per chunk, so chunks are large, but not so large that cores stay idle.
MIN_CHUNK_POSTINGS = 50_000
CHUNK_POSTINGS = 3_000_000
MAX_PASSES = 200
# Oversampling (extra directions per block beyond k), and the number of blocks of top Ritz vectors kept on restart.
SPARE_DIRECTIONS, KEPT_BLOCKS = 8, 3
# The iteration converges when the relative residual norm of every requested Ritz pair is at most this value.
TOLERANCE = 0.02
# A squared singular value below this fraction of the largest is treated as rounding error.
RANK_CUTOFF = 1e-12
# A direction is treated as linearly dependent if the squared norm of its orthogonal component is below this value.
MIN_ORTHOGONAL_COMPONENT = 1e-8


def _vector_sum(template: str, k: int) -> Column:
    """Sum an SQL template element-wise, with ``{0}`` as the index placeholder. Empty sums default to zero."""
    sums = ", ".join(
        f"coalesce(sum({template.format(index)}), 0)" for index in range(k)
    )
    return F.expr(f"cast(array({sums}) AS array<double>)")


def _rotate_vectors(column: str, rotation: np.ndarray) -> Column:
    def rotate(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors) @ rotation)

    return F.arrow_udf(rotate, ArrayType(DoubleType()))(column).alias(column)


def _init_directions(terms: DataFrame, top_terms: list, n_terms: int) -> Lookup:
    """Initialise a one-hot direction for each of ``top_terms``, adding noise so that all other terms contribute."""
    term_position = F.array_position(F.lit(top_terms), F.col("term"))

    def initial_value(position: Column) -> Column:
        return (position == term_position).cast("double") + F.xxhash64(
            "term", position
        ) / (2.0**63 * math.sqrt(n_terms))

    direction = F.transform(F.sequence(F.lit(1), F.lit(len(top_terms))), initial_value)
    return Lookup.stored(
        terms.select("term", "doc_freq", direction.alias("direction")), "term"
    )


def _multiply_by_gram(
    chunks: DataFrame, n_chunks: int, directions: Lookup, width: int
) -> DataFrame:
    """Multiply the directions by the Gram matrix in one pass over the photos, returning their ``image`` by term."""

    def multiply(chunk: pa.Table) -> pa.Table:
        entries = chunk["entries"].combine_chunks()
        photo_ids, weights = (field.to_numpy() for field in entries.flatten().flatten())
        term_idx = entries.value_parent_indices().to_numpy()
        photo_idx = np.unique(photo_ids, return_inverse=True)[1]
        projections = (
            np.bincount(photo_idx, weights * direction[term_idx])
            for direction in to_matrix(chunk["direction"]).T
        )
        sums = np.column_stack(
            [
                np.bincount(term_idx, weights * projection[photo_idx])
                for projection in projections
            ]
        )
        return pa.table({"term": chunk["term"], "image": to_lists(sums)})

    schema = (
        f"term {chunks.schema['term'].dataType.simpleString()}, image array<double>"
    )
    joined = directions.attach(chunks, F.col("doc_freq"), "chunk", n_chunks).filter(
        "direction IS NOT NULL"
    )
    products = joined.groupBy("chunk").applyInArrow(multiply, schema)
    return products.groupBy("term").agg(_vector_sum("image[{0}]", width).alias("image"))


def _inner_products(table: DataFrame, width: int) -> np.ndarray:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        rows = to_matrix(batch["columns"])
        return rows.T @ rows

    return sum_over_batches(table.select("columns"), compute_batch_gram, (width, width))


def _descending_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1], vectors[:, ::-1]


class _RitzPairs(NamedTuple):
    """Rayleigh-Ritz approximations to the leading eigenpairs within a subspace.

    ``vectors`` and their ``images`` are linear combinations of the table's columns, whose inner ``products`` are known.
    """

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray
    products: np.ndarray

    @classmethod
    def within(
        cls, images: np.ndarray, products: np.ndarray, n_pairs: int
    ) -> "_RitzPairs":
        """Compute Ritz pairs in the subspace spanned by the table's leading columns, one per column of ``images``."""
        dim = images.shape[1]
        sq_norms, axes = np.linalg.eigh(products[:dim, :dim])
        basis = axes[:, sq_norms > MIN_ORTHOGONAL_COMPONENT] / np.sqrt(
            sq_norms[sq_norms > MIN_ORTHOGONAL_COMPONENT]
        )
        values, eigenvectors = _descending_eigenpairs(
            basis.T @ products[:dim] @ images @ basis
        )
        n_pairs = min(n_pairs, np.count_nonzero(values > RANK_CUTOFF * values[0]))
        coeffs = basis @ eigenvectors[:, :n_pairs]
        return cls(
            values[:n_pairs],
            np.eye(len(products), dim) @ coeffs,
            images @ coeffs,
            products,
        )

    def _overlaps(self, coeffs: np.ndarray) -> np.ndarray:
        return coeffs.T @ self.products @ coeffs

    def _residuals(self, scales: np.ndarray) -> np.ndarray:
        return (self.images - self.vectors * self.values) / scales

    def have_settled(self, k: int) -> bool:
        return np.all(
            self._overlaps(self._residuals(self.values)).diagonal()[:k] <= TOLERANCE**2
        )

    def next_block(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return orthonormal directions spanning the residuals, and the images of the Ritz vectors and those directions.

        In a Krylov subspace, all residuals lie within one block. The images are linear combinations of the next
        table's columns: the Ritz vectors, the directions, and the directions multiplied by the Gram matrix. The Ritz
        vectors need no multiplication, since their images lie in the span of the first two.
        """
        n = len(self.values)
        scales = np.maximum(self.values, self.values[width - 1])
        sq_norms, axes = _descending_eigenpairs(self._overlaps(self._residuals(scales)))
        norms = np.sqrt(np.abs(sq_norms[:width]) + RANK_CUTOFF)
        axes = axes[:, :width]
        images = np.eye(n + 2 * width, n + width, -width)
        images[: n + width, :n] = np.vstack(
            [np.diag(self.values), (axes * norms).T * scales]
        )
        return self._residuals(scales) @ axes / norms, images

    def singular_pairs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute singular values and orthonormal vectors from the images, gaining one power iteration at no extra cost."""
        scaled = self.images / np.sqrt(self.values)
        eigenvalues, rotation = _descending_eigenpairs(self._overlaps(scaled))
        singular_values = np.sqrt(
            np.maximum(eigenvalues, RANK_CUTOFF * eigenvalues[0])
        )[:k]
        return singular_values, scaled @ rotation[:, :k] / singular_values


def _solve_singular_vectors(
    chunks: DataFrame, n_chunks: int, initial: Lookup, width: int, k: int, n_terms: int
) -> tuple:
    """Return a table of ``columns`` by term, the leading singular values, and the singular vectors' coefficients."""
    # A component missing from the initial block starts at 1 / sqrt(n_terms); a dominant one grows tenfold per pass.
    min_passes = (
        1 if width == n_terms else max(2, math.ceil(math.log10(2 * math.sqrt(n_terms))))
    )
    basis = initial.table.withColumn("columns", F.col("direction"))
    images = np.eye(2 * width, width, -width)
    for pass_no in range(1, MAX_PASSES + 1):
        # Reuse the initial block's measured size, since no later block is wider.
        directions = Lookup(
            basis.select("term", "doc_freq", "direction"),
            "term",
            n_bytes=initial.n_bytes,
        )
        multiplied = basis.join(
            _multiply_by_gram(chunks, n_chunks, directions, width), "term"
        )
        table = checkpoint(
            multiplied.select(
                "term", "doc_freq", F.concat("columns", "image").alias("columns")
            )
        )
        n_pairs = (k + SPARE_DIRECTIONS) * min(pass_no, KEPT_BLOCKS)
        pairs = _RitzPairs.within(images, _inner_products(table, len(images)), n_pairs)
        if pass_no >= min_passes and pairs.have_settled(k):
            return table, *pairs.singular_pairs(k)
        width = min(k + SPARE_DIRECTIONS, len(pairs.values))
        block, images = pairs.next_block(width)
        basis = table.select(
            "term",
            "doc_freq",
            _rotate_vectors("columns", np.hstack([pairs.vectors, block])),
        )
        basis = basis.withColumn("direction", F.slice("columns", -width, width))
    raise RuntimeError(
        f"The singular vectors did not settle within {MAX_PASSES} passes"
    )


def _compute_loadings(table: DataFrame, coeffs: np.ndarray) -> DataFrame:
    """Combine the columns into loadings, flipping signs so that each component's largest-magnitude entry is positive."""
    unrotated = table.select("term", F.col("columns").alias("loadings"))
    values = unrotated.select(_rotate_vectors("loadings", coeffs)).select(
        F.posexplode("loadings")
    )
    signs = sorted(
        values.groupBy("pos").agg(F.expr("if(max(col) >= -min(col), 1, -1)")).collect()
    )
    return unrotated.select(
        "term", _rotate_vectors("loadings", coeffs * [sign for _, sign in signs])
    )


class SvdModel(NamedTuple):
    """A fitted SVD: singular values in descending order, and a table of ``loadings`` keyed by ``term``."""

    singular_values: np.ndarray
    loadings: Lookup
    n_photos: int

    def project(self, postings: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return any ``extra_aggs`` per photo, followed by its projected dense ``vector`` (zeros if no term is known)."""
        # The squared norm of a term's loadings is a rough proxy for its document frequency.
        sq_norm = F.expr(
            "aggregate(loadings, 0D, (total, item) -> total + item * item)"
        )
        postings = postings.select("photo_id", "term", "weight")
        weighted = self.loadings.attach(
            postings,
            sq_norm,
            "photo_id",
            get_default_bucket_count(postings.sparkSession),
        )
        vector = _vector_sum("weight * loadings[{0}]", len(self.singular_values))
        return weighted.groupBy("photo_id").agg(*extra_aggs, vector.alias("vector"))

    def components(self) -> DataFrame:
        """Return each component's singular value and its share of the non-empty photos' total squared norm."""
        table = {
            "component_no": np.arange(1, len(self.singular_values) + 1, dtype=np.int32),
            "singular_value": self.singular_values,
            "energy_share": np.square(self.singular_values) / self.n_photos,
        }
        return self.loadings.table.sparkSession.createDataFrame(pa.table(table))


def fit_svd(postings: DataFrame, terms: DataFrame, k: int) -> SvdModel:
    """Fit the ``k`` leading components of ``(photo_id, term, weight)`` postings, or fewer if the rank is lower.

    ``terms`` lists the vocabulary with each term's ``doc_freq``. Terms that occur in no photo get zero loadings.
    The postings are read twice, so checkpoint them if they are expensive to compute.
    """
    used_terms = terms.filter("doc_freq > 0")
    postings = postings.filter("weight IS NOT NULL")
    (n_terms, n_postings), top_terms = run_concurrently(
        postings.sparkSession,
        used_terms.selectExpr("count(*)", "sum(doc_freq)").first,
        lambda: [
            row.term
            for row in used_terms.orderBy(F.desc("doc_freq"), "term").take(2 * k + 10)
        ],
    )
    if not n_terms:
        return SvdModel(
            np.zeros(0),
            Lookup(terms.select("term", _vector_sum("", 0).alias("loadings")), "term"),
            0,
        )

    parallelism = min(
        get_num_cores(postings.sparkSession), n_postings // MIN_CHUNK_POSTINGS
    )
    n_chunks = max(math.ceil(n_postings / CHUNK_POSTINGS), parallelism)
    partitioned = postings.withColumn(
        "chunk", F.pmod(F.xxhash64("photo_id"), F.lit(n_chunks))
    ).repartition(n_chunks, "chunk")
    columns = partitioned.groupBy("chunk", "term").agg(
        F.collect_list(F.struct("photo_id", "weight")).alias("entries")
    )
    with cached(columns) as chunks:
        photos = chunks.select("chunk", F.explode("entries.photo_id")).distinct()
        initial, n_photos = run_concurrently(
            chunks.sparkSession,
            lambda: _init_directions(used_terms, top_terms, n_terms),
            photos.count,
        )
        table, singular_values, coeffs = _solve_singular_vectors(
            chunks, n_chunks, initial, len(top_terms), k, n_terms
        )
    term_loadings = terms.select("term").join(
        _compute_loadings(table, coeffs), "term", "left"
    )
    loadings = F.coalesce("loadings", F.array_repeat(F.lit(0.0), len(singular_values)))
    return SvdModel(
        singular_values,
        Lookup.stored(term_loadings.withColumn("loadings", loadings), "term"),
        n_photos,
    )
