"""A persistent index of the training photos' tags that supports repeated queries and incremental refreshes.

The vocabulary and weights come only from the training photos, so queries are independent of each other. Every build
or refresh writes a new version folder that becomes visible only once complete. An interrupted write therefore leaves
the previous version intact, and sessions that have loaded it can keep using it. Concurrent writers are not supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, get_shuffle_partitions, run_concurrently
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point
from photolocus.functions.terms import tokenize_without_noise, smoothed_idf
from photolocus.operators.joins import Lookup
from photolocus.operators.placing import predict_from_neighbour
from photolocus.operators.sparse_neighbours import SparseIndex
from photolocus.operators.tfidf import (
    explode_document_terms,
    store_term_counts,
    tfidf_from_counts,
    with_term_counts,
)
from photolocus.sources.buckets import read_bucketed, read_bucket_count, write_bucketed
from photolocus.sources.folders import (
    get_latest_version_path,
    new_version,
    read_json,
    write_json,
)


def _filter_indexable(photos: DataFrame) -> DataFrame:
    return photos.select("photo_id", *POINT_COLUMNS, "photo_tags").filter(
        is_valid_point() & F.col("photo_tags").isNotNull()
    )


@dataclass(frozen=True)
class TagIndex:
    """One version of the index.

    ``documents`` holds each photo's point and raw ``term_counts``, and ``terms`` holds each term's ``doc_freq``.
    Weights are derived from these counts, so the index can be refreshed without the original tags.
    """

    path: str
    folder: str
    documents: DataFrame
    terms: Lookup
    n_documents: int
    search: SparseIndex

    @classmethod
    def build(cls, photos: DataFrame, path: str) -> "TagIndex":
        """Index the photos that have tags and a valid point. Rows sharing a ``photo_id`` must be exact duplicates."""
        with new_version(photos.sparkSession, path) as folder:
            documents = store_term_counts(
                _filter_indexable(photos),
                tokenize_without_noise(),
                f"{folder}/documents",
            )
            return cls._derive(path, folder, documents)

    @classmethod
    def _derive(cls, path: str, folder: str, documents: DataFrame) -> "TagIndex":
        spark = documents.sparkSession
        frequencies = (
            explode_document_terms(documents)
            .groupBy("term")
            .agg(F.sum("doc_freq").alias("doc_freq"))
        )
        vocabulary = frequencies.withColumn("term_id", F.monotonically_increasing_id())
        terms, n_documents = run_concurrently(
            spark, lambda: Lookup.stored(vocabulary, "term"), documents.count
        )
        search = SparseIndex(
            tfidf_from_counts(documents, terms, smoothed_idf("doc_freq", n_documents))
        )
        run_concurrently(
            spark,
            lambda: search.save(folder),
            lambda: terms.table.write.parquet(f"{folder}/terms"),
        )
        write_json(
            spark,
            f"{folder}/counts.json",
            {"n_documents": n_documents, "term_bytes": terms.n_bytes},
        )
        return cls(path, folder, documents, terms, n_documents, search)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagIndex":
        """Load the latest complete version at ``path``, regardless of which session wrote it."""
        folder = get_latest_version_path(spark, path)
        counts = read_json(spark, f"{folder}/counts.json")
        documents = read_bucketed(spark, f"{folder}/documents")
        terms = Lookup(
            spark.read.parquet(f"{folder}/terms"), "term", n_bytes=counts["term_bytes"]
        )
        return cls(
            path,
            folder,
            documents,
            terms,
            counts["n_documents"],
            SparseIndex.load(spark, folder),
        )

    def refresh(self, updates: DataFrame) -> "TagIndex":
        """Write the next version from ``updates``, which has one row per changed photo with its current tags and point.

        Photos with tags and a valid point are upserted; the others in ``updates`` are deleted. The result matches a
        full rebuild. Only the updates are tokenised and repartitioned to match the stored buckets, but their terms
        change the weights of all photos, so the posting lists are recomputed from the stored counts.
        """
        spark = updates.sparkSession
        n_buckets = read_bucket_count(spark, f"{self.folder}/documents")
        updates = checkpoint(updates)
        upserts = with_term_counts(
            _filter_indexable(updates).repartition(n_buckets, "photo_id"),
            tokenize_without_noise(),
        )
        unchanged = self.documents.join(
            updates.select("photo_id"), "photo_id", "left_anti"
        )
        with new_version(spark, self.path) as folder:
            documents = write_bucketed(
                unchanged.unionByName(upserts),
                "photo_id",
                n_buckets,
                f"{folder}/documents",
            )
            return self._derive(self.path, folder, documents)

    @property
    def _idf(self) -> Column:
        return smoothed_idf("doc_freq", self.n_documents)

    def place(self, photos: DataFrame) -> DataFrame:
        """Add the nearest document's ``neighbour_id``, ``sq_distance`` and point to photos with unique ids.

        Null tags are treated as empty, out-of-vocabulary terms are ignored, and empty vectors are compared as zero
        vectors. All four columns are null if the index has no documents.
        """
        tags = photos.select("photo_id", "photo_tags").repartition(
            get_shuffle_partitions(photos.sparkSession), "photo_id"
        )
        queries = tfidf_from_counts(
            with_term_counts(tags, tokenize_without_noise()), self.terms, self._idf
        )
        return predict_from_neighbour(
            self.documents, photos, lambda: self.search.nearest(queries), "sq_distance"
        )

    def vectors(self) -> DataFrame:
        """Return each document's point, its distinct ``terms`` in code point order, and their L2-normalised ``weights``."""
        entries = F.expr(
            "sort_array(collect_list(struct(term, weight)) FILTER (WHERE term IS NOT NULL)) AS entries"
        )
        vectors = (
            tfidf_from_counts(self.documents, self.terms, self._idf)
            .groupBy("photo_id")
            .agg(entries)
        )
        return self.documents.join(vectors, "photo_id").selectExpr(
            "photo_id",
            *POINT_COLUMNS,
            "entries.term AS terms",
            "entries.weight AS weights",
        )
