"""A fitted tag SVD model bundled with its vocabulary and weights, so that it can be saved and reloaded."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import get_shuffle_partitions, run_concurrently
from photolocus.functions.terms import smoothed_idf
from photolocus.operators.joins import Lookup
from photolocus.operators.svd import SvdModel, fit_svd
from photolocus.operators.tfidf import TagSpace, tfidf_from_counts, with_term_counts
from photolocus.sources.folders import (
    get_latest_version_path,
    new_version,
    read_json,
    write_json,
)


class TagProjection(NamedTuple):
    """Model that converts tags to dense vectors using each term's ``doc_freq`` and the SVD components."""

    terms: Lookup
    n_documents: int
    svd: SvdModel

    @classmethod
    def fit(cls, space: TagSpace, k: int) -> "TagProjection":
        """Fit the top ``k`` components of the training matrix, or fewer if its rank is lower."""
        terms = Lookup(
            space.terms.table.select("term", "doc_freq"),
            "term",
            n_bytes=space.terms.n_bytes,
        )
        return cls(terms, space.n_train, fit_svd(space.train_matrix, terms.table, k))

    def save(self, path: str) -> None:
        """Save the model as a new version at ``path``. The previous version stays current until the write completes."""
        spark = self.terms.table.sparkSession
        metadata = {"n_documents": self.n_documents, "n_photos": self.svd.n_photos}
        metadata["singular_values"] = self.svd.singular_values.tolist()
        with new_version(spark, path) as version_path:
            self.terms.table.join(self.svd.loadings.table, "term").write.parquet(
                f"{version_path}/terms"
            )
            write_json(spark, f"{version_path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagProjection":
        """Load the latest complete model version at ``path``, regardless of which session wrote it."""
        version_path = get_latest_version_path(spark, path)
        metadata = read_json(spark, f"{version_path}/model.json")
        terms_df = spark.read.parquet(f"{version_path}/terms")
        terms, loadings = run_concurrently(
            spark,
            lambda: Lookup(terms_df.drop("loadings"), "term"),
            lambda: Lookup(terms_df.drop("doc_freq"), "term"),
        )
        svd = SvdModel(
            np.array(metadata["singular_values"]), loadings, metadata["n_photos"]
        )
        return cls(terms, metadata["n_documents"], svd)

    def project(self, photos: DataFrame) -> DataFrame:
        """Project each photo independently to ``(photo_id, n_terms, svd_vector)``. Photo ids must be unique.

        ``n_terms`` counts a photo's distinct vocabulary terms. Photos with none (e.g. null tags) get a zero vector.
        """
        tags = photos.select("photo_id", "photo_tags").repartition(
            get_shuffle_partitions(photos.sparkSession), "photo_id"
        )
        postings = tfidf_from_counts(
            with_term_counts(tags),
            self.terms,
            smoothed_idf("doc_freq", self.n_documents),
        )
        return self.svd.project(
            postings, F.count("weight").alias("n_terms")
        ).withColumnRenamed("vector", "svd_vector")
