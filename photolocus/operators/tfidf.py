"""TF-IDF weights as sparse postings, with one row per document and term."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.execution import (
    checkpoint_with_metrics,
    repartition_by_key,
    run_concurrently,
)
from photolocus.functions.terms import smoothed_idf, tokenize
from photolocus.operators.joins import Lookup
from photolocus.operators.merging import union_tables
from photolocus.operators.vocabulary import strip_term_noise
from photolocus.sources.buckets import get_default_bucket_count, write_bucketed


def build_bag_of_words(
    df: DataFrame, key: str = "photo_id", terms: Column | None = None
) -> DataFrame:
    """Compute ``term_count`` per key and term. Rows that share a key are pooled into one document."""
    occurrences = df.select(
        key, F.explode(tokenize() if terms is None else terms).alias("term")
    )
    return occurrences.groupBy(key, "term").agg(F.count("*").alias("term_count"))


def document_frequencies(
    photos: DataFrame, output_column: str = "doc_freq"
) -> DataFrame:
    """Count the photos that contain each term."""
    terms = photos.select(F.explode(F.array_distinct(tokenize())).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias(output_column))


def with_term_counts(photos: DataFrame, terms: Column | None = None) -> DataFrame:
    """Replace ``photo_tags`` with ``term_counts``, a sorted array of each distinct ``term`` and its ``term_count``."""
    sorted_terms = F.coalesce(
        F.sort_array(tokenize() if terms is None else terms), F.array()
    )
    run_offsets = "filter(sequence(0, size(photo_tags)), no -> NOT get(photo_tags, no) <=> get(photo_tags, no - 1))"
    to_term_count = "(term, no) -> struct(term AS term, bigint(term_counts[no + 1] - term_counts[no]) AS term_count)"
    return (
        photos.withColumn("photo_tags", sorted_terms)
        .withColumn("term_counts", F.expr(run_offsets))
        .withColumn(
            "term_counts",
            F.expr(f"transform(array_distinct(photo_tags), {to_term_count})"),
        )
        .drop("photo_tags")
    )


def store_term_counts(
    photos: DataFrame, terms: Column | None = None, path: str | None = None
) -> DataFrame:
    """Tokenise photos once into a table bucketed by ``photo_id``, so that later steps avoid shuffling by photo.

    Photos with null tags are dropped, and identical rows are deduplicated.
    """
    n_buckets = get_default_bucket_count(photos.sparkSession)
    deduplicated = (
        photos.filter("photo_tags IS NOT NULL")
        .repartition(n_buckets, "photo_id")
        .distinct()
    )
    return write_bucketed(
        with_term_counts(deduplicated, terms), "photo_id", n_buckets, path
    )


def tfidf_from_counts(documents: DataFrame, terms: Lookup, idf: Column) -> DataFrame:
    """Compute ``tf_idf`` and the L2-normalised ``weight`` per photo and term, evaluating ``idf`` on the ``terms`` columns.

    A photo may have one extra row with null weights, which keeps photos with an empty vector in the output.
    """
    counts = documents.selectExpr("photo_id", "posexplode_outer(term_counts)").select(
        "photo_id", "pos", "col.*"
    )
    # Sum in term order so that identical bags of words get bitwise-identical weights.
    photo_window = "PARTITION BY photo_id ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        terms.attach(
            counts,
            F.col("doc_freq"),
            "photo_id",
            get_default_bucket_count(documents.sparkSession),
        )
        .filter("doc_freq IS NOT NULL OR coalesce(pos, 0) = 0")
        .select(
            "photo_id",
            *terms.table.columns,
            "term_count",
            (F.col("term_count") * idf).alias("tf_idf"),
        )
        .selectExpr(
            "*", f"tf_idf / sqrt(sum(tf_idf * tf_idf) OVER ({photo_window})) AS weight"
        )
    )


def tfidf_from_tags(photos: DataFrame, terms: Lookup, idf: Column) -> DataFrame:
    """Tokenise the photos' tags and apply :func:`tfidf_from_counts`."""
    photos = photos.select("photo_id", "photo_tags")
    n_buckets = get_default_bucket_count(photos.sparkSession)
    photos = (
        repartition_by_key(photos, "photo_id")
        if terms.is_small
        else photos.repartition(n_buckets, "photo_id")
    )
    return tfidf_from_counts(with_term_counts(photos), terms, idf)


def tfidf(photos: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Compute TF-IDF for distinct photos from their own document frequencies, restricted to ``vocabulary`` if given."""
    photos, n_photos = checkpoint_with_metrics(
        photos.select("photo_id", "photo_tags"), F.count("*")
    )
    frequencies = document_frequencies(photos)
    if vocabulary is not None:
        frequencies = frequencies.join(vocabulary, "term", "left_semi")
    weights = tfidf_from_tags(
        photos, Lookup.stored(frequencies, "term"), smoothed_idf("doc_freq", n_photos)
    )
    return weights.filter(F.col("weight").isNotNull()).select(
        "photo_id", "term", "term_count", "doc_freq", "weight"
    )


def pooled_document_frequencies(counts: DataFrame) -> DataFrame:
    """Compute the ``doc_freq`` of each term in a bag of words."""
    return counts.groupBy("term").agg(F.count("*").alias("doc_freq"))


def prune_terms(
    frequencies: DataFrame, n_documents: int, min_share: Fraction, max_share: Fraction
) -> DataFrame:
    """Keep terms whose share of all documents is between ``min_share`` and ``max_share``, inclusive."""
    min_doc_freq = math.ceil(min_share * n_documents)
    max_doc_freq = math.floor(max_share * n_documents)
    return frequencies.filter(F.col("doc_freq").between(min_doc_freq, max_doc_freq))


def tfidf_from_pooled_counts(
    counts: DataFrame, documents: DataFrame, terms: Lookup, n_documents: int
) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors for pooled ``documents``, which are keyed by their first column.

    A pooled document may contain most of the vocabulary, so its norm uses an aggregation rather than a window.
    """
    key = documents.columns[0]
    weights = terms.join(counts).withColumn(
        "tf_idf", F.col("term_count") * smoothed_idf("doc_freq", n_documents)
    )
    norms = weights.groupBy(key).agg(F.expr("sqrt(sum(tf_idf * tf_idf)) AS length"))
    with_norms = Lookup.stored(documents.join(norms, key), key).join(weights)
    return with_norms.selectExpr(
        *documents.columns,
        "term",
        "term_count",
        "doc_freq",
        "tf_idf / length AS weight",
    )


def explode_document_terms(documents: DataFrame) -> DataFrame:
    """Explode each photo's ``term_counts`` into one row per term, with a ``doc_freq`` of 1."""
    return documents.selectExpr("explode(term_counts.term) AS term", "1L AS doc_freq")


def _build_test_vocabulary(test: DataFrame, frequencies: DataFrame) -> Lookup:
    """Build the cleaned test vocabulary with training and test document frequencies in a single aggregation."""
    test_terms = test.select(F.explode(F.array_distinct(tokenize())).alias("term"))
    occurrences = union_tables(
        {
            "train": frequencies,
            "test": test_terms,
            "vocabulary": strip_term_noise(test_terms),
        },
        "source",
    )
    terms = occurrences.groupBy("term").agg(
        F.expr("coalesce(sum(doc_freq), 0) AS doc_freq"),
        F.expr("count_if(source = 'test') AS test_freq"),
        F.expr("bool_or(source = 'vocabulary') AS is_kept"),
    )
    vocabulary = (
        terms.filter("is_kept")
        .drop("is_kept")
        .withColumn("term_id", F.monotonically_increasing_id())
    )
    return Lookup.stored(vocabulary, "term")


@dataclass
class TagSpace:
    """Training and test photos as vectors over the cleaned vocabulary of the test photos.

    ``train`` holds the stored ``term_counts`` of the training photos in place of their tags. ``terms`` holds each
    vocabulary term with a ``term_id``, its ``doc_freq`` among the training photos and its ``test_freq`` among the
    test photos. Test photos must have unique ids, and training rows sharing an id must be exact duplicates.
    """

    train: DataFrame
    test: DataFrame
    terms: Lookup
    n_train: int
    n_test: int

    @classmethod
    def fit(cls, train: DataFrame, test: DataFrame) -> "TagSpace":
        """Fit the vector space, dropping training photos with null tags and treating null test tags as empty."""
        train = store_term_counts(train)
        build_vocabulary = partial(
            _build_test_vocabulary, test, explode_document_terms(train)
        )
        return cls(
            train,
            test,
            *run_concurrently(
                train.sparkSession, build_vocabulary, train.count, test.count
            ),
        )

    def narrowed(self, condition: Column) -> "TagSpace":
        """Return the equivalent of :meth:`fit` for test photos matching ``condition``, reusing the stored term counts."""
        test = self.test.filter(condition)
        build_vocabulary = partial(
            _build_test_vocabulary, test, self.terms.table.select("term", "doc_freq")
        )
        terms, n_test = run_concurrently(
            test.sparkSession, build_vocabulary, test.count
        )
        return TagSpace(self.train, test, terms, self.n_train, n_test)

    @property
    def vocabulary(self) -> DataFrame:
        return self.terms.table.select("term")

    @cached_property
    def train_vectors(self) -> DataFrame:
        return tfidf_from_counts(
            self.train, self.terms, smoothed_idf("doc_freq", self.n_train)
        )

    @cached_property
    def train_matrix(self) -> DataFrame:
        """The weights of :attr:`train_vectors`, materialised and bucketed by photo for jobs that read them repeatedly."""
        weights = self.train_vectors.select("photo_id", "term", "weight")
        return write_bucketed(
            weights, "photo_id", get_default_bucket_count(weights.sparkSession)
        )

    def test_vectors(self, use_training_idf: bool = False) -> DataFrame:
        """Return the test photos' postings, weighted by the test IDF or, optionally, the training IDF."""
        idf = (
            smoothed_idf("doc_freq", self.n_train)
            if use_training_idf
            else smoothed_idf("test_freq", self.n_test)
        )
        return tfidf_from_tags(self.test, self.terms, idf)
