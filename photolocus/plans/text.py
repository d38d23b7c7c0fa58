"""Jobs that build vocabularies, documents and feature vectors from photo tags."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, run_concurrently
from photolocus.functions.terms import ASCII_TERM_PATTERN, tokenize
from photolocus.operators import clusters, tfidf
from photolocus.operators.joins import Lookup
from photolocus.operators.merging import union_tables
from photolocus.operators.svd import fit_svd
from photolocus.operators.vocabulary import clean_terms, distinct_terms, assign_term_ids
from photolocus.sources.corpus import read_labelled_corpus, write_labelled_corpus
from photolocus.sources.csv_files import write_and_reload_csv, write_csv
from photolocus.sources.models import load_vocabulary, save_vocabulary
from photolocus.sources.tables import Workspace

# Keep terms whose document frequency, as a fraction of all clusters, is within these bounds. Drop the stop word.
CORPUS_DOC_FREQ_BOUNDS = (Fraction(1, 100), Fraction(20, 100))
CORPUS_STOP_WORD = "english"
SVD_COMPONENTS = 30


def build_tag_space(data: Workspace) -> tfidf.TagSpace:
    """Build the vector space for geotagged training photos and all test photos over the cleaned test vocabulary."""
    return tfidf.TagSpace.fit(
        data.located_rows("photo_tags"), data.table("test_photos")
    )


def _save_and_reload_vocabulary(terms: DataFrame, path: str) -> DataFrame:
    save_vocabulary(assign_term_ids(terms), path)
    return load_vocabulary(terms.sparkSession, path)


def build_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign ids to the distinct terms in the test photos' tags, and save the ``vocabulary``."""
    data = Workspace(spark, data_dir, output_dir)
    return _save_and_reload_vocabulary(
        distinct_terms(data.table("test_photos")),
        f"{data.folder('build_vocabulary')}/vocabulary",
    )


def clean_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the test terms to those used for location prediction, and save the ``vocabulary``."""
    data = Workspace(spark, data_dir, output_dir)
    terms = clean_terms(distinct_terms(data.table("test_photos")))
    return _save_and_reload_vocabulary(
        terms, f"{data.folder('clean_vocabulary')}/vocabulary"
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term in each test photo's tags, as a sparse document-term matrix."""
    test_photos = Workspace(spark, data_dir).table("test_photos")
    counts = Lookup(assign_term_ids(distinct_terms(test_photos)), "term").join(
        tfidf.build_bag_of_words(test_photos)
    )
    return counts.select("photo_id", "term", "term_id", "term_count")


def tfidf_learned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for every term of every training photo."""
    return tfidf.tfidf(Workspace(spark, data_dir).training_photos("photo_tags"))


def tfidf_fixed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training and test tags to L2-normalised TF-IDF vectors over the cleaned test vocabulary."""
    space = build_tag_space(Workspace(spark, data_dir))
    postings = union_tables(
        {"train": space.train_vectors, "test": space.test_vectors()}, "side"
    )
    return postings.filter("weight IS NOT NULL").select(
        "side", "photo_id", "term", "weight"
    )


def svd_tag_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce tag vectors to 30 SVD components, write ``loadings`` and ``vectors``, and return component statistics."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("svd_tag_components")
    space = build_tag_space(data)
    model = fit_svd(space.train_matrix, space.terms.table, SVD_COMPONENTS)
    vectors = union_tables(
        {
            "train": model.project(space.train_matrix),
            "test": model.project(space.test_vectors()),
        },
        "side",
    )
    run_concurrently(
        spark,
        lambda: model.loadings.table.write.parquet(f"{out}/loadings", "overwrite"),
        lambda: vectors.write.parquet(
            f"{out}/vectors", "overwrite", partitionBy="side"
        ),
    )
    return model.components()


def _assign_tagged_photos_to_clusters(data: Workspace) -> DataFrame:
    tagged_photos = clusters.filter_tagged(data.located_photos("photo_tags"))
    return clusters.assign_nearest_centroid(tagged_photos, data.table("map_centroids"))


def cluster_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Concatenate each spatial cluster's tags in order, in chunks of 1,000 photos, and write the ``documents``."""
    data = Workspace(spark, data_dir, output_dir)
    documents = clusters.cluster_documents(_assign_tagged_photos_to_clusters(data))
    return write_and_reload_csv(
        documents, f"{data.folder('cluster_documents')}/documents"
    )


def cluster_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term in each spatial cluster's aggregated tags, as a sparse cluster-term matrix."""
    return tfidf.build_bag_of_words(
        _assign_tagged_photos_to_clusters(Workspace(spark, data_dir)), "cluster_id"
    )


def cluster_corpus_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights per spatial cluster for terms within the document frequency bounds.

    Writes the tags as a ``corpus`` with one directory per cluster, reloads it, and writes the retained
    ``terms`` and the vocabulary size (``term_count``).
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("cluster_corpus_terms")
    write_labelled_corpus(
        _assign_tagged_photos_to_clusters(data),
        "cluster_id",
        "photo_tags",
        f"{out}/corpus",
    )

    lines = read_labelled_corpus(spark, f"{out}/corpus").selectExpr(
        "bigint(label) AS cluster_id", "text"
    )
    # Append an empty sentinel term so clusters without tokens still count as documents, avoiding a second corpus scan.
    tokens = F.array_append(
        F.array_remove(tokenize("text", ASCII_TERM_PATTERN), CORPUS_STOP_WORD), ""
    )
    counts = checkpoint(tfidf.build_bag_of_words(lines, "cluster_id", tokens))
    documents, counts = counts.filter("term = ''").select("cluster_id"), counts.filter(
        "term <> ''"
    )
    n_documents = documents.count()

    terms = checkpoint(
        tfidf.prune_terms(
            tfidf.pooled_document_frequencies(counts),
            n_documents,
            *CORPUS_DOC_FREQ_BOUNDS,
        )
    )
    weights, _, _ = run_concurrently(
        spark,
        lambda: tfidf.tfidf_from_pooled_counts(
            counts, documents, Lookup(terms, "term"), n_documents
        ),
        lambda: write_csv(terms, f"{out}/terms"),
        lambda: write_csv(terms.groupBy().count(), f"{out}/term_count"),
    )
    return weights
