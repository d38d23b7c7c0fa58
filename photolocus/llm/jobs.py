"""Jobs that run each operator with its production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import ensure_min_partitions, store
from photolocus.llm import (
    bpe,
    chat,
    exact_dedup,
    line_dedup,
    packing,
    simhash,
    spelling,
    toxicity,
    url_filter,
)
from photolocus.llm.hash_search import HashIndex
from photolocus.llm.html_extraction import extract_articles
from photolocus.llm.minhash import MinHash
from photolocus.llm.tables import read_table
from photolocus.llm.tokenizing import get_tokenizer_path
from photolocus.llm.vector_codes import ProductQuantizer
from photolocus.operators.joins import Lookup

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
N_NEIGHBOURS, QUERY_EVERY = 20, 20
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``documents`` using the ``labels`` table, excluding the holdout set."""
    return toxicity.fit(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def compute_piece_placements(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, replacing its token ids with a checksum."""
    pieces = packing.tokenize_and_split(documents, get_tokenizer_path(BYTE_TOKENIZER))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into training sequences of at most 2,048 token ids."""
    return packing.build_packed_sequences(
        packing.tokenize_and_split(documents, get_tokenizer_path(BYTE_TOKENIZER))
    )


def audit_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and hash the content recovered from the formatted examples."""
    return chat.audit_examples(
        chat.format_conversations(conversations, get_tokenizer_path(BYTE_TOKENIZER))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return (
        HashIndex.build(embeddings, N_NEIGHBOURS)
        .search(queries)
        .sortWithinPartitions("query_id", "rank")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    return extract_articles(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    ).withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return line_dedup.report_removed_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scored = fit_toxicity(documents, data_dir).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded text."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return bpe.encode(
        documents, get_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 2,048 tokens."""
    return compute_piece_placements(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL as allowed or blocked. The tree trains on the rules, falling back to junk-page labels."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_urls(
        pages, rules, url_filter.is_junk_page(F.col("html"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document to keep in each group of exact duplicates."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example with token ids and a loss mask."""
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), get_tokenizer_path(BYTE_TOKENIZER)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to the much more frequent word it likely misspells."""
    return spelling.group_variants(
        spelling.extract_words(
            ensure_min_partitions(read_table(spark, data_dir, "documents"))
        )
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return MinHash(shingle_words=2).groups(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code and report the quantization error per embedding and per label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    codes = store(
        quantizer.encode(embeddings).select(
            "vec_id", "code", "error", F.struct("label").alias("label")
        )
    )
    label_errors = Lookup.stored(
        codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label"
    )
    return label_errors.join(codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{quantizer.sha256()}' AS codebooks_sha256",
    )
