"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_order", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the document key columns, nesting each row in a ``document`` struct to avoid column name collisions.

    Keys sort by ``doc_id``, nulls last. A hash of the text distinguishes rows with null or duplicate ids.
    """
    return documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_order"
        ),
        F.xxhash64("text").alias("text_hash"),
    )
