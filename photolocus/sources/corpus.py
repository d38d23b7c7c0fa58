"""Read and write a labelled text corpus: one directory per label, whose files make up that label's document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.sources.text_files import write_lines


def write_labelled_corpus(
    df: DataFrame, label_col: str, text_col: str, path: str
) -> None:
    """Write text partitioned by ``label_col``. Large partitions are split across multiple files."""
    write_lines(
        df.select(label_col, text_col).hint("rebalance", label_col),
        path,
        partition_by=[label_col],
    )


def read_labelled_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(label, text)`` row per line from directories named ``value`` or ``name=value``.

    Lines are not concatenated into documents, since a document may be too large for a single column value.
    """
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    label = F.substring_index(parent_dir, "=", -1)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(label.alias("label"), F.col("value").alias("text"))
