"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so that line deduplication never removes a line from a clean document in favour of a
copy that is later dropped. Line deduplication runs before near-duplicate detection, so that shared boilerplate does
not make unrelated documents look similar.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. All stages except the
last preserve their input columns, regardless of column names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import ensure_min_partitions
from photolocus.llm import jobs, line_dedup, simhash
from photolocus.llm.tables import read_table
from photolocus.sources.stages import StageStore
from photolocus.sources.tables import Workspace

# A document that retains less than this fraction of its words was mostly duplicated, leaving only a fragment.
MIN_RETAINED_FRACTION = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model fitted on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    docs = ensure_min_partitions(docs)
    return jobs.fit_toxicity(docs, sf_dir).keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose most of their words as a result.

    Null and blank texts are kept. ``n_chars`` is updated to the new text length if it is an int or bigint column,
    and left unchanged otherwise.
    """
    deduped_df = line_dedup.remove_duplicate_lines(
        docs, min_kept_share=MIN_RETAINED_FRACTION
    )
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group, the one with the smallest id. Null and blank texts form one group."""
    return simhash.remove_near_duplicates(ensure_min_partitions(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of token ``ids`` (little-endian 32-bit), with their ``doc_ids`` and ``lengths``.

    Every row counts as a document, including duplicates. A null or empty text becomes a single end token.
    """
    return jobs.pack_documents(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to ``pipeline/STAGE`` under ``output_dir``, which the next stage reads. A rerun resumes
    after the last completed stage, and fails if the inputs have changed. Without ``output_dir``, each run uses a new
    subdirectory of the shared directory.
    """
    workspace = Workspace(spark, sf_dir, output_dir)
    stage_store = StageStore(spark, workspace.resumable_folder("pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    if output_dir is not None:
        stage_store.claim([workspace.path("documents"), workspace.path("labels")])
    for name, stage in STAGES:
        docs = stage_store.table(name, partial(stage, spark, docs, sf_dir))
    return docs
