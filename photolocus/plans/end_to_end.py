"""End-to-end pipelines that turn photo tables or raw files into scored predictions."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, ensure_min_partitions, run_concurrently
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point
from photolocus.operators import cleaning, scoring
from photolocus.operators.dedup import UPLOAD_KEY, collapse_bulk_uploads
from photolocus.operators.merging import join_coordinates
from photolocus.operators.placing import TagLocationPredictor
from photolocus.operators.ranking import add_row_numbers
from photolocus.operators.tfidf import TagSpace
from photolocus.operators.vocabulary import clean_terms, distinct_terms, assign_term_ids
from photolocus.sources import text_files
from photolocus.sources.csv_files import write_csv
from photolocus.sources.metadata_files import parse_metadata
from photolocus.sources.models import save_vocabulary
from photolocus.sources.stages import StageStore
from photolocus.sources.tables import PHOTO_COLUMNS, PHOTO_DETAIL_COLUMNS, Workspace


def clean_place_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the training photos, predict test photo locations from tags, and report accuracy.

    Writes the predictions as a ``run`` file, and a ``report`` counting the predictions within each error radius.
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("clean_place_and_score")
    located = ensure_min_partitions(
        data.table("train_photos").select(PHOTO_COLUMNS).filter(is_valid_point())
    )
    cleaned = cleaning.clean_tokens(located, data.table("stop_words"))
    train = collapse_bulk_uploads(cleaned.select("photo_id", *UPLOAD_KEY)).drop(
        "user_id"
    )
    test = data.table("test_photos").select("photo_id", *POINT_COLUMNS, "photo_tags")

    scored = checkpoint(
        scoring.with_error_km(TagLocationPredictor(TagSpace.fit(train, test)).nearest())
    )
    report, _ = run_concurrently(
        spark,
        lambda: checkpoint(scoring.accuracy_km(scored).drop("n_photos")),
        lambda: text_files.write_run_file(scored, f"{out}/run"),
    )
    write_csv(report, f"{out}/report")
    return report


def _read_raw_files(
    stages: StageStore, metadata_files: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted metadata and parsed coordinate lines, writing rejected records to ``quarantine``."""

    def read_metadata() -> DataFrame:
        get_records = cache(lambda: parse_metadata(metadata_files))
        stages.output(
            "quarantine/records", lambda path: write_csv(get_records().rejected, path)
        )
        return stages.table("metadata", lambda: get_records().accepted)

    def read_lines() -> DataFrame:
        coordinate_lines = lines.filter("file_kind IN ('training', 'truth')")
        parsed_lines = stages.table(
            "coordinate_lines", lambda: text_files.parse_lines(coordinate_lines)
        )
        stages.output(
            "quarantine/lines",
            lambda path: write_csv(text_files.rejected_lines(parsed_lines), path),
        )
        return parsed_lines

    return tuple(run_concurrently(stages.spark, read_metadata, read_lines))


def _clean_training_photos(
    stages: StageStore, metadata: DataFrame, lines: DataFrame
) -> DataFrame:
    # Duplicates do not affect the final result, so drop them first to avoid join fan-out.
    points = (
        text_files.coordinates(lines, "training")
        .select("photo_id", *POINT_COLUMNS)
        .distinct()
    )
    details = metadata.select("photo_id", *PHOTO_DETAIL_COLUMNS).distinct()
    merged = stages.table("merged", lambda: join_coordinates(points, details))
    scrubbed = stages.table("scrubbed", lambda: cleaning.scrub_blacklisted(merged))
    return stages.table(
        "clean_photos",
        lambda: collapse_bulk_uploads(
            scrubbed, ["photo_id", "photo_link", "date_taken"]
        ),
    )


def _build_test_photos(metadata: DataFrame, lines: DataFrame) -> DataFrame:
    tags = metadata.groupBy("photo_id").agg(F.min("photo_tags").alias("photo_tags"))
    return (
        text_files.true_points(lines)
        .join(tags, "photo_id", "left")
        .fillna({"photo_tags": ""})
    )


def _predict(train: DataFrame, test: DataFrame) -> DataFrame:
    # A raw photo can have several locations. Use the row number as the ID so each row is a separate document.
    numbered = add_row_numbers(
        train.select("photo_id", *UPLOAD_KEY), ["photo_id", *UPLOAD_KEY], "row_no"
    )
    documents = numbered.selectExpr(
        "row_no AS photo_id",
        "photo_id AS neighbour_photo_id",
        *POINT_COLUMNS,
        "photo_tags",
    )
    return scoring.with_error_deg(
        TagLocationPredictor(TagSpace.fit(documents, test))
        .nearest()
        .drop("neighbour_id")
    )


def prepare_raw_files(
    metadata_files: DataFrame, lines: DataFrame, stages: StageStore
) -> DataFrame:
    """Build the clean training table from metadata files and coordinate lines.

    Persists the ``merged``, ``scrubbed`` and ``clean_photos`` stages. A restart reuses completed stages.
    """
    return _clean_training_photos(
        stages, *_read_raw_files(stages, metadata_files, lines)
    )


def evaluate_raw_files(
    metadata_files: DataFrame, lines: DataFrame, stages: StageStore
) -> DataFrame:
    """Run the :func:`prepare_raw_files` stages, predict locations for the ground-truth photos, and report accuracy.

    Adds the stages ``test_photos``, ``vocabulary``, ``predictions`` and ``accuracy``.
    """
    metadata, parsed_lines = _read_raw_files(stages, metadata_files, lines)

    def prepare_test_photos() -> DataFrame:
        photos = stages.table(
            "test_photos", lambda: _build_test_photos(metadata, parsed_lines)
        )
        stages.output(
            "vocabulary",
            lambda path: save_vocabulary(
                assign_term_ids(clean_terms(distinct_terms(photos))), path
            ),
        )
        return photos

    train, test = run_concurrently(
        stages.spark,
        lambda: _clean_training_photos(stages, metadata, parsed_lines),
        prepare_test_photos,
    )
    accuracy = scoring.accuracy_degrees(
        stages.table("predictions", lambda: _predict(train, test)), test
    )
    stages.output("accuracy", lambda path: write_csv(accuracy, path))
    return accuracy


def _load_raw_inputs(
    data: Workspace, job: str
) -> tuple[DataFrame, DataFrame, StageStore]:
    stages = StageStore(data.spark, data.resumable_folder(job))
    if data.output_dir is not None:
        stages.claim([data.path("metadata_files"), data.path("text_lines")])
    return data.table("metadata_files"), data.table("text_lines"), stages


def raw_files_to_clean_photos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing pipeline: parse raw files, then merge, scrub and deduplicate the records."""
    return prepare_raw_files(
        *_load_raw_inputs(
            Workspace(spark, data_dir, output_dir), "raw_files_to_clean_photos"
        )
    )


def raw_files_to_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on raw files and report the fraction of test photos within each error radius."""
    return evaluate_raw_files(
        *_load_raw_inputs(
            Workspace(spark, data_dir, output_dir), "raw_files_to_accuracy"
        )
    )
