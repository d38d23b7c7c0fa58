"""Streaming pipelines. Each takes any input stream, processes all available data and returns its output table.

Rerunning a pipeline with the same ``job_dir`` resumes it with exactly-once semantics. Watermarks are not
used, because duplicates and corrections may arrive years late and must still be recognised.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from photolocus.execution import checkpoint
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point
from photolocus.kernels.networks import Network
from photolocus.operators import scoring
from photolocus.operators.cleaning import clean_tokens
from photolocus.operators.clusters import assign_nearest_centroid
from photolocus.operators.dedup import UPLOAD_KEY
from photolocus.operators.images import extract_features
from photolocus.operators.locations import count_by_location, snap_to_grid
from photolocus.operators.regions import RegionModel
from photolocus.operators.running_medians import RunningMedians
from photolocus.sources.tables import PHOTO_COLUMNS
from photolocus.sources.versioned import VersionedTable
from photolocus.streaming.runner import (
    append_transformed,
    append_to_table,
    for_each_batch,
)

MERGED_DETAIL_COLUMNS = ["user_id", "photo_tags", "date_uploaded", "view_count"]
SCOREBOARD_RADII_KM = (1, 10, 100)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row per key across all micro-batches.

    Spark's streaming deduplication has no map-side step and would shuffle all duplicates of a key to one task,
    so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row_no", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row_no", "min")]
            )
            yield batch.take(first_rows["row_no_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def _upsert_stream(updates: DataFrame, keys: Sequence[str], job_dir: str) -> DataFrame:
    table = VersionedTable(
        updates.sparkSession, f"{job_dir}/table", updates.schema, keys
    )
    for_each_batch(updates, job_dir, table.upsert)
    return table.read()


def clean_tags(photos: DataFrame, stop_words: DataFrame, job_dir: str) -> DataFrame:
    """Clean the tag tokens of incoming photos and append the photos to the output table."""
    return append_transformed(
        photos.select(PHOTO_COLUMNS),
        job_dir,
        lambda batch_df: clean_tokens(batch_df, stop_words),
    )


def suppress_bulk_uploads(photos: DataFrame, job_dir: str) -> DataFrame:
    """Deduplicate photos by user, tag string and grid cell, appending the first to arrive."""
    return append_to_table(
        deduplicate_stream(
            snap_to_grid(photos.select(*UPLOAD_KEY, "photo_id")), UPLOAD_KEY
        ),
        job_dir,
    )


def merge_coordinates(
    coordinates: DataFrame, metadata: DataFrame, job_dir: str
) -> DataFrame:
    """Upsert the latest coordinates and metadata for each photo seen on both streams.

    Aggregating the union of the streams needs only one state row per photo. A stream-stream join would
    have to retain every version from both sides.
    """
    sources = {
        "point": (coordinates, POINT_COLUMNS),
        "details": (metadata, MERGED_DETAIL_COLUMNS),
    }
    points, details = (
        df.select(
            "photo_id",
            F.col("record_no").alias(f"{name}_no"),
            F.struct(*columns).alias(name),
        )
        for name, (df, columns) in sources.items()
    )
    merged = (
        points.unionByName(details, allowMissingColumns=True)
        .groupBy("photo_id")
        .agg(*[F.max_by(name, f"{name}_no").alias(name) for name in sources])
        .filter("point IS NOT NULL AND details IS NOT NULL")
    )
    return _upsert_stream(
        merged.select("photo_id", "point.*", "details.*"), ["photo_id"], job_dir
    )


def count_uploads(photos: DataFrame, centroids: DataFrame, job_dir: str) -> DataFrame:
    """Maintain a running count of distinct photos per map cluster and upload month."""
    month = F.date_format(F.to_date("date_uploaded"), "yyyy-MM").alias("upload_month")
    uploads = photos.filter(
        is_valid_point() & F.col("date_uploaded").isNotNull()
    ).select("photo_id", *POINT_COLUMNS, month)
    keys = ["cluster_id", "upload_month"]
    schema = StructType.fromDDL("cluster_id long, upload_month string, n_photos long")
    table = VersionedTable(photos.sparkSession, f"{job_dir}/table", schema, keys)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        clustered = assign_nearest_centroid(
            checkpoint(count_by_location(batch_df, by=["upload_month"])), centroids
        )
        counts = (
            clustered.groupBy(*keys)
            .agg(F.sum("n_photos").alias("n_added"))
            .join(table.read(), keys, "left")
        )
        table.upsert(
            counts.withColumn("n_photos", F.expr("n_added + coalesce(n_photos, 0)")),
            batch_id,
        )

    for_each_batch(deduplicate_stream(uploads, ["photo_id"]), job_dir, upsert_counts)
    return table.read()


def update_scoreboard(
    predictions: DataFrame, ground_truth: DataFrame, job_dir: str
) -> DataFrame:
    """Maintain each run's coverage, hit counts and exact median error, using its latest prediction per photo.

    Each micro-batch scores only new or updated predictions, adding their errors to a stored histogram and retracting
    the superseded ones. For each affected run, only the errors in the median's bucket are sorted.
    """
    spark = predictions.sparkSession
    error = F.col("error_km")
    count_conditions = {"n_submitted": F.lit(True), "n_matched": error.isNotNull()}
    count_conditions |= {
        f"n_within_{radius}km": error <= radius for radius in SCOREBOARD_RADII_KM
    }
    error_stats = RunningMedians(
        spark,
        f"{job_dir}/errors",
        "run_name string, photo_id long, error_km double",
        count_conditions,
    )
    schema_ddl = ", ".join(
        [
            "run_name string",
            *[f"{name} long" for name in count_conditions],
            "median_km double",
        ]
    )
    scoreboard = VersionedTable(
        spark, f"{job_dir}/table", StructType.fromDDL(schema_ddl), ["run_name"]
    )

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
        runs = error_stats.update(
            scoring.with_error_km(
                scoring.join_ground_truth(batch_df, ground_truth, "left")
            ),
            batch_id,
        )
        scoreboard.upsert(error_stats.summary(runs, "median_km"), batch_id)

    for_each_batch(
        scoring.get_latest_predictions(predictions.drop("est_error")),
        job_dir,
        upsert_scores,
    )
    return scoreboard.read()


def predict_locations(photos: DataFrame, model: RegionModel, job_dir: str) -> DataFrame:
    """Upsert the predicted region and coordinates of each incoming photo."""
    key_ddl = f"{model.key.name} {model.key.dataType.simpleString()}"
    schema = StructType.fromDDL(
        f"photo_id long, {key_ddl}, sq_distance double, lt_predicted double, lng_predicted double"
    )
    table = VersionedTable(
        photos.sparkSession, f"{job_dir}/table", schema, ["photo_id"]
    )

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(model.place_singly(batch_df), batch_id)

    for_each_batch(photos.select("photo_id", "photo_tags"), job_dir, upsert_predictions)
    return table.read()


def label_images(images: DataFrame, network: Network, job_dir: str) -> DataFrame:
    """Append each incoming image's top-1 class, or a failure record if it cannot be decoded."""
    labels = extract_features(images, network, top=1).selectExpr(
        "image_id",
        "photo_id",
        "outcome = 'succeeded' AS succeeded",
        "get(top_classes, 0) AS class_id",
        "get(top_names, 0) AS class_name",
        "get(top_scores, 0) AS score",
    )
    return append_to_table(labels, job_dir)
