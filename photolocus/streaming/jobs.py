"""Streaming jobs that replay a stored table. Rerunning with the same ``output_dir`` resumes from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import get_num_cores
from photolocus.operators.clusters import assign_nearest_centroid
from photolocus.operators.regions import RegionModel
from photolocus.plans.images import load_network
from photolocus.sources.models import (
    has_region_model,
    load_region_model,
    save_region_model,
)
from photolocus.sources.tables import Workspace
from photolocus.streaming import flows
from photolocus.streaming.runner import replay_table


def stream_clean_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the tags of incoming photos and append them to the output table exactly once."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_clean_tags")
    return flows.clean_tags(
        replay_table(workspace, "train_photos", job_dir),
        workspace.table("stop_words"),
        job_dir,
    )


def stream_dedup_bulk_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first photo per user, tag string and grid cell, no matter how late duplicates arrive."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_dedup_bulk_uploads")
    return flows.suppress_bulk_uploads(
        replay_table(workspace, "train_photos", job_dir), job_dir
    )


def stream_merge_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge metadata and training coordinates from two streams, keeping each photo's latest version."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_merge_coordinates")
    coordinates = replay_table(workspace, "photo_coords", job_dir).filter(
        "test_set = 0"
    )
    return flows.merge_coordinates(
        coordinates, replay_table(workspace, "photo_metadata", job_dir), job_dir
    )


def stream_cluster_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running upload counts per map cluster and month, including late-arriving photos."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_cluster_counts")
    return flows.count_uploads(
        replay_table(workspace, "train_photos", job_dir),
        workspace.table("map_centroids"),
        job_dir,
    )


def stream_run_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live scoreboard using each run's latest prediction per photo."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_run_scores")
    return flows.update_scoreboard(
        replay_table(workspace, "run_predictions", job_dir),
        workspace.table("test_photos"),
        job_dir,
    )


def stream_place_by_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict locations of incoming photos with a saved ``model`` of tags per cluster, fitted on the first run."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_place_by_cluster")
    if not has_region_model(spark, f"{job_dir}/model"):
        centroids = workspace.table("map_centroids")
        clustered = assign_nearest_centroid(
            workspace.located_photos("photo_tags"), centroids
        )
        save_region_model(
            RegionModel.fit(clustered, centroids, "cluster_id"), f"{job_dir}/model"
        )
    return flows.predict_locations(
        replay_table(workspace, "test_photos", job_dir),
        load_region_model(spark, f"{job_dir}/model"),
        job_dir,
    )


def stream_image_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify images as they are downloaded and record failures, without reprocessing committed batches."""
    workspace = Workspace(spark, data_dir, output_dir)
    job_dir = workspace.resumable_folder("stream_image_labels")
    images = replay_table(
        workspace, "photo_images", job_dir, tasks_per_batch=get_num_cores(spark)
    )
    return flows.label_images(images, load_network(workspace), job_dir)
