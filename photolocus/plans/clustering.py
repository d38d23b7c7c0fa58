"""Jobs that cluster training photos by location using k-means and DBSCAN."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import checkpoint, run_concurrently
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point
from photolocus.operators import clusters, dbscan, kmeans
from photolocus.operators.dedup import UPLOAD_KEY, collapse_bulk_uploads
from photolocus.operators.joins import Lookup
from photolocus.operators.locations import compute_axis_scales, whiten
from photolocus.operators.merging import union_tables
from photolocus.plans.spatial import WHITENED_COLUMN_NAMES
from photolocus.sources.csv_files import write_csv
from photolocus.sources.models import save_centroids, save_cluster_members
from photolocus.sources.tables import PHOTO_DETAIL_COLUMNS, Workspace

N_WORLD_REGIONS = 10
MAP_CLUSTERS, MAP_STEPS = 500, 20
WHITENED_CLUSTERS = 400
WHITENED_STEPS = 50
WHITENED_RESTARTS = 50


def _with_centroids(photos: DataFrame, centroids: DataFrame) -> DataFrame:
    centres = centroids.withColumnsRenamed(
        {axis: f"centre_{axis}" for axis in POINT_COLUMNS}
    )
    labelled = Lookup(centres, "cluster_id").join(
        clusters.assign_nearest_centroid(photos, centroids)
    )
    return labelled.select(*photos.columns, *centres.columns)


def _assign_map_clusters(data: Workspace, *columns: str) -> DataFrame:
    return clusters.assign_nearest_centroid(
        data.located_photos(*columns), data.table("map_centroids")
    ).drop("distance_deg")


def kmeans_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster training photos into 10 world regions and label each photo with its cluster and centroid."""
    photos = checkpoint(Workspace(spark, data_dir).located_photos())
    return _with_centroids(photos, kmeans.fit_to_convergence(photos, N_WORLD_REGIONS))


def kmeans_500_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the supplied map centroids to the training photos for 20 iterations and save ``centroids``."""
    data = Workspace(spark, data_dir, output_dir)
    centroids = kmeans.refine_centroids(
        data.located_photos(), data.table("map_centroids"), MAP_STEPS
    )
    save_centroids(centroids, f"{data.folder('kmeans_500_centroids')}/centroids")
    return centroids


def kmeans_whitened_best_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 400 centroids to whitened coordinates, keep the best of 50 runs, and write per-run ``distortions``."""
    data = Workspace(spark, data_dir, output_dir)
    photos = checkpoint(data.located_photos())
    centroids, distortions = kmeans.fit_with_restarts(
        photos, WHITENED_CLUSTERS, WHITENED_RESTARTS, compute_axis_scales(photos)
    )
    write_csv(distortions, f"{data.folder('kmeans_whitened_best_of')}/distortions")
    return centroids.withColumnsRenamed(WHITENED_COLUMN_NAMES)


def kmeans_whitened_sampled_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign photos to 400 clusters of whitened coordinates, running 50 iterations from sampled centroids."""
    photos = checkpoint(Workspace(spark, data_dir).located_photos())
    scales = compute_axis_scales(photos)
    centroids = kmeans.fit_from_sample(
        photos, WHITENED_CLUSTERS, WHITENED_STEPS, scales
    )
    return _with_centroids(whiten(photos, scales), centroids).withColumnsRenamed(
        WHITENED_COLUMN_NAMES
    )


def assign_nearest_centroid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every training photo with its nearest supplied centroid.

    Writes the full labelled ``photos``, and ``centroids`` mapped to their own nearest centroid to expose duplicates.
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("assign_nearest_centroid")
    centroids = data.table("map_centroids")
    located = data.table("train_photos").filter(is_valid_point()).distinct()
    photos = checkpoint(clusters.assign_nearest_centroid(located, centroids))
    centroid_assignments = clusters.assign_nearest_centroid(
        centroids.withColumnRenamed("cluster_id", "centroid_id"), centroids
    )
    run_concurrently(
        spark,
        lambda: write_csv(photos, f"{out}/photos"),
        lambda: write_csv(centroid_assignments, f"{out}/centroids"),
    )
    return photos.select("photo_id", *POINT_COLUMNS, "cluster_id", "distance_deg")


def cluster_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the points of each map cluster in order and write ``members`` partitioned by cluster."""
    data = Workspace(spark, data_dir, output_dir)
    members = clusters.cluster_members(_assign_map_clusters(data))
    save_cluster_members(members, f"{data.folder('cluster_members')}/members")
    return members


def centermost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map cluster's mean coordinates and the photo nearest to them."""
    return clusters.find_centermost_photos(
        checkpoint(_assign_map_clusters(Workspace(spark, data_dir), "photo_tags"))
    )


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster photos using DBSCAN with a 1.5 km neighbourhood radius."""
    return dbscan.assign_clusters(Workspace(spark, data_dir).located_photos())


def dbscan_reduce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the training set to one photo per DBSCAN cluster and write ``photos`` and a ``compression`` report."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("dbscan_reduce")
    representatives = dbscan.select_representatives(data.located_photos())
    details = data.training_photos(*PHOTO_DETAIL_COLUMNS)
    photos = checkpoint(
        representatives.join(details, "photo_id").select(
            *representatives.columns, *PHOTO_DETAIL_COLUMNS
        )
    )
    run_concurrently(
        spark,
        lambda: write_csv(photos, f"{out}/photos"),
        lambda: write_csv(dbscan.summarise_compression(photos), f"{out}/compression"),
    )
    return photos


def dbscan_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the DBSCAN compression rate before and after deduplicating bulk uploads."""
    data = Workspace(spark, data_dir)
    deduplicated = collapse_bulk_uploads(
        data.table("train_photos").select("photo_id", *UPLOAD_KEY)
    )
    stages = {
        "raw": data.located_photos(),
        "snapped": deduplicated.filter(is_valid_point()),
    }
    reports = run_concurrently(
        spark, *[partial(dbscan.compression, photos) for photos in stages.values()]
    )
    return union_tables(dict(zip(stages, reports, strict=True)), "stage_name")
