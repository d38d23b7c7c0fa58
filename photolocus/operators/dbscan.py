"""Density-based clustering: photos share a cluster if a chain of neighbours within the radius connects them.

This is DBSCAN with ``min_samples=1``, so there are no noise points and the clusters are connected
components. All photos in a root cell are already connected, so the graph uses cells as nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint
from photolocus.functions.geo import POINT_COLUMNS, unit_vector
from photolocus.operators.clusters import find_centermost_photos
from photolocus.operators.components import connected_components
from photolocus.operators.joins import Lookup
from photolocus.operators.radius import LEAF_POINTS, RADIUS_KM, CellTree
from photolocus.operators.ranking import add_row_numbers


def assign_clusters(
    photos: DataFrame, km: float = RADIUS_KM, leaf_points: int = LEAF_POINTS
) -> DataFrame:
    """Add ``cluster_id`` and the cluster size ``n_photos``. Ids are ordered by minimum ``(latitude, longitude)``."""
    photos = checkpoint(photos)
    tree = CellTree(photos, km, leaf_points)
    photos_with_cell = photos.withColumn("position", unit_vector()).withColumn(
        "node", tree.grid.root("position")
    )
    cells = checkpoint(
        photos_with_cell.groupBy("node")
        .agg(
            F.count("*").alias("n_photos"),
            F.min(F.struct(*POINT_COLUMNS)).alias("lowest"),
        )
        .join(connected_components(tree.linked_roots()), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = cells.groupBy("component").agg(
        F.sum("n_photos").alias("n_photos"), F.min("lowest").alias("lowest")
    )
    clusters_with_id = add_row_numbers(
        clusters, ["lowest"], "cluster_id", start=0
    ).drop("lowest")
    cell_labels = checkpoint(
        Lookup(clusters_with_id, "component").join(cells.select("node", "component"))
    )
    return (
        Lookup(cell_labels, "node")
        .join(photos_with_cell)
        .select(*photos.columns, "cluster_id", "n_photos")
    )


def select_representatives(photos: DataFrame, km: float = RADIUS_KM) -> DataFrame:
    """Return the photo nearest to each cluster's mean, with the cluster's id and size."""
    labelled = assign_clusters(photos, km).drop("n_photos")
    return find_centermost_photos(labelled).select(
        "cluster_id", "n_photos", *photos.columns
    )


def _compression_columns(n_points: Column, n_clusters: Column) -> list[Column]:
    compression_pct = 100 * (1 - F.try_divide(n_clusters, n_points))
    return [
        n_points.alias("n_points"),
        n_clusters.alias("n_clusters"),
        compression_pct.alias("compression_pct"),
    ]


def summarise_compression(clusters: DataFrame) -> DataFrame:
    """Aggregate one row per cluster into a single row of point count, cluster count and percentage row reduction."""
    return clusters.agg(
        *_compression_columns(F.coalesce(F.sum("n_photos"), F.lit(0)), F.count("*"))
    )


def compression(photos: DataFrame, km: float = RADIUS_KM) -> DataFrame:
    """Compute the same summary as :func:`summarise_compression` by counting components, without labelling photos."""
    points = checkpoint(photos.select(*POINT_COLUMNS))
    tree = CellTree(points, km)
    n_merged = (
        connected_components(tree.linked_roots()).filter("node <> component").count()
    )
    return points.agg(
        *_compression_columns(
            F.count("*"), F.lit(tree.root_count() - n_merged).cast("long")
        )
    )
