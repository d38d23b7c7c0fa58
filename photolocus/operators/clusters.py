"""Assign photos to spatial clusters and summarise clusters of any size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from photolocus.execution import checkpoint
from photolocus.functions.geo import MEAN_RADIUS_KM, POINT_COLUMNS, haversine_km
from photolocus.functions.numbers import is_finite
from photolocus.kernels.centres import TiledPoints
from photolocus.operators.dedup import keep_first
from photolocus.operators.dense_neighbours import SQUARED_EUCLIDEAN, DenseIndex
from photolocus.operators.joins import Lookup
from photolocus.operators.locations import count_by_location
from photolocus.operators.ranking import number_within

# Up to this many centroids (2.4 MB) are sent to every task. Larger sets use a join, with identical results.
MAX_LOCAL_CENTROIDS = 100_000


class Centroids(NamedTuple):
    """Cluster ids in ascending order and the corresponding ``(k, 2)`` array of coordinates."""

    ids: np.ndarray
    points: np.ndarray


def collect_centroids(centroids: DataFrame) -> Centroids | None:
    """Collect ``(cluster_id, latitude, longitude)`` rows into arrays, or return None if there are too many."""
    rows = sorted(
        centroids.select("cluster_id", *POINT_COLUMNS).take(MAX_LOCAL_CENTROIDS + 1)
    )
    if len(rows) > MAX_LOCAL_CENTROIDS:
        return None
    return Centroids(
        np.array([row[0] for row in rows], np.int64),
        np.array([row[1:] for row in rows]).reshape(-1, 2),
    )


def assign_nearest_centroid(photos: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` and ``distance_deg`` of each valid point's nearest centroid.

    Coordinates are treated as planar and do not wrap at the antimeridian. Ties go to the lowest id, and the result
    is empty if there are no centroids. Up to ``MAX_LOCAL_CENTROIDS`` centroids, the photos are not shuffled.
    """
    centroids = centroids.filter(is_finite("latitude") & is_finite("longitude"))
    local_centroids = collect_centroids(centroids)
    if local_centroids is None:
        return _assign_by_join(photos, centroids)
    ids, points = local_centroids

    def nearest_centroid(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        indices, squared_distances = TiledPoints(
            np.column_stack([latitude, longitude])
        ).nearest(points)
        return pa.StructArray.from_arrays(
            [ids[indices], np.sqrt(squared_distances)], ["cluster_id", "distance_deg"]
        )

    nearest_udf = F.arrow_udf(
        nearest_centroid,
        StructType().add("cluster_id", LongType()).add("distance_deg", DoubleType()),
    )
    assignable_photos = photos.filter(F.lit(len(ids) > 0))
    return assignable_photos.withColumn("nearest", nearest_udf(*POINT_COLUMNS)).select(
        *photos.columns, "nearest.*"
    )


def _assign_by_join(photos: DataFrame, centroids: DataFrame) -> DataFrame:
    vector = F.array(*POINT_COLUMNS).alias("vector")
    locations = checkpoint(
        photos.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    index = DenseIndex(
        centroids.select(F.col("cluster_id").alias("id"), vector),
        metric=SQUARED_EUCLIDEAN,
        decimals=22,
    )
    nearest = locations.join(index.nearest(locations.select("id", vector)), "id")
    assignments = nearest.selectExpr(
        *POINT_COLUMNS, "neighbour_id AS cluster_id", "sqrt(distance) AS distance_deg"
    )
    return (
        Lookup.stored(assignments, *POINT_COLUMNS)
        .join(photos)
        .select(*photos.columns, "cluster_id", "distance_deg")
    )


def cluster_members(photos: DataFrame) -> DataFrame:
    """Return each cluster's distinct points with their ``n_photos``, numbered in latitude and longitude order."""
    points = number_within(
        count_by_location(photos, by=["cluster_id"]),
        ["cluster_id"],
        POINT_COLUMNS,
        "member_no",
    )
    return points.select("cluster_id", "member_no", *POINT_COLUMNS, "n_photos")


def compute_cluster_means(photos: DataFrame, key: str = "cluster_id") -> DataFrame:
    """Compute each cluster's ``n_photos`` and arithmetic mean coordinates, without wrapping at the antimeridian."""
    return photos.groupBy(key).agg(
        F.count("*").alias("n_photos"),
        *[F.avg(axis).alias(f"mean_{axis}") for axis in POINT_COLUMNS],
    )


def find_centermost_photos(photos: DataFrame) -> DataFrame:
    """Return each cluster's size and mean, along with the full row of the photo nearest to that mean.

    Distances are rounded to whole metres. Ties go to the lowest latitude, then longitude, then id.
    """
    means = checkpoint(compute_cluster_means(photos))
    distance_m = F.rint(
        haversine_km(*POINT_COLUMNS, "mean_latitude", "mean_longitude", MEAN_RADIUS_KM)
        * 1000
    )
    members = Lookup(means, "cluster_id").join(photos).withColumn("metres", distance_m)
    nearest = keep_first(
        members, ["cluster_id"], ["metres", *POINT_COLUMNS, "photo_id"]
    )
    return nearest.select(
        *means.columns, *[column for column in photos.columns if column != "cluster_id"]
    )


def filter_tagged(photos: DataFrame) -> DataFrame:
    """Return photos whose tags are neither null nor empty."""
    return photos.filter(F.col("photo_tags") != "")


def cluster_documents(photos: DataFrame, photos_per_chunk: int = 1000) -> DataFrame:
    """Concatenate each cluster's tags in photo id order, in chunks, as a full document may not fit in one value."""
    tagged = filter_tagged(photos).select("cluster_id", "photo_id", "photo_tags")
    return (
        number_within(tagged, ["cluster_id"], ["photo_id"], "place", start=0)
        .groupBy("cluster_id", F.expr(f"place DIV {photos_per_chunk} AS piece_no"))
        .agg(
            F.count("*").alias("n_photos"),
            F.expr(
                "listagg(photo_tags, ' ') WITHIN GROUP (ORDER BY place) AS photo_tags"
            ),
        )
    )
