"""K-means clustering of photo locations, in planar degrees or whitened coordinates.

MLlib cannot start from given centroids, keep empty clusters or run multiple restarts in one pass, so the
iterations are implemented here. Photos are first aggregated to weighted distinct locations and sorted spatially.
Each iteration is then a single pass with no shuffle that collects only the per-centroid sums.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import cached, checkpoint, get_num_cores, get_num_partitions
from photolocus.functions.geo import POINT_COLUMNS
from photolocus.kernels.centres import TiledPoints
from photolocus.operators.clusters import assign_nearest_centroid, collect_centroids
from photolocus.operators.locations import count_by_location
from photolocus.operators.partial_sums import sum_over_batches
from photolocus.operators.quadtree import assign_cells
from photolocus.operators.sampling import weighted_sample, repeated_weighted_sample

SEED = 42
UNIT_SCALES = (1.0, 1.0)
LAYOUT_DEPTH = 8
INIT_SAMPLE_SIZE = 4096


class StepResult(NamedTuple):
    """Fit metrics and updated centroids from one k-means iteration. The first axis indexes the run."""

    sizes: np.ndarray
    means: np.ndarray
    mean_distance: np.ndarray
    squared_error: np.ndarray


class WeightedLocations:
    """Distinct photo locations weighted by ``n_photos``. Coordinates are divided by ``scales`` when read."""

    def __init__(self, df: DataFrame, scales: tuple[float, float]):
        self.rows = df
        self.scales = np.array(scales)

    def sample(self, n: int, seed: int) -> np.ndarray:
        """Sample ``n`` locations without replacement, weighted by photo count."""
        sampled_rows = (
            weighted_sample(
                self.rows, n, self.rows.count(), POINT_COLUMNS, seed, weight="n_photos"
            )
            .select(*POINT_COLUMNS)
            .collect()
        )
        return np.array(list(map(tuple, sampled_rows))).reshape(-1, 2) / self.scales

    def samples(self, n: int, n_samples: int, seed: int) -> np.ndarray:
        """Draw ``n_samples`` independent samples in a single pass, each as in :meth:`sample`."""
        sampled = repeated_weighted_sample(
            self.rows,
            n,
            self.rows.count(),
            POINT_COLUMNS,
            n_samples,
            seed,
            weight="n_photos",
        )
        sorted_rows = sorted(
            sampled.select("draw_no", "rank_no", *POINT_COLUMNS).collect()
        )
        return (
            np.array([row[2:] for row in sorted_rows]).reshape(
                n_samples, len(sorted_rows) // n_samples, 2
            )
            / self.scales
        )

    def step(self, centroids: np.ndarray) -> StepResult:
        """Run one k-means iteration on ``(runs, k, 2)`` centroids. Centroids of empty clusters are unchanged."""
        n_runs, k, _ = centroids.shape
        scales = self.scales

        def sum_by_centroid(batch: pa.RecordBatch) -> np.ndarray:
            points = np.column_stack([batch[axis] for axis in POINT_COLUMNS]) / scales
            weights = batch["n_photos"].to_numpy().astype(float)
            tiled = TiledPoints(points)
            moments = [weights, *(weights * points.T)]
            sums = []
            for run_centroids in centroids:
                labels, sq_distances = tiled.nearest(run_centroids)
                errors = weights * np.sqrt(sq_distances), weights * sq_distances
                sums.append(
                    [np.bincount(labels, values, k) for values in (*moments, *errors)]
                )
            return np.array(sums)

        sums = (
            sum_over_batches(self.rows, sum_by_centroid, (n_runs, 5, k))
            if k
            else np.zeros((n_runs, 5, 0))
        )
        sizes, latitude_sums, longitude_sums, distance_sums, squared_errors = (
            sums.swapaxes(0, 1)
        )
        means = (
            np.dstack([latitude_sums, longitude_sums])
            / np.maximum(sizes, 1)[:, :, None]
        )
        return StepResult(
            sizes=sizes.astype(np.int64),
            means=np.where(sizes[:, :, None] > 0, means, centroids),
            mean_distance=distance_sums.sum(axis=1) / np.maximum(sizes.sum(axis=1), 1),
            squared_error=squared_errors.sum(axis=1),
        )

    def iterate(
        self, centroids: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run up to ``steps`` iterations and return the ``(k, 2)`` centroids and the last iteration's cluster sizes."""
        sizes = np.zeros(len(centroids), np.int64)
        for _ in range(steps):
            (sizes,), (updated,), _, _ = self.step(centroids[None])
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        return centroids, sizes


@contextmanager
def locations_of(
    photos: DataFrame, scales: tuple[float, float] = UNIT_SCALES
) -> Iterator[WeightedLocations]:
    """Yield cached photo locations sorted by quadkey, so that each batch has few candidate centroids."""
    location_counts = checkpoint(
        assign_cells(count_by_location(photos), LAYOUT_DEPTH).select(
            "quadkey", *POINT_COLUMNS, "n_photos"
        )
    )
    n_partitions = max(
        get_num_partitions(location_counts), get_num_cores(photos.sparkSession)
    )
    sorted_df = location_counts.repartitionByRange(
        n_partitions, "quadkey", *POINT_COLUMNS
    ).sortWithinPartitions("quadkey", *POINT_COLUMNS)
    with cached(checkpoint(sorted_df.drop("quadkey"))) as df:
        yield WeightedLocations(df, scales)


def _create_centroids_df(
    spark: SparkSession, centroids: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    data = {
        "cluster_id": np.arange(len(centroids)),
        "latitude": centroids[:, 0],
        "longitude": centroids[:, 1],
        **columns,
    }
    return spark.createDataFrame(pa.table(data))


def refine_centroids(
    photos: DataFrame, centroids: DataFrame, steps: int = 20
) -> DataFrame:
    """Run ``steps`` iterations from the given centroids. ``n_photos`` is the cluster size in the last iteration."""
    initial = collect_centroids(centroids)
    if initial is None:
        return _refine_by_join(checkpoint(count_by_location(photos)), centroids, steps)
    with locations_of(photos) as locations:
        refined, sizes = locations.iterate(initial.points, steps)
    return _create_centroids_df(
        photos.sparkSession, refined, cluster_id=initial.ids, n_photos=sizes
    )


def _refine_by_join(
    locations: DataFrame, centroids: DataFrame, steps: int
) -> DataFrame:
    mean_exprs = [
        F.expr(f"sum({axis} * n_photos) / sum(n_photos) AS mean_{axis}")
        for axis in POINT_COLUMNS
    ]
    for _ in range(steps):
        clusters = assign_nearest_centroid(locations, centroids).groupBy("cluster_id")
        means = clusters.agg(*mean_exprs, F.sum("n_photos").alias("n_photos"))
        joined = (
            centroids.select("cluster_id", *POINT_COLUMNS)
            .join(means, "cluster_id", "left")
            .fillna({"n_photos": 0})
        )
        coordinate_columns = [
            F.coalesce(f"mean_{axis}", axis).alias(axis) for axis in POINT_COLUMNS
        ]
        centroids = checkpoint(
            joined.select("cluster_id", *coordinate_columns, "n_photos")
        )
    return centroids


def fit_from_sample(
    photos: DataFrame,
    k: int,
    steps: int,
    scales: tuple[float, float] = UNIT_SCALES,
    seed: int = SEED,
) -> DataFrame:
    """Run ``steps`` iterations initialised from ``k`` sampled locations, or all locations if there are fewer."""
    with locations_of(photos, scales) as locations:
        centroids, _ = locations.iterate(locations.sample(k, seed), steps)
    return _create_centroids_df(photos.sparkSession, centroids)


def _init_kmeans_plus_plus(
    sample: np.ndarray, centroids: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Extend to ``k`` centroids, sampling points by squared distance to their nearest centroid (k-means++)."""
    while len(centroids) < k:
        _, sq_distances = TiledPoints(sample).nearest(centroids)
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=sq_distances / sq_distances.sum())]
        )
    return centroids


def fit_to_convergence(
    photos: DataFrame, k: int = 10, tolerance: float = 1e-5, seed: int = SEED
) -> DataFrame:
    """Fit ``k`` non-empty clusters, stopping when the relative decrease in squared error is at most ``tolerance``."""
    rng = np.random.default_rng(seed)
    with locations_of(photos) as locations:
        sample = locations.sample(max(INIT_SAMPLE_SIZE, k), seed)
        k = min(k, len(sample))
        centroids = _init_kmeans_plus_plus(sample, sample[:1], k, rng)
        while k:
            (sizes,), (updated,), _, (error,) = locations.step(centroids[None])
            improvement = sizes @ np.square(updated - centroids).sum(axis=1)
            if sizes.all() and (
                improvement <= tolerance * error
                or np.allclose(updated, centroids, rtol=1e-14, atol=0)
            ):
                break
            centroids = _init_kmeans_plus_plus(sample, updated[sizes > 0], k, rng)
    return _create_centroids_df(photos.sparkSession, centroids)


def fit_with_restarts(
    photos: DataFrame,
    k: int = 400,
    restarts: int = 50,
    scales: tuple[float, float] = UNIT_SCALES,
    tolerance: float = 1e-5,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty centroids of the restart with the lowest distortion, and a summary of all restarts.

    Distortion is the mean distance from a photo to its centroid; a restart converges when an iteration changes it by
    at most ``tolerance``. All restarts share each scan, so together they read no more data than the longest one.
    """
    with locations_of(photos, scales) as locations:
        centroids = locations.samples(k, restarts, seed)
        k = centroids.shape[1]
        sizes = np.zeros((restarts, k), np.int64)
        n_steps = np.zeros(restarts, np.int64)
        distortions, active_runs = np.full(restarts, np.inf), np.arange(restarts)
        while len(active_runs):
            result = locations.step(centroids[active_runs])
            not_converged = (
                np.abs(distortions[active_runs] - result.mean_distance) > tolerance
            )
            distortions[active_runs], sizes[active_runs] = (
                result.mean_distance,
                result.sizes,
            )
            active_runs = active_runs[not_converged]
            centroids[active_runs] = result.means[not_converged]
            n_steps[active_runs] += 1

    spark = photos.sparkSession
    best_run = distortions.argmin()
    best_centroids = _create_centroids_df(
        spark,
        centroids[best_run],
        n_photos=sizes[best_run],
        distortion=np.full(k, distortions[best_run]),
    )
    run_summary = pa.table(
        {
            "run_no": np.arange(1, restarts + 1),
            "n_steps": n_steps,
            "distortion": distortions,
        }
    )
    return best_centroids.filter("n_photos > 0"), spark.createDataFrame(run_summary)
