"""Distance errors between predictions and ground truth, and evaluation metrics based on them.

A prediction is ``(lt_predicted, lng_predicted)`` and the ground truth is ``(latitude, longitude)``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint
from photolocus.functions.geo import (
    POINT_COLUMNS,
    PREDICTED_POINT_COLUMNS,
    degree_distance,
    haversine_km,
    is_valid_point,
)
from photolocus.functions.numbers import DISTANCE_DECIMALS, is_finite, round_to
from photolocus.operators.dedup import keep_last
from photolocus.operators.ranking import exact_medians

# The radii that accuracy is reported for.
RADII_KM = (1, 10, 100, 500, 1000, 20000)
RADII_DEGREES = (0.00001, 0.0001, 0.01, 0.1, 1.0, 10.0, 100.0, 400.0)


def get_latest_predictions(
    predictions: DataFrame, run_col: str = "run_name"
) -> DataFrame:
    """Return the valid prediction row with the highest ``line_id`` for each run and photo."""
    return keep_last(
        predictions.filter(is_valid_point(*PREDICTED_POINT_COLUMNS)),
        [run_col, "photo_id"],
        ["line_id"],
    )


def with_error_km(predictions: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add the great-circle ``error_km``."""
    error = haversine_km(*PREDICTED_POINT_COLUMNS, *POINT_COLUMNS)
    return predictions.withColumn(
        "error_km", error if decimals is None else round_to(error, decimals)
    )


def with_error_deg(predictions: DataFrame) -> DataFrame:
    """Add the planar ``error_deg``."""
    return predictions.withColumn(
        "error_deg", degree_distance(*PREDICTED_POINT_COLUMNS, *POINT_COLUMNS)
    )


def join_ground_truth(
    predictions: DataFrame, ground_truth: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each prediction's true location. With ``how="left"``, predictions for unknown photos are kept."""
    return predictions.join(
        ground_truth.select("photo_id", *POINT_COLUMNS), "photo_id", how
    )


def count_within_km(radii: Sequence[int]) -> list[Column]:
    """Build one count aggregate per radius: ``n_within_1km``, ``n_within_10km`` and so on."""
    return [
        F.expr(f"count_if(error_km <= {radius}) AS n_within_{radius}km")
        for radius in radii
    ]


def summarise_errors(
    scored: DataFrame, groups: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the given aggregates and the exact ``median_km`` per group. Photo ids must be unique within a group."""
    scored = checkpoint(scored.select(*groups, "photo_id", "error_km"))
    totals = scored.groupBy(*groups).agg(*aggregates)
    medians = exact_medians(scored, groups, "error_km", "photo_id", "median_km")
    return (
        totals.join(medians, list(groups), "left")
        if groups
        else totals.withColumn("median_km", medians.scalar())
    )


def pad_missing_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a null-filled row for each of ``groups``, so that reports also include empty groups."""
    return df.unionByName(groups.distinct(), allowMissingColumns=True)


def _counts_by_radius(
    radius_col: str, radii: Sequence[float], is_hit: Callable[[float], Column]
) -> Column:
    structs = [
        F.struct(
            F.lit(radius).alias(radius_col),
            F.count_if(is_hit(radius)).alias("n_within"),
        )
        for radius in radii
    ]
    return F.array(*structs).alias("radii")


def accuracy_km(
    scored: DataFrame, groups: Sequence[str] = (), radii: Sequence[int] = RADII_KM
) -> DataFrame:
    """Return the count and percentage of scored photos within each radius (inclusive), per group."""
    error = F.col("error_km")
    counts = F.count("photo_id").alias("n_photos"), F.count(error).alias("n_scored")
    return (
        summarise_errors(
            scored,
            groups,
            *counts,
            _counts_by_radius("radius_km", radii, lambda radius: error <= radius),
        )
        .select("*", F.inline("radii"))
        .withColumn("pct_within", F.expr("try_divide(100D * n_within, n_scored)"))
        .select(
            *groups,
            "radius_km",
            "n_photos",
            "n_scored",
            "n_within",
            "pct_within",
            "median_km",
        )
    )


def accuracy_degrees(
    scored: DataFrame,
    photos: DataFrame,
    groups: Sequence[str] = (),
    radii: Sequence[float] = RADII_DEGREES,
) -> DataFrame:
    """Return the fraction of all ``photos`` whose ``error_deg`` is strictly below each radius, per group."""
    error = round_to("error_deg", DISTANCE_DECIMALS)
    return (
        scored.groupBy(*groups)
        .agg(_counts_by_radius("radius_deg", radii, lambda radius: error < radius))
        .select(*groups, F.inline("radii"))
        .select(
            *groups,
            "radius_deg",
            photos.groupBy().count().scalar().alias("n_photos"),
            "n_within",
        )
        .withColumn("share_within", F.try_divide("n_within", "n_photos"))
    )


def hit_rates(
    predictions: DataFrame,
    runs: DataFrame,
    test_photos: DataFrame,
    radius_km: float = 1.0,
) -> DataFrame:
    """Compute coverage, hits and median error for every run and test set, including pairs with no matches."""
    scored = with_error_km(
        predictions.join(
            test_photos.select("photo_id", *POINT_COLUMNS, "test_set"), "photo_id"
        )
    )
    counts = F.count("*").alias("n_matched"), F.count_if(
        F.col("error_km") <= radius_km
    ).alias("n_hits")
    test_set_sizes = test_photos.groupBy("test_set").agg(F.count("*").alias("n_photos"))
    all_test_sets = test_set_sizes.agg(
        F.collect_list(F.struct("test_set", "n_photos"))
    ).scalar()
    return (
        runs.distinct()
        .withColumn("sets", all_test_sets)
        .select("run_name", F.inline("sets"))
        .join(
            summarise_errors(scored, ["run_name", "test_set"], *counts),
            ["run_name", "test_set"],
            "left",
        )
        .fillna({"n_matched": 0, "n_hits": 0})
        .selectExpr(
            "* EXCEPT (median_km)", "n_hits / n_photos AS hit_rate", "median_km"
        )
    )


def error_quantiles(
    scored: DataFrame,
    groups: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate error percentiles with a mergeable sketch. Each is an observed value within ``1 / accuracy`` in rank."""
    quantiles = F.percentile_approx(
        "error_km", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        scored.groupBy(*groups)
        .agg(F.count("error_km").alias("n_matched"), quantiles.alias("error_km"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*groups, "n_matched", F.inline(F.arrays_zip("pct", "error_km")))
        .select(*groups, "pct", "n_matched", "error_km")
    )


def get_error_estimate_pairs(scored: DataFrame, run_col: str = "run_name") -> DataFrame:
    """Return the estimated and true error of each scored prediction with a finite, non-negative estimate."""
    is_valid = (
        is_finite("est_error")
        & (F.col("est_error") >= 0)
        & F.col("error_km").isNotNull()
    )
    return scored.filter(is_valid).select(run_col, "est_error", "error_km")


def correlate_error_estimates(pairs: DataFrame, run_col: str = "run_name") -> DataFrame:
    """Compute the means of both errors per run and their Pearson correlation, which is null if either is constant."""
    both_vary = F.expr(
        "min(est_error) < max(est_error) AND min(error_km) < max(error_km)"
    )
    # Spark's built-in ``corr`` fails on a constant column in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop("est_error", "error_km"),
        F.stddev_pop("est_error") * F.stddev_pop("error_km"),
    )
    return pairs.groupBy(run_col).agg(
        F.count("est_error").alias("n_pairs"),
        F.avg("est_error").alias("mean_estimated_km"),
        F.avg("error_km").alias("mean_true_km"),
        F.when(both_vary, pearson).alias("correlation"),
    )
