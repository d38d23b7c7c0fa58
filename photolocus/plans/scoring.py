"""Jobs that score submitted runs against the ground truth."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, run_concurrently
from photolocus.functions.geo import KM_DECIMALS, POINT_COLUMNS, PREDICTED_POINT_COLUMNS
from photolocus.operators import scoring
from photolocus.sources import text_files
from photolocus.sources.csv_files import write_csv
from photolocus.sources.tables import Workspace

# Maps column names to CSV headers for the per-photo details of a score report.
DETAIL_HEADERS = {
    "photo_id": "photoID",
    "lt_predicted": "estimatedLat",
    "lng_predicted": "estimatedLng",
    "latitude": "groundTruthLat",
    "longitude": "groundTruthLng",
    "error_km": "errorInKM",
}
PERCENTILES = (10, 25, 50, 75, 90, 99)


def _write_estimate_pairs(pairs: DataFrame, path: str, run: str) -> None:
    text_files.write_lines(
        pairs.select(run, F.concat_ws(" ", "est_error", "error_km")),
        path,
        partition_by=[run],
    )


def score_lines(
    lines: DataFrame, runs: DataFrame, out: str, with_estimates: bool = False
) -> DataFrame:
    """Score each ``file_name`` in ``runs``, including empty files, against the ground-truth files in ``lines``.

    Writes ``details`` for each matched photo and a ``summary``, partitioned by run. If ``with_estimates``
    is set, also writes pairs of estimated and actual errors to ``estimates``.
    """
    parsed = checkpoint(
        text_files.parse_lines(lines.filter("file_kind IN ('run', 'truth')")).drop(
            "line_text"
        )
    )
    truth = text_files.true_points(parsed)
    scored = checkpoint(
        scoring.with_error_km(
            scoring.join_ground_truth(text_files.guesses(parsed), truth, "left")
        )
    )
    details = (
        scored.filter("error_km IS NOT NULL")
        .select("file_name", *DETAIL_HEADERS)
        .withColumnsRenamed(DETAIL_HEADERS)
    )
    summary = checkpoint(
        scoring.accuracy_km(
            scoring.pad_missing_groups(scored, runs), ["file_name"]
        ).selectExpr(
            "file_name",
            "radius_km",
            "n_photos AS n_submitted",
            f"{truth.count()}L AS n_truth",
            "n_scored AS n_matched",
            "n_within",
            "pct_within",
            "median_km",
        )
    )
    run_concurrently(
        lines.sparkSession,
        lambda: write_csv(
            details, f"{out}/details", partition_by=["file_name"], separator=" "
        ),
        lambda: write_csv(summary, f"{out}/summary", partition_by=["file_name"]),
    )
    if with_estimates:
        _write_estimate_pairs(
            scoring.get_error_estimate_pairs(scored, "file_name"),
            f"{out}/estimates",
            "file_name",
        )
    return summary


def score_files(
    spark: SparkSession,
    run_paths: list[str],
    truth_paths: list[str],
    out: str,
    with_estimates: bool = False,
) -> DataFrame:
    """Read run files and ground-truth files as text, and score them as :func:`score_lines` does."""
    if not (run_paths and truth_paths and out):
        raise ValueError(
            "Scoring needs run files, ground-truth files and an output folder"
        )
    file_names = pa.table(
        {
            "file_name": pa.array(
                text_files.text_file_names(spark, run_paths), pa.string()
            )
        }
    )
    run_lines, truth_lines = run_concurrently(
        spark,
        lambda: text_files.read_text_lines(spark, run_paths, "run"),
        lambda: text_files.read_text_lines(spark, truth_paths, "truth"),
    )
    return score_lines(
        run_lines.union(truth_lines),
        spark.createDataFrame(file_names),
        out,
        with_estimates,
    )


def _load_matched_predictions(data: Workspace) -> DataFrame:
    return scoring.join_ground_truth(
        scoring.get_latest_predictions(data.table("run_predictions")),
        data.table("test_photos"),
    )


def _load_run_names(data: Workspace) -> DataFrame:
    return data.table("run_predictions").select("run_name")


def run_errors_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle error of each run's latest prediction for every test photo it covers."""
    scored = scoring.with_error_km(
        _load_matched_predictions(Workspace(spark, data_dir)), KM_DECIMALS
    )
    return scored.select(
        "run_name", "photo_id", *PREDICTED_POINT_COLUMNS, *POINT_COLUMNS, "error_km"
    )


def run_accuracy_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy over all test photos at eight error thresholds, measured in degrees."""
    data = Workspace(spark, data_dir)
    scored = scoring.pad_missing_groups(
        scoring.with_error_deg(_load_matched_predictions(data)), _load_run_names(data)
    )
    return scoring.accuracy_degrees(scored, data.table("test_photos"), ["run_name"])


def run_hit_rate_by_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the runs on each test set by coverage, hits within one kilometre and median error."""
    data = Workspace(spark, data_dir)
    predictions = scoring.get_latest_predictions(data.table("run_predictions"))
    return scoring.hit_rates(
        predictions, _load_run_names(data), data.table("test_photos")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other error percentiles of very large runs in one pass."""
    return scoring.error_quantiles(
        run_errors_km(spark, data_dir), ["run_name"], PERCENTILES
    )


def error_estimate_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation between each run's estimated and actual errors, and write the ``pairs``."""
    data = Workspace(spark, data_dir, output_dir)
    pairs = checkpoint(
        scoring.get_error_estimate_pairs(
            scoring.with_error_km(_load_matched_predictions(data))
        )
    )
    _write_estimate_pairs(
        pairs, f"{data.folder('error_estimate_correlation')}/pairs", "run_name"
    )
    return scoring.correlate_error_estimates(
        scoring.pad_missing_groups(pairs, _load_run_names(data))
    )
