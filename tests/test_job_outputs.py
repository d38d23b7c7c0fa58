"""Tests for job output files, read back without Spark."""

import pyarrow.parquet as pq
import pytest

from photolocus.plans import cleaning, clustering, end_to_end, scoring, spatial, text
from tests.support import to_sorted_tuples, read_output_lines, read_output_records


def test_reports_include_counts_before_and_after_cleaning(result_of, outputs_of):
    row_counts = {
        row["stage_name"]: int(row["count"])
        for row in read_output_records(
            outputs_of(cleaning.drop_blank_tags) / "row_counts"
        )
    }
    assert (
        row_counts["before"]
        > row_counts["after"]
        == len(result_of(cleaning.drop_blank_tags))
    )
    null_counts = read_output_records(
        outputs_of(cleaning.scrub_test_tags) / "null_counts"
    )
    assert {row["stage_name"] for row in null_counts if row["n_null"] != "0"} == {
        "before"
    }


def test_sorted_photos_are_stored_in_order(result_of, outputs_of):
    part_files = sorted(outputs_of(spatial.sort_by_location).rglob("part-*"))
    row_numbers = [
        number
        for part_file in part_files
        for number in pq.read_table(part_file)["sort_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, len(result_of(spatial.sort_by_location)) + 1))


def test_centroids_round_trip_without_precision_loss(result_of, outputs_of):
    job = clustering.kmeans_500_centroids
    stored_centroids = [
        (int(row["cluster_id"]), float(row["latitude"]), float(row["longitude"]))
        for row in read_output_records(outputs_of(job))
    ]
    assert sorted(stored_centroids) == to_sorted_tuples(
        result_of(job).drop_columns("n_photos")
    )


def test_duplicate_centroids_break_ties_by_lowest_id(outputs_of):
    centroids = read_output_records(
        outputs_of(clustering.assign_nearest_centroid) / "centroids"
    )
    assert {row["distance_deg"] for row in centroids} == {"0.0"}
    assert all(int(row["cluster_id"]) <= int(row["centroid_id"]) for row in centroids)


def test_main_workflow_writes_run_and_report(result_of, outputs_of):
    output_dir = outputs_of(end_to_end.clean_place_and_score)
    assert [
        int(row["n_scored"]) for row in read_output_records(output_dir / "report")
    ] == [len(read_output_lines(output_dir / "run"))] * 6


def test_pairs_are_written_only_for_runs_with_error_estimates(result_of, outputs_of):
    job = scoring.error_estimate_correlation
    partition_counts = {
        path.name: len(read_output_lines(path))
        for path in (outputs_of(job) / "pairs").glob("run_name=*")
    }
    assert partition_counts == {
        f"run_name={run['run_name']}": run["n_pairs"]
        for run in result_of(job).to_pylist()
        if run["n_pairs"]
    }
