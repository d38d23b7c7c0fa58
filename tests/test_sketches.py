"""Tests that compare approximate aggregations with exact results."""

import bisect

import pytest

from photolocus.operators.tag_statistics import approx_frequent_tags
from photolocus.plans import profiling, scoring
from photolocus.plans.common_sql import TAGS
from photolocus.plans.profiling_sql import DISTINCT_COUNTS
from photolocus.plans.scoring_sql import PREDICTION_ERRORS
from tests.support import read_table, run_duckdb_query, to_sorted_tuples


def test_approx_distinct_counts_are_within_five_percent(result_of, data_dir):
    photos = read_table(data_dir, "train_photos")
    shards = photos["shard"].to_numpy()
    scopes = {
        "all": photos,
        **{str(shard): photos.filter(shards == shard) for shard in set(shards)},
    }
    estimates = {
        row["scope_name"]: row
        for row in result_of(profiling.approx_distinct_counts).to_pylist()
    }
    assert estimates.keys() == scopes.keys()
    for scope, rows in scopes.items():
        (exact,) = run_duckdb_query(
            data_dir, DISTINCT_COUNTS, train_photos=rows
        ).to_pylist()
        assert estimates[scope]["n_rows"] == len(rows)
        for metric in ("n_users", "n_tags", "n_locations"):
            assert estimates[scope][metric] == pytest.approx(
                exact[metric], rel=0.05, abs=2
            )


def test_approx_frequent_tags_includes_frequent_and_excludes_rare_tags(
    result_of, data_dir
):
    query = f"SELECT tag, count(*) FROM (SELECT unnest({TAGS}) AS tag FROM train_photos) GROUP BY tag"
    exact = dict(to_sorted_tuples(run_duckdb_query(data_dir, query)))
    estimates = to_sorted_tuples(result_of(profiling.approx_frequent_tags))
    total = sum(exact.values())
    assert {tag for tag, count in exact.items() if count >= 0.001 * total} <= {
        tag for tag, _, _ in estimates
    }
    for tag, n_uses, n_total in estimates:
        assert n_total == total and exact[tag] >= 0.0005 * total
        assert n_uses == pytest.approx(exact[tag], abs=0.0005 * total)


def test_frequent_tags_are_detected_when_sketch_capacity_is_exceeded(spark):
    tags_expr = "CASE WHEN id % 50 = 0 THEN 'frequent' WHEN id % 101 = 1 THEN 'rare' ELSE string(id) END AS photo_tags"
    ((tag, n_uses, n_total),) = to_sorted_tuples(
        approx_frequent_tags(spark.range(0, 100_000, 1, 3).selectExpr(tags_expr), 0.02)
    )
    assert (tag, n_total) == ("frequent", 100_000)
    assert n_uses == pytest.approx(2000, abs=500)


def test_approx_error_quantiles_are_observed_values_within_rank_tolerance(
    result_of, data_dir
):
    errors = dict(
        to_sorted_tuples(
            run_duckdb_query(
                data_dir,
                f"SELECT run_name, list(error_km ORDER BY error_km) FROM ({PREDICTION_ERRORS}) GROUP BY 1",
            )
        )
    )
    quantiles = to_sorted_tuples(result_of(scoring.approx_error_quantiles))
    assert [row[:2] for row in quantiles] == [
        (run, pct) for run in sorted(errors) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for run, pct, n_matched, error in quantiles:
        min_rank = bisect.bisect_left(errors[run], error) + 1
        max_rank = bisect.bisect_right(errors[run], error)
        tolerance = 0.005 * n_matched + 1
        assert n_matched == len(errors[run]) and min_rank <= max_rank
        assert min_rank - tolerance <= n_matched * pct / 100 <= max_rank + tolerance
