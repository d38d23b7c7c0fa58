"""Tests for running medians under inserts and retractions, checked against a full recomputation after each batch."""

import random
from statistics import median

from pyspark.sql import functions as F

from photolocus.operators import running_medians
from photolocus.operators.running_medians import RunningMedians
from photolocus.sources import versioned
from tests.support import to_sorted_tuples

SCHEMA = "team string, item long, score double"


def open_state(spark, state_dir) -> RunningMedians:
    return RunningMedians(
        spark,
        str(state_dir),
        SCHEMA,
        {"n_rows": F.lit(True), "n_small": F.col("score") <= 1},
    )


def update_and_summarize(
    spark, state_dir, rows: list[tuple], version: int
) -> list[tuple]:
    state = open_state(spark, state_dir)
    return to_sorted_tuples(
        state.summary(
            state.update(spark.createDataFrame(rows, SCHEMA), version), "median"
        )
    )


def test_upserts_retract_old_values_across_batches_replays_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 2)
    rng = random.Random(1)
    scores_by_team = {team: {} for team in "abc"}
    for version in range(4):
        samplers = {
            "a": lambda: rng.choice(
                [None, 0.0, -rng.random(), 10 ** rng.uniform(-9, 4)]
            ),
            "b": lambda: rng.choice([1.0, 1.0, 1.0001, 1.0002]),
            "c": lambda: None,
        }
        rows = [
            (team, item, sample_score())
            for team, sample_score in samplers.items()
            for item in rng.sample(range(60), 30 + version)
        ]
        for team, item, score in rows:
            scores_by_team[team][item] = score
        expected = []
        for team, scores in scores_by_team.items():
            values = [score for score in scores.values() if score is not None]
            expected.append(
                (
                    team,
                    len(scores),
                    sum(value <= 1 for value in values),
                    median(values or [None]),
                )
            )
        for _ in range(1 + (version == 2)):
            assert update_and_summarize(spark, tmp_path, rows, version) == expected


def test_only_median_buckets_are_sorted(spark, tmp_path, monkeypatch, nothing_fits):
    sorted_row_counts = []
    original_number_within = running_medians.number_within

    def spy_number_within(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_number_within(df, *args, **kwargs)

    monkeypatch.setattr(running_medians, "number_within", spy_number_within)
    assert update_and_summarize(
        spark, tmp_path, [("a", i, i / 8) for i in range(4001)], 0
    ) == [("a", 4001, 9, 250)]
    # After inserting one value and increasing the upper half, the two middle values are 250 and 9,000.
    assert update_and_summarize(
        spark, tmp_path, [("a", i, 6999.0 + i) for i in range(2001, 4002)], 1
    ) == [("a", 4002, 9, 4625)]
    assert max(sorted_row_counts) < 50
