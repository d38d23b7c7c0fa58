"""Tests for dropping subsumed photos, checked against a brute-force pairwise comparison of tag sets."""

import random

from photolocus.operators.containment import drop_subsumed_photos
from photolocus.plans import cleaning
from tests.support import to_sorted_tuples, read_output_records

SCHEMA = "photo_id long, latitude double, longitude double, user_id string, photo_tags string"


def get_retained_ids(spark, rows: list[tuple]) -> list[int]:
    return [
        row[0]
        for row in to_sorted_tuples(
            drop_subsumed_photos(spark.createDataFrame(rows, SCHEMA))
        )
    ]


def test_drops_subsumed_photos_within_each_group(spark):
    groups = {
        (1.0, 1.0, "u"): [
            "harbour",
            "sea\tharbour",
            "harbour  sea sea",
            "harb",
            "harbour boat",
            None,
            " ",
            "Sea",
        ],
        (1.0, 1.0, "v"): ["harbour"],
        (None, float("nan"), None): [None, "", "\N{NO-BREAK SPACE}"],
        (2.0, 1.0, "u"): ["a b", "b c", "a c", "a c d"],
    }
    rows = [
        (10 * i + j, *key, tags)
        for i, key in enumerate(groups)
        for j, tags in enumerate(groups[key])
    ]
    assert get_retained_ids(spark, rows) == [1, 3, 4, 7, 10, 20, 30, 31, 33]


def test_skewed_group_with_few_tags_matches_brute_force_and_is_idempotent(
    spark, nothing_fits
):
    rng = random.Random(0)
    user_tags = [
        (rng.choice("uuuv"), set(rng.choices("abcdefghijklmn", k=rng.randrange(6))))
        for _ in range(700)
    ]
    rows = [
        (i, 0.0, 0.0, user, " ".join(tags)) for i, (user, tags) in enumerate(user_tags)
    ]
    expected = [
        i
        for i, (user, tags) in enumerate(user_tags)
        if (user, tags) not in user_tags[:i]
        and not any(
            user == other_user and tags < other_tags
            for other_user, other_tags in user_tags
        )
    ]
    assert (
        get_retained_ids(spark, rows)
        == expected
        == get_retained_ids(spark, [rows[i] for i in expected])
    )


def test_job_writes_photos_and_counts(result_of, outputs_of):
    n_before, n_after = (
        len(result_of(job))
        for job in (cleaning.dedup_bulk_uploads, cleaning.drop_covered_photos)
    )
    output_dir = outputs_of(cleaning.drop_covered_photos)
    assert len(read_output_records(output_dir / "photos")) == n_after < n_before
    assert read_output_records(output_dir / "counts") == [
        {"n_before": str(n_before), "n_after": str(n_after)}
    ]
