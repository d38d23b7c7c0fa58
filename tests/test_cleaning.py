"""Example-based tests for tag cleaning and deduplication. All tags are synthetic."""

import pytest
from pyspark.sql import functions as F

from photolocus.functions import tags
from photolocus.operators import cleaning, dedup
from photolocus.operators.vocabulary import clean_terms
from photolocus.sources.tables import PHOTO_COLUMNS, Workspace
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

DROPPED = None
# The input, then the expected output of scrub_tags, scrub_blacklisted, clean_tokens and clean_tokens(keep_geo=True).
EXAMPLES = [
    (
        "Paris paris Eiffel-Tower 2009 the",
        *["paris paris eiffeltower 2009 the"] * 2,
        *["paris eiffeltower"] * 2,
    ),
    (
        "geo:lat=50.9 geo:lon=-1.4 iso=200",
        *["geolat509 geolon14 iso200"] * 2,
        "iso",
        "geolat509 geolon",
    ),
    (
        "Café Summer 50mm",
        "caf summer 50mm",
        "caf suer 50",
        "café summer",
        "café summer",
    ),
    (
        "a http://x.org/p https://y.org",
        *["a httpsyorg"] * 2,
        *["httpxorgp httpsyorg"] * 2,
    ),
    ("new_york a\\b", *["newyork a\\b"] * 2, *["new_york ab"] * 2),
    ("rome10.0.0.1[[User:x]] pisa", "rome", "rome", *["romeuserx pisa"] * 2),
    ("madminm", "madminm", DROPPED, "madminm", "madminm"),
    (
        "one\ntwo\rthree\u00a0four",
        *["one two\rthreefour"] * 2,
        *["one two three four"] * 2,
    ),
    ("ΟΔΟΣ x² ８８", " x ", " x ", *["οδος x² ８８"] * 2),
    ("the IMG 42", *["the img 42"] * 2, DROPPED, DROPPED),
    (None, None, DROPPED, DROPPED, DROPPED),
]


@pytest.fixture(scope="module")
def stop_words(spark):
    return spark.createDataFrame([("the",), ("a",)], "word string")


@pytest.fixture(scope="module")
def photos(spark, data_dir):
    return Workspace(spark, data_dir).table("train_photos").select(PHOTO_COLUMNS)


def apply_cleaner(spark, cleaner, texts):
    results = dict(
        cleaner(
            spark.createDataFrame(
                list(enumerate(texts)), "photo_id long, photo_tags string"
            )
        ).collect()
    )
    return [results.get(photo_id) for photo_id in range(len(texts))]


def test_cleaners_produce_expected_output(spark, stop_words):
    texts, *expected = zip(*EXAMPLES, strict=True)
    cleaners = [
        cleaning.scrub_tags,
        cleaning.scrub_blacklisted,
        lambda df: cleaning.clean_tokens(df, stop_words),
        lambda df: cleaning.clean_tokens(df, stop_words, keep_geo=True),
    ]
    assert [
        tuple(apply_cleaner(spark, cleaner, texts)) for cleaner in cleaners
    ] == expected


def test_strips_noise_per_token_or_from_whole_text(spark):
    texts = ["second 30sec london geolat51 sea", "a1 b", " geolat ", "sesecc"]
    assert apply_cleaner(spark, cleaning.strip_noise, texts) == [
        "london",
        DROPPED,
        DROPPED,
        DROPPED,
    ]
    whole_text_results = apply_cleaner(
        spark, lambda df: cleaning.strip_noise(df, per_token=False), texts
    )
    assert whole_text_results == ["ond  london  sea", DROPPED, "  ", DROPPED]


@pytest.mark.parametrize(
    ("text", "decimal", "integer"),
    [
        ("geo:lat=50.9 geo:lon=-1.4", (50.9, -1.4), None),
        ("geolon= -1 geolat=51", (51, -1), (51, -1)),
        ("geolat=51", None, None),
        ("geolat=x geolat=51 geolon=1", None, None),
    ],
)
def test_parses_coordinates_from_first_geotags(spark, text, decimal, integer):
    points = [
        tags.parse_geotag_point(F.lit(text), integers_only)
        for integers_only in (False, True)
    ]
    assert spark.range(1).select(*points).first() == (decimal, integer)


def test_classifies_machine_tags(spark):
    expected_kinds = {
        "geo:lat=5": "geo",
        "geo:lon=-5": None,
        "camera:make=x": "triple",
        "iso=200": "pair",
        "x2=1": None,
    }
    actual = (
        spark.range(1)
        .select(*[tags.machine_tag_kind(F.lit(tag)) for tag in expected_kinds])
        .first()
    )
    assert list(actual) == list(expected_kinds.values())


def test_clean_terms_optionally_keeps_geo_terms(spark):
    terms = spark.createDataFrame(
        [("harbour2009",), ("harbour",), ("30sec",), ("geolat51",)], "term string"
    )
    assert to_sorted_tuples(clean_terms(terms)) == [("harbour",)]
    assert to_sorted_tuples(clean_terms(terms, drop_geo=False)) == [
        ("geolat",),
        ("harbour",),
    ]


def test_cleaning_is_idempotent(photos, stop_words):
    steps = [cleaning.scrub_tags, cleaning.drop_blank_tags, dedup.collapse_bulk_uploads]
    for step in [*steps, lambda df: cleaning.clean_tokens(df, stop_words)]:
        assert_same_rows(step(step(photos)), step(photos))


def test_stop_words_above_inline_limit_give_same_result(
    photos, stop_words, monkeypatch
):
    inline_df = cleaning.clean_tokens(photos, stop_words)
    monkeypatch.setattr(cleaning, "MAX_INLINE_STOP_WORDS", 1)
    assert_same_rows(cleaning.clean_tokens(photos, stop_words), inline_df)


def test_cleaning_runs_once_per_row_without_shuffle_or_python_udf(photos, stop_words):
    for df in (
        cleaning.clean_tokens(photos, stop_words),
        cleaning.scrub_blacklisted(photos),
    ):
        plan = get_physical_plan(df)
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count("lower(") == 1


def test_bulk_upload_dedup_keeps_lowest_id_and_is_null_safe(spark):
    rows = [
        (3, 1.011, 2.0, None, None),
        (2, 1.015, 2.0, None, None),
        (4, 1.011, 2.0, None, ""),
        (5, 1.016, 2.0, None, None),
    ]
    photos = spark.createDataFrame(
        rows,
        "photo_id long, latitude double, longitude double, user_id string, photo_tags string",
    )
    deduplicated_df = dedup.collapse_bulk_uploads(photos).select("photo_id", "latitude")
    assert to_sorted_tuples(deduplicated_df) == [(2, 1.01), (4, 1.01), (5, 1.02)]
