"""Example-based tests for location prediction. Test photos omit coordinates to prevent target leakage."""

import pytest

from photolocus.execution import run_concurrently
from photolocus.operators import placing
from photolocus.operators.regions import RegionModel
from photolocus.operators.tfidf import TagSpace, tfidf
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (1, 48.861, 2.29, "ann", "paris tower", "france"),
        (2, 48.862, 2.29, None, "paris louvre", "france"),
        (3, 51.5, -0.08, "bob", "london tower thames", "england"),
        (4, 0.0, 0.0, "bob", "zzzz", "nowhere"),
    ]
    schema = "photo_id long, latitude double, longitude double, user_id string, photo_tags string, country string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def held_out(spark):
    rows = [
        (101, "ann", "paris tower"),
        (102, None, "thames boat cruise night lights"),
        (103, None, None),
        (104, "bob", "paris2009 geo:lat=95 geo:lon=2"),
        (105, "bob", "geo:lat=5.5 geo:lon=2"),
    ]
    return spark.createDataFrame(
        rows, "photo_id long, user_id string, photo_tags string"
    )


@pytest.fixture(scope="module")
def space(train, held_out) -> TagSpace:
    return TagSpace.fit(train, held_out)


@pytest.fixture(scope="module")
def by_tags(spark, space) -> list:
    predictor = placing.TagLocationPredictor(space)
    predictor.index.build()
    return run_concurrently(spark, predictor.nearest, predictor.nearest_sharing)


def test_tfidf_uses_only_cleaned_test_vocabulary(train, space):
    assert (
        " ".join(term for (term,) in to_sorted_tuples(space.vocabulary))
        == "boat cruise lights night paris thames tower"
    )
    weights = to_sorted_tuples(
        tfidf(train, space.vocabulary).select("photo_id", "term", "weight")
    )
    assert [row[:2] for row in weights] == [
        (1, "paris"),
        (1, "tower"),
        (2, "paris"),
        (3, "thames"),
        (3, "tower"),
    ]
    assert [row[2] for row in weights] == pytest.approx(
        [0.707107, 0.707107, 1, 0.785288, 0.619130], abs=1e-6
    )


def test_zero_training_vector_outranks_weak_match_unless_shared_term_is_required(
    by_tags,
):
    nearest, nearest_sharing = (
        to_sorted_tuples(df.select("photo_id", "neighbour_id", "sq_distance"))
        for df in by_tags
    )
    assert nearest == [(101, 1, 0), (102, 4, 1), (103, 4, 0), (104, 4, 0), (105, 4, 0)]
    assert [neighbour_id for _, neighbour_id, _ in nearest_sharing] == [
        1,
        3,
        None,
        None,
        None,
    ]


def test_coalesce_predictions_uses_first_available_prediction(train, held_out, by_tags):
    predictions_by_method = {
        "geo_tags": placing.predict_by_geo_tags(held_out),
        "shared_tags": by_tags[1],
        "uploader": placing.predict_by_user(train, held_out),
        "busiest": placing.predict_most_frequent_cell(train, held_out),
    }
    assert to_sorted_tuples(
        placing.coalesce_predictions(held_out, predictions_by_method).select(
            "photo_id", "method_name", "lt_predicted"
        )
    ) == [
        (101, "shared_tags", 48.861),
        (102, "shared_tags", 51.5),
        (103, "busiest", 48.86),
        (104, "uploader", 0),
        (105, "geo_tags", 5.5),
    ]


def test_photo_without_known_terms_is_assigned_first_region_or_null(
    spark, train, held_out
):
    model = RegionModel.fit(train, train.dropDuplicates(["country"]), "country")
    joint_df, per_photo_df = run_concurrently(
        spark, lambda: model.place(held_out), lambda: model.place_singly(held_out)
    )
    assert [
        row[1] for row in to_sorted_tuples(joint_df.select("photo_id", "country"))
    ] == ["france", *["england"] * 4]
    assert [
        row[1] for row in to_sorted_tuples(per_photo_df.select("photo_id", "country"))
    ] == ["france", "england", *[None] * 3]
