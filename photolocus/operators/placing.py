"""Predict a photo's location from the coordinates of a similar photo.

Each method expects deduplicated training photos with valid coordinates, and test photos with unique ids. It returns
every test row with ``lt_predicted`` and ``lng_predicted`` added, which are null if there is no prediction. No method
reads a test photo's ground truth coordinates.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.execution import run_concurrently
from photolocus.functions.geo import (
    PREDICTION_COLUMN_MAP,
    POINT_COLUMNS,
    PREDICTED_POINT_COLUMNS,
    is_valid_point,
)
from photolocus.operators.cleaning import extract_tag_coordinates
from photolocus.operators.dense_neighbours import find_nearest
from photolocus.operators.joins import Lookup, bucketed_join
from photolocus.operators.locations import count_by_location, snap_to_grid
from photolocus.operators.merging import union_tables
from photolocus.operators.ranking import top_k_per_group
from photolocus.operators.sparse_neighbours import SparseIndex
from photolocus.operators.svd import SvdModel
from photolocus.operators.tfidf import TagSpace


def predict_from_neighbour(
    train: DataFrame,
    test: DataFrame,
    search: Callable[[], DataFrame],
    distance_column: str,
) -> DataFrame:
    """Add the ``neighbour_id`` that ``search`` finds for each photo, along with its distance and coordinates.

    Other ``train`` columns prefixed with ``neighbour_`` are also included. If ``train`` is bucketed by
    ``photo_id``, as stored term counts are, it is not shuffled.
    """
    extra_columns = [
        column for column in train.columns if column.startswith("neighbour_")
    ]
    points = train.select(
        F.col("photo_id").alias("neighbour_id"), *POINT_COLUMNS, *extra_columns
    ).withColumnsRenamed(PREDICTION_COLUMN_MAP)
    neighbours, n_photos = run_concurrently(test.sparkSession, search, test.count)
    matches = neighbours.select(
        "photo_id", "neighbour_id", F.col("distance").alias(distance_column)
    )
    return test.join(
        bucketed_join(matches, points, "neighbour_id", n_photos), "photo_id", "left"
    )


class TagLocationPredictor:
    """Predicts each test photo's location from the training photo with the most similar TF-IDF tag vector."""

    def __init__(self, space: TagSpace):
        self.space = space
        self.index = SparseIndex(space.train_vectors, single_use=True)

    def _place(
        self, search: Callable[[DataFrame], DataFrame], training_idf: bool = False
    ) -> DataFrame:
        queries = self.space.test_vectors(training_idf)
        return predict_from_neighbour(
            self.space.train, self.space.test, lambda: search(queries), "sq_distance"
        )

    def nearest(self) -> DataFrame:
        """Predict using each set's own IDF. An empty training vector outranks any cosine similarity below 0.5."""
        return self._place(self.index.nearest)

    def nearest_sharing(self) -> DataFrame:
        """Predict using the training IDF for both sets. The prediction is null if no training photo shares a term."""
        return self._place(self.index.nearest_sharing, training_idf=True)

    def nearly_nearest(self) -> DataFrame:
        """Predict from an approximate nearest neighbour.

        If the best cosine similarity is 0.5 or more, the match shares a term and has at least 90% of that similarity.
        """
        return self._place(self.index.nearly_nearest)


def predict_by_vectors(
    train: DataFrame, test: DataFrame, train_vectors: DataFrame, test_vectors: DataFrame
) -> DataFrame:
    """Predict from the nearest neighbour by Manhattan distance between dense ``(photo_id, vector)`` rows."""

    def find_neighbours() -> DataFrame:
        candidates, queries = (
            vectors.toDF("id", "vector") for vectors in (train_vectors, test_vectors)
        )
        return find_nearest(candidates, queries).withColumnRenamed("id", "photo_id")

    return predict_from_neighbour(train, test, find_neighbours, "l1_distance")


def predict_by_svd(space: TagSpace, model: SvdModel) -> DataFrame:
    """Project both sets onto the training SVD components and predict from the nearest neighbour in that space."""
    return predict_by_vectors(
        space.train,
        space.test,
        model.project(space.train_matrix),
        model.project(space.test_vectors()),
    )


def predict_by_user(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the user's most frequent grid cell in the training set, adding its photo count as ``n_votes``."""
    cell_counts = count_by_location(
        snap_to_grid(train.filter(F.col("user_id").isNotNull())), by=["user_id"]
    )
    top_cells = top_k_per_group(
        cell_counts, ["user_id"], [F.desc("n_photos"), *POINT_COLUMNS], 1
    ).drop("rank_no")
    top_cells = top_cells.withColumnsRenamed(
        {**PREDICTION_COLUMN_MAP, "n_photos": "n_votes"}
    )
    return Lookup.stored(top_cells, "user_id").join(test, "left")


def predict_most_frequent_cell(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the grid cell with the most training photos for every test photo."""
    top_cell = (
        count_by_location(snap_to_grid(train))
        .orderBy(F.desc("n_photos"), *POINT_COLUMNS)
        .first()
    )
    return test.withColumns(
        {
            name: F.lit(top_cell[axis] if top_cell else None).cast("double")
            for axis, name in PREDICTION_COLUMN_MAP.items()
        }
    )


def predict_by_geo_tags(test: DataFrame) -> DataFrame:
    """Predict the coordinates in a photo's own geo tags, if they are valid."""
    is_valid = is_valid_point("tag_latitude", "tag_longitude")
    prediction_columns = [
        F.when(is_valid, F.col(f"tag_{axis}")).alias(name)
        for axis, name in PREDICTION_COLUMN_MAP.items()
    ]
    return extract_tag_coordinates(test).select(*test.columns, *prediction_columns)


def coalesce_predictions(
    test: DataFrame, methods: Mapping[str, DataFrame]
) -> DataFrame:
    """Select each photo's first non-null prediction in ``methods`` order, and add its ``method_name``."""
    predictions = union_tables(
        {
            name: df.select("photo_id", *PREDICTED_POINT_COLUMNS)
            for name, df in methods.items()
        },
        "method_name",
    )
    priority = F.array_position(F.lit(list(methods)), F.col("method_name"))
    selected = top_k_per_group(
        predictions.filter(F.col("lt_predicted").isNotNull()),
        ["photo_id"],
        [priority],
        1,
    )
    return test.join(selected.drop("rank_no"), "photo_id", "left")
