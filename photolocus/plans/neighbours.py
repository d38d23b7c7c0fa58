"""Nearest-neighbour searches over tag vectors and dense vectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.functions.geo import PREDICTED_POINT_COLUMNS
from photolocus.functions.numbers import is_finite_vector
from photolocus.operators.dense_neighbours import nearest_other
from photolocus.operators.neighbour_graph import nearly_nearest_other
from photolocus.operators.placing import TagLocationPredictor
from photolocus.operators.skip_index import MANHATTAN
from photolocus.operators.sparse_neighbours import SparseIndex
from photolocus.plans.text import build_tag_space
from photolocus.sources.tables import Workspace

EMBEDDING_DIM = 64


def knn_tags_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two training photos nearest to each test photo by Euclidean distance between tag vectors."""
    space = build_tag_space(Workspace(spark, data_dir))
    neighbours = SparseIndex(space.train_vectors, k=2, single_use=True).nearest(
        space.test_vectors()
    )
    return neighbours.withColumnRenamed("distance", "sq_distance")


def knn_tags_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the training photo nearest to each test photo by Manhattan distance between tag vectors."""
    space = build_tag_space(Workspace(spark, data_dir))
    neighbours = SparseIndex(
        space.train_vectors, metric=MANHATTAN, single_use=True
    ).nearest(space.test_vectors())
    return space.test.join(neighbours, "photo_id", "left").selectExpr(
        "photo_id", "neighbour_id", "distance AS l1_distance"
    )


def approx_tag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test photo's approximate nearest training photo, at a lower cost than exact search."""
    predictions = TagLocationPredictor(
        build_tag_space(Workspace(spark, data_dir))
    ).nearly_nearest()
    return predictions.selectExpr(
        "photo_id",
        "neighbour_id",
        "1 - sq_distance / 2 AS cosine",
        *PREDICTED_POINT_COLUMNS
    )


def _find_nearest_embeddings(
    data: Workspace, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    valid = data.table("embeddings").filter(
        (F.size("embedding") == EMBEDDING_DIM) & is_finite_vector("embedding")
    )
    vectors = valid.selectExpr("vec_id AS id", "embedding AS vector")
    return search_fn(vectors).toDF("vec_id", "neighbour_id", "l1_distance")


def knn_dense_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each valid embedding's exact nearest neighbour by Manhattan distance, excluding self-matches."""
    return _find_nearest_embeddings(Workspace(spark, data_dir), nearest_other)


def approx_dense_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a neighbour within 1.1 times the nearest distance for 90% of embeddings, using few candidate pairs."""
    return _find_nearest_embeddings(Workspace(spark, data_dir), nearly_nearest_other)
