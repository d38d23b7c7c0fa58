"""Jobs that build, persist and reuse the tag index and the SVD model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import checkpoint, run_concurrently
from photolocus.functions.geo import PREDICTED_POINT_COLUMNS
from photolocus.operators.dedup import keep_last
from photolocus.operators.merging import join_latest_records, union_tables
from photolocus.operators.projection import TagProjection
from photolocus.operators.tag_index import TagIndex
from photolocus.plans.placing import SVD_COMPONENTS
from photolocus.plans.text import build_tag_space
from photolocus.sources.csv_files import write_csv
from photolocus.sources.tables import Workspace


def get_latest_records(photos: DataFrame) -> DataFrame:
    """Deduplicate photos, keeping the highest ``record_no``. Without that column, assume duplicates are identical."""
    return (
        keep_last(photos, ["photo_id"], ["record_no"])
        if "record_no" in photos.columns
        else photos.distinct()
    )


def place_from_index(index_path: str, photos: DataFrame, out: str) -> DataFrame:
    """Predict locations from a stored index and write ``predictions`` as CSV under ``out``. Photo ids must be unique."""
    predictions = checkpoint(
        TagIndex.load(photos.sparkSession, index_path).place(photos)
    )
    write_csv(predictions, f"{out}/predictions")
    return predictions.select(
        "photo_id", "neighbour_id", "sq_distance", *PREDICTED_POINT_COLUMNS
    )


def refresh_index(
    index_path: str, coordinates: DataFrame, metadata: DataFrame
) -> TagIndex:
    """Upsert the latest tags and training coordinates into a stored index, for photos that have both."""
    updates = join_latest_records(
        coordinates.filter("test_set = 0"),
        metadata.select("photo_id", "photo_tags", "record_no"),
    )
    return TagIndex.load(metadata.sparkSession, index_path).refresh(updates)


def fit_and_save_svd(
    data: Workspace, model_path: str, k: int = SVD_COMPONENTS
) -> TagProjection:
    """Fit and save an SVD model of the training photos' tags over the cleaned test vocabulary."""
    model = TagProjection.fit(build_tag_space(data), k)
    model.save(model_path)
    return model


def project_from_model(model_path: str, photos: DataFrame, out: str) -> DataFrame:
    """Project photos with a stored SVD and write ``vectors`` as Parquet under ``out``. Photo ids must be unique."""
    vectors = TagProjection.load(photos.sparkSession, model_path).project(photos)
    vectors.write.parquet(f"{out}/vectors", "overwrite")
    return photos.sparkSession.read.schema(vectors.schema).parquet(f"{out}/vectors")


def _apply_per_side(
    transform: Callable[[DataFrame, str], DataFrame],
    splits: dict[str, DataFrame],
    out: str,
) -> DataFrame:
    tasks = [
        partial(transform, photos, f"{out}/{split}") for split, photos in splits.items()
    ]
    return union_tables(
        dict(
            zip(
                splits,
                run_concurrently(splits["delivery"].sparkSession, *tasks),
                strict=True,
            )
        ),
        "side",
    )


def place_from_stored_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the training photos' tags once, then predict locations for the test photos and the incoming batch.

    Writes the ``index``, and the ``test`` and ``delivery`` photos with their predictions.
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("place_from_stored_index")
    TagIndex.build(data.table("train_photos"), f"{out}/index")
    splits = {
        "test": data.table("test_photos"),
        "delivery": get_latest_records(data.table("photo_metadata")),
    }
    return _apply_per_side(partial(place_from_index, f"{out}/index"), splits, out)


def refresh_stored_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the tag ``index``, upsert the late-arriving batch, and reload the indexed documents."""
    data = Workspace(spark, data_dir, output_dir)
    index_path = f"{data.folder('refresh_stored_index')}/index"
    TagIndex.build(data.table("train_photos"), index_path)
    refresh_index(index_path, data.table("photo_coords"), data.table("photo_metadata"))
    return TagIndex.load(spark, index_path).vectors()


def project_with_stored_svd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a 20-component SVD of the tags once, then project the training photos and the incoming batch.

    Writes the ``model``, and the ``train`` and ``delivery`` vectors.
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("project_with_stored_svd")
    fit_and_save_svd(data, f"{out}/model")
    train = data.located_photos("photo_tags").filter("photo_tags IS NOT NULL")
    splits = {
        "train": train,
        "delivery": get_latest_records(data.table("photo_metadata")),
    }
    return _apply_per_side(partial(project_from_model, f"{out}/model"), splits, out)
