"""Schemas and readers for the Parquet input tables, and output directories for the jobs."""

import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import get_shared_dir
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point

_POINT_SCHEMA = "latitude double, longitude double"
METADATA_SCHEMA = (
    "accuracy int, user_id string, photo_link string, photo_tags string, date_taken string, "
    "date_uploaded timestamp_ntz, view_count long, license_id int"
)
SCHEMAS = {
    "train_photos": f"photo_id long, {_POINT_SCHEMA}, {METADATA_SCHEMA}, shard int",
    "test_photos": f"photo_id long, {_POINT_SCHEMA}, {METADATA_SCHEMA}, test_set int",
    "photo_metadata": f"photo_id long, {METADATA_SCHEMA}, shard int, record_no long",
    "photo_coords": f"photo_id long, {_POINT_SCHEMA}, test_set int, record_no long",
    "run_predictions": (
        "line_id long, run_name string, photo_id long, lt_predicted double, lng_predicted double, est_error double"
    ),
    "metadata_files": "file_id long, file_name string, charset_name string, has_header boolean, file_bytes binary",
    "text_lines": "line_id long, file_name string, file_kind string, line_text string",
    "photo_images": "image_id long, photo_id long, image_bytes binary",
    "map_centroids": f"cluster_id long, {_POINT_SCHEMA}",
    "stop_words": "word string",
    "net_filters": "filter_id long, bias float, weights array<float>",
    "net_classes": "class_id long, class_name string, bias float, weights array<float>",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

PHOTO_TABLES = ["train_photos", "test_photos", "photo_metadata"]
# Photo columns retained after dropping the metadata that no job uses.
PHOTO_DETAIL_COLUMNS = ["user_id", "photo_link", "photo_tags", "date_taken"]
PHOTO_COLUMNS = ["photo_id", *POINT_COLUMNS, *PHOTO_DETAIL_COLUMNS]


@dataclass(frozen=True)
class Workspace:
    """A directory of input tables and an optional root directory for job outputs."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def training_photos(self, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of each distinct training photo. Rows sharing an id are duplicates."""
        return self.table("train_photos").select("photo_id", *columns).distinct()

    def located_rows(self, *columns: str) -> DataFrame:
        """Return the id, coordinates and ``columns`` of training rows with valid coordinates, including duplicates."""
        return (
            self.table("train_photos")
            .select("photo_id", *POINT_COLUMNS, *columns)
            .filter(is_valid_point())
        )

    def located_photos(self, *columns: str) -> DataFrame:
        """Return the id, coordinates and ``columns`` of each distinct training photo with valid coordinates."""
        return self.located_rows(*columns).distinct()

    def folder(self, job_name: str) -> str:
        """Return the job's output directory. Defaults to a path in the shared directory per application and dataset."""
        if self.output_dir is not None:
            return f"{self.output_dir}/{job_name}"
        run_id = f"{self.spark.sparkContext.applicationId}-{zlib.crc32(str(self.data_dir).encode()):08x}"
        return f"{get_shared_dir(self.spark)}/photolocus/{run_id}/{job_name}"

    def resumable_folder(self, job_name: str) -> str:
        """Return the state directory for a resumable job. Without ``output_dir``, each run starts from scratch."""
        return (
            self.folder(job_name)
            if self.output_dir is not None
            else f"{self.folder(job_name)}/{uuid.uuid4().hex}"
        )
