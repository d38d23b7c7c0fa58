"""Jobs for image resizing, model inference and location prediction from image features."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import cached, checkpoint, run_concurrently
from photolocus.functions.geo import KM_DECIMALS, PREDICTED_POINT_COLUMNS
from photolocus.functions.numbers import is_finite_vector, format_vector_scientific
from photolocus.kernels.networks import Network
from photolocus.kernels.png import decode_png
from photolocus.operators import images
from photolocus.operators.placing import predict_by_vectors
from photolocus.operators.scoring import with_error_km
from photolocus.sources.csv_files import write_csv
from photolocus.sources.feature_files import read_feature_files, write_feature_files
from photolocus.sources.images import read_images, unpack_pixels, write_images
from photolocus.sources.models import load_tile_network
from photolocus.sources.sequence_files import read_sequence_files, write_sequence_files
from photolocus.sources.tables import Workspace
from photolocus.sources.text_files import write_lines

N_EXPORTED_LABELS = 10

# By default, the Parquet writer buffers 100 tensors before checking their size, and a reader buffers thousands.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.row.count.limit": "8",
    "parquet.enable.dictionary": "false",
    # The writer holds row group metadata in memory until the file is closed, including min/max values by default.
    "parquet.column.statistics.enabled#tensor": "false",
    "maxRecordsPerFile": "4096",
}


def _read_downloaded_images(data: Workspace) -> DataFrame:
    return read_images(data.spark, data.path("photo_images"))


def load_network(data: Workspace) -> Network:
    """Load the network from the workspace's weight tables."""
    return load_tile_network(data.table("net_filters"), data.table("net_classes"))


def _read_collection(
    spark: SparkSession,
    paths: str | list[str],
    input_format: str,
    decoder: images.Decoder,
) -> tuple[DataFrame, images.Decoder]:
    """Return the images at ``paths`` and the decoder for their input format."""
    return read_images(spark, paths, input_format), (
        unpack_pixels if input_format == "files" else decoder
    )


def _write_results(
    results: DataFrame, out: str, write_fn: Callable[[DataFrame], None]
) -> DataFrame:
    """Write the successful rows and outcome ``counts``, and return the successful rows without image bytes.

    The results are computed once, and only ``write_fn`` writes out the image bytes.
    """

    def summarise() -> DataFrame:
        summaries = checkpoint(results.drop("image_bytes"))
        write_csv(images.count_outcomes(summaries), f"{out}/counts")
        return images.filter_succeeded(summaries)

    with cached(results):
        return run_concurrently(
            results.sparkSession,
            summarise,
            lambda: write_fn(images.filter_succeeded(results)),
        )[0]


def resize_collection(
    spark: SparkSession,
    paths: str | list[str],
    out: str,
    input_format: str = "parquet",
    output_format: str = "sequence",
    fill: bool = False,
    decoder: images.Decoder = decode_png,
) -> DataFrame:
    """Resize the images at ``paths`` to 224x224 by padding, or by cropping if ``fill`` is set.

    Writes the resized images to ``pictures`` and the success and failure totals to ``counts``.
    """
    resize = images.fill_images if fill else images.fit_images
    source_images, decoder = _read_collection(spark, paths, input_format, decoder)
    resized = resize(source_images, decoder=decoder)
    return _write_results(
        resized,
        out,
        lambda succeeded: write_images(succeeded, f"{out}/pictures", output_format),
    )


def classify_collection(
    spark: SparkSession,
    paths: str | list[str],
    out: str,
    network: Network,
    input_format: str = "parquet",
    rescale: bool = True,
    decoder: images.Decoder = decode_png,
) -> DataFrame:
    """Run inference on the images at ``paths``. Disable ``rescale`` for images that are already 224x224.

    Writes three text records per image to the ``features`` SequenceFiles, plus the outcome ``counts``.
    """
    source_images, decoder = _read_collection(spark, paths, input_format, decoder)
    classified = images.extract_features(
        source_images, network, rescale=rescale, decoder=decoder
    )
    return _write_results(
        classified,
        out,
        lambda succeeded: write_sequence_files(
            images.to_feature_records(succeeded), f"{out}/features"
        ),
    )


def export_collection(
    spark: SparkSession,
    paths: str | list[str],
    out: str,
    network: Network,
    input_format: str = "parquet",
    rescale: bool = True,
    decoder: images.Decoder = decode_png,
) -> DataFrame:
    """Like :func:`classify_collection`, but write ``features``, ``scores`` and the top 10 ``labels`` as text files."""
    source_images, decoder = _read_collection(spark, paths, input_format, decoder)
    classified = images.extract_features(
        source_images, network, N_EXPORTED_LABELS, rescale, decoder
    )
    classified = checkpoint(images.filter_succeeded(classified))
    write_feature_files(classified, out)
    return classified


def rescale_and_export(
    spark: SparkSession,
    paths: str | list[str],
    out: str,
    network: Network,
    input_format: str = "sequence",
    decoder: images.Decoder = decode_png,
) -> DataFrame:
    """Resize and classify images, export the results, and return the exported lines read back from storage.

    Writes the 224x224 ``pictures`` as SequenceFiles and the outcome ``counts``, then derives the ``features``,
    ``scores`` and ``labels`` text outputs from the stored images. A rerun overwrites all outputs.
    """
    source_images, decoder = _read_collection(spark, paths, input_format, decoder)
    resized = images.fit_images(source_images, decoder=decoder, smooth=False)
    _write_results(
        resized, out, lambda succeeded: write_images(succeeded, f"{out}/pictures")
    )
    export_collection(spark, f"{out}/pictures", out, network, "sequence", rescale=False)
    return read_feature_files(spark, out)


def label_photos(data: Workspace, out: str) -> DataFrame:
    """Return ``image_labels`` for each photo with a valid image and write the outcome ``counts``."""
    classified = images.extract_features(
        _read_downloaded_images(data), load_network(data)
    )
    classified = checkpoint(
        classified.select("image_id", "photo_id", "outcome", "top_names")
    )
    write_csv(images.count_outcomes(classified), f"{out}/counts")
    return images.get_photo_labels(classified)


def rescale_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downscale and pad each downloaded image to 224x224, and write ``pictures`` and ``counts``."""
    data = Workspace(spark, data_dir, output_dir)
    return resize_collection(
        spark, data.path("photo_images"), data.folder("rescale_images")
    )


def crop_images_to_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale and centre-crop each downloaded image to 224x224, and write ``pictures`` and ``counts``."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("crop_images_to_fill")
    return resize_collection(
        spark, data.path("photo_images"), out, output_format="parquet", fill=True
    )


def extract_image_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each image's pooled features and top 5 classes with the supplied network, and write ``features``."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("extract_image_features")
    return classify_collection(
        spark, data.path("photo_images"), out, load_network(data)
    ).drop("scores", "top_names")


def export_image_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each image's top 10 classes and write ``features``, ``scores`` and ``labels`` as text."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("export_image_labels")
    return images.explode_top_classes(
        export_collection(spark, data.path("photo_images"), out, load_network(data))
    )


def _write_tensors(
    data: Workspace, job: str, channels_first: bool, value_bytes: int = 4
) -> DataFrame:
    path = f"{data.folder(job)}/tensors"
    tensors = images.filter_succeeded(
        images.images_to_tensors(
            _read_downloaded_images(data), channels_first, value_bytes=value_bytes
        )
    )
    tensors.write.options(**_LARGE_VALUE_PARQUET_OPTIONS).parquet(
        path, "overwrite", compression="zstd"
    )
    return data.spark.read.schema(tensors.schema).parquet(path)


def image_tensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write images as mean-centred, channels-first ``tensors`` and return a verification summary for each."""
    data = Workspace(spark, data_dir, output_dir)
    return _write_tensors(data, "image_tensors", channels_first=True).drop(
        "shape", "tensor"
    )


def channels_last_tensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write images as mean-centred ``tensors`` in HWC layout for channels-last networks."""
    data = Workspace(spark, data_dir, output_dir)
    return _write_tensors(data, "channels_last_tensors", channels_first=False).drop(
        "shape", "tensor"
    )


def restore_images_from_tensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write double-precision, channels-last ``tensors`` and return SHA-256 hashes of the pixels restored from them."""
    data = Workspace(spark, data_dir, output_dir)
    tensors = _write_tensors(
        data, "restore_images_from_tensors", channels_first=False, value_bytes=8
    )
    restored = images.restore_pixels(
        tensors.select("image_id", "photo_id", "shape", "tensor"), channels_first=False
    )
    return restored.withColumn("restored_sha256", F.sha2("pixels", 256)).drop("pixels")


def image_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole image collection, and count successes and failures by cause."""
    return images.summarise_decoding(
        _read_downloaded_images(Workspace(spark, data_dir))
    )


def pack_image_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack downloaded images into the ``images`` SequenceFiles and return a checksum of each record read back."""
    data = Workspace(spark, data_dir, output_dir)
    path = f"{data.folder('pack_image_files')}/images"
    write_images(data.table("photo_images").filter("image_bytes IS NOT NULL"), path)
    packed = read_sequence_files(spark, [path])
    return packed.selectExpr(
        "key AS image_key",
        "bigint(length(value)) AS n_bytes",
        "sha2(value, 256) AS sha256",
    )


def export_records(spark: SparkSession, folders: list[str], out: str) -> DataFrame:
    """Export text records from the SequenceFiles in ``folders`` to ``lines``, formatted as ``key, value``."""
    records = read_sequence_files(spark, folders, "string")
    lines = checkpoint(
        records.selectExpr("key AS record_key", "concat(key, ', ', value) AS line_text")
    )
    write_lines(lines.select("line_text"), f"{out}/lines")
    return lines


def feature_records_to_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write embeddings as text records to the ``features`` SequenceFiles, then export them as plain-text ``lines``."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("feature_records_to_text")
    records = (
        data.table("embeddings")
        .filter(is_finite_vector("embedding"))
        .select(
            F.concat(
                F.col("vec_id").cast("string"), F.lit(images.FEATURES_SUFFIX)
            ).alias("key"),
            format_vector_scientific("embedding").alias("value"),
        )
    )
    write_sequence_files(records, f"{out}/features")
    return export_records(spark, [f"{out}/features"], out)


def place_by_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the location of each test photo with an image from its nearest training photo in feature space."""
    data = Workspace(spark, data_dir)
    features = images.extract_features(
        _read_downloaded_images(data), load_tile_network(data.table("net_filters"))
    )
    vectors = checkpoint(images.get_photo_vectors(features))
    train = checkpoint(data.located_photos().join(vectors, "photo_id"))
    test = data.table("test_photos").join(vectors, "photo_id")
    predictions = predict_by_vectors(
        train, test, train.select(vectors.columns), test.select(vectors.columns)
    )
    return with_error_km(predictions, KM_DECIMALS).select(
        "photo_id", "neighbour_id", "l1_distance", *PREDICTED_POINT_COLUMNS, "error_km"
    )
