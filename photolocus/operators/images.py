"""Transformations over a table of encoded images.

Each is a single shuffle-free pass that replaces ``image_bytes`` with its results, so decoded pixels never leave
the task, and each supports streaming. An invalid image gets null results and an ``outcome`` giving the reason.
"""

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photolocus.functions.numbers import format_vector
from photolocus.kernels.networks import Network
from photolocus.kernels.pixels import (
    CANVAS_SIZE,
    crop,
    fill_placement,
    fit_placement,
    from_tensor,
    pad,
    downscale,
    to_tensor,
)
from photolocus.kernels.png import UnknownImageFormatError, decode_png, encode_png

# Decodes image bytes to BGR pixels, raising on failure.
Decoder = Callable[[bytes], np.ndarray]

OUTCOMES = ["missing", "not_image", "broken", "succeeded"]
# Suffixes appended to a photo id to form the record keys for its features, class scores and class names.
FEATURES_SUFFIX = "_avg_pool"
SCORES_SUFFIX = "_fc1000"
CLASSES_SUFFIX = "_fc1000_classes"
# A task flushes its buffered results when their estimated size reaches this threshold.
FLUSH_BYTES = 16 << 20

_CHANNEL_MEANS_SCHEMA = "mean_blue double, mean_green double, mean_red double"


def decode_with_pillow(data: bytes) -> np.ndarray:
    """Decode JPEG and most other formats. Requires Pillow on the executors."""
    from PIL import Image, UnidentifiedImageError

    try:
        return np.asarray(Image.open(io.BytesIO(data)).convert("RGB"))[:, :, ::-1]
    except UnidentifiedImageError as error:
        raise UnknownImageFormatError from error


def _decode(data: bytes | None, decoder: Decoder) -> tuple[str, np.ndarray | None]:
    if not data:
        return "missing", None
    try:
        return "succeeded", decoder(data)
    except UnknownImageFormatError:
        return "not_image", None
    except ImportError:
        raise
    except Exception:
        # A missing decoder dependency fails the job, but corrupt input, which can raise many error types, must not.
        return "broken", None


def map_images(
    images: DataFrame,
    process: Callable[[np.ndarray], tuple],
    result_ddl: str,
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Decode each image and add the values returned by ``process`` as the columns declared in ``result_ddl``."""
    result_schema = StructType.fromDDL(f"outcome string, {result_ddl}")
    row_type = pa.struct(to_arrow_schema(result_schema))
    null_results = (None,) * (len(result_schema) - 1)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("image_bytes")
            rows = []
            n_bytes = 0
            for n_processed, data in enumerate(batch["image_bytes"], start=1):
                outcome, pixels = _decode(data.as_py(), decoder)
                rows.append(
                    (outcome, *(null_results if pixels is None else process(pixels)))
                )
                n_bytes += (
                    0
                    if pixels is None
                    else 4 * max(pixels.size, CANVAS_SIZE * CANVAS_SIZE)
                )
                if n_bytes >= FLUSH_BYTES or n_processed == len(batch):
                    columns = (
                        passthrough.slice(n_processed - len(rows), len(rows)).columns
                        + pa.array(rows, row_type).flatten()
                    )
                    yield pa.record_batch(
                        columns, passthrough.column_names + row_type.names
                    )
                    rows, n_bytes = [], 0

    return images.mapInArrow(
        process_batches,
        StructType(images.drop("image_bytes").schema.fields + result_schema.fields),
    )


def filter_succeeded(results: DataFrame) -> DataFrame:
    """Keep only the images that were decoded successfully."""
    return results.where(F.col("outcome") == "succeeded").drop("outcome")


def count_outcomes(results: DataFrame) -> DataFrame:
    """Return a single row with the counts of succeeded and failed images."""
    return results.selectExpr(
        "count_if(outcome = 'succeeded') AS n_succeeded",
        "count_if(outcome <> 'succeeded') AS n_failed",
    )


def summarise_decoding(images: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Count images, photos, bytes and pixels per outcome, with zeros for outcomes that never occur."""
    with_sizes = images.select(
        "photo_id", "image_bytes", F.length("image_bytes").alias("n_bytes")
    )
    decoded = map_images(
        with_sizes, lambda pixels: (pixels.size // 3,), "n_pixels long", decoder
    )
    totals = decoded.groupBy("outcome").agg(
        F.count("*").alias("n_images"),
        F.count_distinct("photo_id").alias("n_photos"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_pixels").alias("n_pixels"),
    )
    outcomes = images.sparkSession.createDataFrame(pa.table({"outcome": OUTCOMES}))
    return outcomes.join(totals, "outcome", "left").fillna(0)


def _channel_means(pixels: np.ndarray) -> np.ndarray:
    return pixels.sum(axis=0, dtype=np.uint32).sum(axis=0) / (pixels.size // 3)


def fit_images(
    images: DataFrame,
    size: int = CANVAS_SIZE,
    decoder: Decoder = decode_png,
    smooth: bool = True,
) -> DataFrame:
    """Downscale and letterbox each image onto a black square, stored as a PNG. Channel means exclude the padding.

    With ``smooth=False``, pixels are sampled instead of averaged, matching :func:`extract_features` preprocessing.
    """

    def letterbox(pixels: np.ndarray) -> tuple:
        height, width, _ = pixels.shape
        placement = fit_placement(width, height, size)
        resized = downscale(pixels, placement, smooth)
        return (
            width,
            height,
            *placement,
            *_channel_means(resized),
            encode_png(pad(resized, placement, size)),
        )

    layout_ddl = "width int, height int, scaled_width int, scaled_height int, pad_left int, pad_top int"
    return map_images(
        images,
        letterbox,
        f"{layout_ddl}, {_CHANNEL_MEANS_SCHEMA}, image_bytes binary",
        decoder,
    )


def fill_images(
    images: DataFrame, size: int = CANVAS_SIZE, decoder: Decoder = decode_png
) -> DataFrame:
    """Scale and centre-crop each image so that it fills a square, stored as a PNG."""

    def scale_and_crop(pixels: np.ndarray) -> tuple:
        height, width, _ = pixels.shape
        placement = fill_placement(width, height, size)
        cropped = crop(pixels, placement, size)
        return *placement, *_channel_means(cropped), encode_png(cropped)

    layout_ddl = "scaled_width int, scaled_height int, crop_left int, crop_top int"
    return map_images(
        images,
        scale_and_crop,
        f"{layout_ddl}, {_CHANNEL_MEANS_SCHEMA}, image_bytes binary",
        decoder,
    )


def images_to_tensors(
    images: DataFrame,
    channels_first: bool = True,
    decoder: Decoder = decode_png,
    value_bytes: int = 4,
) -> DataFrame:
    """Convert each image to a mean-centred BGR ``tensor`` and its ``shape``.

    Values are little-endian floats of ``value_bytes`` bytes each. The other columns let a consumer validate its
    copy. ``layout_sum`` is a checksum of pixel values weighted by their 1-based position in the tensor, so it
    also detects ordering errors.
    """

    def serialise_tensor(pixels: np.ndarray) -> tuple:
        tensor = to_tensor(pixels, channels_first)
        values = tensor.ravel()
        flat_pixels = (pixels.transpose(2, 0, 1) if channels_first else pixels).ravel()
        stats = (
            values.min(),
            values.max(),
            values @ values / values.size,
            np.arange(1, values.size + 1) @ flat_pixels,
        )
        return (
            *pixels.shape[:2],
            values.size,
            *stats,
            tensor.shape,
            values.astype(f"<f{value_bytes}").tobytes(),
        )

    stats_ddl = (
        "min_value double, max_value double, mean_square double, layout_sum long"
    )
    result_ddl = f"height int, width int, n_values long, {stats_ddl}, shape array<int>, tensor binary"
    return map_images(images, serialise_tensor, result_ddl, decoder)


def restore_pixels(tensors: DataFrame, channels_first: bool = True) -> DataFrame:
    """Replace ``shape`` and ``tensor`` with the image's 8-bit BGR ``pixels``, in row, column, channel order.

    ``first_pixel`` holds the tensor's values for the top-left pixel, and ``mean_square`` covers the whole tensor.
    """
    result_schema = StructType.fromDDL(
        "height int, width int, first_pixel array<double>, mean_square double, pixels binary"
    )
    row_type = pa.struct(to_arrow_schema(result_schema))

    def restore_image(shape: list[int], data: pa.Buffer) -> tuple:
        values = np.frombuffer(data, f"<f{len(data) // math.prod(shape)}").astype(
            float, copy=False
        )
        tensor = (
            values.reshape(shape).transpose(1, 2, 0)
            if channels_first
            else values.reshape(shape)
        )
        pixels = from_tensor(tensor, channels_first=False)
        return (
            *pixels.shape[:2],
            tensor[0, 0].tolist(),
            np.square(values).mean(),
            pixels.tobytes(),
        )

    def restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["shape", "tensor"])
            buffers = (data.as_buffer() for data in batch["tensor"])
            restored = pa.array(
                map(restore_image, batch["shape"].to_pylist(), buffers), row_type
            )
            yield pa.record_batch(
                passthrough.columns + restored.flatten(),
                passthrough.column_names + row_type.names,
            )

    # With a scalar UDF, Spark would keep a copy of every tensor on the heap until its result is returned.
    schema = StructType(
        tensors.drop("shape", "tensor").schema.fields + result_schema.fields
    )
    return tensors.mapInArrow(restore_batches, schema)


def extract_features(
    images: DataFrame,
    network: Network,
    top: int = 5,
    rescale: bool = True,
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Compute each image's pooled ``features``, softmax ``scores`` and ``top`` classes; ties go to the lowest id.

    With ``rescale=False``, images must already be 224x224, and any other size is marked as broken.
    """

    def decode_to_canvas(data: bytes) -> np.ndarray:
        pixels = decoder(data)
        height, width, _ = pixels.shape
        if not rescale and (height, width) != (CANVAS_SIZE, CANVAS_SIZE):
            raise ValueError("the image has not been rescaled")
        placement = fit_placement(width, height)
        return pad(downscale(pixels, placement, smooth=False), placement)

    def classify(canvas: np.ndarray) -> tuple:
        features, logits = network(to_tensor(canvas))
        exp_logits = np.exp(logits - logits.max(initial=-np.inf))
        scores = exp_logits / exp_logits.sum()
        top_indices = np.argsort(-logits, kind="stable")[:top]
        return (
            features,
            scores,
            [network.class_ids[i] for i in top_indices],
            [network.class_names[i] for i in top_indices],
            scores[top_indices],
        )

    classes_ddl = (
        "top_classes array<long>, top_names array<string>, top_scores array<double>"
    )
    return map_images(
        images,
        classify,
        f"features array<double>, scores array<double>, {classes_ddl}",
        decode_to_canvas,
    )


def explode_top_classes(classified: DataFrame) -> DataFrame:
    """Return one row per image and top class, ranked from 1."""
    ranked = F.posexplode(F.arrays_zip("top_classes", "top_names", "top_scores"))
    return classified.select("image_id", "photo_id", ranked).selectExpr(
        "image_id",
        "pos + 1 AS rank_no",
        "photo_id",
        "col.top_classes AS class_id",
        "col.top_names AS class_name",
        "col.top_scores AS score",
    )


def get_photo_vectors(classified: DataFrame) -> DataFrame:
    """Return each photo's ``vector``: the features of its decodable image with the lowest id."""
    return (
        filter_succeeded(classified)
        .groupBy("photo_id")
        .agg(F.min_by("features", "image_id").alias("vector"))
    )


def get_photo_labels(classified: DataFrame) -> DataFrame:
    """Return each photo's ``image_labels``: the top class names of its decodable image with the lowest id."""
    return (
        filter_succeeded(classified)
        .groupBy("photo_id")
        .agg(F.min_by("top_names", "image_id").alias("image_labels"))
    )


def add_labels(photos: DataFrame, labels: DataFrame) -> DataFrame:
    """Append each photo's ``image_labels`` to its tags. A photo without labels keeps its tags, even if null."""
    tags_with_labels = F.concat_ws(
        " ", F.coalesce("photo_tags", F.lit("")), "image_labels"
    )
    tags = F.when(F.size("image_labels") > 0, tags_with_labels).otherwise(
        F.col("photo_tags")
    )
    return (
        photos.join(labels, "photo_id", "left")
        .withColumn("photo_tags", tags)
        .select(photos.columns)
    )


def to_feature_records(classified: DataFrame) -> DataFrame:
    """Return three ``(key, value)`` text records per image: its features, class scores and top class names."""
    column_by_suffix = {
        FEATURES_SUFFIX: "features",
        SCORES_SUFFIX: "scores",
        CLASSES_SUFFIX: "top_names",
    }
    records = [
        F.struct(
            F.concat(F.col("photo_id").cast("string"), F.lit(suffix)).alias("key"),
            format_vector(name).alias("value"),
        )
        for suffix, name in column_by_suffix.items()
    ]
    return classified.select(F.inline(F.array(*records)))
