"""Read and write image datasets as DataFrames with a ``photo_id`` and encoded ``image_bytes``."""

import struct

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import ensure_min_partitions
from photolocus.kernels.png import UnknownImageFormatError
from photolocus.operators.joins import Lookup
from photolocus.sources.sequence_files import read_sequence_files, write_sequence_files

OUTPUT_FORMATS = ("parquet", "sequence")
INPUT_FORMATS = (*OUTPUT_FORMATS, "files")

# Hex-encoded magic bytes for PNG, JPEG, GIF, BMP and TIFF.
_MAGIC_BYTES_PATTERN = "^(89504E470D0A1A0A|FFD8FF|47494638|424D|49492A00|4D4D002A)"
# Header for JVM-decoded pixels: height, width and channels. On failure, height holds one of the error codes below.
_SHAPE_STRUCT_FORMAT = ">iii"
_BROKEN, _NOT_AN_IMAGE = -1, -2


def read_images(
    spark: SparkSession, paths: str | list[str], input_format: str = "parquet"
) -> DataFrame:
    """Read images from Parquet, SequenceFiles keyed by photo id, or directories of files named by photo id.

    With the ``files`` format, the JVM has already decoded the bytes to pixels. Read them with :func:`unpack_pixels`.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if input_format == "parquet":
        return ensure_min_partitions(spark.read.parquet(*paths))
    if input_format == "sequence":
        return ensure_min_partitions(
            read_sequence_files(spark, paths).toDF("photo_id", "image_bytes")
        )
    if input_format == "files":
        return _read_image_files(spark, paths)
    raise ValueError(
        f"The image format must be one of {INPUT_FORMATS}, not {input_format!r}"
    )


def write_images(images: DataFrame, path: str, output_format: str = "sequence") -> None:
    """Write images as SequenceFiles keyed by photo id, or as Parquet with all columns."""
    if output_format == "sequence":
        write_sequence_files(images.select("photo_id", "image_bytes"), path)
    elif output_format == "parquet":
        images.write.parquet(path, "overwrite")
    else:
        raise ValueError(
            f"The image format must be one of {OUTPUT_FORMATS}, not {output_format!r}"
        )


def unpack_pixels(data: bytes) -> np.ndarray:
    """Unpack JVM-decoded pixels into an array, raising the same errors as decoding the original file would."""
    height, width, n_channels = struct.unpack_from(_SHAPE_STRUCT_FORMAT, data)
    if height == _NOT_AN_IMAGE:
        raise UnknownImageFormatError
    if height == _BROKEN:
        raise ValueError("the image is damaged")
    pixels = np.frombuffer(
        data, np.uint8, offset=struct.calcsize(_SHAPE_STRUCT_FORMAT)
    ).reshape(height, width, n_channels)
    return np.broadcast_to(pixels[:, :, :3], (height, width, 3))


def _encode_int32(number: Column) -> Column:
    return F.unhex(F.format_string("%08x", number))


def _read_image_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Decode JPEG and other supported image formats in the JVM. Spark skips empty files."""

    def scan(file_format: str) -> DataFrame:
        files = spark.read.format(file_format).load(paths, recursiveFileLookup=True)
        return files.select("*", F.input_file_name().alias("uri"))

    non_images = scan("binaryFile").filter(
        ~F.hex(F.substring("content", 1, 8)).rlike(_MAGIC_BYTES_PATTERN)
    )
    failures = Lookup.stored(
        non_images.select("uri", F.lit(_NOT_AN_IMAGE).alias("failure")), "uri"
    )
    height = F.when(
        F.col("image.height") < 0, F.coalesce("failure", F.lit(_BROKEN))
    ).otherwise(F.col("image.height"))
    shape_header = map(
        _encode_int32, [height, F.col("image.width"), F.col("image.nChannels")]
    )
    return failures.join(scan("image"), "left").select(
        F.regexp_extract("image.origin", r"([^/.]*)[^/]*\z", 1).alias("photo_id"),
        F.concat(*shape_header, "image.data").alias("image_bytes"),
    )
