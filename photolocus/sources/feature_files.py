"""Read and write network outputs as text, with one line per image in ``features``, ``scores`` and ``labels``.

Each line is a photo id followed by comma-separated values in ``%.5e`` format. ``labels`` uses ``name:score`` pairs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import run_concurrently
from photolocus.functions.numbers import format_vector_scientific
from photolocus.operators.merging import union_tables
from photolocus.sources.text_files import write_lines

OUTPUTS = ("features", "scores", "labels")

# Field and line delimiters are percent-encoded in ids and class names.
_ESCAPES = {"%": "%25", ",": "%2C", "\n": "%0A", "\r": "%0D"}


def _escape(text: Column) -> Column:
    for char, encoded in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(encoded))
    return text


def _unescape(text: Column) -> Column:
    for char, encoded in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(encoded), F.lit(char))
    return text


def write_feature_files(predictions: DataFrame, output_dir: str) -> None:
    """Write features, scores and labels under ``output_dir``, overwriting existing output."""
    scores = F.split(format_vector_scientific("top_scores"), ",")
    labels = F.zip_with(
        "top_names", scores, lambda name, score: F.concat_ws(":", _escape(name), score)
    )
    columns = dict(
        zip(
            OUTPUTS,
            [
                format_vector_scientific("features"),
                format_vector_scientific("scores"),
                labels,
            ],
            strict=True,
        )
    )

    def write_output(name: str) -> None:
        line = F.concat_ws(
            ",", _escape(F.col("photo_id").cast("string")), columns[name]
        )
        write_lines(predictions.select(line), f"{output_dir}/{name}")

    run_concurrently(
        predictions.sparkSession, *[partial(write_output, name) for name in OUTPUTS]
    )


def read_feature_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each line into ``(image_key, output_name, class_names, line_values)``. Only ``labels`` has class names."""
    lines = union_tables(
        {
            name: spark.read.text(f"{input_dir}/{name}", lineSep="\n")
            for name in OUTPUTS
        },
        "output_name",
    )
    fields = F.regexp_extract_all("value", F.lit(",([^,]+)"), 1)
    class_names = F.transform(
        fields, lambda field: _unescape(F.regexp_replace(field, r":[^:]*\z", ""))
    )
    return lines.select(
        _unescape(F.substring_index("value", ",", 1)).alias("image_key"),
        "output_name",
        F.when(F.col("output_name") == "labels", class_names)
        .otherwise(F.array())
        .alias("class_names"),
        F.transform(
            fields, lambda field: F.substring_index(field, ":", -1).cast("double")
        ).alias("line_values"),
    )
