"""CSV I/O that round-trips losslessly, including tags that contain quotes, line breaks and whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column headers expected by external tools.
EXCHANGE_HEADERS = {
    "photo_id": "photoID",
    "user_id": "userID",
    "photo_link": "photoLink",
    "photo_tags": "photoTags",
    "date_taken": "DateTaken",
}

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Read with a null marker that never occurs in the data, to distinguish quoted empty strings from nulls.
_UNUSED_NULL_MARKER = (
    "\N{OBJECT REPLACEMENT CHARACTER}null\N{OBJECT REPLACEMENT CHARACTER}"
)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    separator: str = ",",
    mode: str = "overwrite",
) -> None:
    """Write UTF-8 CSV with a header, optionally partitioned by the ``partition_by`` columns."""
    writer = df.write.mode(mode).options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.partitionBy(*partition_by).csv(
        path, sep=separator, header=True, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    header: bool = True,
    encoding: str = "UTF-8",
    separator: str = ",",
    line_end: str | None = "\n",
) -> DataFrame:
    """Read ``*.csv`` files, matching columns by position. ``line_end=None`` detects line endings per file."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(
        paths,
        sep=separator,
        encoding=encoding,
        header=header,
        lineSep=line_end,
        pathGlobFilter="*.csv",
    )


def write_and_reload_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV and read it back, so that downstream actions do not recompute it."""
    write_csv(df, path, partition_by)
    return read_csv(df.sparkSession, path, df.schema).select(df.columns)


def with_exchange_headers(df: DataFrame) -> DataFrame:
    """Rename the photo columns to the headers expected by external tools."""
    return df.withColumnsRenamed(EXCHANGE_HEADERS)
