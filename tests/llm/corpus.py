"""Small test corpora and helpers. All text defined here is synthetic."""

import hashlib
import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import read_table

# Intermediate and output column names that could collide with unrelated input columns.
CONFLICTING_COLUMN_NAMES = (
    "claim digest fingerprint component_id document doc_order text_hash line place size score key_hash host "
    "template length offset rank part code row payload kept"
).split()


def prose(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, "a row without an id"),
    (None, "another row that has no id at all"),
    (9004, "a row that is stored twice"),
    (9004, "a row that is stored twice"),
    (9005, "one id with a first text"),
    (9005, "the same id and something else entirely"),
    (
        -3,
        "ÀÉ İstanbul ΟΔΟΣ e\u0301 naïve 日本語 🙂 it's 12,5\u00a0 %\r\n\x0b<|endoftext|> end  ",
    ),
    (9006, prose(30_000, seed=1)),
    (9007, "x" * 20_000),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def get_sample_dir(scale: str = "sf0.001") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    return [
        tuple(row.values())
        for row in read_table(get_sample_dir(scale), table).select(columns).to_pylist()
    ]


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
