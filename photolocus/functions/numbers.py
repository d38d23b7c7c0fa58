"""Rounding, strict parsing and formatting of numbers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from photolocus.kernels.arrays import split_by_cost

ColumnOrName = Column | str

# Number formats accepted in the input files.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?[0-9]+)?"

# Distances are ranked at this precision, so that floating-point summation order cannot break a tie.
DISTANCE_DECIMALS = 9
# Distances that differ by more than this never round to the same value.
DISTANCE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS

# Approximate number of values to format per output batch.
FORMAT_BATCH_SIZE = 1 << 16


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_to(value: ColumnOrName, decimals: int) -> Column:
    """Round by scaling, rounding half to even and scaling back. Normalizes -0 to 0.

    This matches NumPy, where 1.015 rounds to 1.01. Spark's ``round`` converts through a decimal string,
    returns 1.02 and is much slower.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def round_exactly(value: ColumnOrName, decimals: int) -> Column:
    """Round a double's exact binary value half to even, to at most 11 decimals, preserving signed zero.

    Scaling can turn a near tie into an exact one. The rounding error, computed with Dekker's product, breaks the tie.
    """
    value, scale = as_column(value), 10.0**decimals
    scaled = value * scale
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    rounding_error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(F.when(is_tie, scaled + F.signum(rounding_error) / 4).otherwise(scaled))
        / scale
    )


def parse_number(text: Column, pattern: str, data_type: str = "double") -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it fully matches ``pattern`` and fits the type."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Returns null for null input."""
    return F.abs(value) < float("inf")


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Check that an array is non-empty and all its values are non-null and finite."""
    return (F.size(vector) > 0) & F.forall(vector, is_finite)


def hash_vector(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of a vector, for use as a join key."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def format_vector(vector: ColumnOrName, separator: str = ", ") -> Column:
    """Format a vector as a delimited string at full precision."""
    return F.array_join(as_column(vector).cast("array<string>"), separator)


def format_scientific_batches(vectors: pa.Array, separator: str) -> Iterator[pa.Array]:
    """Format vectors like :func:`format_vector_scientific`, in chunks because a full batch of text can be large."""
    for start, stop in split_by_cost(
        vectors.value_lengths().fill_null(0).to_numpy(), FORMAT_BATCH_SIZE
    ):
        lines = [
            (
                None
                if values is None
                else separator.join(["%.5e"] * len(values)) % tuple(values.tolist())
            )
            for values in vectors[start:stop].to_numpy(zero_copy_only=False)
        ]
        yield pa.array(lines, pa.string())


def format_vector_scientific(vector: ColumnOrName, separator: str = ",") -> Column:
    """Format a vector as a delimited string of values in C's ``%.5e`` notation.

    This uses a Python UDF because C rounds half to even, whereas the JVM rounds half up.
    """

    def format_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from format_scientific_batches(vectors, separator)

    return F.arrow_udf(format_vectors, StringType())(vector)
