"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from photolocus.execution import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_BYTES_CONF = "spark.photolocus.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SLICE_ROWS_CONF = "spark.photolocus.sliceRows"
DEFAULT_SLICE_ROWS = 500_000
MAX_SLICE_PAIRS = 100_000_000
TIERS_PER_DOUBLING = 2

SALT_COLUMNS = ["left_slice", "right_slice"]


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 16L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"


def _estimate_total_bytes(table: DataFrame) -> Column:
    row_bytes = " + ".join(
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return F.expr(f"coalesce(sum(16L + {row_bytes}), 0)")


def _can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    limit = int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    return n_bytes < limit and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the session allows broadcasts and the estimated size of ``table`` is below the threshold."""
    spark = table.sparkSession
    return _can_broadcast(spark, 0) and _can_broadcast(
        spark, table.select(_estimate_total_bytes(table)).collect()[0][0]
    )


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may receive."""
    return int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def _with_round_robin_index(df: DataFrame) -> DataFrame:
    """Number rows from a per-partition offset, so that even exact duplicates are distributed evenly.

    Rows are sorted first, as in Spark's round-robin partitioning, so numbering is deterministic across task retries.
    """
    hashable_columns = [
        F.to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
    ]
    row_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    return df.sortWithinPartitions(
        "key_hash", F.xxhash64(*hashable_columns)
    ).withColumn("turn_no", row_index)


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_rows: int,
    right_rows: int | None,
    max_pairs: int = MAX_SLICE_PAIRS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides where needed, and return them with the keys to join or cogroup them on.

    A key with too many rows on one side is split into slices of about ``left_rows`` or ``right_rows``, or smaller
    ones if joining two slices would exceed ``max_pairs``. Its rows on the other side are replicated for each
    slice, so every pair still matches exactly once. With ``right_rows=None`` the right side is never split, as
    an outer join requires. Hot keys are kept in a DataFrame, so there may be any number of them.
    """
    spark = left.sparkSession
    key_hash = F.xxhash64(
        *[F.col(key).cast(left.schema[key].dataType.simpleString()) for key in keys]
    )
    key_hashes = left.select(key_hash.alias("key_hash"), F.lit(True).alias("is_left"))
    if right_rows:
        key_hashes = key_hashes.union(right.select(key_hash, F.lit(False)))

    def count_slices_sql(side: str, other_side: str, max_rows: int) -> str:
        max_rows_by_pairs = (
            f"greatest(sqrt({max_pairs}), {max_pairs} / greatest(n_{other_side}, 1))"
        )
        return f"greatest(ceil(n_{side} / least({max_rows}, {max_rows_by_pairs})), 1) AS {side}_slices"

    hot_keys = (
        key_hashes.groupBy("key_hash")
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
        .selectExpr(
            "key_hash",
            count_slices_sql("left", "right", left_rows),
            count_slices_sql("right", "left", right_rows or 1),
        )
        .filter("left_slices > 1 OR right_slices > 1")
    )
    hot_keys, n_bytes = checkpoint_with_metrics(
        hot_keys, _estimate_total_bytes(hot_keys)
    )
    if not n_bytes:
        return left, right, list(keys)
    # If the hot keys are too large to broadcast, replicate them so that the lookup join is not itself skewed.
    is_broadcastable = _can_broadcast(spark, n_bytes)
    n_replicas = 1 if is_broadcastable else get_shuffle_partitions(spark)
    hot_keys = hot_keys.withColumn(
        "lane_no", F.expr(f"explode(sequence(0L, {n_replicas - 1}L))")
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            _with_round_robin_index(df.withColumn("key_hash", key_hash))
            .withColumn("lane_no", F.pmod("turn_no", F.lit(n_replicas)))
            .join(
                F.broadcast(hot_keys) if is_broadcastable else hot_keys,
                ["key_hash", "lane_no"],
                "left",
            )
            .select(
                *df.columns,
                F.pmod("turn_no", F.coalesce(f"{side}_slices", F.lit(1))).alias(
                    f"{side}_slice"
                ),
                F.expr(
                    f"explode(sequence(0L, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice"
                ),
            )
        )

    return (
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        [*keys, *SALT_COLUMNS],
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables (inner, left, semi or anti), salting hot keys. Each side is read twice."""
    max_rows = get_max_slice_rows(df.sparkSession)
    left, right, keys = salt_skewed_keys(
        df, table, keys, max_rows, max_rows if how == "inner" else None
    )
    return left.join(right, keys, how).drop(*SALT_COLUMNS)


class Lookup:
    """A lookup table for joining to large DataFrames whose join keys may be heavily skewed.

    The table's size is estimated once. A small table is broadcast to avoid a shuffle; a large one is joined with
    its hot keys salted. The table is read more than once, so use :meth:`stored` if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, *keys: str, n_bytes: int | None = None):
        self.table = table
        self.keys = list(keys)
        self.n_bytes = n_bytes
        self.is_small = (
            fits_broadcast(table)
            if n_bytes is None
            else _can_broadcast(table.sparkSession, n_bytes)
        )

    @classmethod
    def stored(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from a checkpoint of ``df``, estimating its size during the write."""
        table, n_bytes = checkpoint_with_metrics(df, _estimate_total_bytes(df))
        return cls(table, *keys, n_bytes=n_bytes)

    def join(
        self, df: DataFrame, how: str = "inner", partitioned_by: str | None = None
    ) -> DataFrame:
        """Return the equivalent of ``df.join(table, keys, how)`` for an inner, left, semi or anti join.

        If ``df`` is ``partitioned_by`` a column, the result is too, even if the join requires a shuffle.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        joined = salted_join(df, self.table, self.keys, how)
        return (
            joined.repartition(get_shuffle_partitions(df.sparkSession), partitioned_by)
            if partitioned_by
            else joined
        )

    def _favourites(self, frequency: Column) -> Column | None:
        """Return a predicate for the highest-``frequency`` entries that fit in a broadcast, or None if none do."""
        spark = self.table.sparkSession
        tier = F.floor(TIERS_PER_DOUBLING * F.log2(frequency))
        if not _can_broadcast(spark, 0):
            return None
        tier_sizes = (
            self.table.filter(frequency > 0)
            .groupBy(tier)
            .agg(_estimate_total_bytes(self.table))
            .collect()
        )
        condition, n_bytes = None, 0
        for min_tier, tier_bytes in sorted(tier_sizes, reverse=True):
            if not _can_broadcast(spark, n_bytes := n_bytes + tier_bytes):
                break
            condition = tier >= min_tier
        return condition

    def attach(
        self, df: DataFrame, frequency: Column, partitioned_by: str, n_partitions: int
    ) -> DataFrame:
        """Left join on unique lookup keys, shuffling little of ``df`` even if the table is too large to broadcast.

        ``frequency`` estimates, from an entry's columns, how often it is looked up. The hottest entries are
        broadcast, and only rows that match none of them are shuffled. A poor estimate affects only performance.
        """
        if self.is_small:
            return self.join(df, "left")
        if (is_hot := self._favourites(frequency)) is None:
            return self.join(df, "left").repartition(n_partitions, partitioned_by)
        hot_entries = self.table.filter(is_hot)
        unmatched = df.join(
            F.broadcast(hot_entries.select(self.keys)), self.keys, "left_anti"
        )
        shuffle_joined = salted_join(
            unmatched, self.table.filter(~is_hot.eqNullSafe(True)), self.keys, "left"
        )
        broadcast_joined = df.join(F.broadcast(hot_entries), self.keys)
        # A union preserves its inputs' common partitioning, but Spark misses that if a bucketed table comes first.
        return shuffle_joined.repartition(n_partitions, partitioned_by).unionByName(
            broadcast_joined
        )


def bucketed_join(
    df: DataFrame, table: DataFrame, key: str, max_rows_per_key: int
) -> DataFrame:
    """Inner join by shuffling ``df`` to match a ``table`` that is bucketed by ``key`` and has few rows per key.

    Adaptive query execution cannot split a bucket. Unless ``max_rows_per_key``, an upper bound for ``df``, rules
    out hot keys, they are joined separately against a copy of their rows from the table.
    """
    limit = get_max_slice_rows(df.sparkSession)
    if max_rows_per_key <= limit:
        return df.join(table, key)
    df = checkpoint(df)
    hot_keys = Lookup.stored(
        df.groupBy(key).count().filter(F.col("count") > limit).select(key), key
    )
    hot_entries = Lookup.stored(table.join(hot_keys.table, key, "left_semi"), key)
    return (
        hot_keys.join(df, "left_anti")
        .join(table, key)
        .unionByName(hot_entries.join(df))
    )
