"""Incremental exact medians and conditional counts of upserted values, without re-sorting the history.

Two state tables record additions and retractions. The ``ledger`` is a changelog that lists every value with a count
of 1, and again with -1 once it is replaced; its files are sorted by value. The ``histogram`` counts the values per
group and narrow bucket. It identifies the bucket containing a group's median and the median's position within it,
so only that bucket is read from the ledger and sorted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from photolocus.execution import checkpoint
from photolocus.operators.joins import Lookup
from photolocus.operators.ranking import number_within
from photolocus.sources.versioned import CountTable

# Bucket width relative to its values, which gives a few thousand buckets between the resolution and a million.
BUCKET_WIDTH = 1 / 256
RESOLUTION = 1e-6


def _log_bucket(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value) / RESOLUTION) / BUCKET_WIDTH)


class RunningMedians:
    """Median state stored in ``folder``. ``schema`` has three columns: a group, a key within it, and a value.

    Groups and keys must be non-null, and values finite or null. ``tallies`` maps one or more names to conditions
    on the value; the rows matching each condition are counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        tallies: Mapping[str, Column],
    ):
        fields = StructType.fromDDL(schema)
        (self._group, self._key, self._value), self._tallies = fields.names, dict(
            tallies
        )
        ledger_schema = StructType.fromDDL(f"{schema}, bucket long, n long")
        count_fields = StructType.fromDDL(
            ", ".join(f"{name} long" for name in ("bucket", "n", *tallies))
        )
        self.ledger = CountTable(
            spark,
            f"{folder}/ledger",
            ledger_schema,
            ["bucket", self._value, self._group, self._key],
        )
        self.histogram = CountTable(
            spark,
            f"{folder}/histogram",
            StructType([fields[0], *count_fields]),
            [self._group, "bucket"],
        )

    def update(self, updates: DataFrame, version: int) -> DataFrame:
        """Upsert the value of each key in ``updates`` and return the affected groups.

        Idempotent per ``version``, even after a failure between the two writes.
        """
        keys = [self._group, self._key]
        added = Lookup.stored(
            updates.select(
                *keys, self._value, _log_bucket(F.col(self._value)).alias("bucket")
            ),
            *keys,
        )
        retracted = added.join(self.ledger.entries(), "left_semi").withColumn(
            "n", -F.col("n")
        )
        # A plan runs in its left side's session, and a micro-batch's session does not coalesce small partitions.
        changes = checkpoint(
            self.ledger.net(
                retracted.unionByName(added.table.withColumn("n", F.lit(1)))
            )
        )
        count_cols = {
            name: F.when(condition, F.col("n")).otherwise(0)
            for name, condition in self._tallies.items()
        }
        # Write the ledger last, because the changes are derived from it.
        self.histogram.upsert(
            self.histogram.net(changes.withColumns(count_cols)), version
        )
        self.ledger.upsert(changes, version)
        return added.table.select(self._group).distinct()

    def summary(self, groups: DataFrame, median_col: str) -> DataFrame:
        """Return the conditional counts and the median of non-null values for each non-empty group in ``groups``.

        The median is the mean of the middle two values for an even count, and null if there are no values.
        """
        histogram = checkpoint(
            self.histogram.read().join(groups, self._group, "left_semi")
        )
        totals = histogram.groupBy(self._group).agg(
            *[F.sum(name).alias(name) for name in self._tallies]
        )
        middle_values = self._middle_values(histogram.filter("bucket IS NOT NULL"))
        medians = middle_values.groupBy(self._group).agg(
            F.avg(self._value).alias(median_col)
        )
        return totals.join(medians, self._group, "left")

    def _middle_values(self, histogram: DataFrame) -> DataFrame:
        """Return each group's two middle values as two rows, which are identical if its count is odd."""
        window = Window.partitionBy(self._group)
        bucket_keys = [self._group, "bucket"]
        count_cols = {
            "total": F.sum("n").over(window),
            "before": F.sum("n").over(window.orderBy("bucket")) - F.col("n"),
        }
        median_positions = (
            histogram.withColumns(count_cols)
            .selectExpr(
                *bucket_keys,
                "n",
                "array((total - 1) DIV 2 - before, total DIV 2 - before) AS places",
            )
            .filter("exists(places, place -> place >= 0 AND place < n)")
        )
        median_positions = Lookup.stored(median_positions.drop("n"), *bucket_keys)
        # The bucket count is bounded, so collecting is safe. Filtering on literals enables Parquet predicate pushdown.
        buckets = [
            bucket
            for (bucket,) in median_positions.table.select("bucket")
            .distinct()
            .collect()
        ]
        values = median_positions.join(
            self.ledger.net(self.ledger.entries().filter(F.col("bucket").isin(buckets)))
        )
        ranked = number_within(
            values, bucket_keys, [self._value, self._key], "place", start=0
        )
        return ranked.select(
            self._group,
            self._value,
            F.expr("explode(filter(places, wanted -> wanted = place))"),
        )
