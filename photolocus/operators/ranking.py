"""Row numbering, top-k and exact medians that avoid moving a whole table or group into one task.

A global sort leaves a sorted run in each partition. A row's number is its position within its run
plus the sizes of the preceding runs, so only the run sizes need to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photolocus.execution import checkpoint
from photolocus.functions.numbers import ColumnOrName

RUN, PLACE = "_run", "_place"


def _sort_into_runs(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    # Checkpoint to keep the runs stable: recomputing the sort would sample different range boundaries.
    position_cols = {
        RUN: F.spark_partition_id(),
        PLACE: F.monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(position_cols))


def _run_sizes(runs: DataFrame, groups: Sequence[str]) -> DataFrame:
    return runs.groupBy(*groups, RUN).agg(
        F.count("*").alias("_size"), F.min(PLACE).alias("_first")
    )


def _run_offsets(runs: DataFrame, groups: Sequence[str]) -> DataFrame:
    cumulative_size = F.sum("_size").over(Window.partitionBy(*groups).orderBy(RUN))
    return _run_sizes(runs, groups).withColumn(
        "_before", cumulative_size - F.col("_size")
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. ``order`` must be unique per row; the result is stored in that order."""
    runs = _sort_into_runs(rows, order)
    offsets, next_number = {}, start
    for run, size, first_position in sorted(_run_sizes(runs, []).collect()):
        offsets[run] = next_number - first_position
        next_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(run, 0)}L" for run in range(max(offsets, default=0) + 1)
    )
    return runs.withColumn(name, F.expr(f"{PLACE} + array({offsets_sql})[{RUN}]")).drop(
        RUN, PLACE
    )


def add_row_numbers_from_runs(
    runs: DataFrame, groups: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number each group's rows, given a ``RUN`` to order by and a ``PLACE`` that is consecutive within it."""
    offsets = _run_offsets(runs, groups).select(
        *groups, RUN, F.expr(f"{start} + _before - _first AS _shift")
    )
    numbered = runs.join(offsets, [*groups, RUN]).withColumn(
        name, F.expr(f"{PLACE} + _shift")
    )
    return numbered.drop(RUN, PLACE, "_shift")


def number_within(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Compute ``row_number`` per non-null group, for groups that are too large for one window partition."""
    return add_row_numbers_from_runs(
        _sort_into_runs(rows, [*groups, *order]), groups, name, start
    )


def exact_medians(
    rows: DataFrame, groups: Sequence[str], value_col: str, id_col: str, name: str
) -> DataFrame:
    """Return each group's median of the non-null values, averaging the middle two for an even count.

    ``id_col`` must be unique within a group. It breaks ties so that heavily repeated values can span partitions.
    Without ``groups`` the result is one row, null if there are no values.
    """
    values = rows.filter(F.col(value_col).isNotNull()).select(
        *groups, value_col, id_col
    )
    runs = _sort_into_runs(
        values.withColumn("_all", F.lit(0)), [*groups, value_col, id_col]
    )
    partition_cols = list(groups) or ["_all"]
    median_positions = (
        _run_offsets(runs, partition_cols)
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(*partition_cols)))
        .selectExpr(
            "*",
            "explode(array((_total - 1) DIV 2 - _before, _total DIV 2 - _before)) AS _index",
        )
        .filter("_index >= 0 AND _index < _size")
        .selectExpr(f"_first + _index AS {PLACE}")
    )
    return (
        runs.join(median_positions, PLACE)
        .groupBy(*groups)
        .agg(F.avg(value_col).alias(name))
    )


def top_k_per_group(
    rows: DataFrame,
    groups: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)


def top_n_rows(
    rows: DataFrame, order: Sequence[str], n: int, name: str, ascending: bool = True
) -> DataFrame:
    """Return the first ``n`` rows of the whole table, numbered from 1."""
    row_struct = F.struct(
        *order, *[column for column in rows.columns if column not in order]
    )
    top_rows = rows.orderBy(*order, ascending=ascending).limit(n)
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(row_struct), ascending).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(name), "col.*"
    )
