"""Nearest-neighbour search over dense vectors, such as SVD components or image features.

Candidates are partitioned into a k-d tree of cells. Oversized cells are split recursively along the axes where a
sample of their members varies most, so leaf size is bounded regardless of the number of candidates. Each level's
bounding boxes are stored in a table. A query first probes its nearest leaf, then every leaf whose bounding box is
within the best distance found so far.

Each leaf is searched through a vector-approximation file (VA-file), which quantises each value to one byte. Leaves can
therefore be large, and a query probes few of them even when no box can be pruned. The quantised values give lower and
upper bounds on every distance, and full-precision vectors are fetched only for the few candidates left after pruning.

A query is shuffled only to its nearest leaf. The number of additional probes grows with the number of leaves, so for
those the query is stored once with its list of leaves, in a packed block that the leaves' tasks read.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photolocus.execution import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    ensure_min_partitions,
    run_concurrently,
)
from photolocus.functions.numbers import DISTANCE_DECIMALS, hash_vector, round_to
from photolocus.kernels import approximations
from photolocus.kernels.arrays import to_matrix
from photolocus.kernels.neighbours import (
    box_distances,
    chunk_slices,
    assign_kd_partitions,
)
from photolocus.operators.joins import Lookup, salt_skewed_keys
from photolocus.operators.parcels import (
    repartition_and_pack,
    map_block_pairs,
    pack_rows,
)
from photolocus.operators.ranking import top_k_per_group

MANHATTAN, SQUARED_EUCLIDEAN = 1, 2

# Approximate sample size used to split a cell, and approximate number of sampled rows per child cell.
SPLIT_SAMPLE, PART_SAMPLE = 8192, 32
# Limits on how much data a single kernel call holds in memory.
MAX_SLICE_CANDIDATES = 65_536
MAX_SLICE_VALUES = 1 << 22
SLICE_QUERIES = 4096

_ROOT_CELL = 0
# A cell's id is its parent's id times this odd multiplier plus its child index, wrapping on overflow.
_ID_STRIDE = 0x2545F4914F6CDD1D

# Takes a slice of one cell's rows and all of that cell's rows from a second table.
_Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def _apply_per_cell(
    df: DataFrame, table: DataFrame, kernel: _Kernel, schema: StructType, *slice_rows
) -> DataFrame:
    """Run ``kernel`` on each slice of each cell present on both sides."""
    columns = df.columns
    empty_result = to_arrow_schema(schema).empty_table()

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            kernel(left_group.select(columns), right_group)
            if len(left_group) and len(right_group)
            else empty_result
        )

    *sides, keys = salt_skewed_keys(df, table, ["cell"], *slice_rows)
    left, right = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *keys).groupBy(
            *keys
        )
        for side in sides
    )
    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def _apply_at_root(
    df: DataFrame, table: DataFrame, kernel: _Kernel, schema: StructType
) -> DataFrame:
    """Like :func:`_apply_per_cell`, but avoid a shuffle by sending the root cell's bounded-size table to every task."""
    root_table = table.toArrow()

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(pa.table(batch), root_table).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def _apply_multi_probe(
    probes: DataFrame,
    table: DataFrame,
    kernel: _Kernel,
    schema: StructType,
    slice_rows: int,
) -> DataFrame:
    """Like :func:`_apply_per_cell` for queries that each probe many cells, without replicating either side per probe.

    A cell's rows in ``table`` may be spread over several kernel calls.
    """

    def group_cells_by_query(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.array([field.to_numpy() for field in batch["query"].flatten()])
            starts = np.flatnonzero(
                np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
            )
            cells = pa.ListArray.from_arrays(
                np.append(starts, len(batch)).astype(np.int32), batch["cell"]
            )
            yield batch.drop_columns("cell").take(starts).append_column("cells", cells)

    def apply_kernel(
        block: pa.Table, probe_lists: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        queries = probe_lists.drop_columns("cells").combine_chunks()
        cells = probe_lists["cells"].combine_chunks()
        query_indices = cells.value_parent_indices().to_numpy()
        cell_ids = cells.flatten().to_numpy()
        for cell in block["cell"].unique().to_numpy():
            cell_rows = block.filter(block["cell"].to_numpy() == cell)
            probe_indices = np.flatnonzero(cell_ids == cell)
            for start in range(0, len(probe_indices), slice_rows):
                chunk = probe_indices[start : start + slice_rows]
                yield from kernel(
                    queries.take(query_indices[chunk]).append_column(
                        "cell", [cell_ids[chunk]]
                    ),
                    cell_rows,
                ).to_batches()

    probe_lists = probes.mapInArrow(
        group_cells_by_query, _extend_schema(probes.drop("cell"), "cells array<long>")
    )
    probe_lists, n_values = checkpoint_with_metrics(
        probe_lists, F.expr("coalesce(sum(size(vector) + size(cells)), 1)")
    )
    return map_block_pairs(
        pack_rows(table),
        repartition_and_pack(probe_lists, math.ceil(n_values / MAX_SLICE_VALUES)),
        apply_kernel,
        schema,
    )


def _boxes(members: DataFrame) -> DataFrame:
    """Compute ``n_members`` and the bounding box (per-axis min and max) for each ``child`` of each ``cell``."""
    values = members.select(
        "cell", "child", F.posexplode("vector").alias("axis", "value")
    )
    axis_stats = values.groupBy("cell", "child", "axis").agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    limits = F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias(
        "limits"
    )
    boxes = axis_stats.groupBy("cell", "child").agg(
        F.max("n").alias("n_members"), limits
    )
    return boxes.select("cell", "child", "n_members", "limits.low", "limits.high")


def _quantise_candidates(candidates: DataFrame, metric: int) -> DataFrame:
    """Build the byte-quantised tiles for each leaf ``cell``."""

    def quantise_leaf(leaf: pa.Table) -> pa.Table:
        tiles = approximations.build_quantized_tiles(
            to_matrix(leaf["vector"]), leaf["neighbour_id"].to_numpy(), metric
        )
        return tiles.append_column("cell", leaf["cell"][: len(tiles)])

    return candidates.groupBy("cell").applyInArrow(
        quantise_leaf, f"{approximations.TILE_SCHEMA}, cell long"
    )


def _deduplicate_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all queries keyed by a ``query`` hash of their vector, and the queries deduplicated on that hash."""
    vector = F.col("vector").cast("array<double>")
    keyed_queries = checkpoint(
        queries.select("id", vector.alias("vector"), hash_vector(vector).alias("query"))
    )
    return keyed_queries, checkpoint(
        top_k_per_group(keyed_queries, ["query"], ["id"], 1).select("query", "vector")
    )


class DenseIndex:
    """An index of candidate vectors for finding each query's ``k`` nearest neighbours.

    Candidates and queries are ``(id, vector)`` rows with unique ids and finite vectors of equal length.
    Results are ``(id, rank_no, neighbour_id, distance)``. Distances are rounded to ``decimals``, and
    ties go to the lowest candidate id. A leaf holds up to twice ``cell_size`` candidates; by default, as many as fit
    in one task.
    """

    def __init__(
        self,
        candidates: DataFrame,
        k: int = 1,
        metric: int = MANHATTAN,
        cell_size: int | None = None,
        decimals: int = DISTANCE_DECIMALS,
    ):
        self.k = k
        self.metric = metric
        self.decimals = decimals
        vectors = candidates.selectExpr(
            "bigint(id) AS neighbour_id", "cast(vector AS array<double>) AS vector"
        )
        deduplicated = top_k_per_group(
            vectors, [F.xxhash64("vector"), "vector"], ["neighbour_id"], k
        ).drop("rank_no")
        members, n_candidates, n_dims = checkpoint_with_metrics(
            deduplicated, F.count("*"), F.expr("greatest(max(size(vector)), 1)")
        )
        self._slice_rows = max(1, min(MAX_SLICE_CANDIDATES, MAX_SLICE_VALUES // n_dims))
        cell_size = cell_size or max(k, self._slice_rows // 2)
        members = members.selectExpr(
            "*", f"{_ROOT_CELL}L AS cell", f"{n_candidates}L AS n_members"
        )
        self._levels, leaves = [], []
        n_oversized = int(n_candidates > 2 * cell_size)
        while n_oversized:
            assigned = checkpoint(self._split(members, cell_size))
            boxes = _boxes(assigned).withColumn(
                "is_leaf", F.expr(f"n_members <= {2 * cell_size} OR low = high")
            )
            boxes, n_oversized = checkpoint_with_metrics(
                boxes, F.expr("count_if(NOT is_leaf)")
            )
            self._levels.append(boxes)
            members = assigned.selectExpr("neighbour_id", "vector", "child AS cell")
            if n_oversized:
                oversized_cells = Lookup(
                    boxes.where("NOT is_leaf").selectExpr("child AS cell", "n_members"),
                    "cell",
                )
                leaves.append(oversized_cells.join(members, "left_anti"))
                members = oversized_cells.join(members)
        self._candidates = reduce(
            DataFrame.unionByName, leaves, members.drop("n_members")
        )
        self._tiles = checkpoint(_quantise_candidates(self._candidates, metric))

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the exact ``k`` nearest neighbours of each query."""
        return self.answer(*_deduplicate_queries(queries))

    def answer(
        self, keyed_queries: DataFrame, distinct_queries: DataFrame
    ) -> DataFrame:
        """Like :meth:`nearest`, for queries that are already keyed and deduplicated by vector hash."""
        shortlist = self._scan(
            self._walk(
                ensure_min_partitions(distinct_queries).withColumn(
                    "bound", F.lit(math.inf)
                ),
                nearest_only=True,
            )
        )
        if self._levels:
            initial_shortlist = checkpoint(self._sift(shortlist))
            initial_bounds = initial_shortlist.select(
                "query", "bound", F.col("cell").alias("home")
            ).distinct()
            probes = self._walk(
                distinct_queries.join(initial_bounds, "query"), nearest_only=False
            ).where("cell <> home")
            shortlist = self._sift(
                self._scan(probes).union(initial_shortlist.drop("bound"))
            )
        top_k = top_k_per_group(
            self._measure(shortlist, distinct_queries),
            ["query"],
            ["distance", "neighbour_id"],
            self.k,
        )
        neighbours = Lookup.stored(
            top_k.select("query", "rank_no", "neighbour_id", "distance"), "query"
        )
        return neighbours.join(keyed_queries.select("id", "query")).drop("query")

    def _at_level(
        self,
        depth: int,
        df: DataFrame,
        table: DataFrame,
        kernel: _Kernel,
        extra_ddl: str,
    ) -> DataFrame:
        if not depth:
            return _apply_at_root(df, table, kernel, _extend_schema(df, extra_ddl))
        return _apply_per_cell(
            df, table, kernel, _extend_schema(df, extra_ddl), self._slice_rows, None
        )

    def _split(self, members: DataFrame, cell_size: int) -> DataFrame:
        """Assign each member to a ``child`` cell. All slices of a cell share one sample, so their splits match."""
        depth = len(self._levels)
        sample_size = max(min(SPLIT_SAMPLE, self._slice_rows), 4 * PART_SAMPLE)
        sample = members.where(
            f"pmod(xxhash64(neighbour_id, {depth}), n_members) < {sample_size}"
        )
        sample = sample.toDF(*sample.columns)

        def assign_children(batch: pa.Table, sample: pa.Table) -> pa.Table:
            fraction = len(sample) / batch["n_members"][0].as_py()
            sample_vectors = to_matrix(sample.sort_by("neighbour_id")["vector"])
            child_indices = assign_kd_partitions(
                to_matrix(batch["vector"]),
                sample_vectors,
                max(cell_size * fraction, min(cell_size, PART_SAMPLE)),
            )
            return batch.append_column(
                "child", [batch["cell"].to_numpy() * _ID_STRIDE + child_indices + 1]
            )

        return self._at_level(
            depth,
            members,
            checkpoint(sample) if depth else sample,
            assign_children,
            "child long",
        )

    def _walk(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Traverse the tree, returning a row per query and leaf ``cell`` whose box is within the query's ``bound``.

        With ``nearest_only``, descend greedily to a single nearby leaf instead.
        """
        metric, decimals = self.metric, self.decimals

        def select_children(batch: pa.Table, boxes: pa.Table) -> pa.Table:
            vectors = to_matrix(batch["vector"])
            bounds = batch["bound"].to_numpy()
            boxes = boxes.sort_by("child")
            lows = to_matrix(boxes["low"])
            highs = to_matrix(boxes["high"])
            masks = []
            for chunk in chunk_slices(len(vectors), len(boxes)):
                distances = np.round(
                    box_distances(vectors[chunk], lows, highs, metric), decimals
                )
                is_nearest = np.arange(len(boxes)) == distances.argmin(
                    axis=1, keepdims=True
                )
                masks.append(
                    is_nearest if nearest_only else distances <= bounds[chunk, None]
                )
            query_indices, box_indices = np.nonzero(np.vstack(masks))
            children = (
                boxes.select(["child", "is_leaf"])
                .to_struct_array()
                .combine_chunks()
                .take(box_indices)
            )
            offsets = np.searchsorted(query_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            return batch.append_column(
                "next", pa.ListArray.from_arrays(offsets, children)
            )

        frontier = queries.selectExpr("*", f"{_ROOT_CELL}L AS cell")
        leaf_probes = []
        for depth, boxes in enumerate(self._levels):
            with_children = self._at_level(
                depth,
                frontier,
                boxes,
                select_children,
                "next array<struct<child: long, is_leaf: boolean>>",
            )
            child_probes = checkpoint(with_children).select(
                *queries.columns, F.inline("next").alias("cell", "is_leaf")
            )
            leaf_probes.append(child_probes.where("is_leaf").drop("is_leaf"))
            frontier = child_probes.where("NOT is_leaf").drop("is_leaf")
        return reduce(DataFrame.union, leaf_probes) if leaf_probes else frontier

    def _scan(self, probes: DataFrame) -> DataFrame:
        """Shortlist candidates from each probed leaf's tiles, with distance bounds ``at_least`` and ``at_most``.

        Queries that already have a ``home`` leaf may probe any number of leaves; the others probe just one.
        """
        search_params = self.k, self.metric, self.decimals

        def scan_tiles(batch: pa.Table, tiles: pa.Table) -> pa.Table:
            query_arrays = to_matrix(batch["vector"]), batch["bound"].to_numpy()
            query_indices, *match_columns = approximations.find_knn_candidates(
                *query_arrays, tiles, *search_params
            )
            return pa.table(
                [
                    *batch.select(["query", "cell"]).take(query_indices).columns,
                    *match_columns,
                ],
                schema.names,
            )

        schema = _extend_schema(
            probes.select("query", "cell"),
            "neighbour_id long, at_least double, at_most double",
        )
        if not self._levels:
            return _apply_at_root(probes, self._tiles, scan_tiles, schema)
        slice_rows = min(SLICE_QUERIES, self._slice_rows)
        if "home" in probes.columns:
            return _apply_multi_probe(
                probes.drop("home"), self._tiles, scan_tiles, schema, slice_rows
            )
        return _apply_per_cell(
            probes, self._tiles, scan_tiles, schema, slice_rows, None
        )

    def _sift(self, shortlist: DataFrame) -> DataFrame:
        """Add each query's k-th smallest upper bound as ``bound``, and prune candidates whose lower bound exceeds it."""
        query_window = "PARTITION BY query ORDER BY at_most ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        bound = F.coalesce(
            F.expr(f"nth_value(at_most, {self.k}) OVER ({query_window})"),
            F.lit(math.inf),
        )
        return shortlist.withColumn("bound", bound).where("at_least <= bound")

    def _measure(self, shortlist: DataFrame, queries: DataFrame) -> DataFrame:
        """Fetch the full-precision vectors of the shortlisted pairs and compute their exact distances."""
        pair_lookup = Lookup.stored(
            shortlist.select("query", "neighbour_id"), "neighbour_id"
        )
        pairs = pair_lookup.join(
            self._candidates.selectExpr("neighbour_id", "vector AS candidate")
        ).join(queries, "query")
        terms_sql = (
            f"zip_with(vector, candidate, (a, b) -> pow(abs(a - b), {self.metric}))"
        )
        distance = round_to(
            F.expr(f"aggregate({terms_sql}, 0D, (total, gap) -> total + gap)"),
            self.decimals,
        )
        return pairs.select("query", "neighbour_id", distance.alias("distance"))


def find_nearest(candidates: DataFrame, queries: DataFrame, k: int = 1) -> DataFrame:
    """Search a :class:`DenseIndex` by Manhattan distance, preparing the index and the queries concurrently."""
    jobs = partial(DenseIndex, candidates, k), partial(_deduplicate_queries, queries)
    index, prepared_queries = run_concurrently(queries.sparkSession, *jobs)
    return index.answer(*prepared_queries)


def nearest_other(vectors: DataFrame) -> DataFrame:
    """Find each vector's nearest neighbour by Manhattan distance, excluding itself.

    Returns ``(id, neighbour_id, distance)``, with nulls if there is no other vector.
    """
    pairs = find_nearest(vectors, vectors, k=2)
    # One of the two nearest is usually the vector itself.
    rank_excluding_self = F.when(F.col("neighbour_id") != F.col("id"), F.col("rank_no"))
    return pairs.groupBy("id").agg(
        *[
            F.min_by(name, rank_excluding_self).alias(name)
            for name in ("neighbour_id", "distance")
        ]
    )
