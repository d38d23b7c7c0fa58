"""Approximate nearest neighbours using NN-Descent, which searches neighbours of neighbours (Dong et al., 2011).

Bounding-box pruning is ineffective on unstructured high-dimensional vectors, but this method still converges.
Vectors are compared only within small groups: runs of consecutive nodes sorted by random-projection hash, and
neighbourhoods in the current graph. Groups grow slowly each round until the target recall is reached on a sample
whose exact nearest distances are known.

A vector is shuffled once per group it belongs to, regardless of group size. Run length therefore scales with the
number of vectors, which reduces the number of rounds and keeps neighbourhoods small.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.execution import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from photolocus.functions.numbers import DISTANCE_DECIMALS, hash_vector
from photolocus.kernels.arrays import to_matrix
from photolocus.kernels.neighbours import TILE_VECTORS, box_distances, top_k
from photolocus.operators.dense_neighbours import MANHATTAN
from photolocus.operators.joins import Lookup
from photolocus.operators.ranking import add_row_numbers, top_k_per_group
from photolocus.operators.sampling import weighted_sample

FIRST_DEGREE, DEGREE_GROWTH = 10, 1.2
CALIBRATION_QUERIES = 400
# With more than MAX_RUN nodes, the run length is scaled by RUN_STRETCH * sqrt(n_nodes).
# If the result exceeds MAX_RUN, the round uses several hash orderings with shorter runs.
RUN_STRETCH, MAX_RUN = 0.25, 8192

_EDGE_SCHEMA = "node long, neighbour_id long, distance double"
_GROUP_KEYS = ["seed", "run", "hub"]


def _top_edges(edges: DataFrame, key: str, n: int) -> DataFrame:
    return top_k_per_group(edges, [key], ["distance", "neighbour_id", "node"], n)


def _top_distinct_edges(edges: DataFrame, n: int) -> DataFrame:
    """Return each node's ``n`` shortest distinct edges. Ranking before deduplicating avoids a second shuffle."""
    rank_expr = "dense_rank() OVER (PARTITION BY node ORDER BY distance, neighbour_id) AS rank_no"
    return edges.selectExpr("*", rank_expr).filter(F.col("rank_no") <= n).distinct()


def _exact_nearest_distances(points: DataFrame, sample: pa.Table) -> dict[int, float]:
    """Compute the exact distance from each sampled node to its nearest other node in a single scan."""
    nodes = sample["node"].to_numpy()
    queries = to_matrix(sample["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = to_matrix(batch["vector"]), batch["node"].to_numpy()
            distances, ids = top_k(
                queries,
                np.full(len(nodes), np.inf),
                *candidates,
                2,
                MANHATTAN,
                DISTANCE_DECIMALS,
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "gap": np.where(ids == nodes[:, None], np.inf, distances).min(
                        axis=1
                    ),
                }
            )

    return dict(
        points.mapInArrow(scan_partition, "node long, gap double")
        .groupBy("node")
        .min("gap")
        .collect()
    )


def _runs(points: DataFrame, centre: np.ndarray, size: int, seed: int) -> DataFrame:
    """Sort nodes by random-projection hash and split them into runs of ``size``, returning ``(run, node)``."""
    hyperplanes = np.random.default_rng(seed).normal(size=(len(centre), 62))

    def compute_hashes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            ((to_matrix(vectors) - centre) @ hyperplanes > 0)
            @ (1 << np.arange(hyperplanes.shape[1]))
        )

    hashed = points.select(
        "node", F.arrow_udf(compute_hashes, "long")("vector").alias("code")
    )
    return add_row_numbers(hashed, ["code", "node"], "place", start=0).selectExpr(
        f"place DIV {size} AS run", "node"
    )


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Return ``(hub, node)`` rows for each hub's neighbours and its ``degree`` closest reverse neighbours."""
    reverse_neighbours = _top_edges(edges, "neighbour_id", degree).selectExpr(
        "neighbour_id AS hub", "node"
    )
    return reverse_neighbours.union(edges.select("node", "neighbour_id"))


def _find_local_neighbours(vectors: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Return source indices, neighbour indices and distances for each vector's ``n`` nearest other vectors."""
    indices = np.arange(len(vectors))
    if len(indices) <= TILE_VECTORS:
        distances = np.round(
            box_distances(vectors, vectors, vectors, MANHATTAN), DISTANCE_DECIMALS
        )
        nearest = distances.argsort(axis=1, kind="stable")[:, : n + 1]
        distances = np.take_along_axis(distances, nearest, axis=1)
    else:
        distances, nearest = top_k(
            vectors,
            indices + np.inf,
            vectors,
            indices,
            n + 1,
            MANHATTAN,
            DISTANCE_DECIMALS,
        )
    is_not_self = nearest != indices[:, None]
    sources, ranks = np.nonzero(is_not_self & (is_not_self.cumsum(axis=1) <= n))
    return sources, nearest[sources, ranks], distances[sources, ranks]


def _compare(groups: DataFrame, degree: int) -> DataFrame:
    """Return edges from each of a group's ``members`` to up to ``degree // 2`` nearest neighbours in that group."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for group in batch["members"]:
                nodes = group.values.field("node").to_numpy()
                vectors = to_matrix(group.values.field("vector"))
                sources, targets, distances = _find_local_neighbours(
                    vectors, min(degree // 2, len(nodes) - 1)
                )
                edges.append((nodes[sources], nodes[targets], distances))
            columns = [
                np.concatenate(column, axis=None) for column in zip(*edges, strict=True)
            ]
            yield pa.record_batch(columns, ["node", "neighbour_id", "distance"])

    return groups.mapInArrow(find_edges, _EDGE_SCHEMA)


def _refine_edges(
    points: DataFrame, n_nodes: int, sample: pa.Table, factor: float, share: float
) -> DataFrame:
    """Return each node's shortest edge once enough of ``sample`` is within ``factor`` times its exact distance."""
    exact_distances = _exact_nearest_distances(points, sample)
    centre = to_matrix(sample["vector"]).mean(axis=0)
    # Add a margin of four standard errors so that the recall on the sample generalises to all nodes.
    n_required = len(exact_distances) * min(
        1.0, share + 4 * math.sqrt(share * (1 - share) / len(exact_distances))
    )
    vectors = Lookup(points, "node")
    edges = None
    seeds = count()
    run_scale = round(RUN_STRETCH * math.sqrt(n_nodes)) if n_nodes > MAX_RUN else 1
    for round_no in count():
        # Runs grow until one contains every node, which guarantees termination for any input.
        degree = round(FIRST_DEGREE * DEGREE_GROWTH**round_no)
        n_candidates = 2 * degree * run_scale
        n_orderings = min(math.ceil(n_candidates / MAX_RUN), 2 * degree)
        run_size = max(min(n_candidates // n_orderings, MAX_RUN), 2 * degree)
        runs = [
            _runs(points, centre, run_size, seed).withColumn("seed", F.lit(seed))
            for seed in islice(seeds, n_orderings)
        ]
        members = reduce(DataFrame.union, runs).withColumn(
            "hub", F.lit(None).cast("long")
        )
        if edges is not None:
            members = members.unionByName(
                _build_neighbourhoods(edges, degree), allowMissingColumns=True
            )
        partitioned = vectors.join(members).repartition(
            get_shuffle_partitions(points.sparkSession), *_GROUP_KEYS
        )
        groups = partitioned.groupBy(_GROUP_KEYS).agg(
            F.expr("sort_array(collect_set(struct(node, vector))) AS members")
        )
        candidate_edges = _compare(groups.select("members"), degree)
        candidate_edges = (
            candidate_edges
            if edges is None
            else candidate_edges.union(edges.select(candidate_edges.columns))
        )
        edges = checkpoint(_top_distinct_edges(candidate_edges, degree))
        best_edges = edges.filter("rank_no = 1").drop("rank_no")
        sample_edges = best_edges.filter(
            F.col("node").isin(list(exact_distances))
        ).collect()
        if (
            sum(
                row.distance <= factor * exact_distances[row.node]
                for row in sample_edges
            )
            >= n_required
        ):
            return best_edges


def nearly_nearest_other(
    vectors: DataFrame, factor: float = 1.1, share: float = 0.9
) -> DataFrame:
    """Return the approximate nearest neighbour of each ``(id, vector)`` as ``(id, neighbour_id, distance)``.

    At least a fraction ``share`` of the Manhattan distances are within ``factor`` times the exact minimum. Duplicate
    vectors share one graph node and are each other's neighbours. A single-row input gets a null neighbour and distance.
    """
    vector = F.col("vector").cast("array<double>")
    hashed = vectors.select(
        F.col("id").cast("long"),
        vector.alias("vector"),
        hash_vector(vector).alias("digest"),
    )
    nodes = hashed.groupBy("digest").agg(
        F.min("id").alias("node"),
        F.max("id").alias("twin"),
        F.first("vector").alias("vector"),
    )
    nodes, n_nodes, n_unique = checkpoint_with_metrics(
        nodes, F.count("*"), F.expr("count_if(node = twin)")
    )
    best_edges = vectors.sparkSession.createDataFrame([], _EDGE_SCHEMA)
    if n_nodes > 1 and n_unique:
        sample = weighted_sample(
            nodes.filter("node = twin"), CALIBRATION_QUERIES, n_unique, ["node"]
        ).toArrow()
        best_edges = _refine_edges(
            nodes.select("node", "vector"), n_nodes, sample, factor, share
        )
    neighbour_lookup = Lookup.stored(
        nodes.drop("vector").join(best_edges, "node", "left"), "digest"
    )
    return neighbour_lookup.join(hashed.select("id", "digest")).selectExpr(
        "id",
        "CASE WHEN node = twin THEN neighbour_id WHEN id = node THEN twin ELSE node END AS neighbour_id",
        "if(node = twin, distance, 0) AS distance",
    )
