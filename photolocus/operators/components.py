"""Compute connected components by iterative local contraction.

Edges are sorted by node, and each task finds the local components within a bounded block of edges.
Local components that share a node form a much smaller graph, which is contracted in the same way
until it fits in one block. Long chains shrink by a large factor per pass rather than by one hop.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, checkpoint_with_metrics
from photolocus.operators.joins import Lookup

BLOCK_EDGES = 2_000_000
MAX_PASSES = 100

_LOCAL_COMPONENT_SCHEMA = "node long, piece long, priority long"


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in the connected component of each node in ``range(n_nodes)``."""
    parents = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[sources] != parents[targets]
        sources = parents[sources[is_unmerged]]
        targets = parents[targets[is_unmerged]]
    return parents


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each block of edges, map every node to the lowest-priority node in its local component."""
    for block in _rebatch(batches, BLOCK_EDGES):
        endpoints = np.concatenate([block["source"], block["target"]])
        nodes, first_indices, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priorities = np.concatenate(
            [block["source_priority"], block["target_priority"]]
        )[first_indices]
        order = np.argsort(priorities)
        roots = order[
            find_component_roots(len(nodes), *np.split(np.argsort(order)[inverse], 2))
        ]
        yield pa.record_batch(
            {"node": nodes[order], "piece": nodes[roots], "priority": priorities[roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(source, target)`` edges. Component ids are member ids.

    Convergence is fastest when neighbours have similar ids. Otherwise, hashed priorities keep the number of
    passes logarithmic.
    """
    mappings = []
    for pass_no in range(MAX_PASSES):
        edges, n_edges = checkpoint_with_metrics(
            edges.select("source", "target"), F.count("*")
        )
        priorities = {
            f"{side}_priority": F.xxhash64(side, F.lit(pass_no))
            for side in ("source", "target")
        }
        # Finish in one task once the edges fit in a block; spreading them over tasks would take many more passes.
        if n_edges <= BLOCK_EDGES:
            local_components = (
                edges.withColumns(priorities)
                .coalesce(1)
                .mapInArrow(_find_local_components, _LOCAL_COMPONENT_SCHEMA)
            )
            return _compose_mappings(
                [
                    *mappings,
                    checkpoint(
                        local_components.selectExpr("node", "piece AS component")
                    ),
                ]
            )
        symmetric_edges = edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)"
        )
        local_components = checkpoint(
            symmetric_edges.orderBy("source", "target")
            .withColumns(priorities)
            .mapInArrow(_find_local_components, _LOCAL_COMPONENT_SCHEMA)
            .withColumn(
                "component",
                F.min_by("piece", "priority").over(Window.partitionBy("node")),
            )
            .distinct()
        )
        mappings.append(
            local_components.filter("piece = component").select("node", "component")
        )
        edges = (
            local_components.filter("piece <> component")
            .selectExpr("piece AS source", "component AS target")
            .distinct()
        )
    raise RuntimeError(f"The components did not settle within {MAX_PASSES} passes")


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the node-to-component mappings of all passes, starting with the last, which is the smallest."""
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        merged = Lookup(components.toDF("component", "merged"), "component").join(
            mapping, "left"
        )
        components = checkpoint(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components
