"""Group near duplicates by Jaccard similarity of word shingles, using MinHash, LSH banding and exact verification.

A single bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Texts with identical word sequences are deduplicated into one *node*.
2. Each node is compared with one leader, the most central text it shares a bucket with. This resolves a typical
   near-duplicate group of any size with one comparison per text.
3. Buckets that still span multiple groups are merged into one candidate set (``circle``) per leading group. Only
   texts outside that group probe for matches, in bounded blocks, and each task emits a spanning forest.

Before a large candidate set is split into blocks, texts with too many unique shingles to match any other member are
pruned. This eliminates large clusters that only share a passage. Every edge is verified on the actual shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_128_digest

from photolocus.execution import checkpoint, get_shuffle_partitions, store
from photolocus.kernels.arrays import to_matrix
from photolocus.llm.batches import split_text_batches, iter_complete_groups
from photolocus.llm.similarity_sketches import (
    Banding,
    ShingleBitMatrix,
    hash_shingles,
    shingle_set,
    find_spanning_edges,
    split_words,
)
from photolocus.llm.tables import DOCUMENT_KEY, with_document_key
from photolocus.operators.components import connected_components
from photolocus.operators.joins import Lookup

# Fixed per-text overhead added to the shingle count, so that blocks of short texts are also bounded.
TEXT_WEIGHT = 256

_BLOCK_PAIR_KEY = ["circle", "low_block", "high_block"]
_SKETCH_SCHEMA = "doc_id long, doc_order long, text_hash long, digest binary, n_shingles long, buckets array<long>"


def _with_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group`` column with the connected component of each ``node``."""
    grouped = Lookup(connected_components(edges), "node").join(df, "left")
    return grouped.withColumn("group", F.coalesce("component", "node")).drop(
        "component"
    )


def _leader_candidate_sets(postings: DataFrame) -> DataFrame:
    """Build one candidate set per leader, in which it probes the nodes that have it as their most central leader."""
    bucket_leaders = postings.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("leader")
    )
    node_leaders = (
        Lookup.stored(bucket_leaders, "bucket")
        .join(postings)
        .groupBy("node")
        .agg(F.max("leader").alias("leader"))
    )
    pairs = node_leaders.filter("node <> leader.node").selectExpr(
        "leader.node AS circle", "node"
    )
    members = pairs.selectExpr(
        "circle", "explode(array(circle, node)) AS node"
    ).distinct()
    return members.selectExpr(
        "circle", "node", "node AS group", "node = circle AS asks"
    )


def _cross_group_candidate_sets(postings: DataFrame) -> DataFrame:
    """Assign members of buckets that span multiple groups to the candidate set of each bucket's leading group."""
    leading_group = F.max_by("group", F.struct("reach", "node")).alias("circle")
    buckets = postings.groupBy("bucket").agg(
        leading_group, F.expr("min(group) < max(group) AS is_open")
    )
    members = Lookup.stored(buckets.filter("is_open").drop("is_open"), "bucket").join(
        postings
    )
    return members.selectExpr(
        "circle", "node", "group", "group <> circle AS asks"
    ).distinct()


@dataclass(frozen=True)
class MinHash:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``similarity``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle; a null or blank text has no shingles and never matches. Texts are never truncated. ``miss_rate`` is
    the false negative probability for a pair exactly at the threshold; it is much lower for more similar pairs.
    ``block_shingles`` limits the work per task and does not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "similarity must be in (0, 1], miss_rate in (0, 1) and shingle_words positive"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, kept)`` for every row, including duplicates.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        Rows with that id are marked ``kept``. Other columns are dropped. Empty input returns an empty result.
        """
        return self._led(documents).selectExpr(
            "doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "doc_id <=> leader.doc_id AS kept",
        )

    def remove_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each group, preserving all columns regardless of their names.

        Null ids sort last. Rows with the same id and text are deduplicated to exactly one, unless they have
        no words. Empty input returns an empty result.
        """
        is_leader = F.expr(
            "doc_order = leader.doc_order AND text_hash = leader.text_hash AS leads"
        )
        key_counts = (
            self._led(documents)
            .filter("n_shingles > 0")
            .groupBy(*DOCUMENT_KEY, is_leader)
            .count()
        )
        keyed_docs = with_document_key(documents)
        duplicate_keys = Lookup.stored(
            key_counts.filter("NOT leads OR count > 1"), *DOCUMENT_KEY
        )
        duplicate_leaders = Lookup(
            duplicate_keys.table.filter("leads"), *DOCUMENT_KEY
        ).join(keyed_docs, "left_semi")
        deduplicated = duplicate_keys.join(keyed_docs, "left_anti").unionByName(
            duplicate_leaders.dropDuplicates(DOCUMENT_KEY)
        )
        return deduplicated.select("document.*")

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        banding = Banding.fit(self.similarity, self.miss_rate)
        for batch in split_text_batches(batches):
            digests, shingle_counts, buckets = [], [], []
            for text in batch["text"]:
                words = split_words(text.as_py())
                shingles = shingle_set(words, self.shingle_words)
                digests.append(xxh3_128_digest(b" ".join(words)))
                shingle_counts.append(len(shingles))
                buckets.append(banding.buckets(shingles))
            keys = {name: batch[name] for name in ("doc_id", *DOCUMENT_KEY)}
            yield pa.record_batch(
                {
                    **keys,
                    "digest": digests,
                    "n_shingles": shingle_counts,
                    "buckets": buckets,
                }
            )

    def _led(self, documents: DataFrame) -> DataFrame:
        """Return each row's key and ``n_shingles``, with the key and id of its group's first row as ``leader``."""
        keyed_docs = with_document_key(documents).selectExpr(
            "bigint(document.doc_id)", *DOCUMENT_KEY, "binary(document.text)"
        )
        keyed_docs = keyed_docs.toDF("doc_id", *DOCUMENT_KEY, "text")
        sort_key = F.struct(*DOCUMENT_KEY, "doc_id")
        sketches = store(keyed_docs.mapInArrow(self._sketch, _SKETCH_SCHEMA))
        sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
        texts = sketches.filter("n_shingles > 0").groupBy("digest")
        texts = texts.agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("n_rows"), *sketch_aggs
        )
        # Materialize node ids as they are assigned, so a task retry cannot change an id that is already in use.
        nodes = store(texts.withColumn("node", F.monotonically_increasing_id()))

        components = connected_components(self._links(nodes, keyed_docs))
        members = checkpoint(
            nodes.join(components, "node", "left")
            .filter("n_rows > 1 OR component IS NOT NULL")
            .selectExpr("digest", "claim", "coalesce(component, node) AS component")
        )
        leaders = Lookup.stored(
            members.groupBy("component").agg(F.min("claim").alias("leader")),
            "component",
        )
        leader_by_digest = Lookup.stored(
            leaders.join(members).select("digest", "leader"), "digest"
        )
        return leader_by_digest.join(sketches.drop("buckets"), "left").withColumn(
            "leader", F.coalesce("leader", sort_key)
        )

    def _links(self, nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
        """Return verified ``(source, target)`` edges that connect all similar nodes sharing a bucket."""
        postings = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_postings = Lookup.stored(
            postings.groupBy("bucket").count().filter("count > 1"), "bucket"
        ).join(postings)
        # Use total bucket size as centrality, since the text that others were copied from is in the largest buckets.
        postings = store(
            shared_postings.selectExpr(
                "bucket", "node", "sum(count) OVER (PARTITION BY node) AS reach"
            )
        )
        candidate_nodes = nodes.join(
            postings.select("node").distinct(), "node", "left_semi"
        )
        keys = candidate_nodes.select(
            "node", *[f"claim.{name}" for name in DOCUMENT_KEY]
        )
        texts = (
            Lookup.stored(keys, *DOCUMENT_KEY)
            .join(keyed_docs)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        texts = store(texts.join(nodes.select("node", "n_shingles", "buckets"), "node"))

        leader_edges = checkpoint(
            self._confirm(_leader_candidate_sets(postings), texts)
        )
        return leader_edges.union(
            self._confirm(
                _cross_group_candidate_sets(_with_groups(postings, leader_edges)), texts
            )
        )

    def _confirm(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges between groups, given ``(circle, node, group, asks)`` rows.

        ``asks`` marks the probe nodes. Each node belongs to at most one candidate set per band.
        """
        members = checkpoint(members.join(texts.select("node", "n_shingles"), "node"))
        block_counts = self._block_counts(members)
        large_sets = block_counts.table.filter("n_asking > 1")
        if not large_sets.isEmpty():
            isolated_nodes = self._loners(
                Lookup(large_sets, "circle").join(members, "left_semi"), texts
            )
            members = checkpoint(
                members.join(isolated_nodes, ["circle", "node"], "left_anti")
            )
            block_counts = self._block_counts(members)
        block_sql = "if(asks OR n_silent = 0, pmod(xxhash64(node), n_asking), n_asking + pmod(xxhash64(node), n_silent))"
        block_pairs = (
            block_counts.join(members.join(texts.drop("n_shingles"), "node"))
            .withColumn("block", F.expr(block_sql))
            .withColumn(
                "other",
                F.expr("explode(sequence(0L, n_asking + if(asks, n_silent, 0) - 1))"),
            )
            .withColumns(
                {
                    "low_block": F.least("block", "other"),
                    "high_block": F.greatest("block", "other"),
                }
            )
            .select(*_BLOCK_PAIR_KEY, "block", "group", "asks", "buckets", "text")
        )
        partitioned = block_pairs.repartition(
            get_shuffle_partitions(block_pairs.sparkSession), *_BLOCK_PAIR_KEY
        ).sortWithinPartitions(_BLOCK_PAIR_KEY)
        return partitioned.mapInArrow(self._link_cells, "source long, target long")

    def _block_counts(self, members: DataFrame) -> Lookup:
        """Count the blocks needed for each candidate set's probe and non-probe members. A small set uses one block."""

        def count_blocks(condition: str) -> Column:
            weight = F.expr(f"sum(if({condition}, n_shingles + {TEXT_WEIGHT}, 0))")
            return F.least(
                F.ceil(weight / self.block_shingles), F.expr(f"count_if({condition})")
            )

        n_non_probe_blocks = F.when(
            count_blocks("true") > 1, count_blocks("NOT asks")
        ).otherwise(0)
        counts = members.groupBy("circle").agg(
            count_blocks("asks").alias("n_asking"), n_non_probe_blocks.alias("n_silent")
        )
        return Lookup.stored(counts.filter("n_asking > 0"), "circle")

    def _loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find members that share too few shingles with the rest of their candidate set to match any node in it."""

        def compute_shingle_hashes(text_batch: pa.Array) -> pa.Array:
            shingle_sets = (
                shingle_set(split_words(text.as_py()), self.shingle_words)
                for text in text_batch
            )
            return pa.array(
                [hash_shingles(shingles).view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )

        shingles = F.arrow_udf(compute_shingle_hashes, ArrayType(LongType()))("text")
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            members.join(texts.select("node", "text"), "node")
            .select(
                "circle",
                "node",
                "n_shingles",
                F.explode_outer(shingles).alias("shingle"),
            )
            .groupBy("circle", "shingle")
            .agg(
                F.min("node").alias("node"),
                F.max("node").alias("last"),
                F.min("n_shingles").alias("n_shingles"),
            )
            .filter("node = last")
            .groupBy("circle", "node", "n_shingles")
            .count()
            .filter(f"(n_shingles - count) * {denominator} < n_shingles * {numerator}")
            .select("circle", "node")
        )

    def _link_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_pairs, offsets in iter_complete_groups(batches, _BLOCK_PAIR_KEY):
            edges = [
                edge
                for start, end in pairwise([*offsets, len(block_pairs)])
                for edge in self._link(block_pairs[start:end])
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

    def _link(self, block_pair: pa.Table) -> Iterator[tuple[int, int]]:
        block, low_block, high_block, groups, is_probe = (
            block_pair[name].to_numpy()
            for name in ("block", *_BLOCK_PAIR_KEY[1:], "group", "asks")
        )
        probe_indices = np.flatnonzero(is_probe & (block == low_block))
        candidate_indices = np.flatnonzero(block == high_block)
        if len(probe_indices) and len(candidate_indices):
            shingle_matrix = ShingleBitMatrix(
                block_pair["text"].to_pylist(), self.shingle_words
            )
            yield from find_spanning_edges(
                shingle_matrix,
                to_matrix(block_pair["buckets"]),
                groups,
                probe_indices,
                candidate_indices,
                self._threshold,
            )
