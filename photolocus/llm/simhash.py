"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Two fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` bit blocks, so each distinct
fingerprint is assigned to one shard per block. Shards too large for one tree are split again on blocks of their
remaining bits. Each tree is built and searched in the task that receives its shard, because broadcasting the trees
would collect every fingerprint in one process. Tasks emit a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from photolocus.execution import checkpoint
from photolocus.llm.batches import split_batch
from photolocus.llm.bk_trees import BkForest
from photolocus.llm.tables import DOCUMENT_KEY, with_document_key
from photolocus.operators.components import connected_components, find_component_roots
from photolocus.operators.joins import Lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TREE_SIZE = 32_768
SEED = 42

_SHARD_KEY = ["mask", "bits"]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[start:] for start in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a
    single shingle, and a null or blank text returns 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_simhashes, LongType())(text.cast("binary"))


def _finer_masks_sql(mask: int, n_blocks: int) -> str:
    """Build a SQL array of masks, each extending ``mask`` with one of ``n_blocks`` blocks of its unset bits."""
    bits = np.left_shift(1, np.arange(64))
    blocks = np.array_split(bits[bits & mask == 0], n_blocks)
    return f"array({', '.join(f'{mask | block.sum()}L' for block in blocks)})"


def shards(fingerprints: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    """Shard fingerprints into ``members`` arrays of 2 to ``tree_size`` distinct values.

    Any two fingerprints within ``max_distance`` share at least one shard.
    """
    if tree_size < 2**max_distance:
        raise ValueError("A tree must hold at least 2 ** max_distance fingerprints")
    pending, masks, completed = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, {_finer_masks_sql(mask, max_distance + 1)}" for mask in masks
        )
        members = pending.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        members = members.withColumn("bits", F.expr("fingerprint & mask"))
        oversized = Lookup.stored(
            members.groupBy(_SHARD_KEY).count().filter(F.col("count") > tree_size),
            *_SHARD_KEY,
        )
        masks = [
            mask for (mask,) in oversized.table.select("mask").distinct().collect()
        ]
        completed.append(oversized.join(members, "left_anti"))
        pending = oversized.join(members, "left_semi")
    grouped = (
        reduce(DataFrame.unionByName, completed)
        .groupBy(_SHARD_KEY)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return grouped.filter("size(members) > 1").select("members")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(batch, batch["members"].value_lengths(), TREE_SIZE):
            members = chunk["members"].flatten().to_numpy()
            forest = BkForest(members, chunk["members"].value_lengths().to_numpy())
            roots = np.arange(len(members))
            for left, right in forest.pairs_within(max_distance):
                roots = find_component_roots(len(members), roots[left], roots[right])[
                    roots
                ]
            has_edge = members != members[roots]
            yield pa.record_batch(
                {"source": members[has_edge], "target": members[roots[has_edge]]}
            )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> Lookup:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum ``claim``, returned as ``leader``."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("claim").alias("claim"), F.count("*").alias("n")
        )
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = shards(distinct, max_distance, tree_size).mapInArrow(
        find_edges, "source long, target long"
    )
    members = checkpoint(
        distinct.join(
            connected_components(edges).withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "claim", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = Lookup.stored(
        members.groupBy("component").agg(F.min("claim").alias("leader")), "component"
    )
    return Lookup.stored(
        representatives.join(members).select("fingerprint", "leader"), "fingerprint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates. Other columns are dropped.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, including those of null and blank
    texts. ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Texts are never truncated, and empty input returns an empty result.
    """
    fingerprints = documents.select(
        F.col("doc_id").alias("claim"), fingerprint(F.col("text"), shingle_words)
    )
    fingerprints = checkpoint(fingerprints.toDF("claim", "fingerprint"))
    grouped = _find_group_representatives(fingerprints, max_distance, tree_size).join(
        fingerprints, "left"
    )
    return grouped.selectExpr(
        "claim AS doc_id", "fingerprint", "coalesce(leader, claim) AS component_id"
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    All columns are preserved, regardless of their names. Null ids sort last, and rows with the same id and text
    are deduplicated to one. Empty input returns an empty result.
    """
    rows = with_document_key(documents).select(
        "document", F.struct(*DOCUMENT_KEY).alias("claim")
    )
    fingerprints = checkpoint(
        rows.select(
            "claim",
            fingerprint(F.col("document.text"), shingle_words).alias("fingerprint"),
        )
    )
    grouped = _find_group_representatives(fingerprints, max_distance, tree_size).join(
        fingerprints
    )
    key_counts = grouped.groupBy("claim", F.expr("claim = leader AS leads")).count()
    duplicate_keys = Lookup.stored(
        key_counts.filter("NOT leads OR count > 1").drop("count"), "claim"
    )
    tied_representatives = Lookup(duplicate_keys.table.filter("leads"), "claim").join(
        rows, "left_semi"
    )
    deduplicated = duplicate_keys.join(rows, "left_anti").unionByName(
        tied_representatives.dropDuplicates(["claim"])
    )
    return deduplicated.select("document.*")
