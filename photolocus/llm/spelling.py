"""Group rare spelling variants under a frequent word at edit distance one, using a trie of letter counts.

The upper trie levels are implemented as a shuffle. When two count vectors each have one surplus letter, decrementing
both surpluses makes them equal. Each word is therefore assigned to the shard for its count prefix, and to the shard
for each single decrement of that prefix, so every pair within the edit budget is matched in exactly one shard. Shards
too large for a task are split on further counts. Tasks search the lower levels and emit one summary per word rather
than the pairs.
"""

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from photolocus.execution import checkpoint_with_metrics, get_shuffle_partitions, store
from photolocus.llm.batches import expand_counts, iter_complete_groups
from photolocus.llm.frequency_tries import (
    COUNT_MASK,
    N_GROUPS,
    FrequencyForest,
    PackedWords,
    shift_for_depth,
)
from photolocus.operators.joins import Lookup

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 7, 2
# A word can only be a variant of a word that is at least this many times as frequent.
MIN_RATIO = 10
WORDS_PER_TRIE = 4096
# Number of additional trie levels used to split an oversized shard.
SHARD_LEVELS = 5

_TRIE_KEY = ["shard", "slice"]
_NEIGHBOUR_SUMMARY_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` Latin-1 letters, lowercasing A to Z.

    Null and empty texts produce no rows, and duplicate rows are processed separately.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}+"), 0
    )
    # translate() is slow, so skip it for the majority of words that are already lowercase.
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lowercased)
    return documents.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", word
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``(word, n)`` counts for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def _frequency_vector(word_col: str) -> Column:
    def compute_vectors(words: pa.Array) -> pa.Array:
        return pa.array(PackedWords(words).vectors())

    return F.arrow_udf(compute_vectors, LongType())(word_col)


def _descend(members: DataFrame, levels: range) -> DataFrame:
    """Split oversized shards on the counts at ``levels``.

    Rows whose ``lowered`` vector has not been decremented yet are also replicated once per possible decrement.
    """
    vector_exprs = ["lowered"]
    for shift in (shift_for_depth(level + 1) for level in levels):
        count = f"(shiftright(vector, {shift}) & {COUNT_MASK})"
        can_decrement = f"n_slices > 1 AND lowered = vector AND ({count} > 0 OR octet_length(word) > {COUNT_MASK})"
        vector_exprs.append(
            f"if({can_decrement}, vector ^ shiftleft({count} ^ (({count} - 1) & {COUNT_MASK}), {shift}), NULL)"
        )
    exploded = members.withColumn(
        "lowered", F.expr(f"explode(array({', '.join(vector_exprs)}))")
    ).filter("lowered IS NOT NULL")
    return exploded.withColumn(
        "shard",
        F.expr(
            f"if(n_slices > 1, shiftright(lowered, {shift_for_depth(levels.stop)}), shard)"
        ),
    )


def shards(words: DataFrame, trie_words: int = WORDS_PER_TRIE) -> DataFrame:
    """Assign ``(word, n)`` rows to ``(shard, slice)`` groups of up to roughly ``trie_words`` rows.

    Only shards of anagrams, which letter counts cannot separate, have ``n_slices > 1``. Neighbours become equal after
    deleting at most one letter from each, so in those shards a word is assigned to the slice of each deletion variant.
    """
    members = store(
        words.select(
            "word", F.col("n").cast("long"), _frequency_vector("word").alias("vector")
        )
    )
    members = members.selectExpr(
        "*", "vector AS lowered", "0L AS shard", "2L AS n_slices"
    )
    n_slices = F.expr(
        f"if(count(*) > {trie_words}, ceil(sum(length(word) + 1) / {trie_words}), 1) AS n_slices"
    )
    for depth in range(0, N_GROUPS, SHARD_LEVELS):
        members = _descend(
            members, range(depth, min(depth + SHARD_LEVELS, N_GROUPS))
        ).drop("n_slices")
        oversized = Lookup.stored(
            members.groupBy("shard").agg(n_slices).filter("n_slices > 1"), "shard"
        )
        if oversized.table.isEmpty():
            return members.selectExpr("*", "1L AS n_slices", "0L AS slice")
        members = oversized.join(members, "left").fillna({"n_slices": 1})
    deletion_variant = "concat(left(word, place), substr(word, place + 2))"
    slices = f"array_distinct(transform(sequence(0, length(word)), place -> crc32({deletion_variant}) % n_slices))"
    return members.withColumn(
        "slice", F.expr(f"explode(if(n_slices > 1, {slices}, array(0L)))")
    )


def _find_single_edit_pairs(
    members: pa.Table, trie_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows at edit distance one, excluding those owned by another shard or slice."""
    vectors, decremented, n_slices = (
        members[name].to_numpy() for name in ("vector", "lowered", "n_slices")
    )
    # Words with the same decremented count share a root. Pairs within that root belong to their original shard.
    is_root_start = np.diff(vectors - decremented, prepend=0) != 0
    is_root_start[trie_starts] = True
    roots = np.cumsum(is_root_start) - 1
    root_costs = (vectors != decremented)[is_root_start].astype(int)
    left, offsets = expand_counts(
        expand_counts(np.diff(roots[trie_starts], append=len(root_costs)))[1] + 1
    )
    is_candidate = (offsets > 0) | (root_costs[left] == 0)
    left, right = left[is_candidate], (left - offsets)[is_candidate]

    forest = FrequencyForest(roots, decremented, PackedWords(members["word"]))
    for longer, shorter, edit_positions in forest.near_pairs(
        left, right, root_costs[left] + root_costs[right]
    ):
        is_owned = n_slices[longer] == 1
        for pair in np.flatnonzero(~is_owned):
            word, slice_id = (
                members[name][longer[pair]].as_py() for name in ("word", "slice")
            )
            deletion_variant = (
                word[: edit_positions[pair]] + word[edit_positions[pair] + 1 :]
            )
            is_owned[pair] = (
                zlib.crc32(deletion_variant.encode()) % n_slices[longer[pair]]
                == slice_id
            )
        yield longer[is_owned], shorter[is_owned]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for members, trie_starts in iter_complete_groups(batches, _TRIE_KEY):
        sort_order = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(sort_order)
        best_ranks = np.full(len(members), len(members) - 1)
        n_near = np.zeros(len(members), int)
        for pairs in _find_single_edit_pairs(members, trie_starts):
            for rows, neighbours in (pairs, pairs[::-1]):
                np.add.at(n_near, rows, 1)
                np.minimum.at(best_ranks, rows, ranks[neighbours])
        best_neighbours = members.select(["word", "n"]).take(
            pa.array(sort_order[best_ranks], mask=n_near == 0)
        )
        columns = [members["word"], members["n"], n_near, *best_neighbours.columns]
        should_emit = (n_near > 0) | (
            members["vector"].to_numpy() == members["lowered"].to_numpy()
        )
        yield from pa.table(columns, ["word", "n", "n_near", "best", "best_n"]).filter(
            should_emit
        ).to_batches()


def find_edit_neighbours(
    words: DataFrame, trie_words: int = WORDS_PER_TRIE
) -> DataFrame:
    """Summarise the neighbours at edit distance one for distinct ``(word, n)`` rows.

    Adds the neighbour count ``n_near``, the most frequent neighbour ``best`` and its frequency ``best_n``.
    """
    sharded = shards(words, trie_words).repartition(
        get_shuffle_partitions(words.sparkSession), *_TRIE_KEY
    )
    ordered = sharded.sortWithinPartitions(
        *_TRIE_KEY, F.expr("abs(vector - lowered)"), "lowered"
    )
    best_neighbour = F.expr(
        "min(struct(-best_n AS n, best AS word)) FILTER (WHERE best IS NOT NULL) AS best"
    )
    return (
        ordered.mapInArrow(_summarise, _NEIGHBOUR_SUMMARY_SCHEMA)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour)
        .selectExpr("word", "n", "n_near", "best.word AS best", "-best.n AS best_n")
    )


def _resolve_roots(edges: DataFrame) -> Lookup:
    """Resolve ``(form, root)`` chains to their final root by pointer jumping, doubling the distance in each pass."""
    edges, n_updated = checkpoint_with_metrics(edges, F.count("*"))
    while n_updated:
        next_hops = Lookup(edges.toDF("root", "next"), "root").join(edges, "left")
        next_hops, n_updated = checkpoint_with_metrics(next_hops, F.count("next"))
        edges = next_hops.select("form", F.coalesce("next", "root").alias("root"))
    return Lookup(edges, "form")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    trie_words: int = WORDS_PER_TRIE,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in ``occurrences`` kept by :func:`count_words`.

    Words are neighbours if they differ by one code point insertion, deletion or substitution. A word's ``form`` is its
    most frequent neighbour, with ties broken by code point order, provided it occurs at least ``min_ratio`` times as
    often. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, duplicate rows are counted, and words are never truncated.
    Empty input returns an empty result. ``trie_words`` limits task size and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    is_variant = F.col("best_n") >= min_ratio * F.col("n")
    form_columns = {
        "form": F.when(is_variant, F.col("best")),
        "form_n": F.when(is_variant, F.col("best_n")),
    }
    neighbours = find_edit_neighbours(
        count_words(occurrences, min_length, min_count), trie_words
    )
    words = store(neighbours.withColumns(form_columns).drop("best", "best_n"))
    # Only the few words frequent enough to be a form themselves can be intermediate nodes in a chain.
    edges = words.filter(
        F.col("form").isNotNull() & (F.col("n") >= min_ratio * min_count)
    )
    resolved = _resolve_roots(edges.selectExpr("word AS form", "form AS root")).join(
        words, "left"
    )
    return resolved.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
