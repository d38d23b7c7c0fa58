"""Remove near-duplicate lines using an exact set-similarity join in plain Spark SQL.

Each line is treated as a set of words split on ASCII whitespace. A line is removed if its Jaccard similarity to any
earlier line, retained or not, meets the threshold. Lines are ordered by ``doc_id``, nulls last, then by line number.
Rows with the same id and text are treated as one document, and each of them gets the same result.

1. Exact duplicates are resolved by aggregation, so each distinct line enters the join only once.
2. Words are sorted by ascending frequency, and only each line's prefix (its rarest words) is indexed.
3. Postings for the same word form a candidate pair if they pass the length, positional and bitmap filters. A
   semi-join drops the many unmatched postings without materializing pairs. Words with over 10,000 postings skip
   the semi-join and are joined in slices, which bounds the number of pairs a task compares for any word.
4. Each line is verified against the earliest line containing its words, which resolves a large cluster of near
   duplicates in linear time. Only the remaining lines are paired with all earlier candidates.

Texts are re-read wherever they are needed; only lines being verified are shuffled as text.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, store
from photolocus.llm.tables import DOCUMENT_KEY, with_document_key
from photolocus.operators.joins import (
    MAX_SLICE_PAIRS,
    Lookup,
    salted_join,
    get_max_slice_rows,
)

SIMILARITY_THRESHOLD = 0.8
# Number of hash buckets for word counts. Must be a power of two. The ordering affects performance, not results.
RARITY_BUCKETS = 1 << 18
# Only lines with more words than this need the second half of the bitmap.
WIDE_BITMAP_WORDS = 72
# A token is a word's frequency level followed by this many hash bits, which include the bucket bits.
_HASH_BITS = 25


def _normalize_whitespace(text: str) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces. Checking first is much cheaper than replacing."""
    needs_normalizing = " OR ".join(
        f"contains({text}, char({code}))" for code in b"\t\v\f\r"
    )
    return F.expr(
        rf"if({needs_normalizing}, regexp_replace({text}, '[\\x09\\x0B-\\x0D]', ' '), {text})"
    )


def _distinct_words_sql(line: str) -> str:
    words = f"array_distinct(split(trim({line}), ' '))"
    return f"if(contains({line}, '  '), array_remove({words}, ''), {words})"


def _frequency_level(count: Column) -> Column:
    return (2 * F.log(count)).cast("int")


def _build_frequency_table(texts: DataFrame, n_buckets: int) -> Column:
    """Build an array of corpus-wide frequency levels per hash bucket, shifted to their bit position in a token.

    Each row counts several buckets so that the aggregation's hash table fits in the CPU cache.
    """
    words = texts.select(F.explode(F.split("text", "\n")).alias("line")).selectExpr(
        "explode(split(line, ' ')) AS word"
    )
    buckets = words.selectExpr(f"hash(word) & {n_buckets - 1} AS id").union(
        texts.sparkSession.range(n_buckets)
    )
    buckets = buckets.selectExpr("shiftright(id, 4) AS row_no", "id & 15 AS slot")
    levels = [
        F.shiftleft(
            _frequency_level(F.expr(f"count(*) FILTER (WHERE slot = {slot})")),
            _HASH_BITS,
        )
        for slot in range(16)
    ]
    level_rows = buckets.groupBy("row_no").agg(F.array(*levels).alias("levels"))
    return level_rows.agg(
        F.expr("flatten(sort_array(collect_list(struct(row_no, levels))).levels)")
    ).scalar()


class _SimilarityFilters:
    """SQL expression builders for a Jaccard threshold. Integer arithmetic avoids losing matches to rounding."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.part, self.whole = (
            f"{n}L"
            for n in Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def extra_words(self, size: str) -> str:
        """Return SQL for a long line's extra prefix length. Requiring that much more overlap prunes chance matches."""
        return f"({size} * {self.part} DIV (80 * {self.whole}))"

    def prefix_length(self, size: str) -> str:
        return f"int({size} * ({self.whole} - {self.part}) DIV {self.whole} + 1 + {self.extra_words(size)})"

    def enough(self, overlap: str, sizes: str) -> str:
        """Return SQL testing whether ``overlap`` meets the threshold for two sets with combined size ``sizes``."""
        return f"({overlap}) * ({self.whole} + {self.part}) >= ({sizes}) * {self.part}"

    def may_match(self, left: str, right: str) -> str:
        """Return SQL for the bitmap, length and positional filters on two postings of the same word.

        ``left`` and ``right`` are column name prefixes. Each word flips one bitmap bit, so the Hamming distance
        between two bitmaps is a lower bound on the number of differing words.
        """
        bitmap_xor = f"({left}bitmap ^ {right}bitmap)"
        half_xor = f"({left}half_bitmap ^ {right}half_bitmap)"
        hamming_distance = f"coalesce(bit_count({half_xor}) + bit_count({bitmap_xor} ^ {half_xor}), bit_count({bitmap_xor}))"
        min_size = f"least({left}size, {right}size)"
        sizes = f"{left}size + {right}size"
        remaining_words = (
            f"least({left}size - {left}position, {right}size - {right}position)"
        )
        return (
            f"{hamming_distance} * ({self.whole} + {self.part}) <= ({sizes}) * ({self.whole} - {self.part})"
            f" AND {min_size} * {self.whole} >= greatest({left}size, {right}size) * {self.part}"
            f" AND {self.enough(f'{remaining_words} + {self.extra_words(min_size)}', sizes)}"
        )


def _build_line_signatures(
    texts: DataFrame, filters: _SimilarityFilters, n_buckets: int
) -> DataFrame:
    """Compute each non-blank line's location (``place``), ``digest``, distinct word count, ``prefix`` and bitmaps.

    Two words may hash to the same token. Collisions only cause false positives, which verification removes.
    """
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # A lambda cannot contain a subquery, but it can reference a column that Catalyst later replaces with one.
    lines = lines.filter("trim(line) <> ''").withColumn(
        "rarity", _build_frequency_table(texts, n_buckets)
    )
    token = f"coalesce(rarity[hash(word) & {n_buckets - 1}] | (hash(word) & {(1 << _HASH_BITS) - 1}), 0)"
    tokenized = lines.select(
        F.struct(*DOCUMENT_KEY, "line_no").alias("place"),
        F.expr("unhex(left(sha2(line, 256), 32)) AS digest"),
        F.expr(
            f"sort_array(transform({_distinct_words_sql('line')}, word -> {token})) AS tokens"
        ),
    )
    half_bitmap = "aggregate(tokens, 0L, (bits, token) -> if(token & 64 = 0, bits, bits ^ shiftleft(1L, token)))"
    return tokenized.selectExpr(
        "place",
        "digest",
        "size(tokens) AS size",
        f"slice(tokens, 1, {filters.prefix_length('size(tokens)')}) AS prefix",
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, token)) AS bitmap",
        f"if(size(tokens) > {WIDE_BITMAP_WORDS}, {half_bitmap}, NULL) AS half_bitmap",
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "token"}
    )


def _build_prefix_postings(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "line_id",
        "size",
        "bitmap",
        "half_bitmap",
        "posexplode(prefix) AS (position, token)",
    )


def _split_hot_token_postings(lines: DataFrame) -> list[DataFrame]:
    """Return postings for tokens whose pairs fit in one task, followed by postings for hot tokens, if any."""
    max_postings = min(
        get_max_slice_rows(lines.sparkSession), math.isqrt(MAX_SLICE_PAIRS)
    )
    # A token's posting count is bounded by its bucket's word count, so only high frequency levels need counting.
    min_frequent_token = F.shiftleft(_frequency_level(F.lit(max_postings)), _HASH_BITS)
    frequent_postings = _build_prefix_postings(
        lines.filter(F.array_max("prefix") >= min_frequent_token)
    ).filter(F.col("token") >= min_frequent_token)
    hot_tokens = Lookup.stored(
        frequent_postings.groupBy("token")
        .count()
        .filter(F.col("count") > max_postings)
        .select("token"),
        "token",
    )
    if not hot_tokens.n_bytes:
        return [_build_prefix_postings(lines)]
    return [
        hot_tokens.join(_build_prefix_postings(lines), "left_anti"),
        hot_tokens.join(frequent_postings, "left_semi"),
    ]


def _candidate_postings(lines: DataFrame, filters: _SimilarityFilters) -> DataFrame:
    """Return postings that may have a match. All hot-token postings are retained for the later salted join."""
    regular_postings, *hot_postings = _split_hot_token_postings(lines)
    # Without the coalesce, Catalyst infers different null checks for each side, which prevents shuffle reuse.
    is_candidate = f"coalesce({filters.may_match('one.', 'other.')} AND one.line_id <> other.line_id, false)"
    join_condition = F.expr(f"one.token = other.token AND {is_candidate}")
    return reduce(
        DataFrame.unionByName,
        hot_postings,
        regular_postings.alias("one").join(
            regular_postings.alias("other"), join_condition, "left_semi"
        ),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, place)`` for every occurrence of a line after the first.

    ``place`` is null when it equals that of the first occurrence, which happens for duplicate input rows.
    """
    groups = lines.groupBy("digest").agg(
        F.min(F.struct("place", "line_id")).alias("first"), F.count("*").alias("n")
    )
    duplicates = (
        Lookup.stored(groups.filter("n > 1").drop("n"), "digest")
        .join(lines)
        .filter("line_id <> first.line_id")
    )
    return checkpoint(
        duplicates.selectExpr("line_id", "nullif(place, first.place) AS place")
    )


def _candidates(
    probes: DataFrame, index: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return candidate pairs of a ``place`` and an earlier ``other_place`` that pass all filters."""
    return (
        salted_join(probes, _with_other_prefix(index), ["token"])
        .filter(f"{filters.may_match('', 'other_')} AND other_place < place")
        .groupBy("place", "other_place", F.expr("least(size, other_size) AS smaller"))
        .agg(F.count("*").alias("n_shared"))
        .filter(f"n_shared > {filters.extra_words('smaller')}")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the ``place`` of each candidate pair whose exact Jaccard similarity meets the threshold."""
    pairs = checkpoint(pairs.select("place", "other_place"))
    required_lines = pairs.selectExpr("inline(array(place, other_place))")
    required_lines = required_lines.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("line_nos")
    )
    matched = Lookup.stored(required_lines, *DOCUMENT_KEY).join(texts)
    # The outer lambda binds the split result so the text is split once rather than once per line.
    select_lines_sql = "transform(array(split(text, '\n')), lines -> transform(line_nos, no -> struct(no, lines[no])))[0]"
    matched = matched.select(
        *DOCUMENT_KEY, F.inline(F.expr(select_lines_sql)).alias("line_no", "line")
    )
    lines = checkpoint(
        matched.select(F.struct(*DOCUMENT_KEY, "line_no").alias("end"), "line")
    )
    endpoints = salted_join(
        pairs.selectExpr("*", "explode(array(place, other_place)) AS end"),
        lines,
        ["end"],
    )
    word_sets = [
        F.expr(_distinct_words_sql(line)).alias(name)
        for line, name in [("one", "words"), ("other", "other_words")]
    ]
    line_pairs = endpoints.groupBy(pairs.columns).agg(
        F.min("line").alias("one"), F.max("line").alias("other")
    )
    is_similar = filters.enough(
        "size(array_intersect(words, other_words))", "size(words) + size(other_words)"
    )
    # The generator blocks predicate pushdown, which would duplicate the split expressions.
    return (
        line_pairs.select("place", F.inline(F.array(F.struct(*word_sets))))
        .filter(is_similar)
        .select("place")
    )


def find_duplicate_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rarity_buckets: int = RARITY_BUCKETS,
) -> DataFrame:
    """Return the key of each document with duplicate lines, and their zero-based line numbers as ``removed``."""
    filters = _SimilarityFilters(threshold)
    texts = with_document_key(documents).select(
        *DOCUMENT_KEY, _normalize_whitespace("document.text").alias("text")
    )
    lines = store(
        _build_line_signatures(texts, filters, rarity_buckets).withColumn(
            "line_id", F.monotonically_increasing_id()
        )
    )
    exact_duplicates = _find_exact_duplicates(lines)
    distinct_lines = Lookup(exact_duplicates.select("line_id"), "line_id").join(
        lines.drop("place", "digest"), "left_anti"
    )
    candidate_postings = checkpoint(_candidate_postings(distinct_lines, filters))
    postings = checkpoint(
        candidate_postings.join(lines.select("line_id", "place"), "line_id").drop(
            "line_id"
        )
    )

    earliest_postings = checkpoint(
        postings.groupBy("token")
        .agg(F.min_by(F.struct("*"), "place").alias("row"))
        .select("row.*")
    )
    best_candidate = F.max_by("other_place", F.struct("n_shared", "other_place")).alias(
        "other_place"
    )
    first_pass_pairs = (
        _candidates(postings, earliest_postings, filters)
        .groupBy("place")
        .agg(best_candidate)
    )
    first_pass_matches = Lookup.stored(
        _verified(first_pass_pairs, texts, filters), "place"
    )
    second_pass_matches = _verified(
        _candidates(first_pass_matches.join(postings, "left_anti"), postings, filters),
        texts,
        filters,
    )

    removed = (
        exact_duplicates.select("place")
        .dropna()
        .union(first_pass_matches.table)
        .union(second_pass_matches)
    )
    return (
        removed.select("place.*")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("removed"))
    )


def _with_deduplicated_text(
    documents: DataFrame, threshold: float, rarity_buckets: int
) -> DataFrame:
    duplicate_lines = Lookup.stored(
        find_duplicate_lines(documents, threshold, rarity_buckets), *DOCUMENT_KEY
    )
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no])"
    kept_text_sql = f"transform(array(split(document.text, '\n')), lines -> array_join({kept_lines_sql}, '\n'))[0]"
    return duplicate_lines.join(with_document_key(documents), "left").selectExpr(
        "document",
        f"if(removed IS NULL, document.text, {kept_text_sql}) AS text",
        "sort_array(coalesce(removed, array())) AS removed_lines",
    )


def report_removed_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rarity_buckets: int = RARITY_BUCKETS,
) -> DataFrame:
    """Return ``(doc_id, text, removed_lines)`` per row: the deduplicated text and zero-based removed line numbers.

    Null texts and texts with no duplicate lines are unchanged. Empty input returns an empty result.
    """
    deduplicated = _with_deduplicated_text(
        documents.select("doc_id", "text"), threshold, rarity_buckets
    )
    return deduplicated.select("document.doc_id", "text", "removed_lines")


def remove_duplicate_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rarity_buckets: int = RARITY_BUCKETS,
    min_kept_share: float = 0.0,
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all other columns regardless of their names.

    A document is dropped if it retains no words, or less than ``min_kept_share`` of them, since a near duplicate
    is reduced to just its edited lines. Documents that had no words are kept. Empty input returns an empty result.
    """
    deduplicated = _with_deduplicated_text(documents, threshold, rarity_buckets)
    n_kept_words, n_words = (
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        for text in ("text", "document.text")
    )
    deduplicated = deduplicated.filter(
        (F.size("removed_lines") == 0)
        | (n_kept_words >= F.greatest(min_kept_share * n_words, F.lit(1)))
    )
    return deduplicated.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")
