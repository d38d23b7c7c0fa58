"""Skew-aware exact deduplication that avoids shuffling the most frequent texts.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null counts as empty.
Misra-Gries summaries find every digest that might exceed a given fraction of the rows. These candidates are counted
exactly, and the canonical row keys of the confirmed hot keys are broadcast, so their duplicates are resolved
map-side. Only the remaining groups, none of which exceeds that fraction, are shuffled by digest.

The row with the smallest ``doc_id`` in each group is kept, with null ids sorted last. If several rows share
both that id and the text, exactly one is kept.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photolocus.execution import store
from photolocus.operators.joins import Lookup

HOT_KEY_FRACTION = 1 / 2048


def text_digest(text: str | Column) -> Column:
    """Return the binary SHA-256 of whitespace-normalised text. Single spaces need no replacement and are skipped."""
    normalised = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.unhex(F.sha2(normalised, 256))


def misra_gries(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``n_counters`` rows ``(digest, at_least)``, undercounting by at most ``total / n_counters``."""
    counters = pa.table(
        {"digest": pa.array([], pa.binary()), "at_least": pa.array([], pa.int64())}
    )
    for batch in batches:
        increments = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=counters.schema
        )
        merged = pa.concat_tables([counters, increments]).group_by(
            "digest", use_threads=False
        )
        merged = merged.aggregate([("at_least", "sum")])
        counts = merged["at_least_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        counters = pa.table([merged["digest"], counts], schema=counters.schema).filter(
            counts > 0
        )
    yield from counters.to_batches()


def _find_hot_keys(rows: DataFrame, hot_share: float) -> DataFrame:
    """Return the exact size and canonical row key of each group with more than ``hot_share`` of the rows.

    The summaries undercount by at most half that fraction, so fewer than ``2 / hot_share`` candidates need verifying.
    """
    threshold = max(rows.count() * hot_share, 1)
    summarise = partial(misra_gries, n_counters=math.ceil(2 / hot_share))
    summaries = rows.select("digest").mapInArrow(
        summarise, "digest binary, at_least long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("at_least").alias("n"))
        .filter(F.col("n") > threshold / 2)
    )
    return (
        rows.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min("claim").alias("winner"))
        .filter(F.col("group_size") > threshold)
    )


def _with_canonical_keys(
    documents: DataFrame, payload: Column, hot_share: float
) -> DataFrame:
    """Return ``digest``, row key (``claim``), ``payload``, ``group_size`` and canonical row key (``winner``)."""
    row_id = F.monotonically_increasing_id()
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", row_id.alias("row_no")
    )
    rows = store(
        documents.select(
            text_digest("text").alias("digest"),
            row_key.alias("claim"),
            payload.alias("payload"),
        )
    )
    hot_keys = Lookup.stored(_find_hot_keys(rows, hot_share), "digest")
    digest_window = Window.partitionBy("digest")
    aggregates = {
        "group_size": F.count("*").over(digest_window),
        "winner": F.min("claim").over(digest_window),
    }
    return hot_keys.join(rows).unionByName(
        hot_keys.join(rows, "left_anti").withColumns(aggregates)
    )


def mark_duplicates(
    documents: DataFrame, hot_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each input row, without shuffling text."""
    return _with_canonical_keys(documents, F.col("doc_id"), hot_share).selectExpr(
        "payload AS doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim = winner AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def remove_duplicates(
    documents: DataFrame, hot_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Deduplicate by text, preserving all columns regardless of their names. Empty input gives an empty result."""
    return (
        _with_canonical_keys(documents, F.struct("*"), hot_share)
        .filter("claim = winner")
        .select("payload.*")
    )
