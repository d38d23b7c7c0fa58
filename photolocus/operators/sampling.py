"""Weighted sampling of a few rows to initialise an algorithm, such as initial centres or pivots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.operators.ranking import top_k_per_group


def _prefilter_candidates(
    df: DataFrame, n: int, n_rows: int, keys: Sequence[str], seed: int, weight: str
) -> DataFrame:
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) + 1) / 2.0**53
    scored = df.withColumn("_wait", -F.log(uniform) / F.expr(weight))
    fraction = (2 * n + 100) / max(n_rows, 1)
    return (
        scored.filter(F.col("_wait") <= -math.log1p(-fraction))
        if fraction < 1
        else scored
    )


def weighted_sample(
    df: DataFrame,
    n: int,
    n_rows: int,
    keys: Sequence[str],
    seed: int = 0,
    weight: str = "1",
) -> DataFrame:
    """Sample ``n`` of the ``n_rows`` rows without replacement, weighted by ``weight``, which must be at least 1.

    Each row gets an exponentially distributed score hashed from its unique ``keys``, and the lowest scores are
    selected, so the result is independent of partitioning. Rows are prefiltered to about twice the sample size;
    otherwise each of many tasks would return its own top ``n`` rows.
    """
    return (
        _prefilter_candidates(df, n, n_rows, keys, seed, weight)
        .orderBy("_wait", *keys)
        .limit(n)
        .drop("_wait")
    )


def repeated_weighted_sample(
    df: DataFrame,
    n: int,
    n_rows: int,
    keys: Sequence[str],
    n_draws: int,
    seed: int = 0,
    weight: str = "1",
) -> DataFrame:
    """Draw independent samples as in :func:`weighted_sample`, adding ``draw_no`` and a per-sample ``rank_no``."""
    replicated = df.withColumn(
        "draw_no", F.explode(F.sequence(F.lit(1), F.lit(n_draws)))
    )
    candidates = _prefilter_candidates(
        replicated, n, n_rows, [*keys, "draw_no"], seed, weight
    )
    return top_k_per_group(candidates, ["draw_no"], ["_wait", *keys], n).drop("_wait")
