"""Detect toxic passages as maximum-scoring segments of word log-odds.

A token is a lowercased word or its prefix stem, which groups inflected forms. Token log-odds between toxic and
clean documents are estimated with a Dirichlet prior. Each word is scored with the higher log-odds of its two
tokens, if significantly positive; all other words get a small penalty. The Ruzzo-Tompa algorithm finds all maximal
segments in linear time, so a short passage has the same segment score regardless of document length.

High segment scores in clean text follow an extreme value distribution (Karlin and Altschul), which is fitted to the
clean examples and gives each passage a p-value. Passage evidence is then summed per document and calibrated.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_hexdigest, xxh64_intdigest

from photolocus.execution import checkpoint_with_metrics, store
from photolocus.llm.batches import broadcast_per_worker, split_text_batches
from photolocus.llm.tables import DOCUMENT_KEY, with_document_key
from photolocus.operators.joins import Lookup

STEM_LENGTH = 5
# Dirichlet pseudocount per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 5.0
# A token is significant if its log-odds and likelihood-ratio statistic both meet these thresholds.
MIN_LOG_ODDS, MIN_G_STATISTIC = 1.0, 9.0
# Longer words are replaced by a prefix plus a hash of the full word, to keep lexicon entries short.
MAX_TOKEN_LENGTH = 32
# Training limits: sample about MAX_EXAMPLES labels per class, or fewer if they yield more than MAX_TOKENS tokens.
MAX_EXAMPLES, MAX_TOKENS = 100_000, 250_000
# Significance level: the maximum probability that a clean text of the same length has a passage scoring as high.
MAX_P_VALUE = 0.05
# MinHash LSH band count and hashes per band. Examples that match on any band are treated as near-duplicates.
FAMILY_BANDS, FAMILY_BAND_HASHES = 6, 4

_WORD_PATTERN = re.compile(r"\w+")
_SKETCH_TYPE = pa.struct({"n_words": pa.int64(), "bands": pa.list_(pa.int64())})
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


class Segment(NamedTuple):
    """A word span from ``first`` to ``last`` inclusive, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def maximal_segments(
    word_scores: Iterable[tuple[int, float]], cost: float
) -> list[Segment]:
    """Find all maximal-scoring segments from ``(position, score)`` pairs. Unlisted positions score ``-cost``."""
    segments, back_pointers, total_score = [], [], 0.0
    for n_scored, (position, score) in enumerate(word_scores):
        first = position
        before = total_score - cost * (position - n_scored)
        after = before + score
        total_score = total_score + score
        candidate = len(segments) - 1
        while True:
            # Each segment points to the previous one with a lower starting score, keeping the search linear overall.
            while candidate >= 0 and segments[candidate].before >= before:
                candidate = back_pointers[candidate]
            if candidate < 0 or segments[candidate].after >= after:
                break
            first = segments[candidate].first
            before = segments[candidate].before
            back_pointer = back_pointers[candidate]
            del segments[candidate:], back_pointers[candidate:]
            candidate = back_pointer
        segments.append(Segment(first, position, before, after))
        back_pointers.append(candidate)
    return segments


def _words(text: str | None) -> list[str]:
    return list(map(str.lower, _WORD_PATTERN.findall(text or "")))


def _word_to_token(word: str) -> str:
    return (
        word
        if len(word) <= MAX_TOKEN_LENGTH
        else f"{word[:STEM_LENGTH]}#{xxh64_hexdigest(word.encode())}"
    )


def _stem(word: str) -> str:
    return word[:STEM_LENGTH] + "-" if len(word) >= STEM_LENGTH else word


class Lexicon:
    """Log-odds of the significant tokens, with ``cost`` as the penalty for any other word."""

    def __init__(self, log_odds: dict[str, float], cost: float):
        self._log_odds, self._cost = log_odds, cost
        self._beginnings = {token[:STEM_LENGTH] for token in log_odds}

    def segments(self, words: list[str]) -> list[Segment]:
        candidates = (
            (i, word)
            for i, word in enumerate(words)
            if word[:STEM_LENGTH] in self._beginnings
        )
        lookup = self._log_odds.get
        word_scores = (
            (i, max(lookup(_word_to_token(word), 0), lookup(_stem(word), 0)))
            for i, word in candidates
        )
        return maximal_segments(
            ((i, score) for i, score in word_scores if score), self._cost
        )


class ExtremeValueDistribution(NamedTuple):
    """Null distribution of segment scores in clean text.

    The expected number of segments per word scoring at least ``s`` is ``rate * exp(-decay * (s - MIN_LOG_ODDS))``.
    """

    rate: float
    decay: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log p-value of a segment with ``score`` in a clean text of ``n_words`` words."""
        log_expected = math.log(self.rate * n_words) - self.decay * (
            score - MIN_LOG_ODDS
        )
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def evidence(self, scores: Iterable[float], n_words: int) -> float:
        """Return ``log1p`` of the total surprisal of the top segment and all other significant segments."""
        best, *others = sorted(
            (self.surprise(score, n_words) for score in scores), reverse=True
        ) or [0]
        return math.log1p(
            best
            + sum(
                surprisal for surprisal in others if surprisal >= -math.log(MAX_P_VALUE)
            )
        )


def _logistic(value):
    return (1 + np.tanh(value / 2)) / 2


class ToxicityModel(NamedTuple):
    """A fitted model. Scores depend only on the text; null or empty texts get the lowest score and no passages."""

    log_odds: dict[str, float]
    cost: float
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def _assessment(self, documents: DataFrame) -> Column:
        get_lexicon = broadcast_per_worker(
            documents.sparkSession, Lexicon, self.log_odds, self.cost
        )
        null_dist = self.law
        intercept = self.intercept
        slope = self.slope

        def score_text(text: str | None) -> tuple:
            words = _words(text)
            segment_scores = {
                segment: segment.after - segment.before
                for segment in get_lexicon().segments(words)
            }
            spans = (
                [match.span() for match in _WORD_PATTERN.finditer(text)]
                if segment_scores
                else []
            )
            passages = [
                (spans[segment.first][0], spans[segment.last][1], score, p_value)
                for segment, score in segment_scores.items()
                if (p_value := math.exp(-null_dist.surprise(score, len(words))))
                <= MAX_P_VALUE
            ]
            return (
                _logistic(
                    intercept
                    + slope * null_dist.evidence(segment_scores.values(), len(words))
                ),
                passages,
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(text.as_py()) for text in texts], _ASSESSMENT_TYPE
            )

        return F.arrow_udf(score_batch, from_arrow_type(_ASSESSMENT_TYPE))("text")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return only ``(doc_id, score, passages)`` for every row, including rows with null or duplicate IDs.

        The score is the probability that the text is toxic. Each significant passage has ``start`` and ``end``
        offsets in code points, ``log_odds`` and a ``p_value``.
        """
        return documents.select(
            "doc_id", self._assessment(documents).alias("found")
        ).select("doc_id", "found.*")

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(self._assessment(documents)["score"] < threshold)


def _compute_sketches(texts: pa.Array) -> pa.Array:
    """Compute each text's word count and MinHash LSH bands. Near-duplicates usually share at least one band."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(FAMILY_BANDS, FAMILY_BAND_HASHES, 1), dtype=np.uint64
        )
        | 1
    )
    sketches = []
    for text in texts:
        words = _words(text.as_py())
        shingles = list(zip(words, words[1:], words[2:], strict=False)) or [words]
        hashes = np.fromiter(
            map(xxh64_intdigest, map(str.encode, map(" ".join, shingles))), np.uint64
        )
        sketches.append(
            (len(words), (hashes * multipliers).min(axis=2).sum(axis=1).view(np.int64))
        )
    return pa.array(sketches, _SKETCH_TYPE)


class _ClassSizes(NamedTuple):
    toxic_texts: int
    clean_texts: int
    toxic_words: int
    clean_words: int

    def toxic_share(self) -> float:
        """Estimate the toxic fraction of the texts that contain a neutral token.

        This follows text counts for frequent tokens and word counts for rare ones, so the larger fraction is used.
        """
        return max(
            (toxic + 1) / (toxic + clean + 2) for toxic, clean in (self[:2], self[2:])
        )


def _stratified_sample(verdicts: DataFrame, fractions: np.ndarray) -> DataFrame:
    """Sample labels deterministically by ID hash, using the ``[clean, toxic]`` sampling ``fractions``."""
    uniform_hash = F.pmod(F.xxhash64("doc_order"), F.lit(2**53)) / 2**53
    return verdicts.where(
        uniform_hash
        < F.when(F.col("toxic"), fractions[1].item()).otherwise(fractions[0].item())
    )


def _examples(
    documents: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, _ClassSizes]:
    """Return deduplicated ``(text, toxic)`` training examples and the class sizes.

    Near-duplicates are removed, as otherwise every rare word in a heavily duplicated text would look toxic.
    """
    texts = with_document_key(documents).select(*DOCUMENT_KEY, "document.text")
    deduplicated = (
        Lookup.stored(verdicts, "doc_order")
        .join(texts)
        .withColumn(
            "sketch",
            F.arrow_udf(_compute_sketches, from_arrow_type(_SKETCH_TYPE))("text"),
        )
        .select(
            "toxic",
            F.struct(*DOCUMENT_KEY, "sketch.n_words").alias("example"),
            F.posexplode("sketch.bands"),
        )
        .groupBy("toxic", "pos", "col")
        .agg(F.min("example").alias("example"))
        .groupBy("toxic", "example")
        .count()
        .where(F.col("count") == FAMILY_BANDS)
        .select("toxic", "example.*")
    )
    totals = [
        f"coalesce(sum(if({cond}, {size}, 0)), 0)"
        for size in (1, "n_words")
        for cond in ("toxic", "NOT toxic")
    ]
    deduplicated, *sizes = checkpoint_with_metrics(deduplicated, *map(F.expr, totals))
    # The join reintroduces exact duplicate rows, so drop those too.
    examples = (
        Lookup(deduplicated, *DOCUMENT_KEY).join(texts).dropDuplicates(DOCUMENT_KEY)
    )
    return store(examples.select("text", "toxic")), _ClassSizes(*sizes)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's toxic and clean document frequencies per batch."""
    for batch in split_text_batches(batches):
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            words = set(_words(text.as_py()))
            counts[toxic].update(words.union(map(_stem, words)))
        for toxic, counter in counts.items():
            if counter:
                tokens = list(map(_word_to_token, counter))
                n = np.fromiter(counter.values(), np.int64)
                yield pa.record_batch(
                    {"token": tokens, "n_toxic": n * toxic, "n_clean": n * (not toxic)}
                )


def _log_odds(n_toxic: Column, n_clean: Column, toxic_prior: float) -> Column:
    """Return a token's smoothed log-odds if significantly positive, otherwise null."""
    class_stats = [
        (n_toxic, toxic_prior),
        (F.greatest(n_clean, F.lit(0)), 1 - toxic_prior),
    ]
    toxic_rate, clean_rate = (n / prior + PRIOR_COUNT for n, prior in class_stats)
    total = F.greatest(sum(n for n, _ in class_stats), F.lit(1))
    g_statistic = 2 * sum(
        F.coalesce(n * F.log(n / (total * prior)), F.lit(0)) for n, prior in class_stats
    )
    log_odds = F.log(toxic_rate / clean_rate)
    return F.when(
        (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC), log_odds
    )


def _significant_tokens(examples: DataFrame, sizes: _ClassSizes) -> DataFrame:
    """Return significant tokens with three ``log_odds``: all examples, one clean left out, one toxic left out."""
    toxic = F.sum("n_toxic")
    clean = F.sum("n_clean")
    prior = sizes.toxic_share()
    variants = [
        _log_odds(*counts, prior)
        for counts in [(toxic, clean), (toxic, clean - 1), (toxic - 1, clean)]
    ]
    return (
        examples.mapInArrow(_count_tokens, "token string, n_toxic long, n_clean long")
        .groupBy("token")
        .agg(toxic.alias("n_holders"), F.array(*variants).alias("log_odds"))
        .where(F.array_max("log_odds").isNotNull())
    )


def _build_lexicons(
    token_rows: list[Row], sizes: _ClassSizes
) -> tuple[list[dict[str, float]], float]:
    """Return a token lookup for each of the three log-odds variants, and the penalty for all other words."""
    lexicons = [
        {row.token: row.log_odds[i] for row in token_rows if row.log_odds[i]}
        for i in range(3)
    ]
    # Taken together, non-lexicon words are rarer in toxic text by roughly the fraction that lexicon words make up.
    n_matches = sum(
        row.n_holders
        for row in token_rows
        if row.token in lexicons[0] and not row.token.endswith("-")
    )
    return lexicons, -math.log1p(-(n_matches + 1) / (sizes.toxic_words + 2))


def _leave_one_out_scores(
    examples: DataFrame, loo_log_odds: dict[bool, dict[str, float]], cost: float
) -> DataFrame:
    """Return ``(toxic, n_words, scores)`` with the leave-one-out segment scores of each example."""
    lexicons = {
        toxic: broadcast_per_worker(
            examples.sparkSession, Lexicon, loo_log_odds[toxic], cost
        )
        for toxic in loo_log_odds
    }
    schema = pa.schema(
        {"toxic": pa.bool_(), "n_words": pa.int64(), "scores": pa.list_(pa.float64())}
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(
                batch["text"], batch["toxic"].to_pylist(), strict=True
            ):
                words = _words(text.as_py())
                scores = [
                    segment.after - segment.before
                    for segment in lexicons[toxic]().segments(words)
                ]
                rows.append((toxic, len(words), scores))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return examples.mapInArrow(score_batches, from_arrow_type(pa.struct(schema)))


def _calibrate(
    scored: DataFrame, null_dist: ExtremeValueDistribution, fractions: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram of the examples' evidence and return ``(intercept, slope)``.

    The intercept is corrected for the ``[clean, toxic]`` sampling ``fractions``.
    """

    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array(
            map(null_dist.evidence, scores.to_pylist(), n_words.to_pylist()),
            pa.float64(),
        )

    histogram = scored.groupBy(
        F.round(F.arrow_udf(compute_evidence, "double")("scores", "n_words"), 2),
        "toxic",
    ).count()
    # One pseudo-observation per class and a small ridge penalty keep the fit finite for any input, even an empty one.
    evidence, toxic, counts = np.array(
        [(0, False, 1), (3, True, 1), *sorted(histogram.collect())], float
    ).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        probs = _logistic(features @ weights)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (counts * (toxic - probs)) - ridge * weights
        )
    return float(weights[0] + np.log(fractions[0] / fractions[1])), max(
        float(weights[1]), 0.0
    )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_tokens: int = MAX_TOKENS,
) -> ToxicityModel:
    """Fit a model on the full text of the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    A class with more than ``max_examples`` labels is downsampled to about that size by ID hash. The model keeps
    every significant token in the sample, however rare. Because the model is broadcast, tokens are counted before
    being collected, and the sampling fractions are halved until at most ``max_tokens`` remain.

    Null labels and labels with no matching document are ignored. A document is toxic if any of its labels is toxic.
    With no toxic examples, including empty input, every text scores below 0.5.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy(F.col("doc_id").alias("doc_order")).agg(
        F.expr("max(boolean(toxic)) AS toxic")
    )
    doc_labels, *n_labels = checkpoint_with_metrics(
        doc_labels, F.expr("count_if(NOT toxic)"), F.count_if("toxic")
    )
    fractions = np.minimum(1, max_examples / np.maximum(n_labels, 1))
    while True:
        examples, sizes = _examples(
            documents, _stratified_sample(doc_labels, fractions)
        )
        tokens, n_tokens = checkpoint_with_metrics(
            _significant_tokens(examples, sizes), F.count("*")
        )
        if n_tokens <= max_tokens:
            break
        fractions /= 2
    (log_odds, clean_loo_log_odds, toxic_loo_log_odds), cost = _build_lexicons(
        tokens.collect(), sizes
    )
    scored = _leave_one_out_scores(
        examples, {False: clean_loo_log_odds, True: toxic_loo_log_odds}, cost
    )
    totals = [
        "size(scores)",
        f"aggregate(scores, 0D, (total, score) -> total + score - {MIN_LOG_ODDS})",
    ]
    scored, n_segments, excess = checkpoint_with_metrics(
        scored,
        *[F.expr(f"coalesce(sum(if(toxic, 0, {total})), 0)") for total in totals],
    )
    # Peaks-over-threshold fit. One pseudo-observation gives the theoretical decay of 1 when there are no peaks.
    null_dist = ExtremeValueDistribution(
        rate=(n_segments + 1) / (sizes.clean_words + 1),
        decay=(n_segments + 1) / (excess + 1),
    )
    return ToxicityModel(
        log_odds, cost, null_dist, *_calibrate(scored, null_dist, fractions)
    )
