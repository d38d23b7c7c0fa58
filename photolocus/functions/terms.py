"""Tokenization and term weighting of tag text for TF-IDF."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from photolocus.functions.numbers import ColumnOrName, as_column
from photolocus.functions.tags import EXPOSURE_NOISE, GEO_NOISE

# Token patterns: at least two Unicode word characters, three ASCII letters, or four Unicode word characters.
WORD_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
ASCII_TERM_PATTERN = r"[a-z]{3,}"
LONG_TERM_PATTERN = r"[\p{L}\p{N}_]{4,}"


def tokenize(
    text: ColumnOrName = "photo_tags", pattern: str = WORD_TERM_PATTERN
) -> Column:
    """Lowercase the text and extract its terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def tokenize_without_noise(text: ColumnOrName = "photo_tags") -> Column:
    """Extract terms of four or more characters, excluding any that contain a digit or an exposure or geotag fragment."""
    noise_pattern = "|".join([r"\p{Nd}", *EXPOSURE_NOISE, *GEO_NOISE])
    return F.filter(
        tokenize(text, LONG_TERM_PATTERN), lambda term: ~term.rlike(noise_pattern)
    )


def smoothed_idf(doc_freq: ColumnOrName, n_documents: int) -> Column:
    """Compute ``ln((1 + n) / (1 + df)) + 1``. Unlike in MLlib, a term found in every document has non-zero weight."""
    return F.log((1.0 + n_documents) / (1.0 + as_column(doc_freq))) + 1.0
