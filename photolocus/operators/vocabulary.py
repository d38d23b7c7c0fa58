"""Vocabulary extraction and cleaning for tag vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.functions.tags import strip_exposure_noise, strip_geo_noise
from photolocus.functions.terms import tokenize
from photolocus.operators.cleaning import MIN_DENOISED_LENGTH
from photolocus.operators.ranking import add_row_numbers


def distinct_terms(photos: DataFrame) -> DataFrame:
    """Return each distinct ``term`` in the photos' tags."""
    return photos.select(F.explode(tokenize()).alias("term")).distinct()


def strip_term_noise(terms: DataFrame, drop_geo: bool = True) -> DataFrame:
    """Strip digits and noise strings from each ``term``, dropping terms that end up too short."""
    term = strip_exposure_noise("term")
    cleaned = terms.select((strip_geo_noise(term) if drop_geo else term).alias("term"))
    return cleaned.filter(F.length("term") >= MIN_DENOISED_LENGTH)


def clean_terms(terms: DataFrame, drop_geo: bool = True) -> DataFrame:
    """Strip digits and noise strings, drop short terms, and deduplicate the result."""
    return strip_term_noise(terms, drop_geo).distinct()


def assign_term_ids(terms: DataFrame) -> DataFrame:
    """Assign a zero-based ``term_id`` to distinct terms, in code point order."""
    return add_row_numbers(terms.select("term"), ["term"], "term_id", start=0)
