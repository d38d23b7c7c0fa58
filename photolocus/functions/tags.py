"""Cleaning of free-text photo tags with Spark's built-in string functions. All functions propagate nulls.

Patterns that start with ``(?U)`` treat every Unicode space, such as the no-break space, as whitespace.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from photolocus.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ColumnOrName,
    as_column,
    parse_number,
)

# Camera and site substrings, in removal order.
BLACKLIST = "geotagged mm mmf geostate landscape flickrhq admin exz msh exdf sigma pentaxk photoidimg".split()
# Words with no location signal, used in addition to a language's standard stop words.
SITE_STOP_WORDS = (
    "nan admin day exdf exz flickrhq geocountries geostate geotagged hc image img landscape mm mmf msh "
    "pentaxk photo photoidimg picture sigma"
).split()
# Fragments left by exposure tags and geotags after digits are stripped.
EXPOSURE_NOISE = ["sec", "nabkv"]
GEO_KEYS = ["geolat", "geolon"]
GEO_NOISE = [*GEO_KEYS, "geotagged"]

# Prefix patterns for each kind of machine tag, e.g. geo:lat=5, camera:make=x and iso=200.
GEO_TAG_PATTERN = r"geo:?(?:lat|lon)=[0-9]"
TRIPLE_TAG_PATTERN = r"[a-z]+:[a-z]+=[a-z0-9_]"
PAIR_TAG_PATTERN = r"[a-z]+=[a-z0-9_]"


def newlines_to_spaces(text: ColumnOrName) -> Column:
    """Replace each line feed with a space. Carriage returns are preserved."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def strip_user_marker(text: ColumnOrName) -> Column:
    """Remove the first ``[[User`` marker and everything after it."""
    return F.substring_index(text, "[[User", 1)


def strip_ipv4(text: ColumnOrName) -> Column:
    """Remove IPv4-like substrings (four dot-separated groups of one to three digits) anywhere in the text."""
    return F.regexp_replace(text, r"\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}", "")


def strip_http_links(text: ColumnOrName) -> Column:
    """Remove each ``http://`` link and the whitespace character that follows it."""
    return F.regexp_replace(text, r"(?U)http://\S*\s?", "")


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove ASCII punctuation and symbols, except the backslash."""
    return F.regexp_replace(text, r"[\p{Punct}&&[^\\]]+", "")


def strip_non_ascii(text: ColumnOrName) -> Column:
    """Remove code points above 127, without transliterating."""
    return F.regexp_replace(text, r"[^\x00-\x7f]+", "")


def strip_digits(text: ColumnOrName, ascii_only: bool = False) -> Column:
    """Remove all Unicode decimal digits, or only 0-9 if ``ascii_only`` is set."""
    return F.regexp_replace(text, "[0-9]+" if ascii_only else r"\p{Nd}+", "")


def strip_non_word(text: ColumnOrName) -> Column:
    """Remove all characters except letters, numbers, underscores and whitespace."""
    return F.regexp_replace(text, r"(?U)[^\p{L}\p{N}_\s]+", "")


def remove_substrings(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Remove each substring in order, even inside words. One removal can create a match for a later substring."""
    text = as_column(text)
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only the ASCII space."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def split_tags(text: ColumnOrName, min_length: int = 1) -> Column:
    """Split on whitespace, keeping tags of at least ``min_length`` code points."""
    return F.regexp_extract_all(text, F.lit(rf"(?U)\S{{{min_length},}}"), 0)


def join_tags(tags: ColumnOrName) -> Column:
    """Join tags with single spaces. Inverse of :func:`split_tags`."""
    return F.array_join(tags, " ")


def drop_words(tokens: ColumnOrName, words: Collection[str]) -> Column:
    """Filter out tokens that appear in ``words``, preserving order."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(set(words))))


def machine_tag_kind(tag: ColumnOrName) -> Column:
    """Classify a lowercase machine tag as ``geo``, ``triple`` or ``pair``. Returns null for an ordinary tag."""
    tag = as_column(tag)
    return (
        F.when(tag.rlike(rf"\A{GEO_TAG_PATTERN}"), "geo")
        .when(tag.rlike(rf"\A{TRIPLE_TAG_PATTERN}"), "triple")
        .when(tag.rlike(rf"\A{PAIR_TAG_PATTERN}"), "pair")
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and strip markup, IP addresses, links, punctuation and non-ASCII. Spaces are not collapsed."""
    text = strip_ipv4(strip_user_marker(newlines_to_spaces(text)))
    return strip_non_ascii(strip_punctuation(strip_http_links(F.lower(text))))


def remove_blacklisted(text: ColumnOrName, passes: int = 7) -> Column:
    """Remove blacklisted substrings ``passes`` times. A fold keeps the query plan small for any number of passes."""
    return F.aggregate(
        F.array_repeat(F.lit(0), passes),
        text,
        lambda acc, _: remove_substrings(acc, BLACKLIST),
    )


def _drop_tags_with_prefix(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, rf"(?U)(?<!\S)(?:{pattern})\S*", "")


def word_tokens(text: ColumnOrName) -> Column:
    """Extract distinct lowercase words of two or more characters, removing digits and namespaced machine tags."""
    words = strip_non_word(_drop_tags_with_prefix(F.lower(text), TRIPLE_TAG_PATTERN))
    return F.array_distinct(
        split_tags(strip_digits(words, ascii_only=True), min_length=2)
    )


def word_and_geo_tokens(text: ColumnOrName) -> Column:
    """Tokenize like :func:`word_tokens`, but keep geotags with their digits and drop all other machine tags."""
    tags = _drop_tags_with_prefix(
        F.lower(text),
        rf"(?!{GEO_TAG_PATTERN})(?:{TRIPLE_TAG_PATTERN}|{PAIR_TAG_PATTERN})",
    )
    # Geotags are captured whole and restored by the backreference, so only other tags lose their digits.
    tags = F.regexp_replace(tags, rf"(?U)((?<!\S){GEO_TAG_PATTERN}\S*)|[0-9]+", "$1")
    return F.array_distinct(split_tags(strip_non_word(tags), min_length=2))


def strip_exposure_noise(text: ColumnOrName) -> Column:
    """Remove digits, then the leftover fragments of exposure tags such as ``30sec``."""
    return remove_substrings(strip_digits(text), EXPOSURE_NOISE)


def strip_geo_noise(text: ColumnOrName) -> Column:
    """Remove leftover geotag fragments."""
    return remove_substrings(text, GEO_NOISE)


def strip_tag_separators(text: ColumnOrName) -> Column:
    """Remove colons and equals signs, so that ``geo:lat=5`` and ``geolat=5`` normalize to the same string."""
    return remove_substrings(text, [":", "="])


def parse_geotag_point(text: ColumnOrName, integers_only: bool = False) -> Column:
    """Parse the first geotags into a ``(latitude, longitude)`` struct. Returns null unless both values parse."""
    text = strip_tag_separators(text)
    latitude, longitude = (
        parse_number(
            F.regexp_extract(text, rf"(?U){key}\s*(\S*)", 1),
            INTEGER_PATTERN if integers_only else DECIMAL_PATTERN,
        )
        for key in GEO_KEYS
    )
    point = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return F.when(latitude.isNotNull() & longitude.isNotNull(), point)
