"""Tag cleaners for photo tables. They produce different results and are not interchangeable.

Each rewrites ``photo_tags`` and passes the other columns through. None shuffles the photos, unless a stop word
list is too large to inline in the query plan, in which case an equivalent join is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.functions import tags
from photolocus.operators.joins import Lookup

MAX_INLINE_STOP_WORDS = 5_000
MIN_DENOISED_LENGTH = 4


def _replace_tags(photos: DataFrame, cleaned_tags: Column) -> DataFrame:
    """Replace ``photo_tags`` with ``cleaned_tags`` and drop rows where the result is null or empty.

    Rows are dropped with ``explode`` because Spark would push a filter down and evaluate the cleaning twice.
    """
    return photos.withColumn(
        "photo_tags",
        F.explode(F.array_remove(F.array(F.coalesce(cleaned_tags, F.lit(""))), "")),
    )


def drop_incomplete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns). Unlike ``dropna``, this keeps NaN."""
    return df.filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns or df.columns)
    )


def drop_blank_tags(photos: DataFrame) -> DataFrame:
    """Trim the tags and drop photos whose tags are null or blank."""
    return _replace_tags(photos, tags.trim_whitespace("photo_tags"))


def scrub_tags(photos: DataFrame) -> DataFrame:
    """Remove markup, addresses, links, punctuation and non-ASCII text from the tags. No rows are dropped."""
    return photos.withColumn("photo_tags", tags.normalize_text("photo_tags"))


def scrub_blacklisted(photos: DataFrame, passes: int = 7) -> DataFrame:
    """Normalize tags, remove blacklisted camera and site substrings, and drop blank or incomplete rows."""
    cleaned = _replace_tags(
        drop_incomplete(photos),
        tags.remove_blacklisted(tags.normalize_text("photo_tags"), passes),
    )
    return cleaned.filter(F.col("photo_tags").rlike(r"\S"))


def clean_tokens(
    photos: DataFrame, stop_words: DataFrame, keep_geo: bool = False
) -> DataFrame:
    """Tokenize tags and remove machine tags, digits, punctuation, stop words and duplicates.

    ``stop_words`` must have a ``word`` column. With ``keep_geo``, ``geo:lat=50.9`` is kept as ``geolat509``.
    Incomplete rows and photos with no remaining tokens are dropped.
    """
    photos = drop_incomplete(photos)
    tokens = (
        tags.word_and_geo_tokens("photo_tags")
        if keep_geo
        else tags.word_tokens("photo_tags")
    )
    site_words = (
        tags.SITE_STOP_WORDS if keep_geo else tags.SITE_STOP_WORDS + tags.GEO_KEYS
    )
    words = [
        row.word
        for row in stop_words.select("word").dropna().take(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(words) > MAX_INLINE_STOP_WORDS:
        return _remove_stop_words_by_join(
            photos, tags.drop_words(tokens, site_words), stop_words
        )
    return _replace_tags(
        photos, tags.join_tags(tags.drop_words(tokens, words + site_words))
    )


def _remove_stop_words_by_join(
    photos: DataFrame, tokens: Column, stop_words: DataFrame
) -> DataFrame:
    words = (
        photos.select("photo_tags")
        .distinct()
        .select("photo_tags", F.posexplode(tokens).alias("place", "word"))
    )
    cleaned_tags = (
        Lookup(stop_words.select("word"), "word")
        .join(words, "left_anti")
        .groupBy("photo_tags")
        .agg(
            tags.join_tags(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
            ).alias("cleaned")
        )
    )
    joined = Lookup.stored(cleaned_tags, "photo_tags").join(photos)
    return joined.withColumn("photo_tags", F.col("cleaned")).select(photos.columns)


def strip_noise(photos: DataFrame, per_token: bool = True) -> DataFrame:
    """Remove numbers, exposure terms and geo terms, and drop text too short to be a place name.

    The minimum length applies to each token, or to the whole untrimmed text when ``per_token=False``.
    """
    text = tags.strip_exposure_noise("photo_tags")
    if per_token:
        long_tokens = tags.join_tags(tags.split_tags(text, MIN_DENOISED_LENGTH))
        return _replace_tags(photos, F.trim(tags.strip_geo_noise(long_tokens)))
    filtered_photos = _replace_tags(photos, text).filter(
        F.length("photo_tags") >= MIN_DENOISED_LENGTH
    )
    return _replace_tags(filtered_photos, tags.strip_geo_noise("photo_tags"))


def filter_geotagged(photos: DataFrame) -> DataFrame:
    """Return photos that have a latitude tag, with colons and equals signs removed from their tags."""
    photos = photos.withColumn("photo_tags", tags.strip_tag_separators("photo_tags"))
    return photos.filter(F.col("photo_tags").contains("geolat"))


def extract_tag_coordinates(
    photos: DataFrame, integers_only: bool = False
) -> DataFrame:
    """Add ``tag_latitude`` and ``tag_longitude`` parsed from the user's tags. Both are null if either fails."""
    point = tags.parse_geotag_point("photo_tags", integers_only)
    return photos.select(
        "*", F.inline(F.array(point)).alias("tag_latitude", "tag_longitude")
    )


def tag_coordinate_failure_rates(geotagged: DataFrame) -> DataFrame:
    """Compute the count and rate of coordinate parse failures in decimal and integer-only modes."""
    failure_counts = {
        mode: F.count_if(
            tags.parse_geotag_point(
                "photo_tags", integers_only=mode == "integer"
            ).isNull()
        ).alias(mode)
        for mode in ("decimal", "integer")
    }
    return (
        geotagged.agg(F.count("*").alias("n_photos"), *failure_counts.values())
        .unpivot("n_photos", list(failure_counts), "parse_mode", "n_failed")
        .select(
            "parse_mode",
            "n_photos",
            "n_failed",
            F.try_divide("n_failed", "n_photos").alias("failure_rate"),
        )
    )
