"""Tag cleaning and photo deduplication jobs."""

from pyspark.sql import DataFrame, SparkSession

from photolocus.execution import (
    cached,
    checkpoint,
    ensure_min_partitions,
    store,
    run_concurrently,
)
from photolocus.functions.geo import POINT_COLUMNS
from photolocus.operators import cleaning, dedup
from photolocus.operators.containment import drop_subsumed_photos
from photolocus.operators.merging import union_tables
from photolocus.operators.placing import predict_by_geo_tags
from photolocus.operators.profiling import profile_columns
from photolocus.operators.scoring import accuracy_km, with_error_km
from photolocus.operators.tag_statistics import tag_totals
from photolocus.sources.csv_files import (
    write_and_reload_csv,
    with_exchange_headers,
    write_csv,
)
from photolocus.sources.tables import PHOTO_COLUMNS, PHOTO_DETAIL_COLUMNS, Workspace


def _load_training_rows(data: Workspace) -> DataFrame:
    return ensure_min_partitions(data.table("train_photos").select(PHOTO_COLUMNS))


def scrub_training_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrub markup, addresses, links, punctuation and non-ASCII text from the tags in all shards; writes ``photos``."""
    data = Workspace(spark, data_dir, output_dir)
    photos = cleaning.scrub_tags(_load_training_rows(data))
    return write_and_reload_csv(photos, f"{data.folder('scrub_training_tags')}/photos")


def scrub_blacklisted_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrub the training tags, remove camera and site strings, and write the ``photos`` that still have tags."""
    data = Workspace(spark, data_dir, output_dir)
    photos = cleaning.scrub_blacklisted(_load_training_rows(data))
    return write_and_reload_csv(
        photos, f"{data.folder('scrub_blacklisted_tags')}/photos"
    )


def scrub_test_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete test photos and scrub the rest; writes ``photos`` and the ``null_counts`` before and after."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("scrub_test_tags")
    test = data.table("test_photos")
    complete = cleaning.drop_incomplete(test)
    photos = cleaning.scrub_tags(complete)
    null_counts = union_tables(
        {"before": profile_columns(test), "after": profile_columns(complete)},
        "stage_name",
    )
    run_concurrently(
        spark,
        lambda: write_csv(photos, f"{out}/photos"),
        lambda: write_csv(null_counts, f"{out}/null_counts"),
    )
    return photos


def _clean_train_and_test(data: Workspace, out: str, keep_geo: bool) -> DataFrame:
    def clean_split(split: str, *partition_by: str) -> DataFrame:
        photos = ensure_min_partitions(
            data.table(f"{split}_photos").select(*PHOTO_COLUMNS, *partition_by)
        )
        cleaned = cleaning.clean_tokens(photos, data.table("stop_words"), keep_geo)
        return write_and_reload_csv(cleaned, f"{out}/{split}", partition_by).select(
            PHOTO_COLUMNS
        )

    train, test = run_concurrently(
        data.spark, lambda: clean_split("train", "shard"), lambda: clean_split("test")
    )
    return union_tables({"train": train, "test": test}, "side")


def clean_tag_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all tags token by token; writes ``train``, partitioned by shard, and ``test``."""
    data = Workspace(spark, data_dir, output_dir)
    return _clean_train_and_test(data, data.folder("clean_tag_tokens"), keep_geo=False)


def clean_tag_tokens_keep_geo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all tags token by token, preserving geo tags and their digits; writes ``train`` and ``test``."""
    data = Workspace(spark, data_dir, output_dir)
    return _clean_train_and_test(
        data, data.folder("clean_tag_tokens_keep_geo"), keep_geo=True
    )


def drop_blank_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim the training tags and drop untagged photos; writes ``photos`` and the ``row_counts`` before and after."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("drop_blank_tags")
    train = data.table("train_photos").select(PHOTO_COLUMNS)
    photos = cleaning.drop_blank_tags(train)
    row_counts = union_tables(
        {"before": train.groupBy().count(), "after": photos.groupBy().count()},
        "stage_name",
    )
    run_concurrently(
        spark,
        lambda: write_csv(photos, f"{out}/photos"),
        lambda: write_csv(row_counts, f"{out}/row_counts"),
    )
    return photos


def strip_tag_noise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove numbers, exposure and geo words and short tokens ahead of neighbour search; writes ``train``."""
    data = Workspace(spark, data_dir, output_dir)
    train = cleaning.strip_noise(_load_training_rows(data).drop("photo_link"))
    test = cleaning.strip_noise(
        data.table("test_photos").select(train.columns), per_token=False
    )
    return union_tables(
        {
            "train": write_and_reload_csv(
                train, f"{data.folder('strip_tag_noise')}/train"
            ),
            "test": test,
        },
        "side",
    )


def compare_tag_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaners by the number of tagged photos, tags and distinct tags that each retains."""
    data = Workspace(spark, data_dir)
    photos = checkpoint(data.training_photos(*POINT_COLUMNS, *PHOTO_DETAIL_COLUMNS))
    stop_words = data.table("stop_words")
    cleaned = {
        "none": photos,
        "scrub": cleaning.scrub_tags(photos),
        "blacklist": cleaning.scrub_blacklisted(photos),
        "words": cleaning.clean_tokens(photos, stop_words),
        "words_and_geo": cleaning.clean_tokens(photos, stop_words, keep_geo=True),
        "noise": cleaning.strip_noise(photos),
    }
    return tag_totals(union_tables(cleaned, "cleaner_name"), by="cleaner_name")


def _load_geotagged_photos(data: Workspace) -> DataFrame:
    return cleaning.filter_geotagged(data.training_photos(*POINT_COLUMNS, "photo_tags"))


def extract_tag_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract user-entered coordinates from geo tags alongside the ground-truth point; writes ``photos``."""
    data = Workspace(spark, data_dir, output_dir)
    photos = checkpoint(cleaning.extract_tag_coordinates(_load_geotagged_photos(data)))
    write_csv(photos, f"{data.folder('extract_tag_coordinates')}/photos")
    return photos


def tag_coordinate_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the geo tag parse failure rate, with decimals allowed and with integers only."""
    return cleaning.tag_coordinate_failure_rates(
        _load_geotagged_photos(Workspace(spark, data_dir))
    )


def geo_tag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of valid geo tag coordinates against the ground truth, to assess their reliability."""
    predictions = predict_by_geo_tags(
        cleaning.filter_geotagged(
            Workspace(spark, data_dir).located_photos("photo_tags")
        )
    )
    return accuracy_km(with_error_km(predictions))


def dedup_bulk_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep one photo per user, tag string and map cell; writes the stages ``same_point`` and ``same_cell``."""
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("dedup_bulk_uploads")
    with cached(
        dedup.deduplicate_by_point(data.table("train_photos").select(PHOTO_COLUMNS))
    ) as same_point:
        same_cell, _ = run_concurrently(
            spark,
            lambda: write_and_reload_csv(
                with_exchange_headers(dedup.collapse_bulk_uploads(same_point)),
                f"{out}/same_cell",
            ),
            lambda: write_csv(with_exchange_headers(same_point), f"{out}/same_point"),
        )
    return same_cell.toDF(*same_point.columns)


def drop_covered_photos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate bulk uploads, then drop photos whose tags are a subset of another's with the same user and location.

    Writes the remaining ``photos`` and their ``counts`` before and after.
    """
    data = Workspace(spark, data_dir, output_dir)
    out = data.folder("drop_covered_photos")
    before = store(
        dedup.collapse_bulk_uploads(data.table("train_photos").select(PHOTO_COLUMNS))
    )
    after = write_and_reload_csv(drop_subsumed_photos(before), f"{out}/photos")
    counts = before.selectExpr("count(*) AS n_before").withColumn(
        "n_after", after.groupBy().count().scalar()
    )
    write_csv(counts, f"{out}/counts")
    return after


def dedup_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per uploader after each deduplication stage, to identify bulk uploaders."""
    return dedup.count_rows_by_stage(Workspace(spark, data_dir).table("train_photos"))
