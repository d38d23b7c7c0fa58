"""Assign photos to the map region, such as a cluster or a quadtree cell, whose pooled tags are most similar."""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from photolocus.execution import (
    checkpoint,
    checkpoint_with_metrics,
    get_num_cores,
    get_shuffle_partitions,
    store,
    run_concurrently,
)
from photolocus.functions.geo import PREDICTION_COLUMN_MAP, POINT_COLUMNS
from photolocus.functions.numbers import DISTANCE_DECIMALS
from photolocus.functions.terms import smoothed_idf
from photolocus.kernels.cosines import nearest_by_cosine
from photolocus.operators.joins import Lookup
from photolocus.operators.ranking import add_row_numbers
from photolocus.operators.tfidf import (
    build_bag_of_words,
    document_frequencies,
    pooled_document_frequencies,
    tfidf_from_tags,
    tfidf_from_pooled_counts,
)

# Target number of postings per task on each side (photos and regions), reduced if cores would otherwise be idle.
MIN_CELL_POSTINGS = 50_000
CELL_POSTINGS = 2_000_000

# The distance and region number are packed into one integer, so Spark can find the minimum without sorting.
_INDEX_BITS = 32
_DISTANCE_SCALE = 10**DISTANCE_DECIMALS


def _nearest_in_cell(photos: pa.Table, regions: pa.Table) -> pa.Table:
    photo_ids, region_nos, distances = nearest_by_cosine(
        photos, regions, _DISTANCE_SCALE
    )
    nearest = (distances << _INDEX_BITS) + region_nos
    return pa.table(
        {"photo_id": pa.array(photo_ids, photos["id"].type), "nearest": nearest}
    )


@dataclass
class RegionModel:
    """One TF-IDF vector per region, stored in three tables that are used in joins and never collected.

    ``regions`` holds the key and point of each region with at least one term, numbered from 0 in key order as
    ``region_no``. ``terms`` holds each term's ``doc_freq`` across regions, and ``weights`` its posting list
    (``holders``): one ``region_weight`` per region containing it. This suits thousands of regions, not millions.
    """

    regions: DataFrame
    terms: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, photos: DataFrame, points: DataFrame, key: str) -> "RegionModel":
        """Fit the model on photo tags grouped by ``key``, counting terms without concatenating the text."""
        term_counts = store(build_bag_of_words(photos, key))
        regions_with_terms = points.select(key, *POINT_COLUMNS).join(
            term_counts.select(key).distinct(), key
        )
        n_regions, regions, terms = run_concurrently(
            photos.sparkSession,
            regions_with_terms.count,
            lambda: add_row_numbers(regions_with_terms, [key], "region_no", start=0),
            lambda: Lookup.stored(pooled_document_frequencies(term_counts), "term"),
        )
        weights = tfidf_from_pooled_counts(
            term_counts, regions.select(key, "region_no"), terms, n_regions
        )
        posting_lists = weights.groupBy("term").agg(
            F.expr("collect_list((region_no, weight AS region_weight)) AS holders")
        )
        return cls(regions, terms.table, checkpoint(posting_lists))

    @property
    def key(self) -> StructField:
        return self.regions.schema[0]

    @cached_property
    def _measured(self) -> list:
        return run_concurrently(
            self.regions.sparkSession,
            self.regions.count,
            partial(
                Lookup,
                self.regions.withColumnsRenamed(PREDICTION_COLUMN_MAP),
                "region_no",
            ),
            partial(Lookup, self.terms, "term"),
            lambda: self.weights.selectExpr("coalesce(sum(size(holders)), 0)").first()[
                0
            ],
        )

    def place(self, photos: DataFrame) -> DataFrame:
        """Add each photo's region, ``sq_distance`` and predicted point, using IDF computed from ``photos``.

        A photo with no known terms is equidistant from all regions and is assigned to the first.
        """
        doc_freqs = document_frequencies(photos).join(self.terms, "term", "left_semi")
        n_photos, terms, _ = run_concurrently(
            photos.sparkSession,
            photos.count,
            lambda: Lookup.stored(doc_freqs, "term"),
            lambda: self._measured,
        )
        return self._attach_nearest(
            photos, tfidf_from_tags(photos, terms, smoothed_idf("doc_freq", n_photos))
        )

    def place_singly(self, photos: DataFrame) -> DataFrame:
        """Like :meth:`place`, but use the regions' IDF so that each photo is assigned independently.

        A photo with no known terms gets nulls.
        """
        n_regions, _, terms, _ = self._measured
        postings = tfidf_from_tags(photos, terms, smoothed_idf("doc_freq", n_regions))
        return self._attach_nearest(photos, postings.filter("weight IS NOT NULL"))

    def _nearest_by_slab(self, postings: DataFrame, n_postings: int) -> DataFrame:
        """Find each photo's ``nearest`` region in each block of regions that shares a term with it.

        Photos are partitioned into chunks and regions into blocks, both of bounded size, and each chunk-block pair is
        processed in its own task. A region's weight is shuffled only to the chunks that use its term, and photo-region
        pairs are never materialised as rows.
        """
        spark = postings.sparkSession
        n_weights = self._measured[-1]
        n_chunks = max(math.ceil(n_postings / CELL_POSTINGS), 1)
        n_parallel_blocks = min(
            math.ceil(get_num_cores(spark) / n_chunks), n_weights // MIN_CELL_POSTINGS
        )
        n_blocks = max(math.ceil(n_weights / CELL_POSTINGS), n_parallel_blocks, 1)
        chunks = postings.filter("weight IS NOT NULL").selectExpr(
            "*", f"pmod(hash(photo_id), {n_chunks}) AS chunk"
        )
        photos = chunks.selectExpr(
            f"explode(sequence(chunk * {n_blocks}L, (chunk + 1) * {n_blocks}L - 1)) AS cell",
            "photo_id AS id",
            "term",
            "weight",
        )
        regions = (
            self.weights.join(chunks.select("term", "chunk").distinct(), "term")
            .selectExpr("chunk", "term", "inline(holders)")
            .selectExpr(
                f"chunk * {n_blocks}L + region_no % {n_blocks}",
                "region_no",
                "term",
                "region_weight",
            )
            .toDF(*photos.columns)
        )
        photos, regions = (
            side.repartition(get_shuffle_partitions(spark), "cell").groupBy("cell")
            for side in (photos, regions)
        )
        id_type = postings.schema["photo_id"].dataType.simpleString()
        return photos.cogroup(regions).applyInArrow(
            _nearest_in_cell, f"photo_id {id_type}, nearest long"
        )

    def _attach_nearest(self, photos: DataFrame, postings: DataFrame) -> DataFrame:
        """Add the nearest region to each photo that appears in ``postings``."""
        _, region_points, _, _ = self._measured
        postings, n_postings = checkpoint_with_metrics(
            postings.select("photo_id", "term", "weight"), F.count("weight")
        )
        # Regions with no shared term all tie, at squared distance 2 from a unit vector and 1 from an empty one.
        fallback_sql = f"shiftleft(if(count(nearest) > 0, 2L, 1L) * {_DISTANCE_SCALE}, {_INDEX_BITS})"
        nearest = (
            self._nearest_by_slab(postings, n_postings)
            .unionByName(postings.select("photo_id"), allowMissingColumns=True)
            .groupBy("photo_id")
            .agg(F.expr(f"least(min(nearest), {fallback_sql}) AS nearest"))
            .selectExpr(
                "photo_id",
                f"nearest % {1 << _INDEX_BITS} AS region_no",
                f"shiftright(nearest, {_INDEX_BITS}) / {_DISTANCE_SCALE} AS sq_distance",
            )
        )
        return photos.join(
            region_points.join(checkpoint(nearest)).drop("region_no"),
            "photo_id",
            "left",
        )
