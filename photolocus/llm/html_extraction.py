"""Extract the main text of web pages using wrappers induced from other pages on the same host.

Each page is parsed once, before any shuffle, and only its compressed outline is stored and shuffled. A host's pages
are partitioned by layout into bounded-size cohorts, so a skewed host with a third of all pages is spread across the
cluster while pages with a rare layout stay together. Each page is aligned with its cohort's wrapper. Page counts for
each text and position are aggregated per host first, so all of a host's cohorts agree on what is template content.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from photolocus.execution import checkpoint, get_shuffle_partitions, store
from photolocus.llm.outlines import Node, flatten, layout, outline, unflatten
from photolocus.llm.site_counts import (
    PageCount,
    count_features_distributed,
    extract_feature_hashes,
)
from photolocus.llm.url_filter import parse_host_and_path
from photolocus.llm.wrappers import articles
from photolocus.operators.joins import Lookup

PAGES_PER_COHORT = 48

_PACKED_OUTLINE_TYPE = pa.struct({"layout": pa.int64(), "outline": pa.binary()})
_FEATURE_HASHES_TYPE = pa.list_(pa.struct({"path": pa.int64(), "mark": pa.int64()}))
_ARTICLE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def _serialize_outlines(pages: pa.Array) -> pa.Array:
    packed = []
    for html in pages:
        body = outline(html.as_py())
        outline_json = json.dumps(
            flatten(body), ensure_ascii=False, separators=(",", ":")
        )
        packed.append((layout(body), zlib.compress(outline_json.encode())))
    return pa.array(packed, _PACKED_OUTLINE_TYPE)


def _deserialize_outline(packed: bytes) -> Node:
    return unflatten(json.loads(zlib.decompress(packed)))


def _list_feature_hashes(outlines: pa.Array) -> pa.Array:
    return pa.array(
        [
            list(extract_feature_hashes(_deserialize_outline(packed.as_py())))
            for packed in outlines
        ],
        _FEATURE_HASHES_TYPE,
    )


def _split_oversized_cohort(
    cohort: Iterator[dict], cohort_pages: int
) -> Iterator[list[dict]]:
    """Split an oversized cohort into chunks, keeping rare layouts together and avoiding a small trailing chunk."""
    full_chunk, buffer = [], []
    for _, layout_pages in groupby(cohort, itemgetter("layout")):
        for pages in batched(layout_pages, cohort_pages):
            buffer += pages
            if len(buffer) >= 2 * cohort_pages:
                if full_chunk:
                    yield full_chunk
                full_chunk, buffer = buffer, []
    yield full_chunk + buffer


def _extract_cohort_texts(rows: Iterator[dict], cohort_pages: int) -> Iterator[dict]:
    for _, cohort in groupby(rows, itemgetter("host", "cohort")):
        site_counts = {}
        while (row := next(cohort))["outline"] is None:
            site_counts[row["mark"]] = PageCount(row["n_pages"], row["n_layout"])
        # Hash partitioning leaves some cohorts above the target size and cannot separate duplicate rows.
        for pages in _split_oversized_cohort(chain([row], cohort), cohort_pages):
            unique_outlines = list(dict.fromkeys(page["outline"] for page in pages))
            text_by_outline = dict(
                zip(
                    unique_outlines,
                    articles(
                        list(map(_deserialize_outline, unique_outlines)), site_counts
                    ),
                    strict=True,
                )
            )
            yield from (
                {**page, "text": text_by_outline[page["outline"]]} for page in pages
            )


def _with_cohorts(
    outlines: DataFrame, layout_counts: DataFrame, cohort_pages: int
) -> DataFrame:
    """Assign each page a ``cohort`` within its host. A small host is one cohort; ``is_dealt`` flags larger hosts.

    A layout with enough distinct pages to fill half a cohort gets dedicated cohorts. A rarer layout may be a variant
    of the host's dominant layout, so its pages join one of that layout's cohorts, or several if heavily duplicated.
    """
    is_large, is_common = (
        2 * F.col(name) >= cohort_pages for name in ("n_pages", "n_distinct")
    )
    layout_counts = layout_counts.withColumn("is_common", is_common)
    n_shared_pages = F.expr("n_rare + if(usual.is_common, usual.n_pages, 0)")
    large_hosts = (
        layout_counts.groupBy("host")
        .agg(
            F.expr("max(struct(n_distinct, layout, is_common, n_pages)) AS usual"),
            F.expr("sum(if(is_common, 0, n_pages)) AS n_rare"),
            F.expr("sum(n_pages) AS n_host"),
        )
        .where(F.col("n_host") > cohort_pages)
        .select(
            "host",
            F.col("usual.layout").alias("usual"),
            F.ceil(n_shared_pages / cohort_pages).alias("n_shared"),
        )
    )
    n_layout_cohorts = F.ceil(F.col("n_pages") / cohort_pages).alias("n_own")
    large_layouts = Lookup(
        layout_counts.where(is_large).select(
            "host", "layout", "is_common", n_layout_cohorts
        ),
        "host",
        "layout",
    )

    page_hash = F.xxhash64("page_id", "url")
    cohort = (
        F.when(F.col("host") == "", page_hash)
        .when(F.col("n_shared").isNull(), 0)
        .when(
            F.expr("is_common AND layout <> usual"),
            F.xxhash64("layout", F.pmod(page_hash, "n_own")),
        )
        .when(F.col("n_own").isNull(), F.pmod(F.xxhash64("layout"), "n_shared"))
        .otherwise(F.pmod(page_hash, "n_shared"))
    )
    with_cohort_counts = large_layouts.join(
        Lookup.stored(large_hosts, "host").join(outlines, "left"), "left"
    )
    is_split_host = F.expr("host <> '' AND n_shared IS NOT NULL AS is_dealt")
    return with_cohort_counts.select(
        *outlines.columns, cohort.alias("cohort"), is_split_host
    )


def _cross_cohort_counts(
    outlines: DataFrame, layout_counts: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Compute the host-level feature counts needed by each cohort of a split host. Duplicate pages count once."""
    with_duplicate_counts = Lookup.stored(duplicate_counts, "host", "digest").join(
        outlines.where("is_dealt"), "left"
    )
    features = F.inline(
        F.arrow_udf(_list_feature_hashes, from_arrow_type(_FEATURE_HASHES_TYPE))(
            "outline"
        )
    )
    return count_features_distributed(
        with_duplicate_counts.select(
            "host",
            "cohort",
            "layout",
            F.expr("1D / coalesce(count, 1) AS weight"),
            features,
        ),
        layout_counts.where("n_distinct > 1").selectExpr(
            "host", "layout", "n_distinct AS n_layout"
        ),
    )


def extract_articles(
    pages: DataFrame, cohort_pages: int = PAGES_PER_COHORT
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, dropping any other columns.

    The text contains the article's blocks in page order, separated by blank lines. It is empty if the page is null
    or has no article. A page with no host, or the only page on its host, is extracted from its own markup and text.
    Duplicate rows each get a result but count once in wrapper induction. Ties between candidate articles go to the
    first. Pages are read in full regardless of size or depth, and empty input returns an empty result.
    """
    host, _ = parse_host_and_path(F.col("url"))
    packed = F.arrow_udf(_serialize_outlines, from_arrow_type(_PACKED_OUTLINE_TYPE))(
        "html"
    ).alias("packed")
    parsed = pages.select(F.col("page_id").cast("long"), "url", host, packed)
    outlines = store(
        parsed.selectExpr(
            "page_id", "url", "host", "packed.*", "xxhash64(packed.outline) AS digest"
        )
    )
    count_aggs = F.count("*").alias("n_pages"), F.count_distinct("digest").alias(
        "n_distinct"
    )
    layout_counts = checkpoint(outlines.groupBy("host", "layout").agg(*count_aggs))
    cohort_outlines = _with_cohorts(outlines, layout_counts, cohort_pages)
    feature_counts = _cross_cohort_counts(
        cohort_outlines,
        layout_counts,
        outlines.groupBy("host", "digest").count().where("count > 1"),
    )
    # Count rows have a null layout, so they sort before their cohort's pages.
    sort_columns = ["host", "cohort", "layout", "page_id", "url", "outline"]
    outlines_and_counts = cohort_outlines.select(sort_columns).unionByName(
        feature_counts, allowMissingColumns=True
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for extracted in batched(_extract_cohort_texts(rows, cohort_pages), 256):
            yield pa.RecordBatch.from_pylist(extracted, _ARTICLE_SCHEMA)

    partitioned = outlines_and_counts.repartition(
        get_shuffle_partitions(pages.sparkSession), "host", "cohort"
    )
    return partitioned.sortWithinPartitions(sort_columns).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
