"""Count the pages per host that contain each label path, and each text at a given path.

Only nodes with the same path can be aligned, so the counts are valid for every cohort of a host and can be shared.
Each feature (a path, or a text at a path) is identified by a hash, stored in the ``mark`` column. Only template
candidates are kept: features on nearly all pages with their path, or on nearly all pages of their only layout.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from photolocus.execution import checkpoint
from photolocus.llm.outlines import Node, layout
from photolocus.operators.joins import Lookup

# A text is boilerplate if it occurs at a path on at least this fraction of the pages with that path, and at least two.
BOILERPLATE_MIN_FRACTION = 0.8
ROOT_PATH_HASH = 0


class PageCount(NamedTuple):
    """The number of distinct pages with a feature, and its layout's page count if it occurs in only one layout."""

    n_pages: int = 1
    n_layout: int | None = None

    def is_constant(self, n_total: int, min_pages: int = 2) -> bool:
        return self.n_pages >= max(
            min_pages, BOILERPLATE_MIN_FRACTION * min(n_total, self.n_layout or n_total)
        )


def hash_path(label: str, parent_path: int) -> int:
    return xxh3_64_intdigest(f"/{label}".encode(), parent_path) >> 1


def hash_text(text: str, path: int) -> int:
    return xxh3_64_intdigest(f":{text}".encode(), path) >> 1


def extract_feature_hashes(page: Node) -> set[tuple[int, int]]:
    """Return ``(path, feature_hash)`` for each text and path in a page. A path's feature hash is its path hash."""
    features, stack = set(), [(page, ROOT_PATH_HASH)]
    while stack:
        node, path = stack.pop()
        features.update(
            [(path, path)], ((path, hash_text(text, path)) for text, _ in node.blocks)
        )
        stack += [(child, hash_path(child.label, path)) for child in node.children]
    return features


def count_features_locally(pages: Sequence[Node]) -> dict[int, PageCount]:
    """Count features for a host whose distinct ``pages`` are all in one task."""
    layouts = list(map(layout, pages))
    layouts_by_feature = defaultdict(list)
    for page, page_layout in zip(pages, layouts, strict=True):
        for feature in extract_feature_hashes(page):
            layouts_by_feature[feature].append(page_layout)
    layout_sizes, counts = Counter(layouts), {}
    for (path, feature), page_layouts in layouts_by_feature.items():
        count = PageCount(
            len(page_layouts),
            layout_sizes[page_layouts[0]] if len(set(page_layouts)) == 1 else None,
        )
        if count.is_constant(len(layouts_by_feature[path, path])):
            counts[feature] = count
    return counts


def count_features_distributed(features: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count features for hosts of any size, returning ``(host, cohort, mark, n_pages, n_layout)`` for each cohort's paths.

    ``features`` has one ``(host, cohort, layout, path, mark, weight)`` row per page and feature, where the weights
    of all copies of a page sum to one. ``layouts`` has the columns ``(host, layout, n_layout)``.
    """
    agg_exprs = (
        "bigint(rint(sum(weight))) AS n_pages",
        "if(min(layout) = max(layout), min(layout), NULL) AS layout",
    )
    counts = checkpoint(
        features.groupBy("host", "path", "mark")
        .agg(*map(F.expr, agg_exprs))
        .filter("n_pages > 1")
    )
    path_counts = Lookup(
        counts.filter("mark = path").selectExpr("host", "path", "n_pages AS n_path"),
        "host",
        "path",
    )
    with_totals = Lookup(layouts, "host", "layout").join(
        path_counts.join(counts), "left"
    )
    candidates = with_totals.filter(
        F.col("n_pages") >= BOILERPLATE_MIN_FRACTION * F.least("n_path", "n_layout")
    )
    cohort_paths = checkpoint(
        features.filter("mark = path").select("host", "cohort", "path").distinct()
    )
    return (
        Lookup.stored(candidates, "host", "path")
        .join(cohort_paths)
        .select("host", "cohort", "mark", *PageCount._fields)
    )
