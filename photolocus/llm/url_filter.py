"""Classify URLs in plain Spark SQL using rules, falling back to a per-host tree of path templates.

The tree is built top-down for all hosts at once. At each node, low-support segments become the wildcard ``*``,
and branches with statistically indistinguishable bad URL rates are merged so that their subtrees pool labels.
A template is rejected if the smoothed bad rate of its labelled URLs meets the purity threshold.

URL counts are pre-aggregated by normalized path before any shuffle, and node totals are aggregated and joined back.
This avoids task skew, even for a host with a third of all URLs and any number of branches.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, checkpoint_with_metrics
from photolocus.operators.joins import Lookup

# A page is junk if its main content falls below this letter count or this fraction of letters.
MIN_LETTERS, MIN_LETTER_SHARE = 100, 0.6

# Matches HTML comments, boilerplate elements, tags and character references.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(a|aside|footer|nav|script|style|title)(?=[\s>]).*?(?:</\1\s*+>|\z)"
    r"|<[^<>]*+>|&#?\w++;"
)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ["n_urls", "n_labelled", "n_bad"]


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _ascii_lower(text: str | Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def is_junk_page(
    html: Column,
    min_letters: int = MIN_LETTERS,
    min_letter_ratio: float = MIN_LETTER_SHARE,
) -> Column:
    """Return a weak label for pages whose text, excluding links and boilerplate, is too short or symbol-heavy.

    Null HTML means the page was not fetched and gives a null label. Empty pages are junk. Pages are never truncated.
    """
    text = F.regexp_replace(html, _NON_CONTENT_PATTERN, "")
    n_letters, n_visible = (
        F.length(F.regexp_replace(text, pattern, ""))
        for pattern in (r"[^\p{L}\p{M}]+", r"\s+")
    )
    return n_letters < F.greatest(F.lit(min_letters), min_letter_ratio * n_visible)


def has_seed_word(url: Column, seed_words: Sequence[str]) -> Column:
    """Return a weak label for URLs containing a seed word. The tree corrects isolated false positives and negatives."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.lit(list(seed_words)))


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each host and path, and its ``blocks`` flag."""
    rules = rules.dropna(subset=["verdict", "host", "path"]).withColumn(
        "host", _ascii_lower("host")
    )
    rule_expr = "struct(length(host || path) AS length, verdict = 'block' AS blocks, host || path AS rule, path)"
    rules_by_host = rules.groupBy(F.col("host").alias("domain")).agg(
        F.expr(f"collect_set({rule_expr}) AS rules")
    )
    rules_by_host, max_domain_depth = checkpoint_with_metrics(
        rules_by_host, F.max(F.size(F.split("domain", r"\.")))
    )
    lookup = Lookup(rules_by_host, "domain")
    match_cols = []
    for n in range(1, (max_domain_depth or 1) + 1):
        joined = lookup.join(
            urls.withColumn("domain", F.substring_index("host", ".", -n)), "left"
        )
        match_cols.append(f"best_{n}")
        longest_match = F.expr(
            "array_max(filter(rules, rule -> startswith(path, rule.path)))"
        )
        urls = joined.withColumn(match_cols[-1], longest_match).drop("domain", "rules")
    return urls.withColumn("best", F.array_max(F.array(*match_cols))).select(
        "*", "best.rule", "best.blocks"
    )


def _segment_group_name() -> Column:
    """Return the name that represents a group of merged segments in a template."""
    first, last = F.min("segment"), F.max("segment")
    return (
        F.when(F.bool_or(F.col("segment") == "*"), "*")
        .when(first == last, first)
        .otherwise(F.format_string("[%s..%s]", first, last))
    )


def _single_branch_paths(branch_groups: DataFrame) -> DataFrame:
    """Return each node's ``trunk``: the path below it, stopping before the first level with multiple branches."""
    return (
        branch_groups.groupBy("host", "template", "depth")
        .agg(
            F.min("branch").alias("branch"),
            F.expr("if(count(*) > 1, depth, NULL) AS fork"),
        )
        .groupBy("host", "template")
        .agg(
            F.expr("sort_array(collect_list(struct(depth, branch))) AS levels"),
            F.min("fork").alias("fork"),
        )
        .selectExpr(
            "host",
            "template",
            "slice(levels.branch, 1, coalesce(fork, size(levels))) AS trunk",
        )
    )


@dataclass(frozen=True)
class TemplateTree:
    """Learns and classifies path templates.

    A segment stays literal if it occurs in at least ``min_support`` URLs, regardless of depth or sibling count.
    Branches within ``z_score`` standard errors of their parent's bad rate are merged. The remaining branches are
    merged if their bad rates fall in the same bucket of width 0.1.
    Purity is the bad rate smoothed with ``prior_weight`` pseudo-observations at the corpus-wide bad rate.
    """

    min_support: int = 5
    z_score: float = 2.58
    prior_weight: float = 4.0
    min_purity: float = 0.8

    def segments(self, path_col: str) -> Column:
        """Normalize a path into its non-empty segments, replacing hex IDs and numbers with placeholders."""
        masked = F.regexp_replace(
            F.regexp_replace(path_col, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
        )
        return F.array_remove(F.split(masked, "/"), "")

    def _branches(self, segments: DataFrame, node_keys: list[str]) -> DataFrame:
        """Return each literal or wildcard ``segment`` below a node, with its merge group ID as ``kin``."""
        segment_or_wildcard = F.when(
            F.col("n_urls") >= self.min_support, F.col("segment")
        ).otherwise("*")
        segment_counts = segments.groupBy(*node_keys, "segment").agg(*_sums())
        branches = checkpoint(
            segment_counts.groupBy(
                *node_keys, segment_or_wildcard.alias("segment")
            ).agg(*_sums())
        )

        n = F.col("n_labelled")
        n_bad = F.col("n_bad")
        parent_rate = F.col("usual")
        parents = branches.groupBy(*node_keys).agg(
            F.try_divide(F.sum(n_bad), F.sum(n)).alias("usual")
        )
        matches_parent = F.abs(n_bad - n * parent_rate) <= self.z_score * F.sqrt(
            n * parent_rate * (1 - parent_rate)
        )
        # Unlabelled branches merge only with other unlabelled branches.
        group_id = (
            F.when(n == 0, -2)
            .when(matches_parent, -1)
            .otherwise(F.floor(10 * n_bad / n))
        )
        return (
            Lookup.stored(parents, *node_keys)
            .join(branches)
            .select(*node_keys, "segment", group_id.alias("kin"))
        )

    def _descend(self, paths: DataFrame) -> DataFrame:
        """Move each path's segments from ``rest`` to ``template``, up to and including the next split in the tree.

        Paths stay in the same node while all their branches merge, so all levels up to a split can be evaluated
        together. Each path therefore needs one pass per split rather than per segment.
        """
        node_keys = ["host", "template"]
        level_keys = ["host", "template", "depth"]
        branches = self._branches(
            paths.select(
                *node_keys,
                *_COUNT_COLUMNS,
                F.posexplode("rest").alias("depth", "segment"),
            ),
            level_keys,
        )
        groups = Lookup.stored(
            branches.groupBy(*level_keys, "kin").agg(
                _segment_group_name().alias("branch")
            ),
            *level_keys,
            "kin",
        )
        edges = Lookup.stored(
            groups.join(branches).filter("branch <> '*'").drop("kin"),
            *level_keys,
            "segment",
        )

        paths = Lookup.stored(_single_branch_paths(groups.table), *node_keys).join(
            paths
        )
        paths = paths.withColumns(
            {"depth": F.size("trunk"), "segment": F.get("rest", F.size("trunk"))}
        )
        branch_expr = "if(segment IS NULL, NULL, coalesce(branch, '*'))"
        return edges.join(paths, "left").selectExpr(
            "host",
            "segments",
            *_COUNT_COLUMNS,
            f"concat_ws('/', template, slice(trunk, 1, size(rest)), {branch_expr}) AS template",
            "slice(rest, depth + 2, size(rest)) AS rest",
        )

    def fit(self, urls: DataFrame) -> DataFrame:
        """Learn path templates from ``(host, segments, bad)`` rows.

        Returns ``(host, segments, template, purity, rejected)`` for each host and normalized path.
        Templates with no labelled URLs are never rejected.
        """
        counts = (
            F.count("*").alias("n_urls"),
            F.count("bad").alias("n_labelled"),
            F.count_if("bad").alias("n_bad"),
        )
        paths, n_pending, global_bad_rate = checkpoint_with_metrics(
            urls.groupBy("host", "segments").agg(*counts),
            F.count_if(F.size("segments") > 0),
            F.expr(
                "(coalesce(sum(n_bad), 0) + 1) / (coalesce(sum(n_labelled), 0) + 2)"
            ),
        )
        passes = [paths.withColumns({"template": F.lit(""), "rest": F.col("segments")})]
        is_pending = F.size("rest") > 0
        while n_pending:
            paths, n_pending = checkpoint_with_metrics(
                self._descend(passes[-1].filter(is_pending)), F.count_if(is_pending)
            )
            passes.append(paths)
        paths = reduce(DataFrame.unionByName, passes).filter(~is_pending)

        purity = (F.sum("n_bad") + self.prior_weight * global_bad_rate) / (
            F.sum("n_labelled") + self.prior_weight
        )
        rejected = (purity >= self.min_purity) & (F.sum("n_labelled") > 0)
        templates = paths.groupBy("host", "template").agg(
            purity.alias("purity"), rejected.alias("rejected")
        )
        return Lookup.stored(templates, "host", "template").join(
            paths.select("host", "segments", "template")
        )


def _label_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None,
    tree: TemplateTree,
    *page_cols: Column,
) -> DataFrame:
    """Return each URL's components, matching rule and label, passing ``page_cols`` through in a ``page`` struct."""
    label = F.lit(is_bad).cast("boolean").alias("label")
    urls = _match_rules(
        pages.select(
            F.struct(*page_cols).alias("page"),
            *parse_host_and_path(F.col("url")),
            label,
        ),
        rules,
    )
    return urls.withColumns(
        {"segments": tree.segments("path"), "bad": F.coalesce("blocks", "label")}
    )


def _with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None,
    tree: TemplateTree,
    page_col: str,
) -> DataFrame:
    urls = _label_urls(pages, rules, is_bad, tree, F.col(page_col))
    predictions = Lookup.stored(tree.fit(urls), "host", "segments").join(urls)
    return predictions.withColumn(
        "verdict", F.expr("if(coalesce(blocks, rejected), 'block', 'allow')")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` for every row, including duplicates.

    Each ``(verdict, host, path)`` row in ``rules`` matches by path prefix on its host and all subdomains. The
    longest match takes precedence, with ties going to block rules. Rules containing nulls are ignored.

    URLs with no matching rule are classified by the tree. It is trained on the rule verdicts, falling back to
    ``is_bad``, an expression over ``pages`` that is null for unlabelled URLs.

    Null URLs get an empty host and path. Other columns are dropped, and empty input gives an empty result.
    """
    return _with_verdicts(pages, rules, is_bad, tree, "page_id").select(
        "page.page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def filter_allowed_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, preserving all input columns regardless of name."""
    return (
        _with_verdicts(pages, rules, is_bad, tree, "*")
        .filter("verdict = 'allow'")
        .select("page.*")
    )


def holdout_confusion_counts(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None,
    is_holdout: Column,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Evaluate the tree alone on a holdout set and return confusion counts as ``(by_rule, bad, rejected, n_urls)``.

    Pages matching ``is_holdout`` contribute their paths to training, but not their rule verdicts or labels.
    """
    urls = _label_urls(pages, rules, is_bad, tree, is_holdout.alias("held_out"))
    templates = tree.fit(urls.withColumn("bad", F.expr("if(page.held_out, NULL, bad)")))
    predictions = Lookup.stored(templates, "host", "segments").join(
        urls.filter("page.held_out AND bad IS NOT NULL")
    )
    return predictions.groupBy(
        F.expr("rule IS NOT NULL AS by_rule"), "bad", "rejected"
    ).agg(F.count("*").alias("n_urls"))
