"""Test URL rules and path templates against hand-written cases and a Python reference. All URLs are fictitious."""

import random

import pytest
from pyspark.sql import functions as F

from photolocus.llm import jobs, url_filter
from tests.llm import plain_url_filter
from tests.llm.corpus import make_df, sort_rows, get_sample_dir, read_sample_rows
from tests.support import get_physical_plan

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"
ARTICLE = "The river rose by 2 metres overnight. " * 8


def name(index: int) -> str:
    return "".join(chr(ord("g") + int(digit)) for digit in f"{index:03}")


@pytest.fixture(scope="module")
def rules(spark):
    return url_filter.create_rules_df(spark, jobs.URL_RULES)


def test_parses_edge_case_urls_and_applies_rules(spark, rules):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://a.net?u=http://b.org/fr/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "http://É.example.com/de/\n1",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "https://a.org/fr/" + "x/" * 5000,
            "a.org",
            "/fr/" + "x/" * 5000,
            "org/fr/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "a.net/x", "a.net/x")],
    ]
    classified_df = url_filter.classify_urls(
        make_df(spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA), rules
    )
    assert sort_rows(
        classified_df.select("host", "path", "rule", "verdict")
    ) == sort_rows(case[1:] for case in cases)


def test_block_rule_wins_length_ties_and_rules_with_nulls_are_ignored(spark):
    rule_rows = [
        ("allow", "a.io", "/xy"),
        ("block", "b.a.io", "/"),
        ("allow", "c.io", "/"),
        ("block", "c.io", "/"),
    ]
    rule_rows += [(None, "d.io", "/"), ("block", None, "/"), ("block", "d.io", None)]
    pages_df = make_df(
        spark,
        [(i, f"http://{host}.io/xy", None) for i, host in enumerate(["b.a", "c", "d"])],
        PAGES_SCHEMA,
    )
    classified_df = url_filter.classify_urls(
        pages_df, make_df(spark, rule_rows, "verdict string, host string, path string")
    )
    assert [row[3:5] for row in sort_rows(classified_df)] == [
        ("b.a.io/", "block"),
        ("c.io/", "block"),
        (None, "allow"),
    ]


def test_templates_generalise_merge_and_block(spark, rules):
    # No single language has enough labelled offer pages to block them, but the merged template does.
    sections = {"offers": True, "news": False}
    urls = [
        (
            f"http://shop.io/{language}/{section}/{name(i)}/page{i}.html",
            is_bad if i % 10 < 3 else None,
        )
        for language_index, language in enumerate(["da", "el", "fi", "hu"])
        for section, is_bad in sections.items()
        for i in range(10 * language_index, 10 * language_index + 10)
    ]
    urls += [(f"http://shop.io/help/{i}", None) for i in range(10)]
    urls += [(f"http://other.io/da/offers/{i}", i < 5) for i in range(10)] + [
        ("http://tiny.io/x", True)
    ]
    pages_df = make_df(spark, [(i, *url) for i, url in enumerate(urls)], PAGES_SCHEMA)
    classified_df = url_filter.classify_urls(pages_df, rules, F.col("is_bad"))
    assert sort_rows(classified_df.groupBy("host", "template", "verdict").count()) == [
        ("other.io", "/da/offers/{n}", "allow", 10),
        ("shop.io", "/[da..hu]/news/*/page{n}.html", "allow", 40),
        ("shop.io", "/[da..hu]/offers/*/page{n}.html", "block", 40),
        ("shop.io", "/help/{n}", "allow", 10),
        ("tiny.io", "/*", "allow", 1),
    ]
    assert classified_df.filter("verdict = 'block'").first().purity == pytest.approx(
        (12 + 4 * 19 / 37) / 16
    )


def test_tree_overrides_isolated_seed_words_and_rules_override_tree(
    spark, rules, nothing_fits
):
    spam_urls = [f"http://a.org/{name(i)}{'-casino' if i else ''}" for i in range(60)]
    allowed_urls = [
        "http://a.org/fr/casino",
        "http://b.org/casino-closes",
        *[f"http://b.org/{name(i)}" for i in range(9)],
    ]
    pages_df = make_df(
        spark, [(1, url, None) for url in spam_urls + allowed_urls], PAGES_SCHEMA
    )
    allowed_df = url_filter.filter_allowed_urls(
        pages_df, rules, url_filter.has_seed_word(F.col("url"), ["casino"])
    )
    assert sort_rows(allowed_df) == sort_rows(
        pages_df.filter(F.col("url").isin(allowed_urls))
    )


def assert_matches_reference(classified_df, pages: list[tuple]) -> None:
    actual = sorted(classified_df.collect())
    expected = plain_url_filter.classify_pages(pages, jobs.URL_RULES)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.purity for row in actual] == pytest.approx(
        [row[-1] for row in expected]
    )


def test_job_classifies_every_page_without_python_udfs(spark):
    classified_df = jobs.url_verdicts(spark, get_sample_dir("sf0.1"))
    assert "Python" not in get_physical_plan(classified_df)
    pages = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    assert_matches_reference(
        classified_df,
        [
            (page_id, url, plain_url_filter.is_low_quality(html))
            for page_id, url, html in pages
        ],
    )


def test_templates_and_verdicts_match_reference_on_random_sites(spark, rules):
    rng, pages = random.Random(1), []
    for i in range(4000):
        host = rng.choices(
            ["big.io", "a.example.com", "b.org", "c.net", f"{name(i % 40)}.io"],
            [8, 3, 3, 1, 1],
        )[0]
        words = ["de", "fr", "shop", "news", name(rng.randrange(300)), f"item{i}"]
        segments = rng.choices(words, k=rng.randrange(5))
        bad_rate = random.Random(repr([host, *segments[:2]])).choice(
            [0, 0.1, 0.5, 0.95, 1]
        )
        pages.append(
            (
                i,
                f"http://{host}/{'/'.join(segments)}",
                rng.random() < bad_rate if i % 4 else None,
            )
        )
    classified_df = url_filter.classify_urls(
        make_df(spark, pages, PAGES_SCHEMA), rules, F.col("is_bad")
    )
    assert_matches_reference(classified_df, pages)
    assert classified_df.filter("rule IS NULL AND verdict = 'block'").count() > 100


def test_detects_low_quality_pages_from_text_content(spark):
    text = ARTICLE
    low_quality = [
        "",
        f"<a href=x>{text}</a>",
        f"<script>{text}",
        f"<!--{text}-->",
        text + "#1" * 300,
        "<" * 200_000,
    ]
    acceptable = [
        text,
        f"<article><nav>x</nav><p>{text}",
        "<br>" * 200_000 + text,
        "नमस्ते " * 30,
    ]
    cases = [
        (None, None),
        *[(html, True) for html in low_quality],
        *[(html, False) for html in acceptable],
    ]
    pages_df = make_df(spark, cases, "html string, expected boolean")
    assert (
        pages_df.filter(
            ~url_filter.is_junk_page(F.col("html")).eqNullSafe(F.col("expected"))
        ).count()
        == 0
    )


def test_verdicts_follow_content_not_url_keywords_and_generalise_to_unseen_pages(
    spark, rules
):
    sections = {
        "college.edu/adult-education": False,
        "college.edu/calendar": True,
        "tiny.io/tables": True,
    }
    rows = [
        (
            i,
            f"http://{section}/{i}",
            "<a>next</a>" if is_low_quality != (i == 7) else ARTICLE,
        )
        for section, is_low_quality in sections.items()
        for i in range(50)
    ]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    is_bad = url_filter.is_junk_page(F.col("html"))
    assert sort_rows(
        url_filter.filter_allowed_urls(pages_df, rules, is_bad)
    ) == sort_rows(pages_df.filter("contains(url, 'adult')"))
    counts_df = url_filter.holdout_confusion_counts(
        pages_df, rules, is_bad, F.col("page_id") % 5 == 0
    )
    assert sort_rows(counts_df) == [(False, False, False, 10), (False, True, True, 20)]


def test_empty_input_returns_no_rows(spark, rules):
    assert (
        url_filter.classify_urls(
            make_df(spark, [], PAGES_SCHEMA), rules.limit(0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("is_bad", [True, False])
def test_small_section_of_large_host_is_classified_by_its_own_labels(
    spark, rules, is_bad
):
    section_expr = "if(id < 900, 'corner', translate(string(id % 5000), '0123456789', 'ghijklmnop'))"
    pages_df = spark.range(1_000_900).selectExpr(
        "id AS page_id", f"concat('http://big.io/', {section_expr}, '/', id) AS url"
    )
    classified_df = url_filter.classify_urls(
        pages_df, rules, (F.col("page_id") < 900) == is_bad
    )
    counts_df = classified_df.groupBy(
        F.col("page_id") < 900, F.col("verdict") == "block"
    ).count()
    assert sort_rows(counts_df) == [(False, not is_bad, 1_000_000), (True, is_bad, 900)]


def test_distinguishes_paths_at_any_depth(spark, rules):
    prefixes = ["/a/b/c/d/e/f/g", "/x" * 2000]
    sections = {"casino": "block", "news": "allow"}
    cases = [
        (
            f"http://{name(host_index)}.io{prefix}/{section}/{i}",
            f"{prefix}/{section}/{{n}}",
            verdict,
        )
        for host_index, prefix in enumerate(prefixes)
        for section, verdict in sections.items()
        for i in range(30)
    ]
    cases += [
        (f"http://{name(1)}.io{'/x' * depth}", "/x" * depth, "allow")
        for depth in range(50)
    ]
    pages_df = make_df(
        spark,
        [(i, url, verdict == "block") for i, (url, _, verdict) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    classified_rows = sorted(
        url_filter.classify_urls(pages_df, rules, F.col("is_bad")).collect()
    )
    assert sum(row.verdict == "block" for row in classified_rows) == 60
    assert [(row.template, row.verdict) for row in classified_rows] == [
        case[1:] for case in cases
    ]


def test_tree_has_no_false_positives_and_40_percent_recall_on_holdout(spark, rules):
    pages_df = spark.read.parquet(f"{get_sample_dir('sf0.1')}/pages.parquet")
    is_held_out = F.crc32(F.col("page_id").cast("string")) % 5 == 0
    counts = url_filter.holdout_confusion_counts(
        pages_df, rules, url_filter.is_junk_page(F.col("html")), is_held_out
    ).collect()
    assert [row for row in counts if row.rejected] == [(True, True, True, 42)]
    assert sum(row.n_urls for row in counts if row.bad) == 105
