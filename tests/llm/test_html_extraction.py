"""Tests for main-content extraction, using synthetic pages with known article text."""

import html
import math
import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photolocus.llm import jobs, wrappers
from photolocus.llm.html_extraction import extract_articles
from photolocus.llm.outlines import outline
from photolocus.llm.wrappers import articles
from tests.llm.corpus import make_df, sort_rows, prose, get_sample_dir, read_sample_rows
from tests.support import run_concurrently

PAGES_SCHEMA = "page_id long, url string, html string"


def blocks(no: int) -> list[str]:
    return [
        f"Title {no}",
        *[prose(5 + 20 * (no % 3), seed=100 * no + line) for line in range(1 + no % 4)],
    ]


def unmarked_page(no: int) -> str:
    """Build a page with no markup distinguishing the article from its sign-off or the much longer boilerplate."""
    title, *paragraphs = blocks(no)
    return f"""
        <div><a href="/">Home</a> <a href="/{no}">Story {no + 1}</a></div>{"<div><p>Sale!</p></div>" * (no % 2)}
        <div><div class="c{no}"><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Thanks for reading.</div>
        <div class="x"><div><p>reader{no}</p><p>{prose(6, seed=-no)}</p></div></div></div>
        <div><p>{prose(400, seed=0)}</p><p>All rights reserved.</p></div>
    """


def extract_page_texts(*pages: str) -> list[str]:
    return articles([outline(page) for page in pages])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; b&nbsp;&#233;\n c<b>d</b><br>e<p>f", "a & b é cd e\n\nf"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->plain",
            "plain",
        ),
        (
            "<nav>m</nav><article><header><h1>T</h1></header><p>x<aside>s</aside><p>y<footer>f</footer>",
            "T\n\nx\n\ny",
        ),
        (
            "<article><p>x<div class='top-ad'>buy</div><form>in</form><p hidden>h<p>y</article>",
            "x\n\ny",
        ),
        (
            "<article></article><div class=ad>buy this now</div><footer>small print</footer>",
            "",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>text</p></div><div id=userComments>no</div></form>",
            "T\n\ntext",
        ),
        (
            "<div><p>a<ul><li>item<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e",
            "a\n\nitem\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<h1>T</h1><div><section><p>longer</section><section><p>two</section></div>",
            "T\n\nlonger\n\ntwo",
        ),
        (
            "<article><p>same<p>same<p><a href=x>only a link</a>",
            "same\n\nsame\n\nonly a link",
        ),
        (
            "<div><h1>T</h1><div><p>the first part</div><div><p>more</div></div>",
            "T\n\nthe first part\n\nmore",
        ),
        (
            "<div><h1>T</h1><div id=a><p>x</div><div id=b><p>the body<ul><li><a>next</a></div>",
            "T\n\nx\n\nthe body",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deeply nested"),
    ],
)
def test_extracts_single_page_using_markup(page, expected):
    assert extract_page_texts(page) == [expected]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    assert "All rights reserved." in extract_page_texts(unmarked_page(0))[0]
    assert extract_page_texts(*map(unmarked_page, range(6))) == [
        "\n\n".join(blocks(i)) for i in range(6)
    ]


# Each case pairs a page with its article blocks. {t} is a title, {a} to {c} are text, and {long} is longer than them all.
BOILERPLATE_TEMPLATE = "<nav>{b}</nav><article><h1>{t}</h1><p>{a}</p></article><div class=comments><p>{long}</div><footer>{c}"
ARTICLE_CASES = {
    "a frame named after its sidebar": (
        "<div class=content-sidebar-wrap><div class=post><h2>{t}</h2><p>{a}</div><div class=sidebar><p>{long}</div>",
        "{t}|{a}",
    ),
    "a frame named as furniture": (
        "<div id=page-sidebar><h2>{t}</h2><p>{a}<p>{b}</div><p>No. {no}",
        "{t}|{a}|{b}",
    ),
    "an article that mentions comments": (
        "<article class='post comments-open'><h1>{t}</h1><p>{a}</article><div id=comments><p>{long}</div>",
        "{t}|{a}",
    ),
    "sections that mention furniture": (
        "<article><h1>{t}</h1><p>{a}<section id=social-history><p>{b}</section>"
        "<section id=related-work><h2>Related work</h2><p>{c}</section>"
        "<section class=related-posts><h2>More</h2><p>{long}</section><div class=ad-leaderboard>{long}</div></article>",
        "{t}|{a}|{b}|Related work|{c}",
    ),
    "words in a sentence": (
        "<article><h1>{t}</h1><p>{a} closed at <span class=share-price>40 dollars</span> today.</article>",
        "{t}|{a} closed at 40 dollars today.",
    ),
    "subheadings of every article": (
        "<article><h1>{t}</h1><h2>Ingredients</h2><p>{a}<h2>Follow us</h2><div>Like and share.</div>"
        "<h2>Method</h2><h3>First</h3><p>{b}<table><tr><th>Serves<th>Time<tr><td>{no}<td>{no}0</table></article>",
        "{t}|Ingredients|{a}|Method|First|{b}|Serves|Time|{no}|{no}0",
    ),
    "a comment that is an article": (
        "<div class=post><p>{a}</div><div id=comments><h2>{no} replies</h2><article><p>{long}</article></div>",
        "{a}",
    ),
    "unclosed inline tags": ("<font>" * 5000 + BOILERPLATE_TEMPLATE, "{t}|{a}"),
    "unclosed blocks": ("<div>" * 5000 + BOILERPLATE_TEMPLATE, "{t}|{a}"),
}


@pytest.mark.parametrize("n_pages", [5, 8])
@pytest.mark.parametrize("case", ARTICLE_CASES)
def test_extracts_exact_article_despite_misleading_names_and_deep_nesting(
    case, n_pages
):
    page, article = ARTICLE_CASES[case]
    substitutions = [
        {"no": i, "t": f"Title {i}", "long": prose(900, seed=i)}
        | {name: prose(20, seed=100 * ord(name) + i) for name in "abc"}
        for i in range(1, n_pages + 1)
    ]
    expected = [
        article.format(**values).replace("|", "\n\n") for values in substitutions
    ]
    assert (
        extract_page_texts(*[page.format(**values) for values in substitutions])
        == expected
    )


def brute_force_max_weight(slots: list, nodes: list) -> int:
    def score_pair(slot, node) -> int:
        shares_text = any(text in slot.texts for text, _ in node.blocks)
        return 1 + shares_text + brute_force_max_weight(slot.children, node.children)

    return max(
        sum(map(score_pair, slot_subset, node_subset))
        for size in range(min(len(slots), len(nodes)) + 1)
        for slot_subset in combinations(slots, size)
        for node_subset in combinations(nodes, size)
        if [slot.label for slot in slot_subset] == [node.label for node in node_subset]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p>x <p>y <h2>x</h2> <div> <div> </div>".split()),
            max_size=9,
        ),
        min_size=2,
    )
)
def test_match_finds_max_weight_order_preserving_matching(markups):
    wrapper, (first, second, *_) = wrappers.Slot("body", None), [
        outline("".join(markup)) for markup in markups
    ]
    wrappers._merge_page(wrapper, first, (), [])
    weight, _ = wrappers.match(wrapper.children, second.children)
    assert weight == brute_force_max_weight(wrapper.children, second.children)


def test_near_duplicate_pages_keep_shared_text():
    shared = ["Same title", prose(50, seed=1), prose(50, seed=2)]
    pages = [
        "<article><h1>{}</h1><p>{}<p>{}".format(*shared) + f"<p>edit {i}</article>"
        for i in range(5)
    ]
    assert extract_page_texts(*pages) == [
        "\n\n".join([*shared, f"edit {i}"]) for i in range(5)
    ]


def test_pages_with_many_sibling_nodes_keep_all_text():
    pages = [[f"{page} {i}" for i in range(4000)] for page in "ab"]
    html_pages = [
        "".join(
            f"<h2>{text}</h2>" if i % 2 else f"<p>{text}" for i, text in enumerate(p)
        )
        for p in pages
    ]
    assert extract_page_texts(*html_pages) == ["\n\n".join(page) for page in pages]


def test_removes_boilerplate_from_long_sibling_lists_of_unequal_length():
    texts = [
        [prose(8, seed=100 * page + i) for i in range(39 if page % 2 else 17)]
        for page in range(10)
    ]
    sibling_lists = [
        [
            f"<p>{text}</p>" if i % 2 else f"<h2>{text}</h2>"
            for i, text in enumerate(page)
        ]
        for page in texts
    ]
    pages = [
        "".join(
            ["<article>", *siblings[:9], "<div>Tell a friend.</div>", *siblings[9:]]
        )
        for siblings in sibling_lists
    ]
    actual = extract_page_texts(*pages)
    assert sum("Tell a friend." in text for text in actual) == 0
    assert actual == ["\n\n".join(page) for page in texts]


@pytest.mark.parametrize("seed", range(20))
def test_long_sibling_list_matching_agrees_with_plain_dynamic_programming(
    seed, monkeypatch
):
    rng = random.Random(seed)
    wrapper = wrappers.Slot("body", None)
    templates = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<div><p>{}</p></div>",
        "<div><h3>{}</h3><p>{}</p></div>",
    ]
    layouts = [rng.choices(templates, k=rng.randrange(30, 90)) for _ in range(4)]
    *earlier_pages, last_page = [
        outline(
            "".join(template.format(*rng.sample(range(150), 2)) for template in layout)
        )
        for layout in layouts
    ]
    for page in earlier_pages:
        wrappers._merge_page(
            wrapper, page, wrappers.match(wrapper.children, page.children)[1], []
        )
    actual = wrappers.match(wrapper.children, last_page.children)
    monkeypatch.setattr(wrappers, "SHORT_ROW", math.inf)
    assert actual == wrappers.match(wrapper.children, last_page.children)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <a> <li> <h1> <![ <!-- < &# <nav/> x y".split()
            )
        )
    )
)
def test_malformed_html_does_not_raise(pages):
    assert len(extract_page_texts(*["".join(page) for page in pages])) == len(pages)


def test_handles_multi_cohort_hosts_and_edge_case_rows(spark):
    rows = [
        (i, f"http://Big.example/{i}", unmarked_page(i), "\n\n".join(blocks(i)))
        for i in range(100)
    ]
    rows += [rows[0]] * 5 + [
        (200, "http://big.example/", None, ""),
        (201, "", "", ""),
        (None, None, "<p>x", "x"),
    ]
    articles_df = extract_articles(
        make_df(spark, [row[:3] for row in rows], PAGES_SCHEMA), cohort_pages=20
    )
    assert sort_rows(articles_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_articles(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_extracted_text_is_independent_of_page_ids_and_cohort_size(spark):
    def get_expected_blocks(no: int) -> list[str]:
        return blocks(no) + ["On 79 of 100 pages."] * (no < 79)

    def make_page(no: int) -> str:
        extra_blocks = get_expected_blocks(no)[len(blocks(no)) :] + [
            "On 80 of 100 pages."
        ] * (no >= 20)
        return unmarked_page(no).replace(
            "Thanks for", "<p>".join([*extra_blocks, "Thanks for"])
        )

    def run_case(case: tuple[int, int]) -> list[tuple]:
        cohort_pages, stride = case
        rows = [
            (pos * stride, f"http://big.example/{i}", make_page(i))
            for pos, i in enumerate(page_numbers)
        ]
        return sort_rows(
            extract_articles(make_df(spark, rows, PAGES_SCHEMA), cohort_pages).select(
                "url", "text"
            )
        )

    page_numbers = [*range(100), *[0] * 50]
    expected = sort_rows(
        (f"http://big.example/{i}", "\n\n".join(get_expected_blocks(i)))
        for i in page_numbers
    )
    for case, future in run_concurrently(
        run_case, [(3, 1), (12, 1), (12, 7), (500, 1)]
    ).items():
        assert future.result() == expected, case


def test_layouts_sharing_paths_get_separate_templates():
    endings = {
        True: "<p>Enjoy your meal.</article><div class=recipe><p>Serves four.</div>",
        False: "</article>",
    }
    pages = [
        f"<article><h1>Title {i}</h1><p>{prose(30, seed=i)}{endings[i < 6]}"
        for i in range(30)
    ]
    assert extract_page_texts(*pages) == [
        f"Title {i}\n\n{prose(30, seed=i)}" for i in range(30)
    ]


def test_rare_layouts_on_large_host_are_grouped_with_similar_pages(spark):
    layouts = ["<div class=gallery>{}</div>"] * 40 + ["<div class=recipe>{}</div>"] * 8
    layouts += ["{}<div class=once><a href=x>More</a></div>"] + ["{}"] * 1951
    rows = [
        (i, f"http://big.example/{i}", layout.format(unmarked_page(i)))
        for i, layout in enumerate(layouts)
    ]
    actual = extract_articles(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert (
        sum(row.text == "\n\n".join(blocks(row.page_id)) for row in actual)
        == len(actual)
        == 2000
    )


def test_job_returns_text_of_each_article_element(spark):
    expected = []
    for page_id, url, page in read_sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(jobs.page_articles(spark, get_sample_dir("sf0.1"))) == sort_rows(
        expected
    )
