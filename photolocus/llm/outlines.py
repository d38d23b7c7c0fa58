"""Parse HTML into a tree of text blocks, dropping elements whose markup identifies them as non-article content.

Class names and ids never remove an element here. Those that suggest boilerplate only add a marker to the node's label,
which the wrapper weighs against the node's content. Pages can nest arbitrarily deep, so all traversals are iterative.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Label suffixes for nodes that are explicitly named as boilerplate, or whose name only contains a boilerplate keyword.
NAMED, HINTED = "!", "?"

# HTML tags by category: void, block-level, skipped, and boilerplate surrounding an article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas dialog iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "footer", "header", "menu", "nav"}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Boilerplate keywords in class names, ids and ARIA roles, and prefixes that only describe a state.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with"}
# Generic words that can follow a keyword without changing its meaning, and prefixes that indicate a page-level wrapper.
_GENERIC_WORDS = set(
    "area articles bar block bottom box buttons container form inner item items left link links list outer panel posts "
    "right section slot stories thread top unit widget wrap wrapper".split()
)
_WRAPPER_WORDS = {"container", "content", "layout"}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_LABEL = re.compile(r"(article|div|form|main|section|table)\b")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element with ``children``, or consecutive same-label elements merged into ``blocks`` of (text, link length)."""

    label: str
    children: list["Node"]
    blocks: list[tuple[str, int]]


@lru_cache(4096)
def _classify_names(names: str) -> str:
    """Classify names by their last significant word: ``related-posts`` is ``NAMED``, ``related-work`` is ``HINTED``."""
    marker = ""
    for name in names.split():
        words = [
            word
            for word in map(str.lower, _NAME_WORD.findall(name))
            if word not in _GENERIC_WORDS
        ]
        if _BOILERPLATE_WORDS.intersection(words) and words[0] not in _MODIFIER_WORDS:
            if words[-1] in _BOILERPLATE_WORDS and not (
                words[0] in _WRAPPER_WORDS and words[-1] == "sidebar"
            ):
                return NAMED
            marker = HINTED
    return marker


class _OpenElement:
    """An open element that accumulates child ``nodes`` and buffers inline text in ``run`` until the block ends."""

    def __init__(self, tag: str, label: str | None):
        self.tag = tag
        self.label = label
        self.nodes = []
        self.run = []
        self.holds_main = tag == "main"

    def append(self, node: Node) -> None:
        if node.blocks and self.nodes and self.nodes[-1].label == node.label:
            self.nodes[-1].blocks.extend(node.blocks)
        elif node.blocks or node.children:
            self.nodes.append(node)

    def end_block(self) -> None:
        if self.run and (
            text := " ".join("".join([fragment for fragment, _ in self.run]).split())
        ):
            link_length = sum(
                len(fragment.strip()) + 1 for fragment, is_link in self.run if is_link
            )
            self.append(Node("#", [], [(text, min(link_length, len(text)))]))
        self.run.clear()

    def node(self) -> Node:
        self.end_block()
        if (
            len(self.nodes) == 1
            and self.nodes[0].label == "#"
            and self.tag not in ("article", "body", "main")
        ):
            return Node(f"{self.label}#", [], self.nodes[0].blocks)
        return Node(self.label, self.nodes, [])


class _OutlineParser(HTMLParser):
    """Builds nodes as elements close, tolerating malformed HTML. Elements without a label are discarded."""

    def __init__(self):
        super().__init__()
        self._open = ["body"]
        self._inside = Counter()
        self._boxes = [(0, _OpenElement("body", "body"))]

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._inside[self._open.pop()] -= 1
            if self._boxes[-1][0] == len(self._open):
                (_, element), (_, parent) = self._boxes.pop(), self._boxes[-1]
                is_boilerplate = element.tag in _BOILERPLATE_TAGS and not (
                    element.tag == "header" and self._inside["article"]
                )
                if element.label and (element.holds_main or not is_boilerplate):
                    parent.append(element.node())
                    parent.holds_main |= element.holds_main

    def _label(self, tag: str, attributes: dict[str, str | None]) -> str:
        """Build a label from the tag, the first class or id without page-specific digits, and any boilerplate marker."""
        names = (attributes.get("class") or attributes.get("id") or "").split()
        label = ".".join([tag, *_NAME_WORD.findall(names[0])]) if names else tag
        if tag == "form":
            return label + NAMED
        if (
            not attributes
            or tag in HEADING_TAGS
            or self._inside["pre"]
            or self._inside["code"]
        ):
            return label
        return label + _classify_names(
            " ".join(
                attributes.get(attribute) or "" for attribute in ("class", "id", "role")
            )
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                innermost := self._boxes[-1][1]
            ).tag == "p" or innermost.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close_down_to(self._boxes[-1][0])
            innermost.end_block()
        elif tag == "br":
            self._boxes[-1][1].run.append((" ", False))
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        is_skipped = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _INVISIBLE.search(attributes.get("style") or "")
        )
        if is_skipped or tag in _BLOCK_TAGS:
            self._boxes.append(
                (
                    len(self._open),
                    _OpenElement(
                        tag, None if is_skipped else self._label(tag, attributes)
                    ),
                )
            )
        self._open.append(tag)
        self._inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1) if self._inside[tag] else ():
            if self._open[depth] == tag:
                return self._close_down_to(depth)
            if (
                self._open[depth] in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _SKIPPED_TAGS
            ):
                return

    def handle_data(self, data: str) -> None:
        self._boxes[-1][1].run.append((data, self._inside["a"] > 0))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i)

    def outline(self) -> Node:
        self.close()
        self._close_down_to(1)
        return self._boxes[0][1].node()


def outline(html: str | None) -> Node:
    """Parse HTML and return the body node, decoding character references and collapsing whitespace in each block."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html or "").removeprefix("\ufeff"))
    return parser.outline()


def descendants[T](root: T) -> Iterator[T]:
    """Yield a node or slot and all of its descendants in document order."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def flatten(body: Node) -> list[tuple]:
    """Serialize a tree to ``(label, n_children, blocks)`` rows in document order to avoid deep nesting."""
    return [(node.label, len(node.children), node.blocks) for node in descendants(body)]


def unflatten(rows: Sequence) -> Node:
    """Rebuild a tree from the output of :func:`flatten`."""
    stack = []
    for label, n_children, blocks in reversed(rows):
        stack.append(Node(label, [stack.pop() for _ in range(n_children)], blocks))
    return stack[0]


def layout(body: Node) -> int:
    """Return a layout fingerprint from the page's distinct container paths, ignoring the contents of <article>."""
    paths, stack = set(), [(body, 0)]
    while stack:
        node, parent_path = stack.pop()
        path, tag = zlib.crc32(
            f"/{node.label}".encode(), parent_path
        ), _LAYOUT_LABEL.match(node.label)
        if NAMED not in node.label:
            paths |= {path} if tag else set()
            stack += (
                []
                if tag and tag[0] == "article"
                else [(child, path) for child in node.children]
            )
    return sum(paths)
