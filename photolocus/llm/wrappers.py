"""Induce a site's wrapper from its pages with simple tree matching (Yang), and use it to extract articles.

Each page is aligned with the current wrapper and merged into it, so every wrapper node (a slot) records the text
that all pages have at that position. Text that is the same on nearly all pages, by site-wide counts, is template.
The article is the container whose slots hold the most varying text on average, so short articles are located using
evidence from longer ones.

A boilerplate-like name is one signal, alongside a slot's position, text and link density. Pages can nest to any
depth, so matching uses an explicit stack of generators: each step yields the step whose result it needs.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Generator, Iterator, Mapping, Sequence
from itertools import batched, pairwise, starmap
from operator import itemgetter

import numpy as np

from photolocus.llm.outlines import (
    HEADING_TAGS,
    HINTED,
    NAMED,
    Node,
    descendants,
    flatten,
    unflatten,
)
from photolocus.llm.site_counts import (
    BOILERPLATE_MIN_FRACTION,
    ROOT_PATH_HASH,
    PageCount,
    count_features_locally,
    hash_path,
    hash_text,
)

# Minimum pages needed to distinguish template text inside an article from a passage shared by two articles.
MIN_PAGES_WITHIN_ARTICLE = 5
# Weight of template text in the article score. Breaks ties when all pages are alike.
TEMPLATE_WEIGHT = 0.02
# Scores are multiplied by this factor inside <article> or <main>, or next to the title, and divided by it
# under a boilerplate-like name.
LANDMARK_WEIGHT = 4
# Link density at which a slot counts as a menu, unless it is a paragraph or heading.
MENU_LINK_SHARE = 0.8
# Longer sibling sequences use the faster vectorized alignment. The result is the same either way.
SHORT_ROW = 16

_TAG_PATTERN = re.compile("[a-z0-9]*")
# Elements that can be part of an article but never the whole article.
_ARTICLE_PART_TAGS = set(
    "blockquote dd dl figure li ol section table tbody tr ul".split()
)
# Levels of the elements that act as headings for the blocks after them.
_HEADING_LEVELS = {
    **{tag: int(tag[1]) for tag in HEADING_TAGS},
    "caption": 7,
    "dt": 8,
    "summary": 8,
    "th": 8,
}

type _Step[T] = Generator[_Step, object, T]


class Slot:
    """A wrapper node. ``suspect`` is the nearest ancestor, or the slot itself, with a boilerplate-like name."""

    def __init__(self, label: str, parent: "Slot | None"):
        self.label = label
        self.tag = _TAG_PATTERN.match(label)[0]
        self.parent = parent
        self.children = []
        self.n_pages = 0
        self.texts = Counter()
        self.n_chars = 0
        self.n_linked = 0
        self.suspect = (
            self if NAMED in label or HINTED in label else parent and parent.suspect
        )
        self.is_marked = self.tag in ("article", "main") or bool(
            parent and parent.is_marked
        )
        self.path = hash_path(label, parent.path) if parent else ROOT_PATH_HASH
        self.site_counts: Mapping[int, PageCount] = parent.site_counts if parent else {}
        self.shares_path = False

    def suspects(self) -> Iterator["Slot"]:
        slot = self.suspect
        while slot:
            yield slot
            slot = slot.parent.suspect

    def lineage(self) -> Iterator["Slot"]:
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    def is_on_most(self, text: str, scope: "Slot", at_least: int = 2) -> bool:
        """Return whether ``text`` is at this slot's path on nearly all site pages containing the path of ``scope``."""
        count = self.site_counts.get(hash_text(text, self.path), PageCount())
        return count.is_constant(
            self.site_counts.get(scope.path, PageCount()).n_pages, at_least
        )

    def is_constant(self, text: str) -> bool:
        """Return whether ``text`` is template. Slots sharing a path also need per-slot counts from the alignment."""
        is_constant_in_slot = self.shares_path and self.texts[text] >= max(
            2, BOILERPLATE_MIN_FRACTION * self.n_pages
        )
        return is_constant_in_slot or self.is_on_most(text, self)

    def is_title(self) -> bool:
        return self.tag == "h1" and not any(map(self.is_constant, self.texts))

    def is_menu(self) -> bool:
        return self.n_linked >= MENU_LINK_SHARE * self.n_chars and not re.fullmatch(
            "p|h[1-6]", self.tag
        )

    def prose(self) -> float:
        """Estimate the number of varying, non-link characters in this slot across all pages."""
        n_varying = sum(
            len(text) * n
            for text, n in self.texts.items()
            if not self.is_constant(text)
        )
        return (n_varying + TEMPLATE_WEIGHT * self.n_chars) * (
            1 - self.n_linked / (self.n_chars + 1)
        )


def match(slots: Sequence[Slot], nodes: Sequence[Node]) -> tuple[int, tuple]:
    """Return the weight and pairs of the maximum-weight, order-preserving matching of two sibling sequences.

    A pair holds a slot, a node with the same label and their child pairs. Its weight is 1, or 2 if they share a text.
    """
    stack = [_align_sequences(slots, nodes)]
    result = None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _align_sequences(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> _Step[tuple[int, tuple]]:
    if len(slots) > SHORT_ROW and len(nodes) > SHORT_ROW:
        return (yield _align_long_sequences(slots, nodes))
    row = [(0, ())] * (len(nodes) + 1)
    for slot in slots:
        prev_row, row = row, [(0, ())]
        for i, node in enumerate(nodes):
            candidates = [prev_row[i + 1], row[i]]
            if slot.label == node.label:
                weight, child_pairs = yield from _align_subtrees(slot, node)
                candidates.append(
                    (
                        prev_row[i][0] + weight,
                        (*prev_row[i][1], (slot, node, child_pairs)),
                    )
                )
            row.append(max(candidates, key=itemgetter(0)))
    return row[-1]


def _align_subtrees(slot: Slot, node: Node) -> _Step[tuple[int, tuple]]:
    """Align the subtrees of a slot and a node with the same label. Return the total weight and the child pairs."""
    weight, child_pairs = (
        (yield _align_sequences(slot.children, node.children))
        if node.children
        else (0, ())
    )
    return weight + 1 + any(text in slot.texts for text, _ in node.blocks), child_pairs


def _collect_slot_texts(root: Slot) -> set[str]:
    return {text for slot in descendants(root) for text in slot.texts}


def _deduplicate_nodes(
    nodes: Sequence[Node], texts: Container[str]
) -> tuple[list[Node], np.ndarray]:
    """Deduplicate nodes after dropping text not in ``texts``. Return the unique nodes and the inverse indices."""

    def to_key(label: str, n_children: int, blocks: list) -> tuple:
        return (
            label,
            n_children,
            tuple((text, 0) for text, _ in blocks if text in texts),
        )

    index_by_key = {}
    inverse = [
        index_by_key.setdefault(
            tuple(starmap(to_key, flatten(node))), len(index_by_key)
        )
        for node in nodes
    ]
    return list(map(unflatten, index_by_key)), np.array(inverse)


def _make_slot_scorer(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> Callable[[Slot], _Step[np.ndarray]]:
    """Build a function that scores a slot against every node. Equivalent nodes are scored only once."""
    unique_nodes, node_inverse = _deduplicate_nodes(
        nodes, set().union(*map(_collect_slot_texts, slots))
    )
    structures, structure_inverse = _deduplicate_nodes(unique_nodes, ())
    inverted_index = defaultdict(list)
    for i, unique_node in enumerate(unique_nodes):
        for text in {
            text for node in descendants(unique_node) for text, _ in node.blocks
        }:
            inverted_index[unique_node.label, text].append(i)

    def score_slot(slot: Slot) -> _Step[np.ndarray]:
        weights = np.zeros(len(structures), int)
        for i, structure in enumerate(structures):
            if slot.label == structure.label:
                weights[i], _ = yield from _align_subtrees(slot, structure)
        weights = weights[structure_inverse]
        for i in {
            i
            for text in _collect_slot_texts(slot)
            for i in inverted_index.get((slot.label, text), ())
        }:
            weights[i], _ = yield from _align_subtrees(slot, unique_nodes[i])
        return weights[node_inverse]

    return score_slot


def _align_long_sequences(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> _Step[tuple[int, tuple]]:
    """Compute :func:`match` one DP table row at a time. To save memory, row chunks are recomputed when backtracking."""
    score_slot = _make_slot_scorer(slots, nodes)
    chunks = list(batched(slots, math.isqrt(len(slots))))

    def compute_rows(
        chunk: Sequence[Slot], start_row: np.ndarray
    ) -> _Step[list[np.ndarray]]:
        rows = [start_row]
        for slot in chunk:
            match_weights = rows[-1][:-1] + (yield from score_slot(slot))
            rows.append(
                np.append(
                    0, np.maximum.accumulate(np.maximum(rows[-1][1:], match_weights))
                )
            )
        return rows

    start_rows = [np.zeros(len(nodes) + 1, int)]
    for chunk in chunks[:-1]:
        start_rows.append((yield from compute_rows(chunk, start_rows[-1]))[-1])
    total, pairs, end = 0, [], len(nodes)
    for chunk, start_row in reversed(list(zip(chunks, start_rows, strict=True))):
        rows = pairwise((yield from compute_rows(chunk, start_row)))
        for slot, (prev_row, row) in reversed(list(zip(chunk, rows, strict=True))):
            if row[end] > prev_row[end]:
                end = row.searchsorted(row[end]) - 1
                weight, child_pairs = yield from _align_subtrees(slot, nodes[end])
                total += weight
                pairs.append((slot, nodes[end], child_pairs))
    return total, tuple(reversed(pairs))


def _merge_page(
    wrapper: Slot, page: Node, pairs: tuple, page_blocks: list[tuple[Slot, str]]
) -> None:
    """Update slot counts from a page, add slots for unmatched nodes, and append ``(slot, text)`` to ``page_blocks``."""
    stack = [(wrapper, page, pairs)]
    while stack:
        slot, node, pairs = stack.pop()
        slot.n_pages += 1
        for text, n_linked in dict(node.blocks).items():
            slot.texts[text] += 1
            slot.n_chars += len(text)
            slot.n_linked += n_linked
        page_blocks += [(slot, text) for text, _ in node.blocks]
        matched = {
            id(child): (child_slot, child_pairs)
            for child_slot, child, child_pairs in pairs
        }
        position, children = 0, []
        for child in node.children:
            child_slot, child_pairs = matched.get(id(child)) or (
                Slot(child.label, slot),
                (),
            )
            if not child_slot.n_pages:
                slot.children.insert(position, child_slot)
            position = slot.children.index(child_slot, position) + 1
            children.append((child_slot, child, child_pairs))
        stack += reversed(children)


def _score_slots(leaves: set[Slot]) -> dict[Slot, float]:
    """Score each leaf slot by its prose, and each parent container by how likely it is to be the article."""
    scores = {slot: slot.prose() * (NAMED not in slot.label) for slot in leaves}
    containers = {slot.parent for slot in leaves}
    near_title = {slot.parent for slot in leaves if slot.is_title()}
    near_title |= {
        sibling
        for parent in near_title
        for slot, sibling in pairwise(parent.children)
        if slot.is_title()
    }
    for container in containers:
        mean_score = (
            sum(scores[child] for child in container.children if child in leaves)
            / container.n_pages
        )
        evidence = (
            (container in near_title)
            + container.is_marked
            - len(list(container.suspects()))
        )
        scores[container] = mean_score * LANDMARK_WEIGHT**evidence
    return scores


def _remove_boilerplate(blocks: list[tuple[Slot, str]]) -> list[tuple[Slot, str]]:
    """Drop blocks inside elements named as boilerplate, unless the element wraps the page's main content.

    An element wraps the main content if it contains <main>, the title or the heading that precedes all prose, or if
    it is a form enclosing the whole page.
    """
    varying = [
        slot
        for slot, text in blocks
        if not slot.is_constant(text) and not slot.is_menu()
    ]
    titles = [slot for slot in varying if slot.tag == "h1"]
    start_candidates = [
        slot for slot in varying if slot.tag in HEADING_TAGS or not slot.suspect
    ]
    exempt = {
        suspect
        for slot in (titles or start_candidates)[:1]
        for suspect in slot.suspects()
    }
    exempt |= {
        slot
        for slot in blocks[0][0].suspects()
        if slot.tag == "form" and slot in blocks[-1][0].suspects()
    }
    candidates = {
        suspect
        for slot, _ in blocks
        for suspect in slot.suspects()
        if NAMED in suspect.label
    } - exempt
    boilerplate = {
        suspect
        for suspect in candidates
        if all(slot.tag != "main" for slot in descendants(suspect))
    }
    return [
        (slot, text) for slot, text in blocks if boilerplate.isdisjoint(slot.suspects())
    ]


def _is_article_content(suspect: Slot) -> bool:
    """Return whether a slot with only a boilerplate hint has article structure and mostly varying prose."""
    slots = list(descendants(suspect))
    is_part = suspect.tag != "div" or any(slot.tag in HEADING_TAGS for slot in slots)
    return (
        HINTED in suspect.label
        and is_part
        and 2 * sum(map(Slot.prose, slots)) > sum(slot.n_chars for slot in slots)
    )


def _has_similar_sibling(part: Slot) -> bool:
    """Return whether a sibling shares this label and a child label. Bare tags are too generic without a title."""
    siblings = part.parent.children
    child_labels = {child.label for child in part.children}
    matching_siblings = (
        other for other in siblings if other.label == part.label and other is not part
    )
    is_similar = any(
        child.label in child_labels
        for sibling in matching_siblings
        for child in sibling.children
    )
    return is_similar and (part.label != part.tag or any(map(Slot.is_title, siblings)))


def _expand_to_article(container: Slot) -> Slot:
    """Expand the top-scoring container to its enclosing <article>, or else past enclosing sections and lists."""
    for slot in container.lineage():
        if slot.tag == "article":
            return slot
    while container.parent and not any(map(Slot.is_title, container.children)):
        if container.tag not in _ARTICLE_PART_TAGS and not _has_similar_sibling(
            container
        ):
            break
        container = container.parent
    return container


def _find_title_and_lead(before: list[tuple[Slot, str]]) -> list[tuple[Slot, str]]:
    """Find the title among the blocks preceding an untitled article, plus any lead after it in the same container."""
    for i, (title, text) in reversed(list(enumerate(before))):
        if title.tag == "h1" and not title.is_constant(text):
            lead = [
                block
                for block in before[i + 1 :]
                if title.parent.parent and title.parent in block[0].lineage()
            ]
            return [(title, text), *lead]
    return []


def _include_headings(
    blocks: list[tuple[Slot, str]], varying: Container[tuple[Slot, str]]
) -> list[tuple[Slot, str]]:
    """Return the varying blocks with their headings, even headings that appear in every article."""
    selected, max_level = [], 0
    for slot, text in reversed(blocks):
        level = _HEADING_LEVELS.get(slot.tag, math.inf)
        if (slot, text) in varying or (
            slot.tag in _HEADING_LEVELS and level <= max_level
        ):
            selected.append((slot, text))
            max_level = level - (slot.tag in HEADING_TAGS)
    return selected[::-1]


def _extract_article_blocks(
    page_blocks: list[tuple[Slot, str]], scores: dict[Slot, float]
) -> list[str]:
    if not (page_blocks := page_blocks and _remove_boilerplate(page_blocks)):
        return []
    best_container = max((slot.parent for slot, _ in page_blocks), key=scores.get)
    article = _expand_to_article(best_container)
    article_slots = set(descendants(article))
    article_indices = [
        i for i, (slot, _) in enumerate(page_blocks) if slot in article_slots
    ]
    blocks = [page_blocks[i] for i in article_indices]
    if all(slot.tag != "h1" for slot, _ in blocks):
        blocks = _find_title_and_lead(page_blocks[: article_indices[0]]) + blocks
    suspects = {
        suspect for slot, _ in blocks for suspect in slot.suspects()
    }.difference(best_container.suspects())
    boilerplate = {suspect for suspect in suspects if not _is_article_content(suspect)}
    blocks = [
        (slot, text)
        for slot, text in blocks
        if not slot.is_menu() and boilerplate.isdisjoint(slot.suspects())
    ]

    varying = [
        (slot, text)
        for slot, text in blocks
        if not slot.is_on_most(text, article, MIN_PAGES_WITHIN_ARTICLE)
    ]
    # Pages with the same title and mostly the same body are duplicate articles, so their shared text is not template.
    body_slot = max((slot for slot, _ in blocks), key=scores.get, default=None)
    n_body, n_varying = (
        sum(len(text) for slot, text in group if slot is body_slot)
        for group in (blocks, varying)
    )
    is_duplicate = 2 * n_varying <= n_body and all(
        slot.tag != "h1" for slot, _ in varying
    )
    return [
        text
        for _, text in (
            blocks if is_duplicate else _include_headings(blocks, set(varying))
        )
    ]


def articles(
    pages: Sequence[Node], site_counts: Mapping[int, PageCount] | None = None
) -> list[str]:
    """Extract the main text from distinct pages of one site, separating blocks with a blank line.

    If ``site_counts`` is omitted, ``pages`` is treated as the whole site.
    """
    wrapper = Slot("body", None)
    blocks_by_page = [[] for _ in pages]
    wrapper.site_counts = site_counts or count_features_locally(pages)
    for page, page_blocks in zip(pages, blocks_by_page, strict=True):
        _merge_page(
            wrapper, page, match(wrapper.children, page.children)[1], page_blocks
        )
    path_counts = Counter(slot.path for slot in descendants(wrapper))
    for slot in descendants(wrapper):
        slot.shares_path = path_counts[slot.path] > 1
    scores = _score_slots(
        {slot for page_blocks in blocks_by_page for slot, _ in page_blocks}
    )
    return [
        "\n\n".join(_extract_article_blocks(page_blocks, scores))
        for page_blocks in blocks_by_page
    ]
