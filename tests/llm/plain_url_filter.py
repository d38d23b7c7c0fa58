"""Sequential pure-Python reference implementation of URL rules, quality labels and the path template tree."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import urlsplit

SKIPPED_TAGS = {"a", "aside", "footer", "nav", "script", "style", "title"}


class ContentTextParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.skipping, self.text = None, ""

    def handle_starttag(self, tag, attrs):
        self.skipping = self.skipping or (tag if tag in SKIPPED_TAGS else None)

    def handle_endtag(self, tag):
        self.skipping = None if tag == self.skipping else self.skipping

    def handle_data(self, data):
        self.text += "" if self.skipping else data


def is_low_quality(html: str) -> bool:
    parser = ContentTextParser()
    parser.feed(html)
    parser.close()
    visible_chars = [char for char in parser.text if char not in " \t\n\v\f\r"]
    n_letters = sum(unicodedata.category(char)[0] in "LM" for char in visible_chars)
    return n_letters < 100 or n_letters < 0.6 * len(visible_chars)


def counts(urls: list[dict]) -> tuple[int, int]:
    return sum(url["bad"] is True for url in urls), sum(
        url["bad"] is not None for url in urls
    )


def assign_templates(urls: list[dict], template: str = "", depth: int = 0) -> None:
    """Recursively assign a path template, in place, to each URL under a tree node."""
    for url in urls:
        url["template"] = template
    descendants = [url for url in urls if len(url["segments"]) > depth]
    segment_counts = Counter(url["segments"][depth] for url in descendants)
    branches = defaultdict(list)
    segment_groups = {}
    for url in descendants:
        branches[
            (
                url["segments"][depth]
                if segment_counts[url["segments"][depth]] >= 5
                else "*"
            )
        ].append(url)
    total_bad, total_labelled = counts(descendants)
    for segment, members in sorted(branches.items()):
        (n_bad, n), group_key = counts(members), "unlabelled"
        if n:
            base_rate = total_bad / total_labelled
            group_key = (
                "usual"
                if abs(n_bad - n * base_rate)
                <= 2.58 * math.sqrt(n * base_rate * (1 - base_rate))
                else 10 * n_bad // n
            )
        segment_groups.setdefault(group_key, []).append(segment)
    for group in segment_groups.values():
        pattern = (
            "*"
            if "*" in group
            else group[0] if len(group) == 1 else f"[{group[0]}..{group[-1]}]"
        )
        assign_templates(
            [url for segment in group for url in branches[segment]],
            f"{template}/{pattern}",
            depth + 1,
        )


def classify_pages(
    pages: list[tuple[int, str, bool | None]], rules: list[tuple[str, str, str]]
) -> list[tuple]:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` for each ``(page_id, url, label)``."""
    urls = []
    urls_by_host = defaultdict(list)
    urls_by_template = defaultdict(list)
    for page_id, url, label in pages:
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            (len(domain + prefix), verdict == "block", domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, is_bad, rule = max(matching_rules, default=(0, label, None))
        segments = [
            re.sub("[0-9]+", "{n}", segment) for segment in path.split("/") if segment
        ]
        urls.append(
            {
                "row": (page_id, host, path, rule),
                "rule": rule,
                "bad": is_bad,
                "segments": segments,
            }
        )
        urls_by_host[host].append(urls[-1])
    for host, members in urls_by_host.items():
        assign_templates(members)
        for url in members:
            urls_by_template[host, url["template"]].append(url)
    (total_bad, total_labelled), results = counts(urls), []
    for (_, template), members in urls_by_template.items():
        n_bad, n = counts(members)
        purity = (n_bad + 4 * (total_bad + 1) / (total_labelled + 2)) / (n + 4)
        for url in members:
            is_blocked = url["bad"] if url["rule"] else n > 0 and purity >= 0.8
            results.append(
                (*url["row"], "block" if is_blocked else "allow", template, purity)
            )
    return sorted(results)
