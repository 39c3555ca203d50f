"""HTML parsing that extracts a page's main text, title candidates and headings."""

from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftmill.functions.text import WHITESPACE_CHARS

PAGE_SCHEMA = "container string, text string, first_h1 string, title string, headings array<string>, error string"

# VOID_TAGS have no end tag; HEAD_TAGS do not implicitly open the page body.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_TAGS = frozenset(
    "html head title base link meta style script noscript template".split()
)
HEADING_TAGS = ("h1", "h2", "h3")


class _SelectorIndex:
    """Simple CSS selectors such as 'nav', '.note' or 'div.body', indexed by tag."""

    def __init__(self, selectors: Sequence[str]):
        self.names = list(selectors)
        self.by_tag = {}
        for selector in selectors:
            tag, *classes = selector.split(".")
            self.by_tag.setdefault(tag, []).append((selector, set(classes)))

    def matching(self, tag: str, classes: set[str]) -> list[str]:
        candidates = self.by_tag.get(tag, []) + self.by_tag.get("", [])
        return [
            selector
            for selector, required_classes in candidates
            if required_classes <= classes
        ]


class _PageParser(HTMLParser):
    """Collects a page's text nodes and records the span of nodes covered by each relevant element."""

    def __init__(self, boilerplate: _SelectorIndex, containers: _SelectorIndex):
        super().__init__()
        self.boilerplate = boilerplate
        self.containers = containers
        self.nodes = []
        self.pending = []
        self.open = [("", True, [0, None])]
        self.open_tags = Counter()
        self.first_span = {}
        self.heading_spans = []

    def handle_data(self, data):
        self.pending.append(data)

    def end_text_node(self, _markup=None):
        if self.pending:
            tag, is_content, _ = self.open[-1]
            text = "".join(self.pending)
            if tag in ("", "html", "head") and text.strip(WHITESPACE_CHARS):
                self.first_span.setdefault("body", [len(self.nodes), None])
            self.nodes.append((text, is_content))
            self.pending.clear()

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text_node

    def handle_starttag(self, tag, attrs):
        self.end_text_node()
        if tag not in HEAD_TAGS and self.open[-1][1]:
            self.first_span.setdefault("body", [len(self.nodes), None])
        if tag in VOID_TAGS:
            return
        classes = set(
            next((value or "" for name, value in attrs if name == "class"), "").split()
        )
        is_content = self.open[-1][1] and not self.boilerplate.matching(tag, classes)
        span = [len(self.nodes), None]
        self.open.append((tag, is_content, span))
        self.open_tags[tag] += 1
        if tag in ("h1", "title"):
            self.first_span.setdefault(tag, span)
        if is_content:
            for selector in self.containers.matching(tag, classes):
                self.first_span.setdefault(selector, span)
            if tag in HEADING_TAGS:
                self.heading_spans.append(span)

    def handle_endtag(self, tag):
        self.end_text_node()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag, _, span = self.open.pop()
            self.open_tags[closed_tag] -= 1
            span[1] = len(self.nodes)

    def kept_texts(self, span) -> list[str]:
        return [text for text, is_content in self.nodes[slice(*span)] if is_content]

    def whole_text(self, tag: str) -> str | None:
        span = self.first_span.get(tag)
        return span and "".join(text for text, _ in self.nodes[slice(*span)])

    def read(self, html: str) -> dict:
        self.feed(html)
        self.close()
        self.end_text_node()
        container = next(
            (name for name in self.containers.names if name in self.first_span), "body"
        )
        trimmed = (
            text.strip(WHITESPACE_CHARS)
            for text in self.kept_texts(self.first_span.get(container, [0, 0]))
        )
        return {
            "container": container,
            "text": " ".join(filter(None, trimmed)),
            "first_h1": self.whole_text("h1"),
            "title": self.whole_text("title"),
            "headings": ["".join(self.kept_texts(span)) for span in self.heading_spans],
        }


def parse_html(
    content: Column, boilerplate: Sequence[str], containers: Sequence[str]
) -> Column:
    """Parse HTML bytes into a ``PAGE_SCHEMA`` struct, setting ``error`` if parsing fails.

    ``text`` comes from the first selector in ``containers`` that matches, falling back to the page body.
    ``boilerplate`` elements are excluded from ``text`` and ``headings``, but not from ``first_h1`` or ``title``.
    """
    selector_indexes = _SelectorIndex(boilerplate), _SelectorIndex(containers)
    utf8 = pa.string()
    arrow_type = pa.struct(
        {
            "container": utf8,
            "text": utf8,
            "first_h1": utf8,
            "title": utf8,
            "headings": pa.list_(utf8),
            "error": utf8,
        }
    )

    def parse_page(page: bytes) -> dict:
        try:
            return _PageParser(*selector_indexes).read(
                page.decode("utf-8-sig", "ignore")
            )
        except (AssertionError, ValueError) as error:
            return {
                "container": "body",
                "text": "",
                "headings": [],
                "error": repr(error),
            }

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(page or b"") for page in pages.to_pylist()], arrow_type
        )

    return F.arrow_udf(parse_batch, f"struct<{PAGE_SCHEMA}>")(content)
