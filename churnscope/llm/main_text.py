"""Main text of web pages by composite text density.

Every element of a page gets the number of characters per tag below it,
lowered by the share of link text (Sun, Song and Liao, 2011). The element
whose children have the largest sum of densities holds the article. The least
density on the way from it up to the body is the threshold: blocks elsewhere
that reach it belong to the article too. Elements that say by their tag, class
or role that they aren't content (menus, forms, adverts, comments and so on)
are left out before anything is counted. Class names also describe a page's
layout ("has-sidebar"), so an element named like that stays if it holds a
headline, an article or most of the page's text, and densities decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import corpus

#: Elements whose content is never text of the page: those that hold no tags, only characters, and those that do.
RAW = {"script", "style", "title", "noscript", "textarea", "iframe"}
HIDDEN = {"template", "svg", "head"}
#: Elements that aren't part of an article.
OTHER = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas"}
#: Words in an element's class, id or role that mark it as something else than the article.
MARKS = re.compile(
    r"(?<![a-z])((?P<own>ads?|adverts?|advertisement|comments?|consent|cookies?|copyright|disclaimer|disqus|newsletter|notices?|"
    r"promo|related|replies|respond|sponsored|sponsor)|banner|breadcrumbs?|footer|header|login|masthead|menu|modal|nav|navbar|"
    r"navigation|pagination|popup|search|share|sharing|sidebar|signup|social|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
#: Elements that show where the article is.
LEADS = {"article", "main", "h1"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when one of their kind, or another block, begins.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.DOTALL,
)
#: The same for a page on which some quote is never closed: then quotes mean nothing, and a tag ends at the next bracket.
_TAG_WITHOUT_QUOTES = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.DOTALL)
_ENDS = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


class _Node:
    __slots__ = ("chars", "children", "lead", "left_out", "link_chars", "link_tags", "mark", "parent", "tag", "tags")

    def __init__(self, tag: str, parent: _Node | None, left_out: bool) -> None:
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.children: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        #: 1 for an element of LEADS, 2 for the page's first; 1 for a name in MARKS, 2 for one whose elements have long texts of their own.
        self.lead = self.mark = 0


def parse(html: str) -> _Node:
    """The tree of a page's block elements; inline elements only count as tags."""
    root = node = _Node("body", None, False)
    at, in_link, skip_to, first = 0, False, "", 2
    pattern, open_tags = _TAG, Counter[str]()
    while html.find(">", at) >= 0 and (m := pattern.search(html, at)):
        if not skip_to and m.start() > at:
            _add(node, html[at : m.start()], in_link)
        at = m.end()
        groups = m.groups()
        if len(groups) > 3 and groups[4]:
            pattern = _TAG_WITHOUT_QUOTES
        closing, tag, names = groups[:3] if groups[1] else groups[-3:]
        tag, names = (tag or "").lower(), names or ""
        if tag in RAW:
            if not closing and not names.endswith("/"):
                end = _ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if skip_to:
            if closing and tag == skip_to or skip_to == "head" and tag == "body":
                skip_to = ""
            continue
        if not tag or tag in ("html", "body"):
            continue
        if tag in HIDDEN:
            if not closing and not names.endswith("/"):
                skip_to = tag
        elif tag in INLINE:
            node.tags += not closing
            if tag == "a":
                in_link = not closing
                node.link_tags += not closing
        elif tag in VOID:
            node.children.append(" ")
            node.tags += 1
        elif closing:
            if open_tags[tag]:
                while node.tag != tag:
                    open_tags[node.tag] -= 1
                    node = node.parent
                open_tags[tag] -= 1
                node, in_link = node.parent, False
        else:
            while node.tag in CLOSED_BY_NEXT and node.parent and (node.tag in ("p", tag)):
                open_tags[node.tag] -= 1
                node = node.parent
            open_tags[tag] += 1
            child = _Node(tag, node, node.left_out or tag in OTHER)
            if names:
                child.mark = max((1 + bool(m["own"]) for x in _NAMES.finditer(names) for m in MARKS.finditer(x[1])), default=0)
            if tag in LEADS and not child.left_out:
                child.lead, first = first, 1
            node.children.append(child)
            node, in_link = child, False
    if not skip_to:
        # No tag ends any more; at most an open comment follows.
        _add(node, html[at:].partition("<!--")[0], in_link)
    return root


def _add(node: _Node, text: str, in_link: bool) -> None:
    text = unescape(text)
    node.children.append(text)
    size = len("".join(text.split()))
    node.chars += size
    node.link_chars += size * in_link


def _nodes(root: _Node) -> list[_Node]:
    """All elements that can be content, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, _Node) and not c.left_out]
    return found


def _leave_out_marked(root: _Node) -> None:
    """Leaves out the elements that MARKS name, except those that hold the article as far as can be told.

    Adverts, comments, related pages and notices can be longer than the
    article and have headlines too: they stay only with the page's first
    headline or article, or if there is no other text. Others stay with any
    headline or article, or with most of the text unless the page begins with
    an article elsewhere.
    """
    nodes = _nodes(root)
    if not any(n.mark for n in nodes):
        return
    text, lead = {id(n): n.chars - n.link_chars for n in nodes}, {id(n): n.lead for n in nodes}
    for node in reversed(nodes[1:]):
        text[id(node.parent)] += text[id(node)]
        lead[id(node.parent)] = max(lead[id(node.parent)], lead[id(node)])
    whole, first = text[id(root)], next((n for n in nodes if n.lead == 2 and n.tag != "h1"), None)
    inside = {id(first)}
    for node in nodes:
        if id(node.parent) in inside and node.parent:
            inside.add(id(node))
    for node in nodes:
        held = text[id(node)]
        if node.mark == 1:
            node.left_out = not lead[id(node)] and (2 * held <= whole or first is not None and id(node) not in inside)
        elif node.mark == 2:
            node.left_out = lead[id(node)] < 2 and held < whole


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none."""
    if not html:
        return ""
    root = parse(html)
    _leave_out_marked(root)
    nodes = _nodes(root)
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + 1
            node.parent.link_tags += node.link_tags
    share = root.link_chars / max(1, root.chars)

    def density(node: _Node) -> float:
        chars, tags, links = node.chars, max(1, node.tags), node.link_chars
        if not chars:
            return 0.0
        base = log(chars * links / max(1, chars - links) + share * chars + e)
        return max(0.0, chars / tags * log(chars / max(1, links) * tags / max(1, node.link_tags) + 1e-9) / log(base + 1))

    value = {id(n): density(n) for n in nodes}
    total = {id(n): sum(value.get(id(c), 0.0) for c in n.children if isinstance(c, _Node)) for n in nodes}
    best = max(nodes, key=lambda n: total[id(n)])
    path, node = {id(best)}, best
    while node.parent:
        node = node.parent
        path.add(id(node))
    threshold = min(value[i] for i in path)

    words: list[str] = []

    def collect(node: _Node, inside: bool) -> None:
        stack = [(node, inside)]
        while stack:
            item, inside = stack.pop()
            if isinstance(item, str):
                words.append(item)
                continue
            inside = inside or item is best or (id(item) not in path and value[id(item)] >= threshold)
            words.append(" ")
            below = [c for c in item.children if (inside if isinstance(c, str) else not c.left_out)]
            stack += [(" ", inside), *((c, inside) for c in reversed(below))]

    collect(root, best is root)
    return " ".join("".join(words).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html), repeated rows too.

    A NULL or empty page has an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(corpus.table(spark, data_dir, "pages"))
