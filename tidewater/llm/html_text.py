"""Main text of web pages by composite text density.

Every element has a density: its characters for each tag below it, adjusted
for the share that lies in links.  The element whose children have the largest
sum of densities is the core of the article.  The lowest density on the way
from there up to the body is the threshold that neighbouring parts must reach
to belong to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements whose content is markup to be skipped up to the end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: A start tag that ends an open element of the second kind, unless one of the third lies between.
_ENDS = {
    **{tag: ({"p"}, {"button", "td", "th"}) for tag in _BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "body", "html"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt", "p"}, {"dl"}), "dt": ({"dd", "dt", "p"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: Elements, and last words of a class, id or role of a container, that mark what is not the article.
_ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
_ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
_CONTAINERS = {"details", "div", "dl", "fieldset", "figure", "header", "li", "ol", "section", "span", "table", "td", "tr", "ul"}


class _Node:
    __slots__ = ("tag", "names", "hidden", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "density", "wraps")

    def __init__(self, tag: str, attributes: str, parent: _Node | None):
        self.tag, self.parent, self.parts = tag, parent, []
        given = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
        named = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".split() if tag in _CONTAINERS else []
        # "left-sidebar" is a sidebar, but "sidebar-page" is a page and "ad-hoc" no advert.
        self.names = {re.split("[^a-z0-9]+", name.rstrip("0123456789-_"))[-1] for name in named if not name.startswith(("has-", "no-", "with-"))}
        self.hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density, self.wraps = 0.0, False  # whether the element holds an article

    def children(self) -> list[_Node]:
        return [part for part in self.parts if isinstance(part, _Node)]


def _parse(html: str) -> _Node:
    """The element tree; tags that are not closed end where a browser would end them."""
    root = _Node("html", "", None)
    path, opened = [root], defaultdict(list)  # the open elements, and the depths of those with each tag
    end_of_raw = 0

    def close(depth: int) -> None:
        while len(path) > depth:
            opened[path.pop().tag].pop()

    def deepest(tags: set[str]) -> int:
        return max((opened[tag][-1] for tag in tags if opened[tag]), default=0)

    for match in _TOKEN.finditer(html):
        if match.start() < end_of_raw:
            continue
        closing, tag, attributes, text = match.groups()
        if text:
            path[-1].parts.append(unescape(text))
        elif tag and not closing:
            tag = tag.lower()
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, match.end())
                end_of_raw = end.end() if end else len(html)
                continue
            ends, between = _ENDS.get(tag, ((), ()))
            while ends and (depth := deepest(ends)) > deepest(between):
                close(depth)
            new = _Node(tag, attributes, path[-1])
            path[-1].parts.append(new)
            if tag not in _VOID and not attributes.endswith("/"):
                opened[tag].append(len(path))
                path.append(new)
        elif tag and opened[tag.lower()]:
            close(opened[tag.lower()][-1])
    return root


def _in_order(root: _Node) -> list[_Node]:
    """All elements, parents before children."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting += reversed(node.children())
    return nodes


def _measure(nodes: list[_Node]) -> None:
    for node in nodes:
        node.tags = node.link_tags = 0
        node.chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        node.link_chars = 0
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags


def _composite_density(node: _Node, body: _Node) -> float:
    """Characters per tag, scaled down as more of them and of the tags belong to links."""
    if not node.chars:
        return 0.0
    plain, tags = max(node.chars - node.link_chars, 1), max(node.tags, 1)
    base = log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + e)
    return node.chars / tags * log(max(node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1), 1) + 1) / log(base + 1)


def _is_aside(node: _Node, everything: int) -> bool:
    if node.hidden or node.tag in _ASIDE or node.names & _COMMENT_NAMES:
        return True
    if node.tag == "header":
        above = node.parent
        while above and above.tag not in ("article", "main"):
            above = above.parent
        return above is None
    # A wrapper of the whole page may be named after a part of it.
    return bool(node.names & _ASIDE_NAMES) and not node.wraps and node.chars <= everything * 0.9


def _prune(root: _Node) -> list[_Node]:
    nodes = _in_order(root)
    _measure(nodes)
    everything = root.chars
    for node in reversed(nodes):
        if node.parent and (node.wraps or node.tag in ("article", "main") and node.chars):
            node.parent.wraps = True
    for node in nodes:
        node.parts = [part for part in node.parts if isinstance(part, str) or not _is_aside(part, everything)]
    nodes = _in_order(root)
    _measure(nodes)
    return nodes


def _blocks_of(body: _Node) -> list[_Node]:
    """The elements right under the body; text and inline elements between two blocks make one more."""
    blocks: list[_Node] = []
    for part in body.parts:
        if isinstance(part, _Node) and part.tag in _BLOCKS:
            blocks.append(part)
            continue
        if not blocks or blocks[-1].tag:
            blocks.append(_Node("", "", None))
        blocks[-1].parts.append(part)
        if isinstance(part, _Node):
            part.parent = blocks[-1]
    loose = [block for block in blocks if not block.tag]
    for block in loose:
        _measure(_in_order(block))
        block.density = _composite_density(block, body)
    return blocks


def _dense_blocks(body: _Node, top: _Node, threshold: float) -> _Node:
    """A body with ``top``, the other blocks under the body that reach the threshold, and the headings before them."""
    path = {id(top)}
    above = top
    while above.parent and above is not body:
        path.add(id(above))
        above = above.parent
    kept, wanted, headed = [], False, False
    for block in reversed(_blocks_of(body)):
        on_path = id(block) in path or any(id(part) in path for part in block.parts if not block.tag)
        heading = re.fullmatch("h[1-6]", block.tag)
        if on_path or block.chars and block.density >= threshold and not heading:
            kept.append(top if on_path and block.tag else block)
            wanted, headed = True, False
        elif heading and wanted:
            kept.append(block)
            headed = True
        elif headed and block.chars:
            wanted = headed = False
    found = _Node("body", "", None)
    found.parts = kept[::-1]
    return found


def _article(root: _Node) -> _Node:
    """The subtree of the article, or a body with its blocks."""
    nodes = _prune(root)
    body = next((node for node in nodes if node.tag == "body"), root)
    for node in nodes:
        node.density = _composite_density(node, body)
    best = max(nodes, key=lambda node: sum(child.density for child in node.children()))
    threshold, above = best.density, best
    while above is not body and above.parent:
        above = above.parent
        threshold = min(threshold, above.density)
    top, above = best, best
    while above.parent and above is not body:
        above = above.parent
        if above.tag in ("article", "main") or above is not body and all(
                child.density >= threshold or not child.chars or child.tag[0] == "h" for child in above.children()):
            top = above
    if top is body or top.parent is None:
        return body
    above = top
    while above is not body and above.parent:
        if above.tag in ("article", "main"):
            return top
        above = above.parent
    return _dense_blocks(body, top, threshold)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line breaks apart, with single spaces inside."""
    if not html:
        return ""
    blocks: list[list[str]] = [[]]
    waiting: list = [_article(_parse(html))]
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        else:
            edge = [None] if part.tag in _BLOCKS else []
            waiting += edge + part.parts[::-1] + edge
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; an empty or null page has an empty one.

    A column that already has the name ``text_col`` is replaced.
    """
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(html) for html in pages], dtype=object), "string")
    return pages.withColumn(text_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
