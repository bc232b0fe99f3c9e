"""The main text of web pages, by a style tree for each site.

Pages of one host are laid over each other: elements at the same place, by the
tags and classes around them, are one node of the site's style tree.  A node
matters if its layout or its text varies from page to page; both are measured
by entropy.  The article is looked for where text varies, and branches that
repeat themselves around or in it are cut.  ``article`` elements are only a
hint: they are believed if any of their text varies.

Elements that by their tag or class can't be article text are left out from the
start, because menus and adverts with changing words look important.  Pages that
differ in nothing else count once, so copies don't make an article furniture.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

MIN_IMPORTANCE = 0.5  # from 0, equal on all of very many pages, to 1, different on each

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Of these, equal siblings are told apart by their order.
CONTAINERS = frozenset("article div section table ul ol dl center".split())
# Elements that can hold a whole article.
SURROUNDINGS = frozenset("article main section div center td body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold article text.
FURNITURE = frozenset("head nav footer aside form menu dialog fieldset button select".split())
# Words of which the classes and ids of furniture consist: "cookie-notice" does, "has-sidebar" doesn't.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer "
    "cookie cookies consent notice notices popup modal comment comments reply replies share sharing social newsletter subscribe subscription related".split()
)
# "comment-list" and "user-comments" are comments; with one of the second words, a class only tells whether there are any.
COMMENTS = frozenset(["comment", "comments"])
COMMENT_STATES = frozenset("open closed allowed disabled enabled has no with without".split())

_MARKUP = re.compile(
    r"""<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    r"|<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLOSED_BY_PEER = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


class Element(NamedTuple):
    """An element that starts a block of text, or the page itself (the first one, without a tag)."""

    parent: int  # its place in the page's list of elements, like that of all enclosing ones, comes before its own
    tag: str
    label: str  # tag, classes and order among equal siblings
    node: int  # the same for elements at the same place in pages of a site
    article: bool  # is an article or lies in one


def _names_furniture(names: list[str], article: bool) -> bool:
    """Whether one of an element's classes and ids marks furniture; in an article, a header is part of it."""
    words = [set(re.findall("[a-z]+", name)) for name in names]
    comments = any(w & COMMENTS and not w & COMMENT_STATES for w in words)
    return comments or any(w and w <= FURNITURE_NAMES and not (article and w == {"header"}) for w in words)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big")


def read_page(page: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's elements, and (element, text) of each block that can be article text, in page order.

    Unclosed and wrongly nested tags are read as browsers do: a block ends an
    open paragraph, and an end tag closes everything opened since its start.
    An element around all articles of the page isn't furniture, whatever its name.
    """
    page = page or ""
    elements = [Element(0, "", "", 0, False)]
    by_tag, by_name, articles = [False], [False], [0]  # of each element: furniture by tag or by name, articles in it
    blocks: list[tuple[int, str]] = []
    stack, open_tags = [0], Counter([""])
    pieces: list[str] = []
    siblings: Counter[tuple[int, str]] = Counter()

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))

    at = 0
    for mark in _MARKUP.finditer(page):
        pieces.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS and tag not in FURNITURE:
            continue
        flush()
        if mark[2]:
            while open_tags[tag]:
                closed = elements[stack.pop()].tag
                open_tags[closed] -= 1
                if closed == tag:
                    break
            continue
        inner = elements[stack[-1]].tag
        if inner == "p" or inner in _CLOSED_BY_PEER.get(tag, ()):
            open_tags[inner] -= 1
            stack.pop()
        if tag == "hr":
            continue
        names = [name for found in _NAMES.findall(mark[4]) for name in "".join(found).lower().split()]
        parent = stack[-1]
        around = elements[parent]
        is_article = tag in ("article", "main")
        by_tag.append(by_tag[parent] or tag in FURNITURE or tag == "header" and not around.article)
        by_name.append(not is_article and tag not in ("html", "body") and _names_furniture(names, around.article))
        articles.append(int(is_article and not by_tag[-1]))
        label = ".".join([tag, *sorted({w for name in names for w in re.findall("[a-z]+", name)})])
        if tag in CONTAINERS:
            siblings[around.node, label] += 1
            label += f"~{siblings[around.node, label]}"
        stack.append(len(elements))
        open_tags[tag] += 1
        elements.append(Element(parent, tag, label, _digest(f"{around.node}/{label}"), around.article or is_article))
    pieces.append(page[at:])
    flush()

    for i in range(len(elements) - 1, 0, -1):
        articles[elements[i].parent] += articles[i]
    furniture = [False]
    for i, element in enumerate(elements[1:], 1):
        named = by_name[i] and not 0 < articles[0] == articles[i]
        furniture.append(furniture[element.parent] or by_tag[i] or named)
    return elements, [(i, text) for i, text in blocks if not furniture[i]]


def _branches(elements: list[Element], blocks: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    """Digests of layout and text below every node of a page's tree; node 0 is the whole page.

    Sums of digests, so each element is visited once however deep it lies.
    """
    layout, texts = [0] * len(elements), [0] * len(elements)
    for i, text in blocks:
        layout[i] += 1
        texts[i] += _digest(text)
    below: dict[int, tuple[int, int]] = {}
    for i in range(len(elements) - 1, -1, -1):
        if not layout[i]:
            continue
        parent, _, label, node, _ = elements[i]
        others = below.get(node, (0, 0))
        below[node] = ((others[0] + layout[i]) % 2**64, (others[1] + texts[i]) % 2**64)
        if i:
            layout[parent] += _digest(f"{label} {layout[i] % 2**64}")
            texts[parent] += texts[i]
    return below


def _site() -> Column:
    return F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"(?s)^(?:[a-z]+:)?//|[/?#:].*$", "").alias("host")


def node_importance(pages: DataFrame) -> DataFrame:
    """(host, node, importance) of every node of the sites' style trees.

    Importance is 1 for a node that differs on each of its pages, and for one
    that only one page has.  Where it is always equal, it is 1 / pages: the more
    pages agree, the surer it is furniture.
    """

    def merge(batches):
        for batch in batches:
            places, rows = [], []
            for i, page in enumerate(batch["html"].to_pylist()):
                below = _branches(*read_page(page))
                whole = sum(below.pop(0, (0, 0))) % 2**64
                rows += [(node, *digests, whole) for node, digests in below.items()]
                places += [i] * len(below)
            values = np.array(rows, np.uint64).reshape(-1, 4).view(np.int64)
            columns = [batch["host"].take(pa.array(places, pa.int64())), *(pa.array(np.ascontiguousarray(values[:, i])) for i in range(4))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "node", "layout", "text", "page"])

    nodes = pages.select(_site(), "html").mapInArrow(merge, "host string, node long, layout long, text long, page long")
    # Equal branches are counted first, so a large host is spread over many tasks.
    seen = materialize(nodes.distinct().groupBy("host", "node", "layout", "text").count(), "branches")

    def variety(column: str) -> DataFrame:
        """Entropy of a node's versions over its pages: 0 all equal, 1 all different."""
        n = F.sum("count")
        spread = F.log(n) - F.sum(F.col("count") * F.log("count")) / n
        versions = seen.groupBy("host", "node", column).agg(F.sum("count").alias("count"))
        return versions.groupBy("host", "node").agg(n.alias("pages"), (spread / F.greatest(F.log(n), F.lit(1e-9))).alias(f"{column}_variety"))

    varies = 1 - (1 - F.col("layout_variety")) * (1 - F.col("text_variety"))
    judged = variety("layout").join(variety("text").drop("pages"), ["host", "node"])
    return judged.select("host", "node", ((1 + (F.col("pages") - 1) * varies) / F.col("pages")).alias("importance"))


def main_text(page: str | None, repeated: frozenset[int] | set[int]) -> str:
    """The article of a page, given the nodes that are much the same all over its site.

    It lies in the page's articles, if any of their text varies, or else in the
    smallest element around all text that does.  In there, what repeats itself is
    cut if it is an article of its own, or a part without a heading, like a menu;
    a heading or a paragraph that all articles have stays.  A page without any
    text of its own keeps what it has.
    """
    elements, blocks = read_page(page)
    headed = [element.tag in HEADINGS for element in elements]
    for i in range(len(elements) - 1, 0, -1):
        headed[elements[i].parent] |= headed[i]
    same, cut = [False], [False]
    for i, (parent, tag, _, node, _) in enumerate(elements[1:], 1):
        same.append(same[parent] or node in repeated)
        cut.append(cut[parent] or node in repeated and (tag in ("article", "main") or tag in CONTAINERS and not headed[i]))

    own = [i for i, _ in blocks if not same[i]]
    marked = [elements[i].article for i in range(len(elements))]
    if own and not any(marked[i] for i in own):
        inside = Counter(own)
        for i in range(len(elements) - 1, 0, -1):
            inside[elements[i].parent] += inside[i]
        top = max(i for i in range(len(elements)) if inside[i] == len(own))
        while top and elements[top].tag not in SURROUNDINGS:
            top = elements[top].parent
        marked = [i == top for i in range(len(elements))]
        for i in range(1, len(elements)):
            marked[i] |= marked[elements[i].parent]
    elif not any(marked[i] for i, _ in blocks):
        marked = [True] * len(elements)
    return "\n\n".join(text for i, text in blocks if marked[i] and not (own and cut[i]))


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(page_id, url, text) of every page: its article, without the rest.

    Blocks keep their order, joined by an empty line; white space in a block is
    one space.  Pages without text, or null html, give an empty text; pages
    without url are taken as one site.
    """
    repeated = node_importance(pages).where(F.col("importance") <= min_importance)
    # Written first, so that its size is known and large hosts stay spread over many tasks.
    repeated = materialize(repeated.groupBy("host").agg(F.collect_list("node").alias("nodes")), "repeated")

    def extract(batches):
        for batch in batches:
            unsigned = (frozenset(n.values.to_numpy().view(np.uint64).tolist()) if n.is_valid else frozenset() for n in batch["nodes"])
            texts = [main_text(page, nodes) for page, nodes in zip(batch["html"].to_pylist(), unsigned, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    known = pages.select("page_id", "url", "html", _site()).join(repeated, "host", "left")
    return known.select("page_id", "url", "html", "nodes").mapInArrow(extract, "page_id long, url string, text string")
