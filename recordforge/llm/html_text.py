"""Main text of web pages by wrapper induction.

Pages of one host are aligned with a reference page by simple tree matching
(the largest order-preserving match of two trees with equal tags). Blocks that
stay the same at the same place on most pages belong to the site's template;
places whose text varies hold content, and so does what lies between them. Elements that HTML or their names mark
as menus, notices, adverts and the like never count as content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.session import lineage_cut

PAGES_PER_GROUP = 128
MOST = 0.8  # share of pages on which a template block is the same
FEWEST = 5  # different pages needed to tell a template
DEEPEST = 100  # levels of the tree; elements further down add their text to the last of these

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody tfoot thead tr ul""".split())
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea".split())
APART = UNSEEN | frozenset("nav footer aside form button dialog menu search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
WHOLE = frozenset("html body main article".split())  # hold the content, whatever their names say about the page
#: A class, id or role that marks an element as something other than the article.
APART_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies
    consent notice popup modal overlay sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager
    footer contentinfo comment comments respond disqus share sharing social related newsletter subscribe subscription signup
    search dialog alert top-ad ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner-ad sidebar-ad cookie-banner
    cookie-bar cookie-consent cookie-notice consent-banner main-nav main-menu main-navigation site-nav site-navigation nav-menu
    nav-links primary-menu primary-navigation post-navigation site-footer page-footer main-footer left-sidebar right-sidebar
    sidebar-left sidebar-right widget-area comment-list comment-form comment-section comments-area comments-section related-posts
    related-articles related-stories share-buttons share-bar social-links social-share social-media newsletter-signup
    newsletter-form search-form search-box search-bar""".split())
HEADER_NAMES = frozenset("header site-header main-header masthead".split())


class Node:
    """A block element with its children in order, or a run of text (``tag`` is empty)."""

    __slots__ = ("tag", "children", "text", "place")

    def __init__(self, tag: str, text: str = "", place: Place | None = None):
        self.tag, self.text, self.place = tag, text, place
        self.children: list[Node] = []


class Place(NamedTuple):
    """An open element and what holds for text inside it."""

    tag: str
    node: Node  # takes the text
    main: int = 0  # number of the surrounding ``main`` element
    article: bool = False
    heading: bool = False
    apart: bool = False  # its text is no content
    breaks: bool = False  # text before and after it belongs to different blocks


class _Builder(HTMLParser):
    """Builds the tree of block elements; inline markup only adds its text, and what is set apart adds nothing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [Place("", self.root)]
        self.tags: Counter[str] = Counter()
        self.mains = 0
        self.parts: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.open[-1].node.children.append(Node("", text, self.open[-1]))
        self.parts = []

    def _close(self, at: int) -> None:
        if any(place.breaks for place in self.open[at:]):
            self._end_block()
        self.tags.subtract(place.tag for place in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):  # a new block ends an open paragraph, a new item the one before
                if self.open[at].tag == "p" or self.open[at].tag == tag == "li":
                    self._close(at)
                    break
                if self.open[at].tag in BLOCKS:
                    break
        around = self.open[-1]
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().replace("_", "-")
        names = frozenset() if tag in WHOLE else frozenset(named.split())
        apart = around.apart or tag in APART or "hidden" in values or not APART_NAMES.isdisjoint(names)
        if tag == "header" or not HEADER_NAMES.isdisjoint(names):
            apart = apart or not (around.main or around.article)
        if tag in ("br", "td", "th", "img"):
            self.parts.append(" ")
        if tag in VOID and tag != "hr" or not (tag in BLOCKS or apart):
            return
        breaks = tag in BLOCKS and not around.apart
        if breaks:
            self._end_block()
        if tag == "hr":
            return
        node = around.node
        if not apart and len(self.open) < DEEPEST:
            node = Node(tag)
            around.node.children.append(node)
        self.mains += tag == "main"
        self.tags[tag] += 1
        self.open.append(Place(tag, node, self.mains if tag == "main" else around.main, around.article or tag == "article",
                               around.heading or tag in HEADINGS, apart, breaks))

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag] > 0:
            self._close(next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].apart:
            self.parts.append(data)


def parse(html: str | None) -> Node:
    """The block tree of a page; broken and cut-off markup still gives all its text."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    builder._end_block()
    return builder.root


def text_blocks(root: Node) -> list[Node]:
    """All text blocks of a tree in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.text:
            found.append(node)
        todo.extend(reversed(node.children))
    return found


class Shape:
    """What trees that match equally well with any other have in common; equal trees share one object."""

    __slots__ = ("tag", "children", "size")

    def __init__(self, tag: str, children: tuple[Shape, ...], size: int):
        self.tag, self.children, self.size = tag, children, size


def shape_of(node: Node, constant: Collection[str], shapes: dict[tuple, Shape]) -> Shape:
    """The shape of a tree, in which all texts but the ``constant`` ones are alike."""
    children = tuple(shape_of(child, constant, shapes) for child in node.children)
    text = node.text if node.text in constant else bool(node.text)
    key = (node.tag, text, children)
    if key not in shapes:
        shapes[key] = Shape(node.tag or ("text" if node.text else ""), children, 1 + sum(c.size for c in children) + isinstance(text, str))
    return shapes[key]


def match_trees(a: Shape, b: Shape, known: dict[tuple[Shape, Shape], tuple[int, list]]) -> tuple[int, list[tuple[int, int]]]:
    """Size of the largest match of two trees, and the positions of the children that it pairs.

    Children that look alike are weighed once, and a row of the table is one numpy step.
    Of the table only two bits a cell are kept: whether the best match does without the
    child of ``a``, or without that of ``b``.
    """
    if a is b:
        return a.size, [(i, i) for i in range(len(a.children))]
    if a.tag != b.tag:
        return 0, []
    if (a, b) in known:
        return known[a, b]
    kinds = {child: i for i, child in enumerate(dict.fromkeys(b.children))}
    at = np.array([kinds[child] for child in b.children], dtype=np.int64)
    sizes = {x: np.array([match_trees(x, y, known)[0] for y in kinds], dtype=np.int32)[at] for x in dict.fromkeys(a.children) if len(at)}
    best, skips = np.zeros(len(at) + 1, dtype=np.int32), []
    for x in a.children if len(at) else ():
        row = np.zeros_like(best)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + sizes[x]), out=row[1:])
        skips.append((np.packbits(row[1:] == best[1:]), np.packbits(row[1:] == row[:-1])))
        best = row
    pairs, i, j = [], len(skips), len(at)
    while i and j:
        without_a, without_b = (bits[(j - 1) >> 3] >> (7 - (j - 1) % 8) & 1 for bits in skips[i - 1])
        if not without_a and not without_b:
            pairs.append((i - 1, j - 1))
        i, j = i - (without_a or not without_b), j - (not without_a)
    known[a, b] = int(best[-1]) + 1, pairs
    return known[a, b]


def align(a: Node, b: Node, constant: Collection[str] | None = None) -> list[tuple[Node, Node]]:
    """Pairs of text blocks matched by simple tree matching of ``a`` and ``b``.

    Equal texts weigh more than different ones if they are ``constant``; by default all are.
    """
    if constant is None:
        constant = {block.text for block in text_blocks(a)}
    shapes: dict[tuple, Shape] = {}
    known: dict[tuple[Shape, Shape], tuple[int, list]] = {}
    pairs, todo = [], [(a, b, shape_of(a, constant, shapes), shape_of(b, constant, shapes))]
    while todo:
        x, y, shape_x, shape_y = todo.pop()
        if x.text:
            pairs.append((x, y))
        todo.extend((x.children[i], y.children[j], shape_x.children[i], shape_y.children[j])
                    for i, j in match_trees(shape_x, shape_y, known)[1])
    return pairs


def _content(root: Node) -> list[Node]:
    """Text blocks of all ``article`` elements and of headings before them in the same ``main``, else of ``main``, else of the page."""
    found = text_blocks(root)
    last = {b.place.main: i for i, b in enumerate(found) if b.place.article}
    if last:
        return [b for i, b in enumerate(found)
                if b.place.article or b.place.heading and b.place.main and i < last.get(b.place.main, 0)]
    return [b for b in found if b.place.main] or found


def _without_frame(blocks: list[Node], template: set[int]) -> list[Node]:
    """The blocks from the first to the last that is not of the template; headings that pages share stay between them."""
    own = [i for i, block in enumerate(blocks) if id(block) not in template]
    return blocks[own[0]:own[-1] + 1] if own else []


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of pages that share a host, blocks joined by line breaks."""
    trees = [parse(html) for html in pages]
    content = [_content(tree) for tree in trees]
    different: dict[str, int] = {}  # pages with one article between them say nothing about the template
    for i, found in enumerate(content):
        if found:
            different.setdefault(max((b.text for b in found), key=len), i)
    template: set[int] = set()
    if len(different) >= FEWEST:
        enough = MOST * len(different)
        pages_with = Counter(text for i in different.values() for text in {b.text for b in text_blocks(trees[i])})
        constant = {text for text, n in pages_with.items() if n >= enough}
        if constant:
            reference = trees[min(different.values(), key=lambda i: (len(content[i]), i))]
            matched = [[(x, y) for x, y in align(reference, tree, constant) if x.text == y.text] for tree in trees]
            same = Counter(id(x) for i in different.values() for x, _ in matched[i])
            template = {id(y) for pairs in matched for x, y in pairs if same[id(x)] >= enough}
    return ["\n".join(b.text for b in _without_frame(found, template)) for found in content]


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text`` of every page.

    Pages of a large host are split by a hash of the key into groups of about
    ``PAGES_PER_GROUP``, each with a wrapper of its own, so no host fills a task.
    Pages without a host, and hosts with few pages, have no template to remove.
    Null and empty pages give an empty text; repeated rows and null keys each give a row.
    """
    host = F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    # Stored, so that Spark knows how small this table is and need not shuffle the pages for the join.
    large = lineage_cut(rows.groupBy("host").agg(F.ceil(F.count("*") / PAGES_PER_GROUP).alias("groups")).filter("groups > 1"), "large_hosts")
    # One column names the group: a shuffle by host alone could otherwise stand in for that by host and part.
    group = F.concat_ws(" ", F.pmod(F.xxhash64("key", "url"), F.coalesce("groups", F.lit(1))), "host")
    grouped = rows.join(large, "host", "left").select("key", "url", "html", group.alias("group"))

    def texts(group: pa.Table) -> pa.Table:
        found = main_texts(group["html"].to_pylist())
        return pa.table({"key": group["key"], "url": group["url"], "text": pa.array(found, pa.string())})

    kind = pages.schema[key].dataType.simpleString()
    return (grouped.groupBy("group").applyInArrow(texts, f"key {kind}, url string, text string")
            .withColumnRenamed("key", key).withColumnRenamed("url", url))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
