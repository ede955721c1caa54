"""Main text of web pages by wrapper induction.

Pages of one host are filled from the same template.  Each page's tree is aligned by simple tree
matching with the trees of two short pages of its host: aligned nodes with the same text belong to
the template, the others are slots that the page fills.  The smallest element around all slots
holds the page's content and its text is returned whole.  What is never article text, by element or
by the names that page authors give (menus, adverts, comments and so on), is removed beforehand.
Forms, and parts of an article with such a name, may hold content: they go only if their text is the
template's or consists of links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .url_filter import host_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset({"article", "main"})
# Elements that never hold article text.
REMOVED = frozenset("head script style noscript template nav footer aside button select textarea input iframe "
                    "object svg canvas dialog menu audio video".split())
# Words in class, id and role that mark menus, adverts, notices, comments and the like.
REMOVED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification overlay pagination popup promo promoted promotion related replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Of these, what goes even inside an article: text of others that differs from page to page.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
# A new one of these ends an open one that has no end tag.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())


class Node:
    __slots__ = ("tag", "parent", "items", "removed", "named", "doubted")

    def __init__(self, tag: str, parent: Node | None, removed: bool = False, named: bool = False):
        self.tag, self.parent, self.removed, self.named, self.doubted = tag, parent, removed, named, False
        self.items: list[str | Node] = []

    def elements(self) -> list[Node]:
        return [item for item in self.items if isinstance(item, Node)]

    def own_text(self) -> str:
        return "".join([item for item in self.items if isinstance(item, str) and not item.isspace()])


class _Builder(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        node = self.open
        while node is not None and node.tag not in within:
            if node.tag in tags and node.parent is not None:
                self.open = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close({"p"}, ARTICLE | {"div", "section", "td", "li"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], LISTS)
        removed, named = tag in REMOVED, False
        if attrs and not removed and tag not in ARTICLE:
            names = {word for key, value in attrs if key in ("class", "id", "role") and value
                     for word in re.split("[^a-z0-9]+", value.lower())}
            hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
            removed, named = hidden or not COMMENT_NAMES.isdisjoint(names), not REMOVED_NAMES.isdisjoint(names)
        node = Node(tag, self.open, removed, named)
        self.open.items.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        self.open.items.append(data)


def _holds_article(node: Node) -> bool:
    """Whether an article stands somewhere below, so that the element is a page's frame."""
    stack = node.elements()
    while stack:
        node = stack.pop()
        if node.tag in ARTICLE:
            return True
        stack += node.elements()
    return False


def parse(html: str) -> Node:
    """The page's tree without what is never article text; what may be is marked as doubted."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    stack = [(builder.root, False)]
    while stack:
        node, in_article = stack.pop()
        in_article |= node.tag in ARTICLE
        node.items = [item for item in node.items if isinstance(item, str) or not (
            item.removed or (item.named or item.tag == "header") and not in_article) or
            item.tag not in REMOVED and _holds_article(item)]
        for item in node.elements():
            item.doubted = (item.named or item.tag == "form") and not _holds_article(item)
        stack += [(child, in_article) for child in node.elements()]
    return builder.root


def _below(root: Node, skipped: str = "") -> Iterator[Node]:
    """The element and all below it, without those of one tag."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag != skipped:
            yield node
            stack += node.elements()


class _Shapes:
    """Simple tree matching by the shapes of elements: their tag and the shapes of their children.

    Most elements of a host's pages share a few shapes, such as the rows of a table, so the best match is
    worked out once for each pair of shapes, and lists of any length are aligned in the best way.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.kinds: list[tuple[str, tuple[int, ...], int]] = []  # tag, shapes of the children, number of elements
        self.sizes: dict[tuple[int, int], int] = {}

    def of(self, root: Node) -> dict[int, int]:
        """The shape of every element of a tree, by the element's ``id``."""
        found = {}
        for node in reversed(list(_below(root))):
            key = node.tag, tuple([found[id(child)] for child in node.elements()])
            if key not in self.numbers:
                self.numbers[key] = len(self.kinds)
                self.kinds.append((*key, 1 + sum(self.kinds[child][2] for child in key[1])))
            found[id(node)] = self.numbers[key]
        return found

    def _known(self, a: int, b: int) -> int | None:
        if a == b:
            return self.kinds[a][2]
        return self.sizes.get((a, b)) if self.kinds[a][0] == self.kinds[b][0] else 0

    def _table(self, lefts: list[int], rights: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much each pair of different shapes matches, and the row or column of every child."""
        rows, columns = ({shape: i for i, shape in enumerate(dict.fromkeys(shapes))} for shapes in (lefts, rights))
        return (np.array([[self._known(a, b) for b in columns] for a in rows]),
                np.array([rows[a] for a in lefts]), np.array([columns[b] for b in rights]))

    def match(self, a: int, b: int) -> None:
        """Find the most elements that can be aligned in order, for two shapes and all below them."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting[-1]
            lefts, rights = self.kinds[a][1], self.kinds[b][1]
            below = [] if self._known(a, b) is not None else [
                (x, y) for x in set(lefts) for y in set(rights) if self._known(x, y) is None]
            waiting += below
            if not below:
                waiting.pop()
                if self._known(a, b) is None:
                    self.sizes[a, b] = 1
                    if lefts and rights:
                        table, row_of, column_of = self._table(lefts, rights)
                        scores = np.zeros(len(rights) + 1, dtype=np.int64)
                        for row in row_of:
                            scores = _next_scores(scores, table[row][column_of])
                        self.sizes[a, b] += int(scores[-1])

    def aligned(self, lefts: list[int], rights: list[int]) -> list[tuple[int, int]]:
        """The places of the children that the best alignment puts together.

        Only some rows of scores are kept; those between are worked out again on the way back.
        """
        if lefts == rights:
            return [(i, i) for i in range(len(lefts))]
        if not lefts or not rights:
            return []
        table, row_of, column_of = self._table(lefts, rights)
        step = math.isqrt(len(lefts)) + 1
        scores = np.zeros(len(rights) + 1, dtype=np.int64)
        kept, pairs = [scores], []
        for i, row in enumerate(row_of, 1):
            scores = _next_scores(scores, table[row][column_of])
            if i % step == 0:
                kept.append(scores)
        i, j = len(lefts), len(rights)
        while i and j:
            start = (i - 1) // step * step
            rows = [kept[start // step]]
            for row in row_of[start:i]:
                rows.append(_next_scores(rows[-1], table[row][column_of]))
            while i > start and j:
                here, before, size = rows[i - start], rows[i - start - 1], table[row_of[i - 1], column_of[j - 1]]
                if size and here[j] == before[j - 1] + size:
                    i, j = i - 1, j - 1
                    pairs.append((i, j))
                elif here[j] == before[j]:
                    i -= 1
                else:
                    j -= 1
        return pairs


def _next_scores(before: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best scores with one more child on the left, for every number of children on the right."""
    return np.concatenate([before[:1], np.maximum.accumulate(np.maximum(before[1:], before[:-1] + sizes))])


def _matched(a: Node, b: Node, shapes: _Shapes) -> list[tuple[Node, Node]]:
    """The elements of two pages that simple tree matching aligns."""
    of_a, of_b = shapes.of(a), shapes.of(b)
    shapes.match(of_a[id(a)], of_b[id(b)])
    pairs, waiting = [], [(a, b)]
    while waiting:
        a, b = waiting.pop()
        pairs.append((a, b))
        lefts, rights = a.elements(), b.elements()
        waiting += [(lefts[i], rights[j]) for i, j in shapes.aligned([of_a[id(n)] for n in lefts], [of_b[id(n)] for n in rights])]
    return pairs


def _drop_doubted(page: Node, constant: list[set[int]]) -> None:
    """Remove doubted parts that are made of links or of the template's text.

    Without another page to compare with, a form stays if it holds most of the page's text.
    """
    def is_content(part: Node) -> bool:
        size = len(text_of(part))
        if 2 * sum(len(text_of(node)) for node in _below(part) if node.tag == "a") >= size:
            return False
        if constant:
            return any(node.own_text() and any(id(node) not in same for same in constant) for node in _below(part, "a"))
        return part.tag != "form" or 2 * size > len(text_of(page))

    stack = [page]
    while stack:
        node = stack.pop()
        if any(item.doubted for item in node.elements()):
            node.items = [item for item in node.items if isinstance(item, str) or not item.doubted or is_content(item)]
        stack += node.elements()


def content_root(page: Node, samples: list[Node], shapes: _Shapes | None = None) -> Node:
    """The smallest element around all text that differs from the host's template.

    A slot inside an ``article`` or ``main`` element stands for that whole element.  A page without
    any slot (the host's only page, or a copy of the samples) is taken by its longest article, else
    whole.  ``shapes`` keeps what was matched before from page to page.
    """
    shapes = shapes or _Shapes()
    constant = [{id(a) for a, b in _matched(page, sample, shapes) if a.own_text() == b.own_text()} for sample in samples]
    _drop_doubted(page, constant)
    slots, articles, stack = [], [], [page]
    while stack:
        node = stack.pop()
        if node.tag in ARTICLE:
            articles.append(node)
        if node.own_text() and any(id(node) not in same for same in constant):
            slots.append(node)
        stack += node.elements()

    def path(node: Node | None) -> list[Node]:
        way = []
        while node is not None:
            way.append(node)
            node = node.parent
        return way[::-1]

    if articles:  # text outside an article that also varies is a teaser or a date line
        slots = [s for s in slots if any(n.tag in ARTICLE for n in path(s))]
    if not slots:
        return max(articles, key=lambda a: (a.parent is not None and len(text_of(a))), default=page)
    around = path(slots[0])
    for slot in slots[1:]:
        around = [a for a, b in zip(around, path(slot)) if a is b]
    return next((n for n in around if n.tag in ARTICLE), around[-1])


def text_of(root: Node) -> str:
    """Text of all blocks in page order, white space collapsed, joined by an empty line."""
    blocks, parts = [], []

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    stack: list[str | Node | None] = [root]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag in INLINE:
            parts.append(" " if item.tag == "br" else "")
            stack += item.items[::-1]
        else:
            end_block()
            stack.append(None)
            stack += item.items[::-1]
    end_block()
    return "\n\n".join(blocks)


@lru_cache(maxsize=64)
def _sample(html: str) -> Node:
    return parse(html)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, shapes = [], _Shapes()
        for html, *samples in zip(*(batch.column(name).to_pylist() for name in ("html", "even", "odd"))):
            page = parse(html)
            found.append(text_of(content_root(page, [_sample(s) for s in samples if s not in (None, html)], shapes)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a page without article text gives an empty text.

    A null page counts as empty; pages without a host share one template.  The two samples of a
    host are its shortest pages with text, one of each half of the pages, which keeps the alignment small.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"), host_of(F.col(url_col)).alias("host"))
    shortest = F.struct(F.length("html").alias("size"), "page_id", "html")
    half = F.crc32(F.col("html").cast("binary")) % 2
    samples = pages.where("html != ''").groupBy("host").agg(
        F.min(F.when(half == 0, shortest))["html"].alias("even"), F.min(F.when(half == 1, shortest))["html"].alias("odd"))
    return pages.join(samples, "host", "left").select("page_id", "url", "html", "even", "odd").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
