"""Main text of web pages by wrapper induction.

Pages of a host come from templates. Every page's tree of block elements is aligned with the
tree of one reference page of its host by simple tree matching. Counting, over all aligned
pages, which texts stand at each node of the reference tells template from content: a node
with nearly always the same text is template, one whose text varies is a content slot. Pages
with the same text count once, so an article under many addresses isn't taken for template.
The lowest node that holds all varying text is the host's content area, or the article
element that holds most of it.

Elements that say themselves that they are no article text (menus, footers, adverts, forms,
scripts, comments and the like) are left out on every page, as their text may vary too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import ascii_lower, stored
from ownerlens.session import read_table

MIN_PAGES = 5              # aligned pages of different text before a node can count as constant
CONSTANT = 0.8             # share of one text at a node that makes it template
KNOWN_MATCHES = 200_000    # results of tree matching that a worker keeps
SIBLINGS = 100             # neighbours that are matched with each other in one table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements whose start ends an open one of the same kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("table ul ol dl select".split())
NOT_TEXT = frozenset("head title nav footer aside form button select menu dialog svg "
                     "object audio video canvas".split())
ROLES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer comment comments cookie cookies consent banner notice "
    "newsletter subscribe share social popup modal related complementary contentinfo "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area cookie-banner cookie-consent "
    "cookie-notice main-nav nav-menu newsletter-signup page-footer related-articles related-posts "
    "share-buttons site-footer social-share widget-area".split())
ARTICLE = frozenset(("article", "main"))


class Node:
    """A block element: its inline text and block children in order."""

    __slots__ = ("tag", "parts", "shape", "size", "aside")

    def __init__(self, tag: str, aside: bool = False):
        self.tag, self.parts, self.shape, self.size, self.aside = tag, [], 0, 1, aside

    def blocks(self) -> list[Node]:
        return [p for p in self.parts if type(p) is Node]

    def texts(self) -> list[str]:
        """The node's own text, one string for each run between block children."""
        out, run = [], []
        for p in [*self.parts, None]:
            if type(p) is str:
                run.append(p)
            elif run:
                if text := " ".join(unescape("".join(run)).split()):
                    out.append(text)
                run = []
        return out


def _is_text(tag: str, stack: list[Node]) -> bool:
    return tag not in NOT_TEXT and (tag != "header" or any(n.tag in ARTICLE for n in stack))


def _is_aside(attributes: str) -> bool:
    """Whether one of an element's names, as a whole, says that it is no article text."""
    return any(not ROLES.isdisjoint(value.strip("\"'").lower().replace("_", "-").split())
               for value in _NAMES.findall(attributes))


def parse(html: str | None) -> Node:
    """The tree of block elements that may hold article text. Open tags are closed as
    browsers do; what is cut off ends with the page."""
    root = Node("html")
    stack, skip = [root], []  # skip: open elements below one that is left out
    for m in _TOKEN.finditer(html or ""):
        tag = m[3]
        if tag is None:
            if not skip and m[0][0] != "<" or m[0] == "<":
                stack[-1].parts.append(m[0])
            continue
        tag = tag.lower()
        if tag in VOID:
            if not skip:
                stack[-1].parts.append(" ")
            continue
        if skip:
            if m[2]:
                if tag in skip:
                    while skip.pop() != tag:
                        pass
            elif tag not in INLINE and tag != "p" and tag not in CLOSES:
                skip.append(tag)
            if not (skip and skip[0] == "head" and tag == "body"):
                continue
            skip = []
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if not _is_text(tag, stack):
            skip = [tag]
            continue
        if tag in ("html", "body"):
            continue
        aside = bool(m[4]) and _is_aside(m[4])
        if tag in ARTICLE:
            # What holds an article is no aside, unless the article is a comment or the like.
            for n in () if aside else stack:
                n.aside = False
            aside = False
        if tag in INLINE:
            if aside:
                stack[-1].parts.append(node := Node(tag, aside))
                stack.append(node)
            continue
        if stack[-1].tag == "p":
            stack.pop()
        for i in range(len(stack) - 1, 0, -1) if tag in CLOSES else ():
            if stack[i].tag in SCOPES:
                break
            if stack[i].tag in CLOSES.get(tag, ()):
                del stack[i:]
                break
        node = Node(tag, aside)
        stack[-1].parts.append(node)
        stack.append(node)
    nodes = [root]
    for node in nodes:  # grows while it is read
        node.parts = [p for p in node.parts if type(p) is str or not p.aside]
        nodes += node.blocks()
    for node in reversed(nodes):  # children first
        below = node.blocks()
        node.size = 1 + sum(n.size for n in below)
        node.shape = xxhash.xxh64_intdigest(f"{node.tag} {[n.shape for n in below]}")
    return root


class Matches:
    """Simple tree matching: the most nodes that two trees can share in order, top down.

    Results are kept by the trees' shapes. Nothing recurses, so trees may be of any depth."""

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], int] = {}

    def of(self, a: Node, b: Node) -> int | None:
        """The shared nodes of two trees, if that is known."""
        if a.tag != b.tag:
            return 0
        return a.size if a.shape == b.shape else self.known.get((a.shape, b.shape))

    def find(self, a: Node, b: Node) -> int:
        todo = [(a, b)]
        while todo:
            x, y = todo[-1]
            if self.of(x, y) is None:
                pieces = list(_pieces(x.blocks(), y.blocks()))
                open_ = [(c, d) for cs, ds in pieces for c in cs for d in ds if self.of(c, d) is None]
                if open_:
                    todo += open_
                    continue
                self.known[x.shape, y.shape] = 1 + sum(self.table(*p)[-1][-1] for p in pieces)
            todo.pop()
        return self.of(a, b)

    def table(self, xs: list[Node], ys: list[Node]) -> list[list[int]]:
        rows = [[0] * (len(ys) + 1)]
        for x in xs:
            above, row = rows[-1], [0]
            for j, y in enumerate(ys):
                shared = self.of(x, y)
                if shared is None:
                    shared = self.find(x, y)
                row.append(max(above[j + 1], row[j], above[j] + shared))
            rows.append(row)
        return rows


_MATCHES = Matches()


def _pieces(xs: list[Node], ys: list[Node]) -> Iterator[tuple[list[Node], list[Node]]]:
    """Siblings to be matched with each other. Equal ones at both ends always match. What is
    left is matched ``SIBLINGS`` at a time, so that time follows the page's length."""
    start, end = 0, 0
    short = min(len(xs), len(ys))
    while start < short and xs[start].shape == ys[start].shape:
        yield [xs[start]], [ys[start]]
        start += 1
    while end < short - start and xs[-1 - end].shape == ys[-1 - end].shape:
        end += 1
        yield [xs[-end]], [ys[-end]]
    for i in range(start, short - end, SIBLINGS):
        last = i + SIBLINGS >= short - end
        yield xs[i:len(xs) - end if last else i + SIBLINGS], ys[i:len(ys) - end if last else i + SIBLINGS]


def align(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes that simple tree matching puts on each other."""
    if len(_MATCHES.known) > KNOWN_MATCHES:
        _MATCHES.known.clear()
    out, todo = [], [(page, reference)]
    while todo:
        a, b = todo.pop()
        out.append((a, b))
        for xs, ys in _pieces(a.blocks(), b.blocks()):
            rows = _MATCHES.table(xs, ys)
            i, j = len(xs), len(ys)
            while i and j:
                if rows[i][j] == rows[i - 1][j]:
                    i -= 1
                elif rows[i][j] == rows[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    todo.append((xs[i], ys[j]))
    return out


@lru_cache(maxsize=256)
def _reference(html: str) -> tuple[Node, dict[int, int], list[Node], list[int]]:
    """(tree, number of each node by identity, nodes in page order, each one's parent)."""
    root = parse(html)
    nodes, parents, todo = [], [], [(root, -1)]
    while todo:
        node, parent = todo.pop()
        parents.append(parent)
        nodes.append(node)
        todo += [(child, len(nodes) - 1) for child in reversed(node.blocks())]
    return root, {id(n): i for i, n in enumerate(nodes)}, nodes, parents


def _hash(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts)) - 2**63


def _all_texts(page: Node) -> list[str]:
    out, todo = [], [page]
    while todo:
        node = todo.pop()
        out += node.texts()
        todo += reversed(node.blocks())
    return out


def content_area(html: str, varying: dict[int, int]) -> int:
    """The reference node that holds the host's content: the outermost article element with
    more than half of the varying words, or else the lowest node with blocks of its own that
    holds them all."""
    _, _, nodes, parents = _reference(html)
    words = [varying.get(i, 0) for i in range(len(nodes))]
    for i in range(len(nodes) - 1, 0, -1):
        words[parents[i]] += words[i]
    for i, node in enumerate(nodes):
        if node.tag in ARTICLE and words[i] * 2 > words[0]:
            return i
    # Nodes are in page order, so the last one that holds all is the lowest.
    return max((i for i, node in enumerate(nodes) if words[0] and words[i] == words[0] and node.blocks()), default=0)


def extract(html: str | None, reference: str, template: dict[int, int], area: int) -> str:
    """The page's text in the content area, without nodes that are template."""
    page = parse(html)
    tree, number, _, _ = _reference(reference)
    start, constant = page, set()
    for node, slot in align(page, tree):
        i = number[id(slot)]
        if i == area:
            start = node
        if i in template and template[i] == _hash(node.texts()):
            constant.add(id(node))
    out, todo = [], [start]
    while todo:
        node = todo.pop()
        if type(node) is str:
            out.append(node)
            continue
        texts, run, order = iter(node.texts()), [], []
        for p in [*node.parts, None]:
            if type(p) is str:
                run.append(p)
                continue
            if unescape("".join(run)).split():
                text = next(texts)
                if id(node) not in constant:
                    order.append(text)
            run = []
            if p is not None:
                order.append(p)
        todo += reversed(order)
    return "\n".join(out)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, hash of the page's whole text, slots) for every page: number, text hash and words
    of the nodes that it shares with its host's reference."""
    for batch in batches:
        contents, slots, ends = [], [], [0]
        for html, ref in zip(*(batch.column(c).to_pylist() for c in ("html", "ref"))):
            tree, number, _, _ = _reference(ref)
            page = parse(html)
            contents.append(_hash(_all_texts(page)))
            slots += sorted((number[id(slot)], _hash(texts), sum(len(t.split()) for t in texts))
                            for node, slot in align(page, tree) if (texts := node.texts()))
            ends.append(len(slots))
        columns = list(zip(*slots)) or [()] * 3
        yield pa.record_batch({
            "host": batch.column("host"), "content": pa.array(contents, pa.int64()),
            "slots": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int32()))],
                ["node", "hash", "words"]))})


def host_of(url: str) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, ref, slots) for every host: its reference page, and for each node of it
    (node, constant text hash or null, varying words)."""
    rows = pages.select(host_of(url).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    # Any page serves as reference; the smallest hash picks the same one every time.
    refs = stored(rows.groupBy("host").agg(F.min_by("html", F.xxhash64("html")).alias("ref")), "references")
    counts = (rows.join(refs, "host").mapInArrow(
        _slots, "host string, content long, slots array<struct<node:int,hash:long,words:int>>")
        .groupBy("host", "content").agg(F.min("slots").alias("slots")).select("host", F.inline("slots"))
        .groupBy("host", "node", "hash").agg(F.count(F.lit(1)).alias("n"), F.max("words").alias("words")))
    slots = counts.groupBy("host", "node").agg(
        F.max(F.struct("n", "hash")).alias("top"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("words")).alias("words"))
    fixed = (F.col("n") >= MIN_PAGES) & (F.col("top.n") >= CONSTANT * F.col("n"))
    slots = slots.groupBy("host").agg(F.collect_list(F.struct(
        "node", F.when(fixed, F.col("top.hash")).alias("hash"),
        F.when(fixed, 0).otherwise(F.col("words")).alias("words"))).alias("slots"))
    return stored(refs.join(slots, "host", "left"), "wrappers")


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without their HTML, plus ``text``: the blocks of the main text in page order,
    one a line; character references are decoded and white space within a block is one space.

    Null, empty and text-free pages give an empty text. Pages without a host share a wrapper.
    An input column named ``text`` is replaced.
    """
    keep = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(F.struct(*keep).alias("row"), host_of(url).alias("host"), F.col(html).alias("html"))
    rows = rows.join(wrappers(pages, url, html), "host", "left").select("row", "html", "ref", "slots")
    kind = pages.select(F.struct(*keep).alias("row")).schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[dict[int, int], int]] = {}
        for batch in batches:
            texts = []
            for page, ref, slots in zip(batch.column("html").to_pylist(), batch.column("ref").to_pylist(),
                                        batch.column("slots")):
                if ref not in known:
                    slots = slots.as_py() or []
                    known[ref] = ({s["node"]: s["hash"] for s in slots if s["hash"] is not None},
                                  content_area(ref, {s["node"]: s["words"] for s in slots}))
                texts.append(extract(page, ref, *known[ref]))
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    out = main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
