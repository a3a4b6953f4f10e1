"""The main text of web pages, told from their site's template."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import read_table, written

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""", re.S)
OPEN_COMMENT = re.compile("<!--.*()()()", re.S)
LABEL = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are never part of an article, and those that hold one.
BESIDE = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "select", "svg", "template", "object", *RAW}
MAIN = {"article", "main"}
#: Classes, ids and roles that tell the same, unless the element holds the article.
BESIDE_LABELS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert "
    "sidebar side menu nav navbar navigation breadcrumb breadcrumbs header masthead footer comment comments disqus "
    "reply replies share sharing social related recommended newsletter subscribe signup login search popup modal "
    "overlay complementary contentinfo widget toolbar pagination pager".split()
)
MAIN_LABELS = {"main", "articlebody"}
#: Elements that end the block before them and hold blocks of their own.
BOXES = {"body", "div", "section", "ul", "ol", "dl", "table", "header", "center", "fieldset", "details", "figure", "form", *MAIN, *BESIDE} - {"button", "select"}
BLOCKS = BOXES | {"html", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot", "caption", "pre", "blockquote", "address", "figcaption", "hr", "summary"}
#: An element of the first kind ends an open one of the second kind.
ENDS = {**{b: {"p"} for b in BLOCKS}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


PRIME, BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1


@dataclass(eq=False)
class Node:
    """An element. ``place`` is a checksum of its path of boxes, ``label`` tells whether its class,
    id or role names something beside the article: 2 as a whole, 1 as part of a longer name.

    ``content`` is a hash of the blocks inside and ``power`` the hash base to their number; with
    ``chars`` they are complete when the element ends and is added to the one around it.
    """

    tag: str
    over: Node | None
    place: int
    beside: bool
    main: bool
    label: int = 0
    layout: int = 0
    content: int = 0
    power: int = 1
    chars: int = 0

    def branch(self) -> int:
        """The place with its layout and content, in 64 bits."""
        return (self.place << 32 | crc32(f"{self.layout} {self.content}".encode())) - (1 << 63)

    def add(self, content: int, power: int, chars: int) -> None:
        """Append blocks, given by their hash, the base to their number and their length."""
        self.content = (self.content * power + content) % PRIME
        self.power = self.power * power % PRIME
        self.chars += chars


@dataclass
class Page:
    """The elements from the root on, each after the one around it, the blocks as (text, innermost
    element), the boxes, the outermost article and main elements and the first-rank headings.
    Elements that are never part of an article are left out of the last four."""

    nodes: list[Node]
    blocks: list[tuple[str, Node]]
    boxes: list[Node]
    articles: list[Node]
    titles: list[Node]

    def totals(self, start: dict[Node, int]) -> dict[Node, int]:
        """For each element, the sum of ``start`` over it and all elements inside it."""
        sums = dict.fromkeys(self.nodes, 0) | start
        for node in reversed(self.nodes[1:]):
            sums[node.over] += sums[node]
        return sums

    def within(self, chosen: set[Node]) -> set[Node]:
        """The ``chosen`` elements and all inside them."""
        found = set(chosen)
        for node in self.nodes[1:] if chosen else ():
            if node.over in found:
                found.add(node)
        return found


def read_page(html: str) -> Page:
    """Take a page apart in one pass. Unclosed elements end with the one around them, and a tag that
    never ends is text. Time and memory grow with the page, however deep its elements lie."""
    root = Node("", None, 0, False, False)
    page, open_nodes, text, at = Page([root], [], [], [], []), [root], [], 0
    open_tags, last = Counter(), html.rfind(">")

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block and not open_nodes[-1].beside:
            open_nodes[-1].add(crc32(block.encode("utf-8", "replace")) + 1, BASE, len(block))
            page.blocks.append((block, open_nodes[-1]))

    def close(count: int) -> None:
        for _ in range(count):
            if open_nodes[-1].tag in BLOCKS:
                end_block()
            node = open_nodes.pop()
            open_tags[node.tag] -= 1
            open_nodes[-1].add(node.content, node.power, node.chars)

    while m := TAG.search(html, at) if at <= last else OPEN_COMMENT.search(html, at):
        text.append(html[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if open_tags[tag]:
                close(next(i for i, n in enumerate(reversed(open_nodes), 1) if n.tag == tag))
            continue
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            text.append(" ")
        if tag in EMPTY:
            continue
        for i, node in enumerate(reversed(open_nodes) if tag in ENDS else (), 1):
            if node.tag in ENDS[tag]:
                close(i)
                break
            if node.tag in BOXES:
                break
        over = open_nodes[-1]
        over.layout = crc32(tag.encode(), over.layout)
        names = set(" ".join(LABEL.findall(m[3])).replace('"', " ").replace("'", " ").lower().split()) if m[3] else set()
        words = sorted(set(re.findall("[a-z]+", " ".join(names)))) if names else []
        main = over.main or tag in MAIN or bool(names & MAIN_LABELS)
        beside = over.beside or tag in BESIDE or tag == "header" and not over.main
        place = crc32(f"/{'.'.join([tag, *words])}".encode(), over.place) if tag in BOXES else over.place
        node = Node(tag, over, place, beside, main)
        if tag == "form" or names & (BESIDE_LABELS - {"header"} if over.main else BESIDE_LABELS):
            node.label = 2
        elif not main and not BESIDE_LABELS.isdisjoint(words):
            node.label = 1
        if tag in ("html", "body"):
            node.label = 0
        open_nodes.append(node)
        open_tags[tag] += 1
        page.nodes.append(node)
        if not beside:
            if tag in BOXES:
                page.boxes.append(node)
            if main and not over.main:
                page.articles.append(node)
            if tag == "h1":
                page.titles.append(node)
    text.append(html[at:])
    end_block()
    close(len(open_nodes) - 1)
    return page


def main_text(html: str | None, template: set[int]) -> str:
    """The article of a page, one line per block, without branches in ``template``.

    Labelled elements go too, except one that holds the article: most of the text that is left,
    and all article and main elements or, on a page without these, all first-rank headings.
    A label that is only part of a longer name counts outside of articles, and even there not for
    an element with most of the text or a heading.
    """
    page = read_page(html or "")
    gone = page.within({box for box in page.boxes if box.branch() in template}) if template else set()
    blocks = [(text, node) for text, node in page.blocks if node not in gone]
    labelled = {node for node in page.nodes if node.label}
    if labelled:
        chars: Counter[Node] = Counter()
        for text, node in blocks:
            chars[node] += len(text)
        held, half = page.totals(chars), sum(chars.values()) / 2
        marks = page.articles or page.titles
        inside, titles = page.totals(Counter(marks)), page.totals(Counter(page.titles))

        def stays(node: Node) -> bool:
            whole = held[node] > half and 0 < len(marks) == inside[node]
            return whole or node.label == 1 and (held[node] > half or titles[node] > 0)

        gone = page.within({node for node in labelled if not stays(node)})
    return "\n".join(text for text, node in blocks if node not in gone)


def site_templates(pages: DataFrame, importance: float) -> DataFrame:
    """``host, template``: branches of each host's style tree that carry little of its content.

    The trees of a host's distinct pages are laid over each other. A branch is a place with a
    layout and content. Found on n of the N pages that have its place, it carries the information
    -ln(n / N), as a share of the largest possible one: 0 if on all pages, 1 if on one. The mean
    over a place is its entropy. Few pages prove little, so one more observation is added: the
    branch's share of the text of its pages, halfway to 1 within article and main elements.
    """

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page, places = read_page(html or ""), set()
                found = {box.branch(): box for box in page.boxes if box.chars}
                for branch, box in found.items():
                    share = box.chars / page.nodes[0].chars
                    rows.append((host, page.nodes[0].content, box.place, branch, box.place not in places, (1 + share) / 2 if box.main else share))
                    places.add(box.place)
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "place", "branch", "first", "share"]
            )

    found = pages.select("host", "html").mapInArrow(boxes, "host string, page long, place long, branch long, first boolean, share double")
    branches = written(
        found.distinct().groupBy("host", "place", "branch").agg(F.count("*").alias("n"), F.count_if("first").alias("firsts"), F.avg("share").alias("share")),
        "branches",
    )
    places = branches.groupBy("host", "place").agg(F.sum("firsts").alias("pages")).filter("pages > 1")
    carried = F.expr("(n * greatest(0, 1 - ln(n) / ln(pages)) + share) / (n + 1)")
    low = branches.filter("n > 1").join(places, ["host", "place"]).filter(carried < importance)
    return low.groupBy("host").agg(F.collect_set("branch").alias("template"))


def extract_text(pages: DataFrame, importance: float = 0.2) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html).

    Navigation, adverts, comments and so on go by their element or label, and on every page the
    branches that its site repeats with little ``importance``, within articles too. What is left is
    the text, also outside of article elements. NULL and empty pages give an empty text, and so does
    an empty table an empty result; pages without a host share one template. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = written(site_templates(pages, importance), "templates")
    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    schema = joined.select("page_id", "url", F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            texts = pa.array([main_text(html, set(template or ())) for html, template in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return joined.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
