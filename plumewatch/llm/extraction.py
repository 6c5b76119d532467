"""Main text of web pages, with the help of one style tree for each host.

The pages of a host are merged into a tree of elements.  A branch whose text and
layout hardly differ between pages is part of the site and not of the article:
their entropy over the host's different pages is the branch's importance, and
branches of low importance are removed from every page.  A heading that all
articles share stays, for it is judged with the branch that it stands in.
Elements that name themselves as page furniture are removed in any case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import read_table
from plumewatch.session import shared_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|select|svg|iframe|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold other blocks; all others only start a block or stand in a line.
CONTAINERS = frozenset("body article main section div nav header footer aside form ul ol table blockquote figure dialog menu fieldset".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split())
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
#: Words in a class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu modal nav "
    "navbar navigation newsletter notice notices popup promo related share sidebar social sponsored subscribe widget".split()
)
LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5
BROADCAST_ROWS = 100_000


@dataclass
class Element:
    """An open element: its path, and what is seen of its branch so far."""

    path: str
    tag: str = ""
    hidden: bool = False
    article: bool = False
    text: int = 0
    layout: int = 0
    children: Counter = field(default_factory=Counter)


def digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def text_blocks(html: str) -> tuple[list[tuple[tuple[str, ...], str]], list[Element]]:
    """The blocks of a page that may be main text, each with the paths of the
    elements around it, in page order; and all elements, for the host's tree.

    Named furniture is no main text, and with an article or main element, only
    what stands in one is.  The tree judges every branch all the same.
    """
    blocks: list[tuple[tuple[str, ...], str, bool]] = []
    stack = [Element("")]
    elements: list[Element] = []
    line, end = [], 0

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            value = digest(text)
            for x in stack[1:]:
                x.text = hash((x.text, value))
            if not stack[-1].hidden:
                blocks.append((tuple(x.path for x in stack[1:]), text, stack[-1].article))
        line.clear()

    for found in MARKUP.finditer(html):
        line.append(html[end : found.start()])
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close()
        if not found[2]:
            stack[-1].layout = hash((stack[-1].layout, digest(tag)))
        if tag not in CONTAINERS:
            continue
        if found[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                del stack[depth:]
            continue
        names = " ".join("".join(x) for x in NAMES.findall(found[4])).lower()
        parent, name = stack[-1], f"{tag}.{names}"
        parent.children[name] += 1
        # An article's own header holds its title.
        hidden = parent.hidden or tag in FURNITURE and not (tag == "header" and parent.article)
        hidden = hidden or not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        path = f"{digest(f'{parent.path}/{name}/{parent.children[name]}'):x}"
        stack.append(Element(path, tag, hidden, parent.article or tag in ("article", "main")))
        elements.append(stack[-1])
    line.append(html[end:])
    close()
    inside = any(article for *_, article in blocks)
    return [(paths, text) for paths, text, article in blocks if article or not inside], elements


def tree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a page adds to its host's tree: (host, page, path, kind, value), the text
    and the layout (the tags in order) of every branch as hashes."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks, elements = text_blocks(html or "")
            page = digest("\n".join(text for _, text in blocks))
            rows += [(host, page, x.path, kind, value) for x in elements if x.text for kind, value in (("text", x.text), ("layout", x.layout))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["host", "page", "path", "kind", "value"])


def low_branches(pages: DataFrame) -> DataFrame:
    """Paths of low importance of each host: (host, paths).

    Importance is the entropy of the texts or of the layouts at the path, the
    larger one, as a share of the largest possible.  Pages with the same text
    count once, so that copies of an article don't look like furniture, and
    paths on few pages are not judged.
    """
    parts = pages.mapInArrow(tree_parts, "host string, page long, path string, kind string, value long")
    values = parts.distinct().groupBy("host", "path", "kind", "value").count()
    total, entropy = F.sum("count"), F.log(F.sum("count")) - F.sum(F.col("count") * F.log("count")) / F.sum("count")
    return (
        values.groupBy("host", "path", "kind").agg(total.alias("total"), entropy.alias("entropy"))
        .groupBy("host", "path").agg(F.min("total").alias("total"), F.max(F.try_divide("entropy", F.log("total"))).alias("importance"))
        .where((F.col("total") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
        .groupBy("host").agg(F.collect_list("path").alias("paths"))
    )


def clean_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist()):
            low = frozenset(paths or ())
            texts.append(" ".join(text for around, text in text_blocks(html or "")[0] if low.isdisjoint(around)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: (page_id, url, text, n_chars).

    Takes (page_id, url, html).  Character references are decoded, white space
    within a block becomes one space, blocks are joined by one space.  A NULL or
    empty page has an empty text; pages without a url share one tree.
    """
    shared_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    low = low_branches(pages).checkpoint()
    if low.count() <= BROADCAST_ROWS:
        low = F.broadcast(low)
    return pages.join(low, "host", "left").mapInArrow(clean_pages, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
