"""Main text of web pages, by removing what a site repeats on its pages.

A page is read once, into lines of text and the blocks that hold them.  Spark
counts on how many different pages of a host each block recurs; blocks found
on many pages are the site's template, and their lines are deleted.

Pages are different if their longest lines are, so copies and most near copies
of a page count once.  What recurs is judged by where the longest line lies:

- Within an article: blocks around it recur by their shape, so a menu with
  other entries on every page is template too.
- Elsewhere: blocks recur by all they contain.

Blocks within an article are never template, as many articles of a site may
quote the same passage.  Elements that say what they are by tag, role or class
(navigation, adverts, forms, comments) are left out everywhere, as a host may
have too few pages to show its template.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import text_slices
from taxilens.session import ensure_checkpoint_dir

TEMPLATE_PAGES = 5
# Code points of a line that tells a page's own text from a notice or a menu entry.
OWN_LINE = 20
# Longer lists of template blocks are joined to the pages instead of sent to every task.
BROADCAST_ITEMS = 1_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")

ARTICLES = ("article", "main")
CLOSED = {*ARTICLES, "td", "th"}
# Parts of a list or table, which recurs as a whole or not at all.
PARTS = set("li dt dd tr td th thead tbody tfoot caption option".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; it runs to the end tag.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HIDDEN_TAGS = RAW | set("head select menu dialog svg math canvas object template audio video".split())
DROPPED_TAGS = set("nav header footer aside form button".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar alertdialog".split())
# What class names and ids call a part of the page that is not the article.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor promo nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice banner popup modal newsletter subscribe "
    "signup login share sharing social comment comments disqus respond reply replies pagination widget toolbar".split()
)
# These may stand before what they describe.
DROPPED_KINDS = set("ad ads advertisement sponsored related recommended cookie cookies gdpr newsletter social disqus".split())
# Words for a box, which say nothing about what it holds.
BOX_NAMES = set(
    "area bar block body box buttons container content group inner item items left links list main outer panel right "
    "row section slot thread top unit wrap wrapper".split()
)


class Element:
    """An element and its children: elements and strings in order."""

    __slots__ = ("tag", "kind", "inside", "dropped", "children", "has_article")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        self.tag, self.children = tag, []
        self.has_article = tag in ARTICLES
        self.inside = parent is not None and (parent.inside or parent.tag in ARTICLES)
        named = _attributes(attributes) if "=" in attributes or "hidden" in attributes else {}
        self.kind = f"{tag} {_DIGITS.sub('', named.get('class', ''))}"
        self.dropped = _is_dropped(tag, named, self.inside)


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)}


def _names_other_part(name: str) -> bool:
    """Whether a class name or id calls its element something other than the article.

    The last word that is not one for a box counts: ``comment-list`` holds
    comments, but ``share-price`` a price.
    """
    words = [w.lower() for w in _NAME_PART.findall(name)]
    said = [w for w in words if w not in BOX_NAMES]
    return bool(said) and (said[-1] in DROPPED_NAMES or not DROPPED_KINDS.isdisjoint(said))


def _is_dropped(tag: str, named: dict[str, str], inside: bool) -> bool:
    if tag in HIDDEN_TAGS or "hidden" in named:
        return True
    if tag in DROPPED_TAGS:
        # An article's own header holds its title.
        return tag != "header" or not inside
    if tag in ("body", "html", *ARTICLES):
        return False
    names = f"{named.get('class', '')} {named.get('id', '')}".split()
    return named.get("role", "").lower() in DROPPED_ROLES or any(map(_names_other_part, names))


def parse(page: str) -> Element:
    """A tree of the page.  Missing end tags are supplied, stray ones ignored."""
    root = Element("#page")
    stack, at = [root], 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            done = stack.pop()
            stack[-1].has_article |= done.has_article

    text = at
    while (at := page.find("<", at)) >= 0:
        token = _TOKEN.match(page, at)
        if not token:
            at += 1
            continue
        if at > text:
            stack[-1].children.append(page[text:at])
        text = at = token.end()
        ends, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ends:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in CLOSED and (tag in INLINE or tag == "p"):
                    break
            continue
        if tag not in INLINE:
            # A block ends an open paragraph; an item or cell ends its predecessor.
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].tag
                if open_tag == "p" or open_tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close(depth)
                    break
                if open_tag not in INLINE:
                    break
        element = Element(tag, attributes, stack[-1])
        stack[-1].children.append(element)
        stack[-1].has_article |= element.has_article
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            text = at = end.end() if end else len(page)
            continue
        if not attributes.endswith("/"):
            stack.append(element)
    if text < len(page):
        stack[-1].children.append(page[text:])
    close(1)
    return root


class Block(NamedTuple):
    """A block with text outside articles: digests of its content and shape, and its range of lines."""

    content: int
    shape: int
    first: int
    end: int


class Page(NamedTuple):
    """Lines of a page, whether each lies within an article, and the blocks around them."""

    lines: list[str]
    inside: list[bool]
    blocks: list[Block]


def _digest(*parts: str) -> int:
    data = "\x00".join(parts).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), signed=True)


def read_page(root: Element) -> Page:
    """Text of all elements that are not marked as something else, one line per block."""
    page, line = Page([], [], []), []
    # Open blocks: element, its first line, and what it holds and is made of so far.
    opened: list[tuple[Element, int, list[str], list[str]]] = [(root, 0, [], [])]

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            element, _, content, _ = opened[-1]
            content.append(text)
            page.lines.append(text)
            page.inside.append(element.inside or element.tag in ARTICLES)

    def end_block() -> None:
        element, first, content, shape = opened.pop()
        if first == len(page.lines):
            return
        held, made = _digest(element.tag, *content), _digest(element.kind, *shape)
        opened[-1][2].append(str(held))
        # Equal neighbours count once, so the number of entries doesn't matter.
        if opened[-1][3][-1:] != [str(made)]:
            opened[-1][3].append(str(made))
        if not (element.inside or element.has_article or element.tag in PARTS or element.tag in ("html", "body")):
            page.blocks.append(Block(held, made, first, len(page.lines)))

    pending: list[Element | str | None] = list(reversed(root.children))
    while pending:
        node = pending.pop()
        if node is None:
            end_line()
            end_block()
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif not node.dropped:
            if node.tag not in INLINE:
                end_line()
                opened.append((node, len(page.lines), [], []))
                pending.append(None)
            pending += reversed(node.children)
    end_line()
    return page


def template_candidates(page: Page) -> tuple[int, list[dict]]:
    """A digest that tells different pages apart, and the blocks that may be template.

    The digest is that of the longest line, and a block that holds this line is
    the page's own.  On a page of short lines only, the whole text counts.
    """
    if not page.lines:
        return 0, []
    longest = max(range(len(page.lines)), key=lambda i: len(page.lines[i]))
    by_shape = page.inside[longest]
    if len(page.lines[longest]) < OWN_LINE:
        own, longest = page.lines, -1
    else:
        own = [page.lines[longest]]
    found = [
        {"key": _digest("shape", str(b.shape)) if by_shape else b.content, "first": b.first, "end": b.end}
        for b in page.blocks
        if not b.first <= longest < b.end
    ]
    return _digest(*own), found


def without_blocks(text: str, blocks: list[dict]) -> str:
    """``text`` without the lines of ``blocks``."""
    if not blocks:
        return text
    lines = text.split("\n")
    for block in blocks:
        lines[block["first"] : block["end"]] = [None] * (block["end"] - block["first"])
    return "\n".join(line for line in lines if line is not None)


def _per_page(use: Callable, size_of: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size_of):
                yield pa.RecordBatch.from_pylist([use(row) for row in part.to_pylist()], schema)

    return run


def extract_pages(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A block outside articles
    is template if at least ``template_pages`` different pages of its host hold
    it.  Returns ``page_id``, ``url``, ``text`` (empty if there is none; null
    html counts as empty) and ``n_chars``, one row per row of ``pages``.  Pages
    whose url names no host share one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    ensure_checkpoint_dir(pages.sparkSession)
    text, long, int32 = pa.string(), pa.int64(), pa.int32()
    block = pa.struct({"key": long, "first": int32, "end": int32})
    block_type = "array<struct<key long, first int, end int>>"

    def read(row: dict) -> dict:
        page = read_page(parse(row.pop("html")))
        longest, blocks = template_candidates(page)
        # A block's key is its digest combined with its host's.
        blocks = [b | {"key": b["key"] ^ row["host"]} for b in blocks]
        return row | {"text": "\n".join(page.lines), "longest": longest, "blocks": blocks}

    columns = {"page_id": long, "url": text, "host": long, "text": text, "longest": long, "blocks": pa.list_(block)}
    page = (
        pages.select("page_id", "url", F.xxhash64(host).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
        .mapInArrow(
            _per_page(read, "html", pa.schema(columns)),
            f"page_id long, url string, host long, text string, longest long, blocks {block_type}",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    held = page.select("longest", F.explode("blocks.key").alias("key")).distinct()
    template = held.groupBy("key").count().where(F.col("count") >= template_pages).select("key").checkpoint()
    if template.count() <= BROADCAST_ITEMS:
        shared = pages.sparkSession.sparkContext.broadcast(frozenset(template.toPandas()["key"].tolist()))
    else:
        shared = None
        blocks = page.select("row", F.explode("blocks").alias("b")).select("row", "b", "b.key").join(template, "key")
        of_page = blocks.groupBy("row").agg(F.collect_list("b").alias("blocks"))
        page = page.drop("blocks").join(of_page, "row", "left")

    def extracted(row: dict) -> dict:
        blocks = row["blocks"] or []
        text = without_blocks(row["text"], [b for b in blocks if b["key"] in shared.value] if shared else blocks)
        return {"page_id": row["page_id"], "url": row["url"], "text": text, "n_chars": len(text)}

    return page.select("page_id", "url", "text", "blocks").mapInArrow(
        _per_page(extracted, "text", pa.schema({"page_id": long, "url": text, "text": text, "n_chars": long})),
        "page_id long, url string, text string, n_chars long",
    )
