"""Main text of web pages, with a site style tree for what a site repeats.

A page is read as nested containers with blocks of text. Containers whose element or name says
that they are no content (menus, adverts, forms, comments and so on) are left out. All pages of
a host are merged into one style tree: each container path counts its pages and the texts found
there. A path that shows nearly the same text on page after page has low entropy, carries no
content of its own, and is removed from the host's pages, inside articles too. Pages that are
whole copies of each other count as one page, and an article of which nothing else would be left
stays, so copies of one article on a site keep their text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.sources.tables import load

LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.2

Batches = Iterator[pa.RecordBatch]

_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_TAG_STOP = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
_LEFT_OUT = {"aside", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "menu", "nav", "object",
             "select", "svg"}
_CONTENT = {"article", "main"}
# Words in class, id and role of containers that hold no main text.
_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
          "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
          "form", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination",
          "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
          "sponsored", "subscribe", "toolbar", "widget"}
_WHOLE_ROOTS = {"html", "body"}


class _Tags:
    """Reads the markup of a page in one forward pass, however damaged it is."""

    def __init__(self, page: str) -> None:
        self._page, self._quotes_close = page, True
        self._last = {sign: page.rfind(sign) for sign in "\"'>"}

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """Start and end of the next markup, and its slash, name and attributes, which are empty for comments."""
        page = self._page
        while at <= self._last[">"] and (start := page.find("<", at)) >= 0:
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                return start, end + 3 if end >= 0 else len(page), "", "", ""
            name = _NAME.match(page, start + 1)
            if name is None and page[start + 1:start + 2] not in ("!", "?"):
                at = start + 1
                continue
            end = self._end(name.end() if name else start + 2)
            if end < 0:
                return None
            return (start, end, name[1], name[2].lower(), page[name.end():end - 1]) if name else (start, end, "", "", "")
        return None

    def _end(self, at: int) -> int:
        """Place after the tag's closing sign. Quotes hide that sign, unless a tag then never ends."""
        first = at
        while self._quotes_close and (stop := _TAG_STOP.search(self._page, at)):
            at = stop.end()
            if stop[0] == ">":
                return at
            if at <= self._last[stop[0]]:
                at = self._page.find(stop[0], at) + 1
        self._quotes_close = False
        return self._page.find(">", first) + 1 or -1


class _Element(NamedTuple):
    name: str
    path: int
    left_out: bool
    inside: bool


def text_blocks(page: str) -> list[tuple[int, bool, str]]:
    """Blocks of text outside left-out containers: number of the container path, whether inside an article, text.

    Unclosed and stray tags are tolerated: a closing tag ends the nearest open element of its
    name, if there is one. A page header is left out, a header within an article isn't. The time
    taken grows in proportion to the page.
    """
    blocks: list[tuple[int, bool, str]] = []
    stack = [_Element("", 0, False, False)]
    still_open: Counter[str] = Counter()
    words: list[str] = []
    tags, at = _Tags(page), 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((stack[-1].path, stack[-1].inside, text))

    while at < len(page):
        tag = tags.next(at)
        shown = not stack[-1].left_out
        if shown:
            words.append(page[at:tag[0] if tag else len(page)])
        if tag is None:
            break
        _, at, closing, name, attributes = tag
        if not name:
            continue
        if name not in _INLINE and shown:
            if name == "br":
                words.append(" ")
            else:
                end_block()
        if closing:
            while still_open[name]:
                ended = stack.pop().name
                still_open[ended] -= 1
                if ended == name:
                    break
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not attributes.endswith("/"):
            opened = _opened if len(attributes) < 200 else _opened.__wrapped__
            stack.append(opened(name, attributes, stack[-1]))
            still_open[name] += 1
    end_block()
    return blocks


@lru_cache(maxsize=20_000)
def _opened(name: str, attributes: str, parent: _Element) -> _Element:
    given = {k.lower(): (v or "").strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = set(re.split(r"[^a-z0-9]+", " ".join(given.get(k, "") for k in ("class", "id", "role"))))
    inside = parent.inside or name in _CONTENT or given.get("role") in _CONTENT
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
    out = parent.left_out or name in _LEFT_OUT or hidden or (name == "header" or "header" in names) and not inside
    out = out or bool(names & _NAMES) and name not in _WHOLE_ROOTS
    step = "" if name in _INLINE or name == "p" else f"{name}.{'.'.join(sorted(names - {''}))}".rstrip(".")
    return _Element(name, _digest(f"{parent.path}>{step}") if step else parent.path, out, inside)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _style_rows(batches: Batches) -> Batches:
    for batch in batches:
        out = []
        for host, key, page in zip(batch.column("host").to_pylist(), batch.column("key").to_pylist(), batch.column("html")):
            texts: dict[int, list[str]] = {}
            for path, _, text in text_blocks(page.as_py() or ""):
                texts.setdefault(path, []).append(text)
            digests = {path: _digest("\n".join(found)) for path, found in texts.items()}
            whole = _digest(repr(digests))
            out += [{"key": key, "host": host, "path": path, "text": text, "page": whole} for path, text in digests.items()]
        yield pa.RecordBatch.from_pylist(out, pa.schema(
            {"key": pa.int64(), "host": pa.string(), "path": pa.int64(), "text": pa.int64(), "page": pa.int64()}))


def low_importance(pages: DataFrame) -> DataFrame:
    """Container paths (``paths``) of each page ``key`` that show nearly the same text all over its host.

    The importance of a path is the entropy of its texts over the largest that its number of pages
    allows. Paths on fewer than ``LEAST_PAGES`` different pages are always important.
    """
    branches = written(pages.mapInArrow(_style_rows, "key long, host string, path long, text long, page long").distinct(), "branches")
    same = branches.groupBy("host", "path", "text").agg(F.count_distinct("page").alias("n"))
    nodes = same.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    importance = 1 - F.col("repeats") / (F.col("pages") * F.log("pages"))
    repeated = nodes.where(F.when(F.col("pages") >= LEAST_PAGES, importance < LEAST_IMPORTANCE).otherwise(False))
    return branches.join(repeated, ["host", "path"], "left_semi").groupBy("key").agg(F.collect_set("path").alias("paths"))


def _texts(batches: Batches) -> Batches:
    for batch in batches:
        out = []
        for page, paths in zip(batch.column("html"), batch.column("paths").to_pylist()):
            blocks = text_blocks(page.as_py() or "")
            repeated, article = set(paths or ()), [b for b in blocks if b[1]]
            blocks = [b for b in article or blocks if b[0] not in repeated] or article
            out.append("\n\n".join(text for _, _, text in blocks))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    Reads ``page_id``, ``url`` and ``html``. Returns one row per input row: ``page_id``, ``url``,
    ``text`` (blocks in page order, joined by an empty line; empty if there is none) and
    ``n_chars``. Character references are decoded and white space within a block is one blank.
    With an article or main element only its blocks count. What a site repeats is left out. Pages without host are one site.
    A null page has an empty text.
    """
    host = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    page = F.col("html").cast("string")
    sites = pages.select(F.xxhash64(F.lower(host), page).alias("key"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.lower(host).alias("host"), page.alias("html"))
    repeated = written(low_importance(sites), "repeated-branches")
    marked = sites.join(repeated, "key", "left").select("page_id", "url", "html", "paths")
    return (marked.mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the page table."""
    return extract_main_text(load(spark, data_dir, "pages"))
