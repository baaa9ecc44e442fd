"""The main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed, and Spark counts in how many different articles of a
host each occurs. Subtrees that recur are the site's template and are deleted. What a page
marks as menu, footer, advert, form or the like goes as well, so hosts with few pages are
handled too. A class name alone never deletes an article or most of a page's text: layouts are
called ``no-sidebar`` or ``has-comments``. Paragraphs and headings inside an article are never taken for template,
however often they recur, and nothing that makes up most of an article is: near copies of
an article share it. On pages that mark no article, the text of the whole page counts as one;
there only what stands on most of the host's pages is template whatever its size.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.url_reputation import url_host
from reelstats.session import ensure_checkpoint_dir, new_output_dir

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
TEXT_BLOCKS = {"blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td", "th"}
CONTAINERS = {"article", "aside", "body", "details", "div", "dl", "fieldset", "figure", "footer", "form", "header", "hgroup",
              "html", "main", "nav", "ol", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
NEVER_TEXT = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
              "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
# words in a class or id that mark an element as no part of the article
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
         "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
         "subscribe", "widget"}
_BREAK = "\0"
_OPEN_TAG = re.compile(r"<(?:!--(?:(?!-->).)*|[/!?a-zA-Z][^<>]*)\Z", re.DOTALL)


class _Page(HTMLParser):
    """Reads a page into pieces of text and the ranges of pieces that its elements span."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.open: list[tuple[str, int, list, xxhash.xxh3_64]] = []  # tag, first piece, list that its span goes to, hash
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, first piece, end, container; what may be template
        self.dropped: list[tuple[int, int]] = []  # for their tags
        self.named: list[tuple[int, int]] = []  # marked by a class, id or role
        self.plain: list[tuple[int, int]] = []
        self.roots: dict[str, list[tuple[int, int]]] = {"article": [], "main": []}
        self.within = 0  # open articles and mains
        self.feed(_OPEN_TAG.sub("", html))  # a page cut off inside a tag
        self.close()
        while self.open:
            self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if block:
            self._close_before(tag)
            self.pieces.append(_BREAK)
        elif tag in VOID:
            self.pieces.append(" ")
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        spans = self.plain if tag in ("html", "body") or MARKS.isdisjoint(re.split(r"[^a-z]+", names)) else self.named
        if tag in NEVER_TEXT or (tag == "header" and not self.within):
            spans = self.dropped
        self.within += tag in self.roots
        self.open.append((tag, len(self.pieces), spans, xxhash.xxh3_64(tag)))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._end()
                break
            if self.open[at][0] in CONTAINERS and tag not in CONTAINERS:
                break  # a stray end tag closes nothing around its container

    def handle_data(self, data: str) -> None:
        self.pieces.append(data.replace(_BREAK, " "))
        if self.open:
            self.open[-1][3].update(data.encode("utf-8", "replace"))

    def _close_before(self, tag: str) -> None:
        """Ends a paragraph, item or cell that the start of ``tag`` ends without an end tag."""
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == "p" or (name == tag and tag in ("dd", "dt", "li", "td", "th", "tr")):
                while len(self.open) > at:
                    self._end()
                break
            if name in CONTAINERS or name in TEXT_BLOCKS:
                break

    def _end(self) -> None:
        tag, first, spans, digest = self.open.pop()
        span = (first, len(self.pieces))
        value = digest.intdigest() - (1 << 63)
        if self.open:
            self.open[-1][3].update(digest.digest())
        spans.append(span)
        if tag in self.roots:
            self.within -= 1
            self.roots[tag].append(span)
        elif tag not in ("html", "body") and (tag in CONTAINERS or (tag in TEXT_BLOCKS and not self.within)):
            self.subtrees.append((value, *span, tag in CONTAINERS))
        if tag in TEXT_BLOCKS or tag in CONTAINERS:
            self.pieces.append(_BREAK)

    def article_hash(self) -> int:
        """Of the text that is left without knowing the site's template."""
        return xxhash.xxh3_64_intdigest(self.text(set(), set()).encode("utf-8", "replace")) - (1 << 63)

    def text(self, template: set[int], common: set[int]) -> str:
        """The article's blocks, one a line, without the subtrees whose hash is in ``template``.

        ``common`` holds those that stand on most of the host's pages.
        """
        roots = self.roots["article"] or self.roots["main"]
        dropped, doubtful = list(self.dropped), []
        for value, a, b, container in self.subtrees:
            if value in common and not roots:
                dropped.append((a, b))
            elif value in template and container:
                doubtful.append((a, b))
        inside = self._depths(roots or [(0, len(self.pieces))])
        kept = [i and not d for i, d in zip(inside, self._depths(dropped))]
        if self.named:
            kept = [k and not d for k, d in zip(kept, self._depths(self._beside_the_text(roots, kept)))]
        if doubtful:
            without = [k and not d for k, d in zip(kept, self._depths(doubtful))]
            if 2 * self._size(without) >= self._size(kept):
                kept = without
        out = [piece for piece, k in zip(self.pieces, kept) if k or piece == _BREAK]
        blocks = (" ".join(block.split()) for block in "".join(out).split(_BREAK))
        return "\n".join(b for b in blocks if b)

    def _beside_the_text(self, roots: list[tuple[int, int]], kept: list[bool]) -> list[tuple[int, int]]:
        """The spans with a telling name that hold neither most of the kept text nor an article.

        Articles under half as long as the longest don't count: they are teasers of other pages.
        """
        before = [0, *accumulate(len(p.strip()) * (k and p != _BREAK) for p, k in zip(self.pieces, kept))]
        longest = max((before[b] - before[a] for a, b in roots), default=0)
        ends = {a: b for a, b in roots if 2 * (before[b] - before[a]) >= max(longest, 1)}
        begun = [0, *accumulate(at in ends for at in range(len(self.pieces)))]

        def beside(a: int, b: int) -> bool:
            holds_article = a < b and (ends.get(a, b + 1) <= b or begun[b] > begun[a + 1])
            return not holds_article and 2 * (before[b] - before[a]) < before[-1]

        return [span for span in self.named if beside(*span)]

    def _depths(self, spans: list[tuple[int, int]]) -> list[int]:
        """How many of the spans hold each piece."""
        marks = [0] * (len(self.pieces) + 1)
        for a, b in spans:
            marks[a] += 1
            marks[b] -= 1
        return list(accumulate(marks[:-1]))

    def _size(self, kept: list[bool]) -> int:
        return sum(len(piece.strip()) for piece, k in zip(self.pieces, kept) if k and piece != _BREAK)


def _subtrees(pages: pa.Array) -> pa.Array:
    out = []
    for html in pages:
        page = _Page(html.as_py() or "")
        out.append({"article": page.article_hash(), "subtrees": list({value for value, *_ in page.subtrees})})
    return pa.array(out, type=pa.struct([("article", pa.int64()), ("subtrees", pa.list_(pa.int64()))]))


def _main_text(pages: pa.Array, templates: pa.Array, common: pa.Array) -> pa.Array:
    rows = zip(pages, templates, common)
    return pa.array([_Page(h.as_py() or "").text(set(t.as_py() or ()), set(c.as_py() or ())) for h, t, c in rows], type=pa.string())


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", min_articles: int = 10, min_share: float = 0.01
) -> DataFrame:
    """Adds ``main_text``: the article's blocks in page order, one a line.

    A subtree is template if it stands beside at least ``min_articles`` different articles of
    its host and ``min_share`` of them, which also bounds the templates of a host. Character
    references are decoded and white space inside a block becomes one space. Null pages and
    pages without text give an empty text. Pages without a host count as one host.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    columns = F.struct(*[pages[name] for name in pages.columns if name != "main_text"]).alias("page")
    pages = pages.select(columns, url_host(pages[url_col]).alias("host"), pages[html_col].alias("html"))
    subtrees = F.arrow_udf(_subtrees, "struct<article:bigint,subtrees:array<bigint>>")
    found = pages.select("host", subtrees("html").alias("found")).select("host", "found.*").checkpoint()
    sizes = found.groupBy("host").agg(F.countDistinct("article").alias("n"))
    seen = found.select("host", "article", F.explode("subtrees").alias("subtree")).distinct()
    seen = seen.groupBy("host", "subtree").agg(F.count("*").alias("articles")).where(F.col("articles") >= min_articles)
    template = seen.join(sizes, "host").where(F.col("articles") >= min_share * F.col("n"))
    folder = new_output_dir(spark, "site-templates")  # written, so that its size decides how it is joined
    common = F.when(2 * F.col("articles") > F.col("n"), F.col("subtree"))
    template.groupBy("host").agg(
        F.collect_list("subtree").alias("template"), F.collect_list(common).alias("common")
    ).write.parquet(folder)
    joined = pages.join(spark.read.parquet(folder), "host", "left")
    main_text = F.arrow_udf(_main_text, "string")
    return joined.select("page", main_text("html", "template", "common").alias("main_text")).select("page.*", "main_text")
