"""Main text of web pages, with page furniture found by how often it recurs on a site.

Menus, notices and footers are subtrees of the page that come back on many pages of a host.
Every container's text is hashed and counted per host; what recurs is deleted. Counting
cannot see the furniture of a site with few pages or menus that change from page to page,
so elements that declare themselves as such (``<nav>``, ``<aside>``, ``class="ad"``) go too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from thermofleet.llm.reputation import split_url
from thermofleet.session import scratch_path

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|<[!?/][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup td th time tt u var".split())
CONTAINERS = frozenset("aside center details dialog div dl fieldset footer form header menu nav ol section table ul".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Class and id names of page furniture, alone or followed by - or _ and more.
FURNITURE_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pagination|popup|promo|related|respond|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?:[-_].*)?", re.I)


class Page:
    """Text blocks of a page in order, and the ranges of blocks that its elements span."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.main: list[tuple[int, int]] = []
        self.furniture: list[tuple[int, int]] = []
        self.containers: list[tuple[int, int, str]] = []
        pieces, stack, at = [], [], 0

        def end_block():
            if pieces:
                text = " ".join(html.unescape("".join(pieces)).split())
                pieces.clear()
                if text:
                    self.blocks.append(text)

        def close(tag, start, named):
            span = (start, len(self.blocks))
            if span[0] < span[1]:
                if tag in ("article", "main") and not named:
                    self.main.append(span)
                if named:
                    self.furniture.append(span)
                if tag in CONTAINERS:
                    self.containers.append((*span, tag))

        for token in TOKEN.finditer(source):
            pieces.append(source[at:token.start()])
            at = token.end()
            closing, tag = token[2], (token[3] or "").lower()
            if not tag or tag in VOID:
                if tag in ("br", "hr"):
                    pieces.append(" ")
                continue
            if tag in INLINE and not (named := self._named(tag, token[4], stack)):
                if tag in ("td", "th"):
                    pieces.append(" ")
                continue
            end_block()
            if not closing:
                stack.append((tag, len(self.blocks), self._named(tag, token[4], stack)))
                continue
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    while len(stack) > depth:
                        close(*stack.pop())
                    break
                if stack[depth][0] in ("article", "main", "body"):
                    break  # a stray end tag does not close what surrounds the article
        pieces.append(source[at:])
        end_block()
        while stack:
            close(*stack.pop())
        # A wrapper of the main text is never furniture, whatever it is called.
        holds_main = lambda s: any(s[0] <= m[0] and m[1] <= s[1] for m in self.main)
        self.furniture = [s for s in self.furniture if not holds_main(s)]
        self.containers = [(s, e, self._hash(tag, s, e)) for s, e, tag in self.containers if not holds_main((s, e))]

    @staticmethod
    def _named(tag: str, attributes: str, stack) -> bool:
        """Whether an element declares itself as page furniture."""
        if tag in FURNITURE_TAGS:
            return True
        if tag == "header":  # an article's own header holds its title
            return not any(t in ("article", "main") for t, *_ in stack)
        if tag in ("html", "body", "main") or not attributes:
            return False
        for name, value in ATTRIBUTE.findall(attributes):
            for word in value.strip("\"'").split():
                if word.lower() in FURNITURE_ROLES if name.lower() == "role" else FURNITURE_NAMES.fullmatch(word):
                    return True
        return False

    def _hash(self, tag: str, start: int, end: int) -> int:
        text = "\n".join([tag, *self.blocks[start:end]])
        return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)

    def text(self, templates=frozenset()) -> str:
        """The article, or without a declared one the page, less furniture and templates."""
        keep = bytearray(len(self.blocks))
        for start, end in self.main or [(0, len(self.blocks))]:
            keep[start:end] = b"\1" * (end - start)
        for start, end in self.furniture + [(s, e) for s, e, h in self.containers if h in templates]:
            keep[start:end] = bytes(end - start)
        return "\n".join(block for block, kept in zip(self.blocks, keep) if kept)


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, source in zip(batch["host"], batch["html"]):
            page = Page(source)
            own = page._hash("page", *(page.main[-1] if page.main else (0, len(page.blocks))))
            rows += [(host, h, own) for h in {h for *_, h in page.containers} | {own}]
        yield pd.DataFrame(rows, columns=["host", "subtree", "article"])


def site_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.01) -> DataFrame:
    """Per ``host``, ``templates``: hashes of the subtrees that recur on its pages.

    A subtree counts once for each different article it stands beside, so copies of one page
    do not make its own parts a template. It must stand on ``least_pages`` of them and on
    ``least_share`` of the host's, which also bounds a host's list by its containers per page
    over that share. Null pages are left out.
    """
    host, _ = split_url(F.col("url"))
    found = (pages.where("html is not null").select(host.alias("host"), "html")
             .mapInPandas(_subtrees, "host string, subtree long, article long").distinct())
    counted = found.groupBy("host", "subtree").agg(F.count("*").alias("n"), F.max(F.col("subtree") == F.col("article")).alias("whole"))
    articles = counted.where("whole").groupBy("host").agg(F.count("*").alias("articles"))
    return (counted.where(~F.col("whole") & (F.col("n") >= least_pages)).join(articles, "host")
            .where(F.col("n") >= least_share * F.col("articles"))
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [Page(source).text(frozenset(templates if templates is not None else ())) if source else ""
                 for source, templates in zip(batch["html"], batch["templates"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                            "n_chars": [len(t) for t in texts]})


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and its length ``n_chars`` in characters.

    White space within a block becomes one space; blocks follow each other on lines of their
    own. Null or empty pages have an empty text; repeated pages give repeated rows; further
    columns are ignored. The templates are stored first, so that Spark knows their size and
    sends them to the pages if they are small, and splits busy hosts over tasks if not.
    """
    pages = pages.select("page_id", "url", "html")
    path = scratch_path(pages.sparkSession, "site-templates")
    site_templates(pages).write.parquet(path)
    host, _ = split_url(F.col("url"))
    templates = pages.sparkSession.read.parquet(path)
    return (pages.withColumn("host", host).join(templates, "host", "left").select("page_id", "url", "html", "templates")
            .mapInPandas(_texts, "page_id long, url string, text string, n_chars long"))
