"""Main text of web pages by tree scoring.

Every block of text passes points for its length and commas to the elements
around it, the fewer the further up.  The element with the most points, less
its share of link text, lies in the article.  The article is all of the
outermost article or main element around it but for lists of links.  On pages
without such an element it reaches up to the closest element with a headline,
and siblings with a good share of the points belong to it.  Parts that by tag,
role or class are not the article are left out first.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is not page text, read up to their end tag.
RAW_TAGS = "script|style|noscript|template|textarea|title|iframe|svg|object|select"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW_TAGS})\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^<>"'])*+|[^<>]*)>|<[!?/][^>]*>|<[a-z/!?][^<>]*\Z""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins.
REPEATING_TAGS = frozenset("p li dt dd tr td th option".split())
UNWANTED_TAGS = frozenset("nav footer aside button dialog menu head".split())
UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Last words of class names and ids of page furniture, without a plural s; first ones if a PART_WORD comes last.
UNWANTED_NAMES = frozenset(
    "ad advert advertisement alert banner breadcrumb comment consent cookie disqu footer form gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notification overlay pagination popup promo promotion recommended related reply respond search share sharing "
    "sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar widget".split()
)
PART_WORDS = frozenset("area bar block box button container content counter field group holder icon inner input item label link list panel section slot text title unit wrap wrapper".split())
#: Class names with these words describe a layout, not the element's own content.
LAYOUT_WORDS = frozenset("has no with without".split())
ARTICLE_TAGS = frozenset("article main body html".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Further articles beside the best count from this share of its points, and up to this share of link text.
SIBLING_SHARE = 0.2
MAX_LINK_SHARE = 0.25
#: Parts of the article with several links and a greater share of link text are lists of links.
MOSTLY_LINKS = 0.5


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in UNWANTED_TAGS or tag == "header" and not in_article:
        return True
    if tag in ARTICLE_TAGS or not attributes:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and value.lower() in UNWANTED_ROLES:
            return True
        for label in value.split() if name in ("class", "id") else ():
            words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
            if not words or LAYOUT_WORDS & set(words):
                continue
            ends = {words[-1].rstrip("s")} | ({words[0].rstrip("s")} if words[-1].rstrip("s") in PART_WORDS else set())
            # A form may wrap the whole page, and an article has a header of its own.
            if ends & UNWANTED_NAMES - ({"header"} if in_article else set()) - ({"form"} if tag == "form" else set()):
                return True
    return False


class _Page:
    """Elements in page order, each with its parent, and the text blocks between their tags."""

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped = [-1], [""], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.n_links = [0]
        self.path, self.open = [0], {"": 1}
        self.runs: list[str] = []
        self.link_chars = self.links = 0
        at = 0
        for token in TOKEN.finditer(source):
            self._text(source[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._text(source[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self.dropped[self.path[-1]]:
            self.runs.append(text)
            self.link_chars += len(text) * (self.links > 0)

    def _end_block(self) -> None:
        if self.runs:
            text = " ".join(html.unescape("".join(self.runs)).split())
            if text:
                self.blocks.append((self.path[-1], text, min(len(text), self.link_chars)))
            self.runs, self.link_chars = [], 0

    def _close(self) -> str:
        tag = self.tag[self.path.pop()]
        self.open[tag] -= 1
        return tag

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag in INLINE_TAGS:
            if tag == "a":
                self.links = 0 if ends else 1
                self.n_links[self.path[-1]] += not ends
            elif tag == "br" and self.runs:
                self.runs.append(" ")
            return
        self._end_block()
        self.links = 0
        if ends:
            if self.open.get(tag):
                while self._close() != tag:
                    pass
            return
        if tag in VOID_TAGS:
            return
        top = self.tag[self.path[-1]]
        if top == "p" or top == tag and tag in REPEATING_TAGS:
            self._close()
        above = self.path[-1]
        self.path.append(len(self.tag))
        self.parent.append(above)
        self.tag.append(tag)
        self.n_links.append(0)
        self.dropped.append(self.dropped[above] or _unwanted(tag, attributes, bool(self.open.get("article") or self.open.get("main"))))
        self.open[tag] = self.open.get(tag, 0) + 1


def main_text(source: str | None) -> str:
    """The article's blocks, one a line, in page order; empty if the page has no text."""
    page = _Page(source or "")
    if not page.blocks:
        return ""
    count = len(page.tag)
    points, scores, chars, links = [0.0] * count, [0.0] * count, [0] * count, [0] * count
    for element, text, link_chars in page.blocks:
        points[element] += (1 + text.count(",") + len(text) / 100) * (1 - link_chars / len(text))
        chars[element] += len(text)
        links[element] += link_chars
    for i in range(count - 1, -1, -1):  # children come after their parents
        scores[i] += points[i]
        if i:
            above = page.parent[i]
            scores[above] += points[i] + (scores[i] - points[i]) / 2
            chars[above] += chars[i]
            links[above] += links[i]
            page.n_links[above] += page.n_links[i]
    scores = [s * (1 - links[i] / chars[i]) if chars[i] else 0.0 for i, s in enumerate(scores)]
    best = max(range(count), key=lambda i: (scores[i], -i))
    above = [best]
    while above[-1]:
        above.append(page.parent[above[-1]])
    titled = set()  # elements that hold a headline
    for i in range(count - 1, 0, -1):
        if page.tag[i] == "h1" and not page.dropped[i] or i in titled:
            titled.add(page.parent[i])
    article = max((k for k, i in enumerate(above) if page.tag[i] in ("article", "main")), default=None)
    if article is None:
        article = next((k for k, i in enumerate(above) if i in titled), 0)
    top, around = above[article], set(above[1 : article + 1])
    other_forms = {i for i in range(1, count) if page.tag[i] == "form"} - set(above)
    kept = {best}
    for i in range(1, count):
        if i in around or not chars[i]:
            continue
        if page.parent[i] in around:
            if page.n_links[i] < 2 or links[i] <= MOSTLY_LINKS * chars[i] or page.tag[i] in HEADING_TAGS or i in titled:
                kept.add(i)
        elif i != top and page.parent[i] == page.parent[top]:
            if scores[i] >= SIBLING_SHARE * scores[best] and links[i] <= MAX_LINK_SHARE * chars[i]:
                kept.add(i)
    inside = [False] * count
    for i in range(count):
        inside[i] = i not in other_forms and (i in kept or i > 0 and inside[page.parent[i]])

    def belongs(element: int, text: str, link_chars: int) -> bool:
        return inside[element] or element in around and link_chars <= MOSTLY_LINKS * len(text)

    return "\n".join(block[1] for block in page.blocks if belongs(*block))


def main_text_column(source: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(source.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages(page_id, url, html), whatever its other columns.

    Null and empty pages, and pages without text, have an empty text.
    """
    texts = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
