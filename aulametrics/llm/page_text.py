"""Main text of web pages, without the templates of their sites.

Pages are parsed in Spark tasks.  Every element, inside or outside a page's
declared article, is hashed with the text it contains; elements that recur on
enough of a host's pages are the site's template and are deleted.  What marks itself as no
part of the text, such as navigation, forms or adverts, goes as well, so that
rare templates and small sites are cleaned too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.storage import saved, share_library

#: An element is a template if at least this many pages hold it, and half the square root of the host's pages: 500 of a million.
MIN_PAGES = 5

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("head script style noscript template nav footer aside form iframe object svg math canvas audio video "
                  "button select textarea input dialog menu title noembed noframes".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
ARTICLE = frozenset(("article", "main"))
ITEMS = frozenset("li dt dd tr td th tbody thead tfoot caption".split())
#: What may be template inside an article; paragraphs, headings and words in its own flow always stay.
BOXES = frozenset("div section ul ol table figure".split())
INLINE_LIMIT = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Whole names in class, id or role that mark an element as no part of the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                  "consent gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs header "
                  "masthead footer contentinfo complementary comment comments disqus reply replies share sharing social "
                  "newsletter subscribe signup login popup modal dialog related search widget "
                  "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle cookie-banner cookie-bar cookie-consent "
                  "cookie-notice cookie-popup site-header page-footer site-footer main-menu main-nav main-navigation nav-menu "
                  "site-nav site-navigation top-nav comment-form comment-list comments-area comments-section share-buttons "
                  "share-links sharing-buttons social-icons social-links social-media social-share newsletter-form "
                  "newsletter-signup related-articles related-posts search-box search-form sidebar-left sidebar-right "
                  "widget-area".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whether an element is kept, goes unless it holds the article or its main heading, or goes in any case.
KEPT, MARKED, ASIDE_TAG = range(3)

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.DOTALL)
_MARKED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page, and what it holds."""

    tag: str
    parent: Element | None
    aside: int = KEPT
    parts: list[Element | str] = field(default_factory=list)
    #: Digest of the text with its elements, without asides; 0 if there is none.
    digest: int = 0
    #: Digest of the innermost article around the element, or else of the page.
    context: int = 0
    #: Whether the element may be template.
    loose: bool = False


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ASIDE:
        return ASIDE_TAG
    if tag == "header" and not in_article:
        return MARKED
    if not attributes or tag in ("html", "body", "article", "main"):
        return KEPT
    # The id of a heading is the target of links and repeats its words.
    names = (n for m in _MARKED.finditer(attributes) if tag not in HEADINGS or m[1].lower() != "id"
             for n in (m[2] or m[3] or m[4] or "").lower().split())
    return MARKED if any(n in MARKS for n in names) or _HIDDEN.search(attributes) else KEPT


def parse(html: str) -> list[Element]:
    """The elements of a page in the order of their start, led by one that holds the page.

    Unclosed elements end with their parent or the next block.
    """
    root = Element("html", None)
    elements, open_elements, open_blocks, open_tags = [root], [root], [0], defaultdict(int)
    at = open_marked = 0
    marked_holder = False

    def close(depth: int) -> None:
        nonlocal open_marked
        for element in open_elements[depth:]:
            open_tags[element.tag] -= 1
            open_marked -= element.aside == MARKED
        del open_elements[depth:]
        while open_blocks[-1] >= depth:
            open_blocks.pop()

    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        if text:
            open_elements[-1].parts.append(unescape(text))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag))
            continue
        if tag in BLOCKS:
            block = open_elements[open_blocks[-1]].tag
            if block in INLINE_LIMIT or tag == block in ("li", "dt", "dd", "td", "tr"):
                close(open_blocks[-1])
        in_article = open_tags["article"] + open_tags["main"] > 0
        element = Element(tag, open_elements[-1], _aside(tag, token[3], in_article))
        open_elements[-1].parts.append(element)
        elements.append(element)
        if tag in VOID:
            continue
        if tag in RAW:
            ended = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = ended.end() if ended else len(html)
            continue
        if tag in BLOCKS:
            open_blocks.append(len(open_elements))
        open_elements.append(element)
        open_tags[tag] += 1
        open_marked += element.aside == MARKED
        marked_holder |= open_marked > 0 and (tag == "h1" or tag in ARTICLE)
    if marked_holder:
        _spare(elements)
    _digest(elements)
    return elements


def _spare(elements: list[Element]) -> None:
    """Keep marked elements that hold the article or its main heading.

    The main heading of an article, or of a page, is an unmarked h1 if there is
    one.  A marked element can also hold other articles, such as comments, so
    the article is sought there only if none is found elsewhere; it then has a
    main heading or more text than the unmarked rest of the page.
    """
    def keep(element: Element | None, top: Element | None) -> None:
        while element is not top:
            if element.aside == MARKED:
                element.aside = KEPT
            element = element.parent

    sizes = {}
    for element in reversed(elements):
        sizes[element] = sum(len(p.strip()) if isinstance(p, str) else sizes[p] if p.aside != ASIDE_TAG else 0 for p in element.parts)
    #: The article or page around each element, its state there, and its state in the page.
    around = {None: (elements[0], KEPT, KEPT)}
    headings, articles, rest = {}, [], 0
    for element in elements:
        top, here, overall = around[element.parent]
        overall = max(overall, element.aside)
        top, here = (element, KEPT) if element.tag in ARTICLE else (top, max(here, element.aside))
        around[element] = top, here, overall
        if element.tag == "h1" and here != ASIDE_TAG and sizes[element] and (here == KEPT or top not in headings):
            if headings.get(top, element) is not None:
                headings[top] = element if here == MARKED else None
        if element.tag in ARTICLE and sizes[element] and overall != ASIDE_TAG:
            articles.append((overall, element))
        if overall == KEPT:
            rest += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
    for top, heading in headings.items():
        if heading:
            keep(heading, top)
    if articles and all(overall == MARKED for overall, _ in articles):
        for _, article in articles:
            if article.tag == "main" or article in headings or sizes[article] > rest:
                keep(article, None)


def _says(part: Element | str) -> bool:
    return bool(part.digest) if isinstance(part, Element) else not part.isspace()


def _digest(elements: list[Element]) -> None:
    for element in reversed(elements):
        if element.aside:
            continue
        said = []
        for part in element.parts:
            if isinstance(part, Element):
                if part.digest:
                    said.append(str(part.digest))
            elif not part.isspace():
                said.append(" ".join(part.split()))
        if said:
            text = "\0".join((element.tag, *said))
            element.digest = xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _find_loose(elements: list[Element]) -> None:
    """Set which elements may be template, and in which context each stands.

    Loose are elements with lines of their own, as a word in bold may recur in any
    text.  Those that hold an article or its main heading are not.  In an article only
    boxes are loose, as its sentences, items and cells may recur in others.
    """
    holders = set()
    in_article, lines, items = set(), {elements[0]}, set()
    elements[0].context = elements[0].digest
    for element in elements:
        if not element.digest:
            continue
        if element.tag in ARTICLE:
            element.context = element.digest
            in_article.add(element)
        inside = element in in_article
        said = [p for p in element.parts if _says(p) or isinstance(p, Element) and p.tag == "br"]
        ends = [True, *(isinstance(p, Element) and (p.tag in BLOCKS or p.tag == "br") for p in said), True]
        for i, part in enumerate(said):
            if isinstance(part, Element):
                part.context = element.context
                if inside:
                    in_article.add(part)
                if part.tag in BLOCKS or element in lines and ends[i] and ends[i + 2]:
                    lines.add(part)
                if part.tag in ITEMS or element in items and len(said) == 1:
                    items.add(part)
    for element in reversed(elements):
        if element.digest and (element in holders or element.tag in ARTICLE or element.tag == "h1" and element in in_article):
            holders.add(element.parent)
            holders.add(element)
        element.loose = (element.digest != 0 and element in lines and element not in holders and element.tag not in ("html", "body")
                         and (element not in in_article or element.tag in BOXES and element not in items))


def _articles(elements: list[Element]) -> list[Element]:
    """The outermost declared articles that hold any text."""
    found, closed = [], set()
    for element in elements:
        if element.parent in closed or element.aside:
            closed.add(element)
        elif element.tag in ARTICLE and element.digest:
            found.append(element)
            closed.add(element)
    return found


def loose_elements(html: str) -> set[tuple[int, int]]:
    """Digests of the elements that may be template, each with that of the article or page around it."""
    elements = parse(html)
    _find_loose(elements)
    return {(e.digest, e.context) for e in elements if e.loose}


def _blocks(elements: list[Element], templates: frozenset[int]) -> list[str]:
    """Text of the blocks under ``elements`` in page order."""
    blocks: list[str] = []
    current: list[str] = []
    ahead: list[Element | str | None] = [x for e in reversed(elements) for x in (None, e)]  # None ends a block
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            current.append(part)
        elif part and (part.aside or part.loose and part.digest in templates):
            continue
        elif part and part.tag not in BLOCKS:
            if part.tag == "br":
                current.append(" ")
            ahead.extend(reversed(part.parts))
        else:
            if text := " ".join("".join(current).split()):
                blocks.append(text)
            current.clear()
            if part:
                ahead.append(None)
                ahead.extend(reversed(part.parts))
    return blocks


def main_text(html: str | None, templates: list[int] | None = None) -> str:
    """Text of a page's articles, or else of the page, without what is template or marked as aside.

    Articles that hold nothing but templates keep them.
    """
    if not html:
        return ""
    elements = parse(html)
    if templates:
        _find_loose(elements)
    articles = _articles(elements)
    blocks = _blocks(articles or elements[:1], frozenset(templates or ()))
    return "\n".join(blocks or _blocks(articles, frozenset()))


def _hosted(pages: DataFrame) -> DataFrame:
    return pages.withColumn("host", F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, *pair) for row, html in enumerate(batch["html"].to_pylist()) for pair in loose_elements(html or "")]
        rows, digests, contexts = zip(*found) if found else ((), (), ())
        of_page = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["host"].take(of_page), batch["page"].take(of_page), pa.array(digests, pa.int64()),
                                          pa.array(contexts, pa.int64())], ["host", "page", "element", "context"])


def page_templates(pages: DataFrame) -> DataFrame:
    """Digests of the elements of each page of ``pages`` (url, html) that recur on its host: site, page, templates.

    ``page`` is a hash of the source.  Only different articles count, or pages
    where there is none: a text that a host shows under many addresses stays whole.
    """
    share_library(pages.sparkSession)
    hashed = saved(_hosted(pages).where("host <> ''").select("host", F.xxhash64("html").alias("page"), "html")
                   .mapInArrow(_hashed, "host string, page long, element long, context long"), "elements")
    sizes = hashed.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (hashed.select("host", "element", "context").distinct().groupBy("host", "element").count()
                 .where(F.col("count") >= MIN_PAGES).join(sizes, "host").where(F.col("count") >= F.sqrt("pages") / 2)
                 .select("host", "element"))
    return (hashed.select("host", "page", "element").join(saved(recurring, "templates"), ["host", "element"])
            .groupBy(F.col("host").alias("site"), "page").agg(F.collect_set("element").alias("templates")))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h, t) for h, t in zip(batch["html"].to_pylist(), batch["templates"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Each block is trimmed, with white space turned into single blanks; blocks are
    joined by line feeds.  Null and empty pages give an empty text.  Pages
    without a host have no template but are cleaned by their own marks.
    Repeated rows and rows without an id are treated like any other, an empty
    table gives an empty result, and other columns are ignored.
    """
    templates = saved(page_templates(pages), "page-templates").withColumnRenamed("page", "source")
    hosted = _hosted(pages.select("page_id", "url", "html"))
    same = (F.col("host") == F.col("site")) & (F.xxhash64("html") == F.col("source"))
    return (hosted.join(templates, same, "left").select("page_id", "url", "html", "templates")
            .mapInArrow(_extracted, "page_id long, url string, text string"))
