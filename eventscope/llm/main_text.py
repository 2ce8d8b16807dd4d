"""The main text of HTML pages, as the region of a page with the highest score.

A page is a row of words and tags. Words score by where they stand, tags score below zero, and one linear scan finds
the contiguous region with the largest sum. The weights come from pages whose markup says where their article
is: each place scores by how much oftener its words lie inside an article than outside. Parts that are never
article text, such as menus, adverts or comments, neither score nor enter the text. Where the region lies in an
article element, all of that element belongs to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.texts import text_blocks

SAMPLE_PAGES = 2_000
MOST_WEIGHT = 4.0
UNSEEN_WORD, UNSEEN_TAG = 0.5, -MOST_WEIGHT / 8
BLOCK_BYTES = 1 << 22

#: Elements whose content is never text of the page, or only text of its controls.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "button", "object", "head", "title"}
RAW = {"script", "style", "textarea", "title"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in class, id and role of parts around an article. A name may have several words, as in ``comment-list``.
AROUND = {
    "ad", "ads", "advert", "advertisement", "advertisements", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "discussion", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "promoted", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: Those that say little as a later word of a name: ``post-about-social`` may well be the post.
VAGUE = {"disclaimer", "discussion", "notice", "notices", "related", "respond", "social", "widget"}
NAMED, BEGINS, MENTIONS = 3, 2, 1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.S,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS_OF_NAME = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*[\"']?true)", re.I)


@lru_cache(maxsize=4096)
def _standing(names: str) -> int:
    """How clearly names mark a part around an article: by a whole name, by the first word of one, by a later word, or not (0)."""
    found = 0
    for name in names.split():
        first, *later = [w.lower() for w in _WORDS_OF_NAME.split(name) if w] or [""]
        if first in AROUND:
            found = max(found, BEGINS if later else NAMED)
        elif any(w in AROUND and w not in VAGUE for w in later):
            found = max(found, MENTIONS)
    return found


class Element:
    """An element of a page: its place for scoring, the article around it, and the range of its parts.

    ``around`` says how clearly it is marked as a part around the article.
    """

    __slots__ = ("parent", "tag", "place", "article", "hidden", "around", "usable", "first", "last", "words")

    def __init__(self, parent: Element | None, tag: str, place: str, hidden: bool, around: int, first: int):
        self.parent, self.tag, self.place, self.hidden, self.around = parent, tag, place, hidden, around
        self.first = self.last = first
        self.usable, self.words = True, 0
        outer = parent.article if parent else None
        # An article says more than the main element around it, and an article within an article is a piece of it.
        self.article = self if tag in ARTICLE and (not outer or outer.tag == "main") else outer


class Part:
    """A tag or a stretch of text: its element, its place for scoring, and its words."""

    __slots__ = ("element", "place", "text", "words", "breaks")

    def __init__(self, element: Element, place: str, text: str, breaks: bool):
        self.element, self.place, self.text, self.breaks = element, place, text, breaks
        self.words = len(text.split())


def _stands_aside(element: Element) -> bool:
    while element := element.parent:
        if element.around >= BEGINS:
            return True
    return False


def _judge(elements: list[Element], page: list[Part]) -> None:
    """Settle which elements may hold article text. What holds the article itself may, whatever its name.

    An element whose name only mentions a part around an article also may if it has most words of its article or page.
    """
    for i, part in enumerate(page):
        part.element.last = i
        part.element.words += part.words
    for e in reversed(elements[1:]):
        e.parent.last = max(e.parent.last, e.last)
        e.parent.words += 0 if e.hidden else e.words
    # Teasers and comments can be articles too. So one article speaks for the elements around it: the longest of those
    # that do not stand in comments or the like, if there are any.
    holders = []
    for tag in ARTICLE:
        if found := [e for e in elements if e.tag == tag]:
            holders.append(max([e for e in found if not _stands_aside(e)] or found, key=lambda e: e.words))
    # Some sites put a form around the whole page.
    for e in holders + [e for e in elements if e.tag == "form" and 2 * e.words > elements[0].words]:
        while e:
            e.around, e = 0, e.parent
    for e in elements[1:]:
        if e.around == MENTIONS and 2 * e.words > (e.article or elements[0]).words:
            e.around = 0
    for least in (MENTIONS, NAMED):
        for e in elements[1:]:
            e.usable = e.parent.usable and not e.hidden and e.around < least
        if any(part.words and part.element.usable for part in page):
            break


def parts(html: str) -> list[Part]:
    """Tags and texts of a page in order. Unclosed and stray tags are taken as browsers mostly do."""
    elements = [Element(None, "", "page", False, 0, 0)]
    open_, page, at = elements[:], [], 0
    while True:
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            page.append(Part(open_[-1], open_[-1].place, unescape(text), False))
        if not found:
            break
        at = found.end()
        if found[0].startswith("<![CDATA["):
            page.append(Part(open_[-1], open_[-1].place, found[0][9:].removesuffix("]]>"), False))
            continue
        closing, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        breaks = tag not in INLINE and tag != "br"
        if closing or tag in VOID or rest.endswith("/"):
            page.append(Part(open_[-1], f"<{tag}>", " " if tag == "br" else "", breaks))
            for depth in range(len(open_) - 1, 0, -1) if closing else ():
                if open_[depth].tag == tag:
                    del open_[depth:]
                    break
            continue
        # A new block ends an open paragraph or list item, with whatever inline elements were left open in it.
        if breaks:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == "p" or open_[depth].tag == tag == "li":
                    del open_[depth:]
                    break
                if open_[depth].tag not in INLINE:
                    break
        parent = open_[-1]
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(rest))
        apart = tag in ASIDE or (tag == "header" and not parent.article) or _HIDDEN_ATTRIBUTE.search(rest)
        around = 0 if tag in ARTICLE or tag in ("html", "body") else NAMED if apart else _standing(names)
        place = f"{tag} {names.lower()}".strip() if breaks or around else parent.place
        open_.append(Element(parent, tag, place, tag in HIDDEN, around, len(page)))
        elements.append(open_[-1])
        page.append(Part(open_[-1], f"<{tag}>", "", breaks))
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.start() if end else len(html)
    _judge(elements, page)
    return page


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch.column("html").to_pylist():
            page = parts(html or "")
            if any(p.element.article for p in page):
                # Parts that are left out anyway say nothing about the others: lists in menus do not speak against lists.
                for p in page:
                    if p.element.usable:
                        (inside if p.element.article else outside)[p.place] += p.words or p.place[0] == "<"
    places = sorted(inside.keys() | outside.keys())
    yield pa.record_batch(
        [pa.array(places, pa.string()), pa.array([inside[p] for p in places], pa.int64()), pa.array([outside[p] for p in places], pa.int64())],
        ["place", "inside", "outside"],
    )


def fit_weights(pages: DataFrame, most_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Scores of places and tags, learned from the pages among ``most_pages`` whose markup has an article.

    Words score between ``MOST_WEIGHT`` and its negative, tags between 0 and its negative.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages).distinct()
    rows = (
        pages.join(F.broadcast(chosen), "page_id", "left_semi")
        .select("html")
        .mapInArrow(_counted, "place string, inside long, outside long")
        .groupBy("place")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .collect()
    )
    weights = {}
    for r in rows:
        odds = math.log((r.inside + 0.5) / (r.outside + 0.5))
        weights[r.place] = max(-MOST_WEIGHT, min(MOST_WEIGHT, odds)) if r.place[0] != "<" else -MOST_WEIGHT * (r.outside + 0.5) / (r.inside + r.outside + 1) / 4
    return weights


def main_text(html: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, white space tidied, with an empty line between them."""
    page = parts(html)
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, part in enumerate(page):
        # Parts that are left out cost nothing, so an advert or a menu does not cut an article in two.
        if part.element.usable:
            if part.place[0] == "<":
                total += weights.get(part.place, UNSEEN_TAG)
            elif part.words:
                total += part.words * weights.get(part.place, UNSEEN_WORD)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    if not best:
        return ""
    first, last = page[region[0]].element.article, page[region[1] - 1].element.article
    region = min(region[0], first.first if first else region[0]), max(region[1], last.last + 1 if last else 0)
    blocks, current = [], []
    for part in page[region[0] : region[1]]:
        if part.breaks:
            blocks.append("".join(current))
            current = []
        elif part.element.usable:
            current.append(part.text)
    blocks.append("".join(current))
    return "\n\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extracted(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``; a null page, or one without main text, gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html", BLOCK_BYTES):
            texts = [main_text(h, weights) if h else "" for h in block.column("html").to_pylist()]
            # A reference can name half of a surrogate pair, which UTF-8 cannot hold.
            texts = [t.encode("utf-8", "replace").decode() for t in texts]
            yield pa.record_batch([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
