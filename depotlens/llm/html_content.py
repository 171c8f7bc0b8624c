"""Main text of web pages by a maximum-scoring run of words and tags.

A page is a sequence of words and tags.  Words score by the elements, classes and ids
they stand in, tags score below zero, and the article is the contiguous region with
the highest sum, which one linear scan finds.  Weights come from pages that mark
their main text themselves with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)                                             # comment
      | <(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|select|button)\b[^>]*> .*? (?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>  # tag
      | <[/!?a-z][^>]*>?                                              # broken tag, doctype
      | (?P<text>[^<]+|<)""",
    re.I | re.S | re.X,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that say nothing about their text.
PLAIN = INLINE | VOID | {"html", "body", "div", "section", "ul", "ol", "li", "dl", "dt", "dd", "table", "tbody", "thead", "tr", "td", "th", "center"}
#: Elements whose text never belongs to an article.
APART = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
#: Parts of class names and ids that sites give to what surrounds an article.
SURROUNDINGS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notification", "pagination", "popup", "promo", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Parts that may stand beside them without changing what the name says.
FILLERS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "icons",
    "inner", "item", "left", "links", "list", "main", "posts", "right", "section", "site", "slot", "text", "title", "top", "unit",
    "wrap", "wrapper",
}
#: For start tags: elements that they end if these are still open, and elements that keep what is around them open.
ENDED_BY = {
    "body": (("head",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), (("td", "th", "tr"), ("table",))),
}


class Piece(NamedTuple):
    """A stretch of text: its block and place, its number of words, and the tags since the stretch before."""

    text: str
    block: int
    place: int
    words: int
    tags: int


@dataclass(slots=True)
class Place:
    """An element: the number of the place around it, its names that are new there, and what it holds.

    ``inside`` tells whether it lies in an ``article`` or ``main`` element; ``inner`` counts its words that do.
    """

    tag: str
    parent: int
    names: frozenset[str]
    apart: bool
    inside: bool
    wraps: bool = False
    words: int = 0
    inner: int = 0
    articles: int = 0


@lru_cache(4_096)
def _names(tag: str, more: str) -> tuple[frozenset[str], bool]:
    """The names of a start tag, and whether one of them as a whole says that its text is no part of an article."""
    found, apart = set() if tag in PLAIN else {tag}, tag in APART
    for groups in NAMES.findall(more):
        for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(groups)).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            found.update("." + w for w in words)
            apart = apart or bool(words & SURROUNDINGS) and words <= SURROUNDINGS | FILLERS
    return frozenset(found), apart and tag not in ("html", "body")


def read_page(page: str) -> tuple[list[Place], list[Piece]]:
    """The places of a page, each after the one around it, and its text in order, with decoded characters.

    Names that set text apart do not count on wrappers of the page: ``html``, ``body``,
    and elements that hold all its ``article`` and ``main`` elements or, if it has none,
    nine tenths of its words.  The time taken grows with the length of the page, however
    deep its elements nest.
    """
    places = [Place("", 0, frozenset(), False, False)]
    found: list[Piece] = []
    stack, around = [0], set()
    depths: defaultdict[str, list[int]] = defaultdict(list)
    parts: list[str] = []
    tags = block = 0

    def end_piece() -> None:
        nonlocal tags
        text = html.unescape("".join(parts))
        if words := len(text.split()):
            found.append(Piece(text, block, stack[-1], words, tags))
            place = places[stack[-1]]
            place.words += words
            place.inner += words if place.inside else 0
            tags = 0
        elif text and found and found[-1].block == block:
            found[-1] = found[-1]._replace(text=found[-1].text + " ")
        parts.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            place = places[stack.pop()]
            depths[place.tag].pop()
            around.difference_update(place.names)

    def innermost(names: tuple[str, ...]) -> int:
        return max((depths[n][-1] for n in names if depths[n]), default=0)

    for token in TOKEN.finditer(page):
        if token["text"]:
            parts.append(token["text"])
            continue
        tags += 1
        if not token["name"]:
            continue
        tag = token["name"].lower()
        if tag == "br":
            parts.append(" ")
        names, apart = _names(tag, token["more"]) if not token["end"] else (frozenset(), False)
        if tag in INLINE and (tag in VOID or not (apart or depths[tag])):
            continue
        end_piece()
        block += tag not in INLINE
        if token["end"]:
            if depths[tag]:
                close(depths[tag][-1])
        elif tag not in VOID:
            if tag not in INLINE and depths["p"]:  # a block ends an open paragraph
                close(depths["p"][-1])
            ended, limits = ENDED_BY.get(tag, ((), ()))
            while (depth := innermost(ended)) > innermost(limits):
                close(depth)
            inside, article = places[stack[-1]].inside, tag in ("article", "main")
            place = Place(tag, stack[-1], names - around, apart or (tag == "header" and not inside), inside or article, articles=int(article))
            around |= names
            depths[tag].append(len(stack))
            stack.append(len(places))
            places.append(place)
    end_piece()

    for place in reversed(places[1:]):
        outer = places[place.parent]
        outer.words += place.words
        outer.inner += place.inner
        outer.articles += place.articles
    whole = places[0]
    for place in places[1:]:
        place.wraps = place.articles == whole.articles if whole.articles else place.words >= 0.9 * whole.words
        place.apart = places[place.parent].apart or (place.apart and not place.wraps)
    return places, found


@dataclass(frozen=True)
class ContentWeights:
    """Scores of words by the names they stand in, of other words, and of tags."""

    names: dict[str, float] = field(default_factory=dict)
    word: float = 0.5
    tag: float = -0.1

    def of(self, places: list[Place]) -> list[float]:
        """Score of a word in each place.

        It is zero where text is set apart.  Names of wrappers lower no score, and in an
        ``article`` or ``main`` element no name brings a word below an unnamed one.
        """
        sums = [self.word]
        for place in places[1:]:
            own = sum(self.names.get(n, 0.0) for n in place.names)
            sums.append(sums[place.parent] + (max(own, 0.0) if place.wraps else own))
        return [0.0 if p.apart else max(s, self.word) if p.inside else s for p, s in zip(places, sums, strict=True)]


def best_region(gains: list[float], gaps: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum, empty if none is above zero.

    ``gaps`` are added between an item and the one before it.
    """
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (gain, gap) in enumerate(zip(gains, gaps, strict=True)):
        total += gap
        if total <= 0:
            total, begin = 0.0, i
        total += gain
        if total > best:
            best, region = total, (begin, i + 1)
    return region


def main_text(page: str | None, weights: ContentWeights) -> str:
    """Blocks of the best region without what is set apart there, joined by an empty line.

    Tags before text in an ``article`` or ``main`` element cost nothing, so that its short last lines stay.
    """
    places, found = read_page(page or "")
    scores = weights.of(places)
    gaps = [0.0 if places[p.place].inside else p.tags * weights.tag for p in found]
    region = best_region([scores[p.place] * p.words for p in found], gaps)
    blocks: defaultdict[int, list[str]] = defaultdict(list)
    for piece in found[slice(*region)]:
        if not places[piece.place].apart:
            blocks[piece.block].append(piece.text)
    return "\n\n".join(" ".join("".join(texts).split()) for texts in blocks.values())


def _odds(row) -> float:
    return math.log((row.inside + 1) / (row.outside + 1))


def learn_weights(pages: DataFrame, sample: int = 2_000, names: int = 2_000) -> ContentWeights:
    """Weights from about ``sample`` pages that hold one ``article`` or ``main`` element.

    A name weighs the logarithm of how much more often words inside that element have it
    than words outside; only the ``names`` most frequent ones are kept.
    """
    labelled = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).select("page_id", "html")
    total = labelled.count()
    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / max(total, 1))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                places, found = read_page(page)
                for place in places:
                    for name in place.names or ([" words"] if place is places[0] else []):
                        inside[name] += place.inner
                        outside[name] += place.words - place.inner
                for piece in found:
                    (inside if places[piece.place].inside else outside)[" tags"] += piece.tags
        keys = list(inside | outside)
        yield pa.record_batch([pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())], ["name", "inside", "outside"])

    sums = chosen.select("html").mapInArrow(counted, "name string, inside long, outside long").groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = {r.name: r for r in sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(names + 2).collect()}
    if " words" not in rows or not rows[" words"].inside or not rows[" words"].outside:
        return ContentWeights()
    odds = _odds(rows.pop(" words"))
    tags = _odds(rows.pop(" tags")) - odds
    learned = {n: max(-2.0, min(2.0, _odds(r) - odds)) for n, r in rows.items()}
    return ContentWeights(learned, tag=max(-0.2, min(-0.05, -abs(tags) / 20)))


def page_text(weights: ContentWeights, page: Column) -> Column:
    """Main text of a page; empty for null, for an empty page and for one without an article."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in column.to_pylist()], pa.string())

    return extract(page)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and the main ``text``.

    Repeated pages stay repeated; other columns are ignored; an empty table gives an
    empty result.
    """
    weights = learn_weights(pages)
    return pages.select("page_id", "url", page_text(weights, F.col("html")).alias("text"))
