"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Plain words score above zero, words of links
and tags mostly below.  Article text has many words to a tag and menus have few, so the stretch
with the highest sum is the article, and one linear scan finds it.  The scores are learned from
the pages whose own markup names their article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.tables import read_table

#: Pages that learning reads, about; more are thinned by a hash of their id and address.
FIT_PAGES = 5_000
#: Least and largest score of plain words, words of links, and tags.  A few tags thus cost less
#: than a line of text, whatever the pages teach.
RANGES = {"word": (2.0, 3.0), "link": (-3.0, 1.0), "tag": (-1.0, -0.05)}
#: Pages taken from an Arrow batch at a time.
ROWS = 64

_QUOTED = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
# Comments, elements whose content is no text, tags, declarations, and tags that are broken.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|svg|iframe|textarea|title|object|canvas)\b{_QUOTED}>.*?(?:</(?P=raw)\b[^<>]*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_QUOTED})>
    |<[a-z/!?][^<>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements that hold a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Other elements whose tags score by name; all the rest share one score.
INLINE = frozenset("a b br em hr i img input label small span strong".split())
# Elements, roles, and words of class names and ids that mark what surrounds an article.
SURROUNDINGS = frozenset("aside button dialog footer form header menu nav select".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
NOTICES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice pager pagination popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that end an open one of their group, whose end tag may be left out, and those that
# hold such groups.
GROUPS = {name: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for name in group}
HOLDERS = frozenset("dl menu ol select table ul".split())


@dataclass
class Element:
    """An open element.  ``article`` numbers the article element that it stands in, from 1."""

    name: str
    surrounds: bool = False
    article: int = 0


@dataclass
class Block:
    """One block of text, where it stands, and what scores: its words, and the tags since the last block."""

    text: str
    words: Counter
    tags: Counter
    surrounds: bool
    article: int


def _surrounds(name: str, attributes: str, parent: Element) -> bool:
    """Whether an element holds what surrounds an article.  An article's own header is part of it."""
    if name in SURROUNDINGS and not (name == "header" and parent.article):
        return True
    if not attributes.strip() or name in ("html", "body", "main"):
        return False
    given = {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(attributes)}
    named = re.split(r"[^a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower())
    return (
        not ({"comment"} if name == "article" else NOTICES).isdisjoint(named)
        or given.get("role", "").lower() in ROLES
        or "hidden" in given
        or given.get("aria-hidden", "").lower() == "true"
        or HIDDEN.search(given.get("style", "")) is not None
    )


class PageReader:
    """Reads a page into its blocks, in order.

    Markup may be broken: end tags may be missing or have no start, and the page may stop
    anywhere.  A comment or script that never ends reaches to the end of the page.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.open = [Element("")]
        self.names: Counter = Counter()
        self.articles = 0
        self.in_link = False
        self.text: list[str] = []
        self.words, self.tags = Counter(), Counter()
        at = 0
        for mark in MARKUP.finditer(html):
            self._add(html[at : mark.start()])
            at = mark.end()
            if mark["name"]:
                self._tag(mark["name"].lower(), bool(mark["end"]), mark["attributes"])
        self._add(html[at:])
        self._finish()

    def _add(self, text: str) -> None:
        if text:
            self.text.append(unescape(text))
            self.words["link" if self.in_link else "word"] += len(text.split())

    def _finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            here = self.open[-1]
            self.blocks.append(Block(text, self.words, self.tags, here.surrounds, here.article))
            self.words, self.tags = Counter(), Counter()
        self.text = []

    def _tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in BLOCKS:
            self._finish()
        self.tags[name if name in BLOCKS or name in INLINE else "other"] += 1
        if name == "a":
            self.in_link = not ends
        elif name in ("br", "hr"):
            self.text.append(" ")
        if name not in BLOCKS:
            return
        self.in_link = False
        if ends:
            if self.names[name]:
                self._close((name,))
            return
        if self.open[-1].name == "p":
            self._close(("p",))
        if name in GROUPS and self._inside(GROUPS[name]):
            self._close(GROUPS[name])
        parent = self.open[-1]
        surrounds, article = parent.surrounds or _surrounds(name, attributes, parent), parent.article
        if name == "article" and not (article or surrounds):
            self.articles = article = self.articles + 1
        self.open.append(Element(name, surrounds, article))
        self.names[name] += 1

    def _inside(self, group: tuple[str, ...]) -> bool:
        """Whether one of a group is open in the innermost list or table."""
        if any(self.names[name] for name in group):
            for element in reversed(self.open):
                if element.name in group:
                    return True
                if element.name in HOLDERS:
                    break
        return False

    def _close(self, group: tuple[str, ...]) -> None:
        """Close the innermost element of a group, which is open, with all in it."""
        name = ""
        while name not in group:
            name = self.open.pop().name
            self.names[name] -= 1


def count_marks(pages: Iterable[str | None]) -> Counter:
    """How often words and tags stand inside (True) and outside (False) of articles, by page markup.

    Pages without an article element do not count.
    """
    seen: Counter = Counter()
    for html in pages:
        reader = PageReader(html or "")
        if reader.articles:
            for block in reader.blocks:
                inside = bool(block.article) and not block.surrounds
                for mark, n in (block.words + block.tags).items():
                    seen[mark, inside] += n
    return seen


def learn_scores(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log-odds of standing inside an article for each kind of word and tag.

    Some made-up counts stand for what is known beforehand: plain words are mostly article
    text, and words of links mostly are not.
    """
    known = {("word", True): 20, ("word", False): 5, ("link", True): 5, ("link", False): 10}
    odds = {}
    for mark in {"word", "link", "other", *BLOCKS, *INLINE}:
        inside, outside = (counts.get((mark, side), 0) + known.get((mark, side), 1) for side in (True, False))
        least, most = RANGES.get(mark, RANGES["tag"])
        odds[mark] = max(least, min(log(inside / outside), most))
    return odds


def best_stretch(values: list[float], costs: list[float]) -> tuple[int, int]:
    """Start and end of the consecutive items with the highest sum.

    An item's cost is paid where a stretch goes on from the item before.  Of equal sums the
    first wins; if no sum is above zero, the stretch is empty.
    """
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, (value, cost) in enumerate(zip(values, costs, strict=True)):
        if total + cost > 0:
            total += cost
        else:
            total, start = 0.0, i
        total += value
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The article of a page: its blocks in order, one to a line, each with single spaces.

    The best stretch of blocks is the article.  Where it lies in an article element, that
    element's blocks are taken from the first to the last, so that no short line at its ends is
    lost.  Blocks that surround an article are left out, also within it.
    """
    blocks = [b for b in PageReader(html or "").blocks if not b.surrounds]
    total = lambda marks: sum(scores[mark] * n for mark, n in marks.items())
    start, end = best_stretch([total(b.words) for b in blocks], [total(b.tags) for b in blocks])
    named = {b.article for b in blocks[start:end] or blocks} - {0}
    return "\n".join(b.text for b in ([b for b in blocks if b.article in named] if named else blocks[start:end]))


def fit_scores(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Learn the scores from about ``fit_pages`` pages, chosen by a hash.  The counts, two for
    each kind of word and tag, are added up by Spark."""
    share = fit_pages / max(1, pages.count())
    chosen = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                seen += count_marks(batch["html"].slice(start, ROWS).to_pylist())
        rows = [{"mark": mark, "inside": inside, "n": n} for (mark, inside), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"mark": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    counts = chosen.select("html").mapInArrow(count, "mark string, inside boolean, n long").groupBy("mark", "inside").agg(F.sum("n"))
    return learn_scores({(mark, inside): n for mark, inside, n in counts.collect()})


def extract_main_text(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars``, for every row of ``pages``.

    A null or empty page and one without an article give an empty text.  Repeated rows stay,
    and further columns are left out.  ``scores`` are learned from the pages unless given.
    """
    scores = scores or fit_scores(pages)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, scores) for html in batch], dtype=object)

    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page below ``root``."""
    return extract_main_text(read_table(spark, root, "pages"))
