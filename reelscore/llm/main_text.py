"""Main text of web pages as a maximum-scoring run of words and tags.

A page is a sequence of text runs and tags.  Words score positive, tags score
negative, and one linear scan finds the contiguous region with the highest
sum.  The weights come from pages that mark their article with an ``article``
element: what share of a tag, and of the words right after it, lies inside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import text_slices

MAX_PAGES = 1000
INNER_TAG = 0.01  # cost of a tag that only occurs inside articles
SCALES = (1.0, 10.0, 100.0, 1000.0, 10000.0)
# Comments, declarations and elements whose content is never text; then tags,
# whose quoted values may hold any character.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?[a-z][^\s/>]*)((?>[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
# Elements that are no part of an article, wherever they stand.
ASIDES = frozenset(("aside", "form", "nav"))
MOSTLY_OUTSIDE = 0.05  # tags with at most this share inside articles


@dataclass(frozen=True)
class Piece:
    """A tag and the text that follows it, up to the next tag."""

    tag: str  # name, with its first class, id or role: "p", "/p", "div.menu"
    name: str
    text: str
    n_words: int


@dataclass(frozen=True)
class PageWeights:
    """Shares inside articles; tags never seen count half, or as inner tags if none is known."""

    tags: dict[str, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)
    scale: float = 100.0

    def of(self, piece: Piece) -> tuple[float, float]:
        outside = 1 - self.tags.get(piece.tag, 0.5 if self.tags else 1.0)
        return -INNER_TAG - self.scale * outside * outside, piece.n_words * self.words.get(piece.tag, 0.5)


def pieces_of(page: str) -> list[Piece]:
    pieces, tag, name, at = [], "", "", 0
    text: list[str] = []

    def close() -> None:
        run = "".join(text)
        pieces.append(Piece(tag, name, run, len(run.split())))

    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        if m[2]:
            close()
            text = []
            name = m[2].lower()
            marked = _CLASS.search(m[3]) if m[3] else None
            tag = f"{name}.{marked[1].lower()}" if marked else name
    text.append(page[at:])
    close()
    return pieces


def without_elements(pieces: list[Piece], unwanted: Callable[[Piece], bool]) -> list[Piece]:
    """Leave out unwanted elements with all they hold.

    Elements that never end, that hold half of all words or more, or that begin
    with the first piece stay: they are wrappers or broken markup.
    """
    begun: dict[str, list[int]] = {}
    ends, words = {}, list(accumulate((p.n_words for p in pieces), initial=0))
    for i, p in enumerate(pieces):
        if not p.name.startswith("/"):
            begun.setdefault(p.name, []).append(i)
        elif begun.get(p.name[1:]):
            ends[begun[p.name[1:]].pop()] = i
    kept, i = [], 0
    while i < len(pieces):
        end = ends.get(i)
        if kept and end is not None and unwanted(pieces[i]) and 2 * (words[end] - words[i]) < words[-1]:
            before, after = kept.pop(), pieces[end]
            kept.append(replace(before, text=f"{before.text} {after.text}", n_words=before.n_words + after.n_words))
            i = end
        else:
            kept.append(pieces[i])
        i += 1
    return kept


def article_pieces(page: str) -> list[Piece]:
    """The pieces of a page without asides, forms and menus."""
    return without_elements(pieces_of(page), lambda p: p.name in ASIDES)


def main_text(page: str, weights: PageWeights) -> str:
    """The text of the best region, without inner elements of kinds that stand outside articles."""
    pieces = article_pieces(page)
    region = pieces[slice(*best_region(pieces, weights))]
    return region_text(without_elements(region, lambda p: weights.tags.get(p.tag, 1.0) <= MOSTLY_OUTSIDE))


def best_region(pieces: list[Piece], weights: PageWeights) -> tuple[int, int]:
    """First and last+1 piece of the best region; its first tag lies outside it.

    Equal sums go to the earlier region.  Without positive words it is empty.
    """
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, piece in enumerate(pieces):
        tag, words = weights.of(piece)
        total += tag
        if total <= 0:
            total, start = 0.0, i
        total += words
        if total > best:
            best, found = total, (start, i + 1)
    return found


def region_text(pieces: list[Piece]) -> str:
    """Decoded text; white space becomes one space, and so do ends of blocks."""
    parts = []
    for i, p in enumerate(pieces):
        if i and p.name.lstrip("/") not in INLINE:
            parts.append(" ")
        parts.append(html.unescape(p.text))
    return " ".join("".join(parts).split())


def _article(pieces: list[Piece]) -> tuple[int, int] | None:
    """Pieces inside the page's only article element."""
    begins = [i for i, p in enumerate(pieces) if p.name == "article"]
    ends = [i for i, p in enumerate(pieces) if p.name == "/article"]
    return (begins[0], ends[-1]) if len(begins) == 1 and ends and ends[-1] > begins[0] else None


def learn_weights(pages: Iterable[str]) -> PageWeights:
    """Weights from pages with one article; the scale finds most articles exactly."""
    labelled = [(p, a) for p in map(article_pieces, pages) if (a := _article(p))]
    tags, words = (Counter(), Counter()), (Counter(), Counter())
    for pieces, (a, b) in labelled:
        for i, p in enumerate(pieces):
            tags[a < i < b][p.tag] += 1  # the article's own tags are its outer limit
            words[a <= i < b][p.tag] += p.n_words
    shares = [{t: inside[t] / (inside[t] + outside[t]) for t in inside | outside if inside[t] + outside[t]} for outside, inside in (tags, words)]

    def right(scale: float) -> int:
        weights = PageWeights(*shares, scale)
        return sum(region_text(p[slice(*best_region(p, weights))]) == region_text(p[a:b]) for p, (a, b) in labelled)

    return PageWeights(*shares, max(SCALES, key=right)) if labelled else PageWeights()


def fit_page_weights(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", max_pages: int = MAX_PAGES) -> PageWeights:
    """Learn from about ``max_pages`` pages with an article, picked by a hash of their id.

    Without such pages, plain weights apply: all words count, tags cost little.
    """
    marked = pages.where(pages[html_col].rlike("(?i)<article"))
    share = min(1.0, max_pages / max(marked.count(), 1))
    picked = F.pmod(F.xxhash64(marked[id_col], F.lit("page sample")), F.lit(1_000_000)) < share * 1_000_000
    return learn_weights(r[0] for r in marked.where(picked).select(html_col).toLocalIterator())


def extract_main_text(
    pages: DataFrame, weights: PageWeights, id_col: str = "page_id", html_col: str = "html", keep: Iterable[str] = ("url",)
) -> DataFrame:
    """The article of every whole page: id, kept columns, ``text`` and ``n_chars``.

    Null and empty pages, and pages without words, have an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "__html"):
            texts = [main_text(page, shared.value) for page in rows.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*rows.schema.names[1:], "text", "n_chars"],
            )

    source = pages.select(F.coalesce(pages[html_col], F.lit("")).alias("__html"), pages[id_col], *[pages[c] for c in keep])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    return source.mapInArrow(extract, f"{fields}, text string, n_chars bigint")
