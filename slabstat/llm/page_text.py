"""The main text of web pages: the best-scoring stretch between their tags.

Words score positive and tags negative, and one pass over a page finds the
stretch with the highest sum (the maximum-scoring subsequence).  Scores are log
odds of lying in the main text, learned from pages that label theirs by an
``article`` or ``main`` element.  Each such page counts twice: as it is, and as if
it had no label, which teaches what the text of unlabelled pages looks like.

What never belongs to an article, such as menus, adverts and reader comments, is
told by its element, class or id and left out, inside the stretch too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled pages that scores are learned from, and the longest page among them, in characters.
LABELLED_PAGES = 2_000
LONGEST_LABELLED = 100_000

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements by how they are written and shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# An element ends where one of these begins right inside it.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "option": {"option"},
}
# Elements that are no part of an article, and words in the class, id or role of such elements.
OUTSIDE = frozenset(
    "head script style noscript template svg math canvas object audio video iframe nav footer aside form button input"
    " select textarea menu dialog title".split()
)
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar"
    " navigation menu breadcrumb breadcrumbs pagination pager sidebar sidebars aside widget widgets related recommended"
    " cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe signup"
    " login search comment comments reply replies respond disqus discussion footer masthead share sharing social"
    " contentinfo complementary".split()
)
COMMENTS = frozenset("comment comments reply replies respond disqus discussion".split())
OF_ARTICLE = frozenset("article content entry post story title".split())

# Where a word or tag stands: in the labelled text, beside it, or on a page without a label.
LABELLED, BESIDE, PLAIN = "labelled", "beside", "plain"
WORD, LINKED = "#word", "#linked word"
TEXT_TAGS = frozenset("p br b i em strong span h1 h2 h3 h4 h5 h6 blockquote pre code sub sup".split())


class Piece(NamedTuple):
    """A tag, or the text between two tags."""

    kind: str
    text: str
    inside: bool  # whether it lies in the element that labels the main text
    shown: bool  # whether it may belong to an article


def _is_outside(name: str, attributes: str, labelled: bool) -> bool:
    """Whether an element is no part of an article; a header inside an article belongs to it."""
    if name in OUTSIDE or (name == "header" and not labelled):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if "idden" in attributes or "none" in attributes:
        if HIDDEN.search(attributes):
            return True
    words = {w.lower() for _, value in ATTRIBUTE.findall(attributes) for w in NAME_WORD.findall(value)}
    if name == "article":
        return not words.isdisjoint(COMMENTS)
    return not words.isdisjoint(OUTSIDE_WORDS) or ("header" in words and not labelled and words.isdisjoint(OF_ARTICLE))


def label_of(html: str) -> str | None:
    """The element that labels the main text of a page."""
    return next((name for name in ("article", "main") if re.search(rf"<{name}[\s>]", html, re.IGNORECASE)), None)


def pieces(html: str, label: str | None) -> Iterator[Piece]:
    """The tags and texts of a page in order; elements that are never closed end with what is around them."""
    open_names: list[str] = []
    count: Counter = Counter()
    hidden_at = label_at = link_at = None  # how many elements were open around the outermost such one
    at = 0
    while found := TAG.search(html, at):
        if found.start() > at:
            yield Piece(LINKED if link_at is not None else WORD, html[at : found.start()], label_at is not None, hidden_at is None)
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        keep = len(open_names)
        if closing:
            if count[name]:
                keep = len(open_names) - 1 - open_names[::-1].index(name)
        elif name == "body":
            keep = 0
        elif name not in INLINE and name != "br":
            while keep and (open_names[keep - 1] in INLINE or open_names[keep - 1] == "p" or open_names[keep - 1] in ENDED_BY.get(name, ())):
                keep -= 1
        if keep < len(open_names):
            count.subtract(open_names[keep:])
            del open_names[keep:]
            hidden_at, label_at, link_at = (None if n is not None and n >= keep else n for n in (hidden_at, label_at, link_at))
        if not closing and name not in VOID:
            if hidden_at is None and _is_outside(name, attributes, label_at is not None):
                hidden_at = keep
            if name == label and label_at is None and hidden_at is None:
                label_at = keep
            elif name == "a" and link_at is None:
                link_at = keep
            open_names.append(name)
            count[name] += 1
        yield Piece(name, "" if name in INLINE else " ", label_at is not None and name != label, hidden_at is None)
        if name in RAW and not closing:
            end = re.compile(rf"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    if at < len(html):
        yield Piece(WORD, html[at:], label_at is not None, hidden_at is None)


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words and tags of labelled pages lie in and outside their main text."""
    seen = {True: Counter(), False: Counter()}
    for batch in batches:
        for html in batch.column("html").to_pylist():
            for piece in pieces(html, label_of(html)):
                inside = piece.inside and piece.shown
                n = len(piece.text.split()) if piece.kind in (WORD, LINKED) else 1
                for place in (LABELLED if piece.inside else BESIDE, PLAIN):
                    seen[inside][place, piece.kind[:20]] += n
    keys = sorted(seen[True].keys() | seen[False].keys())
    yield pa.RecordBatch.from_pydict(
        {
            "place": pa.array([place for place, _ in keys], pa.string()),
            "kind": pa.array([kind for _, kind in keys], pa.string()),
            "inside": pa.array([seen[True][key] for key in keys], pa.int64()),
            "outside": pa.array([seen[False][key] for key in keys], pa.int64()),
        }
    )


class Scores:
    """Log odds of lying in the main text, by place and kind.

    Counts start as if a few pages had been seen, which serves kinds that no
    labelled page has and tables without labelled pages.
    """

    def __init__(self, counts: dict[tuple[str, str], tuple[int, int]]):
        self.counts = counts
        self.known: dict[tuple[str, str], float] = {}

    def __call__(self, place: str, kind: str) -> float:
        key = (place, kind)
        if key not in self.known:
            inside, outside = self.counts.get(key, (0, 0))
            if place != PLAIN:
                start = (20, 1) if place == LABELLED else (1, 20)
            elif kind in (WORD, LINKED):
                start = (20, 4) if kind == WORD else (2, 4)
            else:
                start = (5, 1) if kind in TEXT_TAGS else (1, 5)
            odds = math.log((inside + start[0]) / (outside + start[1]))
            # A tag never counts for a text, and tags of running text hardly count against it.
            self.known[key] = odds if kind in (WORD, LINKED) else min(odds, -1e-6)
        return self.known[key]


def main_text(html: str | None, scores: Scores) -> str:
    """The text of the best-scoring stretch of a page."""
    html = html or ""
    label = label_of(html)
    parts = [p for p in pieces(html, label) if p.shown or p.kind not in (WORD, LINKED)]
    if label and not any(p.inside and p.kind in (WORD, LINKED) and not p.text.isspace() for p in parts):
        label = None  # an empty label says nothing
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for i, part in enumerate(parts):
        if total <= 0:
            total, start = 0.0, i
        place = PLAIN if label is None else LABELLED if part.inside else BESIDE
        amount = len(part.text.split()) if part.kind in (WORD, LINKED) else 1
        total += amount * scores(place, part.kind[:20]) if amount else 0
        if total > best:
            best, span = total, (start, i + 1)
    return " ".join(unescape("".join(p.text for p in parts[slice(*span)])).split())


def _extract(batches: Iterator[pa.RecordBatch], scores: Scores) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html, scores) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def learn_scores(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> Scores:
    """Scores from about ``labelled_pages`` pages with an ``article`` or ``main`` element, or all if fewer, chosen by a hash."""
    labelled = pages.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]") & (F.length("html") <= LONGEST_LABELLED))
    sample = labelled.filter(F.pmod(F.xxhash64(*labelled.columns), F.lit(max(1, labelled.count()))) < labelled_pages).select("html")
    schema = "place string, kind string, inside long, outside long"
    # Names of elements are few; of made-up ones only those on several pages are worth a score.
    counts = sample.mapInArrow(_count_places, schema).groupBy("place", "kind").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o"))
    common = counts.orderBy((F.col("i") + F.col("o")).desc(), "place", "kind").limit(1_000)
    return Scores({(r.place, r.kind): (r.i, r.o) for r in common.collect()})


def extract_text(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """The main text of every row of ``pages (page_id, url, html)``: page_id, url, text.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by one space.  Null and empty pages, and pages without any
    text, have an empty text.  Every row is treated by itself, so repeated rows
    are kept.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    types = dict(pages.dtypes)
    scores = learn_scores(pages, labelled_pages)
    return pages.mapInArrow(partial(_extract, scores=scores), f"page_id {types['page_id']}, url {types['url']}, text string")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
