"""Stretches of text that repeat the same words over and over, found in a grammar of the text.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least four periods and six words long and that no neighbouring word
extends.

1. Texts are compressed by the Re-Pair method: the most frequent pair of
   neighbouring symbols becomes a new symbol, until no pair repeats.  Pairs that
   do not touch are replaced in the same pass.  What is left of each text is
   then paired up evenly, so that one symbol derives all of it.
2. Every run crosses the boundary between the two parts of exactly one symbol of
   its text: the smallest that derives all of it.  So for each symbol the runs
   across its own boundary are computed, once, however often the symbol occurs.
3. They are translated to all places that the symbol derives.  A place inside a
   longer run shows only a part of it, and parts go where the whole is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.llm.arrow_text import by_bytes, split_words

MIN_WORDS = 6
MIN_PERIODS = 4
# A pass that replaces a smaller share of all symbols than this is the last one over repeated pairs.
LEAST_GAIN = 1 / 1000

RESULT = "doc_id {id}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


class Runs(NamedTuple):
    """Runs by position in the words of a batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class Stretches:
    """Compares stretches of words by polynomial hashes with two moduli, without reading them again."""

    MODULI = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_299_709_021))

    def __init__(self, words: np.ndarray):
        self.tables = []
        for modulus, base in self.MODULI:
            powers = np.ones(1, dtype=np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % modulus) % modulus])
            terms = (words + 1) % modulus * powers[: len(words)] % modulus
            self.tables.append((modulus, powers, np.concatenate([[0], np.cumsum(terms)]) % modulus))

    def same(self, start: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` equal those ``lag`` words later."""
        equal = np.ones(len(start), dtype=bool)
        for modulus, powers, sums in self.tables:
            first = (sums[start + length] - sums[start]) % modulus * powers[lag] % modulus
            equal &= first == (sums[start + lag + length] - sums[start + lag]) % modulus
        return equal

    def reach(self, at: np.ndarray, lag: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many words in a row equal those ``lag`` later: from ``at`` on (step 1), or up to it (step -1)."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(at if step > 0 else at - middle, lag, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def crossing_runs(words: np.ndarray, stretches: Stretches, low: np.ndarray, cut: np.ndarray, high: np.ndarray):
    """Runs within ``low`` to ``high`` across ``cut``, for many such places: the number of the place, start, end, period.

    On one side of the cut at least two periods belong to the run, so that its
    words there equal those one period on.
    """
    periods = np.where(high - low >= MIN_WORDS, (high - low) // MIN_PERIODS, 0)
    place = np.repeat(np.arange(len(low)), periods)
    period = np.arange(len(place)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    found = []
    for first, inside in (
        (cut[place], cut[place] + 2 * period <= high[place]),
        (cut[place] - 2 * period, cut[place] - 2 * period >= low[place]),
    ):
        p, q, i = place[inside], period[inside], first[inside]
        alike = (words[i] == words[i + q]) & (words[i + q - 1] == words[i + 2 * q - 1])
        found.append((p[alike], q[alike], i[alike]))
    place, period, at = (np.concatenate(parts) for parts in zip(*found))
    start = at - stretches.reach(at, period, at - low[place], -1)
    end = at + stretches.reach(at, period, high[place] - period - at, 1) + period
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    crosses = long & (start < cut[place]) & (end > cut[place])
    place, start, end, period = place[crosses], start[crosses], end[crosses], period[crosses]
    # Multiples of a period give the same stretch; the smallest one counts.
    order = np.lexsort((period, end, start, place))
    place, start, end, period = place[order], start[order], end[order], period[order]
    fresh = np.ones(len(place), dtype=bool)
    fresh[1:] = (np.diff(place) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return place[fresh], start[fresh], end[fresh], period[fresh]


class Grammar:
    """Texts as symbols, of which every pass replaces neighbours by new symbols."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.symbol, self.text = words.astype(np.int64), text
        self.start = np.arange(len(words))
        self.end = self.start + 1
        self.fresh = np.ones(max(len(words) - 1, 0), dtype=bool)  # pairs that may repeat
        self.next = int(words.max(initial=0)) + 1

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of repeated pairs to replace, the more frequent pair first, and a number for each pair."""
        at = np.flatnonzero(self.fresh & (self.text[1:] == self.text[:-1]))
        _, pair, count = np.unique(self.symbol[at] * self.next + self.symbol[at + 1], return_inverse=True, return_counts=True)
        self.fresh[at[count[pair] == 1]] = False
        at, pair = at[count[pair] > 1], pair[count[pair] > 1]
        rank = np.zeros(len(self.fresh) + 2, dtype=np.int64)
        rank[at + 1] = count[pair] * (len(count) + 1) + pair + 1
        # Pairs of one rank side by side are a row of equal symbols, of which every second pair is taken.
        edge = np.flatnonzero(np.diff(rank))
        begin = np.concatenate([[0], edge + 1])
        size = np.diff(np.concatenate([begin, [len(rank)]]))
        level = rank[begin]
        top = (level > np.concatenate([[0], level[:-1]])) & (level > np.concatenate([level[1:], [0]]))
        offset = np.arange(len(rank)) - np.repeat(begin, size)
        taken = (np.repeat(top, size) & (offset % 2 == 0))[at + 1]
        return at[taken], pair[taken]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Every second pair of each text, each a symbol of its own."""
        first = np.searchsorted(self.text, self.text)
        at = np.flatnonzero((self.text[1:] == self.text[:-1]) & ((np.arange(len(self.text)) - first)[:-1] % 2 == 0))
        return at, np.arange(len(at))

    def replace(self, at: np.ndarray, pair: np.ndarray) -> None:
        """Make one symbol of each of these pairs; only pairs with a new symbol may repeat anew."""
        self.symbol[at] = self.next + pair
        self.next += int(pair.max(initial=0)) + 1
        self.end[at] = self.end[at + 1]
        fresh = np.append(self.fresh, False)
        fresh[at] = True
        fresh[at[at > 0] - 1] = True
        kept = np.ones(len(self.symbol), dtype=bool)
        kept[at + 1] = False
        self.fresh = fresh[kept][:-1]
        self.symbol, self.text, self.start, self.end = (
            part[kept] for part in (self.symbol, self.text, self.start, self.end)
        )


def find_runs(words: np.ndarray, text: np.ndarray) -> Runs:
    """All runs in texts given as numbers of their words, one text after the other; sorted by start, then period."""
    grammar, stretches = Grammar(words, text), Stretches(words)
    starts, ends, periods = [], [], []
    repeats = True
    while len(grammar.symbol):
        at, pair = grammar.repeated() if repeats else grammar.neighbours()
        if repeats and len(at) <= LEAST_GAIN * len(grammar.symbol):
            repeats = False
            continue
        if not len(at):
            break
        order = np.argsort(pair, kind="stable")
        at, pair = at[order], pair[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        low, cut, high = grammar.start[at], grammar.start[at + 1], grammar.end[at + 1]
        place, start, end, period = crossing_runs(words, stretches, low[first], cut[first], high[first])
        # The same runs, as far from the start of every other place of the symbol.
        copies = np.diff(np.append(first, len(at)))[place]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = low[np.repeat(first[place], copies) + nth] - np.repeat(low[first][place], copies)
        starts.append(np.repeat(start, copies) + shift)
        ends.append(np.repeat(end, copies) + shift)
        periods.append(np.repeat(period, copies))
        grammar.replace(*(part[np.argsort(at)] for part in (at, pair)))
    if not starts:
        return Runs(*(np.zeros(0, dtype=np.int64) for _ in range(3)))
    return _longest(*(np.concatenate(parts) for parts in (starts, ends, periods)))


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """Without stretches inside another one of the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Ends of later periods are moved beyond all earlier ones, so that one running maximum serves them all.
    moved = end + period * (int(end.max(initial=0)) + 1)
    whole = np.ones(len(start), dtype=bool)
    whole[1:] = moved[1:] > np.maximum.accumulate(moved)[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        words, text = split_words(batch.column("text"), lower=False)
        runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text)
        # A word goes where it lies in any run behind the first period: count what opens and closes.
        depth = np.bincount(runs.start + runs.period, minlength=len(text) + 1)
        depth = np.cumsum(depth - np.bincount(runs.start + runs.length, minlength=len(text) + 1))[:-1]
        kept = depth == 0
        rows = np.arange(batch.num_rows + 1)
        cuts = pa.array(np.searchsorted(text[kept], rows), pa.int64())
        lines = pa.LargeListArray.from_arrays(cuts, words.filter(pa.array(kept)))
        firsts = np.searchsorted(text, rows)
        of_text = text[runs.start]
        found = pa.StructArray.from_arrays(
            [pa.array(v.astype(np.int64)) for v in (runs.start - firsts[of_text], runs.length, runs.period)],
            names=["start", "length", "period"],
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(firsts), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, rows), pa.int32()), found),
                pc.binary_join(lines, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "text"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text in ``docs (doc_id, text)``, and the text with one period left of each.

    Words are what stands between ASCII white space, and compare exactly.
    Returns doc_id, n_words, runs (start and length in words, period; by start,
    then period) and text (the words that stay, joined by single spaces).  Null
    and empty texts have no words and no runs.  Every row is treated by itself,
    so repeated rows and rows without an id are kept.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_collapse, RESULT.format(id=id_type))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one (ties: the first, then of the smallest period), and digests."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("_top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("_top.s")).alias("start"),
            F.col("_top.length").alias("length"),
            (-F.col("_top.p")).alias("period"),
            F.floor(1000 * F.col("_top.length") / -F.col("_top.p")).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
