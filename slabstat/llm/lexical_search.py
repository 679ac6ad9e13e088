"""The best documents for each of a set of short texts, by weighted terms, without scoring most documents.

A document is a vector of impacts, one for every term that some item asks for;
an item is the vector of its terms' weights, and a score is their product.  To
find the highest products as LEMP does:

1. The vectors of a piece of the documents are ordered by length and cut into
   buckets.  By the Cauchy-Schwarz inequality no product exceeds that of the two
   lengths, so an item skips every bucket whose longest vector is too short for
   its best scores so far.
2. Inside a bucket the coordinates of an item's heaviest terms are looked up.
   What they contribute, and the lengths of what remains, bound each score.
3. The documents that are left are scored exactly, in integers.

Each coordinate of both vectors is scaled by the root of the term's weight, which
leaves products as they are and makes lengths small where terms are common.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slabstat.llm.arrow_text import by_bytes
from slabstat.store import Store

BEST = 50
BUCKET = 2048  # documents
HEAVY_TERMS = 8
# Items and their terms that are searched for at once, which bounds what every task holds of them.
MAX_TERMS = 100_000

# Everything but ASCII letters and digits ends a term, where the text is ASCII; A-Z become a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


class Items(NamedTuple):
    """Items and their terms; a term's number is its place in ``vocabulary``."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def item_blocks(items: DataFrame, max_terms: int) -> Iterator[Items]:
    """The items in blocks of about ``max_terms`` terms, read one after the other.

    Rows of the same id are one item with the terms of all of them.
    """
    grouped = items.groupBy("item_id").agg(F.collect_set(F.col("text").cast("binary")).alias("texts")).orderBy("item_id")
    ids, terms, vocabulary, held = [], [], {}, 0
    for row in grouped.toLocalIterator():
        found = {vocabulary.setdefault(term, len(vocabulary)) for text in row.texts for term in terms_of(bytes(text))}
        ids.append(row.item_id)
        terms.append(np.array(sorted(found), dtype=np.int64))
        held += 1 + len(found)
        if held >= max_terms:
            yield Items(ids, terms, vocabulary)
            ids, terms, vocabulary, held = [], [], {}, 0
    if ids:
        yield Items(ids, terms, vocabulary)


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        lengths, cuts, terms, counts = [], [0], [], []
        for text in batch.column("text").to_pylist():
            found = Counter(terms_of(text))
            lengths.append(found.total())
            for term in found.keys() & vocabulary.keys():
                terms.append(vocabulary[term])
                counts.append(found[term])
            cuts.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"]
        )


class Impacts:
    """The impact vectors of some documents, longest first."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        term = batch.column("terms").flatten().to_numpy().astype(np.int64)
        count = batch.column("counts").flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(ids)), sizes)
        middle = 50 + (50 * batch.column("n_terms").to_numpy().astype(np.int64) * n_docs) // max(n_terms, 1)
        impact = (1_000_000_000 * count) // (1000 * count + 20 * middle[row])
        lengths = np.sqrt(np.bincount(row, weights=weights[term] * impact.astype(float) ** 2, minlength=len(ids)))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.lengths, self.weights = ids[order], lengths[order], weights
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.row = place[row]
        # Entries by bucket, then term: each bucket can look up who has a term.
        by_term = np.lexsort((self.row, term, self.row // BUCKET))
        self.row, self.term, self.impact = self.row[by_term], term[by_term], impact[by_term]
        self.cuts = np.searchsorted(self.row // BUCKET, np.arange(-(-len(ids) // BUCKET) + 1))

    def entries(self, bucket: int, terms: np.ndarray) -> np.ndarray:
        """Places of all entries of these terms in a bucket."""
        low, high = self.cuts[bucket], self.cuts[bucket + 1]
        start = low + np.searchsorted(self.term[low:high], terms)
        size = low + np.searchsorted(self.term[low:high], terms, side="right") - start
        return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())

    def search(self, terms: np.ndarray, best: "Best") -> None:
        """Offer every document that may be among the best for an item with these terms."""
        terms = terms[np.argsort(-self.weights[terms], kind="stable")]
        heavy, light = terms[:HEAVY_TERMS], terms[HEAVY_TERMS:]
        whole, rest = (math.sqrt(self.weights[t].sum()) for t in (terms, light))
        for bucket in range(len(self.cuts) - 1):
            first = bucket * BUCKET
            lengths = self.lengths[first : first + BUCKET]
            # Bounds are doubles: a little slack keeps rounding from losing a document.
            if whole * lengths[0] * (1 + 1e-9) < best.least:
                return
            at = self.entries(bucket, heavy)
            row, weighted = self.row[at] - first, self.weights[self.term[at]] * self.impact[at].astype(float)
            known = np.bincount(row, weights=weighted, minlength=len(lengths))
            used = np.bincount(row, weights=weighted * self.impact[at], minlength=len(lengths))
            bound = known + rest * np.sqrt(np.maximum(lengths**2 * (1 + 1e-9) - used, 0))
            hopeful = bound * (1 + 1e-9) >= best.least
            if not hopeful.any():
                continue
            at = self.entries(bucket, terms)
            at = at[hopeful[self.row[at] - first]]
            scores = np.zeros(len(lengths), dtype=np.int64)
            np.add.at(scores, self.row[at] - first, self.weights[self.term[at]] * self.impact[at])
            scored = np.flatnonzero(scores > 0)
            best.offer(self.ids[first + scored], scores[scored])


class Best:
    """The highest scores of one item, ties by smaller document id."""

    def __init__(self, size: int, least: int):
        self.size, self.least = size, max(least, 1)
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.size:
            self.least = max(self.least, int(self.scores[-1]))


def _search(
    batches: Iterator[pa.RecordBatch], items: list[np.ndarray], least: list[int], weights: np.ndarray, totals: tuple, size: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every item, by the item's place in ``items``."""
    best = [Best(size, floor) for floor in least]
    for batch in batches:
        impacts = Impacts(batch, weights, *totals)
        for terms, found in zip(items, best):
            impacts.search(terms, found)
    places = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
    columns = [places, *(np.concatenate([getattr(b, part) for b in best] or [places]) for part in ("ids", "scores"))]
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["item", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, size: int = BEST, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``size`` highest-scoring rows of ``docs (doc_id, text)`` for every id in ``items (item_id, text)``.

    Terms are runs of letters and digits, of which only A-Z are lower-cased, and
    every character beyond ASCII belongs to a term.  With N documents that have
    terms, L terms in all of them and df documents with a term, the term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))).  A document of n terms in which it
    comes tf times adds weight * (10^9 tf div (1000 tf + 20 m)) with
    m = 50 + 50 n N div L, for each distinct term of the item.

    Returns item_id, rank (from 1; equal scores by smaller doc_id), doc_id and
    score, for scores above 0.  Texts without terms, null ones too, are never
    found and ask for nothing.  Rows of one item_id are one item; rows of one
    doc_id are documents of their own, and rows without a doc_id cannot be
    returned and are left out.  Other columns are ignored.
    """
    spark, store = docs.sparkSession, Store.for_run(docs.sparkSession, "lexical-search")
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    found = None
    for block in item_blocks(items, max_terms):
        part = store.stage("best", _best_of_block(docs, block, size, store))
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = part.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        empty = items.select("item_id").limit(0)
        return empty.selectExpr("item_id", "CAST(0 AS INT) AS rank", "0L AS doc_id", "0L AS score")
    return found


def _best_of_block(docs: DataFrame, block: Items, size: int, store: Store) -> DataFrame:
    counted = store.stage(
        "terms",
        docs.mapInArrow(
            partial(_count_terms, vocabulary=block.vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"
        ),
    ).filter("n_terms > 0")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(max(len(block.vocabulary), 1), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    search = partial(_search, items=block.terms, weights=weights, totals=(n_docs, n_terms), size=size)
    schema = "item long, doc_id long, score long"
    # The documents with most distinct terms have long vectors.  Their scores are a floor for what comes later.
    n_distinct, most = 0, len(block.vocabulary) + 1
    for terms, n in counted.groupBy(F.size("terms").alias("terms")).count().orderBy(F.desc("terms")).toLocalIterator():
        if n_distinct + n > BUCKET:
            break
        n_distinct, most = n_distinct + n, terms
    first = counted.filter(F.size("terms") >= most).repartition(1)
    scores = first.mapInArrow(partial(search, least=[1] * len(block.ids)), schema)
    least = [1] * len(block.ids)
    for item, n, score in scores.groupBy("item").agg(F.count("*"), F.min("score")).collect():
        least[item] = score if n == size else 1
    # Every task returns at most ``size`` rows an item, which its window thins out again before the shuffle.
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = counted.mapInArrow(partial(search, least=least), schema).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= size)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents most like each benchmark item, to see what of it the corpus holds."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items)
