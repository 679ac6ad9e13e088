"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from slabstat.llm import lexical_search


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, size):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, count in counts.items():
            m = 100 - 50 + 50 * count.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in set(terms(text)) & count.keys()
            )
            if score:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size])]
    return sorted(found)


@pytest.mark.parametrize("max_terms", [lexical_search.MAX_TERMS, 20])
def test_search_equals_scoring_everything(spark, texts, max_terms):
    # Made up: texts of Zipf-like words, some of them twice.
    draw = random.Random(3)
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 400}"
    docs = [" ".join(word() for _ in range(draw.randint(1, 60))) for _ in range(700)]
    docs = list(enumerate(docs + docs[:60] + texts))
    items = [(k, " ".join(word() for _ in range(12))) for k in range(8)] + [(20, None), (21, "?"), (22, "FOX, Él"), (23, "w1 w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical_search.best_documents(table, asked, size=10, max_terms=max_terms)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)


def test_buckets_lose_nothing(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    draw = random.Random(4)
    docs = [(i, " ".join(f"t{int(draw.paretovariate(0.6)) % 90}" for _ in range(draw.randint(1, 40)))) for i in range(900)]
    items = [(k, " ".join(f"t{draw.randrange(90)}" for _ in range(10))) for k in range(6)]
    vocabulary = {f"t{i}".encode(): i for i in range(90)}
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in docs], "text": [t.encode() for _, t in docs]})
    (counted,) = lexical_search._count_terms(iter([batch]), vocabulary)
    df = Counter(counted.column("terms").flatten().to_pylist())
    weights = np.array([math.floor(1000 * math.log((2 * 900 + 2) / (2 * df[i] + 1))) for i in range(90)])
    totals = (900, sum(counted.column("n_terms").to_pylist()))
    asked = [np.array(sorted({vocabulary[t.encode()] for t in text.split()})) for _, text in items]
    (found,) = lexical_search._search(iter([counted]), asked, [1] * 6, weights, totals, 10)
    got = sorted(zip(*(found.column(c).to_pylist() for c in ("item", "doc_id", "score"))))
    assert got == sorted((item, i, score) for item, _, i, score in plain_search(docs, items, 10))


def test_empty_tables(spark, empty):
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.best_documents(some, items.limit(0)).count() == 0
    assert lexical_search.best_documents(empty, items).count() == 0
