"""Runs of repeated words against a plain search over all periods."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from slabstat.llm import word_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in word_runs.collapse_runs(table).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        assert (row.n_words, list(map(tuple, row.runs)), row.text) == (len(words), runs, collapsed(words, runs)), row.doc_id


def test_runs_in_repeating_and_odd_texts(spark, texts):
    # Made up: few different words, and a part that repeats in most texts.
    draw = random.Random(5)
    repeating = []
    for _ in range(400):
        words = [draw.choice("abcdef"[: draw.randint(1, 6)]) for _ in range(draw.randint(1, 80))]
        start = draw.randrange(len(words))
        period = 1 + (len(words) - start) // draw.randint(3, 10)
        repeating.append(" ".join(words[i if i < start else start + (i - start) % period] for i in range(len(words))))
    short = [t for t in texts if t is None or len(t) < 1_000]
    check(spark, repeating + short + ["Ha ha ha ha ha ha", "ha\x0bha ha\tha\n\nha ha", "a b " * 300])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4))
def test_runs_do_not_reach_across_texts(texts):
    import numpy as np

    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    runs = word_runs.find_runs(np.array([w for t in texts for w in t], dtype=np.int64), text)
    first = np.searchsorted(text, np.arange(len(texts)))
    got = [(int(text[s]), int(s - first[text[s]]), int(n), int(q)) for s, n, q in zip(*runs)]
    assert got == [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t)]


def test_report_of_the_longest_run(spark, empty):
    table = spark.createDataFrame([(1, "x a a a a a a b c b c b c b c"), (2, None), (None, "one two")], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in word_runs.run_report(table).collect()}
    assert rows == {1: (2, 7, 8, 2, 4000), 2: (0, None, None, None, None), None: (0, None, None, None, None)}
    assert word_runs.run_report(empty).count() == 0
