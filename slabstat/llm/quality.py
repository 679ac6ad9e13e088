"""Separating junk from prose without labelled examples.

Simple rules of thumb vote on every text, and may abstain.  How often each of them
is right is unknown, but follows from how they agree: expectation-maximisation
estimates it from the counts of all vote patterns.  The resulting probabilities
then label a sample on which a linear model over hashed features is trained,
which judges all texts, also those on which the rules abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.arrow_text import by_bytes
from slabstat.store import Store

BUCKETS = 512
# The linear model is trained on about this many texts at most, those whose ids hash lowest.
TRAINING_TEXTS = 20_000
KEEP_FROM = 0.5
JUNK, ABSTAIN, PROSE = 0, 1, 2
# The rules vote for junk on strong signs only: on prose, no more often than this.
FALSE_ALARMS = 0.0005

# Each measure of a text, with the value from which it votes for prose and that from which it votes for junk.
MEASURES = {
    "repeated": (0.02, 0.2),  # words equal to the one before
    "shouted": (0.1, 0.4),  # words in capitals
    "symbols": (0.02, 0.15),  # words with a symbol that prose rarely has
    "unmarked": (0.97, 0.995),  # words without a comma or full stop after them
    "cells": (0.01, 0.15),  # words that are a vertical bar
}
# Scripts that put no spaces between words, and marks that other scripts have for ASCII ones.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
MARKS = {r"[。．।॥۔።။]": ". ", r"[，、；：،؛፣၊]": ", ", r"[！？؟]": "? "}
_SYMBOLS = r"[#$%&*|<>{}\[\]\\^~=@]|[!?]{2}"


def _spaced(texts: pa.Array) -> pa.Array:
    """Texts of any script written like those with spaces and ASCII marks, so that rules and model judge all alike.

    Where words are not spaced, two Han characters or four other letters pass for one.
    In scripts that have hardly any marks a space ends a phrase.
    """
    if not pc.any(pc.match_substring_regex(texts, rf"[{UNSPACED}]|{'|'.join(MARKS)}")).as_py():
        return texts
    texts = pc.replace_substring_regex(texts, r"([\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)\s+", r"\1, ")
    for marks, mark in MARKS.items():
        texts = pc.replace_substring_regex(texts, marks, mark)
    texts = pc.replace_substring_regex(texts, rf"(\p{{Han}}{{2}}|(?:[{UNSPACED}]\p{{M}}*){{4}})", "\\1\x1f")
    # What follows a word without a letter or digit stays with it.
    texts = pc.replace_substring_regex(texts, r"\x1f+([^\p{L}\p{N}\s])", r"\1")
    return pc.replace_substring(texts, "\x1f", " ")


def _shapes(words: pa.Array) -> np.ndarray:
    """What a word looks like: its letters and digits by kind, runs as one, marks as they are."""
    shapes = pc.replace_substring_regex(words, r"\p{Lu}+", "A")
    shapes = pc.replace_substring_regex(shapes, r"[\p{Ll}\p{Lo}][\p{Ll}\p{Lo}\p{M}]*", "a")
    return pd.util.hash_array(pc.replace_substring_regex(shapes, r"\p{N}+", "0").to_numpy(zero_copy_only=False), categorize=False)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text its measures, and its hashed features: shares of word shapes, alone and in pairs."""
    lists = pc.ascii_split_whitespace(_spaced(pc.fill_null(texts.cast(pa.large_string()), "")))
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "")
    words, text = words.filter(real).dictionary_encode(), text[real.to_numpy(zero_copy_only=False)]
    distinct, codes = words.dictionary, words.indices.to_numpy()
    sizes = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    if not len(codes):
        return np.zeros((len(texts), len(MEASURES))), np.zeros((len(texts), BUCKETS), np.float32)
    letters = pc.match_substring_regex(distinct, r"\p{Lu}{2}|^\p{Lu}\P{L}*$")
    tests = {
        "shouted": pc.and_(letters, pc.invert(pc.match_substring_regex(distinct, r"\p{Ll}"))),
        "symbols": pc.match_substring_regex(distinct, _SYMBOLS),
        "unmarked": pc.invert(pc.match_substring_regex(distinct, r"[.,;:!?]$")),
        "cells": pc.equal(distinct, "|"),
    }
    follows = np.zeros(len(codes), bool)
    follows[1:] = text[1:] == text[:-1]
    repeated = follows & (codes == np.roll(codes, 1))
    hits = {"repeated": repeated} | {name: test.to_numpy(zero_copy_only=False)[codes] for name, test in tests.items()}
    measures = np.stack([np.bincount(text, hits[name], len(texts)) / sizes for name in MEASURES], axis=1)

    shapes = _shapes(distinct)[codes]
    pairs = np.where(follows, np.roll(shapes, 1), np.uint64(1)) * np.uint64(31) + shapes + repeated.astype(np.uint64) * np.uint64(7919)
    features = np.zeros(len(texts) * BUCKETS, np.float32)
    for hashed, counted in ((shapes, None), (pairs, follows)):
        features += np.bincount(text * BUCKETS + (hashed % np.uint64(BUCKETS)).astype(np.int64), counted, len(features))
    return measures, features.reshape(-1, BUCKETS) / sizes[:, None]


def votes(measures: np.ndarray) -> np.ndarray:
    """The vote of every rule on every text."""
    prose_below, junk_from = np.array(list(MEASURES.values())).T
    return np.where(measures >= junk_from, JUNK, np.where(measures < prose_below, PROSE, ABSTAIN))


def label_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that texts with each pattern of votes are prose.

    ``patterns`` holds every distinct row of votes once, ``counts`` how many
    texts have it.  Starts from trusting every vote for junk, as rules cast one
    only on strong signs, and assumes that they err independently of one another.
    """
    prose = np.where((patterns == JUNK).any(1), 0.1, np.where((patterns == PROSE).any(1), 0.95, 0.5))
    cast = np.stack([patterns == vote for vote in (JUNK, ABSTAIN, PROSE)], axis=2)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for belief, sign in ((prose, 1), (1 - prose, -1)):
            weight = belief * counts
            rates = (np.einsum("p,prv->rv", weight, cast) + 0.5) / (weight.sum() + 1.5)
            if sign > 0:
                rates[:, JUNK] = np.minimum(rates[:, JUNK], FALSE_ALARMS)
            log_odds += sign * (np.log(rates)[None] * cast).sum((1, 2)) + sign * np.log(weight.sum() + 1)
        prose = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return prose


class QualityModel:
    """A linear scorer of hashed features."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is prose; 0 for a text without words."""
        features = describe(texts)[1]
        return np.where(features.any(axis=1), 1 / (1 + np.exp(-(features @ self.weights + self.offset))), 0.0)


def train(docs: DataFrame) -> QualityModel:
    """Fit the rules' reliability on all rows of ``docs (doc_id, text)``, and the scorer on a sample of them."""
    n_rows = docs.count()
    in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_rows))) < TRAINING_TEXTS
    store = Store.for_run(docs.sparkSession, "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            measures, features = describe(batch.column("text"))
            sampled = batch.column("in_sample").to_pylist()
            chosen = pa.array([row if keep else None for row, keep in zip(features, sampled)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(list(votes(measures)), pa.list_(pa.int64())), chosen], ["votes", "features"])

    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(in_sample, F.lit(False)).alias("in_sample"))
    voted = store.stage("votes", texts.mapInArrow(run, "votes array<long>, features array<float>"))
    patterns = voted.groupBy("votes").count().collect()  # no more than 3 to the power of the number of rules
    if not patterns:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    prose = label_patterns(np.array([row["votes"] for row in patterns]), np.array([row["count"] for row in patterns]))
    beliefs = docs.sparkSession.createDataFrame([(row["votes"], float(p)) for row, p in zip(patterns, prose)], "votes array<long>, prose double")
    labelled = voted.filter("features IS NOT NULL").join(F.broadcast(beliefs), "votes")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("prose").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("prose")).alias("weight"))))
    rows = labelled.select(array_to_vector("features").alias("features"), sides.alias("side")).select("features", "side.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(store.stage("sample", rows))
    return QualityModel(fitted.coefficients.toArray(), float(fitted.intercept))


def score_quality(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Judge every row of ``docs (doc_id, text)``: doc_id, quality (0 to 1), is_kept.

    Trains a model on the same rows unless one is given.  Null and empty texts,
    like all without words, have quality 0 and are not kept.  Repeated rows are
    judged alike.  Other columns are ignored, and an empty table gives an empty result.
    """
    model = model or train(docs)
    weights, offset = model.weights, model.offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityModel(weights, offset)
        for batch in by_bytes(batches):
            scores = scorer.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= KEEP_FROM)], ["doc_id", "quality", "is_kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, quality double, is_kept boolean")


def keep_prose(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """The rows of ``docs`` that are judged to be prose, with all their columns."""
    model = model or train(docs)
    weights, offset = model.weights, model.offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityModel(weights, offset)
        for batch in by_bytes(batches):
            yield batch.filter(pa.array(scorer.score(batch.column("text")) >= KEEP_FROM))

    return docs.mapInArrow(run, docs.schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is prose rather than junk."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
