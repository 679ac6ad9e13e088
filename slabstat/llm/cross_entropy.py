"""Scoring documents by cross-entropy difference: how much better a target model predicts them than a background model.

Both models are character n-gram models of the same order over the same
vocabulary, all characters of the corpus, with counts from every document.  The
background counts are scaled to the size of the target, so that smoothing weighs
on both alike.

The models grow with the corpus and are never in one place.  Documents are dealt
into blocks; a block reports the n-grams it contains, each with its count, and is
sent what the two models make of just those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.arrow_text import mix_bits
from slabstat.llm.groups import sent_if_small
from slabstat.store import Store

ORDER = 5
SMOOTHING = 0.1
# Texts of one block, in bytes, on average.
BLOCK_BYTES = 8 << 20
CHUNK_CHARS = 1_000_000


def _chunks(texts: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Code points of the texts from the given row on, about CHUNK_CHARS at a time, and the lengths of the texts."""
    first, parts, total = 0, [], 0
    for row, text in enumerate(texts):
        parts.append(np.frombuffer((text.as_py() or "").encode("utf-32-le"), np.uint32))
        total += len(parts[-1])
        if total >= CHUNK_CHARS or row == len(texts) - 1:
            yield first, np.concatenate(parts), np.array([len(p) for p in parts])
            first, parts, total = row + 1, [], 0


def _ngrams(codes: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every character with enough before it: hash of the n-gram, hash of what precedes, the character, its text."""
    size = max(0, len(codes) - order + 1)
    before = np.zeros(size, np.uint64)
    for k in range(order - 1):
        before = mix_bits(before + codes[k : k + size].astype(np.uint64) + np.uint64(1))
    last = codes[order - 1 :]
    text = np.repeat(np.arange(len(lengths)), lengths)
    whole = text[:size] == text[order - 1 :]
    before, last, text = before[whole], last[whole], text[:size][whole]
    return mix_bits(before * np.uint64(3) + last.astype(np.uint64)), before, last, text


def _count_block(table: pa.Table, order: int) -> pa.Table:
    found = [np.zeros((4, 0), np.int64)]
    for _, codes, lengths in _chunks(table.column("text")):
        gram, before, last, _ = _ngrams(codes, lengths, order)
        distinct, at, counts = np.unique(gram, return_index=True, return_counts=True)
        found.append(np.stack([distinct.view(np.int64), before[at].view(np.int64), last[at].astype(np.int64), counts]))
    columns = dict(zip(("gram", "before", "letter", "n"), np.concatenate(found, axis=1)))
    block = table.column("block")[0].as_py()
    merged = pa.table(columns).group_by(["gram", "before", "letter"]).aggregate([("n", "sum")]).rename_columns(list(columns))
    return merged.add_column(0, "block", pa.array(np.full(len(merged), block), pa.int64()))


def _score_block(docs: pa.Table, gains: pa.Table, order: int) -> pa.Table:
    grams, gain = gains.column("gram").to_numpy(), gains.column("gain").to_numpy()
    by_gram = np.argsort(grams)
    grams, gain = grams[by_gram], gain[by_gram]
    sums, counts = np.zeros(len(docs)), np.zeros(len(docs), np.int64)
    for first, codes, lengths in _chunks(docs.column("text")) if len(docs) else ():
        gram, _, _, text = _ngrams(codes, lengths, order)
        if len(gram):
            sums[first : first + len(lengths)] += np.bincount(text, gain[np.searchsorted(grams, gram.view(np.int64))], len(lengths))
            counts[first : first + len(lengths)] += np.bincount(text, minlength=len(lengths))
    scores = np.divide(sums, counts, out=np.zeros(len(docs)), where=counts > 0)
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": pa.array(counts), "score": pa.array(scores)})


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return docs.join(sent_if_small(ids), "doc_id", "left_semi")


def entropy_difference(docs: DataFrame, target_ids: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs (doc_id, text)`` by its likeness to the documents named in ``target_ids (doc_id)``.

    Returns doc_id, n_tokens (characters scored) and score: the mean over these
    of the background model's loss less the target model's, in nats.  Above 0 a
    text is more like the target than like the corpus.  Texts shorter than
    ``order``, null ones too, have no tokens and score 0.  Without any target
    document there is nothing to tell texts apart by but their predictability.
    Rows that repeat an id are scored each.  Other columns are ignored.
    """
    store = Store.for_run(docs.sparkSession, "cross-entropy")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    dealt = lambda rows: rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("long"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        counts = dealt(rows).groupBy("block").applyInArrow(
            lambda table: _count_block(table, order), "block long, gram long, before long, letter long, n long"
        )
        return store.stage(name, counts)

    by_block = counted(docs, "background")
    target = counted(_only(docs, target_ids), "target").groupBy("gram").agg(F.sum("n").alias("n_target"))
    grams = store.stage(
        "grams", by_block.groupBy("gram", "before", "letter").agg(F.sum("n").alias("n")).join(target, "gram", "left").fillna(0, ["n_target"])
    )
    letters, n_all, n_target = grams.agg(F.countDistinct("letter"), F.sum("n"), F.sum("n_target")).first()
    matched = F.col("n") * ((n_target or 0) / (n_all or 1))
    contexts = grams.groupBy("before").agg(F.sum(matched).alias("of_background"), F.sum("n_target").alias("of_target"))
    likelihood = lambda n, of: F.log((n + SMOOTHING) / (of + SMOOTHING * letters))
    model = grams.join(contexts, "before").select(
        "gram", (likelihood(F.col("n_target"), F.col("of_target")) - likelihood(matched, F.col("of_background"))).alias("gain")
    )
    gains = by_block.select("block", "gram").join(store.stage("model", model), "gram")
    return (
        dealt(docs)
        .groupBy("block")
        .cogroup(gains.groupBy("block"))
        .applyInArrow(lambda rows, known: _score_block(rows, known, order), "doc_id long, n_tokens long, score double")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents by their likeness to those labelled as good and harmless."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return entropy_difference(
        spark.read.parquet(f"{data_dir}/documents.parquet"), labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    )
