"""Dropping lines that many documents share, such as menus and notices.

Most lines occur once, and shuffling them all to find that out is a waste.  A
first pass sets bits for every line in two Bloom filters, one for lines seen and
one for lines seen again.  Only lines that the second filter has, repeats and a
few that merely look like it, are then shuffled and counted exactly.  The filters
have a fixed size: with more lines than they can tell apart more lines are
counted, and the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.arrow_text import hash_strings, mix_bits
from slabstat.llm.groups import join_groups
from slabstat.store import Store

FILTER_BITS = 1 << 27
SLICES = 64
HASHES = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[str]:
    """Each line without white space at its ends and with A-Z lower-cased."""
    lowered = (text or "").encode().lower().decode()  # on bytes, only A-Z change
    return [line.strip(WHITE_SPACE) for line in lowered.split("\n")]


def _keys_by_row(batch: pa.RecordBatch, min_chars: int) -> tuple[list[str], list[int]]:
    """The distinct keys of every text that may count as repeated, with their rows."""
    keys, rows = [], []
    for row, text in enumerate(batch.column("text").to_pylist()):
        own = {key for key in line_keys(text) if len(key) >= max(1, min_chars)}
        keys.extend(own)
        rows.extend([row] * len(own))
    return keys, rows


def _positions(keys: list[str]) -> np.ndarray:
    """Bits of each key, one row per hash function."""
    hashes = hash_strings(pa.array(keys, pa.large_string()))
    return np.stack([mix_bits(hashes + np.uint64(k)) % np.uint64(FILTER_BITS) for k in range(HASHES)]).astype(np.int64)


class TwoFilters:
    """Bits of the lines seen, and of those seen at least twice."""

    def __init__(self, n_bytes: int):
        self.once, self.twice = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once

    def add(self, positions: np.ndarray) -> None:
        """Add the lines of one batch, repeats included."""
        lines, counts = np.unique(positions, axis=1, return_counts=True)
        seen = self._all_set(self.once, lines) | (counts > 1)
        for bits, chosen in ((self.twice, lines[:, seen]), (self.once, lines)):
            np.bitwise_or.at(bits, chosen.ravel() >> 3, np.uint8(1) << (chosen.ravel() & 7).astype(np.uint8))

    @staticmethod
    def _all_set(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return ((bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1).all(axis=0)


def _filter_part(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The two filters of one task, in compressed slices."""
    filters = TwoFilters(FILTER_BITS // 8)
    for batch in batches:
        keys, _ = _keys_by_row(batch, min_chars)
        if keys:
            filters.add(_positions(keys))
    for i, (once, twice) in enumerate(zip(np.split(filters.once, SLICES), np.split(filters.twice, SLICES))):
        if once.any():
            packed = [[i], [zlib.compress(once.tobytes(), 1)], [zlib.compress(twice.tobytes(), 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(packed[0], pa.int32()), *map(pa.array, packed[1:])], ["slice", "once", "twice"])


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of all tasks together, slice by slice; any number of parts streams through."""
    merged: dict[int, TwoFilters] = {}
    for batch in batches:
        for row in batch.to_pylist():
            filters = merged.setdefault(row["slice"], TwoFilters(FILTER_BITS // 8 // SLICES))
            filters.merge(*(np.frombuffer(zlib.decompress(row[name]), np.uint8) for name in ("once", "twice")))
    for i, filters in merged.items():
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([filters.twice.tobytes()])], ["slice", "twice"])


def suspected_repeats(docs: DataFrame, min_chars: int) -> DataFrame:
    """Lines that at least two documents of ``docs (doc_id, text)`` seem to share: doc_id, key; once per document."""
    parts = docs.mapInArrow(lambda batches: _filter_part(batches, min_chars), "slice int, once binary, twice binary")
    slices = parts.repartition(SLICES, "slice").mapInArrow(_merge_slices, "slice int, twice binary").collect()
    bits = np.zeros((SLICES, FILTER_BITS // 8 // SLICES), np.uint8)
    for row in slices:  # FILTER_BITS in all, whatever the input
        bits[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(zlib.decompress(sent.value), np.uint8)
        for batch in batches:
            keys, rows = _keys_by_row(batch, min_chars)
            if keys:
                hit = pa.array(TwoFilters._all_set(twice, _positions(keys)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows).filter(hit)), pa.array(keys, pa.string()).filter(hit)],
                    ["doc_id", "key"],
                )

    return docs.mapInArrow(suspects, "doc_id long, key string")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
            lines, repeated = (text or "").split("\n"), set(repeated or ())
            stays = [line for line, key in zip(lines, line_keys(text)) if key not in repeated] if repeated else lines
            kept.append("\n".join(stays))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stays))
        counts = [pa.array(n, pa.int64()) for n in (n_lines, n_dropped)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), *counts], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Remove lines found in at least ``min_documents`` (2 or more) rows of ``docs (doc_id, text)``.

    Lines are the same when equal without white space at their ends and after
    lower-casing A-Z; those shorter than ``min_chars`` always stay.  With
    ``keep_first`` a line stays in the document with the smallest id.  Returns
    doc_id, text (what is left), n_lines (before) and n_dropped.  A null text
    counts as empty, which is one empty line.  Rows that repeat an id count as
    documents of their own.  Other columns are ignored.
    """
    store = Store.for_run(docs.sparkSession, "line-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    suspects = store.stage("suspects", suspected_repeats(docs, min_chars))
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("first_id"))
    repeated = store.stage("repeated", repeated.filter(F.col("n_documents") >= min_documents))
    found = join_groups(suspects, repeated, "key", "n_documents")
    if keep_first:
        found = found.filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    by_document = found.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("key").alias("repeated"))
    joined = docs.join(by_document, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left").select("doc_id", "text", "repeated")
    return joined.mapInArrow(_drop_lines, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as digests."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
