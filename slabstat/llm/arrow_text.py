"""Words and shingles of many texts at once, as Arrow and numpy arrays.

Helpers for operators that read their texts in Arrow batches.  A word is a run
of characters between ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of a batch of texts, one after the other."""

    hashes: np.ndarray  # of every word, uint64
    text: np.ndarray  # the text each word is from, ascending
    counts: np.ndarray  # words in each text


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``limit`` bytes in one column, which bounds what work on a piece holds.

    A piece goes over the limit by one row at most.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts and the number of the text that each is from."""
    # Lower-casing comes first: after a cast, Arrow reads the wrong part of an array that was cut from another one.
    texts = pc.ascii_lower(texts) if lower else texts
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    return words.filter(real), text[real.to_numpy(zero_copy_only=False)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process; equal strings are hashed once."""
    coded = strings.dictionary_encode()
    distinct = coded.dictionary.to_pandas().to_numpy(dtype=object)
    if not len(distinct):
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def hash_words(texts: pa.Array) -> Words:
    words, text = split_words(texts)
    return Words(hash_strings(words), text, np.bincount(text, minlength=len(texts)))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of a text, and the text each is from.

    A text with fewer words, but at least one, has a single one of all its words.
    """
    hashes, text = words.hashes, words.text
    if not len(hashes):
        return hashes, text
    starts = np.concatenate([[0], np.cumsum(words.counts)[:-1]])
    ends = starts + words.counts
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    end_of_text = ends[text]
    at = np.arange(len(hashes))
    for k in range(n):
        inside = at + k < end_of_text
        following = np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(0))
        rolled = mix_bits(rolled * np.uint64(0x9E3779B97F4A7C15) + following + np.uint64(k + 1))
    first = at == starts[text]
    keep = (at + n <= end_of_text) | (first & (words.counts[text] < n))
    return rolled[keep], text[keep]
