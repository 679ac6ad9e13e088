"""Encoding texts with a SentencePiece merge-type vocabulary, and decoding them.

A merge-type encoding has a simple inner order: the encoding of a text extends
that of some shorter prefix by one token, and which token ends a prefix is
unique.  So a single pass over the text notes the last token of every prefix.
An automaton names the tokens that end at a position, and the right one is that
which stays apart from the last token before it when the two are merged on their
own.  The ids are then read off backwards.  This takes time in proportion to the
text, however long it runs without a space.

No token has a space after another character, and few characters besides letters
stand next to a letter in any token.  Texts are cut where no token can reach
across, and each distinct piece is encoded once, also for later tasks of the same
Python worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slabstat.llm.arrow_text import by_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
# What a Python worker remembers at most, as every core has a worker of its own: distinct pieces of text, and pairs
# of tokens.  Pieces of more characters seldom come again.
REMEMBERED = 100_000
REMEMBERED_PAIRS = 250_000
REMEMBERED_LENGTH = 32


class Vocabulary:
    """Tokens and merge scores of a SentencePiece BPE model with byte fallback, without user-defined symbols."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.surfaces = [b""] * len(ids)
        self.surfaces[model.unk_id()] = UNKNOWN_SURFACE.encode()
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        for piece, i in self.pieces.items():
            self.surfaces[i] = piece.encode()

    def cut(self) -> re.Pattern:
        """Finds the pieces of a text that no token reaches out of."""
        pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:]) if " " not in pair}
        marks = {c for c in {*map(chr, range(128)), *"".join(self.pieces)} if c < "\U00010000" and not c.isalpha()} - {" "}
        while mixed := {c for a, b in pairs if (a in marks) != (b in marks) for c in (a, b)} & marks:
            marks -= mixed
        some = re.escape("".join(sorted(marks)))
        return re.compile(f" *[^ {some}]+| *[{some}]+| +" if marks else " *[^ ]+| +")


class Encoder(dict):
    """Token ids of pieces of text, by piece, as 32-bit integers; missing ones are encoded when asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = vocabulary.cut().findall
        self.names = {i: piece for piece, i in vocabulary.pieces.items()}
        # By token: whether it fits after another token, as far as tested.
        self.after: dict[int, dict[int, bool]] = {i: {} for i in self.names}
        self.tested = 0
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.pieces.items():
            self.automaton.add_word(piece, (i, len(piece), self.after[i]))
        self.automaton.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode(piece)).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Token ids of a whole text."""
        return b"".join(map(self.__getitem__, self.cut(" " + text.replace(SPACE, " ")))) if text else b""

    def merged(self, text: str) -> list[str]:
        """Merge the neighbours whose union scores best, the first of equals, until none is a token."""
        parts, scores = list(text), self.vocabulary.scores
        while True:
            options = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not options:
                return parts
            at = min(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are side by side; ``before`` is -1 at the start or after an unknown character."""
        names = [self.names[i] for i in (before, token) if i >= 0]
        fits = self.after[token][before] = self.merged("".join(names)) == names
        self.tested += 1
        return fits

    def encode(self, text: str) -> list[int]:
        tokens, lengths = [-1] * (len(text) + 1), [0] * (len(text) + 1)  # the last token of each prefix
        for end, (token, length, after) in self.automaton.iter(text):
            end += 1
            if lengths[end]:
                continue
            before = tokens[end - length]
            fits = after.get(before)
            if self.fits(before, token) if fits is None else fits:
                tokens[end], lengths[end] = token, length
        ids, at = [], len(text)
        while at:
            length = lengths[at]
            if length:
                ids.append(tokens[at])
            else:  # a character without a token of its own is spelled in bytes
                length = 1
                ids.extend(self.vocabulary.bytes[b] for b in reversed(text[at - 1].encode()))
            at -= length
        return ids[::-1]

    def forget(self) -> None:
        """Keep memory bounded, whatever the texts."""
        if len(self) > REMEMBERED:
            self.clear()
        if self.tested > REMEMBERED_PAIRS:
            self.tested = 0
            for tests in self.after.values():
                tests.clear()


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` from each start, one after the other."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return values[np.arange(lengths.sum()) + shift]


@lru_cache(maxsize=1)
def encoder_of(model_proto: bytes) -> Encoder:
    """The encoder of a model, kept for the next task of the same Python worker."""
    return Encoder(Vocabulary(model_proto))


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Add the column ``ids`` to batches with a column ``text``."""
    for batch in batches:
        ids = []
        for text in batch.column("text").to_pylist():
            ids.append(encoder.encode_text(text))
            encoder.forget()
        values = np.frombuffer(b"".join(ids), dtype=np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(i) // values.itemsize for i in ids])])
        yield batch.append_column("ids", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)))


def decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Add the column ``decoded`` to batches with a column ``ids``."""
    surfaces = np.frombuffer(b"".join(vocabulary.surfaces), dtype=np.uint8)
    lengths = np.array([len(s) for s in vocabulary.surfaces])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for batch in batches:
        texts = []
        for ids in batch.column("ids"):
            ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, dtype=np.int32)
            spelled = _gather(surfaces, starts[ids], lengths[ids]).tobytes()
            # The space that encoding puts before a text goes again.
            begins_with_space = len(ids) and vocabulary.surfaces[ids[0]][:1] == b" " and lengths[ids[0]] and ids[0] not in vocabulary.bytes.values()
            texts.append((spelled[1:] if begins_with_space else spelled).decode("utf-8", "replace"))
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Token ids of every text of ``docs (doc_id, text)``, without begin or end ids: doc_id, ids.

    With ``decode`` the text that the ids stand for follows as ``decoded``.
    Null and empty texts have no ids.  Other columns are ignored.  The
    model, a file of fixed size, is sent to every executor.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        coded = encode_batches(by_bytes(batches), encoder)
        for batch in decode_batches(coded, encoder.vocabulary) if decode else coded:
            yield batch.drop_columns(["text"])

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, schema)


def encode_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them."""
    return encode(docs, model_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the model in the folder TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_report(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
