"""Document fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint is a sorted array of longs.  Fingerprints of parts merge into
that of the whole, and two of them estimate how much their texts share.  A text
with at most k distinct shingles is represented in full, so that the estimates
are then exact.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.llm.columns import bind, lower_ascii, text_or_empty, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Rows are cut by id into about this many ranges at most to find each row's neighbour.
MAX_RANGES = 100_000
ROWS_PER_RANGE = 2_000

_LARGEST = 2.0**63


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of every ``n`` consecutive words; of all words together where there are fewer; none without words."""

    def hashed(w: Column) -> Column:
        each = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - (n - 1), F.least(F.size(w), F.lit(1)))),
            lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, n)]),
        )
        return each

    return bind(words(lower_ascii(text)), hashed)


def fingerprint(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending; null and empty texts have none."""
    return smallest(shingle_hashes(F.coalesce(text, F.lit(""))), k)


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts taken together (shingles across the cut are not in either part)."""
    return smallest(F.concat(a, b), k)


def merge_parts(parts: DataFrame, key: str, sketch: str = "fingerprint", k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per ``key``, merged from any number of parts.

    Each task passes on no more than ``k`` hashes of a key.
    """
    hashes = parts.select(key, F.explode(sketch).alias("hash"))
    order = Window.partitionBy(key).orderBy("hash")
    first = hashes.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k)
    return first.groupBy(key).agg(F.sort_array(F.collect_set("hash")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of all distinct shingles of two texts, 0 to 1; two texts without shingles give 1."""
    both = F.array_intersect(a, b)
    return bind(
        merge(a, b, k),
        lambda union: F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, both)) / F.size(union)),
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from how densely the hashes lie."""
    reach = (F.element_at(a, -1).cast("double") + _LARGEST) / (2 * _LARGEST)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated part of a's distinct shingles that b has as well, 0 to 1; 1 where a has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def _id_cuts(ids: DataFrame) -> list[int]:
    """Ids that begin a new range, ascending: one in a fixed number of rows, so that ranges are even however ids lie."""
    step = max(ROWS_PER_RANGE, ids.count() // MAX_RANGES)
    place_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ids.filter("doc_id IS NOT NULL").orderBy("doc_id").withColumn("place", place_in_task)
    return sorted({row["doc_id"] for row in numbered.filter(F.col("place") % step == 0).select("doc_id").collect()})


def _cuts_up_to(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are not above a value, by halving steps; 0 for null."""
    known = F.from_json(F.lit(json.dumps(cuts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(cuts).bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at))


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Each document beside the text of the next smaller id, the smallest id beside the largest.

    Rows are cut by id into ranges of even size, and the row of the largest id
    in each also visits the range above it, so that texts are shuffled once and
    no task sees more than its range.  Returns the rows, those of visitors marked
    ``is_visitor``, and the window in which they are ordered.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    cuts = _id_cuts(docs.select("doc_id"))
    # The first cut is the smallest id; rows without an id come below it, in the same range.
    docs = docs.withColumn("range", _cuts_up_to(F.col("doc_id"), cuts[1:]))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head_id"))
    by_range = Window.orderBy("range")
    lowest = F.first("range").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    visits = heads.select("head_id", F.coalesce(F.lead("range").over(by_range), lowest).alias("visited"))
    placed = docs.join(F.broadcast(visits), F.col("doc_id") == F.col("head_id"), "left")
    stay = F.struct(F.col("range"), F.lit(False).alias("is_visitor"))
    visit = F.struct(F.col("visited").alias("range"), F.lit(True).alias("is_visitor"))
    stops = F.when(F.col("visited").isNull(), F.array(stay)).otherwise(F.array(stay, visit))
    placed = placed.select("doc_id", "text", F.explode(stops).alias("stop")).select("doc_id", "text", "stop.*")
    order = Window.partitionBy("range").orderBy("is_visitor", F.col("doc_id").desc_nulls_last(), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)), order


def edited(text: Column, other: Column) -> Column:
    """The text with its last third replaced by as much of the start of another."""
    cut = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.left(text, F.length(text) - cut), F.left(other, cut))


def fingerprint_report(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with each other and with the next text.

    Returns one row per row of ``docs (doc_id, text)``; null texts count as
    empty, null ids come last, equal ids are ordered by text.
    """
    rows, order = with_next_text(docs)
    rows = rows.withColumn("sketch", fingerprint(F.col("text"), k))
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(order)).filter(~F.col("is_visitor"))
    rows = rows.withColumn("edited", edited(F.col("text"), F.coalesce("next_text", F.lit(""))))
    rows = rows.withColumn("edited_sketch", fingerprint(F.col("edited"), k))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("shingles"),
        containment(F.col("sketch"), F.col("edited_sketch"), k).alias("in_edited"),
    )


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal hashes joined by commas."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their estimated resemblance."""
    return fingerprint_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
