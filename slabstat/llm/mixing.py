"""Mixing sources to target weights by repeating or leaving out whole documents.

A source that is to supply r times its words takes every document floor(r)
times, and one more copy of some.  Which ones is settled by pivotal rounding:
two documents with fractional chances meet, words move at random from one to the
other until one of them is decided, and the other goes on.  The total of the
words never changes, so a source misses its target by half a document at most: the
last one goes the way that is nearer.
Groups of bounded size are rounded in parallel; what each leaves undecided meets
in the next level of the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.llm.columns import text_or_empty, words
from slabstat.store import Store

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Documents that meet in one group of the rounding tree, on average at most.
GROUP_SIZE = 500


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words that each source is to supply: source, source_size, target.

    Sources in order of their names, null last, have the given weights in turn
    and share as many words as there are.  No target exceeds ``max_repeats``
    times the source's size; what is above is shared out among the others by
    weight, again and again.  That settles where every source below its limit
    has the same target per weight, so the sources are ordered by limit per
    weight and the level is found from running totals.  There is one row per
    source here, no matter how many documents there are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everyone = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("share", left_words / left_weight)
    # The first source whose limit is not reached sets the level for all after it.
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(everyone)
    target = F.least(F.col("limit"), F.coalesce(level["share"] * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target"))


def _meet(acc: Column, doc: Column, seed: int) -> Column:
    """One meeting of the pivotal rounding: the open document of ``acc`` and the next one."""
    a, b = acc["open"], doc
    up = F.least((1 - a["chance"]) * a["size"], b["chance"] * b["size"])
    down = F.least(a["chance"] * a["size"], (1 - b["chance"]) * b["size"])
    draw = F.pmod(F.xxhash64(F.lit(seed), a["doc_id"], b["doc_id"], a["size"], b["size"]), F.lit(1 << 52)) / float(1 << 52)
    raise_a = draw * (up + down) < down
    moved = F.when(raise_a, up).otherwise(-down)
    a_after = a["chance"] + moved / a["size"]
    b_after = b["chance"] - moved / b["size"]
    # Which of the two is decided follows from the limit that was reached, not from rounded numbers.
    a_decided = F.when(raise_a, (1 - a["chance"]) * a["size"] <= b["chance"] * b["size"]).otherwise(
        a["chance"] * a["size"] <= (1 - b["chance"]) * b["size"]
    )
    decided_a = _unit(a, F.when(raise_a, 1.0).otherwise(0.0))
    decided_b = _unit(b, F.when(raise_a, 0.0).otherwise(1.0))
    return F.struct(
        F.when(a_decided, _unit(b, b_after)).otherwise(_unit(a, a_after)).alias("open"),
        F.array_append(acc["decided"], F.when(a_decided, decided_a).otherwise(decided_b)).alias("decided"),
    )


def _unit(doc: Column, chance: Column) -> Column:
    within = F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance))
    return F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), within.alias("chance"))


def _round_group(units: Column, seed: int) -> Column:
    """Let the documents of a group meet one after the other: those decided, and the one left open."""
    start = F.struct(F.get(units, F.lit(0)).alias("open"), F.filter(units, lambda _: F.lit(False)).alias("decided"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, lambda acc, doc: _meet(acc, doc, seed))


def _one_by_one(sizes: DataFrame) -> DataFrame:
    """The rows of ``sizes`` with a number that tells equal ones apart, whatever the order in which they are read."""
    block = 10_000  # bounds the lists that are written out, however often a row is repeated
    counted = sizes.groupBy("source", "doc_id", "size").agg((F.count("*") - 1).alias("last"))
    blocks = counted.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"), F.lit(block).cast("long"))))
    turns = F.sequence(F.col("from"), F.least(F.col("last"), F.col("from") + (block - 1)))
    return blocks.select("source", "doc_id", "size", F.explode(turns).alias("turn"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often every document of ``docs (doc_id, text, source)`` is taken.

    A document's size is its number of words; null texts have none and are
    never taken.  Returns doc_id, size, source_size, target (of the source),
    taken (words, repeats counted) and copies.  The same rows and seed give the
    same mix, whatever their order.  Rows that repeat an id count as documents
    of their own.  An empty table gives an empty result.
    """
    store = Store.for_run(docs.sparkSession, "mixing")
    sizes = store.stage(
        "sizes",
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.size(words(text_or_empty())).cast("long").alias("size"),
        ),
    )
    targets = store.stage("targets", source_targets(sizes, weights, max_repeats))
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = targets.select(F.col("source").alias("of_source"), repeats.alias("repeats"))

    # Level 0 has every document with words, grouped within its source.
    n_docs = sizes.count()
    groups = max(1, n_docs // GROUP_SIZE)
    unit = F.struct("size", "doc_id")
    open_units = (
        _one_by_one(sizes.filter(F.col("size") > 0))
        .groupBy("source", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size", "turn"), F.lit(groups)).alias("group"))
        .agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
        .join(shares, F.col("source").eqNullSafe(F.col("of_source")))
        .select("source", "group", F.transform("units", lambda u: _unit(u, F.col("repeats") - F.floor("repeats"))).alias("units"))
    )
    decided = []
    while True:
        level = store.stage("level", open_units.select("source", "group", _round_group(F.col("units"), seed).alias("result")))
        decided.append(level.select("source", F.explode("result.decided").alias("unit")))
        left = level.select("source", "group", F.col("result.open").alias("unit"))
        if groups == 1:
            break
        groups = max(1, groups // GROUP_SIZE)
        open_units = left.groupBy("source", F.pmod("group", F.lit(groups)).alias("group")).agg(
            F.sort_array(F.collect_list("unit"), asc=False).alias("units")
        )
    last = left.select("source", _unit(F.col("unit"), F.when(F.col("unit.chance") >= 0.5, 1.0).otherwise(0.0)).alias("unit"))
    for part in decided:
        last = last.unionByName(part)
    extra = last.select("source", "unit.doc_id", "unit.size", F.col("unit.chance").cast("long").alias("extra"))
    wordless = sizes.filter(F.col("size") == 0).select("source", "doc_id", "size", F.lit(0).cast("long").alias("extra"))
    # One row per source: small beside the documents, and joined by whatever way its size allows.
    rows = extra.unionByName(wordless).alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    copies = F.when(F.col("d.size") > 0, F.floor(repeats).cast("long") + F.col("extra")).otherwise(F.lit(0).cast("long"))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target weight."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
