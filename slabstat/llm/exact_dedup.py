"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per digest, those already indexed are removed by a
sort-merge anti-join that reads the index bucket by bucket without shuffling
it, and the rest are appended.  The index so grows with the distinct texts ever
seen, while every batch costs one shuffle of its own digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.columns import lower_ascii, text_or_empty
from slabstat.llm.groups import join_groups
from slabstat.store import Store


class DigestIndex:
    """An index of the texts kept so far, in the folder ``path``.

    ``buckets`` is fixed when the folder is first used: about one for every
    100 million distinct texts and core that will read them.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, turns: int = 1) -> DataFrame:
        """Index the new texts of ``docs (doc_id, text)`` and decide for every row whether it stays.

        Rows are indexed in ``turns`` of about equal size, those of the largest
        ids first, so that a failure loses one turn at most.  The answers are
        the same for any number of turns.

        Texts are equal when they are the same after lower-casing A-Z; null
        counts as empty.  Of equal texts new to the index the largest
        ``doc_id`` stays (a null id ranks lowest); of a text already indexed
        only the row that the index names does, so a batch that is added again,
        after a failure for one, gets the same answer.  Returns doc_id, keep_id (the document that stands for the
        text), group_size (rows of ``docs`` with the text), kept, text_sha256.
        Rows that repeat an id and its text share one decision.  An empty table
        gives an empty result; other columns are ignored.
        """
        store = Store.for_run(self.spark, "exact-dedup")
        digest = F.sha2(lower_ascii(text_or_empty()).cast("binary"), 256)
        rows = store.stage("digests", docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")))
        groups = store.stage(
            "groups",
            rows.groupBy("digest", _turn(rows, turns).alias("turn")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n_rows")),
        )
        for turn in range(turns):
            new = groups.filter(F.col("turn") == turn).join(self.read().hint("merge"), "digest", "left_anti")
            new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        sizes = groups.groupBy("digest").agg(F.sum("n_rows").alias("group_size"))
        decided = store.stage("decided", self.read().join(sizes, "digest"))
        return join_groups(rows, decided, "digest", "group_size").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )


def _turn(rows: DataFrame, turns: int) -> Column:
    """The turn of each row, from 0: larger ids come earlier, missing ones last."""
    cuts = rows.approxQuantile("doc_id", [i / turns for i in range(1, turns)], 0.01) if turns > 1 else []
    return sum((F.when(F.col("doc_id") >= cut, 0).otherwise(1) for cut in cuts), F.lit(0))


def deduplicate(docs: DataFrame, turns: int = 1) -> DataFrame:
    """``DigestIndex.add`` with a new index of its own: duplicates within ``docs`` only."""
    spark = docs.sparkSession
    return DigestIndex(spark, Store.for_run(spark, "digest-index").path("index")).add(docs, turns)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text; older ones are held against the index of newer ones."""
    return deduplicate(spark.read.parquet(f"{data_dir}/documents.parquet"), turns=2)
