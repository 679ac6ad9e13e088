"""From raw documents to token ids for training, in stages that each write their result.

A stage takes the session, the documents that the stage before it kept, and the
folder of the source tables.  All but the last return the columns of the
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm import exact_dedup, jaccard_join, mixing, piece_tokens, quality
from slabstat.llm.groups import sent_if_small
from slabstat.store import Store


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like prose.  Null and empty texts do not; long texts are read whole."""
    return quality.keep_prose(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of all with the same text: that of the largest doc_id, where a missing one ranks lowest.

    Rows are decided one by one, so rows that share an id, or have none, stay
    for as long as their texts differ.
    """
    rows, row = _numbered(docs)
    return _without(rows, exact_dedup.deduplicate(_by_number(rows, row)).filter("NOT kept"), row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group whose five-word shingles agree by four fifths: that of the smallest doc_id.

    Rows are decided one by one, as in ``drop_copies``.  Texts without words have no near copies.
    """
    rows, row = _numbered(docs)
    return _without(rows, jaccard_join.near_duplicates(_by_number(rows, row)).filter("doc_id != component_id"), row)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows as often as the target weights of their sources ask for, each decided by itself.

    Texts without words, null ones too, have nothing to supply and are left out.
    """
    rows, row = _numbered(docs)
    copies = mixing.mix(_by_number(rows, row)).filter("copies > 0")
    repeats = copies.select(F.col("doc_id").alias(row), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias(f"{row}_copy"))
    return rows.join(sent_if_small(repeats), row).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, by the model in the folder TOKENIZER_DIR.  Null and empty texts have none."""
    return piece_tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, in the order of doc_id, and the name of its column, which is a new one.

    That is the doc_id itself where every row has another one.  Otherwise the
    rows are sorted, numbered and written, so that each keeps its number
    however often they are read.  Rows of one id are spread over the tasks.
    """
    row = "_row"
    while any(name.lower().startswith(row) for name in docs.columns):
        row = f"_{row}"
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    in_order = docs.withColumn(row, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_first(), row)
    store = Store.for_run(docs.sparkSession, "corpus-rows")
    return store.stage("rows", in_order.withColumn(row, F.monotonically_increasing_id())), row


def _by_number(rows: DataFrame, row: str) -> DataFrame:
    return rows.withColumn("doc_id", F.col(row)).drop(row)


def _without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    return rows.join(sent_if_small(dropped.select(F.col("doc_id").alias(row))), row, "left_anti").drop(row)


STAGES = [
    ("drop_junk", drop_junk),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    store = Store.for_run(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.stage(name, stage(spark, docs, data_dir))
    return docs
