"""Ranks over a whole result without funnelling it through one task.

A window ordered over the entire table runs in a single task.  ``rank_all``
instead range-partitions and sorts the rows, checkpoints them (so partition
boundaries stay fixed), counts rows per partition (a table of one row per
partition), and adds each partition's offset to the position of the row
within its partition.  ``top_k`` handles the common bounded case: Spark
plans ``orderBy(...).limit(k)`` as a per-partition top-k merge, after which a
window over k rows is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.store import shared_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in that order."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number every row from 1 by ``order`` (which must be a total order)."""
    spark = df.sparkSession
    shared_root(spark)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded table, safe to broadcast.
    ranked = ids.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + local + 1).cast("int"))
    return ranked.drop("_pid", "_mid", "_offset")
