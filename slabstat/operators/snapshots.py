"""The latest capture of a snapshot table.

"Latest" is table-wide: the rows of the single greatest ``captured_on``, not
each card's newest row.  The date is a scalar subquery, which becomes a
partition filter on a table partitioned by capture date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_capture(fact: DataFrame, date_col: str = "captured_on") -> DataFrame:
    last = fact.agg(F.max(date_col)).scalar()
    return fact.filter(F.col(date_col) == last)


def capture_calendar(fact: DataFrame) -> DataFrame:
    """Distinct capture dates in order, with row counts and whether two or more exist."""
    per_day = fact.groupBy("captured_on").agg(F.count(F.lit(1)).alias("rows"))
    # One row per capture date: a small table.
    every = Window.partitionBy(F.lit(1))
    return per_day.select(
        "captured_on",
        F.row_number().over(Window.orderBy("captured_on")).cast("int").alias("seq_no"),
        "rows",
        (F.count(F.lit(1)).over(every) >= 2).alias("enough"),
    ).orderBy("captured_on")


def approx_cards_per_capture(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards (HyperLogLog++) and exact rows per capture day."""
    return snapshots.groupBy("captured_on").agg(
        F.approx_count_distinct("tcgplayer_id", rsd).cast("double").alias("cards"),
        F.count(F.lit(1)).alias("rows"),
    )


def grade_price_quantiles(snapshots: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of priced grades on the latest capture."""
    priced = latest_capture(snapshots).filter(F.col("median_usd").isNotNull())
    q = F.percentile_approx(F.col("median_usd").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "grade", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
