"""Jobs on watched cards, unanswered requests and suspect prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import watched as w
from slabstat.sources.tables import Tables

AS_OF = "2025-06-30"


def watchlist_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Latest price, sales and weekly price change of every grade of each actively watched card."""
    t = Tables(spark, data_dir)
    return w.watchlist_report(t.watch_cards, t.responses, t.grade_snapshots, t.graded_cards, as_of)


def unwatched_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that users search for but nobody watches, most searched first."""
    t = Tables(spark, data_dir)
    return w.unwatched_searches(t.responses, t.watch_cards, t.graded_cards)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still without an answer, for the next crawl to repeat."""
    return w.refetch_list(Tables(spark, data_dir).responses)


def suspect_prices(spark: SparkSession, data_dir: str, days: int = 30, factor: int = 3) -> DataFrame:
    """Stored graded prices far off the card's usual level."""
    return w.suspect_prices(Tables(spark, data_dir).grade_snapshots, days, factor)
