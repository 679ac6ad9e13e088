"""Watchlists: which sets, cards and search terms the ingest jobs fetch.

A row is active only when ``active`` is exactly true (null counts as
inactive).  Values are used as stored: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active(watch: DataFrame) -> DataFrame:
    return watch.filter(F.col("active") == F.lit(True))


def active_watch_sets(watch_sets: DataFrame) -> DataFrame:
    return active(watch_sets).select("id", "set_id", "label").orderBy("id")


def active_watch_terms(watch_terms: DataFrame) -> DataFrame:
    return active(watch_terms).select("id", "term", "label").orderBy("id")


def watch_lookup_keys(watch_cards: DataFrame) -> DataFrame:
    """Lookup key of every active watched card: its id when non-empty, else its search name."""
    key = F.when(F.coalesce(F.col("tcgplayer_id"), F.lit("")) != "", F.col("tcgplayer_id")).otherwise(
        F.col("search_name")
    )
    return active(watch_cards).select("id", key.alias("lookup_key"), "label").orderBy("id")
