"""Raw-card jobs: latest variant prices, most valuable cards, windowed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import graded as g
from slabstat.operators import raw as r
from slabstat.operators import snapshots as snap
from slabstat.sources import landing
from slabstat.sources.tables import Tables

AS_OF = "2025-06-30"


def latest_variant_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant price rows of the table-wide latest capture date."""
    return snap.latest_capture(Tables(spark, data_dir).variant_snapshots)


def best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw card's most valuable variant on the latest capture."""
    t = Tables(spark, data_dir)
    return r.best_variant(t.variant_snapshots, t.catalog_cards)


def most_valuable(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """The most valuable raw cards today."""
    return r.most_valuable(best_variant(spark, data_dir), k)


def most_valuable_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most valuable raw cards with prices in three currencies."""
    t = Tables(spark, data_dir)
    rows = g.with_price_text(most_valuable(spark, data_dir), landing.fx_rates(t.responses), {"price_text": "market_usd"})
    return rows.select("rank", "card_id", "variant", "market_usd", "name", "set_name", "price_text")


def window_price_change(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 30, variant: str = "holofoil"
) -> DataFrame:
    """Per raw card: percent change of one variant's price over a trailing window."""
    t = Tables(spark, data_dir)
    return r.window_price_change(t.variant_snapshots, t.catalog_cards, as_of, days, variant)


def gainers_losers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Biggest risers and fallers of the windowed raw-card price change."""
    return r.gainers_losers(window_price_change(spark, data_dir), k)
