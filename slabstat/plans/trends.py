"""Jobs on developments over time and on how fetch runs went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import crawls
from slabstat.operators import demand as d
from slabstat.operators import graded as g
from slabstat.operators import ingest as ing
from slabstat.operators import trends as tr
from slabstat.operators.flatten import graded_card_rows
from slabstat.operators.upsert import reduce_batch
from slabstat.plans.landing import graded_records
from slabstat.sources.landing import utc_date
from slabstat.sources.tables import Tables
from slabstat.store import Store

AS_OF = "2025-06-30"


def grade_premium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSA 9 to PSA 10 premium per card and capture day."""
    t = Tables(spark, data_dir)
    return tr.grade_premium_history(t.grade_snapshots, t.graded_cards)


def set_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median market price of each set's raw cards."""
    t = Tables(spark, data_dir)
    return tr.set_price_index(t.variant_snapshots, t.catalog_cards)


def sales_growth(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 14) -> DataFrame:
    """Graded cards ranked by how much their sales grew in the last two weeks."""
    t = Tables(spark, data_dir)
    return tr.sales_growth(t.grade_snapshots, t.graded_cards, as_of, days)


def interest_price_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of weekly search interest with the PSA 10 price zero to four weeks later."""
    t = Tables(spark, data_dir)
    return tr.interest_price_lead(t.card_interest, t.grade_snapshots)


def term_interest_change(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 28) -> DataFrame:
    """Watched search terms gaining or losing interest over four weeks."""
    return tr.term_interest_change(Tables(spark, data_dir).term_interest, as_of, days)


def raw_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: daily market price of each ungraded card from all landed responses, written by date."""
    responses = Tables(spark, data_dir).responses
    records = graded_records(responses, feeds=("watch", "search"), distinct=False)
    rows = graded_card_rows(records.filter((F.col("feed") != "watch") | (F.col("hit") == 0)))
    movers, _ = ing.mover_rows(ing.mover_records(responses))
    columns = ["seq", "hit", "tcgplayer_id", utc_date(F.col("last_seen")).alias("captured_on"), "market_usd", "feed"]
    prices = rows.select(*columns).unionByName(movers.withColumn("feed", F.lit("mover_detail")).select(*columns))
    per_day = reduce_batch(prices.filter(F.col("market_usd").isNotNull()), ["tcgplayer_id", "captured_on"], ["seq", "hit"])
    history = per_day.select("tcgplayer_id", "captured_on", "market_usd", "feed")
    return Store.for_run(spark, "raw-prices").rewrite_dates("raw_price_history", history).select(*history.columns)


def catalog_crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog run and watched set: what was stored, skipped and bad, and whether it was read to its end."""
    t = Tables(spark, data_dir)
    return crawls.catalog_crawl_report(t.responses, t.watch_sets)


def card_interest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search-interest run for best-selling cards: terms with data, failed batches, run failure."""
    t = Tables(spark, data_dir)
    plan = d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards))
    return crawls.interest_run_report(t.responses, plan)
