"""Graded-card market jobs: today's prices, screens, ladders and weekly changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import graded as g
from slabstat.operators import history as h
from slabstat.operators import snapshots as snap
from slabstat.operators.flatten import grade_prices
from slabstat.sources import landing
from slabstat.sources.tables import Tables

AS_OF = "2025-06-30"


def _fx(t: Tables) -> DataFrame:
    return landing.fx_rates(t.responses)


def latest_grade_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded snapshot rows of the table-wide latest capture date."""
    return snap.latest_capture(Tables(spark, data_dir).grade_snapshots)


def latest_graded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced grades of every card on the latest capture, with name and set."""
    t = Tables(spark, data_dir)
    return g.latest_graded_prices(t.grade_snapshots, t.graded_cards)


def grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, score and display label of every stored grade key."""
    return g.grade_labels(Tables(spark, data_dir).grade_snapshots)


def grade_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and their scores among today's priced grades, for the budget screen."""
    t = Tables(spark, data_dir)
    return g.grade_facets(t.grade_snapshots, t.graded_cards)


def budget_screen(
    spark: SparkSession, data_dir: str, company: str = "PSA", score: str = "10", lo: float = 1, hi: float = 100
) -> DataFrame:
    """Cards of one company and score priced within a budget today, best sellers first."""
    t = Tables(spark, data_dir)
    return g.budget_screen(t.grade_snapshots, t.graded_cards, company, score, lo, hi)


def budget_screen_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default budget screen with medians shown in USD, MXN and JPY."""
    t = Tables(spark, data_dir)
    rows = g.budget_screen(t.grade_snapshots, t.graded_cards)
    return g.with_price_text(rows, _fx(t), {"price_text": "median_usd"})


def buy_candidates(spark: SparkSession, data_dir: str, lo: float = 1, hi: float = 100, k: int = 45) -> DataFrame:
    """Best-selling PSA 9, PSA 10 and CGC 10 cards in a price band on the latest capture."""
    t = Tables(spark, data_dir)
    return g.buy_candidates(t.grade_snapshots, t.graded_cards, lo, hi, k)


def target_buy_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target purchase range (85 to 90 percent of the median) of each buy candidate."""
    return g.target_buy_band(buy_candidates(spark, data_dir))


def candidate_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buy candidates as one text block, one line per card in rank order."""
    return g.candidate_digest(buy_candidates(spark, data_dir))


def buy_advice_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy candidates with grade label, prices in three currencies and target range."""
    t = Tables(spark, data_dir)
    cands = g.buy_candidates(t.grade_snapshots, t.graded_cards)
    band = g.target_buy_band(cands).select("rank", "buy_low", "buy_high")
    rows = g.with_grade_labels(cands).join(band, "rank")
    rows = g.with_price_text(rows, _fx(t), {"price_text": "median_usd"})
    return rows.select(
        "rank", "tcgplayer_id", "name", "set_name", "grade", "label", "median_usd", "sales_count",
        "price_text", "buy_low", "buy_high",
    )


def grade_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSA 10/9/8 prices, sales and PSA 9 to 10 premium per card on the latest capture."""
    t = Tables(spark, data_dir)
    return g.grade_ladder(t.grade_snapshots, t.graded_cards)


def featured_grade_ladder(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The best-selling grade-ladder rows with prices in three currencies."""
    t = Tables(spark, data_dir)
    return g.featured_grade_ladder(t.grade_snapshots, t.graded_cards, _fx(t), k)


def sales_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest sales count per card name on the latest capture."""
    t = Tables(spark, data_dir)
    return g.sales_by_name(t.grade_snapshots, t.graded_cards)


def multi_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's graded prices in USD, MXN and JPY with a display text."""
    t = Tables(spark, data_dir)
    return g.multi_currency(g.latest_graded_prices(t.grade_snapshots, t.graded_cards), _fx(t))


def weekly_price_change(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback: int = 8) -> DataFrame:
    """Per card and grade: latest priced median against the earliest one of the last eight days."""
    t = Tables(spark, data_dir)
    return g.weekly_price_change(t.grade_snapshots, t.graded_cards, as_of, lookback)


def weekly_drops(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    company: str | None = None,
    score: str | None = None,
    lo: float = 0,
    hi: float = 1000,
    k: int = 30,
) -> DataFrame:
    """Steepest weekly drops, optionally for one company and score and a price band."""
    changes = weekly_price_change(spark, data_dir, as_of)
    return g.weekly_drops(changes, company, score, lo, hi, k)


def weekly_drops_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly drop list with prices in three currencies."""
    t = Tables(spark, data_dir)
    drops = weekly_drops(spark, data_dir)
    return g.with_price_text(drops, _fx(t), {"now_text": "now_usd", "before_text": "before_usd"})


def top_sellers(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Cards with the highest sales count on the latest capture."""
    t = Tables(spark, data_dir)
    return g.top_sellers(t.grade_snapshots, t.graded_cards, k)


def capture_calendar(spark: SparkSession, data_dir: str, fact: str = "variant_snapshots") -> DataFrame:
    """Distinct capture dates of a snapshot table, with row counts."""
    if fact not in ("variant_snapshots", "grade_snapshots"):
        raise ValueError("fact must be variant_snapshots or grade_snapshots")
    return snap.capture_calendar(getattr(Tables(spark, data_dir), fact))


def approx_cards_per_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct graded cards per capture day, for monitoring."""
    return snap.approx_cards_per_capture(Tables(spark, data_dir).grade_snapshots)


def grade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per grade today."""
    return snap.grade_price_quantiles(Tables(spark, data_dir).grade_snapshots)


def cards_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded cards with at least one snapshot, labelled by name and set."""
    t = Tables(spark, data_dir)
    return h.cards_with_history(t.graded_cards, t.grade_snapshots)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: priced days, grades, default chart grades, chartability."""
    return h.history_coverage(Tables(spark, data_dir).grade_snapshots)


def price_history_pivot(spark: SparkSession, data_dir: str, card: str | None = None) -> DataFrame:
    """One card's priced history as a date by grade table."""
    t = Tables(spark, data_dir)
    snaps = t.grade_snapshots
    chosen = h.most_captured_card(snaps) if card is None else spark.createDataFrame([(card,)], "tcgplayer_id string")
    return h.price_history_pivot(snaps, chosen)


def card_history_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and date by default-grade prices of the card with the most history."""
    t = Tables(spark, data_dir)
    return h.card_history_chart(t.graded_cards, t.grade_snapshots)


def card_grade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of each searched card with prices in three currencies, dearest first."""
    t = Tables(spark, data_dir)
    hits = landing.lookup_results(t.responses, feeds=("search",), as_text=False)
    return g.card_grade_table(grade_prices(hits), _fx(t))

