"""Demand jobs: search terms of best sellers and interest set against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import demand as d
from slabstat.operators import graded as g
from slabstat.operators import snapshots as snap
from slabstat.sources import landing
from slabstat.sources.tables import Tables


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short web-search term for every graded card name."""
    return d.search_terms(Tables(spark, data_dir).graded_cards)


def search_term_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-interest request plan for the top sellers' terms, in batches of five."""
    t = Tables(spark, data_dir)
    return d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards))


def planned_interest(t: Tables) -> DataFrame:
    """Card-interest rows for the top sellers' terms from landed interest responses."""
    plan = d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards))
    return d.interest_by_card(landing.interest_long(t.responses, distinct=False), plan)


def interest_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed interest points attached to the planned terms' cards."""
    return planned_interest(Tables(spark, data_dir))


def latest_interest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-interest rows of the table-wide latest capture date."""
    return snap.latest_capture(Tables(spark, data_dir).card_interest)


def mean_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean search interest per card name on the latest interest capture."""
    return d.mean_interest(Tables(spark, data_dir).card_interest)


def demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards ranked by search interest, beside their sales count."""
    t = Tables(spark, data_dir)
    return d.demand_ranking(d.mean_interest(t.card_interest), g.sales_by_name(t.grade_snapshots, t.graded_cards))


def selected_interest_series(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Latest-capture interest points of up to five chosen cards."""
    return d.selected_interest_series(Tables(spark, data_dir).card_interest, names)


def interest_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen cards' interest as a date by card-name table, in long form."""
    return d.interest_pivot(d.selected_interest_series(Tables(spark, data_dir).card_interest))
