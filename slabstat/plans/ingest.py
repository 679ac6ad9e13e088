"""Ingest and upsert jobs: landed responses merged into the stored tables.

Every job starts a fresh store folder under the shared checkpoint directory,
takes the given stored tables as the current state, writes the merged tables
there and returns the merged table.  Dimensions get a new version folder;
snapshot tables rewrite only the capture dates the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import crawls
from slabstat.operators import demand as d
from slabstat.operators import graded as g
from slabstat.operators import ingest as ing
from slabstat.operators import report as rep
from slabstat.operators.flatten import catalog_card_rows, variant_prices
from slabstat.plans.landing import graded_records
from slabstat.sources import landing
from slabstat.sources.tables import SCHEMAS, Tables
from slabstat.sources.watchlists import active
from slabstat.store import Store


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def merge_dimension(store: Store, table: str, seed: DataFrame, rows: DataFrame, upsert: Callable) -> DataFrame:
    current = store.read_dimension(table)
    if current is None:
        current = seed
    return store.write_dimension(table, upsert(current, rows).select(*_columns(table)))


def merge_snapshots(store: Store, table: str, base: DataFrame, rows: DataFrame, upsert: Callable) -> DataFrame:
    """Merge rows into a snapshot table whose untouched dates stay in ``base``."""
    base = base.select(*_columns(table))
    current = store.read_snapshots(table, base)
    # Staged once: both the touched-date list and the merge read the batch.
    rows = store.stage(f"{table}-batch", rows)
    rewritten, _ = upsert(current, rows)
    return store.rewrite_dates(table, rewritten.select(*_columns(table)), base)


# ---------------------------------------------------------------------------
# Upserts of one table from all landed responses
# ---------------------------------------------------------------------------


def upsert_catalog_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog cards of all landed pages merged into the raw-card dimension."""
    t = Tables(spark, data_dir)
    rows = catalog_card_rows(landing.catalog_pages(t.responses, as_text=False))
    return merge_dimension(Store.for_run(spark, "catalog"), "catalog_cards", t.catalog_cards, rows, ing.upsert_catalog_cards)


def graded_batch(responses: DataFrame) -> DataFrame:
    """Graded-card rows of set pages, first watch hits, search hits and enriched movers."""
    records = graded_records(responses, feeds=("watch", "search"), distinct=False)
    records = records.filter((F.col("feed") != "watch") | (F.col("hit") == 0))
    rows, _ = ing.graded_rows(records)
    movers, _ = ing.mover_rows(ing.mover_records(responses))
    return rows.drop("feed").unionByName(movers)


def upsert_graded_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded-card rows of all four feeds merged into the graded dimension."""
    t = Tables(spark, data_dir)
    rows = graded_batch(t.responses)
    return merge_dimension(Store.for_run(spark, "graded"), "graded_cards", t.graded_cards, rows, ing.upsert_graded_cards)


def upsert_variant_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant prices of all landed pages merged into the daily snapshots."""
    t = Tables(spark, data_dir)
    rows = variant_prices(landing.catalog_pages(t.responses, as_text=False))
    store = Store.for_run(spark, "variants")
    return merge_snapshots(store, "variant_snapshots", t.variant_snapshots, rows, ing.upsert_variant_snapshots)


def upsert_grade_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade prices of all graded feeds merged into the daily snapshots."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "grades")
    _, rows = ing.graded_rows(graded_records(t.responses, distinct=False))
    return merge_snapshots(store, "grade_snapshots", t.grade_snapshots, rows, ing.upsert_grade_snapshots)


def upsert_term_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-term interest series merged into the term-interest table."""
    t = Tables(spark, data_dir)
    points = landing.interest_long(t.responses, distinct=False)
    single = landing.landed(t.responses, "interest").filter(~F.col("request_key").contains(",")).select("seq")
    points = points.join(single.distinct(), "seq", "left_semi")
    store = Store.for_run(spark, "terms")
    return merge_dimension(store, "term_interest", t.term_interest, points, ing.upsert_term_interest)


def upsert_card_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest points of planned terms merged into the card-interest table."""
    t = Tables(spark, data_dir)
    plan = d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards))
    rows = d.interest_by_card(landing.interest_long(t.responses, distinct=False), plan)
    store = Store.for_run(spark, "card-interest")
    return merge_snapshots(store, "card_interest", t.card_interest, rows, ing.upsert_card_interest)


# ---------------------------------------------------------------------------
# Ingest jobs (one per fetch job of the data pipeline)
# ---------------------------------------------------------------------------


def ingest_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily raw-card crawl of the active watched sets."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "catalog-crawl")
    pages = store.stage("catalog_page_cards", ing.catalog_batch(t.responses, t.watch_sets))
    cards, prices = ing.catalog_rows(pages)
    merge_dimension(store, "catalog_cards", t.catalog_cards, cards, ing.upsert_catalog_cards)
    out = merge_snapshots(store, "variant_snapshots", t.variant_snapshots, prices, ing.upsert_variant_snapshots)
    store.write_report(crawls.catalog_crawl_report(t.responses, t.watch_sets, pages))
    return out


def _graded_ingest(
    spark: SparkSession, t: Tables, name: str, records: DataFrame, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage the feed's records once, merge cards and grades, and report from the staged records."""
    store = Store.for_run(spark, name)
    staged = store.stage("records", records)
    cards, grades = ing.graded_rows(staged)
    merge_dimension(store, "graded_cards", t.graded_cards, cards, ing.upsert_graded_cards)
    out = merge_snapshots(store, "grade_snapshots", t.grade_snapshots, grades, ing.upsert_grade_snapshots)
    store.write_report(report(staged))
    return out


def ingest_set_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set crawl: graded cards and per-grade snapshots from set pages."""
    t = Tables(spark, data_dir)
    records = ing.set_records(t.responses)
    return _graded_ingest(spark, t, "set-crawl", records, lambda staged: rep.set_report(t.responses, staged))


def ingest_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist ingest: first lookup hit of each active watched card."""
    t = Tables(spark, data_dir)
    records = ing.watch_records(t.responses, t.watch_cards)
    return _graded_ingest(
        spark, t, "watchlist", records, lambda staged: rep.watch_report(t.responses, t.watch_cards, staged)
    )


def ingest_dashboard_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of landed dashboard searches stored as cards and snapshots."""
    t = Tables(spark, data_dir)
    records = ing.search_records(t.responses)
    return _graded_ingest(spark, t, "searches", records, lambda staged: rep.search_report(t.responses, staged))


def ingest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-mover ingest: unique movers enriched by their detail lookups."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "movers")
    enriched = store.stage("enriched_movers", ing.mover_records(t.responses))
    cards, grades = ing.mover_rows(enriched)
    merge_dimension(store, "graded_cards", t.graded_cards, cards, ing.upsert_graded_cards)
    out = merge_snapshots(store, "grade_snapshots", t.grade_snapshots, grades, ing.upsert_grade_snapshots)
    store.write_report(rep.mover_report(t.responses, enriched))
    return out


def term_points(responses: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Interest points of requests for exactly one active watched term."""
    terms = active(watch_terms).select(F.col("term").alias("request_key")).distinct()
    wanted = landing.landed(responses, "interest").join(terms, "request_key", "left_semi")
    return landing.interest_long(wanted, distinct=False)


def ingest_term_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed interest series of active watched terms stored per term and date."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "term-interest")
    points = store.stage("points", term_points(t.responses, t.watch_terms))
    out = merge_dimension(store, "term_interest", t.term_interest, points, ing.upsert_term_interest)
    store.write_report(rep.term_report(t.responses, t.watch_terms))
    return out


def card_interest_rows(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Card-interest rows of requests whose terms all belong to the plan."""
    return d.interest_by_card(landing.interest_long(crawls.planned_requests(responses, plan), distinct=False), plan)


def ingest_card_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed interest of the top sellers' terms stored as one full series per capture day."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "card-interest")
    plan = store.stage("plan", d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards)))
    rows = card_interest_rows(t.responses, plan)
    out = merge_snapshots(store, "card_interest", t.card_interest, rows, ing.upsert_card_interest)
    store.write_report(crawls.interest_run_report(t.responses, plan))
    return out


def demand_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed interest for the top sellers' terms, then rank cards by interest."""
    t = Tables(spark, data_dir)
    interest = ingest_card_interest(spark, data_dir)
    return d.demand_ranking(d.mean_interest(interest), g.sales_by_name(t.grade_snapshots, t.graded_cards))


def ingest_graded_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four graded ingests applied to all responses at once: highest seq wins per key."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "graded-feeds")
    cards, grades = ing.graded_feed_rows(t.responses, t.watch_cards, stage=store.stage)
    merge_dimension(store, "graded_cards", t.graded_cards, cards, ing.upsert_graded_cards)
    return merge_snapshots(store, "grade_snapshots", t.grade_snapshots, grades, ing.upsert_grade_snapshots)


def rebuild_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the graded dimension rebuilt from the whole landing history in seq order."""
    t = Tables(spark, data_dir)
    store = Store.for_run(spark, "rebuild")
    cards, _ = ing.graded_feed_rows(t.responses, t.watch_cards, stage=store.stage)
    return store.write_dimension("graded_cards", ing.rebuild_graded_cards(cards))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and run: items, stored, failed, with grades, bad cards and responses, run failure."""
    t = Tables(spark, data_dir)
    plan = d.search_term_plan(g.top_sellers(t.grade_snapshots, t.graded_cards))
    return rep.run_report(t.responses, t.watch_sets, t.watch_cards, t.watch_terms, plan)
