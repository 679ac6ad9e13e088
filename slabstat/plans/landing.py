"""Jobs over the landed responses: paged fetches, lookups, flattening, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import flatten as fl
from slabstat.sources import landing
from slabstat.sources import watchlists as wl
from slabstat.sources.tables import Tables
from slabstat.store import Store


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of the used pages of numbered catalog fetches."""
    return landing.catalog_pages(Tables(spark, data_dir).responses)


def set_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded cards of the used offset pages of set crawls."""
    return landing.set_pages(Tables(spark, data_dir).responses)


def lookup_results(spark: SparkSession, data_dir: str, first_only: bool = False) -> DataFrame:
    """Card records of lookup responses (list, single object or null data)."""
    return landing.lookup_results(Tables(spark, data_dir).responses, first_only=first_only)


def mover_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the market-mover category lists with rank and position."""
    return landing.mover_lists(Tables(spark, data_dir).responses)


def interest_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed wide interest series as one row per term and date."""
    return landing.interest_long(Tables(spark, data_dir).responses)


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD to MXN and JPY from the latest exchange-rate response, with defaults."""
    return landing.fx_rates(Tables(spark, data_dir).responses)


def active_watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched sets to crawl, in id order."""
    return wl.active_watch_sets(Tables(spark, data_dir).watch_sets)


def active_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched search terms to fetch, in id order."""
    return wl.active_watch_terms(Tables(spark, data_dir).watch_terms)


def watch_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup key of every active watched card."""
    return wl.watch_lookup_keys(Tables(spark, data_dir).watch_cards)


def catalog_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog card records flattened into card-dimension rows."""
    pages = landing.catalog_pages(Tables(spark, data_dir).responses, as_text=False)
    return fl.catalog_card_rows(pages)


def variant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned price row per variant entry of each catalog card."""
    pages = landing.catalog_pages(Tables(spark, data_dir).responses, as_text=False)
    return fl.variant_prices(pages)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw catalog price value with its two-decimal amount."""
    responses = landing.with_prices_as_text(Tables(spark, data_dir).responses)
    return fl.clean_prices(landing.catalog_pages(responses, as_text=False))


def graded_records(
    responses: DataFrame, feeds: Sequence[str] = landing.LOOKUP_FEEDS, distinct: bool = True
) -> DataFrame:
    """Graded card records of lookups (all hits) and used set pages.

    Without ``distinct`` a response landed twice gives its records twice, which
    spares shuffling bodies where the next step keeps one row per key.
    """
    lookups = landing.lookup_results(responses, feeds=feeds, as_text=False, distinct=distinct)
    lookups = lookups.select("seq", "feed", "hit", "fetched_at", "card")
    sets = landing.set_pages(responses, as_text=False).select(
        "seq", F.lit("sets").alias("feed"), F.col("pos").alias("hit"), "fetched_at", "card"
    )
    return lookups.unionByName(sets)


def graded_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded card records of any feed mapped to graded-card rows."""
    return fl.graded_card_rows(graded_records(Tables(spark, data_dir).responses))


def grade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per grade entry of each graded card's sales-by-grade map."""
    return fl.grade_prices(graded_records(Tables(spark, data_dir).responses))


def unique_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-preserving distinct union of each run's mover lists."""
    return fl.unique_movers(landing.mover_lists(Tables(spark, data_dir).responses))


def mover_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique movers joined to their first detail record."""
    responses = Tables(spark, data_dir).responses
    movers = fl.unique_movers(landing.mover_lists(responses))
    details = landing.lookup_results(responses, feeds=("mover_detail",), first_only=True, as_text=False)
    return fl.mover_enrichment(movers, details.select("seq", "run_id", "request_key", "fetched_at", "card")).select(
        "run_id", "tcgplayer_id", "name", "set_name", "number", "rarity", "image_url", "market_usd", "detail_seq"
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per landed response; bad ones are written to a quarantine table.

    Verdicts are computed once and staged; the quarantine is cut from the
    staged table and the staged table is returned.
    """
    store = Store.for_run(spark, "validation")
    verdicts = store.stage("verdicts", landing.response_validation(Tables(spark, data_dir).responses))
    verdicts.filter(F.col("verdict") != "ok").write.parquet(store.path("quarantine"))
    return verdicts


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that landed after later fetches, with how far behind they were."""
    return landing.landing_lag(Tables(spark, data_dir).responses)
