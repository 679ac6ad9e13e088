"""Ingest pipelines: landed responses to stored-table batches and merges.

Each ``*_batch`` function turns landed responses into rows for the stored
tables; each ``upsert_*`` function merges such a batch into the current
table with the conflict rules of that table.  Writing is left to the caller
(see ``slabstat.plans.ingest``), so these stay pure DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.operators.flatten import (
    catalog_card_rows,
    grade_prices,
    graded_card_rows,
    mover_enrichment,
    unique_movers,
    variant_prices,
)
from slabstat.operators.upsert import merge, merge_partitions, reduce_batch
from slabstat.sources import landing
from slabstat.sources.tables import KEYS
from slabstat.sources.watchlists import active, watch_lookup_keys

CATALOG_UPDATED = ["name", "rarity", "tcgplayer_url", "last_seen"]
CATALOG_KEPT = ["set_name", "set_id", "number", "image_small", "release_date"]
GRADED_UPDATED = ["name", "set_name", "rarity", "image_url", "market_usd", "last_seen"]
VARIANT_PRICES = ["market_usd", "low_usd", "mid_usd", "high_usd"]
GRADE_MEASURES = ["median_usd", "average_usd", "sales_count"]
GRADED_COLUMNS = ["tcgplayer_id", "name", "set_name", "number", "rarity", "image_url", "market_usd", "last_seen"]
GRADE_COLUMNS = ["tcgplayer_id", "captured_on", "grade", *GRADE_MEASURES]


# ---------------------------------------------------------------------------
# Merges (one per stored table)
# ---------------------------------------------------------------------------


def reduce_batch_keep_seq(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Reduce to one row per key by ``order`` and keep the winning ``seq`` as ``_seq``."""
    return reduce_batch(rows, keys, order).withColumnRenamed("seq", "_seq")


def reduce_catalog_rows(rows: DataFrame, *others: Column) -> DataFrame:
    """Per card: updated columns from the highest seq, kept columns from the lowest, and ``others``, which are aggregates."""
    return (
        rows.groupBy("card_id")
        .agg(
            F.max_by(F.struct(*CATALOG_UPDATED), "seq").alias("_new"),
            F.min_by(F.struct(*CATALOG_KEPT), "seq").alias("_first"),
            *others,
        )
        .select("*", "_new.*", "_first.*")
        .drop("_new", "_first")
    )


def upsert_catalog_cards(current: DataFrame, rows: DataFrame) -> DataFrame:
    return merge(current, reduce_catalog_rows(rows), KEYS["catalog_cards"], CATALOG_UPDATED)


def reduce_graded_rows(rows: DataFrame) -> DataFrame:
    """Per card id: the row with the highest seq, ties by greater hit."""
    return reduce_batch(rows.select("seq", "hit", *GRADED_COLUMNS), ["tcgplayer_id"], ["seq", "hit"]).drop(
        "seq", "hit"
    )


def upsert_graded_cards(current: DataFrame, rows: DataFrame) -> DataFrame:
    return merge(current, reduce_graded_rows(rows), KEYS["graded_cards"], GRADED_UPDATED)


def reduce_variant_rows(rows: DataFrame) -> DataFrame:
    keys = KEYS["variant_snapshots"]
    return reduce_batch(rows.select("seq", *keys, *VARIANT_PRICES), keys, ["seq"]).drop("seq")


def upsert_variant_snapshots(current: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rewritten dates, untouched rows) of ``variant_snapshots`` after merging price rows."""
    return merge_partitions(current, reduce_variant_rows(rows), KEYS["variant_snapshots"], VARIANT_PRICES)


def reduce_grade_rows(rows: DataFrame) -> DataFrame:
    """Per (card, day, grade): highest seq, ties by greater hit, then greater raw key."""
    keys = KEYS["grade_snapshots"]
    return reduce_batch(
        rows.select("seq", "hit", "raw_grade", *keys, *GRADE_MEASURES), keys, ["seq", "hit", "raw_grade"]
    ).drop("seq", "hit", "raw_grade")


def upsert_grade_snapshots(current: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return merge_partitions(current, reduce_grade_rows(rows), KEYS["grade_snapshots"], GRADE_MEASURES)


def reduce_term_points(points: DataFrame) -> DataFrame:
    keys = KEYS["term_interest"]
    return reduce_batch(points.select("seq", *keys, "interest"), keys, ["seq"]).drop("seq")


def upsert_term_interest(current: DataFrame, points: DataFrame) -> DataFrame:
    return merge(current, reduce_term_points(points), KEYS["term_interest"], ["interest"])


def upsert_card_interest(current: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Same-day conflicts update interest only, so the first card stays attached."""
    return merge_partitions(current, rows, KEYS["card_interest"], ["interest_mx"])


# ---------------------------------------------------------------------------
# Batches from landed responses
# ---------------------------------------------------------------------------


def catalog_batch(responses: DataFrame, watch_sets: DataFrame) -> DataFrame:
    """Used catalog pages of active watched sets, one row per card (VARIANT)."""
    sets = active(watch_sets).select(F.col("set_id").alias("request_key"))
    wanted = responses.join(sets, "request_key", "left_semi")
    return landing.catalog_pages(wanted, as_text=False)


def catalog_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(card rows, variant price rows) of catalog page cards."""
    return catalog_card_rows(pages), variant_prices(pages)


def set_records(responses: DataFrame) -> DataFrame:
    """Cards of used set pages as graded records (feed, hit = position in page)."""
    pages = landing.set_pages(responses, as_text=False)
    return pages.select(
        "seq", F.lit("sets").alias("feed"), F.col("pos").alias("hit"), "fetched_at", "card", "run_id", "request_key"
    )


def watch_records(responses: DataFrame, watch_cards: DataFrame) -> DataFrame:
    """First hits of lookups for active watched cards."""
    keys = watch_lookup_keys(watch_cards).select(F.col("lookup_key").alias("request_key")).distinct()
    wanted = landing.landed(responses, "watch").join(keys, "request_key", "left_semi")
    return landing.lookup_results(wanted, feeds=("watch",), first_only=True, as_text=False, distinct=False)


def search_records(responses: DataFrame) -> DataFrame:
    """Every hit of landed dashboard searches (landed copies kept; later steps reduce by key)."""
    return landing.lookup_results(responses, feeds=("search",), as_text=False, distinct=False)


def mover_records(responses: DataFrame) -> DataFrame:
    """Unique movers of each run joined to their first detail hit."""
    movers = unique_movers(landing.mover_lists(responses))
    details = landing.lookup_results(
        responses, feeds=("mover_detail",), first_only=True, as_text=False, distinct=False
    )
    return mover_enrichment(movers, details.select("seq", "run_id", "request_key", "fetched_at", "card"))


def mover_rows(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(graded-card rows, grade rows) of enriched movers, under the mover's id."""
    cards = enriched.select(
        F.col("detail_seq").alias("seq"),
        F.lit(0).alias("hit"),
        "tcgplayer_id", "name", "set_name", "number", "rarity", "image_url", "market_usd",
        F.col("detail_fetched_at").alias("last_seen"),
    )
    grades = grade_prices(
        enriched.select(
            F.col("detail_seq").alias("seq"),
            F.lit(0).alias("hit"),
            F.col("detail_fetched_at").alias("fetched_at"),
            "card",
            "tcgplayer_id",
        ),
        given_id=True,
    )
    return cards, grades


def graded_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(graded-card rows, grade rows) of graded records of one feed."""
    return graded_card_rows(records), grade_prices(records)


GRADED_FEEDS = ("sets", "watch", "search", "movers")


def _no_stage(name: str, df: DataFrame) -> DataFrame:
    return df


def graded_feed_rows(
    responses: DataFrame,
    watch_cards: DataFrame | None,
    feeds: tuple[str, ...] = GRADED_FEEDS,
    stage: Callable[[str, DataFrame], DataFrame] = _no_stage,
) -> tuple[DataFrame, DataFrame]:
    """(graded-card rows, grade rows) of the graded feeds, each row with its seq and hit.

    Set pages, first watch hits of active watched cards, every search hit and
    enriched market movers, as the four graded ingest jobs read them.  Both
    outputs derive from the same parsed records; ``stage`` (for example
    ``Store.stage``) materialises them once so the bodies are parsed once.
    """
    parts = []
    if "sets" in feeds:
        parts.append(set_records(responses))
    if "watch" in feeds and watch_cards is not None:
        parts.append(watch_records(responses, watch_cards))
    if "search" in feeds:
        parts.append(search_records(responses))
    cards, grades = [], []
    if parts:
        records = parts[0].select("seq", "feed", "hit", "fetched_at", "card")
        for p in parts[1:]:
            records = records.unionByName(p.select("seq", "feed", "hit", "fetched_at", "card"))
        c, g = graded_rows(stage("graded_records", records))
        cards.append(c.drop("feed"))
        grades.append(g)
    if "movers" in feeds:
        c, g = mover_rows(stage("enriched_movers", mover_records(responses)))
        cards.append(c)
        grades.append(g)
    card_rows, grade_rows = cards[0], grades[0]
    for c in cards[1:]:
        card_rows = card_rows.unionByName(c)
    for g in grades[1:]:
        grade_rows = grade_rows.unionByName(g)
    return card_rows, grade_rows


def rebuild_graded_cards(card_rows: DataFrame) -> DataFrame:
    """The graded dimension as if every row had been upserted in seq order.

    The first write of a card inserts it, so ``number`` comes from its lowest
    (seq, hit) row; every later write updates the other columns, so they come
    from its highest.
    """
    updated = [c for c in GRADED_UPDATED]
    return (
        card_rows.groupBy("tcgplayer_id")
        .agg(
            F.max_by(F.struct(*updated), F.struct("seq", "hit")).alias("_last"),
            F.min_by(F.struct("number"), F.struct("seq", "hit")).alias("_first"),
        )
        .select("tcgplayer_id", "_last.*", "_first.*")
        .select(*GRADED_COLUMNS)
    )
