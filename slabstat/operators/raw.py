"""Analyses of raw (ungraded) card prices by print variant.

Inputs are ``variant_snapshots`` (card_id, captured_on, variant and four
prices) and the ``catalog_cards`` dimension.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.functions.money import MONEY, pct_change
from slabstat.operators.ranking import top_k
from slabstat.operators.snapshots import latest_capture

CARD_DETAILS = ["name", "set_name", "number", "rarity", "image_small"]


def best_variant(variants: DataFrame, cards: DataFrame) -> DataFrame:
    """Each card's most valuable variant on the latest capture, with catalog details."""
    priced = latest_capture(variants).filter(F.col("market_usd").isNotNull())
    # Highest price first, then smallest variant name: the minimum of (-price, variant).
    order = F.struct((-F.col("market_usd")).alias("p"), F.col("variant").alias("v"))
    best = priced.groupBy("card_id").agg(F.min_by(F.struct("variant", "market_usd"), order).alias("_b")).select(
        "card_id", "_b.*"
    )
    return best.join(cards.select("card_id", *CARD_DETAILS), "card_id", "inner").select(
        "card_id", "variant", "market_usd", *CARD_DETAILS
    )


def most_valuable(best: DataFrame, k: int = 9) -> DataFrame:
    """The k best-variant rows with the highest market price."""
    order = [F.col("market_usd").desc(), F.col("card_id").asc()]
    return top_k(best, order, k).select(
        F.col("rank").cast("int").alias("rank"), "card_id", "variant", "market_usd", *CARD_DETAILS
    )


def window_price_change(
    variants: DataFrame,
    cards: DataFrame,
    as_of: date | str = "2025-06-30",
    days: int = 30,
    variant: str = "holofoil",
) -> DataFrame:
    """Per card: percent change of one variant's market price across a trailing window.

    Endpoints are the first and last capture dates in [as_of - days, as_of]
    (they must differ); their prices count whether null or not.  A start price
    that is null or under 1 drops the card.  One aggregation reads the fact
    once.
    """
    if not 2 <= days <= 180:
        raise ValueError("days must lie between 2 and 180")
    end = F.lit(str(as_of)).cast("date")
    rows = variants.filter(
        (F.col("variant") == variant)
        & (F.col("captured_on") >= F.date_sub(end, days))
        & (F.col("captured_on") <= end)
    )
    per_card = rows.groupBy("card_id").agg(
        F.min("captured_on").alias("start_on"),
        F.max("captured_on").alias("end_on"),
        F.min_by("market_usd", "captured_on").alias("start_usd"),
        F.max_by("market_usd", "captured_on").alias("end_usd"),
    )
    kept = per_card.filter(
        (F.col("start_on") != F.col("end_on"))
        & F.col("start_usd").isNotNull()
        & (F.col("start_usd") >= F.lit(1).cast(MONEY))
    )
    return kept.join(cards.select("card_id", "name", "set_name"), "card_id", "inner").select(
        "card_id",
        "name",
        "set_name",
        "start_on",
        "end_on",
        "start_usd",
        "end_usd",
        pct_change(F.col("start_usd"), F.col("end_usd"), 1).alias("change_pct"),
    )


def gainers_losers(changes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest positive and k most negative changes, each ranked from 1."""
    up = top_k(changes.filter(F.col("change_pct") > 0), [F.col("change_pct").desc(), F.col("card_id").asc()], k)
    down = top_k(changes.filter(F.col("change_pct") < 0), [F.col("change_pct").asc(), F.col("card_id").asc()], k)
    cols = ["rank", "card_id", "name", "set_name", "start_usd", "end_usd", "change_pct"]
    return (
        up.select(F.lit("up").alias("direction"), *cols)
        .unionByName(down.select(F.lit("down").alias("direction"), *cols))
        .withColumn("rank", F.col("rank").cast("int"))
    )
