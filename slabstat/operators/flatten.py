"""Flatten landed card records into dimension rows and price rows.

Every function takes a DataFrame with a ``card`` column (VARIANT, or JSON
text which is parsed here) and returns flat rows.  Field fallbacks follow
each feed: the first non-empty value (neither null nor ``''``) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slabstat.functions.grades import normalise_grade
from slabstat.functions.money import integral_count, number_from_variant, price_from_variant, cents
from slabstat.sources.landing import utc_date

PRICE_FIELDS = ["market", "low", "mid", "high"]


def as_variant(df: DataFrame, column: str = "card") -> DataFrame:
    """Make ``column`` a VARIANT, parsing JSON text when needed."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumn(column, F.try_parse_json(column))
    return df


def text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def first_nonempty(*values: Column) -> Column:
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in values])


GRADE_ENTRY = "struct<medianPrice: variant, averagePrice: variant, count: variant>"
PRICE_ENTRY = "struct<market: variant, low: variant, mid: variant, high: variant>"


def object_entries(v: Column, path: str, entry: str) -> Column:
    """Entries of the JSON object at ``path`` whose value is an object, as ``entry`` structs.

    Casting an entry to a struct both tests that it is an object (scalars and
    lists give null) and extracts its fields in one step; ``{}`` gives a
    struct of nulls.
    """
    entries = F.try_variant_get(v, path, "map<string,variant>")
    as_structs = F.transform_values(entries, lambda k, x: F.try_variant_get(x, "$", entry))
    return F.map_filter(as_structs, lambda k, x: x.isNotNull())


# ---------------------------------------------------------------------------
# Raw (catalog) cards
# ---------------------------------------------------------------------------


def catalog_card_rows(pages: DataFrame) -> DataFrame:
    """Flatten catalog card records into card-dimension rows (one per card with an id)."""
    c = F.col("card")
    release = F.replace(text_at(c, "$.set.releaseDate"), F.lit("/"), F.lit("-"))
    return (
        as_variant(pages)
        .withColumn("card_id", F.nullif(text_at(c, "$.id"), F.lit("")))
        .filter(F.col("card_id").isNotNull())
        .select(
            "seq",
            "card_id",
            text_at(c, "$.name").alias("name"),
            text_at(c, "$.set.name").alias("set_name"),
            text_at(c, "$.set.id").alias("set_id"),
            text_at(c, "$.number").alias("number"),
            text_at(c, "$.rarity").alias("rarity"),
            text_at(c, "$.images.small").alias("image_small"),
            text_at(c, "$.tcgplayer.url").alias("tcgplayer_url"),
            F.try_to_date(F.nullif(release, F.lit("")), "yyyy-MM-dd").alias("release_date"),
            F.col("fetched_at").alias("last_seen"),
        )
    )


def _variant_entries(pages: DataFrame) -> DataFrame:
    c = F.col("card")
    return (
        as_variant(pages)
        .withColumn("card_id", F.nullif(text_at(c, "$.id"), F.lit("")))
        .filter(F.col("card_id").isNotNull())
        .select(
            "seq",
            "card_id",
            utc_date(F.col("fetched_at")).alias("captured_on"),
            F.explode(object_entries(c, "$.tcgplayer.prices", PRICE_ENTRY)).alias("variant", "_p"),
        )
    )


def variant_prices(pages: DataFrame) -> DataFrame:
    """One price row per object entry of each catalog card's ``tcgplayer.prices``."""
    p = F.col("_p")
    return _variant_entries(pages).select(
        "seq",
        "card_id",
        "variant",
        "captured_on",
        *[price_from_variant(p[f]).alias(f"{f}_usd") for f in PRICE_FIELDS],
    )


def clean_prices(pages: DataFrame) -> DataFrame:
    """Every raw catalog price value (entry x field) with its two-decimal amount."""
    p = F.col("_p")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), p[f].alias("value")) for f in PRICE_FIELDS])
    rows = _variant_entries(pages).select("seq", "card_id", "variant", F.inline(fields))
    raw = F.col("value")
    return rows.select(
        "seq",
        "card_id",
        "variant",
        "field",
        F.try_variant_get(raw, "$", "string").alias("raw"),
        price_from_variant(raw).alias("price"),
    )


# ---------------------------------------------------------------------------
# Graded cards
# ---------------------------------------------------------------------------


def graded_id(c: Column) -> Column:
    return first_nonempty(text_at(c, "$.tcgPlayerId"), text_at(c, "$.id"))


def graded_card_rows(records: DataFrame) -> DataFrame:
    """Graded card records of any feed mapped to graded-card rows.

    ``records`` carries seq, feed, hit, fetched_at and card.  The watch feed
    also falls back to ``set.name``, ``number`` and ``images.small``; the
    search feed stores a market price of 0 as null.
    """
    c = F.col("card")
    watch = F.col("feed") == "watch"
    market = number_from_variant(F.try_variant_get(c, "$.prices.market", "variant"))
    market = F.when((F.col("feed") == "search") & (market == 0), F.lit(None)).otherwise(market)
    return (
        as_variant(records)
        .withColumn("tcgplayer_id", graded_id(c))
        .filter(F.col("tcgplayer_id").isNotNull())
        .select(
            "seq",
            "feed",
            "hit",
            "tcgplayer_id",
            first_nonempty(text_at(c, "$.name")).alias("name"),
            first_nonempty(
                text_at(c, "$.setName"), F.when(watch, text_at(c, "$.set.name"))
            ).alias("set_name"),
            first_nonempty(text_at(c, "$.cardNumber"), F.when(watch, text_at(c, "$.number"))).alias("number"),
            first_nonempty(text_at(c, "$.rarity")).alias("rarity"),
            first_nonempty(
                text_at(c, "$.imageCdnUrl400"),
                text_at(c, "$.imageCdnUrl200"),
                F.when(watch, text_at(c, "$.images.small")),
            ).alias("image_url"),
            cents(market).alias("market_usd"),
            F.col("fetched_at").alias("last_seen"),
        )
    )


def grade_prices(records: DataFrame, given_id: bool = False) -> DataFrame:
    """One row per object entry of each graded card's ``ebay.salesByGrade`` map.

    The card id is the record's own (``tcgPlayerId``, then ``id``) unless
    ``given_id`` says the records already carry ``tcgplayer_id``.
    """
    c = F.col("card")
    g = F.col("_g")
    df = as_variant(records)
    if not given_id:
        df = df.withColumn("tcgplayer_id", graded_id(c))
    return (
        df.filter(F.col("tcgplayer_id").isNotNull())
        .select(
            "seq",
            "hit",
            "tcgplayer_id",
            utc_date(F.col("fetched_at")).alias("captured_on"),
            F.explode(object_entries(c, "$.ebay.salesByGrade", GRADE_ENTRY)).alias("raw_grade", "_g"),
        )
        .select(
            "seq",
            "hit",
            "tcgplayer_id",
            "captured_on",
            "raw_grade",
            normalise_grade(F.col("raw_grade")).alias("grade"),
            price_from_variant(g["medianPrice"]).alias("median_usd"),
            price_from_variant(g["averagePrice"]).alias("average_usd"),
            integral_count(g["count"]).alias("sales_count"),
        )
    )


# ---------------------------------------------------------------------------
# Market movers
# ---------------------------------------------------------------------------

MOVER_FIELDS = ["name", "set_name", "card_number", "rarity", "image_url", "current_price"]


def unique_movers(lists: DataFrame) -> DataFrame:
    """Order-preserving distinct union of each run's mover lists by card id."""
    first = (
        lists.filter(F.col("tcgplayer_id").isNotNull() & (F.col("tcgplayer_id") != ""))
        .groupBy("run_id", "tcgplayer_id")
        .agg(
            F.min_by(
                F.struct(
                    F.col("category_rank").alias("first_rank"), F.col("pos").alias("first_pos"), *MOVER_FIELDS
                ),
                F.struct("category_rank", "pos"),
            ).alias("_m")
        )
        .select("run_id", "tcgplayer_id", "_m.*")
    )
    order = Window.partitionBy("run_id").orderBy("first_rank", "first_pos")
    return first.select(
        "run_id",
        "tcgplayer_id",
        F.row_number().over(order).alias("list_order"),
        "first_rank",
        "first_pos",
        *MOVER_FIELDS,
    )


def mover_enrichment(movers: DataFrame, details: DataFrame) -> DataFrame:
    """Join each unique mover to its detail record; detail fields win.

    ``details`` are first hits of mover-detail lookups (seq, run_id,
    request_key, fetched_at, card), reduced here to the highest seq per run
    and key.  Besides the enriched fields the result keeps the detail's
    fetch time and record for the grade rows.
    """
    d = (
        as_variant(details)
        .groupBy("run_id", "request_key")
        .agg(F.max_by(F.struct("seq", "fetched_at", "card"), F.col("seq")).alias("_d"))
        .select(
            "run_id",
            F.col("request_key").alias("tcgplayer_id"),
            F.col("_d.seq").alias("detail_seq"),
            F.col("_d.fetched_at").alias("detail_fetched_at"),
            "_d.card",
        )
    )
    c = F.col("card")
    market = number_from_variant(F.try_variant_get(c, "$.prices.market", "variant"))
    market = F.when(market.isNotNull() & (market != 0), market).otherwise(F.col("current_price"))
    return movers.join(d, ["run_id", "tcgplayer_id"], "inner").select(
        "run_id",
        "tcgplayer_id",
        first_nonempty(text_at(c, "$.name"), F.col("name")).alias("name"),
        first_nonempty(text_at(c, "$.setName"), F.col("set_name")).alias("set_name"),
        first_nonempty(text_at(c, "$.cardNumber"), F.col("card_number")).alias("number"),
        first_nonempty(text_at(c, "$.rarity"), F.col("rarity")).alias("rarity"),
        first_nonempty(
            text_at(c, "$.imageCdnUrl400"), text_at(c, "$.imageCdnUrl200"), F.col("image_url")
        ).alias("image_url"),
        cents(market).alias("market_usd"),
        "detail_seq",
        "detail_fetched_at",
        "card",
    )
