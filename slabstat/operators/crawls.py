"""How single fetch runs went: what they stored, skipped and failed to get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.functions.money import number_from_text
from slabstat.operators.flatten import PRICE_ENTRY, as_variant, first_nonempty, object_entries, text_at
from slabstat.sources import landing
from slabstat.sources.watchlists import active


def _usable() -> Column:
    """Whether a landed response succeeded with one JSON object as its body."""
    parsed = landing.parse(F.col("body"), landing.LOOKUP_TEXT_BODY)
    return F.coalesce(F.col("status") == 200, F.lit(False)) & landing.is_object_body(parsed, F.col("body"))


def catalog_crawl_report(responses: DataFrame, watch_sets: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per catalog run and actively watched set: pages, cards and prices read, and what was bad.

    ``complete`` tells whether the last page read was the set's last.  ``pages``
    are the cards of the used pages where a job has them at hand already.
    """
    sets = active(watch_sets).select(F.col("set_id").alias("request_key"))
    wanted = landing.landed(responses, "catalog").join(sets, "request_key", "left_semi")
    card = F.col("card")
    has_id = first_nonempty(text_at(card, "$.id")).isNotNull()
    read = (
        as_variant(landing.catalog_pages(wanted) if pages is None else pages)
        .groupBy("run_id", "request_key")
        .agg(
            F.count_distinct("page").alias("pages"),
            F.count_if(has_id).alias("cards"),
            F.count_if(~has_id).alias("bad_cards"),
            F.sum(F.when(has_id, F.size(object_entries(card, "$.tcgplayer.prices", PRICE_ENTRY)))).alias("prices"),
            F.max_by("seq", "page").alias("_last_seq"),
        )
    )
    total = number_from_text(landing.parse(F.col("body"), landing.PAGE_FLAGS_BODY)["totalCount"])
    whole = F.col("page") * landing.CATALOG_PAGE_SIZE >= F.coalesce(total, F.lit(0.0))
    answers = wanted.groupBy("run_id", "request_key", "seq").agg(
        F.bool_or(~_usable()).alias("_bad"), F.bool_or(whole).alias("_whole")
    )
    counts = ["pages", "cards", "bad_cards", "prices"]
    return (
        answers.join(read, ["run_id", "request_key"], "left")
        .groupBy("run_id", F.col("request_key").alias("set_id"))
        .agg(
            *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts],
            F.count_if("_bad").alias("bad_responses"),
            F.coalesce(F.bool_or((F.col("seq") == F.col("_last_seq")) & F.col("_whole")), F.lit(False)).alias("complete"),
        )
        .select("run_id", "set_id", *counts, "bad_responses", "complete")
    )


def planned_requests(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Landed interest responses that ask for planned terms only; the plan has a few dozen terms."""
    terms = plan.agg(F.collect_set("search_term").alias("_planned"))
    asked = landing.landed(responses, "interest").crossJoin(F.broadcast(terms))
    outside = F.array_except(F.split("request_key", ","), F.col("_planned"))
    return asked.filter(F.size(outside) == 0).drop("_planned")


def interest_run_report(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Per search-interest run: request batches, terms, and how many of each brought data."""
    asked = planned_requests(responses, plan)
    batches = asked.groupBy("run_id", "request_key").agg(F.bool_or(_usable()).alias("_ok"))
    per_run = batches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(~F.col("_ok")).alias("failed_batches")
    )
    with_points = landing.interest_long(asked, distinct=False).select("seq", "term", F.lit(True).alias("_stored")).distinct()
    terms = (
        asked.select("run_id", "seq", F.explode(F.split("request_key", ",")).alias("term"))
        .distinct()
        .join(with_points, ["seq", "term"], "left")
        .groupBy("run_id", "term")
        .agg(F.coalesce(F.bool_or("_stored"), F.lit(False)).alias("_stored"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("terms"), F.count_if("_stored").alias("terms_stored"))
    )
    return per_run.join(terms, "run_id").withColumn("run_failed", F.col("terms_stored") == 0)
