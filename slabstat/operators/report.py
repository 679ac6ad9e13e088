"""Per-run ingest reports: items stored, items failed, items with grades, run failure.

Every report has the columns feed, run_id, items, stored, failed,
with_grades, bad_cards (skipped for want of an id), bad_responses and
run_failed.  A run fails when nothing was stored (the catalog crawl: when
every requested set failed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.operators import crawls
from slabstat.operators.flatten import as_variant, graded_id, unique_movers
from slabstat.operators.ingest import mover_records
from slabstat.sources import landing
from slabstat.sources.watchlists import active, watch_lookup_keys

COUNTS = ["items", "stored", "failed", "with_grades", "bad_cards", "bad_responses"]
REPORT_COLUMNS = ["feed", "run_id", *COUNTS, "run_failed"]


def _n(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _bad_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Per run: distinct responses that failed or whose body is not a JSON object.

    ``json_object_keys`` validates a body without building any value from it.
    """
    rows = landing.landed(responses, feed).select(
        "seq",
        "run_id",
        ((F.coalesce(F.col("status"), F.lit(0)) != 200) | F.json_object_keys("body").isNull()).alias("_bad"),
    )
    per_seq = rows.groupBy("run_id", "seq").agg(F.max("_bad").alias("_bad"))
    return per_seq.groupBy("run_id").agg(_n(F.col("_bad")).alias("bad_responses"))


def _as_report(feed: str, per_run: DataFrame, run_failed: Column) -> DataFrame:
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    return per_run.select("run_id", *counts).select(F.lit(feed).alias("feed"), "run_id", *COUNTS, run_failed.alias("run_failed"))


def _finish(feed: str, per_run: DataFrame, bad: DataFrame) -> DataFrame:
    """The report of a feed whose items are stored one by one: its run failed when none was."""
    return _as_report(feed, per_run.join(bad, "run_id", "full_outer"), F.col("stored") == 0)


def _has_grades(card: Column) -> Column:
    entries = F.try_variant_get(card, "$.ebay.salesByGrade", "map<string,variant>")
    objects = F.map_filter(entries, lambda k, v: F.try_variant_get(v, "$", "map<string,variant>").isNotNull())
    return F.coalesce(F.size(objects) > 0, F.lit(False))


def catalog_report(responses: DataFrame, watch_sets: DataFrame) -> DataFrame:
    """Items are watched sets, of which those without any card failed.  Raw cards have no grades."""
    per_run = crawls.catalog_crawl_report(responses, watch_sets).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("cards").alias("stored"),
        _n(F.col("cards") == 0).alias("failed"),
        F.lit(0).alias("with_grades"),
        F.sum("bad_cards").alias("bad_cards"),
        F.sum("bad_responses").alias("bad_responses"),
    )
    return _as_report("catalog", per_run, F.col("failed") == F.col("items"))


def set_report(responses: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``records``: the used set-page cards when already at hand (run_id, request_key, card)."""
    pages = as_variant(records if records is not None else landing.set_pages(responses, as_text=False))
    card = F.col("card")
    has_id = graded_id(card).isNotNull()
    per_run = pages.groupBy("run_id").agg(
        F.count_distinct("request_key").alias("items"),
        _n(has_id).alias("stored"),
        _n(~has_id).alias("failed"),
        _n(~has_id).alias("bad_cards"),
        _n(has_id & _has_grades(card)).alias("with_grades"),
    )
    return _finish("sets", per_run, _bad_responses(responses, "sets"))


def watch_report(responses: DataFrame, watch_cards: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``records``: first hits of the watched lookups when already at hand."""
    keys = watch_lookup_keys(watch_cards).select(F.col("lookup_key").alias("request_key")).distinct()
    wanted = landing.landed(responses, "watch").join(keys, "request_key", "left_semi")
    requested = wanted.select("run_id", "request_key").distinct()
    if records is None:
        records = landing.lookup_results(wanted, feeds=("watch",), first_only=True, as_text=False)
    hits = as_variant(records)
    hits = hits.select("run_id", "request_key", graded_id(F.col("card")).isNotNull().alias("_id"), _has_grades(F.col("card")).alias("_g"))
    per_key = hits.groupBy("run_id", "request_key").agg(F.bool_or("_id").alias("_hit"), F.bool_or(F.col("_id") & F.col("_g")).alias("_graded"), _n(~F.col("_id")).alias("_no_id"))
    per_run = (
        requested.join(per_key, ["run_id", "request_key"], "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            _n(F.coalesce(F.col("_hit"), F.lit(False))).alias("stored"),
            _n(~F.coalesce(F.col("_hit"), F.lit(False))).alias("failed"),
            _n(F.coalesce(F.col("_graded"), F.lit(False))).alias("with_grades"),
            F.sum("_no_id").alias("bad_cards"),
        )
    )
    return _finish("watch", per_run, _bad_responses(wanted, "watch"))


def search_report(responses: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``records``: every search hit when already at hand."""
    hits = as_variant(records if records is not None else landing.lookup_results(responses, feeds=("search",), as_text=False))
    # Records may hold landed copies: count each (seq, hit) once.
    hits = hits.dropDuplicates(["seq", "hit"])
    card = F.col("card")
    has_id = graded_id(card).isNotNull()
    per_run = hits.groupBy("run_id").agg(
        F.count_distinct("seq").alias("items"),
        _n(has_id).alias("stored"),
        _n(~has_id).alias("failed"),
        _n(~has_id).alias("bad_cards"),
        _n(has_id & _has_grades(card)).alias("with_grades"),
    )
    return _finish("search", per_run, _bad_responses(responses, "search"))


def mover_report(responses: DataFrame, enriched: DataFrame) -> DataFrame:
    movers = unique_movers(landing.mover_lists(responses)).select("run_id", "tcgplayer_id")
    done = as_variant(enriched).select("run_id", "tcgplayer_id", _has_grades(F.col("card")).alias("_g"), F.lit(True).alias("_ok"))
    per_run = (
        movers.join(done, ["run_id", "tcgplayer_id"], "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            _n(F.coalesce(F.col("_ok"), F.lit(False))).alias("stored"),
            _n(F.col("_ok").isNull()).alias("failed"),
            _n(F.coalesce(F.col("_g"), F.lit(False))).alias("with_grades"),
            F.lit(0).alias("bad_cards"),
        )
    )
    return _finish("movers", per_run, _bad_responses(responses, "movers"))


def _series_returned(responses: DataFrame) -> DataFrame:
    """Per interest response and requested term: whether a series came back (empty counts)."""
    rows = landing.distinct_landings(landing.landed(responses, "interest").select("seq", "run_id", "request_key", "status", "body"))
    rows = rows.withColumn("_j", landing.parse(F.col("body"), landing.INTEREST_BODY))
    j = F.col("_j")
    terms = F.split(F.col("request_key"), ",")
    per_term = rows.select(
        "seq", "run_id", F.size(terms).alias("_k"), F.explode(terms).alias("term"),
        F.col("status"), j["data"].alias("_data"), landing.is_object_body(j, F.col("body")).alias("_ok"),
    )
    has_key = F.exists("_data", lambda p: F.map_contains_key(p, F.col("term")))
    has_other = F.exists("_data", lambda p: F.size(F.filter(F.map_keys(p), lambda k: ~k.isin("date", "isPartial"))) > 0)
    returned = (
        (F.col("status") == 200)
        & F.col("_ok")
        & F.col("_data").isNotNull()
        & ((F.size("_data") == 0) | has_key | ((F.col("_k") == 1) & has_other))
    )
    return per_term.select("seq", "run_id", "term", F.coalesce(returned, F.lit(False)).alias("_returned"))


def term_report(responses: DataFrame, watch_terms: DataFrame) -> DataFrame:
    terms = active(watch_terms).select(F.col("term").alias("request_key")).distinct()
    wanted = landing.landed(responses, "interest").join(terms, "request_key", "left_semi")
    per_run = _series_returned(wanted).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        _n(F.col("_returned")).alias("stored"),
        _n(~F.col("_returned")).alias("failed"),
        F.lit(0).alias("with_grades"),
        F.lit(0).alias("bad_cards"),
    )
    return _finish("interest", per_run, _bad_responses(wanted, "interest"))


def card_interest_report(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Items are planned terms, of which those without data failed; a bad response is a failed batch of terms."""
    runs = crawls.interest_run_report(responses, plan).select(
        "run_id",
        F.col("terms").alias("items"),
        F.col("terms_stored").alias("stored"),
        (F.col("terms") - F.col("terms_stored")).alias("failed"),
        F.lit(0).alias("with_grades"),
        F.lit(0).alias("bad_cards"),
        F.col("failed_batches").alias("bad_responses"),
    )
    return _as_report("card_interest", runs, F.col("stored") == 0)


def run_report(
    responses: DataFrame, watch_sets: DataFrame, watch_cards: DataFrame, watch_terms: DataFrame, plan: DataFrame
) -> DataFrame:
    """All feeds' per-run reports from the landed responses, the watchlists and the plan of search terms."""
    reports = [
        catalog_report(responses, watch_sets),
        set_report(responses),
        watch_report(responses, watch_cards),
        search_report(responses),
        mover_report(responses, mover_records(responses)),
        term_report(responses, watch_terms),
        card_interest_report(responses, plan),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(*REPORT_COLUMNS)
