"""What needs attention: watched cards, cards worth watching, unanswered requests, odd prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slabstat.operators.flatten import graded_id
from slabstat.operators.graded import weekly_price_change
from slabstat.sources import landing
from slabstat.sources.watchlists import active

ANSWERS = ("ok", "empty")


def watched_ids(watch_cards: DataFrame, responses: DataFrame) -> DataFrame:
    """The card of every actively watched row: id, label, tcgplayer_id (null where it is not known).

    A row without an id of its own takes that of the first hit of the newest
    watch lookup of its search name that has one.
    """
    wanted = active(watch_cards).select("id", "label", F.nullif("tcgplayer_id", F.lit("")).alias("_own"), "search_name")
    names = wanted.filter(F.col("_own").isNull()).select(F.col("search_name").alias("request_key")).distinct()
    lookups = landing.landed(responses, "watch").join(names, "request_key", "left_semi")
    hits = landing.lookup_results(lookups, feeds=("watch",), first_only=True, as_text=False, distinct=False)
    found = (
        hits.select("request_key", "seq", graded_id(F.col("card")).alias("_id"))
        .filter(F.col("_id").isNotNull())
        .groupBy("request_key")
        .agg(F.max_by("_id", "seq").alias("_found"))
        .withColumnRenamed("request_key", "search_name")
    )
    return wanted.join(found, "search_name", "left").select(
        "id", "label", F.coalesce("_own", F.when(F.col("_own").isNull(), F.col("_found"))).alias("tcgplayer_id")
    )


def watchlist_report(
    watch_cards: DataFrame, responses: DataFrame, snapshots: DataFrame, cards: DataFrame, as_of: date | str
) -> DataFrame:
    """Latest price, sales and weekly price change of every grade of each actively watched card.

    A price counts until a newer one comes, however old it is.  A watched card
    without any price, or whose id is not known, gives one row of nulls.
    """
    watched = watched_ids(watch_cards, responses)
    ids = watched.select("tcgplayer_id").distinct()
    of_watched = snapshots.filter(
        F.col("median_usd").isNotNull() & (F.col("captured_on") <= F.lit(str(as_of)).cast("date"))
    ).join(ids, "tcgplayer_id", "left_semi")
    newest = of_watched.groupBy("tcgplayer_id", "grade").agg(
        F.max("captured_on").alias("priced_on"),
        F.max_by(F.struct(F.col("median_usd").alias("now_usd"), "sales_count"), "captured_on").alias("_at"),
    )
    changes = weekly_price_change(of_watched, cards, as_of).select("tcgplayer_id", "grade", "change_pct")
    prices = newest.join(changes, ["tcgplayer_id", "grade"], "left")
    return watched.join(prices, "tcgplayer_id", "left").select(
        "id", "label", "tcgplayer_id", "grade", "priced_on", "_at.now_usd", "_at.sales_count", "change_pct"
    )


def unwatched_searches(responses: DataFrame, watch_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards that users search for but nobody watches, most searched first; equal numbers share a rank.

    A search stands for its first hit.
    """
    hits = landing.lookup_results(responses, feeds=("search",), first_only=True, as_text=False, distinct=False)
    found = hits.select("seq", "fetched_at", graded_id(F.col("card")).alias("tcgplayer_id"))
    watched = watched_ids(watch_cards, responses).select("tcgplayer_id").filter("tcgplayer_id IS NOT NULL").distinct()
    # Landed copies are removed before the count per card, so that a card searched for all the time is spread out.
    searches = (
        found.filter(F.col("tcgplayer_id").isNotNull())
        .distinct()
        .groupBy("tcgplayer_id")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_distinct(landing.utc_date(F.col("fetched_at"))).alias("days"),
            F.max("fetched_at").alias("last_searched_at"),
        )
        .join(watched, "tcgplayer_id", "left_anti")
    )
    # Many cards share a number of searches, so ranks come from the few distinct numbers.
    numbers = searches.groupBy("searches").agg(F.count(F.lit(1)).alias("_cards"))
    before = F.sum("_cards").over(Window.orderBy(F.desc("searches")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = numbers.select("searches", (F.coalesce(before, F.lit(0)) + 1).alias("rank"))
    return (
        searches.join(ranks, "searches")
        .join(cards.select("tcgplayer_id", "name"), "tcgplayer_id", "left")
        .select("rank", "tcgplayer_id", "name", "searches", "days", "last_searched_at")
    )


def refetch_list(responses: DataFrame) -> DataFrame:
    """Requests whose last response failed: how often since the last answer, and since when.

    A request is a feed, request key and page, whatever its run.  Responses
    count in the order in which they were fetched, not landed.
    """
    request = ["feed", "request_key", "page"]
    verdicts = landing.response_validation(responses).select("seq", "verdict")
    rows = responses.select("seq", *request, "fetched_at").distinct().join(verdicts, "seq")
    at = F.struct("fetched_at", "seq")
    answered = F.col("verdict").isin(*ANSWERS)
    unanswered = (
        rows.groupBy(*request)
        .agg(F.max(F.when(answered, at)).alias("_answer"), F.max_by("verdict", at).alias("_last"))
        .filter(~F.col("_last").isin(*ANSWERS))
    )
    r, u = rows.filter(~answered).alias("r"), unanswered.alias("u")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"u.{c}")) for c in request]
    since = F.col("_answer").isNull() | (F.struct("r.fetched_at", "r.seq") > F.col("_answer"))
    return (
        r.join(u, [*same, since])
        .groupBy(*[f"u.{c}" for c in request], F.col("_last").alias("verdict"), F.col("_answer.fetched_at").alias("answered_at"))
        .agg(F.count(F.lit(1)).alias("failures"), F.min("r.fetched_at").alias("failing_since"))
        .select(*request, "verdict", "failures", "failing_since", "answered_at")
    )


def suspect_prices(snapshots: DataFrame, days: int = 30, factor: int = 3) -> DataFrame:
    """Stored prices more than ``factor`` times above or below the median price of the days around them.

    At least three other days within ``days`` days must have a price of the
    same card and grade.  A window holds one row a day, so it stays small.
    """
    near = (
        Window.partitionBy("tcgplayer_id", "grade")
        .orderBy(F.unix_date("captured_on"))
        .rangeBetween(-days, days)
    )
    around = F.array_agg(F.struct("captured_on", "median_usd")).over(near)
    others = F.filter(F.col("_around"), lambda row: row["captured_on"] != F.col("captured_on"))
    rows = (
        snapshots.filter(F.col("median_usd").isNotNull())
        .select("tcgplayer_id", "captured_on", "grade", "median_usd", around.alias("_around"))
        .withColumn("_others", F.array_sort(F.transform(others, lambda row: row["median_usd"])))
        .withColumn("neighbours", F.size("_others").cast("bigint"))
        .filter("neighbours >= 3")
    )
    low = F.get("_others", F.floor((F.col("neighbours") - 1) / 2).cast("int"))
    high = F.get("_others", F.floor(F.col("neighbours") / 2).cast("int"))
    # Twice the median, so that limits compare exactly.
    twice, price = F.col("_twice"), F.col("median_usd") * 2
    return (
        rows.withColumn("_twice", low + high)
        .filter((price > twice * factor) | (price * factor < twice))
        .select("tcgplayer_id", "captured_on", "grade", "median_usd", (twice.cast("double") / 2).alias("usual_usd"), "neighbours")
    )
