"""How prices, sales and search interest develop over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.money import pct_change
from slabstat.operators.snapshots import latest_capture


def grade_premium_history(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """What a PSA 10 costs above a PSA 9, per card and every day that has both prices."""
    priced = snapshots.filter(F.col("grade").isin("psa9", "psa10") & F.col("median_usd").isNotNull())
    per_day = priced.groupBy("tcgplayer_id", "captured_on").agg(
        *[F.max(F.when(F.col("grade") == grade, F.col("median_usd"))).alias(grade) for grade in ("psa9", "psa10")]
    )
    both = per_day.filter(F.col("psa9").isNotNull() & F.col("psa10").isNotNull())
    return both.join(cards.select("tcgplayer_id", "name", "set_name"), "tcgplayer_id").select(
        "tcgplayer_id", "captured_on", "name", "set_name", "psa9", "psa10",
        pct_change(F.col("psa9"), F.col("psa10"), 0).alias("premium_pct"),
    )


def set_price_index(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Median price of each set's raw cards per day; a card counts once, with its dearest variant."""
    per_card = snapshots.groupBy("card_id", "captured_on").agg(F.max("market_usd").alias("_usd"))
    sets = cards.filter(F.col("set_id").isNotNull()).select("card_id", "set_id", "set_name")
    return (
        per_card.filter(F.col("_usd").isNotNull())
        .join(sets, "card_id")
        .groupBy("set_id", "captured_on")
        .agg(
            F.max("set_name").alias("set_name"),
            F.count(F.lit(1)).alias("cards"),
            F.median(F.col("_usd").cast("double")).alias("median_usd"),
        )
    )


def sales_growth(snapshots: DataFrame, cards: DataFrame, as_of: date | str, days: int = 14) -> DataFrame:
    """Cards ranked by the growth of their sales between the first and last day of a window.

    A card's sales on a day are the highest of its grades.  Ranks come from the
    number of cards per growth value, a table that does not grow with the cards.
    """
    end = F.lit(str(as_of)).cast("date")
    window = F.col("captured_on").between(F.date_sub(end, days), end)
    per_day = (
        snapshots.filter(window & F.col("sales_count").isNotNull())
        .groupBy("tcgplayer_id", "captured_on")
        .agg(F.max("sales_count").alias("_sales"))
    )
    grown = (
        per_day.groupBy("tcgplayer_id")
        .agg(
            F.min("captured_on").alias("first_on"),
            F.max("captured_on").alias("last_on"),
            F.min_by("_sales", "captured_on").alias("first_sales"),
            F.max_by("_sales", "captured_on").alias("last_sales"),
        )
        .filter("first_on < last_on")
        .withColumn("growth", F.col("last_sales") - F.col("first_sales"))
        .join(cards.select("tcgplayer_id", "name", "set_name"), "tcgplayer_id")
    )
    greater = Window.orderBy(F.desc("growth")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = grown.groupBy("growth").agg(F.count(F.lit(1)).alias("_n")).select(
        "growth", (F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).alias("rank")
    )
    return grown.join(ranks, "growth").select(
        "rank", "tcgplayer_id", "name", "set_name", "first_on", "last_on", "first_sales", "last_sales", "growth"
    )


def _monday(day: str) -> Column:
    return F.date_sub(F.next_day(day, "Mon"), 7)


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns in an aggregation; null, not an error, where either is constant."""
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.try_divide(F.regr_sxy(y, x), spread)


def interest_price_lead(interest: DataFrame, snapshots: DataFrame, max_lag: int = 4, min_pairs: int = 3) -> DataFrame:
    """Correlation of a card's weekly search interest with its PSA 10 price some weeks later.

    Interest is that of the latest capture, whose values share one scale.
    A high value at a lag above zero hints that interest runs ahead of the price.
    """
    searched = (
        latest_capture(interest)
        .filter(F.col("tcgplayer_id").isNotNull() & F.col("interest_mx").isNotNull())
        .groupBy("tcgplayer_id", _monday("trend_date").alias("_week"))
        .agg(F.avg("interest_mx").alias("_interest"))
    )
    priced = (
        snapshots.filter((F.col("grade") == "psa10") & F.col("median_usd").isNotNull())
        .groupBy("tcgplayer_id", _monday("captured_on").alias("_priced_week"))
        .agg(F.max_by("median_usd", "captured_on").cast("double").alias("_usd"))
    )
    lagged = searched.withColumn("lag_weeks", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))).withColumn(
        "_priced_week", F.date_add("_week", F.col("lag_weeks") * 7)
    )
    varies = (F.min("_interest") < F.max("_interest")) & (F.min("_usd") < F.max("_usd"))
    return (
        lagged.join(priced, ["tcgplayer_id", "_priced_week"])
        .groupBy("tcgplayer_id", "lag_weeks")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.when(varies, F.round(_correlation("_interest", "_usd"), 4)).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def term_interest_change(interest: DataFrame, as_of: date | str, days: int = 28) -> DataFrame:
    """Mean interest of each term in the last ``days`` days against as many days before."""
    end = F.lit(str(as_of)).cast("date")
    day = F.col("trend_date")
    recent = day > F.date_sub(end, days)
    return (
        interest.filter((day > F.date_sub(end, 2 * days)) & (day <= end))
        .groupBy("term")
        .agg(
            F.avg(F.when(recent, F.col("interest"))).alias("recent_mean"),
            F.avg(F.when(~recent, F.col("interest"))).alias("before_mean"),
        )
        .filter(F.col("recent_mean").isNotNull() & F.col("before_mean").isNotNull())
        .withColumn("ratio", F.try_divide("recent_mean", "before_mean"))
    )
