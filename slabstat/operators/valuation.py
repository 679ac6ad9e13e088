"""What graded cards should cost, will cost, and what buying them by the usual rule has earned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.money import round_cents_half_up
from slabstat.operators.graded import BUY_GRADES, latest_graded_prices
from slabstat.sources.tables import MONEY

# The ungraded card's price serves as one more price to compare with, under this name.
UNGRADED = "(market)"
# A price counts half as much for a forecast as one that is this many days younger.
HALF_LIFE = 30
# The price level of a card's other grades weighs as much as this many fresh prices of the grade itself.
LEVEL_WEIGHT = 1.0


def buy_rule_backtest(
    snapshots: DataFrame, cards: DataFrame, hold_days: int = 30, lo: float = 1, hi: float = 100, k: int = 45, share: float = 0.90
) -> DataFrame:
    """What the buy candidates of every capture day cost, and what they brought when sold ``hold_days`` later or after.

    Picks are the day's best sellers priced within [lo, hi], bought at a share
    of their median and sold at the first later median above 0.
    """
    order = [F.col("sales_count").desc(), F.col("tcgplayer_id").asc(), F.col("grade").asc()]
    offered = snapshots.filter(
        F.col("grade").isin(BUY_GRADES)
        & F.col("median_usd").between(F.lit(lo).cast(MONEY), F.lit(hi).cast(MONEY))
        & F.col("sales_count").isNotNull()
    ).join(cards.select("tcgplayer_id"), "tcgplayer_id")
    # Each task passes on its own best k rows of a day only.
    ranked = offered.withColumn("_place", F.row_number().over(Window.partitionBy("captured_on").orderBy(*order)))
    cost = round_cents_half_up(F.col("median_usd") * F.lit(str(share)).cast("decimal(6,4)")).cast(MONEY)
    picks = ranked.filter(F.col("_place") <= k).select(F.col("captured_on").alias("bought_on"), "tcgplayer_id", "grade", cost.alias("paid"))
    # No more than k rows a day, so that they can be sent to wherever the snapshots are.
    sales = (
        snapshots.filter("median_usd > 0")
        .join(F.broadcast(picks.drop("paid")), ["tcgplayer_id", "grade"])
        .filter(F.col("captured_on") >= F.date_add("bought_on", hold_days))
        .groupBy("bought_on", "tcgplayer_id", "grade")
        .agg(F.min_by("median_usd", "captured_on").alias("earned"))
    )
    total = lambda usd: F.coalesce(F.sum(F.when(F.col("earned").isNotNull(), F.col(usd))), F.lit(0)).cast("decimal(22,2)").alias(f"{usd}_usd")
    per_day = (
        picks.join(sales, ["bought_on", "tcgplayer_id", "grade"], "left")
        .groupBy(F.col("bought_on").alias("captured_on"))
        .agg(F.count("*").alias("picks"), F.count("earned").alias("sold"), total("paid"), total("earned"))
    )
    profit = 100 * (F.col("earned_usd") - F.col("paid_usd")).cast("double") / F.col("paid_usd").cast("double")
    return per_day.withColumn("profit_pct", F.when(F.col("sold") > 0, profit))


def fair_prices(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Today's graded prices beside the price that comparable ones suggest; a ratio below 1 means underpriced.

    Every other price of the card, the ungraded one among them, is raised by what
    this grade usually costs above that one on other cards, and steady
    differences count more.  A price never takes part in its own
    expectation.  Cards with one price only are held against their grade on
    other cards, or else against all other prices.
    """
    priced = latest_graded_prices(snapshots, cards).filter("median_usd > 0")
    own = priced.select("tcgplayer_id", "grade", F.log(F.col("median_usd").cast("double")).alias("own"))
    ungraded = cards.filter("market_usd > 0").select(
        "tcgplayer_id", F.lit(UNGRADED).alias("other_grade"), F.log(F.col("market_usd").cast("double")).alias("other")
    )
    others = own.select("tcgplayer_id", F.col("grade").alias("other_grade"), F.col("own").alias("other")).unionByName(ungraded)
    pairs = own.join(others, "tcgplayer_id").filter("grade != other_grade").withColumn("gap", F.col("own") - F.col("other"))
    usual = pairs.groupBy("grade", "other_grade").agg(
        F.count("*").alias("n"), F.sum("gap").alias("total"), F.sum(F.col("gap") * F.col("gap")).alias("squares")
    )
    elsewhere = F.col("n") - 1
    mean = (F.col("total") - F.col("gap")) / elsewhere
    spread = F.greatest(F.lit(0.0), (F.col("squares") - F.col("gap") * F.col("gap")) / elsewhere - mean * mean) + 1 / elsewhere
    compared = (
        pairs.join(usual.filter("n > 1"), ["grade", "other_grade"])
        .groupBy("tcgplayer_id", "grade")
        .agg((F.sum((F.col("other") + mean) / spread) / F.sum(1 / spread)).alias("compared"))
    )
    by_grade = own.groupBy("grade").agg(F.count("*").alias("n"), F.sum("own").alias("total"))
    everywhere = Window.partitionBy()  # over one row per grade
    by_grade = by_grade.withColumn("n_all", F.sum("n").over(everywhere)).withColumn("total_all", F.sum("total").over(everywhere))
    without_own = lambda total, n: F.when(F.col(n) > 1, (F.col(total) - F.col("own")) / (F.col(n) - 1))
    expected = F.exp(F.coalesce("compared", without_own("total", "n"), without_own("total_all", "n_all"), F.lit(0.0)))
    judged = own.join(by_grade, "grade").join(compared, ["tcgplayer_id", "grade"], "left")
    return (
        priced.join(judged.select("tcgplayer_id", "grade", expected.alias("expected_usd")), ["tcgplayer_id", "grade"])
        .withColumn("ratio", F.col("median_usd").cast("double") / F.col("expected_usd"))
        .select("tcgplayer_id", "grade", "name", "set_name", "median_usd", "expected_usd", "ratio")
    )


def price_forecast(snapshots: DataFrame, as_of: date | str, days: int = 28) -> DataFrame:
    """Price of every card and grade expected ``days`` after ``as_of``, beside the last one and the one that came true.

    Recent prices are averaged, and the fewer there are, the more the level of
    the card's other grades counts.
    """
    end = F.lit(str(as_of)).cast("date")
    key = ["tcgplayer_id", "grade"]
    priced = snapshots.filter("median_usd > 0")
    weight = F.greatest(F.pow(F.lit(0.5), F.datediff(end, "captured_on") / HALF_LIFE), F.lit(1e-200))
    past = priced.filter(F.col("captured_on") <= end).withColumn("_w", weight)
    own = past.groupBy(*key).agg(
        F.max_by("median_usd", "captured_on").alias("last_usd"),
        F.sum("_w").alias("weight"),
        (F.sum(F.col("_w") * F.log(F.col("median_usd").cast("double"))) / F.sum("_w")).alias("level"),
    )
    usual = own.groupBy("grade").agg(F.avg("level").alias("usual"))
    placed = own.join(usual, "grade")
    above = (F.sum((F.col("level") - F.col("usual")) * F.col("weight")) / F.sum("weight")).alias("above")
    forecast = F.exp(
        (F.col("level") * F.col("weight") + (F.col("usual") + F.col("above")) * LEVEL_WEIGHT) / (F.col("weight") + LEVEL_WEIGHT)
    )
    actual = priced.filter(F.col("captured_on") == F.date_add(end, days)).select(*key, F.col("median_usd").alias("actual_usd"))
    return (
        placed.join(placed.groupBy("tcgplayer_id").agg(above), "tcgplayer_id")
        .join(actual, key, "left")
        .select(*key, "last_usd", forecast.alias("forecast_usd"), "actual_usd")
    )


def _mean_error(guess: str) -> Column:
    return F.avg(F.abs(F.log(F.col(guess).cast("double") / F.col("actual_usd").cast("double"))))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean error (of the logarithm) of forecasts that can be checked, beside that of repeating the last price."""
    return forecasts.filter("actual_usd IS NOT NULL").agg(
        F.count("*").alias("checked"), _mean_error("forecast_usd").alias("forecast_error"), _mean_error("last_usd").alias("last_price_error")
    )
