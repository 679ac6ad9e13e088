"""Search interest set against sales.

Best sellers get a short web-search term each; landed interest series for
those terms become ``card_interest`` rows (one full series per capture day);
mean interest per card name is then ranked next to the card's sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.money import whole_half_even
from slabstat.functions.terms import search_term
from slabstat.operators.ranking import rank_all
from slabstat.operators.snapshots import latest_capture
from slabstat.sources.landing import utc_date

TERMS_PER_REQUEST = 5


def search_terms(cards: DataFrame) -> DataFrame:
    """A web-search term of at most four words for every graded card name."""
    return cards.select("tcgplayer_id", "name", search_term(F.col("name")).alias("search_term"))


def search_term_plan(sellers: DataFrame, batch: int = TERMS_PER_REQUEST) -> DataFrame:
    """Request plan from ranked top sellers (a bounded top-k input).

    Empty terms are dropped; a repeated term keeps its best-ranked card; the
    survivors are numbered in rank order and grouped into requests of
    ``batch`` terms.
    """
    terms = sellers.select("rank", "tcgplayer_id", F.col("name").alias("card_name"), search_term(F.col("name")).alias("search_term"))
    terms = terms.filter(F.col("search_term") != "")
    best = terms.groupBy("search_term").agg(F.min_by(F.struct("rank", "tcgplayer_id", "card_name"), "rank").alias("_b"))
    numbered = best.select("search_term", "_b.*").withColumn(
        "term_no", F.row_number().over(Window.orderBy("rank")).cast("int")
    )
    return numbered.select(
        "search_term",
        "tcgplayer_id",
        "card_name",
        "term_no",
        (F.floor((F.col("term_no") - 1) / batch) + 1).cast("int").alias("batch_no"),
    )


def planned_points(points: DataFrame, plan: DataFrame) -> DataFrame:
    """Interest points of requests that name planned terms.

    ``points`` are long interest rows (seq, fetched_at, term, trend_date,
    interest) already restricted to requests whose terms are all planned.
    """
    return points.join(F.broadcast(plan.select("search_term", "tcgplayer_id", "card_name")), F.col("term") == F.col("search_term"))


def interest_by_card(points: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach each planned term's card to its landed points, giving card-interest rows.

    The plan has at most a few dozen rows (top sellers), so it is broadcast.
    Per (search_term, trend_date, captured_on) the highest seq wins.
    """
    rows = planned_points(points, plan).select(
        "seq",
        "search_term",
        "trend_date",
        utc_date(F.col("fetched_at")).alias("captured_on"),
        "tcgplayer_id",
        "card_name",
        F.col("interest").alias("interest_mx"),
    )
    keys = ["search_term", "trend_date", "captured_on"]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct("tcgplayer_id", "card_name", "interest_mx"), "seq").alias("_r"))
        .select(*keys, "_r.*")
    )


def mean_interest(interest: DataFrame) -> DataFrame:
    """Mean interest per card name on the latest capture.

    Each row gets its term's mean over the capture; then per card name the row
    with the newest trend date (ties: smallest term) supplies term and mean.
    """
    latest = latest_capture(interest)
    means = latest.groupBy("search_term").agg(F.avg("interest_mx").alias("mean_interest"))
    # Newest date first, then smallest term: the minimum of (-day number, term).
    newest_first = F.struct((-F.unix_date("trend_date")).alias("d"), F.col("search_term").alias("t"))
    per_name = latest.groupBy("card_name").agg(F.min_by("search_term", newest_first).alias("search_term"))
    return per_name.join(means, "search_term").select("card_name", "search_term", "mean_interest")


def demand_ranking(means: DataFrame, sales: DataFrame) -> DataFrame:
    """Cards ranked by rounded mean interest beside their sales; no signal, no row."""
    rows = means.join(sales.withColumnRenamed("name", "card_name"), "card_name", "left").select(
        "card_name", "search_term", whole_half_even(F.col("mean_interest")).alias("interest"), "sales"
    )
    rows = rows.filter(F.col("interest").isNotNull() & (F.col("interest") != 0))
    order = [F.col("interest").desc(), F.col("card_name").asc_nulls_last(), F.col("search_term").asc()]
    return rank_all(rows, order).select("rank", "card_name", "search_term", "interest", "sales")


def default_names(means: DataFrame, n: int = 4) -> DataFrame:
    """The first n card names in text order (nulls excluded): a small table."""
    return means.filter(F.col("card_name").isNotNull()).select("card_name").distinct().orderBy("card_name").limit(n)


def selected_interest_series(interest: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Latest-capture interest points of up to five chosen card names."""
    means = mean_interest(interest)
    if names is None:
        chosen = default_names(means)
    else:
        if len(names) > 5:
            raise ValueError("choose at most five card names")
        chosen = interest.sparkSession.createDataFrame([(n,) for n in names], "card_name string")
    terms = means.join(F.broadcast(chosen), "card_name", "left_semi").select("search_term")
    return latest_capture(interest).join(F.broadcast(terms), "search_term", "left_semi").select(
        "trend_date", "search_term", "card_name", "interest_mx"
    )


def interest_pivot(series: DataFrame) -> DataFrame:
    """The chosen series as a date x card-name table of mean interest, in long form."""
    return series.groupBy("trend_date", "card_name").agg(
        F.avg("interest_mx").cast("double").alias("mean_interest")
    )
