"""Analyses of graded-card prices (PSA, CGC, BGS ... grades sold on eBay).

Inputs are the stored ``grade_snapshots`` (tcgplayer_id, captured_on, grade,
median_usd, average_usd, sales_count) and ``graded_cards`` dimension.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.currency import converted, price_text
from slabstat.functions.grades import grade_company, grade_label, grade_score
from slabstat.functions.money import MONEY, pct_change, round_cents_half_up
from slabstat.operators.ranking import rank_all, top_k
from slabstat.operators.snapshots import latest_capture

BUY_GRADES = ["psa9", "psa10", "cgc10"]
LADDER_GRADES = ["psa10", "psa9", "psa8"]


def with_grade_labels(df: DataFrame, grade: str = "grade") -> DataFrame:
    g = F.col(grade)
    return df.withColumn("company", grade_company(g)).withColumn("score", grade_score(g)).withColumn(
        "label", grade_label(g)
    )


def grade_labels(snapshots: DataFrame) -> DataFrame:
    """Company, score and display label for every stored grade key."""
    return with_grade_labels(snapshots.select("grade").distinct()).select("grade", "company", "score", "label")


def latest_graded_prices(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Priced grades of every card on the latest capture, with the card's name and set."""
    priced = latest_capture(snapshots).filter(F.col("median_usd").isNotNull())
    return priced.join(cards.select("tcgplayer_id", "name", "set_name"), "tcgplayer_id", "inner").select(
        "tcgplayer_id", "name", "set_name", "grade", "median_usd", "sales_count"
    )


def budget_screen(
    snapshots: DataFrame,
    cards: DataFrame,
    company: str = "PSA",
    score: str = "10",
    lo: float = 1,
    hi: float = 100,
) -> DataFrame:
    """Cards of one company and score priced within [lo, hi] today, best sellers first."""
    rows = with_grade_labels(latest_graded_prices(snapshots, cards)).filter(
        (F.col("company") == company)
        & (F.col("score") == score)
        & (F.col("median_usd") >= F.lit(lo).cast(MONEY))
        & (F.col("median_usd") <= F.lit(hi).cast(MONEY))
    )
    order = [F.col("sales_count").desc_nulls_last(), F.col("tcgplayer_id").asc(), F.col("grade").asc()]
    ranked = rank_all(rows, order)
    matches = ranked.agg(F.count(F.lit(1)).alias("matches"))
    return ranked.crossJoin(F.broadcast(matches)).select(
        "rank", "tcgplayer_id", "name", "set_name", "grade", "median_usd", "sales_count", "matches"
    )


def buy_candidates(snapshots: DataFrame, cards: DataFrame, lo: float = 1, hi: float = 100, k: int = 45) -> DataFrame:
    """Best-selling PSA 9, PSA 10 and CGC 10 cards priced within [lo, hi] today."""
    rows = (
        latest_capture(snapshots)
        .filter(
            F.col("grade").isin(BUY_GRADES)
            & (F.col("median_usd") >= F.lit(lo).cast(MONEY))
            & (F.col("median_usd") <= F.lit(hi).cast(MONEY))
            & F.col("sales_count").isNotNull()
        )
        .join(cards.select("tcgplayer_id", "name", "set_name"), "tcgplayer_id", "inner")
    )
    order = [F.col("sales_count").desc(), F.col("tcgplayer_id").asc(), F.col("grade").asc()]
    return top_k(rows, order, k).select(
        F.col("rank").cast("int").alias("rank"),
        "tcgplayer_id",
        "name",
        "set_name",
        "grade",
        "median_usd",
        "average_usd",
        "sales_count",
    )


def target_buy_band(candidates: DataFrame, lo: float = 0.85, hi: float = 0.90) -> DataFrame:
    """Target purchase range: lo and hi shares of the median, cents, halves away from zero."""
    m = F.col("median_usd")
    return candidates.select(
        "rank",
        "tcgplayer_id",
        "grade",
        "median_usd",
        round_cents_half_up(m * F.lit(str(lo)).cast("decimal(6,4)")).alias("buy_low"),
        round_cents_half_up(m * F.lit(str(hi)).cast("decimal(6,4)")).alias("buy_high"),
    )


def digest_label(grade: Column) -> Column:
    return (
        F.when(grade == "psa10", F.lit("PSA 10"))
        .when(grade == "psa9", F.lit("PSA 9"))
        .when(grade == "cgc10", F.lit("CGC 10"))
        .otherwise(F.upper(grade))
    )


def candidate_digest(candidates: DataFrame) -> DataFrame:
    """The candidates as one newline-joined text block in rank order (a bounded top-k input)."""
    none = F.lit("None")
    line = F.concat(
        F.lit("- "),
        F.coalesce(F.col("name"), none),
        F.lit(" ("),
        F.coalesce(F.col("set_name"), none),
        F.lit(") | GRADO: "),
        digest_label(F.col("grade")),
        F.lit(" | precio mercado (mediana venta eBay): $"),
        F.coalesce(F.bround(F.col("median_usd"), 0).cast("bigint").cast("string"), none),
        F.lit(" | ventas: "),
        F.coalesce(F.col("sales_count").cast("string"), none),
    )
    lines = candidates.select("rank", line.alias("line")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_l")
    )
    return lines.select(
        F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("digest"),
        F.size("_l").cast("int").alias("lines"),
    )


def ladder_order() -> list[Column]:
    """Sales descending (nulls last), then name, set and image ascending (nulls last)."""
    return [
        F.col("sales").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("set_name").asc_nulls_last(),
        F.col("image_url").asc_nulls_last(),
    ]


def ladder_rows(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Unranked ladder: one row per (name, set_name, image_url) of the latest capture."""
    rows = latest_capture(snapshots).join(
        cards.select("tcgplayer_id", "name", "set_name", "image_url"), "tcgplayer_id", "inner"
    )
    aggs = [F.max(F.when(F.col("grade") == g, F.col("median_usd"))).alias(g) for g in LADDER_GRADES]
    ladder = rows.groupBy("name", "set_name", "image_url").agg(*aggs, F.max("sales_count").alias("sales"))
    return ladder.withColumn(
        "premium_pct", F.when(F.col("psa9") != 0, pct_change(F.col("psa9"), F.col("psa10"), 0))
    )


def grade_ladder(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Grade price ladder per card on the latest capture, ranked by sales."""
    return rank_all(ladder_rows(snapshots, cards), ladder_order()).select(
        "rank", "name", "set_name", "image_url", "psa10", "psa9", "psa8", "sales", "premium_pct"
    )


def featured_grade_ladder(snapshots: DataFrame, cards: DataFrame, fx: DataFrame, k: int = 12) -> DataFrame:
    """The k best-selling ladder rows with their prices in three currencies."""
    top = top_k(ladder_rows(snapshots, cards), ladder_order(), k).crossJoin(F.broadcast(fx))
    texts = [price_text(F.col(g), F.col("usd_mxn"), F.col("usd_jpy")).alias(f"{g}_text") for g in LADDER_GRADES]
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "name", "set_name", "image_url", "psa10", "psa9", "psa8", "sales", "premium_pct", *texts,
    )


def sales_by_name(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Highest sales count per card name on the latest capture, across sets and grades."""
    rows = latest_capture(snapshots).join(cards.select("tcgplayer_id", "name"), "tcgplayer_id", "inner")
    return rows.groupBy("name").agg(F.max("sales_count").alias("sales"))


def grade_facets(snapshots: DataFrame, cards: DataFrame) -> DataFrame:
    """Companies and their scores among today's priced grades; '*' covers all."""
    labelled = with_grade_labels(latest_graded_prices(snapshots, cards)).select("company", "score")
    per_company = labelled.groupBy("company").agg(F.collect_set("score").alias("_s"))
    overall = labelled.agg(F.collect_set("score").alias("_s")).select(F.lit("*").alias("company"), "_s")
    # One row per grading company: a small table.
    every = Window.partitionBy(F.lit(1))
    has_psa = F.max((F.col("company") == "PSA").cast("int")).over(every) == 1
    first = F.min("company").over(every)
    facets = per_company.select(
        "company",
        F.sort_array("_s", asc=False).alias("scores"),
        F.when(has_psa, F.col("company") == "PSA").otherwise(F.col("company") == first).alias("is_default"),
    )
    return facets.unionByName(
        overall.select("company", F.sort_array("_s", asc=False).alias("scores"), F.lit(False).alias("is_default"))
    )


def multi_currency(prices: DataFrame, fx: DataFrame, amount: str = "median_usd") -> DataFrame:
    """Prices in USD, MXN and JPY with a display text (fx is a single-row table)."""
    rows = prices.crossJoin(F.broadcast(fx))
    usd = F.col(amount)
    return rows.select(
        "tcgplayer_id",
        "grade",
        usd.alias("usd"),
        converted(usd, F.col("usd_mxn")).alias("mxn"),
        converted(usd, F.col("usd_jpy")).alias("jpy"),
        price_text(usd, F.col("usd_mxn"), F.col("usd_jpy")).alias("text"),
    )


def with_price_text(df: DataFrame, fx: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add display texts (``out -> amount column``) rendered with the single fx row."""
    rows = df.crossJoin(F.broadcast(fx))
    for out, amount in columns.items():
        rows = rows.withColumn(out, price_text(F.col(amount), F.col("usd_mxn"), F.col("usd_jpy")))
    return rows.drop("usd_mxn", "usd_jpy")


def weekly_price_change(
    snapshots: DataFrame, cards: DataFrame, as_of: date | str = "2025-06-30", lookback: int = 8
) -> DataFrame:
    """Per card and grade: latest priced median against the earliest one of the window.

    The window is [as_of - lookback, as_of].  A pair needs a priced row in the
    window, so its latest priced row lies there too: one aggregation over the
    window suffices and older history is never read.
    """
    end = F.lit(str(as_of)).cast("date")
    rows = snapshots.filter(
        F.col("median_usd").isNotNull()
        & (F.col("captured_on") <= end)
        & (F.col("captured_on") >= F.date_sub(end, lookback))
    )
    per_pair = rows.groupBy("tcgplayer_id", "grade").agg(
        F.min_by("median_usd", "captured_on").alias("before_usd"),
        F.max_by("median_usd", "captured_on").alias("now_usd"),
    )
    return per_pair.join(cards.select("tcgplayer_id", "name", "set_name"), "tcgplayer_id", "inner").select(
        "tcgplayer_id",
        "grade",
        "name",
        "set_name",
        "before_usd",
        "now_usd",
        pct_change(F.col("before_usd"), F.col("now_usd"), 1).alias("change_pct"),
    )


def weekly_drops(
    changes: DataFrame,
    company: str | None = None,
    score: str | None = None,
    lo: float = 0,
    hi: float = 1000,
    k: int = 30,
) -> DataFrame:
    """Steepest weekly drops, optionally for one company and score and a price band."""
    rows = with_grade_labels(changes).filter(
        (F.col("change_pct") < 0)
        & (F.col("now_usd") >= F.lit(lo).cast(MONEY))
        & (F.col("now_usd") <= F.lit(hi).cast(MONEY))
    )
    if company is not None:
        rows = rows.filter(F.col("company") == company)
    if score is not None:
        rows = rows.filter(F.col("score") == score)
    order = [F.col("change_pct").asc(), F.col("tcgplayer_id").asc(), F.col("grade").asc()]
    return top_k(rows, order, k).select(
        F.col("rank").cast("int").alias("rank"),
        "tcgplayer_id", "grade", "label", "name", "set_name", "before_usd", "now_usd", "change_pct",
    )


def top_sellers(snapshots: DataFrame, cards: DataFrame, k: int = 40) -> DataFrame:
    """Cards with the highest sales count on the latest capture."""
    rows = latest_capture(snapshots).join(cards.select("tcgplayer_id", "name"), "tcgplayer_id", "inner")
    per_card = rows.groupBy("tcgplayer_id", "name").agg(F.max("sales_count").alias("sales"))
    order = [F.col("sales").desc_nulls_last(), F.col("tcgplayer_id").asc(), F.col("name").asc_nulls_last()]
    return top_k(per_card, order, k).select(F.col("rank").cast("int").alias("rank"), "tcgplayer_id", "name", "sales")


def card_grade_table(grades: DataFrame, fx: DataFrame) -> DataFrame:
    """Per searched card (seq, hit): its grades, dearest first, with prices in three currencies.

    ``grades`` are grade-price rows of search responses.  One card has a
    handful of grades, so the per-card window is small.
    """
    per_card = Window.partitionBy("seq", "hit").orderBy(
        F.coalesce(F.col("median_usd"), F.lit(0).cast(MONEY)).desc(), F.col("grade"), F.col("raw_grade")
    )
    rows = with_price_text(grades, fx, {"price_text": "median_usd"})
    return rows.select(
        "seq",
        "hit",
        "tcgplayer_id",
        "raw_grade",
        F.row_number().over(per_card).cast("int").alias("rank"),
        grade_company(F.col("grade")).alias("company"),
        grade_score(F.col("grade")).alias("score"),
        "median_usd",
        "price_text",
        "sales_count",
    )
