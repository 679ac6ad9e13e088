"""Price history of single graded cards: coverage facts and date-by-grade tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHART_GRADES = ["psa10", "psa9"]


def history_label(name: Column, set_name: Column) -> Column:
    return F.concat(name, F.lit(" ("), F.coalesce(set_name, F.lit("")), F.lit(")"))


def cards_with_history(cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Graded cards with at least one snapshot, labelled ``name (set)``."""
    return cards.join(snapshots.select("tcgplayer_id").distinct(), "tcgplayer_id", "left_semi").select(
        "tcgplayer_id", "name", "set_name", history_label(F.col("name"), F.col("set_name")).alias("label")
    )


def most_captured_card(snapshots: DataFrame) -> DataFrame:
    """One row: the card with the most snapshot rows (ties: smallest id as text)."""
    counts = snapshots.groupBy("tcgplayer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col("tcgplayer_id").asc()).limit(1).select("tcgplayer_id")


def history_coverage(snapshots: DataFrame) -> DataFrame:
    """Per card: priced days, grades, default chart grades, and whether a chart is possible.

    Everything is built from aggregates combined before their shuffle (first
    and last date per card and grade, distinct days per card), so a card with
    a long history never sends its raw rows to one task.
    """
    priced = snapshots.filter(F.col("median_usd").isNotNull()).select("tcgplayer_id", "grade", "captured_on")
    per_grade = priced.groupBy("tcgplayer_id", "grade").agg(
        F.min("captured_on").alias("_first"), F.max("captured_on").alias("_last")
    )
    per_card = per_grade.groupBy("tcgplayer_id").agg(
        F.array_sort(F.collect_list(F.struct("grade", "_first", "_last"))).alias("_g")
    )
    days = (
        priced.select("tcgplayer_id", "captured_on").distinct()
        .groupBy("tcgplayer_id").agg(F.count(F.lit(1)).alias("days"))
    )
    grades = F.transform("_g", lambda x: x["grade"])
    wanted = F.array(*[F.lit(g) for g in DEFAULT_CHART_GRADES])
    present = F.filter(wanted, lambda g: F.array_contains(grades, g))
    defaults = F.when(F.size(present) > 0, present).otherwise(F.slice(grades, 1, 3))
    out = per_card.select("tcgplayer_id", grades.alias("grades"), defaults.alias("default_grades"), "_g")
    chosen = F.filter("_g", lambda x: F.array_contains(F.col("default_grades"), x["grade"]))
    first = F.array_min(F.transform(chosen, lambda x: x["_first"]))
    last = F.array_max(F.transform(chosen, lambda x: x["_last"]))
    return out.join(days, "tcgplayer_id").select(
        "tcgplayer_id",
        "days",
        "grades",
        "default_grades",
        F.coalesce(first < last, F.lit(False)).alias("chartable"),
    )


def price_history_pivot(
    snapshots: DataFrame, card: DataFrame, grades: Sequence[str] = tuple(DEFAULT_CHART_GRADES)
) -> DataFrame:
    """One card's priced history as a date x grade table of mean medians.

    ``card`` is a one-row table naming the card; the explicit grade list fixes
    the output schema and spares the pivot a pass to find its values.
    """
    rows = snapshots.join(F.broadcast(card), "tcgplayer_id", "left_semi").filter(
        F.col("median_usd").isNotNull() & F.col("grade").isin(list(grades))
    )
    return (
        rows.groupBy("captured_on")
        .pivot("grade", list(grades))
        .agg(F.avg(F.col("median_usd").cast("double")))
        .select("captured_on", *[F.col(g).cast("double").alias(g) for g in grades])
    )


def card_history_chart(cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For the card with the most history: coverage facts and date x default-grade prices."""
    labelled = cards_with_history(cards, snapshots)
    counts = snapshots.join(labelled.select("tcgplayer_id"), "tcgplayer_id", "left_semi").groupBy(
        "tcgplayer_id"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    card = counts.orderBy(F.col("_rows").desc(), F.col("tcgplayer_id").asc()).limit(1).select("tcgplayer_id")
    own = snapshots.join(F.broadcast(card), "tcgplayer_id", "left_semi")
    coverage = history_coverage(own)
    facts = coverage.join(labelled.select("tcgplayer_id", "label"), "tcgplayer_id")
    rows = own.filter(F.col("median_usd").isNotNull()).join(F.broadcast(facts), "tcgplayer_id").filter(
        F.array_contains(F.col("default_grades"), F.col("grade"))
    )
    return rows.select(
        "tcgplayer_id",
        "label",
        "captured_on",
        "grade",
        F.col("median_usd").cast("double").alias("median_usd"),
        "chartable",
    )
