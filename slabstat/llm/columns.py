"""Column expressions on whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter, ``É`` for one, as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; an empty array for a text without any."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` and the lambdas in it use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sum(values: Column) -> Column:
    """For each element of an array of longs, the sum up to and including it."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("sums"))
    return F.aggregate(
        values,
        start,
        lambda acc, v: F.struct(
            (acc["sum"] + v).alias("sum"), F.array_append(acc["sums"], acc["sum"] + v).alias("sums")
        ),
        lambda acc: acc["sums"],
    )


MATCHES = "array<struct<start:bigint,until:bigint,value:string,before:string>>"


def find_all(text: Column, pattern: str, context: int = 40) -> Column:
    """All matches of a pattern, leftmost first and without overlap, in time linear in the text.

    Positions are code points from 0, ``until`` is exclusive, and ``before``
    holds up to ``context`` characters between a match and the one before it.
    """

    def located(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda value, i: (F.length(F.get(gaps, i)) + F.length(value)).cast("long"))
        return bind(
            running_sum(steps),
            lambda ends: F.transform(
                found,
                lambda value, i: F.struct(
                    (F.get(ends, i) - F.length(value)).alias("start"),
                    F.get(ends, i).alias("until"),
                    value.alias("value"),
                    F.right(F.get(gaps, i), F.lit(context)).alias("before"),
                ),
            ),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(
            F.size(found) > 0, bind(F.split(text, pattern, -1), lambda gaps: located(found, gaps))
        ).otherwise(F.array().cast(MATCHES)),
    )
