"""Joins and connected components that stay spread out when one group has most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.store import Store

# A group with more than this part of all rows is joined by broadcast, so that
# its rows stay where they are.  There can be no more than 1 / HOT_SHARE of them.
HOT_SHARE = 1 / 1000
MAX_SENT_ROWS = 1_000_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Give every row the columns of its group; ``groups`` has one row per ``key`` with the group's ``size``."""
    is_hot = F.col(size) > max(1, rows.count() * HOT_SHARE)
    hot = groups.filter(is_hot)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(groups.filter(~is_hot), key))


def sent_if_small(ids: DataFrame, entries: int | None = None) -> DataFrame:
    """Mark a table of ids to be sent to every executor where it has few rows; a larger one is joined by shuffle.

    This spares shuffling the texts that it is joined with.  Where rows hold
    lists, ``entries`` is how many elements these have at most.
    """
    return F.broadcast(ids) if (ids.count() if entries is None else entries) <= MAX_SENT_ROWS else ids


def connected(links: DataFrame, store: Store) -> DataFrame:
    """The smallest id reachable from each id in ``links (a, b)``: id, component.

    Links are replaced by links to smaller and smaller ids until each id has a
    single one, to the smallest of its component (the alternating star method).
    Every step keeps the components as they are and takes one pass over the
    links, and the number of steps grows with the logarithm of the size of the
    largest component.  Links that have this form already take no step.
    """
    links = store.stage("links", _downward(links.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    while not _in_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = store.stage("links", _to_smallest(_to_smallest_of_all(both)))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _in_stars(links: DataFrame) -> bool:
    """Whether every id has either one link, to a smaller id, or links to larger ids only."""
    larger = links.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    smaller = links.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    ends = larger.unionByName(smaller).groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.filter("down + up > 1").count() == 0


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _to_smallest_of_all(both: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id around it."""
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _downward(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))
