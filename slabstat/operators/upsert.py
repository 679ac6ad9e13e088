"""Idempotent upserts (insert, or update on key conflict) as DataFrame plans.

``merge`` reproduces ``INSERT ... ON CONFLICT DO UPDATE``: a stored row whose
key is in the batch takes the batch's values of the updated columns (an
incoming null overwrites) and keeps the rest; a new key is inserted with all
batch values; nothing is deleted.  Columns are chosen by a row-presence flag,
never by ``coalesce``, so nulls in the batch are honoured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a struct of the given columns)."""
    others = [c for c in batch.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        batch.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), order_struct).alias("_top"))
        .select(*keys, "_top.*")
    )


def merge(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Merge a batch (one row per key) into the current rows.

    Columns of ``current`` outside ``keys`` and ``update_cols`` keep their
    stored value for existing keys and take the batch value for new keys.
    """
    columns = current.columns
    values = [c for c in columns if c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_batch"))
    cur = current.select(*columns, F.lit(True).alias("_in_current"))
    joined = cur.join(b, list(keys), "full_outer")
    out = []
    for c in values:
        if c in update_cols:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_current"), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
    return joined.select(*keys, *out).select(*columns)


def touched_dates(batch: DataFrame, partition_col: str = "captured_on") -> list:
    """Distinct capture dates a batch writes to.

    The list is bounded by the number of calendar days in the batch, so it is
    collected and used as a static partition filter: the scan of the stored
    table then reads only those dates, whatever the optimizer's estimates.
    """
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def merge_partitions(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_col: str = "captured_on",
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into a date-partitioned table, touching only its dates.

    Returns ``(rewritten, untouched)``: the merged rows of the dates the batch
    writes to, and the stored rows of every other date.
    """
    dates = touched_dates(batch, partition_col)
    in_scope = current.filter(F.col(partition_col).isin(dates))
    untouched = current.filter(~F.col(partition_col).isin(dates))
    return merge(in_scope, batch.filter(F.col(partition_col).isNotNull()), keys, update_cols), untouched
