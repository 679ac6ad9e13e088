"""Properties: idempotent upserts with unique keys; results independent of partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from slabstat.operators.ingest import reduce_grade_rows, upsert_grade_snapshots
from slabstat.plans import demand, market, raw
from slabstat.sources.tables import GRADE_SNAPSHOTS
from tests.compare import rows_of_spark

DAYS = [dt.date(2025, 6, d) for d in (28, 29, 30)]
GRADES = ["psa10", "psa9", "cgc95"]
prices = st.one_of(st.none(), st.decimals(min_value=0, max_value=999, places=2))
stored_row = st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(DAYS), st.sampled_from(GRADES), prices, prices,
                       st.one_of(st.none(), st.integers(0, 50)))
batch_row = st.tuples(st.integers(1, 40), st.integers(0, 2), st.sampled_from(["PSA_10", "psa10", "psa9", "cgc9.5"]),
                      st.sampled_from(["1", "2", "4"]), st.sampled_from(DAYS[1:]), st.sampled_from(GRADES), prices, prices,
                      st.one_of(st.none(), st.integers(0, 50)))
BATCH = ("seq bigint, hit int, raw_grade string, tcgplayer_id string, captured_on date, grade string, "
         "median_usd decimal(12,2), average_usd decimal(12,2), sales_count bigint")


def _table(spark, rows):
    unique = {}
    for r in rows:
        unique.setdefault(r[:3], r)
    return spark.createDataFrame(list(unique.values()), GRADE_SNAPSHOTS)


@settings(max_examples=15, deadline=None)
@given(st.lists(stored_row, max_size=12), st.lists(batch_row, max_size=12))
def test_grade_upsert_is_idempotent_and_keeps_keys_unique(spark, stored, batch):
    current = _table(spark, stored)
    b = spark.createDataFrame(batch, BATCH)
    once = upsert_grade_snapshots(current, b)
    once = once[0].unionByName(once[1])
    twice = upsert_grade_snapshots(once, b)
    twice = twice[0].unionByName(twice[1])
    rows = rows_of_spark(once)
    assert rows == rows_of_spark(twice)
    keys = [r[:3] for r in rows]
    assert len(keys) == len(set(keys))
    # Every stored key survives; every batch key is present with the winning values.
    assert {r[:3] for r in rows_of_spark(current)} <= set(keys)
    winners = {tuple(r[:3]): r[3:] for r in rows_of_spark(reduce_grade_rows(b))}
    by_key = {r[:3]: r[3:] for r in rows}
    for k, v in winners.items():
        assert by_key[k] == v


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    jobs = [market.grade_ladder, market.budget_screen, raw.best_variant, demand.demand_ranking, market.history_coverage]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of_spark(j(spark, sf001)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of_spark(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many

