"""Operators on small hand-built tables, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slabstat.operators import demand, graded, history, raw
from slabstat.operators.flatten import grade_prices, unique_movers
from slabstat.operators.ingest import (
    upsert_catalog_cards,
    upsert_grade_snapshots,
    upsert_graded_cards,
    upsert_card_interest,
)
from slabstat.operators.ranking import rank_all
from slabstat.sources import landing
from slabstat.sources.tables import CARD_INTEREST, CATALOG_CARDS, GRADE_SNAPSHOTS, GRADED_CARDS, RESPONSES

D = dt.date
TS = dt.datetime(2025, 6, 30, 12, 0)


def snaps(spark, rows):
    return spark.createDataFrame(rows, GRADE_SNAPSHOTS)


def cards(spark, rows):
    return spark.createDataFrame(rows, GRADED_CARDS)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def responses(spark, rows):
    """rows: (seq, feed, run_id, request_key, page, status, body)."""
    return spark.createDataFrame([(s, f, r, k, p, st, TS, b) for s, f, r, k, p, st, b in rows], RESPONSES)


def test_catalog_page_walk_stops_at_failure_and_total(spark):
    page = lambda ids, total: '{"data": [%s], "totalCount": %s}' % (",".join('{"id": "%s"}' % i for i in ids), total)
    rows = [
        (1, "catalog", "r1", "s1", 1, 200, page(["a", "b"], 6)),
        (2, "catalog", "r1", "s1", 2, 500, '{"error": "boom"}'),
        (3, "catalog", "r1", "s1", 3, 200, page(["e", "f"], 6)),
        (4, "catalog", "r2", "s1", 1, 200, page(["a"], "null")),
        (5, "catalog", "r2", "s1", 2, 200, page(["z"], 6)),
        (6, "catalog", "r3", "s2", 2, 200, page(["q"], 6)),
        (7, "catalog", "r4", "s3", 1, 200, page(["x"], 600)),
        (8, "catalog", "r4", "s3", 3, 200, page(["y"], 600)),
    ]
    out = landing.catalog_pages(responses(spark, rows), page_size=2)
    got = sorted((r.run_id, r.page, r.pos) for r in out.collect())
    # r1: page 2 failed, so only page 1; r2: missing total means page 1 is last;
    # r3: no page 1; r4: page 2 missing.
    assert got == [("r1", 1, 0), ("r1", 1, 1), ("r2", 1, 0), ("r4", 1, 0)]


def test_set_page_walk_stops_after_short_page(spark):
    page = lambda n: '{"data": [%s]}' % ",".join('{"id": %d}' % i for i in range(n))
    rows = [
        (1, "sets", "r1", "Set A", 1, 200, page(3)),
        (2, "sets", "r1", "Set A", 2, 200, page(2)),
        (3, "sets", "r1", "Set A", 3, 200, page(3)),
        (4, "sets", "r1", "Set B", 1, 200, page(3)),
        (5, "sets", "r1", "Set B", 2, 200, '{"data": []}'),
        (6, "sets", "r1", "Set C", 1, 200, "<html>not json</html>"),
        (7, "sets", "r1", "Set A", 1, 200, page(3)),
    ]
    out = landing.set_pages(responses(spark, rows), page_size=3)
    got = sorted((r.request_key, r.page) for r in out.select("request_key", "page").distinct().collect())
    assert got == [("Set A", 1), ("Set A", 2), ("Set B", 1)]


def test_lookup_results_shapes(spark):
    rows = [
        (1, "watch", "r", "k", None, 200, '{"data": [{"id": 1}, 5, {"id": 2}]}'),
        (2, "watch", "r", "k", None, 200, '{"data": {"id": 3}}'),
        (3, "watch", "r", "k", None, 200, '{"data": {}}'),
        (4, "watch", "r", "k", None, 200, '{"data": null}'),
        (5, "watch", "r", "k", None, 404, '{"data": [{"id": 9}]}'),
        (6, "search", "r", "k", None, 200, '[{"id": 7}]'),
        (1, "watch", "r", "k", None, 200, '{"data": [{"id": 1}, 5, {"id": 2}]}'),
    ]
    got = sorted((r.seq, r.hit) for r in landing.lookup_results(responses(spark, rows)).collect())
    assert got == [(1, 0), (1, 2), (2, 0)]
    first = sorted((r.seq, r.hit) for r in landing.lookup_results(responses(spark, rows), first_only=True).collect())
    assert first == [(1, 0), (2, 0)]


def test_grade_prices_skip_scalar_entries(spark):
    recs = spark.createDataFrame(
        [(1, 0, TS, '{"tcgPlayerId": 7, "ebay": {"salesByGrade": {"psa10": {"medianPrice": 5}, "total": 3, "psa9": {}, "PSA_10": {"count": 2.0}}}}')],
        "seq bigint, hit int, fetched_at timestamp, card string",
    )
    got = sorted((r.raw_grade, r.grade, r.median_usd, r.sales_count) for r in grade_prices(recs).collect())
    assert got == [("PSA_10", "psa10", None, 2), ("psa10", "psa10", Decimal("5.00"), None), ("psa9", "psa9", None, None)]


def test_unique_movers_keeps_first_occurrence(spark):
    lists = spark.createDataFrame(
        [("r", "mostActive", 1, 0, "7", "A"), ("r", "mostActive", 1, 1, "3", "B"), ("r", "volumeMovers", 2, 0, "3", "C"),
         ("r", "volumeMovers", 2, 1, "9", "D"), ("r", "volumeMovers", 2, 2, None, "E"), ("r", "newLows", 7, 0, "", "F")],
        "run_id string, category string, category_rank int, pos int, tcgplayer_id string, name string",
    )
    for c in ["set_name", "card_number", "rarity", "image_url"]:
        lists = lists.withColumn(c, F.lit(None).cast("string"))
    lists = lists.withColumn("current_price", F.lit(None).cast("double"))
    got = [(r.tcgplayer_id, r.list_order, r.name) for r in unique_movers(lists).orderBy("list_order").collect()]
    assert got == [("7", 1, "A"), ("3", 2, "B"), ("9", 3, "D")]


def test_grade_ladder_premium(spark):
    s = snaps(spark, [
        ("1", D(2025, 6, 30), "psa10", money(150), None, 3),
        ("1", D(2025, 6, 30), "psa9", money(60), None, 8),
        ("1", D(2025, 6, 30), "cgc10", money(90), None, 20),
        ("2", D(2025, 6, 30), "psa10", money(50), None, None),
        ("2", D(2025, 6, 30), "psa9", money(0), None, None),
        ("3", D(2025, 6, 29), "psa10", money(500), None, 99),
    ])
    c = cards(spark, [("1", "A", "X", None, None, "img1", None, None), ("2", "B", "Y", None, None, None, None, None),
                      ("3", "C", "Z", None, None, None, None, None)])
    got = {r.name: r for r in graded.grade_ladder(s, c).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].premium_pct == 150.0 and got["A"].sales == 20 and got["A"].psa8 is None and got["A"].rank == 1
    assert got["B"].premium_pct is None and got["B"].rank == 2


def test_window_change_endpoints(spark):
    from slabstat.sources.tables import VARIANT_SNAPSHOTS

    rows = [
        ("a", D(2025, 6, 1), "holofoil", money(4.00)), ("a", D(2025, 6, 30), "holofoil", money(3.51)),
        ("b", D(2025, 6, 1), "holofoil", money(0.99)), ("b", D(2025, 6, 30), "holofoil", money(5)),
        ("c", D(2025, 6, 1), "holofoil", None), ("c", D(2025, 6, 30), "holofoil", money(5)),
        ("d", D(2025, 6, 30), "holofoil", money(5)),
        ("e", D(2025, 6, 1), "holofoil", money(2)), ("e", D(2025, 6, 15), "holofoil", money(3)),
        ("e", D(2025, 6, 30), "holofoil", None),
    ]
    v = spark.createDataFrame([r + (None, None, None) for r in rows], VARIANT_SNAPSHOTS)
    cat = spark.createDataFrame([(k, k.upper(), "S", None, None, None, None, None, None, None) for k in "abcde"], CATALOG_CARDS)
    got = {r.card_id: r.change_pct for r in raw.window_price_change(v, cat, "2025-06-30", 30).collect()}
    assert got == {"a": -12.3, "e": None}


def test_weekly_change_window(spark):
    s = snaps(spark, [
        ("1", D(2025, 6, 21), "psa10", money(200), None, 1), ("1", D(2025, 6, 22), "psa10", money(100), None, 1),
        ("1", D(2025, 6, 29), "psa10", money(80), None, 1), ("1", D(2025, 6, 30), "psa10", None, None, 1),
        ("2", D(2025, 6, 25), "psa10", money(10), None, 1),
        ("3", D(2025, 6, 10), "psa10", money(10), None, 1),
    ])
    c = cards(spark, [(i, "n", "s", None, None, None, None, None) for i in "123"])
    got = {r.tcgplayer_id: (r.before_usd, r.now_usd, r.change_pct) for r in graded.weekly_price_change(s, c, "2025-06-30").collect()}
    assert got == {"1": (money(100), money(80), -20.0), "2": (money(10), money(10), 0.0)}


def test_demand_ranking_rounds_half_to_even(spark):
    means = spark.createDataFrame([("A", "a", 0.5), ("B", "b", 1.5), ("C", "c", 2.5)], "card_name string, search_term string, mean_interest double")
    sales = spark.createDataFrame([("B", 4)], "name string, sales bigint")
    got = [(r.card_name, r.interest, r.sales) for r in demand.demand_ranking(means, sales).orderBy("rank").collect()]
    assert got == [("B", 2, 4), ("C", 2, None)]


def test_rank_all_is_a_dense_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = [r.k for r in rank_all(df, [F.col("k").desc()]).orderBy("rank").collect()]
    assert got == list(range(4999, -1, -1))


def test_upsert_catalog_updates_some_columns_only(spark):
    current = spark.createDataFrame([("c1", "A", "X", "s", "1", "R", "img", "url", None, None)], CATALOG_CARDS)
    batch = spark.createDataFrame(
        [(2, "c1", "B", "Y", "s2", "9", None, "img2", "url2", None, TS), (1, "c1", "Z", "W", "s3", "8", "Q", "i", "u", None, TS),
         (3, "c2", "N", "S", "t", "2", "R", "im", "ur", None, TS)],
        "seq bigint, card_id string, name string, set_name string, set_id string, number string, rarity string, "
        "image_small string, tcgplayer_url string, release_date date, last_seen timestamp",
    )
    got = {r.card_id: r for r in upsert_catalog_cards(current, batch).collect()}
    assert (got["c1"].name, got["c1"].set_name, got["c1"].rarity, got["c1"].tcgplayer_url) == ("B", "X", None, "url2")
    assert got["c2"].name == "N"
    again = {r.card_id: r for r in upsert_catalog_cards(upsert_catalog_cards(current, batch), batch).collect()}
    assert again == got


def test_upsert_grades_keeps_grades_missing_from_rerun(spark):
    current = snaps(spark, [("1", D(2025, 6, 30), "psa9", money(9), None, 1), ("1", D(2025, 6, 30), "psa10", money(10), None, 1),
                            ("1", D(2025, 6, 29), "psa10", money(7), None, 1)])
    batch = spark.createDataFrame(
        [(5, 0, "psa10", "1", D(2025, 6, 30), "psa10", None, None, 4)],
        "seq bigint, hit int, raw_grade string, tcgplayer_id string, captured_on date, grade string, "
        "median_usd decimal(12,2), average_usd decimal(12,2), sales_count bigint",
    )
    rewritten, untouched = upsert_grade_snapshots(current, batch)
    got = {(r.captured_on, r.grade): (r.median_usd, r.sales_count) for r in rewritten.unionByName(untouched).collect()}
    assert got == {(D(2025, 6, 30), "psa9"): (money(9), 1), (D(2025, 6, 30), "psa10"): (None, 4),
                   (D(2025, 6, 29), "psa10"): (money(7), 1)}
    assert {r.captured_on for r in rewritten.collect()} == {D(2025, 6, 30)}


def test_upsert_card_interest_keeps_first_card(spark):
    current = spark.createDataFrame([("t", D(2025, 6, 1), D(2025, 6, 30), "1", "First", 10)], CARD_INTEREST)
    batch = spark.createDataFrame([("t", D(2025, 6, 1), D(2025, 6, 30), "2", "Other", 55),
                                   ("t", D(2025, 6, 2), D(2025, 6, 30), "2", "Other", 56)], CARD_INTEREST)
    rewritten, _ = upsert_card_interest(current, batch)
    got = {r.trend_date: (r.tcgplayer_id, r.card_name, r.interest_mx) for r in rewritten.collect()}
    assert got == {D(2025, 6, 1): ("1", "First", 55), D(2025, 6, 2): ("2", "Other", 56)}


def test_upsert_graded_cards_last_write_wins_but_number_stays(spark):
    current = cards(spark, [("1", "A", "X", "001", "R", "img", money(1), None)])
    batch = spark.createDataFrame(
        [(3, 0, "1", None, "Y", "999", "R2", None, money(2), TS), (2, 1, "1", "B", "Z", "555", None, None, None, TS)],
        "seq bigint, hit int, tcgplayer_id string, name string, set_name string, number string, rarity string, "
        "image_url string, market_usd decimal(12,2), last_seen timestamp",
    )
    got = upsert_graded_cards(current, batch).collect()[0]
    assert (got.name, got.set_name, got.number, got.rarity, got.market_usd) == (None, "Y", "001", "R2", money(2))


def test_history_label_and_coverage(spark):
    c = cards(spark, [("1", "A", None, None, None, None, None, None), ("2", None, "S", None, None, None, None, None),
                      ("3", "C", "S", None, None, None, None, None)])
    s = snaps(spark, [("1", D(2025, 6, 1), "cgc9", money(1), None, 1), ("1", D(2025, 6, 2), "bgs9", money(1), None, 1),
                      ("2", D(2025, 6, 1), "psa9", money(1), None, 1), ("2", D(2025, 6, 2), "psa10", None, None, 1)])
    labels = {r.tcgplayer_id: r.label for r in history.cards_with_history(c, s).collect()}
    assert labels == {"1": "A ()", "2": None}
    cov = {r.tcgplayer_id: (r.days, r.grades, r.default_grades, r.chartable) for r in history.history_coverage(s).collect()}
    assert cov == {"1": (2, ["bgs9", "cgc9"], ["bgs9", "cgc9"], True), "2": (1, ["psa9"], ["psa9"], False)}


def test_fx_defaults(spark):
    rows = [(1, "fx", "r", "USD", None, 200, '{"rates": {"MXN": 0, "JPY": 140}}')]
    r = landing.fx_rates(responses(spark, rows)).collect()[0]
    assert (r.usd_mxn, r.usd_jpy) == (18.5, 140.0)
    rows.append((2, "fx", "r", "USD", None, 500, "oops"))
    r = landing.fx_rates(responses(spark, rows)).collect()[0]
    assert (r.usd_mxn, r.usd_jpy) == (18.5, 150.0)
    r = landing.fx_rates(responses(spark, [])).collect()[0]
    assert (r.usd_mxn, r.usd_jpy) == (18.5, 150.0)
