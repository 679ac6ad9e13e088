"""Developments over time and run reports, on hand-built rows."""

import datetime
import json
from decimal import Decimal

import pytest

from slabstat.operators import crawls, trends
from slabstat.plans import trends as jobs
from slabstat.sources.tables import RESPONSES, SCHEMAS


def day(text):
    return datetime.date.fromisoformat(text)


def table(spark, name, rows):
    """Rows of a stored table, given as dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows], SCHEMAS[name])


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def grades(spark, rows):
    names = ["tcgplayer_id", "captured_on", "grade", "median_usd", "sales_count"]
    rows = [dict(zip(names, r)) for r in rows]
    for r in rows:
        r["captured_on"] = day(r["captured_on"])
        r["median_usd"] = None if r["median_usd"] is None else Decimal(r["median_usd"])
    return table(spark, "grade_snapshots", rows)


def test_premium_needs_both_prices_on_a_day(spark):
    snapshots = grades(spark, [
        ("1", "2025-06-01", "psa9", "8.00", 1), ("1", "2025-06-01", "psa10", "9.00", 1),
        ("1", "2025-06-02", "psa9", "8.00", 1), ("1", "2025-06-02", "psa10", None, 1),
        ("2", "2025-06-01", "psa9", "0.00", 1), ("2", "2025-06-01", "psa10", "9.00", 1),
        ("3", "2025-06-01", "psa9", "1.00", 1), ("3", "2025-06-01", "psa10", "9.00", 1),
    ])
    cards = table(spark, "graded_cards", [{"tcgplayer_id": "1", "name": "A"}, {"tcgplayer_id": "2"}])
    rows = {r.tcgplayer_id: r for r in trends.grade_premium_history(snapshots, cards).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].premium_pct == 13.0 and rows["1"].name == "A"  # 12.5 rounds away from zero
    assert rows["2"].premium_pct is None


def test_sales_growth_ranks_ties_alike(spark):
    snapshots = grades(spark, [
        ("1", "2025-06-16", "psa9", None, 5), ("1", "2025-06-16", "psa10", None, 2), ("1", "2025-06-30", "psa10", None, 9),
        ("2", "2025-06-20", "psa9", None, 1), ("2", "2025-06-21", "psa9", None, 5),
        ("3", "2025-06-20", "psa9", None, 4), ("3", "2025-06-21", "psa9", None, 1),
        ("4", "2025-06-15", "psa9", None, 4), ("4", "2025-06-21", "psa9", None, 100),
        ("5", "2025-06-20", "psa9", None, None), ("5", "2025-06-21", "psa9", None, 100),
    ])
    cards = table(spark, "graded_cards", [{"tcgplayer_id": str(i)} for i in range(1, 6)])
    out = trends.sales_growth(snapshots, cards, "2025-06-30").select("tcgplayer_id", "rank", "growth")
    assert found(out) == [("1", 1, 4), ("2", 1, 4), ("3", 3, -3)]


def test_set_index_counts_a_card_once(spark):
    names = ["card_id", "captured_on", "variant", "market_usd"]
    rows = [("a", "normal", 1), ("a", "holofoil", 3), ("b", "normal", 4), ("c", "normal", None), ("d", "normal", 50)]
    snapshots = table(spark, "variant_snapshots", [
        dict(zip(names, (c, day("2025-06-01"), v, None if usd is None else Decimal(usd)))) for c, v, usd in rows
    ])
    cards = table(spark, "catalog_cards", [{"card_id": c, "set_id": "s", "set_name": "S"} for c in "abc"] + [{"card_id": "d"}])
    assert found(trends.set_price_index(snapshots, cards)) == [("s", day("2025-06-01"), "S", 2, 3.5)]


def test_interest_leads_price_by_a_week(spark):
    interest = table(spark, "card_interest", [
        {"search_term": "t", "trend_date": day("2025-05-05") + datetime.timedelta(weeks=w), "captured_on": day("2025-06-30"),
         "tcgplayer_id": "1", "interest_mx": v}
        for w, v in enumerate([10, 30, 20, 40])
    ])
    prices = grades(spark, [
        ("1", str(day("2025-05-14") + datetime.timedelta(weeks=w)), "psa10", usd, 1)
        for w, usd in enumerate(["1.00", "3.00", "2.00", "4.00"])
    ])
    rows = {r.lag_weeks: (r.pairs, r.correlation) for r in trends.interest_price_lead(interest, prices).collect()}
    assert rows[1] == (4, 1.0)
    assert rows[0][0] == 3 and rows[0][1] < 1
    assert 4 not in rows  # a single pair is too few


def test_term_change_needs_both_windows(spark):
    points = [("up", "2025-06-30", 30), ("up", "2025-06-03", 10), ("up", "2025-06-02", 10), ("up", "2025-05-05", 99),
              ("new", "2025-06-30", 5), ("zero", "2025-06-30", 5), ("zero", "2025-05-06", 0)]
    rows = [dict(term=t, trend_date=day(d), interest=i) for t, d, i in points]
    out = trends.term_interest_change(table(spark, "term_interest", rows), "2025-06-30")
    assert found(out) == [("up", 20.0, 10.0, 2.0), ("zero", 5.0, 0.0, None)]


def landed(spark, feed, rows):
    """Made-up responses: (seq, run, key, page, status, body)."""
    at = datetime.datetime(2025, 6, 1)
    rows = [(s, feed, run, key, page, status, at, body if isinstance(body, str) else json.dumps(body))
            for s, run, key, page, status, body in rows]
    return spark.createDataFrame([dict(zip(("seq", "feed", "run_id", "request_key", "page", "status", "fetched_at", "body"), r))
                                  for r in rows], RESPONSES)


def test_catalog_report_counts_bad_cards_and_responses(spark):
    priced = {"id": "s-1", "tcgplayer": {"prices": {"normal": {"market": 1}, "updatedAt": "x"}}}
    first = {"data": [priced, {"id": ""}, {"name": "no id"}], "totalCount": 251}
    responses = landed(spark, "catalog", [
        (1, "r", "s", 1, 200, first), (1, "r", "s", 1, 200, first),
        (2, "r", "s", 2, 500, "made-up error"), (3, "r", "other", 1, 200, first),
        (4, "q", "s", 1, 200, first), (5, "q", "s", 2, 200, {"data": [{"id": "s-2"}], "totalCount": 251}),
        (6, "p", "s", 1, 200, "[]"),
    ])
    sets = table(spark, "watch_sets", [{"id": 1, "set_id": "s", "active": True}, {"id": 2, "set_id": "s", "active": True},
                                       {"id": 3, "set_id": "other", "active": None}])
    assert found(crawls.catalog_crawl_report(responses, sets)) == [
        ("p", "s", 0, 0, 0, 0, 1, False),
        ("q", "s", 2, 2, 2, 1, 0, True),
        ("r", "s", 1, 1, 2, 1, 1, False),
    ]


def test_interest_report_counts_failed_batches(spark):
    series = {"data": [{"date": "2025-06-01", "a": 5, "b": None}]}
    responses = landed(spark, "interest", [
        (1, "r", "a,b", None, 200, series), (1, "r", "a,b", None, 200, series), (2, "r", "c", None, 429, "made-up error"),
        (3, "r", "a,x", None, 200, series), (4, "q", "c", None, 200, {"data": []}),
    ])
    plan = spark.createDataFrame([("a",), ("b",), ("c",)], "search_term string")
    assert found(crawls.interest_run_report(responses, plan)) == [("q", 1, 0, 1, 0, True), ("r", 2, 1, 3, 1, False)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_price_history_has_one_price_a_day(spark, request, which):
    rows = jobs.raw_price_history(spark, request.getfixturevalue(which)).collect()
    assert rows and len({(r.tcgplayer_id, r.captured_on) for r in rows}) == len(rows)
    assert all(r.market_usd is not None for r in rows)
    assert {r.feed for r in rows} <= {"sets", "watch", "search", "mover_detail"}


def test_interest_lead_of_constant_series_is_unknown(spark):
    days = [datetime.date(2025, 1, 6 + 7 * week) for week in range(4)]
    searched = {"even": [5, 5, 5, 5], "flat": [1, 2, 3, 4], "both": [1, 2, 3, 4]}
    paid = {"even": [1, 2, 3, 4], "flat": [7, 7, 7, 7], "both": [4, 3, 2, 1]}
    interest = table(spark, "card_interest", [
        {"search_term": card, "trend_date": day, "captured_on": days[-1], "tcgplayer_id": card, "interest_mx": value}
        for card, values in searched.items() for day, value in zip(days, values)])
    prices = table(spark, "grade_snapshots", [
        {"tcgplayer_id": card, "captured_on": day, "grade": "psa10", "median_usd": Decimal(value)}
        for card, values in paid.items() for day, value in zip(days, values)])
    assert found(trends.interest_price_lead(interest, prices)) == [
        ("both", 0, 4, -1.0), ("both", 1, 3, -1.0), ("even", 0, 4, None), ("even", 1, 3, None), ("flat", 0, 4, None), ("flat", 1, 3, None),
    ]
