"""Watched cards, searches, unanswered requests and suspect prices, on hand-built rows."""

import datetime
import json
from decimal import Decimal

from slabstat.operators import watched
from slabstat.operators.flatten import grade_prices
from slabstat.operators.graded import card_grade_table
from slabstat.sources import landing
from slabstat.sources.tables import RESPONSES
from tests.test_trends import day, found, grades, table


def responses(spark, *rows):
    """Made-up responses: (seq, feed, request_key, status, data, day of June)."""
    return spark.createDataFrame(
        [
            {"seq": seq, "feed": feed, "run_id": "r", "request_key": key, "status": status,
             "fetched_at": datetime.datetime(2025, 6, on, 12), "body": json.dumps({"data": data})}
            for seq, feed, key, status, data, on in rows
        ],
        RESPONSES,
    )


def watchlist(spark):
    rows = [
        {"id": 1, "tcgplayer_id": "7", "search_name": "x", "label": "own id", "active": True},
        {"id": 2, "tcgplayer_id": "", "search_name": "by name", "active": True},
        {"id": 3, "search_name": "unknown", "active": True},
        {"id": 4, "tcgplayer_id": "9", "active": None},
    ]
    return table(spark, "watch_cards", rows)


LOOKUPS = [
    (1, "watch", "by name", 200, [{"id": 5}], 1),
    (2, "watch", "by name", 200, [{"tcgPlayerId": 8, "id": 5}], 2),
    (3, "watch", "by name", 200, [{"name": "without id"}], 3),
    (4, "watch", "By Name", 200, [{"id": 6}], 4),
]


def test_watchlist_report_takes_the_newest_price_however_old(spark):
    snapshots = grades(spark, [
        ("7", "2025-06-25", "psa10", "10.00", 1), ("7", "2025-06-29", "psa10", "15.00", 2), ("7", "2025-06-30", "psa10", None, 3),
        ("7", "2025-07-01", "psa10", "99.00", 9), ("8", "2025-01-01", "psa9", "4.00", 5), ("9", "2025-06-30", "psa9", "4.00", 5),
    ])
    cards = table(spark, "graded_cards", [{"tcgplayer_id": "7"}, {"tcgplayer_id": "8"}])
    out = watched.watchlist_report(watchlist(spark), responses(spark, *LOOKUPS), snapshots, cards, "2025-06-30")
    assert found(out) == [
        (1, "own id", "7", "psa10", day("2025-06-29"), Decimal("15.00"), 2, 50.0),
        (2, None, "8", "psa9", day("2025-01-01"), Decimal("4.00"), 5, None),
        (3, None, None, None, None, None, None, None),
    ]


def test_unwatched_searches_rank_by_first_hits(spark):
    searches = [
        (11, "search", "a", 200, [{"id": 1}, {"id": 7}], 1), (12, "search", "A ", 200, [{"id": 1}], 1),
        (13, "search", "b", 200, {"id": 2}, 2), (13, "search", "b", 200, {"id": 2}, 2), (14, "search", "b", 200, [{"id": 3}], 3),
        (15, "search", "c", 200, [{"id": 7}], 3), (16, "search", "c", 200, [{"id": 8}], 3), (17, "search", "c", 200, [{}], 3),
    ]
    cards = table(spark, "graded_cards", [{"tcgplayer_id": "1", "name": "One"}])
    out = watched.unwatched_searches(responses(spark, *LOOKUPS, *searches), watchlist(spark), cards)
    rows = found(out.select("rank", "tcgplayer_id", "name", "searches", "days"))
    assert rows == [(1, "1", "One", 2, 1), (2, "2", None, 1, 1), (2, "3", None, 1, 1)]


def test_refetch_list_goes_by_fetch_time(spark):
    rows = responses(
        spark,
        (1, "watch", "a", 500, None, 3), (2, "watch", "a", 200, [{"id": 1}], 2), (3, "watch", "a", 429, None, 1),
        (4, "watch", "b", 200, [], 5), (5, "watch", "b", 500, None, 4),
        (6, "search", "a", 500, None, 1), (7, "search", "a", 500, None, 2), (7, "search", "a", 500, None, 2),
    )
    noon = lambda d: datetime.datetime(2025, 6, d, 12)
    out = watched.refetch_list(rows)
    assert found(out.drop("page")) == [
        ("search", "a", "http", 2, noon(1), None),
        ("watch", "a", "http", 1, noon(3), noon(2)),
    ]


def test_suspect_prices_compare_exactly(spark):
    usual = [("1", f"2025-06-{d:02}", "psa9", "10.00", 1) for d in (1, 2, 3)]
    rows = [*usual, ("1", "2025-06-04", "psa9", "30.00", 1), ("1", "2025-06-05", "psa9", "30.01", 1), ("1", "2025-08-05", "psa9", "99", 1)]
    few = [("2", "2025-06-01", "psa9", "1.00", 1), ("2", "2025-06-02", "psa9", "1.00", 1), ("2", "2025-06-03", "psa9", "9.00", 1)]
    out = watched.suspect_prices(grades(spark, rows + few))
    assert found(out) == [("1", day("2025-06-05"), "psa9", Decimal("30.01"), 10.0, 4)]


def test_card_grade_table_lists_dearest_first(spark):
    sales = {"psa9": {"medianPrice": 2.5, "count": 3}, "PSA_10": {"medianPrice": 20}, "cgc95": {}, "total": 3}
    rows = responses(spark, (1, "search", "x", 200, [{"id": 4, "ebay": {"salesByGrade": sales}}], 1))
    fx = spark.createDataFrame([(20.0, 150.0)], "usd_mxn double, usd_jpy double")
    hits = landing.lookup_results(rows, feeds=("search",), as_text=False)
    out = card_grade_table(grade_prices(hits), fx).orderBy("rank")
    assert [tuple(r) for r in out.collect()] == [
        (1, 0, "4", "PSA_10", 1, "PSA", "10", Decimal("20.00"), "US$20.00 · MX$400 · ¥3,000", None),
        (1, 0, "4", "psa9", 2, "PSA", "9", Decimal("2.50"), "US$2.50 · MX$50 · ¥375", 3),
        (1, 0, "4", "cgc95", 3, "CGC", "9.5", None, "-", None),
    ]
