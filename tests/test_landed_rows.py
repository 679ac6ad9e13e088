"""Landing rules and ranked price changes on small hand-built rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from slabstat.operators import flatten, graded, raw
from slabstat.sources import landing
from slabstat.sources.tables import RESPONSES

AT = dt.datetime(2025, 6, 1, 12)


def landed(spark, feed, *bodies):
    rows = [(i, feed, f"r{i}", "k", 1 if feed == "catalog" else None, 200, AT, body) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, RESPONSES)


def test_clean_prices_keep_the_landed_text(spark):
    prices = '{"market": 25.0, "low": 12.50, "mid": 1e3, "high": " 2.675 "}'
    odd = '{"market": "n/a", "low": null, "mid": -0.125}'
    card = '{"id": "a-1", "name": "say \\"market\\": 5.0", "tcgplayer": {"prices": {"normal": %s, "foil": %s, "directLow": 3.0}}}'
    responses = landed(spark, "catalog", '{"data": [%s], "totalCount": 1}' % (card % (prices, odd)))
    pages = landing.catalog_pages(landing.with_prices_as_text(responses), as_text=False)
    got = {(r.variant, r.field): (r.raw, r.price) for r in flatten.clean_prices(pages).collect()}
    assert got == {
        ("normal", "market"): ("25.0", Decimal("25.00")),
        ("normal", "low"): ("12.50", Decimal("12.50")),
        ("normal", "mid"): ("1e3", Decimal("1000.00")),
        ("normal", "high"): (" 2.675 ", Decimal("2.67")),
        ("foil", "market"): ("n/a", None),
        ("foil", "low"): (None, None),
        ("foil", "mid"): ("-0.125", Decimal("-0.12")),
        ("foil", "high"): (None, None),
    }


@pytest.mark.parametrize("body", ["", "  ", "{'data': [{'id': 1}]}", '{"data": [{"id": 1}]} and more', "[1]", None])
def test_bodies_that_are_not_one_object_give_no_cards(spark, body):
    assert landing.lookup_results(landed(spark, "watch", body)).collect() == []


def test_blank_fields_of_graded_cards_are_null(spark):
    card = {"tcgPlayerId": 7, "name": "", "rarity": "", "setName": "", "set": {"name": "S"}}
    records = landing.lookup_results(landed(spark, "watch", json.dumps({"data": card})), as_text=False)
    row = flatten.graded_card_rows(records).first()
    assert (row.tcgplayer_id, row.name, row.rarity, row.set_name) == ("7", None, None, "S")


@pytest.mark.parametrize("as_text", [True, False])
def test_a_repeated_key_spoils_no_other_card(spark, as_text):
    body = '{"data": [{"tcgPlayerId": 7, "name": "old", "name": "new"}, {"tcgPlayerId": 8, "name": "other"}]}'
    records = landing.lookup_results(landed(spark, "search", body), as_text=as_text)
    assert {(r.tcgplayer_id, r.name) for r in flatten.graded_card_rows(records).collect()} == {("7", "new"), ("8", "other")}


def test_gainers_and_losers_are_ranked_apart(spark):
    changes = [("a", 5.0), ("b", -3.0), ("c", 0.0), ("d", None), ("e", 5.0), ("f", 9.0), ("g", -7.5)]
    columns = "card_id string, change_pct double, name string, set_name string, start_usd double, end_usd double"
    rows = spark.createDataFrame([(i, pct, i, "S", 1.0, 1.0) for i, pct in changes], columns)
    got = {(r.direction, r.rank): r.card_id for r in raw.gainers_losers(rows, k=2).collect()}
    assert got == {("up", 1): "f", ("up", 2): "a", ("down", 1): "g", ("down", 2): "b"}


def test_weekly_drops_filter_and_order(spark):
    columns = "tcgplayer_id string, grade string, now_usd decimal(12,2), change_pct double, name string, set_name string, before_usd decimal(12,2)"
    rows = [("1", "psa10", 50, -5.0), ("2", "psa9", 50, -5.0), ("2", "psa10", 50, -9.0), ("3", "psa10", 5000, -50.0), ("4", "psa10", 5, 1.0)]
    changes = spark.createDataFrame([(i, g, Decimal(now), pct, "n", "s", Decimal(60)) for i, g, now, pct in rows], columns)
    got = [(r.rank, r.tcgplayer_id, r.grade) for r in graded.weekly_drops(changes).orderBy("rank").collect()]
    assert got == [(1, "2", "psa10"), (2, "1", "psa10"), (3, "2", "psa9")]
    only = graded.weekly_drops(changes, company="PSA", score="9").collect()
    assert [(r.tcgplayer_id, r.grade) for r in only] == [("2", "psa9")]
