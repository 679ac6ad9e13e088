"""Fair prices, forecasts and the buy rule, on hand-built rows and on the stored tables."""

import os
from decimal import Decimal
from math import log

import pytest

from slabstat.operators import valuation
from slabstat.operators.snapshots import latest_capture
from slabstat.plans import valuation as jobs
from slabstat.sources.tables import Tables
from tests.conftest import data_root
from tests.test_trends import day, found, grades, table


def test_picks_are_sold_at_the_first_price_after_the_holding_time(spark):
    snapshots = grades(spark, [
        ("1", "2025-01-01", "psa9", "10.05", 5), ("2", "2025-01-01", "psa10", "20.00", 9), ("3", "2025-01-01", "psa9", "5.00", 99),
        ("1", "2025-01-01", "bgs95", "10.00", 5), ("1", "2025-01-30", "psa9", "50.00", None), ("1", "2025-01-31", "psa9", "0.00", 5),
        ("1", "2025-02-02", "psa9", "12.00", None), ("1", "2025-02-03", "psa9", "99.00", 1), ("2", "2025-01-30", "psa10", "100.01", 9),
    ])
    cards = table(spark, "graded_cards", [{"tcgplayer_id": "1"}, {"tcgplayer_id": "2"}])
    first, last = found(valuation.buy_rule_backtest(snapshots, cards))
    # 90 percent of 10.05 is 9.045, which rounds up.
    assert first[:5] == (day("2025-01-01"), 2, 1, Decimal("9.05"), Decimal("12.00")) and first[5] == pytest.approx(100 * 2.95 / 9.05)
    assert last == (day("2025-02-03"), 1, 0, Decimal("0.00"), Decimal("0.00"), None)
    only_best = valuation.buy_rule_backtest(snapshots, cards, k=1).filter("captured_on = '2025-01-01'").first()
    assert (only_best.picks, only_best.sold) == (1, 0)


def test_a_price_takes_no_part_in_its_own_expectation(spark):
    cards = table(spark, "graded_cards", [{"tcgplayer_id": str(i), "market_usd": Decimal(i) if i < 3 else None} for i in range(1, 6)])
    rows = [(str(i), "2025-06-30", grade, str(i * factor), 1) for i in range(1, 5) for grade, factor in (("psa9", 2), ("psa10", 6))]
    expected = lambda *more: {(r.tcgplayer_id, r.grade): r.expected_usd for r in valuation.fair_prices(grades(spark, [*rows[1:], *more]), cards).collect()}
    usual, odd = expected(rows[0]), expected(("1", "2025-06-30", "psa9", "900", 1))
    assert usual["1", "psa9"] == pytest.approx(2) and odd["1", "psa9"] == pytest.approx(2)
    assert usual["1", "psa10"] == pytest.approx(6) and odd["1", "psa10"] > 100
    assert expected(rows[0], ("5", "2025-06-30", "bgs10", "7", 1))["5", "bgs10"] > 0
    alone = valuation.fair_prices(grades(spark, [("5", "2025-06-30", "psa9", "7", 1)]), cards).collect()
    assert [r.expected_usd for r in alone] == [1.0]


def test_fair_prices_come_nearer_than_the_median_of_the_grade(spark, sf001):
    t = Tables(spark, sf001)
    rows = jobs.fair_prices(spark, sf001).collect()
    prices = {}
    for r in rows:
        prices.setdefault(r.grade, []).append(float(r.median_usd))
    middle = {grade: sorted(p)[len(p) // 2] for grade, p in prices.items()}
    assert sum(abs(log(r.ratio)) for r in rows) < 0.5 * sum(abs(log(float(r.median_usd) / middle[r.grade])) for r in rows)
    assert len(rows) == latest_capture(t.grade_snapshots).filter("median_usd > 0").join(t.graded_cards, "tcgplayer_id").count()


def test_later_prices_change_no_forecast(spark):
    past = [("1", "2025-05-01", "psa9", "10.00", 1), ("1", "2025-06-02", "psa9", "10.00", 1), ("2", "2025-01-01", "psa10", "3.00", 1), ("3", "2025-06-01", "psa9", "0.00", 1)]
    later = [("1", "2025-06-30", "psa9", "40.00", 1), ("2", "2025-06-29", "psa10", "9.00", 1), ("4", "2025-06-30", "psa9", "9.00", 1)]
    before, after = (valuation.price_forecast(grades(spark, rows), "2025-06-02").orderBy("tcgplayer_id").collect() for rows in (past, past + later))
    assert [(r.tcgplayer_id, r.last_usd, r.actual_usd) for r in after] == [("1", Decimal("10.00"), Decimal("40.00")), ("2", Decimal("3.00"), None)]
    assert [r.forecast_usd for r in before] == [r.forecast_usd for r in after] == pytest.approx([10, 3])


def test_forecasts_beat_repeating_the_last_price(spark):
    errors = valuation.forecast_errors(jobs.price_forecast(spark, os.path.join(data_root(), "sf0.1"))).first()
    assert errors.checked >= 300 and errors.forecast_error <= 0.9 * errors.last_price_error
