"""Buy candidates and what is derived from them, on hand-built rows."""

from decimal import Decimal

from slabstat.operators import graded
from tests.test_trends import found, grades, table

TODAY, BEFORE = "2025-06-30", "2025-06-29"
SNAPSHOTS = [
    ("1", TODAY, "psa10", "40.50", 7), ("1", TODAY, "psa9", "41.50", 7), ("2", TODAY, "cgc10", "100.00", 9),
    ("3", TODAY, "psa8", "5.00", 99), ("3", TODAY, "psa9", "100.01", 99), ("3", TODAY, "psa10", "0.99", 99),
    ("4", TODAY, "psa9", "1.00", None), ("4", TODAY, "psa10", None, 99), ("5", TODAY, "psa9", "1.00", 99),
    ("4", BEFORE, "psa9", "1.00", 99),
]


def candidates(spark, **limits):
    cards = table(spark, "graded_cards", [{"tcgplayer_id": i, "name": n, "set_name": s} for i, n, s in
                                          (("1", "One", None), ("2", None, "Base"), ("3", "Three", "Base"), ("4", "Four", "Base"))])
    return graded.buy_candidates(grades(spark, SNAPSHOTS), cards, **limits)


def test_candidates_are_priced_sellers_of_today(spark):
    rows = candidates(spark).select("rank", "tcgplayer_id", "grade", "sales_count")
    assert found(rows) == [(1, "2", "cgc10", 9), (2, "1", "psa10", 7), (3, "1", "psa9", 7)]
    assert found(candidates(spark, lo=41, k=1).select("rank", "tcgplayer_id")) == [(1, "2")]


def test_digest_rounds_halves_to_even(spark):
    (row,) = graded.candidate_digest(candidates(spark)).collect()
    end = " | precio mercado (mediana venta eBay): $"
    assert row.digest.split("\n") == [
        f"- None (Base) | GRADO: CGC 10{end}100 | ventas: 9",
        f"- One (None) | GRADO: PSA 10{end}40 | ventas: 7",
        f"- One (None) | GRADO: PSA 9{end}42 | ventas: 7",
    ]
    assert row.lines == 3


def test_target_range_rounds_halves_up(spark):
    rows = graded.target_buy_band(candidates(spark)).select("rank", "buy_low", "buy_high")
    money = [("85.00", "90.00"), ("34.43", "36.45"), ("35.28", "37.35")]  # 34.425 and 35.275
    assert found(rows) == [(i + 1, Decimal(low), Decimal(high)) for i, (low, high) in enumerate(money)]
