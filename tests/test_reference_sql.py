"""Each job over the stored tables agrees with its reference SQL run in DuckDB."""

import pytest

from slabstat.plans import demand, landing, market, raw, reference_sql
from slabstat.sources.landing import landing_lag
from slabstat.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

EXACT = {
    "latest_grade_capture": market.latest_grade_capture,
    "latest_variant_capture": raw.latest_variant_capture,
    "latest_interest_capture": demand.latest_interest_capture,
    "latest_graded_prices": market.latest_graded_prices,
    "grade_labels": market.grade_labels,
    "budget_screen": market.budget_screen,
    "sales_by_name": market.sales_by_name,
    "capture_calendar": market.capture_calendar,
    "best_variant": raw.best_variant,
    "most_valuable": raw.most_valuable,
    "top_sellers": market.top_sellers,
    "cards_with_history": market.cards_with_history,
    "history_coverage": market.history_coverage,
    "price_history_pivot": market.price_history_pivot,
    "mean_interest": demand.mean_interest,
    "demand_ranking": demand.demand_ranking,
    "selected_interest_series": demand.selected_interest_series,
    "interest_pivot": demand.interest_pivot,
    "active_watch_sets": landing.active_watch_sets,
    "active_watch_terms": landing.active_watch_terms,
    "watch_lookup_keys": landing.watch_lookup_keys,
    "landing_lag": landing.landing_lag,
    "grade_facets": market.grade_facets,
    "fx_rates": landing.fx_rates,
    "multi_currency": market.multi_currency,
    "response_validation": landing.response_validation,
    "budget_screen_priced": market.budget_screen_priced,
    "most_valuable_priced": raw.most_valuable_priced,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


def test_approx_cards_per_capture_within_five_percent(spark, sf001, con):
    got = {r[0]: (r[1], r[2]) for r in market.approx_cards_per_capture(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in con.execute(reference_sql("approx_cards_per_capture")).fetchall()}
    assert got.keys() == want.keys()
    for day, (cards, rows) in want.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - cards) <= 0.05 * cards


def test_grade_price_quantiles_within_two_percent(spark, sf001, con):
    got = {r[0]: r[1:] for r in market.grade_price_quantiles(spark, sf001).collect()}
    want = {r[0]: r[1:] for r in con.execute(reference_sql("grade_price_quantiles")).fetchall()}
    assert got.keys() == want.keys()
    for grade, (n, p50, p90) in want.items():
        assert got[grade][0] == n
        assert abs(got[grade][1] - p50) <= 0.02 * abs(p50)
        assert abs(got[grade][2] - p90) <= 0.02 * abs(p90)


@pytest.mark.parametrize("bucket_size", [1, 7, 1000])
def test_landing_lag_carries_across_buckets(spark, sf001, con, bucket_size):
    got = rows_of_spark(landing_lag(read_table(spark, sf001, "responses"), bucket_size=bucket_size))
    assert_same(got, rows_of_duck(con, reference_sql("landing_lag")), f"landing_lag/{bucket_size}")
