"""Jobs that judge graded prices: fair ones, future ones, and those the buy rule would have paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import valuation
from slabstat.sources.tables import Tables
from slabstat.store import Store


def buy_rule_backtest(spark: SparkSession, data_dir: str, hold_days: int = 30) -> DataFrame:
    """Cost and resale price of the cards that the buy rule would have picked on each capture day."""
    t = Tables(spark, data_dir)
    return valuation.buy_rule_backtest(t.grade_snapshots, t.graded_cards, hold_days)


def fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's graded prices beside what comparable prices suggest."""
    t = Tables(spark, data_dir)
    return valuation.fair_prices(t.grade_snapshots, t.graded_cards)


def price_forecast(spark: SparkSession, data_dir: str, as_of: str = "2025-06-02", days: int = 28) -> DataFrame:
    """Expected prices four weeks ahead; their error is written to the table ``forecast_errors`` beside them."""
    store = Store.for_run(spark, "price-forecast")
    forecasts = store.write_dimension("price_forecast", valuation.price_forecast(Tables(spark, data_dir).grade_snapshots, as_of, days))
    store.write_dimension("forecast_errors", valuation.forecast_errors(forecasts))
    return forecasts
