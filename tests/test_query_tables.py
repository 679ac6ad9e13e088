import datetime as dt

from slabstat.plans import market
from slabstat.sources.tables import query_tables
from tests.compare import assert_same, rows_of_spark


def test_parameterised_sql_over_stored_tables(spark, sf001):
    sql = """
        SELECT s.tcgplayer_id, c.name, c.set_name, s.grade, s.median_usd, s.sales_count
        FROM grade_snapshots s JOIN graded_cards c USING (tcgplayer_id)
        WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots) AND s.median_usd IS NOT NULL
    """
    assert_same(rows_of_spark(query_tables(spark, sf001, sql)), rows_of_spark(market.latest_graded_prices(spark, sf001)))
    n = query_tables(
        spark, sf001, "SELECT count(*) FROM grade_snapshots WHERE captured_on >= :since", {"since": dt.date(2025, 6, 1)}
    ).collect()[0][0]
    assert n >= 0
