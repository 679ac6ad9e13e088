"""Prices shown in US dollars, Mexican pesos and yen.

Text form: ``US$1,234.50 · MX$22,838 · ¥185,175`` (dollars with two decimals,
pesos and yen whole, comma thousands separators, halves to even on the exact
double).  A null amount shows as ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates used when no usable exchange-rate response exists.
DEFAULT_USD_MXN = 18.5
DEFAULT_USD_JPY = 150.0


def converted(usd: Column, rate: Column) -> Column:
    """Amount in another currency as a double, whole units, halves to even."""
    return F.bround(usd.cast("double") * rate, 0)


def price_text(usd: Column, usd_mxn: Column, usd_jpy: Column) -> Column:
    d = usd.cast("double")
    text = F.concat(
        F.lit("US$"),
        F.format_number(usd.cast("decimal(14,2)"), 2),
        F.lit(" · MX$"),
        F.format_number(d * usd_mxn, 0),
        F.lit(" · ¥"),
        F.format_number(d * usd_jpy, 0),
    )
    return F.when(usd.isNull(), F.lit("-")).otherwise(text)
