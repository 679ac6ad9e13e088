"""Money parsing, rounding and percent-change expressions.

Prices arrive as JSON numbers or as text.  They are rounded to cents the way
Python's ``round(x, 2)`` does: half-to-even on the exact binary value of the
double, so 2.675 becomes 2.67 and 0.125 becomes 0.12.  Java's DecimalFormat
(behind ``format_number`` with a pattern) rounds the same way, whereas a cast
to decimal would round the shortest decimal text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent, surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Largest amount a DECIMAL(12,2) column holds.
MONEY_LIMIT = 9_999_999_999.99


def variant_text(v: Column) -> Column:
    """Scalar text of a variant value (numbers in canonical form, strings unquoted)."""
    return F.try_variant_get(v, "$", "string")


def number_from_text(text: Column) -> Column:
    """Double from text that is a plain decimal number, else null."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def number_from_variant(v: Column) -> Column:
    """Double from a JSON number or numeric text held in a variant, else null."""
    return number_from_text(variant_text(v))


def cents(x: Column) -> Column:
    """Round a double to DECIMAL(12,2), half-to-even on its exact binary value.

    NaN, infinities and amounts beyond the DECIMAL(12,2) range give null.
    """
    finite = ~F.isnan(x) & (F.abs(x) <= F.lit(MONEY_LIMIT))
    text = F.call_function("format_number", x, F.lit("0.00"))
    return F.when(finite, text.try_cast(MONEY))


def price_from_variant(v: Column) -> Column:
    """A landed price (number or numeric text) as DECIMAL(12,2), null when unusable."""
    return cents(number_from_variant(v))


def price_from_text(text: Column) -> Column:
    """A price given as text as DECIMAL(12,2), null when unusable."""
    return cents(number_from_text(text))


def is_json_number(v: Column) -> Column:
    """True when the variant holds a JSON number (not numeric text)."""
    return F.to_json(v).rlike(r"^-?[0-9]")


def integral_count(v: Column) -> Column:
    """A JSON number with an integral value as BIGINT, else null."""
    d = F.try_variant_get(v, "$", "double")
    ok = is_json_number(v) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.when(ok, d.cast("bigint"))


def pct_change(before: Column, after: Column, places: int) -> Column:
    """``round(100 * (after - before) / before, places)`` with halves away from zero.

    Works on integer cents, so the rounding is exact.  Null when ``before`` is
    zero or either side is null.  Returns a double.
    """
    n = ((after - before) * 100).cast("bigint")
    d = (before * 100).cast("bigint")
    k = 100 * 10**places
    num = F.lit(2 * k) * F.abs(n) + F.abs(d)
    den = F.abs(d) * 2
    q = ((num - num % den) / den).cast("bigint")
    out = (F.signum(n) * F.signum(d) * q) / F.lit(float(10**places))
    return F.when(d != 0, out.cast("double"))


def round_cents_half_up(x: Column) -> Column:
    """Decimal product rounded to cents with halves away from zero."""
    return F.round(x, 2).cast(MONEY)


def whole_half_even(x: Column) -> Column:
    """A double rounded to a whole number, halves to even, as BIGINT."""
    return F.bround(x, 0).cast("bigint")
