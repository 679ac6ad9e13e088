"""Column expressions on hand-built values."""

from decimal import Decimal

from pyspark.sql import functions as F

from slabstat.functions.currency import price_text
from slabstat.functions.grades import grade_company, grade_label, grade_score, normalise_grade
from slabstat.functions.money import pct_change, price_from_text
from slabstat.functions.terms import search_term


def test_prices_round_like_python_on_the_binary_value(spark):
    values = ["2.675", "0.125", "12.5", "n/a", None, " 3.14159 ", "1e3", "12d", "NaN", "Infinity", "-0.004",
              "99999999999", "9999999999.99", "+.5", "1_000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(price_from_text(F.col("v"))).collect()]
    want = []
    for v in values:
        try:
            f = float(v) if v is not None and "_" not in v and "d" not in v and v.strip().lower() not in ("nan", "infinity") else None
        except ValueError:
            f = None
        want.append(None if f is None or abs(f) > 9_999_999_999.99 else Decimal(f"{round(f, 2):.2f}"))
    assert got == want
    assert got[:4] == [Decimal("2.67"), Decimal("0.12"), Decimal("12.50"), None]


def test_grade_keys_and_labels(spark):
    raw = ["PSA_10", "psa9", "cgc9.5", "bgs10.0", "cgc10pristine", "ungraded", "raw", "tag10", "psa_9"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string").withColumn("g", normalise_grade(F.col("raw")))
    rows = df.select("raw", "g", grade_company(F.col("g")), grade_score(F.col("g")), grade_label(F.col("g"))).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    assert got["PSA_10"] == ("psa10", "PSA", "10", "PSA 10")
    assert got["psa9"] == ("psa9", "PSA", "9", "PSA 9")
    assert got["cgc9.5"] == ("cgc95", "CGC", "9.5", "CGC 9.5")
    assert got["bgs10.0"] == ("bgs100", "BGS", "100", "BGS 100")
    assert got["cgc10pristine"] == ("cgc10pristine", "CGC", "10", "CGC 10")
    assert got["ungraded"] == ("ungraded", "Ungraded", "-", "Ungraded -")
    assert got["raw"] == ("raw", "RAW", "-", "RAW -")


def test_search_term_examples(spark):
    # Card names made up for the test.
    cases = {
        "Flarewing ex - 199/165": "flarewing ex",
        "Duskfang VMAX (Alternate Art Secret)": "duskfang vmax alternate art",
        "Team Rocket's Mewtwo ex (Full Art)": "team rocket mewtwo ex",
        "Mew - TG05/TG30": "mew",
        "Pikachu - SWSH020": "pikachu swsh020",
        "Ho-Oh V (Full Art)": "ho oh v full",
        "Mew ex (ex Promo)": "mew ex",
        "Zarvok (Art) (Art)": "zarvok art art",
        "Porygon2": "porygon2",
        "151": "",
        "Marrow’s Sesama ex": "marrow’s sesama ex",
        None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r[0]: r[1] for r in df.select("name", search_term(F.col("name"))).collect()}
    assert got == cases


def test_percent_change_rounds_halves_away_from_zero(spark):
    pairs = [("4.00", "3.51", -12.3), ("2.00", "3.00", 50.0), ("0.00", "1.00", None), ("3.00", None, None),
             ("8.00", "8.01", 0.1), ("40.00", "39.98", -0.1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string").select(
        F.col("a").cast("decimal(12,2)").alias("a"), F.col("b").cast("decimal(12,2)").alias("b")
    )
    got = [r[0] for r in df.select(pct_change(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [w for _, _, w in pairs]


def test_price_text(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (None,), (Decimal("1234.50"),)], "usd decimal(12,2)")
    got = [r[0] for r in df.select(price_text(F.col("usd"), F.lit(18.5), F.lit(150.0))).collect()]
    assert got == ["US$100.00 · MX$1,850 · ¥15,000", "-", "US$1,234.50 · MX$22,838 · ¥185,175"]
