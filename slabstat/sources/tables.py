"""Stored tables: names, schemas and readers.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a directory of
Parquet files).  Readers pass an explicit schema so that a scan never infers
types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

RESPONSES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_CARDS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("set_id", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("image_small", T.StringType()),
        T.StructField("tcgplayer_url", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)

VARIANT_SNAPSHOTS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("captured_on", T.DateType()),
        T.StructField("variant", T.StringType()),
        T.StructField("market_usd", MONEY),
        T.StructField("low_usd", MONEY),
        T.StructField("mid_usd", MONEY),
        T.StructField("high_usd", MONEY),
    ]
)

GRADED_CARDS = T.StructType(
    [
        T.StructField("tcgplayer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("market_usd", MONEY),
        T.StructField("last_seen", T.TimestampType()),
    ]
)

GRADE_SNAPSHOTS = T.StructType(
    [
        T.StructField("tcgplayer_id", T.StringType()),
        T.StructField("captured_on", T.DateType()),
        T.StructField("grade", T.StringType()),
        T.StructField("median_usd", MONEY),
        T.StructField("average_usd", MONEY),
        T.StructField("sales_count", T.LongType()),
    ]
)

TERM_INTEREST = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("trend_date", T.DateType()),
        T.StructField("interest", T.IntegerType()),
    ]
)

CARD_INTEREST = T.StructType(
    [
        T.StructField("search_term", T.StringType()),
        T.StructField("trend_date", T.DateType()),
        T.StructField("captured_on", T.DateType()),
        T.StructField("tcgplayer_id", T.StringType()),
        T.StructField("card_name", T.StringType()),
        T.StructField("interest_mx", T.IntegerType()),
    ]
)

WATCH_SETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("set_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

WATCH_CARDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tcgplayer_id", T.StringType()),
        T.StructField("search_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

WATCH_TERMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "responses": RESPONSES,
    "catalog_cards": CATALOG_CARDS,
    "variant_snapshots": VARIANT_SNAPSHOTS,
    "graded_cards": GRADED_CARDS,
    "grade_snapshots": GRADE_SNAPSHOTS,
    "term_interest": TERM_INTEREST,
    "card_interest": CARD_INTEREST,
    "watch_sets": WATCH_SETS,
    "watch_cards": WATCH_CARDS,
    "watch_terms": WATCH_TERMS,
}

# Key columns of each stored table.
KEYS = {
    "catalog_cards": ["card_id"],
    "variant_snapshots": ["card_id", "captured_on", "variant"],
    "graded_cards": ["tcgplayer_id"],
    "grade_snapshots": ["tcgplayer_id", "captured_on", "grade"],
    "term_interest": ["term", "trend_date"],
    "card_interest": ["search_term", "trend_date", "captured_on"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the stored tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> None:
    """Expose stored tables as temporary views named like the tables."""
    for name in names or list(SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def query_tables(spark: SparkSession, data_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over the stored tables.

    Parameters are bound by Spark, never pasted into the text, and the plan is
    optimised like any DataFrame plan (pushdown, pruning, adaptive joins).
    """
    register_views(spark, data_dir)
    return spark.sql(sql, args=params or {})
