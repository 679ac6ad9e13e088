"""slabstat: price analytics for collectible cards on Apache Spark.

Landed API responses (JSON text) are flattened into card dimensions and daily
price snapshots, kept current with idempotent upserts, and analysed with plain
DataFrame plans: latest prices, grade ladders, price changes, budget screens,
search-interest rankings.
"""

__version__ = "0.1.0"
