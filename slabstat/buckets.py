"""Keyed tables whose updates rewrite only the rows around the keys they touch.

A table is split into buckets by a hash of its key.  An update writes one new
``version`` folder with the buckets that it touched, and each bucket is read
from the newest version that holds it:

    graded_cards/of=32/version=1/bucket=0 .. bucket=31     the first load
    graded_cards/of=32/version=2/bucket=7, bucket=19       an update of two cards

No file is ever replaced, so readers keep what they opened, and a version whose
writing was broken off (it has no ``_SUCCESS`` marker) is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.store import Store

MIN_BUCKETS = 32
ROWS_PER_BUCKET = 100_000
BUCKET = "bucket"


class BucketedTable:
    """A table of a store, split by ``key``; the number of buckets is fixed when it is first loaded."""

    def __init__(self, store: Store, name: str, key: str):
        self.store = store
        self.name = name
        self.key = key

    def _folders(self, pattern: str) -> list[str]:
        return self.store.glob(f"{self.name}/{pattern}")

    def buckets(self) -> int | None:
        """How many buckets the table has, or None before its first load."""
        # The marker of a whole version, since a first load may have been broken off.
        found = self._folders("of=*/version=*/_SUCCESS")
        return int(found[0].split("of=")[1].split("/")[0]) if found else None

    def load(self, rows: DataFrame) -> None:
        """Write the first rows, unless the table has been loaded before."""
        if self.buckets() is None:
            self._write(rows, max(MIN_BUCKETS, -(-rows.count() // ROWS_PER_BUCKET)))

    def newest(self) -> dict[int, str]:
        """The folder that each bucket is read from."""
        whole = {path.rsplit("/", 1)[0] for path in self._folders("of=*/version=*/_SUCCESS")}
        found = {}
        for path in self._folders(f"of=*/version=*/{BUCKET}=*"):
            version, bucket = path.rsplit("/", 1)
            if version in whole:
                at = (int(version.rsplit("=", 1)[1]), path)
                number = int(bucket.split("=")[1])
                found[number] = max(found.get(number, at), at)
        return {number: path for number, (_, path) in found.items()}

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        """The rows of all buckets, or of some; None where these buckets have never had a row."""
        paths = [path for bucket, path in self.newest().items() if only is None or bucket in only]
        if not paths:
            return None
        base = self.store.path(f"{self.name}/of={self.buckets()}")
        return self.store.spark.read.option("basePath", base).parquet(*paths).drop("version", BUCKET)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets of the keys in ``rows``: at most as many as the table has."""
        return {r[0] for r in rows.select(self._bucket(self.buckets())).distinct().collect()}

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole content of the buckets that they fall into."""
        self._write(rows, self.buckets())

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int").alias(BUCKET)

    def _write(self, rows: DataFrame, buckets: int) -> None:
        used = [int(path.rsplit("=", 1)[1]) for path in self._folders("of=*/version=*")]
        target = self.store.path(f"{self.name}/of={buckets}/version={max(used, default=0) + 1}")
        dealt = rows.withColumn(BUCKET, self._bucket(buckets))
        dealt.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
