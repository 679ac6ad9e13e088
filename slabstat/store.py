"""Where jobs write: a folder of Parquet tables under the cluster's shared
checkpoint directory.

* Dimensions (``catalog_cards``, ``graded_cards``, ``term_interest``) are
  written as a new immutable version folder on every update; readers take the
  newest version.  Jobs that update a few cards at a time keep them in buckets
  instead (see ``slabstat.buckets``).
* Daily snapshots (``variant_snapshots``, ``grade_snapshots``,
  ``card_interest``) are partitioned by ``captured_on``; an update rewrites
  only the dates it touches (dynamic partition overwrite), after staging the
  merged rows so that the files being replaced are never the ones being read.
  The store holds only rewritten dates; the rest are read from the base table
  the store was started from, so no history is ever copied.

The root folder comes from ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PARTITION = "captured_on"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set locally when unset in local mode)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="slabstat-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


class Store:
    """A folder of stored tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._staged: list[str] = []

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "store") -> "Store":
        """A new store folder for one run, under the shared checkpoint folder."""
        return cls(spark, f"{shared_root(spark)}/slabstat/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return bool(self._fs.exists(self._Path(self.path(table))))

    def glob(self, pattern: str) -> list[str]:
        """Full paths of the files and folders of this store that fit a pattern."""
        return [str(status.getPath()) for status in self._fs.globStatus(self._Path(self.path(pattern))) or []]

    # -- dimensions -------------------------------------------------------

    def _versions(self, table: str) -> list[int]:
        p = self._Path(self.path(table))
        if not self._fs.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read_dimension(self, table: str) -> DataFrame | None:
        versions = self._versions(table)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(table)}/version={versions[-1]:06d}")

    def write_dimension(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it as stored."""
        versions = self._versions(table)
        n = (versions[-1] + 1) if versions else 1
        target = f"{self.path(table)}/version={n:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back (cuts lineage, survives lost executors)."""
        target = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._staged.append(target)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def drop_staged(self) -> None:
        """Delete the intermediate results that this object wrote, once nothing reads them any more."""
        while self._staged:
            self._fs.delete(self._Path(self._staged.pop()), True)

    def write_report(self, report: DataFrame) -> DataFrame:
        """Append a per-run ingest report."""
        report.write.mode("append").parquet(self.path("ingest_report"))
        return self.spark.read.parquet(self.path("ingest_report"))

    # -- daily snapshots --------------------------------------------------

    def written_dates(self, table: str) -> list[str]:
        """Capture dates this store has (re)written for ``table`` (one folder per date)."""
        p = self._Path(self.path(table))
        if not self._fs.exists(p):
            return []
        prefix = f"{SNAPSHOT_PARTITION}="
        return sorted(
            st.getPath().getName()[len(prefix):]
            for st in self._fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)
        )

    def read_snapshots(self, table: str, base: DataFrame | None = None) -> DataFrame | None:
        """A snapshot table: ``base`` rows of dates not rewritten here, plus the rewritten dates.

        The stored history is never copied: only the dates a merge touched
        live in the store, and they replace the same dates of ``base``.
        """
        written = self.written_dates(table)
        if not written:
            return base
        stored = self.spark.read.parquet(self.path(table))
        if base is None:
            return stored
        days = [F.lit(d).cast("date") for d in written]
        kept = base.filter(~F.col(SNAPSHOT_PARTITION).isin(*days))
        return kept.unionByName(stored.select(*base.columns))

    @staticmethod
    def _by_date(df: DataFrame) -> DataFrame:
        """Group rows by capture date before a date-partitioned write.

        The rebalance hint lets adaptive execution split a large date (a full
        crawl day) over several tasks and merge small ones, so each date lands
        in few, evenly sized files.
        """
        return df.hint("rebalance", SNAPSHOT_PARTITION)

    def rewrite_dates(self, table: str, rows: DataFrame, base: DataFrame | None = None) -> DataFrame:
        """Replace the capture dates present in ``rows`` and return the whole table."""
        (
            self._by_date(self.stage(table, rows))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT_PARTITION)
            .parquet(self.path(table))
        )
        return self.read_snapshots(table, base)
