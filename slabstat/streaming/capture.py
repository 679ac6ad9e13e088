"""Continuous ingest: a stream of landed responses folded into the stored tables.

Landed response files are read with ``readStream`` (explicit schema) and each
micro-batch is folded in by ``foreachBatch``:

1. the micro-batch is staged (written once, then read back) so that the
   several feeds read it without recomputation and a lost executor only
   re-reads files; its responses are dealt evenly, so that parsing them keeps
   every core busy however few files have landed;
2. responses that are not usable are written to a quarantine folder under
   the batch id (overwritten on a retry, so never doubled);
3. graded feeds (set pages, watch lookups, dashboard searches, market movers)
   and the catalog feed are flattened and merged into the store: only the
   buckets of cards and the capture dates that the micro-batch touches are
   rewritten;
4. what the micro-batch staged is deleted.

Every stored row remembers the ``seq`` of the response that wrote it, and a
batch row replaces a stored row only when its ``seq`` is not older.  Folding
is therefore idempotent and independent of how responses are split into
batches or replayed, and a restart from the checkpoint resumes without loss.
A paged set or a mover run must arrive within one file, since its stop rules
and de-duplication look at the whole run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slabstat.buckets import BucketedTable
from slabstat.operators import ingest as ing
from slabstat.operators.upsert import touched_dates
from slabstat.sources import landing
from slabstat.sources.tables import KEYS, RESPONSES, SCHEMAS
from slabstat.store import Store

GRADED_FEEDS = ("sets", "watch", "search", "movers")
CATALOG_FEEDS = ("catalog",)
CARD_TABLES = ("graded_cards", "catalog_cards")
ORDER = "_seq"
FIRST = "_first_seq"
# Parts that a micro-batch is staged in, for each core: some more than one, so that none waits long for the last.
PARTS_PER_CORE = 2


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def guarded_merge(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    first_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` (one row per key, with ``_seq``) unless the stored row is newer.

    ``current`` carries ``_seq`` as well (null for rows loaded before the
    stream).  Card tables also carry ``_first_seq``, the lowest seq of a card
    that the stream added; it stays null for cards loaded before the stream,
    whose columns outside ``update_cols`` never change.  For added cards,
    ``first_cols`` come from the lowest seq and all others from the highest.
    """
    columns = current.columns
    values = [c for c in columns if c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_batch"))
    j = current.select(*columns, F.lit(True).alias("_in_current")).join(b, list(keys), "full_outer")
    new = F.col("_in_current").isNull()
    newer = F.col("_in_batch") & (new | F.col(ORDER).isNull() | (F.col(f"_b_{ORDER}") >= F.col(ORDER)))
    out = []
    for c in values:
        if c in update_cols or c == ORDER:
            replaced = newer
        elif c in first_cols or c == FIRST:
            replaced = F.col("_in_batch") & (new | (F.col(f"_b_{FIRST}") <= F.col(FIRST)))
        else:
            replaced = newer & (new | F.col(FIRST).isNotNull())
        out.append(F.when(replaced, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*keys, *out).select(*columns)


class CaptureStream:
    """Fold landed responses into a store, one micro-batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        seeds: dict[str, DataFrame],
        watch_sets: DataFrame | None = None,
        watch_cards: DataFrame | None = None,
        feeds: Sequence[str] = GRADED_FEEDS + CATALOG_FEEDS,
    ):
        self.spark = spark
        self.store = store
        self.watch_sets = watch_sets
        self.watch_cards = watch_cards
        self.feeds = tuple(feeds)
        self.bases = {}
        self.cards = {name: BucketedTable(store, name, KEYS[name][0]) for name in CARD_TABLES}
        for table, df in seeds.items():
            unversioned = df.select(*_columns(table), F.lit(None).cast("bigint").alias(ORDER))
            if table in CARD_TABLES:
                self.cards[table].load(unversioned.withColumn(FIRST, F.lit(None).cast("bigint")))
            else:
                # Snapshot history stays where it is; the store only holds rewritten dates.
                self.bases[table] = unversioned

    # -- table merges -----------------------------------------------------

    def _merge_cards(
        self, table: str, rows: DataFrame, update_cols: Sequence[str], first_cols: Sequence[str] = ()
    ) -> None:
        """Merge a micro-batch into the buckets of its cards."""
        cards = self.cards[table]
        rows = self.store.stage(f"{table}-batch", rows)
        current = cards.read(cards.touched(rows))
        if current is None:
            current = self.spark.createDataFrame([], self._card_schema(table))
        cards.replace(guarded_merge(current, rows, KEYS[table], update_cols, first_cols))

    @staticmethod
    def _card_schema(table: str) -> T.StructType:
        return T.StructType([*SCHEMAS[table].fields, T.StructField(ORDER, T.LongType()), T.StructField(FIRST, T.LongType())])

    def _merge_snapshots(self, table: str, rows: DataFrame, update_cols: Sequence[str]) -> None:
        base = self.bases.get(table)
        if base is None:
            schema = T.StructType([*SCHEMAS[table].fields, T.StructField(ORDER, T.LongType())])
            base = self.bases[table] = self.spark.createDataFrame([], schema)
        current = self.store.read_snapshots(table, base).select(*_columns(table), ORDER)
        rows = self.store.stage(f"{table}-batch", rows)
        in_scope = current.filter(F.col("captured_on").isin(touched_dates(rows)))
        merged = guarded_merge(in_scope, rows, KEYS[table], update_cols)
        self.store.rewrite_dates(table, merged.select(*_columns(table), ORDER), base)

    # -- per micro-batch --------------------------------------------------

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        parts = PARTS_PER_CORE * self.spark.sparkContext.defaultParallelism
        dealt = batch.select(*RESPONSES.fieldNames()).repartition(parts, "seq", "run_id", "request_key")
        staged = self.store.stage(f"batch-{batch_id}", dealt)
        verdicts = landing.response_validation(staged)
        (
            verdicts.filter(F.col("verdict") != "ok")
            .write.mode("overwrite")
            .parquet(f"{self.store.path('quarantine')}/batch_id={batch_id}")
        )
        if any(f in self.feeds for f in GRADED_FEEDS):
            self._fold_graded(staged)
        if "catalog" in self.feeds:
            self._fold_catalog(staged)
        self.store.drop_staged()

    def _fold_graded(self, batch: DataFrame) -> None:
        feeds = tuple(f for f in GRADED_FEEDS if f in self.feeds)
        cards, grades = ing.graded_feed_rows(batch, self.watch_cards, feeds, stage=self.store.stage)
        card_batch = ing.reduce_batch_keep_seq(cards, KEYS["graded_cards"], ["seq", "hit"])
        grade_batch = ing.reduce_batch_keep_seq(
            grades.select("seq", "hit", "raw_grade", *_columns("grade_snapshots")),
            KEYS["grade_snapshots"],
            ["seq", "hit", "raw_grade"],
        )
        self._merge_cards("graded_cards", card_batch.withColumn(FIRST, F.col(ORDER)), ing.GRADED_UPDATED)
        self._merge_snapshots(
            "grade_snapshots", grade_batch.drop("hit", "raw_grade"), ing.GRADE_MEASURES
        )

    def _fold_catalog(self, batch: DataFrame) -> None:
        if self.watch_sets is None:
            return
        pages = self.store.stage("catalog-pages", ing.catalog_batch(batch, self.watch_sets))
        if pages.isEmpty():
            return
        cards, prices = ing.catalog_rows(pages)
        card_batch = ing.reduce_catalog_rows(cards, F.max("seq").alias(ORDER), F.min("seq").alias(FIRST))
        self._merge_cards("catalog_cards", card_batch, ing.CATALOG_UPDATED, ing.CATALOG_KEPT)
        price_batch = ing.reduce_batch_keep_seq(
            prices.select("seq", *_columns("variant_snapshots")), KEYS["variant_snapshots"], ["seq"]
        )
        self._merge_snapshots("variant_snapshots", price_batch, ing.VARIANT_PRICES)

    # -- running ----------------------------------------------------------

    def run(self, landing_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process every landed file not yet processed, then stop (restartable)."""
        reader = self.spark.readStream.schema(RESPONSES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing_dir)
        query = (
            stream.writeStream.foreachBatch(self.fold)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def table(self, name: str) -> DataFrame:
        if name in CARD_TABLES:
            cards = self.cards[name].read()
            return self.spark.createDataFrame([], SCHEMAS[name]) if cards is None else cards.select(*_columns(name))
        return self.store.read_snapshots(name, self.bases.get(name)).select(*_columns(name))
