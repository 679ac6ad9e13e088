"""An update of a few cards rewrites no more buckets than it has cards."""

from slabstat.buckets import MIN_BUCKETS, BucketedTable
from slabstat.store import Store


def cards(spark, ids, name):
    return spark.createDataFrame([(str(i), name) for i in ids], "tcgplayer_id string, name string")


def names(table):
    return {r.tcgplayer_id: r.name for r in table.read().collect()}


def test_updates_write_touched_buckets_only(spark):
    store = Store.for_run(spark, "buckets")
    table = BucketedTable(store, "graded_cards", "tcgplayer_id")
    table.load(cards(spark, range(2_000), "old"))
    table.load(cards(spark, range(5), "a second load changes nothing"))
    before, opened = table.newest(), table.read()
    assert len(before) == table.buckets() == MIN_BUCKETS

    batch = cards(spark, [*range(8), 5_000, 5_001], "new")
    touched = table.touched(batch)
    kept = table.read(touched).join(batch, "tcgplayer_id", "left_anti")
    table.replace(kept.unionByName(batch))
    after = table.newest()
    assert {b for b in after if after[b] != before.get(b)} == touched and len(touched) <= 10
    assert names(table) == {str(i): "old" for i in range(2_000)} | {r.tcgplayer_id: "new" for r in batch.collect()}
    assert opened.filter("name = 'old'").count() == 2_000  # what was open before can still be read


def test_unfinished_versions_are_not_read(spark):
    store = Store.for_run(spark, "buckets")
    table = BucketedTable(store, "graded_cards", "tcgplayer_id")
    table.load(cards(spark, [1], "old"))
    # As a write that was broken off leaves it: files of a version without its marker.
    torn = store.path(f"graded_cards/of={MIN_BUCKETS}/version=2/bucket={min(table.touched(cards(spark, [1], '')))}")
    cards(spark, [1], "torn").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(torn)
    assert names(table) == {"1": "old"}
    table.replace(cards(spark, [1], "new"))
    assert names(table) == {"1": "new"}


def test_staged_results_are_deleted(spark):
    store = Store.for_run(spark, "staged")
    store.stage("a", cards(spark, [1], "x"))
    assert store.glob("_staging/*")
    store.drop_staged()
    assert not store.glob("_staging/*")
