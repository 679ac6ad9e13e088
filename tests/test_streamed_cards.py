"""Card tables are the same however landed responses are split into micro-batches."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from slabstat.operators import ingest as ing
from slabstat.sources.tables import RESPONSES, SCHEMAS
from slabstat.store import Store
from slabstat.streaming.capture import CaptureStream


def response(seq, feed, key, data, **more):
    """A made-up response of its own run."""
    return {"seq": seq, "feed": feed, "run_id": f"r{seq}", "request_key": key, "status": 200,
            "fetched_at": datetime.datetime(2025, 6, seq), "body": json.dumps({"data": data, **more})}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# Each card comes twice, the stored ones ("old") and the new ones with other numbers and names.
GRADED = [
    response(seq, "search", "x", [{"id": card, "name": f"{card} {seq}", "cardNumber": str(seq)} for card in ("old", "new")])
    for seq in (1, 2, 3)
]
CATALOG = [
    {**response(seq, "catalog", "s", [{"id": card, "name": f"{card} {seq}", "number": str(seq), "set": {"id": "s", "name": f"S{seq}"}}
                                      for card in ("old", "new")]), "page": 1}
    for seq in (1, 2, 3)
]
SPLITS = [[[2], [1], [0]], [[0, 1], [2]]]


@pytest.mark.parametrize("split", SPLITS, ids=str)
def test_streamed_cards_equal_batch_cards(spark, split):
    graded = spark.createDataFrame([("old", "stored", None, "0")], "tcgplayer_id string, name string, set_name string, number string")
    catalog = spark.createDataFrame([("old", "stored", "S0", "0")], "card_id string, name string, set_name string, number string")
    seeds = {}
    for name, df in (("graded_cards", graded), ("catalog_cards", catalog)):
        fields = SCHEMAS[name].fields
        seeds[name] = df.selectExpr(*[f.name if f.name in df.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields])
    sets = spark.createDataFrame([(1, "s", None, True)], SCHEMAS["watch_sets"])
    stream = CaptureStream(spark, Store.for_run(spark, "split"), seeds, watch_sets=sets, feeds=("search", "catalog"))
    for number, part in enumerate(split):
        landed = spark.createDataFrame([r for i in part for r in (GRADED[i], CATALOG[i])], RESPONSES)
        stream.fold(landed, number)

    every = spark.createDataFrame(GRADED + CATALOG, RESPONSES)
    cards, _ = ing.graded_feed_rows(every, None, ("search",))
    assert rows(stream.table("graded_cards")) == rows(ing.upsert_graded_cards(seeds["graded_cards"], cards))
    pages, _ = ing.catalog_rows(ing.catalog_batch(every, sets))
    assert rows(stream.table("catalog_cards")) == rows(ing.upsert_catalog_cards(seeds["catalog_cards"], pages))
    numbers = {r.tcgplayer_id: r.number for r in stream.table("graded_cards").collect()}
    assert numbers == {"old": "0", "new": "3"}
    assert {r.card_id: r.number for r in stream.table("catalog_cards").collect()} == {"old": "0", "new": "1"}


def test_responses_of_one_file_are_dealt_to_several_tasks(spark, monkeypatch):
    stream = CaptureStream(spark, Store.for_run(spark, "dealt"), {}, feeds=("search",))
    files = []
    monkeypatch.setattr(stream, "_fold_graded", lambda batch: files.extend(batch.inputFiles()))
    stream.fold(spark.createDataFrame(GRADED * 20, RESPONSES).coalesce(1), 0)
    assert len(files) > 1


def test_catalog_cards_are_reduced_with_further_aggregates(spark):
    fields = ["card_id", "seq", *ing.CATALOG_UPDATED, *ing.CATALOG_KEPT]
    made_up = [("a", seq, *[f"{name}{seq}" for name in fields[2:]]) for seq in (2, 1, 3)]
    ends = F.max("seq").alias("newest"), F.min("seq").alias("oldest")
    [card] = ing.reduce_catalog_rows(spark.createDataFrame(made_up, fields), *ends).collect()
    expected = {name: f"{name}3" for name in ing.CATALOG_UPDATED} | {name: f"{name}1" for name in ing.CATALOG_KEPT}
    assert card.asDict() == expected | {"card_id": "a", "newest": 3, "oldest": 1}
