"""Stages of the corpus pipeline on rows that repeat an id or have none."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"w{i}" for i in range(60))
OTHER = " ".join(f"v{i}" for i in range(60))


def kept(spark, stage, rows):
    docs = spark.createDataFrame([(i, text, "s") for i, text in rows], SCHEMA).repartition(3)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=repr)


@pytest.mark.parametrize(("rows", "stay"), [
    ([(5, "a"), (5, "a"), (7, "b")], [(5, "a"), (7, "b")]),
    ([(5, "a"), (5, "b"), (9, "a")], [(5, "b"), (9, "a")]),
    ([(None, "a"), (None, "a"), (None, "b"), (3, "b")], [(3, "b"), (None, "a")]),
    ([(1, "a"), (2, "A"), (3, "c")], [(2, "A"), (3, "c")]),
])
def test_one_row_of_each_text_stays(spark, rows, stay):
    assert kept(spark, corpus_pipeline.drop_copies, rows) == stay


@pytest.mark.parametrize(("rows", "stay"), [
    ([(5, LONG), (5, LONG), (7, OTHER)], [(5, LONG), (7, OTHER)]),
    ([(5, LONG + " x"), (5, OTHER), (3, LONG)], [(3, LONG), (5, OTHER)]),
    ([(None, LONG), (None, OTHER), (None, OTHER)], [(None, OTHER), (None, LONG)]),
])
def test_one_row_of_near_copies_stays(spark, rows, stay):
    assert kept(spark, corpus_pipeline.drop_near_copies, rows) == stay


def test_near_copies_without_id_are_one_group(spark):
    assert len(kept(spark, corpus_pipeline.drop_near_copies, [(None, LONG), (None, LONG + " x")])) == 1


def test_rows_of_one_id_are_mixed_one_by_one(spark):
    # A single source is to supply just its own words, so every row is taken once.
    rows = [(5, "a b"), (5, "c"), (None, "d e f"), (None, "g")]
    assert kept(spark, corpus_pipeline.mix_sources, rows) == sorted(rows, key=repr)


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(5, LONG, "s", 7, 8), (5, OTHER, "s", 9, None)], SCHEMA + ", copies int, _row int")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))
