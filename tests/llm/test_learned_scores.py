"""Scores of trained models against held-out labels, and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slabstat.llm import cross_entropy, quality


def area_under_curve(rows, score):
    good, bad = ([r[score] for r in rows if r.quality == q] for q in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet")), spark.read.parquet(os.path.join(sf001, "labels.parquet"))


def test_quality_agrees_with_labels_it_never_saw(labelled):
    documents, labels = labelled
    scored = quality.score_quality(documents).withColumnRenamed("quality", "score")
    rows = scored.join(labels, "doc_id").collect()
    assert area_under_curve(rows, "score") > 0.95
    kept = {q: [r.is_kept for r in rows if r.quality == q] for q in (0, 1)}
    assert all(kept[1]) and sum(kept[0]) < 0.1 * len(kept[0])


# Plain sentences about a market day, written for this test.
SCRIPTS = {
    "Chinese": "早上，市场里很热闹。农民们带来了新鲜的蔬菜和水果，孩子们在摊位之间奔跑。中午时分，天气变得很热，大家都坐在树下休息。",
    "Japanese": "朝の市場はとてもにぎやかです。農家の人たちは新鮮な野菜と果物を運び、子どもたちは店の間を走り回ります。昼になると、みんな木の下で休みます。",
    "Hindi": "सुबह बाजार में बहुत भीड़ थी। किसान ताजी सब्जियां और फल लाए थे, और बच्चे दुकानों के बीच दौड़ रहे थे। दोपहर में सब लोग पेड़ के नीचे बैठ गए।",
    "Thai": "ตอนเช้าตลาดคึกคักมาก ชาวนานำผักและผลไม้สดมาขาย เด็กๆวิ่งเล่นระหว่างร้านค้า พอถึงเที่ยงอากาศร้อนมาก ทุกคนจึงนั่งพักใต้ต้นไม้",
    "Arabic": "كان السوق مزدحما في الصباح. جلب المزارعون الخضار والفواكه الطازجة، وركض الأطفال بين الأكشاك. وعند الظهر، جلس الجميع تحت الشجرة.",
}


def test_prose_of_every_script_is_kept(spark, labelled):
    model = quality.train(labelled[0])
    rows = [*SCRIPTS.values(), None, "", " \n", "买 买 买 买 买 买 买 买", "市场### 价格*** 水果$$$ 新鲜%%% 孩子### 天气*** 早上$$$"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    kept = {r.doc_id: (r.is_kept, round(r.quality, 3)) for r in quality.score_quality(table, model).collect()}
    assert {name: kept[i][0] for i, name in enumerate(SCRIPTS)} == dict.fromkeys(SCRIPTS, True), kept
    assert [kept[i] for i in (5, 6, 7)] == [(False, 0.0)] * 3
    assert not kept[8][0] and not kept[9][0], kept


def test_entropy_difference_ranks_held_out_documents(labelled):
    documents, labels = labelled
    target = labels.filter("quality = 1 AND doc_id % 2 = 0").select("doc_id")
    rows = cross_entropy.entropy_difference(documents, target).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert area_under_curve(rows, "score") > 0.95


def test_odd_and_missing_rows_are_scored(spark, docs, empty, texts):
    assert cross_entropy.entropy_difference(docs, docs.filter("doc_id < 3")).count() == len(texts)
    assert quality.score_quality(docs).count() == len(texts)
    assert cross_entropy.entropy_difference(empty, empty).count() == quality.score_quality(empty).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = docs.withColumn("text", F.when(F.col("doc_id") != 5, F.col("text")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema == docs.schema and 0 < kept.count() <= 3 * docs.count()
