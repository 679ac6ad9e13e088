import os
import tempfile

from slabstat.__main__ import jobs, main


def test_every_registered_kind_of_job_is_listed():
    names = jobs()
    for name in ("grade_ladder", "ingest_set_crawl", "catalog_pages", "demand_ranking", "best_variant"):
        assert name in names


def test_runs_a_job_and_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ladder")
    main(["grade_ladder", sf0001, "--output", out])
    assert spark.read.parquet(out).columns[0] == "rank"
