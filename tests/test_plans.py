"""Physical-plan properties of the jobs."""

import inspect
import os
import tempfile

import pytest

from slabstat.operators.snapshots import latest_capture
from slabstat.plans import demand, landing, market, raw
from slabstat.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def read_only_jobs():
    for module in (market, raw, demand, landing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and name != "response_validation":
                yield name, fn


@pytest.mark.parametrize("name,fn", list(read_only_jobs()))
def test_no_python_evaluation(spark, sf0001, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_latest_capture_prunes_date_partitions(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="partitioned-"), "grade_snapshots")
    read_table(spark, sf0001, "grade_snapshots").write.partitionBy("captured_on").parquet(folder)
    df = latest_capture(spark.read.parquet(folder))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line and "captured_on" in line]
    assert any("scalar-subquery" in line or "subquery" in line.lower() for line in scans), plan


def test_weekly_change_reads_only_its_window(spark, sf0001):
    plan = market.weekly_price_change(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "captured_on" in plan and ">= 2025-06-22" in plan and "<= 2025-06-30" in plan
