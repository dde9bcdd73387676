"""Shapes of the physical plans that matter at scale."""

import os

from recordfold.operators import backfill as B
from recordfold.operators.merge import merge_readings
from recordfold.operators.normalize import normalize_readings
from recordfold.plans import consolidation as C
from recordfold.plans import migration as M
from recordfold.plans import trips
from recordfold.sinks.files import write_version
from recordfold.sources.tables import read_readings, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_is_one_exchange_on_the_key(spark, small):
    lines = read_table(spark, small, "co2_hits")
    plan = plan_text(merge_readings(normalize_readings(lines)))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1
    assert "hashpartitioning(number" in exchanges[0]


def test_core_jobs_run_no_python(spark, small):
    for job in (C.consolidated_readings, C.rejected_readings, M.backfill_gap, M.unified_timeline, M.load_readings):
        plan = plan_text(job(spark, small))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_gap_bounds_reach_the_scan(spark, small, scratch):
    path = write_version(C.consolidated_readings(spark, small), os.path.join(scratch, "readings"), "00000001")
    candidates = read_readings(spark, path)
    lo, hi = M.bounds(spark, small)
    gap = B.gap_backfill(candidates, lo, hi)
    gap.collect()
    plan = gap._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "readings" in line]
    # Adaptive plans print the final and the initial plan; both scan the table once.
    assert len(scan) in (1, 2)
    pushed = scan[0].split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "utctime" in pushed and "GreaterThan" in pushed and "LessThan" in pushed, scan[0]
    assert "ReadSchema: struct<number:string,JPtime:timestamp_ntz" in plan


def test_projection_prunes_the_scan(spark, small):
    df = M.live(spark, small).select("doc_id")
    plan = plan_text(df)
    assert "ReadSchema: struct<doc_id:string>" in plan


def test_trip_comparisons_call_python_once_per_text(spark, tiny):
    # Only the dumped texts are cut out of their lines in Python.
    for job in (trips.trip_target_strays, trips.trip_recopy):
        assert plan_text(job(spark, tiny)).count("+- ArrowEvalPython") == 1, job.__name__
