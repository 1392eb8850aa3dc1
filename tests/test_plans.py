"""Physical plans: filters reach the scan, small dimensions are broadcast,
edition filters prune stored folders, and nothing runs in Python."""

from __future__ import annotations

import inspect

import pytest

from podium import jobs
from podium.plans import model, report
from podium.sources.tables import read_entry_rows

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and name not in {"stored_model", "import_and_normalize", "incremental_model_refresh", "export_model_csv", "export_medal_table_csv", "edition_report"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purge_filters_reach_the_parquet_scan(spark, sf0001):
    plan = _plan(model.purge_entries(read_entry_rows(spark, sf0001)).select("id"))
    assert "PushedFilters" in plan and "year" in plan.split("PushedFilters")[1]
    assert "ReadSchema: struct<id:bigint,year:int,sport:string>" in plan


@pytest.mark.parametrize("job", JOBS)
def test_no_cartesian_product_or_python(spark, sf0001, job):
    plan = _plan(getattr(jobs, job)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_edition_filter_prunes_stored_fact(spark, sf0001):
    m = jobs.stored_model(spark, sf0001)
    plan = _plan(report.weight_series(m))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "BroadcastHashJoin" in plan


def test_small_dimensions_are_broadcast(spark, sf0001):
    m = jobs.stored_model(spark, sf0001)
    assert "BroadcastHashJoin" in _plan(jobs.entries_by_country(spark, sf0001))
    assert m.rows["team"] > 0


def test_fact_build_broadcasts_contest_labels(spark, sf0001):
    from podium.plans.model import build_participation, purge_entries

    m = jobs.stored_model(spark, sf0001)
    plan = _plan(build_participation(purge_entries(read_entry_rows(spark, sf0001)), m.contest, m.rows["contest"]))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_athlete_choice_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(model.build_athlete(read_entry_rows(spark, sf0001)))
    assert "partial_min" in plan and "Window" not in plan
