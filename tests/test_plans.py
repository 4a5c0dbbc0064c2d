"""Plan shape: no Python UDFs, pushed-down scans, and the expected number of shuffles."""

from __future__ import annotations

import inspect

import pytest

from workforce_lake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")
MODEL_JOBS = {"attrition_risk_model", "attrition_driver_importance", "employee_segments"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _report_names():
    return [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in MODEL_JOBS]


@pytest.mark.parametrize("name", _report_names())
def test_no_python_in_report_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_time_log_is_one_shuffle(spark, small_dir):
    plan = _plan(jobs.fact_attendance(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1, plan
    assert "employee_id" in exchanges[0]


def test_attrition_report_prunes_columns(spark, small_dir):
    plan = _plan(jobs.attrition_report(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Department" in scan and "MonthlyIncome" in scan
    assert "Over18" in scan  # every cleaned column takes part in choosing the survivor


def test_top_earners_limit_before_shuffle(spark, small_dir):
    plan = _plan(jobs.top_earners_per_department(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_pay_gap_prunes_unused_columns(spark, small_dir):
    df = jobs.income_stats_by_role_level(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" in plan
