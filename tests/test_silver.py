"""Silver cleaning and the time log, on hand-written cases and against brute force."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_force as bf
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY, GENERAL_DATA, MANAGER_SURVEY
from workforce_lake.plans.gold import fact_attendance
from workforce_lake.plans.silver import clean, silver_frame
from workforce_lake.plans.time_log import one_sided_days, time_log_frame
from workforce_lake.sources.extracts import read_extract

SURVEY_ROWS = [("1", "3", "4", "2"), ("01", "2", "4", "2"), ("2", "NA", "1", "1"),
               ("2", "4", "1", "1"), ("3", "", "NA", "3"), ("x", "1", "1", "1"),
               (None, "2", "2", "2")]


def test_survey_cast_then_dedup(spark):
    df = spark.createDataFrame(SURVEY_ROWS, "EmployeeID string, EnvironmentSatisfaction string, "
                                            "JobSatisfaction string, WorkLifeBalance string")
    out = silver_frame(df, EMPLOYEE_SURVEY)
    assert out.columns == ["employee_id", "lvl_environment_satisfaction", "lvl_job_satisfaction",
                           "lvl_work_life_balance"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, 2, 4, 2), (2, 4, 1, 1), (3, None, None, 3), (None, 1, 1, 1)], key=repr)


def test_extra_columns_follow_mapped_ones(spark):
    df = spark.createDataFrame([("Extra", "1", "3", "4")],
                               "Note string, EmployeeID string, JobInvolvement string, "
                               "PerformanceRating string")
    assert clean(df, MANAGER_SURVEY).columns == [
        "employee_id", "lvl_job_involvement", "lvl_performance_rating", "Note"]


def test_missing_contract_column_raises(spark):
    df = spark.createDataFrame([("1", "3")], "EmployeeID string, JobInvolvement string")
    with pytest.raises(ValueError):
        clean(df, MANAGER_SURVEY)


IN_SHEET = [("1", "2024-01-02 09:00:00", "NA"), ("2", "2024-01-02 08:30:00", "NA"),
            ("3", "2024-01-02 22:00:00", "2024-01-03 22:00:00"),
            ("4", "2024-01-02 10:00:00", "2024-01-02 08:00:00")]
OUT_SHEET = [("1", "2024-01-02 17:30:00", "NA"), ("2", "NA", "2024-01-03 17:00:00"),
             ("3", "2024-01-03 06:00:00", "2024-01-04 06:00:00"),
             ("4", "2024-01-02 16:00:00", "2024-01-02 18:00:00")]
SHEET_DDL = "`` string, `2024-01-02` string, `2024-01-03` string"


def test_time_log_hand_written(spark):
    ins = spark.createDataFrame(IN_SHEET, SHEET_DDL)
    outs = spark.createDataFrame(OUT_SHEET, SHEET_DDL)
    log = time_log_frame(ins, outs)
    rows = {(r.employee_id, r.date): (r.time_in, r.time_out) for r in log.collect()}
    assert rows == {(1, dt.date(2024, 1, 2)): ("09:00:00", "17:30:00"),
                    (3, dt.date(2024, 1, 3)): ("22:00:00", "06:00:00"),
                    (4, dt.date(2024, 1, 2)): ("08:00:00", "18:00:00")}
    secs = {r.fk_employee: r.cnt_seconds_worked for r in fact_attendance(log).collect()}
    assert secs == {1: 30600, 3: None, 4: 36000}
    sided = {(r.employee_id, r.date): r.side_missing for r in one_sided_days(ins, outs).collect()}
    assert sided == {(2, dt.date(2024, 1, 2)): "out", (2, dt.date(2024, 1, 3)): "in",
                     (3, dt.date(2024, 1, 2)): "out", (3, dt.date(2024, 1, 4)): "in"}


@pytest.mark.parametrize("contract", [GENERAL_DATA, EMPLOYEE_SURVEY, MANAGER_SURVEY],
                         ids=lambda c: c.table)
def test_silver_matches_brute_force(spark, odd_dir, contract):
    raw = read_extract(spark, odd_dir, contract.table)
    spec = {"general_data": bf.GENERAL, "employee_survey_data": bf.EMPLOYEE_SURVEY,
            "manager_survey_data": bf.MANAGER_SURVEY}[contract.table]
    expected = bf.silver(raw.toPandas(), spec)
    got = {r[0]: tuple(r) for r in silver_frame(raw, contract).collect()}
    assert got == expected


def test_time_log_matches_brute_force(spark, odd_dir):
    ins, outs = read_extract(spark, odd_dir, "in_time"), read_extract(spark, odd_dir, "out_time")
    expected = bf.time_log(ins.toPandas(), outs.toPandas())
    got = {(r.employee_id, r.date): [r.ts_in, r.ts_out] for r in time_log_frame(ins, outs).collect()}
    assert got == {k: list(v) for k, v in expected.items()}
