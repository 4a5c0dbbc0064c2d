"""File jobs: bronze ingest, silver jobs, the full refresh, reruns, gold and serving."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from workforce_lake import jobs
from workforce_lake.operators.columns import audit_columns
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY, PER_EMPLOYEE_CONTRACTS
from workforce_lake.plans.incremental import TimeLogStore
from workforce_lake.plans.silver import run_silver_job
from workforce_lake.plans.time_log import run_time_log_job, time_log_frame
from workforce_lake.plans.workforce import Workforce
from workforce_lake.sources.extracts import LANDING_TABLES, read_extract
from workforce_lake.sources.storage import read_parquet, table_path, write_parquet

# Small landing files written by the tests; values are invented for the tests and include
# padding, placeholders, quoted empty strings, repeated rows and conflicting keys.
GENERAL_CSV = (
    "EmployeeID,Age,Attrition,BusinessTravel,Department,DistanceFromHome,Education,"
    "EducationField,Gender,JobLevel,JobRole,MaritalStatus,MonthlyIncome,NumCompaniesWorked,"
    "Over18,PercentSalaryHike,StandardHours,StockOptionLevel,TotalWorkingYears,"
    "TrainingTimesLastYear,YearsAtCompany,YearsSinceLastPromotion,YearsWithCurrManager,"
    "EmployeeCount\n"
    "1,41, yes ,Travel_Rarely,Sales,1,2,Life Sciences,Female,2,Analyst,Married,5993,8,Y,11,8,0,8,0,6,0,5,1\n"
    "01,41,Yes,Travel_Rarely,Sales,1,2,Life Sciences,Female,2,Analyst,Married,6000,8,Y,11,8,0,8,0,6,0,5,1\n"
    "2,NA,No,Non-Travel,\" SALES\",3,1,NA,Male,1,Manager,\"\",4999.5,NA,Y,12,8,1,10,3,10,1,7,1\n"
    "2,NA,No,Non-Travel,\" SALES\",3,1,NA,Male,1,Manager,\"\",4999.5,NA,Y,12,8,1,10,3,10,1,7,1\n"
    "#N/A,30,maybe,sometimes,Research,2,3,Medical,,3,Director, single ,12500,1,Y,15,8,2,5,2,1,0,0,1\n"
)
EMPLOYEE_SURVEY_CSV = (
    "EmployeeID,EnvironmentSatisfaction,JobSatisfaction,WorkLifeBalance\n"
    "1,3,4,2\n01,2,4,2\n2,NA,1,1\n2,4,1,1\n3,,NA,3\nx,1,1,1\n,2,2,2\n"
)
MANAGER_SURVEY_CSV = "EmployeeID,JobInvolvement,PerformanceRating\n1,3,3.0\n2, 4 ,4\n"
IN_CSV = (
    ",2024-01-02,2024-01-03\n"
    "1,2024-01-02 09:00:00,NA\n2,2024-01-02 08:30:00,NA\n"
    "3,2024-01-02 22:00:00,2024-01-03 22:00:00\n4,2024-01-02 10:00:00,2024-01-02 08:00:00\n"
)
OUT_CSV = (
    ",2024-01-02,2024-01-03\n"
    "1,2024-01-02 17:30:00,NA\n2,NA,2024-01-03 17:00:00\n"
    "3,2024-01-03 06:00:00,2024-01-04 06:00:00\n4,2024-01-02 16:00:00,2024-01-02 18:00:00\n"
)
LANDING = {"general_data": GENERAL_CSV, "employee_survey_data": EMPLOYEE_SURVEY_CSV,
           "manager_survey_data": MANAGER_SURVEY_CSV, "in_time": IN_CSV, "out_time": OUT_CSV}


def write_landing(root: str, files=LANDING) -> str:
    landing = os.path.join(root, "landing")
    os.makedirs(landing, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(landing, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return landing


def _report(df):
    return {(r.layer, r.table_name): (r.status, r.cnt_rows) for r in df.collect()}


def _silver_rows(spark, silver):
    out = {}
    for t in ("general_data", "employee_survey_data", "manager_survey_data", "time_log"):
        df = read_parquet(spark, table_path(silver, t)).drop("sys_ingestion_timestamp")
        out[t] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_silver_job_refuses_its_own_input(spark, tmp_root):
    with pytest.raises(ValueError):
        run_silver_job(spark, EMPLOYEE_SURVEY, tmp_root, tmp_root)


def test_reports_from_the_lake_equal_those_from_extracts(spark, small_dir, tmp_root):
    bronze, silver = os.path.join(tmp_root, "bronze"), os.path.join(tmp_root, "silver")
    for t in LANDING_TABLES:
        write_parquet(audit_columns(read_extract(spark, small_dir, t), "extracts"), table_path(bronze, t))
    for contract in PER_EMPLOYEE_CONTRACTS:
        run_silver_job(spark, contract, bronze, silver)
    run_time_log_job(spark, bronze, silver)
    lake = Workforce.from_lake(spark, bronze, silver)
    for report in (jobs.attrition_by_department, jobs.attrition_by_survey_scores, jobs.compa_ratio, jobs.monthly_hours_by_employee,
                   jobs.overtime_by_employee, jobs.company_closure_days, jobs.absence_rate_by_department,
                   jobs.one_sided_punch_days, jobs.cleansing_rejects, jobs.orphan_employee_ids, jobs.landing_schema_check):
        found, expected = report(spark, lake), report(spark, small_dir)
        assert found.columns == expected.columns
        rows = expected.count()
        assert rows and found.count() == rows and found.exceptAll(expected).isEmpty(), report.__name__
    # Attendance comes from the stored time log, without the clock sheets.
    files = jobs.monthly_hours_by_employee(spark, lake).inputFiles()
    assert files and all("/time_log/" in f for f in files)


def test_incremental_merge_equals_full_rebuild(spark, small_dir):
    from workforce_lake.functions.punches import column_date
    from workforce_lake.sources.storage import shared_work_dir
    ins, outs = read_extract(spark, small_dir, "in_time"), read_extract(spark, small_dir, "out_time")
    store = TimeLogStore(spark, shared_work_dir(spark, "test-store"))

    def month(sheet, m):
        cols = [c for c in sheet.columns[1:] if column_date(c) and column_date(c).month == m]
        return sheet.select(sheet.columns[0], *cols)

    for m in (12, 3, 7, 1, 9, 5, 2, 11, 4, 8, 6, 10):
        store.apply(month(ins, m), month(outs, m))
    got = sorted(map(tuple, store.time_log().collect()))
    assert got == sorted(map(tuple, time_log_frame(ins, outs).collect()))
    assert len(got) == len({(r[0], r[1]) for r in got})


def test_clock_sheets_are_stored_without_dictionaries(spark, tmp_root):
    """Punches hardly repeat, so a wide sheet is written plainly; the labels of narrow tables repeat."""
    punches = [f"2024-01-02 09:00:{s:02d}" for s in range(40)]
    sheet = spark.createDataFrame([("1", p) for p in punches], "employee_id string, day string").coalesce(1)
    sheet = sheet.select("*", *[F.col("day").alias(f"day_{i}") for i in range(110)])
    for name, df, has_dictionary in (("sheet", sheet, False), ("labels", sheet.select("employee_id", "day"), True)):
        path = table_path(tmp_root, name)
        write_parquet(df, path)
        assert sorted(r.day for r in read_parquet(spark, path).collect()) == punches
        stored = pq.ParquetFile(next(Path(path).glob("*.parquet"))).metadata.row_group(0).column(0)
        assert stored.has_dictionary_page is has_dictionary
