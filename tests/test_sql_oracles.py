"""Each report with a SQL statement of its own gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from workforce_lake import jobs
from workforce_lake.plans import (
    attendance,
    attrition,
    compensation,
    gold,
    peers,
    quality,
    shifts,
    statistics,
    surveys,
    time_log,
)
from workforce_lake.sources.extracts import LANDING_TABLES, extract_path

SQL_BY_REPORT = {
    "shift_log": shifts.SHIFT_LOG_SQL,
    "attrition_among_peers": peers.ATTRITION_AMONG_PEERS_SQL,
    "handle_nulls": gold.HANDLE_NULLS_SQL,
    "standardize_case": gold.STANDARDIZE_CASE_SQL,
    "derive_tenure": gold.DERIVE_TENURE_SQL,
    "age_buckets": gold.AGE_BUCKETS_SQL,
    "attribute_dimensions": gold.ATTRIBUTE_DIMENSIONS_SQL,
    "fact_attendance": gold.FACT_ATTENDANCE_SQL,
    "attrition_report": attrition.ATTRITION_REPORT_SQL,
    "attrition_by_department": attrition.ATTRITION_BY_DEPARTMENT_SQL,
    "attrition_by_role_and_level": attrition.ATTRITION_BY_ROLE_AND_LEVEL_SQL,
    "attrition_by_age_band": attrition.ATTRITION_BY_AGE_BAND_SQL,
    "attrition_by_tenure_band": attrition.ATTRITION_BY_TENURE_BAND_SQL,
    "attrition_by_travel_and_marital": attrition.ATTRITION_BY_TRAVEL_AND_MARITAL_SQL,
    "attrition_by_manager_tenure": attrition.ATTRITION_BY_MANAGER_TENURE_SQL,
    "attrition_rollup_department_role": attrition.ATTRITION_ROLLUP_DEPARTMENT_ROLE_SQL,
    "headcount_cube": attrition.HEADCOUNT_CUBE_SQL,
    "income_stats_by_role_level": compensation.INCOME_STATS_BY_ROLE_LEVEL_SQL,
    "gender_pay_gap_by_role": compensation.GENDER_PAY_GAP_BY_ROLE_SQL,
    "compa_ratio": compensation.COMPA_RATIO_SQL,
    "top_earners_per_department": compensation.TOP_EARNERS_PER_DEPARTMENT_SQL,
    "income_rank_in_department": compensation.INCOME_RANK_IN_DEPARTMENT_SQL,
    "promotion_wait_by_level": compensation.PROMOTION_WAIT_BY_LEVEL_SQL,
    "workforce_kpis": statistics.WORKFORCE_KPIS_SQL,
    "daily_attendance": attendance.DAILY_ATTENDANCE_SQL,
    "monthly_hours_by_employee": attendance.MONTHLY_HOURS_BY_EMPLOYEE_SQL,
    "monthly_hours_pivot": attendance.MONTHLY_HOURS_PIVOT_SQL,
    "attendance_by_weekday": attendance.ATTENDANCE_BY_WEEKDAY_SQL,
    "arrival_hour_histogram": attendance.ARRIVAL_HOUR_HISTOGRAM_SQL,
    "rolling_four_week_seconds": attendance.ROLLING_FOUR_WEEK_SECONDS_SQL,
    "one_sided_punch_days": time_log.ONE_SIDED_PUNCH_DAYS_SQL,
    "negative_shift_days": time_log.NEGATIVE_SHIFT_DAYS_SQL,
    "attrition_by_education": attrition.ATTRITION_BY_EDUCATION_SQL,
    "salary_hike_by_performance": compensation.SALARY_HIKE_BY_PERFORMANCE_SQL,
    "fact_employee": gold.FACT_EMPLOYEE_SQL,
    "employee_features": gold.EMPLOYEE_FEATURES_SQL,
    "satisfaction_by_department": surveys.SATISFACTION_BY_DEPARTMENT_SQL,
    "survey_coverage_by_department": surveys.SURVEY_COVERAGE_BY_DEPARTMENT_SQL,
    "survey_score_distribution": surveys.SURVEY_SCORE_DISTRIBUTION_SQL,
    "attrition_by_survey_scores": attrition.ATTRITION_BY_SURVEY_SCORES_SQL,
    "attrition_by_overtime_band": attrition.ATTRITION_BY_OVERTIME_BAND_SQL,
    "overtime_by_employee": attendance.OVERTIME_BY_EMPLOYEE_SQL,
    "department_monthly_hours": attendance.DEPARTMENT_MONTHLY_HOURS_SQL,
    "workday_outliers": attendance.WORKDAY_OUTLIERS_SQL,
    "attendance_rank_in_department": attendance.ATTENDANCE_RANK_IN_DEPARTMENT_SQL,
    "employees_without_attendance": quality.EMPLOYEES_WITHOUT_ATTENDANCE_SQL,
    "company_closure_days": attendance.COMPANY_CLOSURE_DAYS_SQL,
    "off_column_punches": quality.OFF_COLUMN_PUNCHES_SQL,
    "cleansing_rejects": quality.CLEANSING_REJECTS_SQL,
    "orphan_employee_ids": quality.ORPHAN_EMPLOYEE_IDS_SQL,
    "duplicate_key_conflicts": quality.DUPLICATE_KEY_CONFLICTS_SQL,
    "attrition_by_income_decile": attrition.ATTRITION_BY_INCOME_DECILE_SQL,
    "measure_correlations": statistics.MEASURE_CORRELATIONS_SQL,
    "tenure_survival_curve": statistics.TENURE_SURVIVAL_CURVE_SQL,
    "sheet_cell_quality": quality.SHEET_CELL_QUALITY_SQL,
    "silver_null_profile": quality.SILVER_NULL_PROFILE_SQL,
    "absence_days_per_employee": attendance.ABSENCE_DAYS_PER_EMPLOYEE_SQL,
    "attrition_chi_square": statistics.ATTRITION_CHI_SQUARE_SQL,
    "longest_absence_streak": attendance.LONGEST_ABSENCE_STREAK_SQL,
    "landing_schema_check": quality.LANDING_SCHEMA_CHECK_SQL,
    "absence_rate_by_department": attendance.ABSENCE_RATE_BY_DEPARTMENT_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    root = str(data_dir / request.param)
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{extract_path(root, t)}')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL_BY_REPORT))
def test_report_equals_sql(spark, tables, name):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    res = con.sql(SQL_BY_REPORT[name])
    assert [c.lower() for c in res.columns] == df.columns
    assert _rows(df.collect()) == _rows(res.fetchall())
