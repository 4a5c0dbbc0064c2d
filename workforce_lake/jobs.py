"""Named reports, each runnable from a folder of landing extracts or from the stored lake.

Every function takes a ``SparkSession`` and its source, and returns a lazy DataFrame. The source
is either the folder holding the five HR extracts as ``<root>/<table>.parquet`` (the same
all-string rows as the landing CSV files) or a ``Workforce``. From a folder, silver cleaning,
gold labelling and the report itself form one plan, so Spark prunes columns and pushes filters
down to the extract scans. With ``Workforce.from_lake`` the reports start from the tables that
the daily refresh has cleaned already, and attendance reports don't take the clock sheets apart
again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from workforce_lake.plans import (
    attendance,
    attrition,
    compensation,
    gold,
    modelling,
    peers,
    quality,
    shifts,
    statistics,
    surveys,
    time_log,
)
from workforce_lake.plans.workforce import Workforce
from workforce_lake.sources.extracts import EMPLOYEE_SURVEY, GENERAL_DATA, IN_TIME, MANAGER_SURVEY, OUT_TIME

log = logging.getLogger(__name__)


def _w(spark: SparkSession, root: str | Workforce) -> Workforce:
    return root if isinstance(root, Workforce) else Workforce.from_extracts(spark, root)


# Gold building blocks

def handle_nulls(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Category placeholders of silver general_data replaced by 'Unknown'."""
    return gold.handle_nulls(_w(spark, root).general)


def standardize_case(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Category columns of silver general_data trimmed, single-spaced and title-cased."""
    return gold.standardize_categories(_w(spark, root).general)


def derive_tenure(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Tenure band and share of career at the company per employee."""
    return gold.derive_tenure(_w(spark, root).general)


def age_buckets(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Age band per employee."""
    return gold.age_buckets(_w(spark, root).general)


def attribute_dimensions(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """The six attribute dimensions with MD5 keys and employee counts."""
    return _w(spark, root).dimensions


def fact_employee(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """The employee fact table."""
    return _w(spark, root).fact_employee


def fact_attendance(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """The attendance fact table."""
    return _w(spark, root).attendance


def employee_features(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """One model-ready row per employee."""
    return _w(spark, root).features


# Attrition

def attrition_report(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Turnover per stored department value of silver general_data."""
    return attrition.attrition_report(_w(spark, root).general, ["cat_department"])


def attrition_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Turnover per cleaned department label."""
    return attrition.by_department(_w(spark, root).staff)


def attrition_by_role_and_level(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_role_and_level(_w(spark, root).staff)


def attrition_by_age_band(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_age_band(_w(spark, root).staff)


def attrition_by_tenure_band(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_tenure_band(_w(spark, root).staff)


def attrition_by_travel_and_marital(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_travel_and_marital(_w(spark, root).staff)


def attrition_rollup_department_role(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.rollup_department_role(_w(spark, root).staff)


def attrition_by_survey_scores(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_survey_scores(_w(spark, root).profile)


def attrition_by_income_decile(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_income_decile(_w(spark, root).staff)


def attrition_by_overtime_band(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attrition.by_overtime_band(w.profile, w.attendance)


def attrition_by_education(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Turnover per education level and education-field label."""
    return attrition.by_education(_w(spark, root).staff)


def attrition_by_survey_response(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Turnover of survey respondents against non-respondents, per survey."""
    w = _w(spark, root)
    return attrition.by_survey_response(w.staff, w.employee_survey, w.manager_survey)


def attrition_by_manager_tenure(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.by_manager_tenure(_w(spark, root).staff)


def headcount_cube(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attrition.headcount_cube(_w(spark, root).staff)


def workforce_kpis(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return statistics.workforce_kpis(_w(spark, root).staff)


# Pay

def income_stats_by_role_level(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.income_stats_by_role_level(_w(spark, root).staff)


def gender_pay_gap_by_role(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.gender_pay_gap_by_role(_w(spark, root).staff)


def compa_ratio(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.compa_ratio(_w(spark, root).staff)


def top_earners_per_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.top_earners_per_department(_w(spark, root).staff)


def income_rank_in_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.income_rank_in_department(_w(spark, root).staff)


def salary_hike_by_performance(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Salary raises per performance rating and job level."""
    return compensation.salary_hike_by_performance(_w(spark, root).profile)


def promotion_wait_by_level(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return compensation.promotion_wait_by_level(_w(spark, root).staff)


# Surveys

def satisfaction_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return surveys.satisfaction_by_department(_w(spark, root).profile)


def survey_coverage_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return surveys.survey_coverage_by_department(w.staff, w.employee_survey, w.manager_survey)


def survey_score_distribution(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return surveys.survey_score_distribution(w.employee_survey, w.manager_survey)


# Attendance

def daily_attendance(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.daily_attendance(_w(spark, root).attendance)


def monthly_hours_by_employee(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.monthly_hours_by_employee(_w(spark, root).attendance)


def monthly_hours_pivot(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.monthly_hours_pivot(_w(spark, root).attendance, 2025)


def overtime_by_employee(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attendance.overtime_by_employee(w.attendance, w.general)


def company_closure_days(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.company_closure_days(_w(spark, root).in_sheet)


def absence_days_per_employee(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attendance.absence_days_per_employee(w.fact_employee, w.attendance, w.in_sheet)


def longest_absence_streak(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attendance.longest_absence_streak(w.fact_employee, w.attendance, w.in_sheet)


def absence_rate_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Share of possible attendance days missed per department label and month."""
    w = _w(spark, root)
    return attendance.absence_rate_by_department(w.staff, w.attendance, w.in_sheet)


def rolling_four_week_seconds(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.rolling_four_week_seconds(_w(spark, root).attendance)


def arrival_hour_histogram(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.arrival_hour_histogram(_w(spark, root).attendance)


def attendance_rank_in_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.attendance_rank_in_department(_w(spark, root).features)


def attendance_by_weekday(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.attendance_by_weekday(_w(spark, root).attendance)


def department_monthly_hours(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attendance.department_monthly_hours(w.attendance, w.staff)


def workday_outliers(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.workday_outliers(_w(spark, root).attendance)


def approx_distinct_attendees_by_month(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return attendance.approx_distinct_attendees_by_month(_w(spark, root).attendance)


def approx_workday_quantiles_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return attendance.approx_workday_quantiles_by_department(w.attendance, w.staff)


# Data quality

def one_sided_punch_days(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return time_log.one_sided_days(w.in_sheet, w.out_sheet)


def negative_shift_days(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return time_log.negative_shift_days(_w(spark, root).time_log)


def off_column_punches(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.off_column_punches(w.in_sheet, w.out_sheet)


def sheet_cell_quality(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.sheet_cell_quality(w.in_sheet, w.out_sheet)


def cleansing_rejects(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return quality.cleansing_rejects(_w(spark, root).general_raw)


def duplicate_key_conflicts(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.duplicate_key_conflicts({
        GENERAL_DATA: w.general_raw, EMPLOYEE_SURVEY: w.employee_survey_raw,
        MANAGER_SURVEY: w.manager_survey_raw})


def orphan_employee_ids(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.orphan_employee_ids(w.general_raw, {
        EMPLOYEE_SURVEY: w.employee_survey_raw, MANAGER_SURVEY: w.manager_survey_raw,
        IN_TIME: w.in_sheet, OUT_TIME: w.out_sheet})


def employees_without_attendance(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.employees_without_attendance(w.profile, w.attendance)


def silver_null_profile(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.silver_null_profile({
        GENERAL_DATA: w.general, EMPLOYEE_SURVEY: w.employee_survey,
        MANAGER_SURVEY: w.manager_survey, "time_log": w.time_log})


def landing_schema_check(spark: SparkSession, root: str | Workforce) -> DataFrame:
    w = _w(spark, root)
    return quality.landing_schema_check(spark, {
        GENERAL_DATA: w.general_raw.columns, EMPLOYEE_SURVEY: w.employee_survey_raw.columns,
        MANAGER_SURVEY: w.manager_survey_raw.columns})


def shift_log(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """One row per shift, night shifts included."""
    w = _w(spark, root)
    return shifts.shift_log(w.in_sheet, w.out_sheet)


# Statistics and modelling

def measure_correlations(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return statistics.measure_correlations(_w(spark, root).staff)


def attrition_chi_square(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return statistics.attrition_chi_square(_w(spark, root).staff)


def tenure_survival_curve(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return statistics.tenure_survival_curve(_w(spark, root).staff)


def stratified_sample_by_department(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return statistics.stratified_sample_by_department(_w(spark, root).staff, 0.1, 42)


def attrition_risk_model(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Attrition probability per employee; the holdout AUC is logged."""
    result = modelling.train_attrition_model(_w(spark, root).features)
    log.info("attrition model: holdout area under ROC = %s", result.holdout_auc)
    return result.scores


def attrition_among_peers(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Leavers per value of six factors against those expected among comparable employees."""
    w = _w(spark, root)
    return peers.attrition_among_peers(w.profile, w.attendance)


def anonymous_feature_extract(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """Employee features without ids, in which ten employees or more share every visible profile."""
    return peers.anonymous_feature_extract(_w(spark, root).features)


def attrition_model_evaluation(spark: SparkSession, root: str | Workforce) -> DataFrame:
    """How well the attrition model ranks employees it never saw, overall and per group."""
    return modelling.evaluate_scores(modelling.train_attrition_model(_w(spark, root).features).holdout)


def attrition_driver_importance(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return modelling.attrition_driver_importance(_w(spark, root).features)


def employee_segments(spark: SparkSession, root: str | Workforce) -> DataFrame:
    return modelling.employee_segments(_w(spark, root).features)
