"""Attrition reports: headcount, leavers and turnover rate over employee attributes.

Every report is one aggregate (map-side partial counts, one shuffle on the grouping keys)
over employees with a non-NULL id. Grouping by gold labels means 'SALES' and ' Sales' count
together; ``attrition_report`` groups by stored silver values for callers that want them raw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.bands import overtime_band
from workforce_lake.operators.measures import (
    ATTRITION_FLAG,
    turnover_aggregates,
    turnover_by,
    with_turnover_pct,
)
from workforce_lake.operators.ranking import count_better_in_group
from workforce_lake.plans.contracts import SURVEY_SCORES
from workforce_lake.plans.gold import (
    ATTENDANCE_SUMMARY_SQL,
    PROFILE_SQL,
    STAFF_SQL,
    attendance_summary,
)
from workforce_lake.plans.silver import SILVER_GENERAL_SQL


def attrition_report(general: DataFrame, by: Sequence[str]) -> DataFrame:
    """Turnover per stored value of ``by`` in silver general_data (no relabelling; NULL is a
    group of its own)."""
    return turnover_by(general.where(F.col("employee_id").isNotNull()), *by)


def by_department(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cat_department")


def by_role_and_level(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cat_job_role", "lvl_job")


def by_age_band(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cat_age_band")


def by_tenure_band(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cat_tenure_band")


def by_travel_and_marital(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cat_business_travel", "cat_marital_status")


def by_manager_tenure(staff: DataFrame) -> DataFrame:
    return turnover_by(staff, "cnt_years_with_curr_manager")


def by_education(staff: DataFrame) -> DataFrame:
    """Turnover per education level and gold education-field label."""
    return turnover_by(staff, "lvl_education", "cat_education_field")


def by_survey_response(staff: DataFrame, employee_survey: DataFrame,
                       manager_survey: DataFrame) -> DataFrame:
    """Turnover of employees who answered each survey against those who did not.

    One row per survey table and ``is_responded``; presence counts whatever the scores.
    Survey ids are reduced to distinct non-NULL ids before the join, which reuses the hash
    partitioning on ``employee_id``.
    """
    def ids(survey: DataFrame, flag: str) -> DataFrame:
        return (survey.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
                .withColumn(flag, F.lit(True)))
    joined = (staff.select("employee_id", ATTRITION_FLAG)
              .join(ids(employee_survey, "_es"), "employee_id", "left")
              .join(ids(manager_survey, "_ms"), "employee_id", "left"))
    stacked = joined.select(ATTRITION_FLAG, F.inline(F.array(
        F.struct(F.lit("employee_survey_data").alias("survey_name"),
                 F.col("_es").isNotNull().alias("is_responded")),
        F.struct(F.lit("manager_survey_data").alias("survey_name"),
                 F.col("_ms").isNotNull().alias("is_responded")))))
    return turnover_by(stacked, "survey_name", "is_responded")


def rollup_department_role(staff: DataFrame) -> DataFrame:
    """Department × role detail, a subtotal per department (role NULL) and a grand total
    (both NULL). Gold labels are never NULL, so the NULLs only mark totals."""
    return with_turnover_pct(
        staff.rollup("cat_department", "cat_job_role").agg(*turnover_aggregates()))


def headcount_cube(staff: DataFrame) -> DataFrame:
    """Headcount and leavers for all eight subsets of department, gender and marital status."""
    return staff.cube("cat_department", "cat_gender", "cat_marital_status").agg(
        F.count(F.lit(1)).alias("cnt_headcount"),
        F.count_if(F.col(ATTRITION_FLAG)).alias("cnt_attrited"))


def by_survey_scores(profile: DataFrame) -> DataFrame:
    """Turnover per value of each of the five survey scores; a missing score is the NULL
    value. The five scores are stacked in one pass and grouped in one aggregate."""
    stacked = profile.select(ATTRITION_FLAG, F.inline(F.array(*[
        F.struct(F.lit(s).alias("score_name"), F.col(s).alias("score_value"))
        for s in SURVEY_SCORES])))
    return turnover_by(stacked, "score_name", "score_value")


def by_income_decile(staff: DataFrame) -> DataFrame:
    """Turnover per tenth of the income distribution.

    An employee's rank is 1 + the number with a strictly lower income, so equal incomes share
    a decile: ``floor(10 * (rank - 1) / n) + 1``. Employees without an income form the NULL
    decile. Ranks come from ``count_better_in_group``, which never sorts all employees in one
    task.
    """
    ranked = count_better_in_group(staff.select("employee_id", "amt_monthly_income", ATTRITION_FLAG),
                                   [], "amt_monthly_income")
    decile = (F.floor(F.lit(10) * F.col("cnt_better") / F.col("cnt_group")) + 1).cast("int")
    known = ranked.select(decile.alias("decile"), "amt_monthly_income", ATTRITION_FLAG)
    unknown = staff.where(F.col("amt_monthly_income").isNull()).select(
        F.lit(None).cast("int").alias("decile"), "amt_monthly_income", ATTRITION_FLAG)
    both = known.unionByName(unknown)
    return with_turnover_pct(both.groupBy("decile").agg(
        F.min("amt_monthly_income").alias("amt_income_min"),
        F.max("amt_monthly_income").alias("amt_income_max"),
        *turnover_aggregates()))


def by_overtime_band(profile: DataFrame, attendance: DataFrame) -> DataFrame:
    """Turnover by the mean daily excess over the standard day (employee-features rows)."""
    summary = attendance_summary(attendance)
    joined = profile.join(summary, profile["employee_id"] == summary["fk_employee"], "left")
    banded = joined.select(
        overtime_band("avg_seconds_worked", "cnt_standard_hours").alias("cat_overtime_band"),
        ATTRITION_FLAG)
    return turnover_by(banded, "cat_overtime_band")


# --- The reports in portable SQL (DuckDB dialect), used to test the plans above. ---

TURNOVER_SQL = (
    "count(*)::BIGINT AS cnt_headcount, "
    "count(*) FILTER (WHERE is_attrited_last_year)::BIGINT AS cnt_attrited, "
    "count(is_attrited_last_year)::BIGINT AS cnt_flagged, "
    "CASE WHEN count(is_attrited_last_year) > 0 THEN 100.0::DOUBLE * "
    "count(*) FILTER (WHERE is_attrited_last_year) / count(is_attrited_last_year) END AS pct_turnover")


def _turnover_by_sql(source: str, *by: str) -> str:
    keys = ", ".join(by)
    return f"SELECT {keys}, {TURNOVER_SQL} FROM ({source}) GROUP BY {keys}"


# Turnover per stored silver department value.
ATTRITION_REPORT_SQL = _turnover_by_sql(
    f"SELECT * FROM ({SILVER_GENERAL_SQL}) WHERE employee_id IS NOT NULL", "cat_department")
# Turnover per gold department label.
ATTRITION_BY_DEPARTMENT_SQL = _turnover_by_sql(STAFF_SQL, "cat_department")
# Turnover per gold role label and job level.
ATTRITION_BY_ROLE_AND_LEVEL_SQL = _turnover_by_sql(STAFF_SQL, "cat_job_role", "lvl_job")
# Turnover per age band.
ATTRITION_BY_AGE_BAND_SQL = _turnover_by_sql(STAFF_SQL, "cat_age_band")
# Turnover per tenure band.
ATTRITION_BY_TENURE_BAND_SQL = _turnover_by_sql(STAFF_SQL, "cat_tenure_band")
# Turnover per travel and marital-status label pair.
ATTRITION_BY_TRAVEL_AND_MARITAL_SQL = _turnover_by_sql(
    STAFF_SQL, "cat_business_travel", "cat_marital_status")
# Turnover per years with the current manager.
ATTRITION_BY_MANAGER_TENURE_SQL = _turnover_by_sql(STAFF_SQL, "cnt_years_with_curr_manager")
# Turnover by department and role with subtotals and a grand total.
ATTRITION_ROLLUP_DEPARTMENT_ROLE_SQL = (
    f"SELECT cat_department, cat_job_role, {TURNOVER_SQL} FROM ({STAFF_SQL}) "
    "GROUP BY ROLLUP (cat_department, cat_job_role)")
# Headcount and leavers over all subsets of department, gender and marital status.
HEADCOUNT_CUBE_SQL = (
    "SELECT cat_department, cat_gender, cat_marital_status, count(*)::BIGINT AS cnt_headcount, "
    f"count(*) FILTER (WHERE is_attrited_last_year)::BIGINT AS cnt_attrited FROM ({STAFF_SQL}) "
    "GROUP BY CUBE (cat_department, cat_gender, cat_marital_status)")
# Turnover per education level and gold education-field label.
ATTRITION_BY_EDUCATION_SQL = _turnover_by_sql(STAFF_SQL, "lvl_education", "cat_education_field")

# Turnover per value of each of the five survey scores.
ATTRITION_BY_SURVEY_SCORES_SQL = _turnover_by_sql(" UNION ALL ".join(
    f"SELECT '{sc}' AS score_name, {sc} AS score_value, is_attrited_last_year "
    f"FROM ({PROFILE_SQL})" for sc in SURVEY_SCORES), "score_name", "score_value")

# Employees with their survey scores and the band of their mean daily excess over the standard day.
OVERTIME_PROFILE_SQL = (
    "SELECT p.*, CASE WHEN a.avg_seconds_worked IS NULL THEN 'no attendance' "
    "WHEN p.cnt_standard_hours IS NULL THEN 'unknown' "
    "WHEN a.avg_seconds_worked - 3600 * p.cnt_standard_hours < 0 THEN '<0h' "
    "WHEN a.avg_seconds_worked - 3600 * p.cnt_standard_hours < 3600 THEN '0-1h' "
    "WHEN a.avg_seconds_worked - 3600 * p.cnt_standard_hours < 7200 THEN '1-2h' "
    "ELSE '2h+' END AS cat_overtime_band "
    f"FROM ({PROFILE_SQL}) p LEFT JOIN ({ATTENDANCE_SUMMARY_SQL}) a "
    "ON p.employee_id = a.fk_employee")

# Turnover by mean daily excess over the standard day.
ATTRITION_BY_OVERTIME_BAND_SQL = _turnover_by_sql(OVERTIME_PROFILE_SQL, "cat_overtime_band")

# Turnover per tenth of the income distribution (equal incomes share a decile).
ATTRITION_BY_INCOME_DECILE_SQL = (
    "SELECT decile, min(amt_monthly_income) AS amt_income_min, "
    f"max(amt_monthly_income) AS amt_income_max, {TURNOVER_SQL} FROM ("
    "SELECT CASE WHEN amt_monthly_income IS NOT NULL THEN CAST(floor(10 * (rank() OVER "
    "(ORDER BY amt_monthly_income) - 1) / count(amt_monthly_income) OVER ()) + 1 AS INTEGER) "
    f"END AS decile, amt_monthly_income, is_attrited_last_year FROM ({STAFF_SQL})) "
    "GROUP BY decile")
