"""The gold star schema: attribute dimensions, the employee and attendance facts, and the
model-ready feature table.

Dimension keys are the MD5 of the gold label, so a fact row computes its foreign key from its
own label: no fact ever joins a dimension, nothing is broadcast, and keys stay stable across
reloads. The per-employee joins (surveys, attendance summary) are on ``employee_id`` and reuse
the hash partitioning that deduplication already produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.bands import age_band, tenure_band
from workforce_lake.functions.cleansing import fill_placeholder, gold_label, standardize_case
from workforce_lake.functions.punches import seconds_between
from workforce_lake.functions.bands import AGE_BANDS, AGE_TOP_BAND, TENURE_BANDS, TENURE_TOP_BAND
from workforce_lake.functions.cleansing import NULL_PLACEHOLDERS, UNKNOWN_LABEL
from workforce_lake.plans.contracts import DIMENSIONS, SURVEY_SCORES
from workforce_lake.plans.silver import (
    SILVER_EMPLOYEE_SURVEY_SQL,
    SILVER_GENERAL_SQL,
    SILVER_MANAGER_SURVEY_SQL,
)
from workforce_lake.plans.time_log import TIME_LOG_SQL

CATEGORY_COLUMNS = tuple(f"cat_{d}" for d in DIMENSIONS)

# Numeric measures of the employee master, copied unchanged into the facts.
FACT_MEASURES = (
    "age_years", "dist_from_home_km", "lvl_education", "lvl_job", "amt_monthly_income",
    "cnt_companies_worked", "pct_salary_hike", "cnt_standard_hours", "lvl_stock_option",
    "cnt_total_working_years", "cnt_training_times_last_year", "cnt_years_at_company",
    "cnt_years_since_last_promotion", "cnt_years_with_curr_manager",
)
FEATURE_MEASURES = tuple(m for m in FACT_MEASURES if m != "cnt_standard_hours")


def handle_nulls(general: DataFrame) -> DataFrame:
    """Placeholder categories (NULL, blank, na, n/a, null) become ``Unknown``; every other
    value is kept exactly. Returns the id and the six category columns."""
    return general.select("employee_id", *[fill_placeholder(c).alias(c) for c in CATEGORY_COLUMNS])


def standardize_categories(general: DataFrame) -> DataFrame:
    """The six category columns trimmed, single-spaced and title-cased; NULL stays NULL."""
    return general.select("employee_id",
                          *[standardize_case(c, "title").alias(c) for c in CATEGORY_COLUMNS])


def employees(general: DataFrame) -> DataFrame:
    """Silver employees with a non-NULL id, category columns replaced by gold labels, plus
    ``cat_age_band`` and ``cat_tenure_band``."""
    labelled = {c: gold_label(c) for c in CATEGORY_COLUMNS}
    labelled["cat_age_band"] = age_band("age_years")
    labelled["cat_tenure_band"] = tenure_band("cnt_years_at_company")
    return general.where(F.col("employee_id").isNotNull()).withColumns(labelled)


def derive_tenure(general: DataFrame) -> DataFrame:
    """Tenure band and the share of the career spent at the company, per silver row."""
    total = F.col("cnt_total_working_years")
    share = F.when(total != 0, F.lit(100.0) * F.col("cnt_years_at_company").cast("double")
                   / total.cast("double"))
    return general.select("employee_id", tenure_band("cnt_years_at_company").alias("cat_tenure_band"),
                          share.alias("pct_career_at_company"))


def age_buckets(general: DataFrame) -> DataFrame:
    """Age band per silver row."""
    return general.select("employee_id", age_band("age_years").alias("cat_age_band"))


def attribute_dimensions(staff: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``(dimension, id_attr, cat_label, cnt_employees)`` for the six attribute dimensions, or
    for some of them.

    ``staff`` is ``employees(...)``. The label columns are stacked in one pass and counted in one
    aggregate; only those of the wanted dimensions are read.
    """
    stacked = staff.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(f"cat_{d}").alias("cat_label"))
        for d in dimensions])))
    counted = stacked.groupBy("dimension", "cat_label").agg(F.count(F.lit(1)).alias("cnt_employees"))
    return counted.select("dimension", F.md5("cat_label").alias("id_attr"), "cat_label",
                          "cnt_employees")


def employee_profile(staff: DataFrame, employee_survey: DataFrame,
                     manager_survey: DataFrame) -> DataFrame:
    """Employees with their five survey scores (NULL when absent). Survey ids absent from the
    master are left out."""
    es = employee_survey.where(F.col("employee_id").isNotNull()).select(
        "employee_id", "lvl_environment_satisfaction", "lvl_job_satisfaction",
        "lvl_work_life_balance")
    ms = manager_survey.where(F.col("employee_id").isNotNull()).select(
        "employee_id", "lvl_job_involvement", "lvl_performance_rating")
    return staff.join(es, "employee_id", "left").join(ms, "employee_id", "left")


def fact_employee(profile: DataFrame) -> DataFrame:
    """One row per employee: six dimension keys, bands, flags, measures and survey scores."""
    return profile.select(
        F.col("employee_id").alias("id_employee"),
        *[F.md5(f"cat_{d}").alias(f"fk_{d}") for d in DIMENSIONS],
        "cat_age_band", "cat_tenure_band", "is_attrited_last_year", "is_over_18",
        *FACT_MEASURES, *SURVEY_SCORES)


def fact_attendance(time_log: DataFrame) -> DataFrame:
    """One row per time-log day with whole seconds worked; NULL when the clock-out is before
    the clock-in."""
    secs = F.when(F.col("ts_out") >= F.col("ts_in"), seconds_between("ts_in", "ts_out"))
    return time_log.select(F.col("employee_id").alias("fk_employee"),
                           F.col("date").alias("dt_work"), "ts_in", "ts_out",
                           secs.alias("cnt_seconds_worked"))


def attendance_summary(attendance: DataFrame) -> DataFrame:
    """Per employee: days present and the mean of the known durations."""
    return attendance.groupBy("fk_employee").agg(
        F.count(F.lit(1)).alias("cnt_days_present"),
        F.avg("cnt_seconds_worked").alias("avg_seconds_worked"))


def employee_features(profile: DataFrame, attendance: DataFrame) -> DataFrame:
    """One model-ready row per employee: labels, bands, measures, scores, attendance summary
    and the attrition label. Attendance of ids outside the master is dropped."""
    summary = attendance_summary(attendance)
    joined = profile.join(summary, profile["employee_id"] == summary["fk_employee"], "left")
    return joined.select(
        F.col("employee_id").alias("id_employee"), *CATEGORY_COLUMNS,
        "cat_age_band", "cat_tenure_band", *FEATURE_MEASURES, *SURVEY_SCORES,
        F.coalesce("cnt_days_present", F.lit(0).cast("bigint")).alias("cnt_days_present"),
        "avg_seconds_worked", "is_attrited_last_year")



# --- Gold building blocks in portable SQL (DuckDB dialect), used to test the plans above. ---

def _placeholder_sql(col: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_PLACEHOLDERS)
    return f"({col} IS NULL OR lower(trim({col}, ' ')) IN ({tokens}))"


def title_case_sql(col: str) -> str:
    return ("array_to_string(list_transform(string_split(regexp_replace(trim(" + col
            + ", ' '), ' {2,}', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def gold_label_sql(col: str) -> str:
    return f"CASE WHEN {_placeholder_sql(col)} THEN '{UNKNOWN_LABEL}' ELSE {title_case_sql(col)} END"


def _band_sql(col: str, bands, top: str) -> str:
    whens = " ".join(f"WHEN {col} < {b} THEN '{label}'" for b, label in bands)
    return f"CASE WHEN {col} IS NULL OR {col} < 0 THEN '{UNKNOWN_LABEL}' {whens} ELSE '{top}' END"


AGE_BAND_SQL = _band_sql("age_years", AGE_BANDS, AGE_TOP_BAND)
TENURE_BAND_SQL = _band_sql("cnt_years_at_company", TENURE_BANDS, TENURE_TOP_BAND)

# Employees with a non-NULL id, gold labels and both bands.
STAFF_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"{gold_label_sql(c)} AS {c}" for c in CATEGORY_COLUMNS)
    + f"), {AGE_BAND_SQL} AS cat_age_band, {TENURE_BAND_SQL} AS cat_tenure_band "
    + f"FROM ({SILVER_GENERAL_SQL}) WHERE employee_id IS NOT NULL")

# Placeholder categories replaced by 'Unknown', per silver row.
HANDLE_NULLS_SQL = ("SELECT employee_id, " + ", ".join(
    f"CASE WHEN {_placeholder_sql(c)} THEN '{UNKNOWN_LABEL}' ELSE {c} END AS {c}"
    for c in CATEGORY_COLUMNS) + f" FROM ({SILVER_GENERAL_SQL})")

# Categories trimmed, single-spaced and title-cased, per silver row.
STANDARDIZE_CASE_SQL = ("SELECT employee_id, " + ", ".join(
    f"{title_case_sql(c)} AS {c}" for c in CATEGORY_COLUMNS) + f" FROM ({SILVER_GENERAL_SQL})")

# Tenure band and share of career at the company, per silver row.
DERIVE_TENURE_SQL = (
    f"SELECT employee_id, {TENURE_BAND_SQL} AS cat_tenure_band, "
    "CASE WHEN cnt_total_working_years <> 0 THEN 100.0::DOUBLE * cnt_years_at_company "
    f"/ cnt_total_working_years END AS pct_career_at_company FROM ({SILVER_GENERAL_SQL})")

# Age band per silver row.
AGE_BUCKETS_SQL = f"SELECT employee_id, {AGE_BAND_SQL} AS cat_age_band FROM ({SILVER_GENERAL_SQL})"

# The six attribute dimensions with MD5 keys and employee counts.
ATTRIBUTE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, md5(cat_{d}) AS id_attr, cat_{d} AS cat_label, "
    f"count(*)::BIGINT AS cnt_employees FROM ({STAFF_SQL}) GROUP BY cat_{d}"
    for d in DIMENSIONS)

# The attendance fact: seconds worked per time-log day.
FACT_ATTENDANCE_SQL = (
    "SELECT employee_id AS fk_employee, date AS dt_work, ts_in, ts_out, "
    "CASE WHEN ts_out >= ts_in THEN date_diff('second', ts_in, ts_out) END::BIGINT "
    f"AS cnt_seconds_worked FROM ({TIME_LOG_SQL})")

# Employees with their five survey scores (the rows of the employee fact).
PROFILE_SQL = (
    "SELECT s.*, e.lvl_environment_satisfaction, e.lvl_job_satisfaction, "
    "e.lvl_work_life_balance, m.lvl_job_involvement, m.lvl_performance_rating "
    f"FROM ({STAFF_SQL}) s "
    f"LEFT JOIN (SELECT * FROM ({SILVER_EMPLOYEE_SURVEY_SQL}) WHERE employee_id IS NOT NULL) e "
    "ON s.employee_id = e.employee_id "
    f"LEFT JOIN (SELECT * FROM ({SILVER_MANAGER_SURVEY_SQL}) WHERE employee_id IS NOT NULL) m "
    "ON s.employee_id = m.employee_id")

# The employee fact.
FACT_EMPLOYEE_SQL = (
    "SELECT employee_id AS id_employee, "
    + ", ".join(f"md5(cat_{d}) AS fk_{d}" for d in DIMENSIONS)
    + ", cat_age_band, cat_tenure_band, is_attrited_last_year, is_over_18, "
    + ", ".join(FACT_MEASURES + SURVEY_SCORES) + f" FROM ({PROFILE_SQL})")

# Per employee: days present and mean known duration.
ATTENDANCE_SUMMARY_SQL = (
    "SELECT fk_employee, count(*)::BIGINT AS cnt_days_present, "
    f"avg(cnt_seconds_worked)::DOUBLE AS avg_seconds_worked FROM ({FACT_ATTENDANCE_SQL}) "
    "GROUP BY fk_employee")

# The model-ready feature table.
EMPLOYEE_FEATURES_SQL = (
    "SELECT p.employee_id AS id_employee, "
    + ", ".join(f"p.{c}" for c in CATEGORY_COLUMNS + ("cat_age_band", "cat_tenure_band")
                + FEATURE_MEASURES + SURVEY_SCORES)
    + ", coalesce(a.cnt_days_present, 0)::BIGINT AS cnt_days_present, a.avg_seconds_worked, "
    f"p.is_attrited_last_year FROM ({PROFILE_SQL}) p LEFT JOIN ({ATTENDANCE_SUMMARY_SQL}) a "
    "ON p.employee_id = a.fk_employee")
