"""Survey reports: coverage, averages and answer distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.bands import share_pct
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY_SCORES, MANAGER_SURVEY_SCORES
from workforce_lake.plans.gold import PROFILE_SQL, STAFF_SQL
from workforce_lake.plans.silver import SILVER_EMPLOYEE_SURVEY_SQL, SILVER_MANAGER_SURVEY_SQL

# Short names of the five scores in the per-department averages.
SCORE_SHORT_NAMES = {
    "lvl_environment_satisfaction": "environment",
    "lvl_job_satisfaction": "job",
    "lvl_work_life_balance": "work_life",
    "lvl_job_involvement": "involvement",
    "lvl_performance_rating": "performance",
}


def satisfaction_by_department(profile: DataFrame) -> DataFrame:
    """Mean and count of non-NULL answers per score and department label."""
    aggs = []
    for score, short in SCORE_SHORT_NAMES.items():
        aggs += [F.avg(score).alias(f"avg_{short}"), F.count(score).alias(f"cnt_{short}")]
    return profile.groupBy("cat_department").agg(*aggs)


def survey_coverage_by_department(staff: DataFrame, employee_survey: DataFrame,
                                  manager_survey: DataFrame) -> DataFrame:
    """Share of each department's employees present in each survey (whatever the scores)."""
    es = employee_survey.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.lit(True).alias("_in_es"))
    ms = manager_survey.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.lit(True).alias("_in_ms"))
    joined = (staff.select("employee_id", "cat_department")
              .join(es, "employee_id", "left").join(ms, "employee_id", "left"))
    counts = joined.groupBy("cat_department").agg(
        F.count(F.lit(1)).alias("cnt_headcount"),
        F.count("_in_es").alias("cnt_employee_survey"),
        F.count("_in_ms").alias("cnt_manager_survey"))
    return counts.withColumns({
        "pct_employee_survey": share_pct("cnt_employee_survey", "cnt_headcount"),
        "pct_manager_survey": share_pct("cnt_manager_survey", "cnt_headcount")})


def _stack_scores(survey: DataFrame, scores) -> DataFrame:
    return survey.where(F.col("employee_id").isNotNull()).select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("score_name"), F.col(s).alias("score_value")) for s in scores])))


def survey_score_distribution(employee_survey: DataFrame,
                              manager_survey: DataFrame) -> DataFrame:
    """Answers per value of each score (NULL included) and their share of the survey's rows.

    Every row gives one value per score, so a score's counts add up to its table's rows and
    the share needs no second pass over the data.
    """
    stacked = (_stack_scores(employee_survey, EMPLOYEE_SURVEY_SCORES)
               .unionByName(_stack_scores(manager_survey, MANAGER_SURVEY_SCORES)))
    counts = stacked.groupBy("score_name", "score_value").agg(
        F.count(F.lit(1)).alias("cnt_employees"))
    total = F.sum("cnt_employees").over(Window.partitionBy("score_name"))
    return counts.withColumn("pct_employees", share_pct("cnt_employees", total))


# --- Survey reports in portable SQL (DuckDB dialect), used to test the plans above. ---

# Mean and count of answers per score and department label.
SATISFACTION_BY_DEPARTMENT_SQL = (
    "SELECT cat_department, " + ", ".join(
        f"avg({score})::DOUBLE AS avg_{short}, count({score})::BIGINT AS cnt_{short}"
        for score, short in SCORE_SHORT_NAMES.items())
    + f" FROM ({PROFILE_SQL}) GROUP BY cat_department")

# Share of each department's employees present in each survey.
SURVEY_COVERAGE_BY_DEPARTMENT_SQL = (
    "SELECT *, 100.0::DOUBLE * cnt_employee_survey / cnt_headcount AS pct_employee_survey, "
    "100.0::DOUBLE * cnt_manager_survey / cnt_headcount AS pct_manager_survey FROM ("
    "SELECT s.cat_department, count(*)::BIGINT AS cnt_headcount, "
    "count(e.employee_id)::BIGINT AS cnt_employee_survey, "
    "count(m.employee_id)::BIGINT AS cnt_manager_survey "
    f"FROM ({STAFF_SQL}) s "
    f"LEFT JOIN (SELECT DISTINCT employee_id FROM ({SILVER_EMPLOYEE_SURVEY_SQL})) e "
    "ON s.employee_id = e.employee_id "
    f"LEFT JOIN (SELECT DISTINCT employee_id FROM ({SILVER_MANAGER_SURVEY_SQL})) m "
    "ON s.employee_id = m.employee_id GROUP BY s.cat_department)")


def _distribution_sql(table_sql: str, scores) -> str:
    parts = [f"SELECT '{s}' AS score_name, {s} AS score_value FROM ({table_sql}) "
             "WHERE employee_id IS NOT NULL" for s in scores]
    return " UNION ALL ".join(parts)


# Answers per value of each score and their share of the survey's rows.
SURVEY_SCORE_DISTRIBUTION_SQL = (
    "SELECT score_name, score_value, cnt_employees, 100.0::DOUBLE * cnt_employees / "
    "sum(cnt_employees) OVER (PARTITION BY score_name) AS pct_employees FROM ("
    "SELECT score_name, score_value, count(*)::BIGINT AS cnt_employees FROM ("
    + _distribution_sql(SILVER_EMPLOYEE_SURVEY_SQL, EMPLOYEE_SURVEY_SCORES) + " UNION ALL "
    + _distribution_sql(SILVER_MANAGER_SURVEY_SQL, MANAGER_SURVEY_SCORES)
    + ") GROUP BY score_name, score_value)")
