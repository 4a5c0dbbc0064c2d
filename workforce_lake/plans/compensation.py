"""Pay reports: income distribution, gender gap, compa-ratio, top earners and rank.

Exact medians and quartiles use Spark's ``percentile`` aggregate, which keeps a count per
distinct value and merges partial maps across tasks, so a large group costs memory in its
number of distinct incomes, not its number of employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.bands import share_pct
from workforce_lake.operators.ranking import count_better_in_group
from workforce_lake.plans.gold import STAFF_SQL
from workforce_lake.plans.silver import SILVER_MANAGER_SURVEY_SQL

INCOME = "amt_monthly_income"
TOP_EARNERS = 5


def _paid(staff: DataFrame) -> DataFrame:
    return staff.where(F.col(INCOME).isNotNull())


def income_stats_by_role_level(staff: DataFrame) -> DataFrame:
    """Count, min, exact quartiles, median, max and mean of income per role label and level."""
    q = F.percentile(INCOME, [0.25, 0.5, 0.75])
    stats = _paid(staff).groupBy("cat_job_role", "lvl_job").agg(
        F.count(F.lit(1)).alias("cnt_employees"), F.min(INCOME).alias("amt_min"),
        q.alias("_q"), F.max(INCOME).alias("amt_max"), F.avg(INCOME).alias("amt_avg"))
    return stats.select("cat_job_role", "lvl_job", "cnt_employees", "amt_min",
                        F.col("_q")[0].alias("amt_p25"), F.col("_q")[1].alias("amt_p50"),
                        F.col("_q")[2].alias("amt_p75"), "amt_max", "amt_avg")


def gender_pay_gap_by_role(staff: DataFrame) -> DataFrame:
    """Median income of women and men per role label and the gap relative to men's median."""
    gender = F.col("cat_gender")
    paid = _paid(staff).where(gender.isin("Female", "Male"))
    female = F.when(gender == "Female", F.col(INCOME))
    male = F.when(gender == "Male", F.col(INCOME))
    med = paid.groupBy("cat_job_role").agg(
        F.count(female).alias("cnt_female"), F.count(male).alias("cnt_male"),
        F.percentile(female, 0.5).alias("amt_median_female"),
        F.percentile(male, 0.5).alias("amt_median_male"))
    gap = share_pct(F.col("amt_median_male") - F.col("amt_median_female"), "amt_median_male")
    return med.withColumn("pct_gap", gap)


def compa_ratio(staff: DataFrame) -> DataFrame:
    """Each employee's income over the exact median of their role label and level.

    The medians (one row per group) are joined back null-safely on the group; a group holding
    a third of all employees is split by adaptive execution's skew-join handling rather than
    sorted in one window task.
    """
    medians = staff.groupBy("cat_job_role", "lvl_job").agg(
        F.percentile(INCOME, 0.5).alias("amt_group_median"))
    s, m = staff.alias("s"), medians.alias("m")
    joined = s.join(m, F.col("s.cat_job_role").eqNullSafe(F.col("m.cat_job_role"))
                    & F.col("s.lvl_job").eqNullSafe(F.col("m.lvl_job")), "left")
    med = F.col("m.amt_group_median")
    ratio = F.when(med != 0, F.col(f"s.{INCOME}").cast("double") / med)
    return joined.select("s.employee_id", "s.cat_job_role", "s.lvl_job", f"s.{INCOME}",
                         med.alias("amt_group_median"), ratio.alias("ratio_compa"))


def top_earners_per_department(staff: DataFrame, top: int = TOP_EARNERS) -> DataFrame:
    """Employees whose rank (1 + number in the department paid strictly more) is at most
    ``top``; ties at the boundary are all kept.

    ``rank() <= top`` lets Spark plan a partial group limit before the shuffle, so each task
    forwards only its own top rows per department.
    """
    w = Window.partitionBy("cat_department").orderBy(F.col(INCOME).desc())
    ranked = _paid(staff).select("cat_department", "employee_id", INCOME,
                                 F.rank().over(w).alias("rank_in_department"))
    return ranked.where(F.col("rank_in_department") <= top)


def income_rank_in_department(staff: DataFrame) -> DataFrame:
    """``(rank - 1) / (n - 1)`` of income within the department label; 0.0 for a department of
    one. Equal incomes share a value."""
    ranked = count_better_in_group(_paid(staff).select("employee_id", "cat_department", INCOME),
                                   ["cat_department"], INCOME)
    pct = F.when(F.col("cnt_group") > 1,
                 F.col("cnt_better").cast("double") / (F.col("cnt_group") - 1)).otherwise(0.0)
    return ranked.select("employee_id", "cat_department", INCOME, pct.alias("pct_rank"))


def salary_hike_by_performance(profile: DataFrame) -> DataFrame:
    """Salary raises per manager performance rating and job level: do raises follow ratings?

    Employees without a rating form the NULL rating group; the median is exact.
    """
    hike = F.col("pct_salary_hike")
    return profile.groupBy("lvl_performance_rating", "lvl_job").agg(
        F.count(F.lit(1)).alias("cnt_employees"), F.count(hike).alias("cnt_known"),
        F.avg(hike).alias("avg_pct_salary_hike"),
        F.percentile(hike, 0.5).alias("med_pct_salary_hike"))


def promotion_wait_by_level(staff: DataFrame) -> DataFrame:
    """Years since the last promotion per job level, with leavers."""
    wait = F.col("cnt_years_since_last_promotion")
    return staff.groupBy("lvl_job").agg(
        F.count(F.lit(1)).alias("cnt_employees"), F.count(wait).alias("cnt_known"),
        F.avg(wait).alias("avg_years_waiting"), F.max(wait).alias("max_years_waiting"),
        F.count_if(F.col("is_attrited_last_year")).alias("cnt_attrited"))


# --- The reports in portable SQL (DuckDB dialect), used to test the plans above. ---

_PAID_SQL = f"SELECT * FROM ({STAFF_SQL}) WHERE amt_monthly_income IS NOT NULL"

# Income distribution per gold role label and level.
INCOME_STATS_BY_ROLE_LEVEL_SQL = (
    "SELECT cat_job_role, lvl_job, count(*)::BIGINT AS cnt_employees, "
    "min(amt_monthly_income) AS amt_min, "
    "quantile_cont(amt_monthly_income, 0.25)::DOUBLE AS amt_p25, "
    "quantile_cont(amt_monthly_income, 0.5)::DOUBLE AS amt_p50, "
    "quantile_cont(amt_monthly_income, 0.75)::DOUBLE AS amt_p75, "
    "max(amt_monthly_income) AS amt_max, avg(amt_monthly_income)::DOUBLE AS amt_avg "
    f"FROM ({_PAID_SQL}) GROUP BY cat_job_role, lvl_job")

# Median income of women and men per gold role label.
GENDER_PAY_GAP_BY_ROLE_SQL = (
    "SELECT *, CASE WHEN amt_median_male <> 0 THEN 100.0::DOUBLE * "
    "(amt_median_male - amt_median_female) / amt_median_male END AS pct_gap FROM ("
    "SELECT cat_job_role, count_if(cat_gender = 'Female')::BIGINT AS cnt_female, "
    "count_if(cat_gender = 'Male')::BIGINT AS cnt_male, "
    "quantile_cont(amt_monthly_income, 0.5) FILTER (WHERE cat_gender = 'Female')::DOUBLE "
    "AS amt_median_female, "
    "quantile_cont(amt_monthly_income, 0.5) FILTER (WHERE cat_gender = 'Male')::DOUBLE "
    "AS amt_median_male "
    f"FROM ({_PAID_SQL}) WHERE cat_gender IN ('Female', 'Male') GROUP BY cat_job_role)")

# Income over the median of the employee's role label and level.
COMPA_RATIO_SQL = (
    "SELECT employee_id, cat_job_role, lvl_job, amt_monthly_income, amt_group_median, "
    "CASE WHEN amt_group_median <> 0 THEN amt_monthly_income / amt_group_median END "
    "AS ratio_compa FROM (SELECT *, (quantile_cont(amt_monthly_income, 0.5) OVER "
    f"(PARTITION BY cat_job_role, lvl_job))::DOUBLE AS amt_group_median FROM ({STAFF_SQL}))")

# The five best-paid employees per department label, ties included.
TOP_EARNERS_PER_DEPARTMENT_SQL = (
    "SELECT * FROM (SELECT cat_department, employee_id, amt_monthly_income, "
    "CAST(rank() OVER (PARTITION BY cat_department ORDER BY amt_monthly_income DESC) AS INTEGER) "
    f"AS rank_in_department FROM ({_PAID_SQL})) WHERE rank_in_department <= 5")

# Percentile position of income within the department label.
INCOME_RANK_IN_DEPARTMENT_SQL = (
    "SELECT employee_id, cat_department, amt_monthly_income, "
    "CASE WHEN count(*) OVER w > 1 THEN (rank() OVER o - 1)::DOUBLE / (count(*) OVER w - 1) "
    f"ELSE 0.0 END AS pct_rank FROM ({_PAID_SQL}) "
    "WINDOW w AS (PARTITION BY cat_department), "
    "o AS (PARTITION BY cat_department ORDER BY amt_monthly_income)")

# Years since the last promotion per job level.
PROMOTION_WAIT_BY_LEVEL_SQL = (
    "SELECT lvl_job, count(*)::BIGINT AS cnt_employees, "
    "count(cnt_years_since_last_promotion)::BIGINT AS cnt_known, "
    "avg(cnt_years_since_last_promotion)::DOUBLE AS avg_years_waiting, "
    "max(cnt_years_since_last_promotion) AS max_years_waiting, "
    f"count(*) FILTER (WHERE is_attrited_last_year)::BIGINT AS cnt_attrited FROM ({STAFF_SQL}) GROUP BY lvl_job")

# Salary raises per performance rating and job level (manager ratings joined to employees).
SALARY_HIKE_BY_PERFORMANCE_SQL = (
    "SELECT m.lvl_performance_rating, s.lvl_job, count(*)::BIGINT AS cnt_employees, "
    "count(s.pct_salary_hike)::BIGINT AS cnt_known, "
    "avg(s.pct_salary_hike)::DOUBLE AS avg_pct_salary_hike, "
    "quantile_cont(s.pct_salary_hike, 0.5)::DOUBLE AS med_pct_salary_hike "
    f"FROM ({STAFF_SQL}) s LEFT JOIN (SELECT * FROM ({SILVER_MANAGER_SURVEY_SQL}) "
    "WHERE employee_id IS NOT NULL) m ON s.employee_id = m.employee_id "
    "GROUP BY m.lvl_performance_rating, s.lvl_job")
