"""Attrition compared among alike employees, and features that single nobody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.bands import overtime_band
from workforce_lake.functions.cleansing import UNKNOWN_LABEL
from workforce_lake.plans.attrition import OVERTIME_PROFILE_SQL
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY_SCORES, SURVEY_SCORES
from workforce_lake.plans.gold import attendance_summary

PEERS = ("cat_department", "lvl_job", "cat_age_band")
FACTORS = ("cat_business_travel", "cat_marital_status", "cat_overtime_band", *EMPLOYEE_SURVEY_SCORES)


def attrition_among_peers(profile: DataFrame, attendance: DataFrame) -> DataFrame:
    """Leavers per value of each factor, against those expected if the factor made no difference
    among peers (same department, job level and age band).

    Peer groups are compared one by one and summed up: ``cnt_attrited_expected`` and
    ``std_attrited_expected`` as in the Mantel-Haenszel test, ``odds_ratio`` as its common odds ratio
    (NULL if it has no finite value). Employees without an attrition flag are left out.
    """
    summary = attendance_summary(attendance)
    joined = profile.where("is_attrited_last_year IS NOT NULL").join(summary, F.col("employee_id") == F.col("fk_employee"), "left")
    staff = joined.withColumn("cat_overtime_band", overtime_band("avg_seconds_worked", "cnt_standard_hours"))
    values = [F.struct(F.lit(f).alias("factor"), F.coalesce(F.col(f).cast("string"), F.lit(UNKNOWN_LABEL)).alias("factor_value")) for f in FACTORS]
    by_value = (staff.select(*PEERS, "is_attrited_last_year", F.inline(F.array(*values)))
                .groupBy(*PEERS, "factor", "factor_value")
                .agg(F.count(F.lit(1)).alias("cnt"), F.count_if("is_attrited_last_year").alias("a")))
    # Every employee has one value of a factor, so its values add up to the peer group.
    group = Window.partitionBy(*PEERS, "factor")
    counts = by_value.withColumns({"n": F.sum("cnt").over(group).cast("double"), "left": F.sum("a").over(group).cast("double")})
    n, left, with_value, a = F.col("n"), F.col("left"), F.col("cnt").cast("double"), F.col("a").cast("double")
    b, c = with_value - a, left - a
    d = n - with_value - c
    variance = F.when(n > 1, with_value * (n - with_value) * left * (n - left) / (n * n * (n - 1))).otherwise(0.0)
    against = F.sum(b * c / n)
    return counts.groupBy("factor", "factor_value").agg(
        F.sum("cnt").alias("cnt_employees"), F.sum("a").alias("cnt_attrited"), F.sum(with_value * left / n).alias("cnt_attrited_expected"),
        F.sqrt(F.sum(variance)).alias("std_attrited_expected"), F.when(against != 0, F.sum(a * d / n) / against).alias("odds_ratio"))


# The comparison in portable SQL (DuckDB dialect).
ATTRITION_AMONG_PEERS_SQL = f"""
WITH staff AS (SELECT * FROM ({OVERTIME_PROFILE_SQL}) WHERE is_attrited_last_year IS NOT NULL),
valued AS ({" UNION ALL ".join(
    f"SELECT {', '.join(PEERS)}, is_attrited_last_year AS gone, '{f}' AS factor, coalesce({f}::VARCHAR, '{UNKNOWN_LABEL}') AS factor_value FROM staff"
    for f in FACTORS)}),
peers AS (SELECT {', '.join(PEERS)}, factor, count(*)::DOUBLE AS n, count(*) FILTER (WHERE gone)::DOUBLE AS m FROM valued GROUP BY ALL),
cells AS (SELECT {', '.join(PEERS)}, factor, factor_value, count(*)::DOUBLE AS v, count(*) FILTER (WHERE gone)::DOUBLE AS a FROM valued GROUP BY ALL)
SELECT c.factor, c.factor_value, sum(v)::BIGINT AS cnt_employees, sum(a)::BIGINT AS cnt_attrited, sum(v * m / n) AS cnt_attrited_expected,
       sqrt(sum(CASE WHEN n > 1 THEN v * (n - v) * m * (n - m) / (n * n * (n - 1)) ELSE 0 END)) AS std_attrited_expected,
       CASE WHEN sum((v - a) * (m - a) / n) <> 0 THEN sum(a * (n - v - m + a) / n) / sum((v - a) * (m - a) / n) END AS odds_ratio
FROM cells c JOIN peers p ON c.factor = p.factor AND {" AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in PEERS)}
GROUP BY c.factor, c.factor_value
"""

PERSONAL_PROFILE = ("cat_department", "cat_job_role", "lvl_job", "cat_age_band", "cat_gender", "cat_marital_status")


def anonymous_feature_extract(features: DataFrame, k: int = 10) -> DataFrame:
    """Employee features without ids, in which at least ``k`` employees share every visible profile.

    Profiles that fewer than ``k`` share lose their last column, then are counted again among
    themselves, and so on until all columns are hidden; fewer than ``k`` employees that remain then
    are left out. ``cnt_hidden`` is the number of hidden columns, which are NULL.
    """
    profiles = features.groupBy(*PERSONAL_PROFILE).agg(F.count(F.lit(1)).alias("n")).withColumn("cnt_hidden", F.lit(None).cast("int"))
    waiting = F.when(F.col("cnt_hidden").isNull(), F.col("n"))
    for hidden in range(len(PERSONAL_PROFILE)):
        alike = Window.partitionBy(*PERSONAL_PROFILE[:len(PERSONAL_PROFILE) - hidden])
        profiles = profiles.withColumn("cnt_hidden", F.coalesce("cnt_hidden", F.when(F.sum(waiting).over(alike) >= k, hidden)))
    rest = profiles.agg(F.coalesce(F.sum(waiting), F.lit(0)).alias("n")).scalar()
    profiles = profiles.withColumn("cnt_hidden", F.coalesce("cnt_hidden", F.when(rest >= k, len(PERSONAL_PROFILE)))).where("cnt_hidden IS NOT NULL")
    profiles = profiles.select("cnt_hidden", *[F.col(c).alias(f"shared_{c}") for c in PERSONAL_PROFILE])
    same = [F.col(c).eqNullSafe(F.col(f"shared_{c}")) for c in PERSONAL_PROFILE]
    shown = [F.when(F.col("cnt_hidden") < len(PERSONAL_PROFILE) - i, F.col(c)).alias(c) for i, c in enumerate(PERSONAL_PROFILE)]
    return features.join(profiles, same).select(
        *shown, "cnt_hidden", F.floor(F.col("avg_seconds_worked") / 3600).cast("int").alias("avg_hours_worked"), "pct_salary_hike",
        *SURVEY_SCORES, "is_attrited_last_year")
