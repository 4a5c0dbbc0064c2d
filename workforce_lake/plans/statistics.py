"""Statistical summaries of the workforce: KPIs, correlations, independence tests, retention
curve and a reproducible stratified sample."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.operators.measures import ATTRITION_FLAG, turnover_aggregates, with_turnover_pct
from workforce_lake.plans.attrition import TURNOVER_SQL
from workforce_lake.plans.gold import CATEGORY_COLUMNS, STAFF_SQL

# Numeric measures of the employee master compared pairwise, in reporting order.
CORRELATED_MEASURES = (
    "age_years", "amt_monthly_income", "dist_from_home_km", "cnt_companies_worked",
    "pct_salary_hike", "cnt_total_working_years", "cnt_training_times_last_year",
    "cnt_years_at_company", "cnt_years_since_last_promotion", "cnt_years_with_curr_manager",
)

# Attributes tested for independence from attrition.
CHI_SQUARE_ATTRIBUTES = CATEGORY_COLUMNS + ("cat_age_band", "cat_tenure_band")


def workforce_kpis(staff: DataFrame) -> DataFrame:
    """One row: turnover, mean age, tenure and income, and distinct department labels."""
    return with_turnover_pct(staff.agg(
        *turnover_aggregates(),
        F.avg("age_years").alias("avg_age_years"),
        F.avg("cnt_years_at_company").alias("avg_years_at_company"),
        F.avg("amt_monthly_income").alias("avg_monthly_income"),
        F.count_distinct("cat_department").alias("cnt_departments"),
    )).select("cnt_headcount", "cnt_attrited", "cnt_flagged", "pct_turnover", "avg_age_years",
              "avg_years_at_company", "avg_monthly_income", "cnt_departments")


def measure_correlations(staff: DataFrame, measures=CORRELATED_MEASURES) -> DataFrame:
    """Pearson correlation of every pair of measures over employees with both values.

    Each employee row is stacked into one ``(pair, x, y)`` row per pair with both values, and
    one aggregate per pair (map-side partial) gives the count, the correlation and both
    variances. The correlation is NULL with fewer than two pairs or when either side has no
    variance over those pairs.
    """
    pairs = list(combinations(measures, 2))
    stacked = staff.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for i, (a, b) in enumerate(pairs)])))
    both = stacked.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("pair").agg(
        F.count(F.lit(1)).alias("cnt_pairs"), F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    names = staff.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    out = F.broadcast(names).join(stats, "pair", "left")
    n = F.coalesce(F.col("cnt_pairs"), F.lit(0).cast("bigint"))
    corr = F.when((n >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return out.select("col_a", "col_b", n.alias("cnt_pairs"), corr.alias("corr"))


def attrition_chi_square(staff: DataFrame, attributes=CHI_SQUARE_ATTRIBUTES) -> DataFrame:
    """Pearson's chi-square statistic of each attribute against the attrition flag.

    The contingency tables of all attributes come from one stacked aggregate (one row per
    attribute and label, both flag counts side by side, so empty cells are explicit); the
    per-attribute totals are windows over those small tables.
    """
    flagged = staff.where(F.col(ATTRITION_FLAG).isNotNull())
    stacked = flagged.select(ATTRITION_FLAG, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("label"))
        for a in attributes])))
    flag = F.col(ATTRITION_FLAG)
    cells = stacked.groupBy("attribute", "label").agg(
        F.count_if(flag).cast("double").alias("o_true"),
        F.count_if(~flag).cast("double").alias("o_false"))
    w = Window.partitionBy("attribute")
    totals = cells.select(
        "attribute", "o_true", "o_false",
        (F.col("o_true") + F.col("o_false")).alias("r"),
        F.sum("o_true").over(w).alias("c_true"),
        F.sum("o_false").over(w).alias("c_false"))
    n = F.col("c_true") + F.col("c_false")

    def term(o, c):
        e = F.col("r") * F.col(c) / n
        return F.when(F.col(c) > 0, (F.col(o) - e) * (F.col(o) - e) / e).otherwise(0.0)

    per_label = totals.select("attribute", n.alias("n"), "c_true", "c_false",
                              (term("o_true", "c_true") + term("o_false", "c_false")).alias("chi"))
    flag_levels = (F.when(F.first("c_true") > 0, 1).otherwise(0)
                   + F.when(F.first("c_false") > 0, 1).otherwise(0))
    out = per_label.groupBy("attribute").agg(
        F.first("n").cast("bigint").alias("cnt_employees"),
        F.count(F.lit(1)).alias("cnt_levels"),
        flag_levels.alias("_flag_levels"),
        F.sum("chi").alias("_chi"))
    dof = ((F.col("cnt_levels") - 1) * (F.col("_flag_levels") - 1)).cast("int")
    return out.select("attribute", "cnt_employees", "cnt_levels", dof.alias("dof"),
                      F.when(dof > 0, F.col("_chi")).alias("chi_square"))


def tenure_survival_curve(staff: DataFrame) -> DataFrame:
    """Kaplan-Meier retention by years at the company: a true flag is an exit at that tenure,
    false is censored there.

    The windows run over one row per distinct tenure value, which is bounded by the span of
    working lives, not by headcount.
    """
    t = F.col("cnt_years_at_company")
    rows = staff.where(t.isNotNull() & (t >= 0) & F.col(ATTRITION_FLAG).isNotNull())
    per_t = rows.groupBy("cnt_years_at_company").agg(
        F.count_if(F.col(ATTRITION_FLAG)).alias("cnt_exits"),
        F.count_if(~F.col(ATTRITION_FLAG)).alias("cnt_censored"))
    down = Window.orderBy(t.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.orderBy(t.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_t.withColumn(
        "cnt_at_risk", F.sum(F.col("cnt_exits") + F.col("cnt_censored")).over(down))
    step = F.lit(1.0) - F.col("cnt_exits").cast("double") / F.col("cnt_at_risk")
    return at_risk.select(
        "cnt_years_at_company", "cnt_at_risk", "cnt_exits", "cnt_censored",
        (F.lit(100.0) * F.product(step).over(up)).alias("pct_surviving"))


def keep_with_probability(key: str, fraction: float, seed: int) -> F.Column:
    """Deterministic Bernoulli draw per key: the same key, seed and fraction always give the
    same answer, however the data is partitioned."""
    h = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < fraction


def stratified_sample_by_department(staff: DataFrame, fraction: float = 0.1,
                                    seed: int = 42) -> DataFrame:
    """Each employee kept independently with probability ``fraction``, so every department is
    sampled at the same rate; reproducible for a given seed."""
    return staff.where(keep_with_probability("employee_id", fraction, seed)).select(
        "employee_id", "cat_department")


# One-row workforce summary in portable SQL (DuckDB dialect), used to test the plan above.
WORKFORCE_KPIS_SQL = (
    f"SELECT {TURNOVER_SQL}, avg(age_years)::DOUBLE AS avg_age_years, "
    "avg(cnt_years_at_company)::DOUBLE AS avg_years_at_company, "
    "avg(amt_monthly_income)::DOUBLE AS avg_monthly_income, "
    f"count(DISTINCT cat_department)::BIGINT AS cnt_departments FROM ({STAFF_SQL})")


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, {n}::BIGINT AS cnt_pairs, "
            f"CASE WHEN {n} >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({b}) FILTER (WHERE {both}) > 0 "
            f"THEN corr({a}, {b}) FILTER (WHERE {both}) END AS corr FROM ({STAFF_SQL})")


# Pearson correlation of every pair of measures.
MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(
    _pair_sql(a, b) for a, b in combinations(CORRELATED_MEASURES, 2))

# Kaplan-Meier retention by years at the company.
TENURE_SURVIVAL_CURVE_SQL = (
    "SELECT cnt_years_at_company, cnt_at_risk, cnt_exits, cnt_censored, "
    "100.0::DOUBLE * product(1.0::DOUBLE - cnt_exits::DOUBLE / cnt_at_risk) OVER "
    "(ORDER BY cnt_years_at_company ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS pct_surviving FROM (SELECT cnt_years_at_company, cnt_exits, cnt_censored, "
    "sum(cnt_exits + cnt_censored) OVER (ORDER BY cnt_years_at_company DESC ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt_at_risk FROM ("
    "SELECT cnt_years_at_company, count(*) FILTER (WHERE is_attrited_last_year)::BIGINT "
    "AS cnt_exits, count(*) FILTER (WHERE NOT is_attrited_last_year)::BIGINT AS cnt_censored "
    f"FROM ({STAFF_SQL}) WHERE cnt_years_at_company >= 0 AND is_attrited_last_year IS NOT NULL "
    "GROUP BY cnt_years_at_company))")

# Pearson's chi-square of each attribute against the attrition flag.
ATTRITION_CHI_SQUARE_SQL = (
    "SELECT attribute, n::BIGINT AS cnt_employees, count(*)::BIGINT AS cnt_levels, "
    "CAST((count(*) - 1) * ((max(c_true) > 0)::INTEGER + (max(c_false) > 0)::INTEGER - 1) "
    "AS INTEGER) AS dof, CASE WHEN (count(*) - 1) * ((max(c_true) > 0)::INTEGER + "
    "(max(c_false) > 0)::INTEGER - 1) > 0 THEN sum("
    "CASE WHEN c_true > 0 THEN (o_true - r * c_true / n) * (o_true - r * c_true / n) "
    "/ (r * c_true / n) ELSE 0 END + "
    "CASE WHEN c_false > 0 THEN (o_false - r * c_false / n) * (o_false - r * c_false / n) "
    "/ (r * c_false / n) ELSE 0 END) END AS chi_square FROM ("
    "SELECT attribute, o_true, o_false, o_true + o_false AS r, "
    "sum(o_true) OVER (PARTITION BY attribute) AS c_true, "
    "sum(o_false) OVER (PARTITION BY attribute) AS c_false, "
    "sum(o_true + o_false) OVER (PARTITION BY attribute) AS n FROM ("
    "SELECT attribute, label, count(*) FILTER (WHERE flag)::DOUBLE AS o_true, "
    "count(*) FILTER (WHERE NOT flag)::DOUBLE AS o_false FROM ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS label, "
        f"is_attrited_last_year AS flag FROM ({STAFF_SQL}) WHERE is_attrited_last_year IS NOT NULL"
        for a in CHI_SQUARE_ATTRIBUTES)
    + ") GROUP BY attribute, label)) GROUP BY attribute, n")
