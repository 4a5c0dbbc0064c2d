"""Attendance reports over the attendance fact and the clock sheets.

Per-employee windows (rolling sums, streaks, outliers) are partitioned by employee over the
attendance fact, whose grain is one row per employee and date, so a window partition never
holds more rows than there are calendar days, even for the agency pool badge. Day lists
derived from sheet columns are bounded by the sheet's width, which is what makes them safe
to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.bands import share_pct
from workforce_lake.functions.columns import quoted
from workforce_lake.functions.punches import column_date, parse_punch
from workforce_lake.operators.ranking import count_better_in_group
from workforce_lake.operators.reshape import value_columns
from workforce_lake.plans.gold import FACT_ATTENDANCE_SQL, PROFILE_SQL, STAFF_SQL
from workforce_lake.plans.silver import SILVER_GENERAL_SQL
from workforce_lake.plans.time_log import column_date_sql, punch_sql, sheet_cells_sql
from workforce_lake.sources.storage import materialise

SECONDS = "cnt_seconds_worked"
ROLLING_DAYS = 28


def _month(col: str = "dt_work") -> Column:
    return F.trunc(F.col(col), "month").alias("dt_month")


def daily_attendance(attendance: DataFrame) -> DataFrame:
    """Per working date: badges present, days with a duration and their mean."""
    return attendance.groupBy("dt_work").agg(
        F.count(F.lit(1)).alias("cnt_employees_present"),
        F.count(SECONDS).alias("cnt_with_duration"),
        F.avg(SECONDS).alias("avg_seconds_worked"))


def monthly_hours_by_employee(attendance: DataFrame) -> DataFrame:
    """Days present, seconds worked and days without a duration per employee and month."""
    return attendance.groupBy("fk_employee", _month()).agg(
        F.count(F.lit(1)).alias("cnt_days_present"),
        F.coalesce(F.sum(SECONDS), F.lit(0)).cast("bigint").alias("cnt_seconds_worked"),
        F.count_if(F.col(SECONDS).isNull()).alias("cnt_null_days"))


def monthly_hours_pivot(attendance: DataFrame, year: int = 2025) -> DataFrame:
    """One row per employee, ``sec_m01`` … ``sec_m12``: seconds worked in each month of
    ``year`` (NULL without a known duration). Twelve conditional sums in one aggregate, so no
    pivot value list is collected first."""
    d = F.col("dt_work")
    in_year = F.year(d) == year
    return attendance.groupBy("fk_employee").agg(*[
        F.sum(F.when(in_year & (F.month(d) == m), F.col(SECONDS))).cast("bigint")
        .alias(f"sec_m{m:02d}") for m in range(1, 13)])


def overtime_by_employee(attendance: DataFrame, general: DataFrame) -> DataFrame:
    """Days and seconds beyond the standard day, per employee with known standard hours."""
    hours = general.where(F.col("employee_id").isNotNull()
                          & F.col("cnt_standard_hours").isNotNull()).select(
        "employee_id", "cnt_standard_hours")
    joined = attendance.join(hours, attendance["fk_employee"] == hours["employee_id"])
    s = F.col(SECONDS)
    standard = F.lit(3600) * F.col("cnt_standard_hours").cast("bigint")
    over = s > standard
    return joined.groupBy("employee_id").agg(
        F.count(s).alias("cnt_days_counted"),
        F.count_if(over).alias("cnt_overtime_days"),
        F.coalesce(F.sum(F.when(over, s - standard)), F.lit(0)).cast("bigint")
        .alias("cnt_overtime_seconds"))


def day_column_status(sheet: DataFrame) -> DataFrame:
    """``(dt_column, has_punch)`` for each ``day_yyyy_MM_dd`` column of a clock sheet.

    Cells are exploded with their column position and parsed by one expression; an aggregate
    on the position (map-side partial, so each task ships one row per column) says whether
    any row of that column holds a punch. Dates come from a literal array indexed by
    position, so the result has one row per day column.
    """
    dated = [(c, column_date(c)) for c in value_columns(sheet)]
    dated = [(c, d) for c, d in dated if d is not None]
    if not dated:
        return sheet.sparkSession.createDataFrame([], "dt_column date, has_punch boolean")
    cells = sheet.select(
        F.posexplode(F.array(*[quoted(c) for c, _ in dated])).alias("pos", "cell"))
    per_column = cells.groupBy("pos").agg(F.max(parse_punch("cell").isNotNull()).alias("has_punch"))
    dates = F.array(*[F.lit(d) for _, d in dated])
    seen = per_column.select(F.element_at(dates, F.col("pos") + 1).alias("dt_column"), "has_punch")
    # Columns of an empty sheet produce no cells; they count as days without a punch.
    every = sheet.sparkSession.range(1).select(
        F.explode(dates).alias("dt_column"), F.lit(False).alias("has_punch"))
    return seen.unionByName(every).groupBy("dt_column").agg(F.max("has_punch").alias("has_punch"))


def company_closure_days(in_sheet: DataFrame) -> DataFrame:
    """Sheet days on which nobody clocked in."""
    status = day_column_status(in_sheet)
    return status.where(~F.col("has_punch")).select(F.col("dt_column").alias("dt_closed"))


def open_days(in_sheet: DataFrame) -> DataFrame:
    """Sheet days with at least one clock-in, with their position ``idx`` (1 = earliest).

    The window has no partition on purpose: it ranks one row per sheet column. The result
    (at most one row per column) is materialised, because callers use it three times and it
    costs a full pass over the sheet.
    """
    status = day_column_status(in_sheet)
    opened = status.where(F.col("has_punch")).select(F.col("dt_column").alias("dt_open"))
    return materialise(opened.withColumn("idx", F.row_number().over(Window.orderBy("dt_open"))))


def _present_on_open_days(ids: DataFrame, attendance: DataFrame, days: DataFrame) -> DataFrame:
    """``(fk_employee, dt_open, idx)`` for each attendance row on an open day of an employee
    in ``ids``."""
    present = attendance.join(F.broadcast(days), attendance["dt_work"] == days["dt_open"])
    return present.join(ids, present["fk_employee"] == ids["id_employee"], "left_semi").select(
        "fk_employee", "dt_open", "idx")


def absence_days_per_employee(fact_employee: DataFrame, attendance: DataFrame,
                              in_sheet: DataFrame) -> DataFrame:
    """Open days, days present and days absent for every employee of the fact."""
    days = open_days(in_sheet)
    n_open = days.select(F.count(F.lit(1))).scalar()
    ids = fact_employee.select("id_employee")
    present = (_present_on_open_days(ids, attendance, days)
               .groupBy("fk_employee").agg(F.count(F.lit(1)).alias("cnt_days_present")))
    joined = ids.join(present, ids["id_employee"] == present["fk_employee"], "left")
    days_present = F.coalesce("cnt_days_present", F.lit(0).cast("bigint"))
    return joined.select("id_employee", n_open.alias("cnt_open_days"),
                         days_present.alias("cnt_days_present"),
                         (n_open - days_present).alias("cnt_days_absent"))


def _run(length: Column, start: Column) -> Column:
    return F.struct(length.cast("bigint").alias("len"), start.cast("bigint").alias("start"))


def longest_absence_streak(fact_employee: DataFrame, attendance: DataFrame,
                           in_sheet: DataFrame) -> DataFrame:
    """Longest run of consecutive open days without attendance, per employee with at least
    one attended open day; ties go to the earliest run.

    Every attended open day yields the absent run that follows it (up to the next attended
    day or past the last open day), and the first one also the run before it; one aggregate
    then keeps the longest.
    """
    days = open_days(in_sheet)
    n_open = days.select(F.count(F.lit(1))).scalar()
    ids = fact_employee.select("id_employee")
    present = _present_on_open_days(ids, attendance, days)
    w = Window.partitionBy("fk_employee").orderBy("idx")
    nxt = F.lead("idx").over(w)
    prv = F.lag("idx").over(w)
    runs = present.select(
        "fk_employee",
        F.array(
            _run(F.coalesce(nxt, n_open + 1) - F.col("idx") - 1, F.col("idx") + 1),
            F.when(prv.isNull(), _run(F.col("idx") - 1, F.lit(1))),
        ).alias("runs"))
    flat = runs.select("fk_employee", F.explode("runs").alias("r")).where(
        F.col("r").isNotNull())
    best = flat.groupBy("fk_employee").agg(
        F.min(F.when(F.col("r.len") > 0,
                     F.struct((-F.col("r.len")).alias("neg_len"), F.col("r.start").alias("start"))))
        .alias("best"))
    starts = days.select(F.col("idx").alias("start_idx"), "dt_open")
    out = best.join(F.broadcast(starts), F.col("best.start") == F.col("start_idx"), "left")
    return out.select(
        F.col("fk_employee").alias("id_employee"),
        F.coalesce(-F.col("best.neg_len"), F.lit(0)).cast("int").alias("cnt_streak_days"),
        F.col("dt_open").alias("dt_streak_start"))


def absence_rate_by_department(staff: DataFrame, attendance: DataFrame,
                               in_sheet: DataFrame) -> DataFrame:
    """Share of possible attendance days missed, per department label and month.

    Possible days are the department's employees times the month's open days; attended days
    are attendance rows on open days. One row per department and month with open days, so a
    department that missed a whole month shows 100%. The list of months, bounded by the sheet's
    columns, travels as one value.
    """
    days = open_days(in_sheet).select("dt_open", F.trunc("dt_open", "month").alias("dt_month"))
    per_month = days.groupBy("dt_month").agg(F.count(F.lit(1)).alias("cnt_open_days"))
    depts = staff.select("employee_id", "cat_department")
    headcount = depts.groupBy("cat_department").agg(F.count(F.lit(1)).alias("cnt_employees"))
    present = (attendance.join(F.broadcast(days), attendance["dt_work"] == days["dt_open"])
               .join(depts, attendance["fk_employee"] == depts["employee_id"])
               .groupBy("cat_department", "dt_month")
               .agg(F.count(F.lit(1)).alias("cnt_days_present")))
    months = per_month.agg(F.collect_list(F.struct("dt_month", "cnt_open_days"))).scalar()
    possible_days = headcount.withColumn("months", months).select("cat_department", "cnt_employees", F.inline("months"))
    out = (possible_days.join(present, ["cat_department", "dt_month"], "left")
           .withColumn("cnt_days_present", F.coalesce("cnt_days_present", F.lit(0).cast("bigint"))))
    possible = F.col("cnt_employees") * F.col("cnt_open_days")
    return out.select(
        "cat_department", "dt_month", "cnt_employees", "cnt_open_days", "cnt_days_present",
        share_pct(possible - F.col("cnt_days_present"), possible).alias("pct_absent"))


def rolling_four_week_seconds(attendance: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Days and seconds worked over the trailing ``days`` calendar days, per worked day."""
    w = (Window.partitionBy("fk_employee").orderBy(F.unix_date("dt_work"))
         .rangeBetween(-(days - 1), 0))
    return attendance.select(
        "fk_employee", "dt_work",
        F.count(F.lit(1)).over(w).alias("cnt_days_in_window"),
        F.coalesce(F.sum(SECONDS).over(w), F.lit(0)).cast("bigint").alias("cnt_seconds_28d"))


def arrival_hour_histogram(attendance: DataFrame) -> DataFrame:
    """Clock-in days and distinct badges per wall-clock hour of the first clock-in."""
    return attendance.groupBy(F.hour("ts_in").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("cnt_days"),
        F.count_distinct("fk_employee").alias("cnt_employees"))


def attendance_rank_in_department(features: DataFrame) -> DataFrame:
    """Rank by mean seconds per present day within the department label (1 = longest);
    equal means share a rank."""
    ranked = count_better_in_group(
        features.select("id_employee", "cat_department", "avg_seconds_worked"),
        ["cat_department"], "avg_seconds_worked", descending=True)
    return ranked.select("id_employee", "cat_department", "avg_seconds_worked",
                         (F.col("cnt_better") + 1).cast("int").alias("rank_in_department"))


def attendance_by_weekday(attendance: DataFrame) -> DataFrame:
    """Rows, distinct dates and mean seconds per ISO weekday (1 = Monday)."""
    return attendance.groupBy((F.weekday("dt_work") + 1).alias("iso_weekday")).agg(
        F.count(F.lit(1)).alias("cnt_days"),
        F.count_distinct("dt_work").alias("cnt_dates"),
        F.avg(SECONDS).alias("avg_seconds_worked"))


def _with_department(attendance: DataFrame, staff: DataFrame) -> DataFrame:
    depts = staff.select("employee_id", "cat_department")
    return attendance.join(depts, attendance["fk_employee"] == depts["employee_id"])


def department_monthly_hours(attendance: DataFrame, staff: DataFrame) -> DataFrame:
    """Employees, days and seconds per department label and month."""
    return _with_department(attendance, staff).groupBy("cat_department", _month()).agg(
        F.count_distinct("fk_employee").alias("cnt_employees"),
        F.count(F.lit(1)).alias("cnt_days"),
        F.coalesce(F.sum(SECONDS), F.lit(0)).cast("bigint").alias("cnt_seconds_worked"),
        F.avg(SECONDS).alias("avg_seconds_per_day"))


def approx_workday_quantiles_by_department(attendance: DataFrame, staff: DataFrame,
                                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily seconds per department label.

    ``percentile_approx`` merges bounded quantile sketches, so a large department costs no
    more memory than a small one; ``accuracy`` 10000 keeps ranks within 0.01% of n.
    """
    known = _with_department(attendance, staff).where(F.col(SECONDS).isNotNull())
    q = F.percentile_approx(SECONDS, [0.5, 0.9], accuracy)
    out = known.groupBy("cat_department").agg(F.count(F.lit(1)).alias("cnt_days"), q.alias("_q"))
    return out.select("cat_department", "cnt_days", F.col("_q")[0].cast("bigint").alias("sec_p50"),
                      F.col("_q")[1].cast("bigint").alias("sec_p90"))


def approx_distinct_attendees_by_month(attendance: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct badges per month with mergeable HLL sketches.

    With ``lg_k`` 14 a sketch stays exact while it holds up to about 1,500 distinct ids and
    has a relative standard error near 0.8% beyond that.
    """
    return attendance.groupBy(_month()).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fk_employee", lg_k)).alias("cnt_attendees_approx"))


def workday_outliers(attendance: DataFrame, z: float = 3.0) -> DataFrame:
    """Worked days more than ``z`` population standard deviations from the employee's mean."""
    known = attendance.where(F.col(SECONDS).isNotNull())
    w = Window.partitionBy("fk_employee")
    stats = known.select("fk_employee", "dt_work", SECONDS,
                         F.avg(SECONDS).over(w).alias("avg_seconds"),
                         F.stddev_pop(SECONDS).over(w).alias("std_seconds"))
    dev = F.col(SECONDS) - F.col("avg_seconds")
    return (stats.where((F.col("std_seconds") > 0) & (F.abs(dev) > z * F.col("std_seconds")))
            .withColumn("z_score", dev / F.col("std_seconds")))


# --- Attendance reports in portable SQL (DuckDB dialect), used to test the plans above. ---

# Badges present, days with a duration and mean seconds per working date.
DAILY_ATTENDANCE_SQL = (
    "SELECT dt_work, count(*)::BIGINT AS cnt_employees_present, "
    "count(cnt_seconds_worked)::BIGINT AS cnt_with_duration, "
    f"avg(cnt_seconds_worked)::DOUBLE AS avg_seconds_worked FROM ({FACT_ATTENDANCE_SQL}) "
    "GROUP BY dt_work")

# Days, seconds and days without a duration per employee and month.
MONTHLY_HOURS_BY_EMPLOYEE_SQL = (
    "SELECT fk_employee, CAST(date_trunc('month', dt_work) AS DATE) AS dt_month, "
    "count(*)::BIGINT AS cnt_days_present, "
    "coalesce(sum(cnt_seconds_worked), 0)::BIGINT AS cnt_seconds_worked, "
    "count_if(cnt_seconds_worked IS NULL)::BIGINT AS cnt_null_days "
    f"FROM ({FACT_ATTENDANCE_SQL}) GROUP BY 1, 2")

# Seconds per month of 2025, one column per month.
MONTHLY_HOURS_PIVOT_SQL = (
    "SELECT fk_employee, " + ", ".join(
        f"sum(cnt_seconds_worked) FILTER (WHERE year(dt_work) = 2025 AND month(dt_work) = {m})"
        f"::BIGINT AS sec_m{m:02d}" for m in range(1, 13))
    + f" FROM ({FACT_ATTENDANCE_SQL}) GROUP BY fk_employee")

# Rows, distinct dates and mean seconds per ISO weekday.
ATTENDANCE_BY_WEEKDAY_SQL = (
    "SELECT CAST(isodow(dt_work) AS INTEGER) AS iso_weekday, count(*)::BIGINT AS cnt_days, "
    "count(DISTINCT dt_work)::BIGINT AS cnt_dates, "
    f"avg(cnt_seconds_worked)::DOUBLE AS avg_seconds_worked FROM ({FACT_ATTENDANCE_SQL}) "
    "GROUP BY 1")

# First clock-ins per hour of the day.
ARRIVAL_HOUR_HISTOGRAM_SQL = (
    "SELECT CAST(hour(ts_in) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS cnt_days, "
    f"count(DISTINCT fk_employee)::BIGINT AS cnt_employees FROM ({FACT_ATTENDANCE_SQL}) "
    "GROUP BY 1")

# Days and seconds over the trailing 28 calendar days, per worked day.
ROLLING_FOUR_WEEK_SECONDS_SQL = (
    "SELECT fk_employee, dt_work, count(*) OVER w AS cnt_days_in_window, "
    "coalesce(sum(cnt_seconds_worked) OVER w, 0)::BIGINT AS cnt_seconds_28d "
    f"FROM ({FACT_ATTENDANCE_SQL}) WINDOW w AS (PARTITION BY fk_employee ORDER BY dt_work "
    "RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)")

# Days and seconds beyond the standard day per employee with known standard hours.
OVERTIME_BY_EMPLOYEE_SQL = (
    "SELECT g.employee_id, count(a.cnt_seconds_worked)::BIGINT AS cnt_days_counted, "
    "count(*) FILTER (WHERE a.cnt_seconds_worked > 3600 * g.cnt_standard_hours)::BIGINT "
    "AS cnt_overtime_days, coalesce(sum(a.cnt_seconds_worked - 3600 * g.cnt_standard_hours) "
    "FILTER (WHERE a.cnt_seconds_worked > 3600 * g.cnt_standard_hours), 0)::BIGINT "
    f"AS cnt_overtime_seconds FROM ({FACT_ATTENDANCE_SQL}) a JOIN ({SILVER_GENERAL_SQL}) g "
    "ON a.fk_employee = g.employee_id WHERE g.cnt_standard_hours IS NOT NULL "
    "GROUP BY g.employee_id")

# Employees, days and seconds per department label and month.
DEPARTMENT_MONTHLY_HOURS_SQL = (
    "SELECT s.cat_department, CAST(date_trunc('month', a.dt_work) AS DATE) AS dt_month, "
    "count(DISTINCT a.fk_employee)::BIGINT AS cnt_employees, count(*)::BIGINT AS cnt_days, "
    "coalesce(sum(a.cnt_seconds_worked), 0)::BIGINT AS cnt_seconds_worked, "
    "avg(a.cnt_seconds_worked)::DOUBLE AS avg_seconds_per_day "
    f"FROM ({FACT_ATTENDANCE_SQL}) a JOIN ({STAFF_SQL}) s ON a.fk_employee = s.employee_id "
    "GROUP BY 1, 2")

# Worked days more than three population standard deviations from the employee's mean.
WORKDAY_OUTLIERS_SQL = (
    "SELECT fk_employee, dt_work, cnt_seconds_worked, avg_seconds, std_seconds, "
    "(cnt_seconds_worked - avg_seconds) / std_seconds AS z_score FROM ("
    "SELECT fk_employee, dt_work, cnt_seconds_worked, "
    "avg(cnt_seconds_worked) OVER w AS avg_seconds, stddev_pop(cnt_seconds_worked) OVER w "
    f"AS std_seconds FROM ({FACT_ATTENDANCE_SQL}) WHERE cnt_seconds_worked IS NOT NULL "
    "WINDOW w AS (PARTITION BY fk_employee)) "
    "WHERE std_seconds > 0 AND abs(cnt_seconds_worked - avg_seconds) > 3 * std_seconds")

# Rank by mean seconds per present day within the department label.
ATTENDANCE_RANK_IN_DEPARTMENT_SQL = (
    "SELECT id_employee, cat_department, avg_seconds_worked, CAST(rank() OVER "
    "(PARTITION BY cat_department ORDER BY avg_seconds_worked DESC) AS INTEGER) "
    "AS rank_in_department FROM (SELECT p.employee_id AS id_employee, p.cat_department, "
    "avg(a.cnt_seconds_worked)::DOUBLE AS avg_seconds_worked "
    f"FROM ({PROFILE_SQL}) p JOIN ({FACT_ATTENDANCE_SQL}) a ON p.employee_id = a.fk_employee "
    "GROUP BY 1, 2) WHERE avg_seconds_worked IS NOT NULL")

# Sheet days on which nobody clocked in.
COMPANY_CLOSURE_DAYS_SQL = (
    f"SELECT dt_column AS dt_closed FROM (SELECT {column_date_sql('col')} AS dt_column, "
    f"bool_or({punch_sql('cell')} IS NOT NULL) AS any_punch "
    f"FROM ({sheet_cells_sql('in_time')}) GROUP BY 1) "
    "WHERE dt_column IS NOT NULL AND NOT any_punch")

# Open sheet days: day columns with at least one clock-in.
OPEN_DAYS_SQL = (
    f"SELECT dt_column AS dt_open FROM (SELECT {column_date_sql('col')} AS dt_column, "
    f"bool_or({punch_sql('cell')} IS NOT NULL) AS any_punch "
    f"FROM ({sheet_cells_sql('in_time')}) GROUP BY 1) WHERE dt_column IS NOT NULL AND any_punch")

# Open days, days present and days absent per employee of the fact.
ABSENCE_DAYS_PER_EMPLOYEE_SQL = (
    "SELECT p.employee_id AS id_employee, "
    f"(SELECT count(*) FROM ({OPEN_DAYS_SQL}))::BIGINT AS cnt_open_days, "
    "count(a.dt_work)::BIGINT AS cnt_days_present, "
    f"((SELECT count(*) FROM ({OPEN_DAYS_SQL})) - count(a.dt_work))::BIGINT AS cnt_days_absent "
    f"FROM ({PROFILE_SQL}) p LEFT JOIN (SELECT fk_employee, dt_work FROM ({FACT_ATTENDANCE_SQL}) "
    f"WHERE dt_work IN (SELECT dt_open FROM ({OPEN_DAYS_SQL}))) a "
    "ON p.employee_id = a.fk_employee GROUP BY p.employee_id")

# Longest run of consecutive open days without attendance, per employee of the fact with at
# least one attended open day; ties go to the earliest run.
LONGEST_ABSENCE_STREAK_SQL = f"""
WITH open_days AS (SELECT dt_open, row_number() OVER (ORDER BY dt_open) AS idx
                   FROM ({OPEN_DAYS_SQL})),
present AS (SELECT DISTINCT a.fk_employee AS e, o.idx
            FROM ({FACT_ATTENDANCE_SQL}) a JOIN open_days o ON a.dt_work = o.dt_open
            WHERE a.fk_employee IN (SELECT employee_id FROM ({PROFILE_SQL}))),
runs AS (SELECT e, idx + 1 AS start,
                coalesce(lead(idx) OVER (PARTITION BY e ORDER BY idx),
                         (SELECT count(*) FROM open_days) + 1) - idx - 1 AS len
         FROM present
         UNION ALL
         SELECT e, 1 AS start, min(idx) - 1 AS len FROM present GROUP BY e),
ranked AS (SELECT e, start, len, max(len) OVER (PARTITION BY e) AS best_len FROM runs),
best AS (SELECT e, max(best_len) AS best_len,
                min(start) FILTER (WHERE len = best_len AND len > 0) AS best_start
         FROM ranked GROUP BY e)
SELECT b.e AS id_employee, CAST(CASE WHEN b.best_len > 0 THEN b.best_len ELSE 0 END AS INTEGER)
       AS cnt_streak_days, o.dt_open AS dt_streak_start
FROM best b LEFT JOIN open_days o ON o.idx = b.best_start
"""

# Share of possible attendance days missed per department label and month.
ABSENCE_RATE_BY_DEPARTMENT_SQL = f"""
WITH open_days AS (SELECT dt_open, CAST(date_trunc('month', dt_open) AS DATE) AS dt_month
                   FROM ({OPEN_DAYS_SQL})),
per_month AS (SELECT dt_month, count(*)::BIGINT AS cnt_open_days FROM open_days GROUP BY 1),
staff AS ({STAFF_SQL}),
headcount AS (SELECT cat_department, count(*)::BIGINT AS cnt_employees FROM staff GROUP BY 1),
present AS (SELECT s.cat_department, o.dt_month, count(*)::BIGINT AS cnt_days_present
            FROM ({FACT_ATTENDANCE_SQL}) a JOIN open_days o ON a.dt_work = o.dt_open
            JOIN staff s ON a.fk_employee = s.employee_id GROUP BY 1, 2)
SELECT h.cat_department, m.dt_month, h.cnt_employees, m.cnt_open_days,
       coalesce(p.cnt_days_present, 0) AS cnt_days_present,
       100.0::DOUBLE * (h.cnt_employees * m.cnt_open_days - coalesce(p.cnt_days_present, 0))
       / (h.cnt_employees * m.cnt_open_days) AS pct_absent
FROM headcount h CROSS JOIN per_month m
LEFT JOIN present p ON p.cat_department = h.cat_department AND p.dt_month = m.dt_month
"""
