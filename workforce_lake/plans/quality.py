"""Data-quality reports on the landing tables and the silver layer.

They answer "what did cleaning do, and what does not fit": values nulled by the rules, keys
with conflicting versions, ids without a master row, odd clock-sheet cells and NULL rates.
Each is a filter before the shuffle plus one aggregate, so the work scales with the rows
that are actually suspicious.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import parse_int
from workforce_lake.functions.columns import quoted
from workforce_lake.functions.punches import cell_kind, column_date, parse_punch
from workforce_lake.operators.columns import AUDIT_PREFIX
from workforce_lake.operators.reshape import value_columns
from workforce_lake.plans.contracts import (
    EMPLOYEE_SURVEY,
    GENERAL_DATA,
    MANAGER_SURVEY,
    PER_EMPLOYEE_CONTRACTS,
    TIME_LOG_COLUMNS,
    TableContract,
)
from workforce_lake.plans.gold import FACT_ATTENDANCE_SQL, PROFILE_SQL
from workforce_lake.plans.silver import (
    SILVER_EMPLOYEE_SURVEY_SQL,
    SILVER_GENERAL_SQL,
    SILVER_MANAGER_SURVEY_SQL,
    cleaned_sql,
    sql_rule,
)
from workforce_lake.plans.time_log import (
    TIME_LOG_SQL,
    column_date_sql,
    int_sql,
    punch_sql,
    sheet_cells_sql,
)
from workforce_lake.plans.silver import clean


def off_column_punches(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """Punches whose own date differs from the date of the day column they sit in."""
    def one(sheet: DataFrame, name: str) -> DataFrame:
        dated = [(c, column_date(c)) for c in value_columns(sheet)]
        dated = [(c, d) for c, d in dated if d is not None]
        key = sheet.columns[0]
        dates = F.array(*[F.lit(d) for _, d in dated])
        melted = sheet.select(quoted(key).cast("string").alias("raw_id"),
                              F.posexplode(F.array(*[quoted(c) for c, _ in dated]))
                              .alias("pos", "cell"))
        punches = melted.select(F.lit(name).alias("sheet"), "raw_id",
                                F.element_at(dates, F.col("pos") + 1).alias("dt_column"),
                                parse_punch("cell").alias("ts_punch"))
        return (punches.where(F.col("ts_punch").isNotNull()
                              & (F.to_date("ts_punch") != F.col("dt_column")))
                .withColumn("cnt_days_off", F.datediff(F.to_date("ts_punch"), F.col("dt_column"))))
    return one(in_sheet, "in_time").unionByName(one(out_sheet, "out_time"))


def sheet_cell_quality(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """Cells per sheet by kind: punch, NA marker, blank and broken."""
    def one(sheet: DataFrame, name: str) -> DataFrame:
        cells = sheet.select(
            F.explode(F.array(*[quoted(c) for c in value_columns(sheet)])).alias("cell"))
        kinds = cells.select(cell_kind("cell").alias("k"))
        k = F.col("k")
        return kinds.agg(F.count(F.lit(1)).alias("cnt_cells"),
                         F.count_if(k == "punch").alias("cnt_punch"),
                         F.count_if(k == "na").alias("cnt_na"),
                         F.count_if(k == "blank").alias("cnt_blank"),
                         F.count_if(k == "broken").alias("cnt_broken")).select(
            F.lit(name).alias("sheet"), "*")
    return one(in_sheet, "in_time").unionByName(one(out_sheet, "out_time"))


def cleansing_rejects(general_raw: DataFrame,
                      contract: TableContract = GENERAL_DATA) -> DataFrame:
    """Non-NULL raw values that a cleaning rule turns into NULL, with their row counts."""
    checked = [c for c in contract.columns if c.rule != "text"]
    cells = F.array(*[
        F.struct(F.lit(c.landing).alias("column_name"),
                 quoted(c.landing).alias("raw_value"),
                 (quoted(c.landing).isNotNull() & c.expression().isNull()).alias("rejected"))
        for c in checked])
    melted = general_raw.select(F.inline(cells))
    return (melted.where("rejected").groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("cnt_rows")))


def duplicate_key_conflicts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per-employee landing ids with at least two distinct cleaned rows.

    Two aggregates: distinct ``(id, cleaned row)`` pairs first, spread by the whole row, then
    versions per id, so one id with many copies never gathers in one task.
    """
    parts = []
    for contract in PER_EMPLOYEE_CONTRACTS:
        raw = raw_tables.get(contract.table)
        if raw is None:
            continue
        cleaned = clean(raw, contract).where(F.col(contract.key).isNotNull())
        others = [c for c in cleaned.columns if c != contract.key]
        versions = cleaned.groupBy(contract.key, F.struct(*[quoted(c) for c in others]).alias("_row")) \
            .agg(F.count(F.lit(1)).alias("_n"))
        per_id = versions.groupBy(contract.key).agg(
            F.sum("_n").alias("cnt_rows"), F.count(F.lit(1)).alias("cnt_versions"))
        parts.append(per_id.where(F.col("cnt_versions") >= 2).select(
            F.lit(contract.table).alias("table_name"),
            F.col(contract.key).alias("employee_id"), "cnt_rows", "cnt_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("source_table"),
                     parse_int(quoted(df.columns[0])).alias("employee_id")).where(
        F.col("employee_id").isNotNull())


def orphan_employee_ids(general_raw: DataFrame, others: Mapping[str, DataFrame]) -> DataFrame:
    """Ids used in surveys or clock sheets with no row in the employee master.

    The first column is the id in every table. Ids are counted per source before the
    anti-join, so the join sees one row per source and id.
    """
    used = None
    for name, df in others.items():
        ids = _raw_ids(df, name)
        used = ids if used is None else used.unionByName(ids)
    counts = used.groupBy("source_table", "employee_id").agg(F.count(F.lit(1)).alias("cnt_rows"))
    # Distinct master ids: repeated master rows never pile up on one join key, and the
    # aggregate's hash partitioning on the id is reused by the join.
    master = general_raw.select(parse_int(quoted(general_raw.columns[0])).alias("employee_id")) \
        .where(F.col("employee_id").isNotNull()).distinct()
    return counts.join(master, "employee_id", "left_anti").select(
        "source_table", "employee_id", "cnt_rows")


def employees_without_attendance(profile: DataFrame, attendance: DataFrame) -> DataFrame:
    """Employees of the fact with no attendance day at all."""
    present = attendance.select(F.col("fk_employee").alias("employee_id")).distinct()
    return profile.join(present, "employee_id", "left_anti").select(
        F.col("employee_id").alias("id_employee"), "cat_department", "is_attrited_last_year")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULLs per data column of one table, in one pass."""
    cols = [c for c in df.columns if not c.startswith(AUDIT_PREFIX)]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(quoted(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("cnt_nulls"))
        for i, c in enumerate(cols)])))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_rows").alias("cnt_rows"), "cnt_nulls",
        F.when(F.col("_rows") > 0,
               F.lit(100.0) * F.col("cnt_nulls") / F.col("_rows")).alias("pct_nulls"))


def silver_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``null_profile`` of every given silver table."""
    parts = [null_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_schema_check(spark: SparkSession, headers: Mapping[str, list[str]]) -> DataFrame:
    """Compare each per-employee landing header with the columns its silver job expects.

    ``headers`` maps table name to its header (``df.columns``). Status is ``ok``, ``missing``
    (the job would raise) or ``extra`` (passed through after the mapped columns).
    """
    rows = []
    for contract in PER_EMPLOYEE_CONTRACTS:
        if contract.table not in headers:
            continue
        actual = list(headers[contract.table])
        expected = contract.landing_columns
        for c in expected:
            rows.append((contract.table, c, "ok" if c in actual else "missing"))
        for c in actual:
            if c not in expected:
                rows.append((contract.table, c, "extra"))
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


# Employees of the fact without any attendance day, in portable SQL (DuckDB dialect).
EMPLOYEES_WITHOUT_ATTENDANCE_SQL = (
    "SELECT employee_id AS id_employee, cat_department, is_attrited_last_year "
    f"FROM ({PROFILE_SQL}) WHERE employee_id NOT IN "
    f"(SELECT fk_employee FROM ({FACT_ATTENDANCE_SQL}))")


def _off_column_sql(table: str) -> str:
    return (f"SELECT '{table}' AS sheet, raw_id, {column_date_sql('col')} AS dt_column, "
            f"{punch_sql('cell')} AS ts_punch FROM ({sheet_cells_sql(table)})")


# Punches filed under a day column of another date.
OFF_COLUMN_PUNCHES_SQL = (
    "SELECT sheet, raw_id, dt_column, ts_punch, "
    "CAST(date_diff('day', dt_column, CAST(ts_punch AS DATE)) AS INTEGER) AS cnt_days_off "
    f"FROM ({_off_column_sql('in_time')} UNION ALL {_off_column_sql('out_time')}) "
    "WHERE dt_column IS NOT NULL AND ts_punch IS NOT NULL AND CAST(ts_punch AS DATE) <> dt_column")

# Raw employee-master values that a cleaning rule turns into NULL.
CLEANSING_REJECTS_SQL = (
    "SELECT column_name, raw_value, count(*)::BIGINT AS cnt_rows FROM (" + " UNION ALL ".join(
        f"SELECT '{c.landing}' AS column_name, \"{c.landing}\" AS raw_value FROM general_data "
        f"WHERE \"{c.landing}\" IS NOT NULL AND ({sql_rule(c.rule, c.landing)}) IS NULL"
        for c in GENERAL_DATA.columns if c.rule != "text")
    + ") GROUP BY column_name, raw_value")

# Ids of surveys and clock sheets with no employee-master row.
ORPHAN_EMPLOYEE_IDS_SQL = (
    "SELECT source_table, employee_id, count(*)::BIGINT AS cnt_rows FROM ("
    f"SELECT 'employee_survey_data' AS source_table, {int_sql('EmployeeID')} AS employee_id "
    "FROM employee_survey_data UNION ALL "
    f"SELECT 'manager_survey_data', {int_sql('EmployeeID')} FROM manager_survey_data UNION ALL "
    f"SELECT 'in_time', {int_sql('employee_id')} FROM in_time UNION ALL "
    f"SELECT 'out_time', {int_sql('employee_id')} FROM out_time) "
    "WHERE employee_id IS NOT NULL AND employee_id NOT IN "
    f"(SELECT {int_sql('EmployeeID')} FROM general_data WHERE {int_sql('EmployeeID')} IS NOT NULL) "
    "GROUP BY 1, 2")

# Per-employee landing ids with at least two distinct cleaned rows.
DUPLICATE_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{c.table}' AS table_name, employee_id, count(*)::BIGINT AS cnt_rows, "
    f"count(DISTINCT ({', '.join(c.silver_columns[1:])}))::BIGINT AS cnt_versions "
    f"FROM ({cleaned_sql(c)}) WHERE employee_id IS NOT NULL GROUP BY employee_id "
    f"HAVING count(DISTINCT ({', '.join(c.silver_columns[1:])})) >= 2"
    for c in PER_EMPLOYEE_CONTRACTS)


def _cell_kinds_sql(table: str) -> str:
    return (f"SELECT '{table}' AS sheet, CASE WHEN {punch_sql('cell')} IS NOT NULL THEN 'punch' "
            "WHEN lower(trim(cell, ' ')) = 'na' THEN 'na' "
            "WHEN cell IS NULL OR trim(cell, ' ') = '' THEN 'blank' ELSE 'broken' END AS kind "
            f"FROM ({sheet_cells_sql(table)})")


# Cells per clock sheet by kind.
SHEET_CELL_QUALITY_SQL = (
    "SELECT sheet, count(*)::BIGINT AS cnt_cells, "
    + ", ".join(f"count(*) FILTER (WHERE kind = '{k}')::BIGINT AS cnt_{k}"
                for k in ("punch", "na", "blank", "broken"))
    + f" FROM ({_cell_kinds_sql('in_time')} UNION ALL {_cell_kinds_sql('out_time')}) "
    "GROUP BY sheet")


def _null_profile_sql(table: str, source: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS cnt_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS cnt_nulls, CASE WHEN count(*) > 0 "
        f"THEN 100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS pct_nulls "
        f"FROM ({source})" for c in columns)


# Rows and NULLs per column of the four silver tables.
SILVER_NULL_PROFILE_SQL = " UNION ALL ".join((
    _null_profile_sql("general_data", SILVER_GENERAL_SQL, GENERAL_DATA.silver_columns),
    _null_profile_sql("employee_survey_data", SILVER_EMPLOYEE_SURVEY_SQL,
                      EMPLOYEE_SURVEY.silver_columns),
    _null_profile_sql("manager_survey_data", SILVER_MANAGER_SURVEY_SQL,
                      MANAGER_SURVEY.silver_columns),
    _null_profile_sql("time_log", TIME_LOG_SQL, TIME_LOG_COLUMNS)))


def _expected_columns_sql() -> str:
    rows = ", ".join(f"('{c.table}', '{col}')" for c in PER_EMPLOYEE_CONTRACTS
                     for col in c.landing_columns)
    return f"SELECT * FROM (VALUES {rows}) AS e(table_name, column_name)"


# Landing headers against the columns each silver job expects.
LANDING_SCHEMA_CHECK_SQL = (
    "SELECT coalesce(e.table_name, a.table_name) AS table_name, "
    "coalesce(e.column_name, a.column_name) AS column_name, "
    "CASE WHEN a.column_name IS NULL THEN 'missing' WHEN e.column_name IS NULL THEN 'extra' "
    f"ELSE 'ok' END AS status FROM ({_expected_columns_sql()}) e FULL OUTER JOIN ("
    "SELECT table_name, column_name FROM information_schema.columns WHERE table_name IN ("
    + ", ".join(f"'{c.table}'" for c in PER_EMPLOYEE_CONTRACTS)
    + ")) a ON e.table_name = a.table_name AND e.column_name = a.column_name")
