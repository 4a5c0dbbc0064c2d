"""Clock sheets to the silver time log.

A clock sheet has one row per badge and one column per day. Each cell is parsed on its own;
a punch's date comes from the cell, never from the header. Both sheets are melted, tagged by
side and unioned, and a single aggregate on ``(employee_id, date)`` takes the earliest
clock-in and the latest clock-out. That is one shuffle for the whole time log, with map-side
partial aggregation, so the agency pool badge (many rows per day) never piles up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import INTEGER_PATTERN, parse_int
from workforce_lake.functions.columns import quoted
from workforce_lake.functions.punches import PUNCH_PATTERN, parse_punch, seconds_between, time_of_day
from workforce_lake.operators.columns import audit_columns
from workforce_lake.operators.reshape import melt_wide, value_columns
from workforce_lake.plans.contracts import TIME_LOG
from workforce_lake.sources.storage import is_empty, read_parquet, refresh_registered, table_path, write_parquet

IN_SIDE = "in"
OUT_SIDE = "out"
# A punch is 19 characters (yyyy-MM-dd HH:mm:ss) plus any surrounding spaces.
MIN_PUNCH_LENGTH = 19


def sheet_punches(sheet: DataFrame, with_id_only: bool = True) -> DataFrame:
    """``(employee_id, ts)`` for the cells that may be punches; rows with a NULL id drop unless
    ``with_id_only`` is off.

    The first column is the id whatever its name; ``sys_*`` columns are not punches. A cheap
    length test drops NA, blank and NULL cells before parsing; ``ts`` is NULL for the few
    remaining cells that are not real punches. Callers aggregate with ``min``/``max``, which
    skip those NULLs, so each cell is parsed exactly once.
    """
    key = parse_int(quoted(sheet.columns[0])).alias("employee_id")
    melted = melt_wide(sheet, key, value_columns(sheet), value_name="cell")
    candidates = melted.where(F.length("cell") >= MIN_PUNCH_LENGTH)
    if with_id_only:
        candidates = candidates.where(F.col("employee_id").isNotNull())
    return candidates.select("employee_id", parse_punch("cell").alias("ts"))


def side_partials(sheet: DataFrame, side: str) -> DataFrame:
    """Punches of one sheet shaped as ``(employee_id, date, ts_in, ts_out)`` with the other
    side NULL, ready to be unioned and aggregated by ``merge_punch_days``."""
    p = sheet_punches(sheet)
    none = F.lit(None).cast("timestamp_ntz")
    ts_in, ts_out = (F.col("ts"), none) if side == IN_SIDE else (none, F.col("ts"))
    return p.select("employee_id", F.to_date("ts").alias("date"),
                    ts_in.alias("ts_in"), ts_out.alias("ts_out"))


def merge_punch_days(partials: DataFrame) -> DataFrame:
    """Combine partial rows per ``(employee_id, date)``: earliest in, latest out. Cells that
    were not punches carry no date and are dropped after the aggregate."""
    merged = partials.groupBy("employee_id", "date").agg(
        F.min("ts_in").alias("ts_in"), F.max("ts_out").alias("ts_out"))
    return merged.where(F.col("date").isNotNull())


def punch_days(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """One row per employee and date with any punch: earliest in, latest out (either NULL)."""
    return merge_punch_days(
        side_partials(in_sheet, IN_SIDE).unionByName(side_partials(out_sheet, OUT_SIDE)))


def paired_days(days: DataFrame) -> DataFrame:
    """Silver time-log columns for the days that have both sides."""
    return (days.where(F.col("ts_in").isNotNull() & F.col("ts_out").isNotNull())
            .select("employee_id", "date",
                    time_of_day("ts_in").alias("time_in"), time_of_day("ts_out").alias("time_out"),
                    "ts_in", "ts_out"))


def time_log_frame(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """Silver time log without audit columns: one row per employee and day with both a
    clock-in and a clock-out."""
    return paired_days(punch_days(in_sheet, out_sheet))


def one_sided_days(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """Employee days with punches on one side only; they never reach the time log."""
    d = punch_days(in_sheet, out_sheet)
    return (d.where(F.col("ts_in").isNull() != F.col("ts_out").isNull())
            .select("employee_id", "date",
                    F.when(F.col("ts_out").isNull(), F.lit("out")).otherwise(F.lit("in"))
                    .alias("side_missing"),
                    F.coalesce("ts_in", "ts_out").alias("ts_present")))


def negative_shift_days(time_log: DataFrame) -> DataFrame:
    """Time-log days whose last clock-out is before the first clock-in."""
    return (time_log.where(F.col("ts_out") < F.col("ts_in"))
            .select("employee_id", "date", "ts_in", "ts_out",
                    seconds_between("ts_out", "ts_in").alias("cnt_seconds_short")))


def run_time_log_job(spark: SparkSession, bronze_root: str, silver_root: str,
                     loaded_at: dt.datetime | None = None) -> int | None:
    """Rebuild ``<silver_root>/time_log`` from the two bronze sheets.

    Returns the rows written, or None when either sheet is empty and the old table was kept.
    """
    in_path = table_path(bronze_root, "in_time")
    out_path = table_path(bronze_root, "out_time")
    target = table_path(silver_root, TIME_LOG)
    if target.rstrip("/") in (in_path.rstrip("/"), out_path.rstrip("/")):
        raise ValueError("time-log job would overwrite its own input")
    in_sheet = read_parquet(spark, in_path)
    out_sheet = read_parquet(spark, out_path)
    if is_empty(in_sheet) or is_empty(out_sheet):
        return None
    out = audit_columns(time_log_frame(in_sheet, out_sheet), f"{in_path},{out_path}", loaded_at)
    write_parquet(out, target)
    refresh_registered(spark, TIME_LOG)
    return read_parquet(spark, target).count()


# --- The punch days in portable SQL (DuckDB dialect), used to test the plans above. ---

def _sheet_cells_sql(table: str, side: str) -> str:
    return (f"SELECT '{side}' AS side, employee_id AS raw_id, cell FROM "
            f"(UNPIVOT {table} ON COLUMNS(* EXCLUDE (employee_id)) INTO NAME col VALUE cell)")


def punch_sql(cell: str) -> str:
    """SQL for the punch in a sheet cell, NULL when it is not one."""
    return (f"CASE WHEN regexp_full_match(trim({cell}, ' '), '{PUNCH_PATTERN.strip('^$')}') "
            f"THEN TRY_CAST(trim({cell}, ' ') AS TIMESTAMP) END")


def int_sql(col: str) -> str:
    """SQL for the integer rule applied to ``col``."""
    return f"TRY_CAST(regexp_extract(trim({col}, ' '), '{INTEGER_PATTERN}', 1) AS INTEGER)"


def sheet_cells_sql(table: str) -> str:
    """Every cell of a clock sheet with its column name, NULL cells included."""
    return (f"SELECT employee_id AS raw_id, col, cell FROM {table} UNPIVOT INCLUDE NULLS "
            "(cell FOR col IN (COLUMNS(* EXCLUDE (employee_id))))")


def column_date_sql(col: str) -> str:
    """SQL for the date a ``day_yyyy_MM_dd`` column name stands for (NULL otherwise)."""
    return (f"CASE WHEN regexp_full_match({col}, 'day_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}') "
            f"THEN CAST(try_strptime(substr({col}, 5), '%Y_%m_%d') AS DATE) END")


# Every punch of both sheets with its side; rows without an id and other cells are left out.
PUNCHES_SQL = f"""
SELECT * FROM (
  SELECT side,
         TRY_CAST(regexp_extract(trim(raw_id, ' '), '{INTEGER_PATTERN}', 1) AS INTEGER) AS employee_id,
         CASE WHEN regexp_full_match(trim(cell, ' '), '{PUNCH_PATTERN.strip("^$")}')
              THEN TRY_CAST(trim(cell, ' ') AS TIMESTAMP) END AS ts
  FROM ({_sheet_cells_sql("in_time", "in")} UNION ALL {_sheet_cells_sql("out_time", "out")})
) WHERE employee_id IS NOT NULL AND ts IS NOT NULL
"""

# Per employee and date: earliest clock-in and latest clock-out (either may be NULL).
PUNCH_DAYS_SQL = f"""
SELECT employee_id, CAST(ts AS DATE) AS date,
       min(ts) FILTER (WHERE side = 'in') AS ts_in,
       max(ts) FILTER (WHERE side = 'out') AS ts_out
FROM ({PUNCHES_SQL}) GROUP BY 1, 2
"""

# The silver time log without audit columns.
TIME_LOG_SQL = f"""
SELECT employee_id, date, strftime(ts_in, '%H:%M:%S') AS time_in,
       strftime(ts_out, '%H:%M:%S') AS time_out, ts_in, ts_out
FROM ({PUNCH_DAYS_SQL}) WHERE ts_in IS NOT NULL AND ts_out IS NOT NULL
"""

# Days with punches on one side only.
ONE_SIDED_PUNCH_DAYS_SQL = f"""
SELECT employee_id, date, CASE WHEN ts_out IS NULL THEN 'out' ELSE 'in' END AS side_missing,
       coalesce(ts_in, ts_out) AS ts_present
FROM ({PUNCH_DAYS_SQL}) WHERE (ts_in IS NULL) <> (ts_out IS NULL)
"""

# Time-log days whose last clock-out precedes the first clock-in.
NEGATIVE_SHIFT_DAYS_SQL = f"""
SELECT employee_id, date, ts_in, ts_out,
       CAST(date_diff('second', ts_out, ts_in) AS BIGINT) AS cnt_seconds_short
FROM ({TIME_LOG_SQL}) WHERE ts_out < ts_in
"""
