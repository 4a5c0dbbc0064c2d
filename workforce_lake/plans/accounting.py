"""Where every landing record went in a refresh.

Each record is either kept in silver, merged into a kept one, one-sided (a punch whose day lacks
the other side) or without an employee id. The four counts are taken independently, so a refresh
that loses rows shows as a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import parse_int
from workforce_lake.functions.columns import quoted
from workforce_lake.plans.contracts import PER_EMPLOYEE_CONTRACTS, TIME_LOG, TableContract
from workforce_lake.plans.silver import silver_sql, sql_rule
from workforce_lake.plans.time_log import TIME_LOG_SQL, int_sql, punch_sql, sheet_punches
from workforce_lake.sources.extracts import IN_TIME, OUT_TIME
from workforce_lake.sources.storage import read_parquet, table_path

COUNTS = ("cnt_in", "cnt_no_id", "cnt_one_sided", "cnt_merged")


def _of_employees(bronze: DataFrame, contract: TableContract) -> DataFrame:
    n, known = F.col("n"), F.col("id").isNotNull()
    by_id = bronze.select(parse_int(quoted(contract.columns[0].landing)).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    # Silver keeps one row without an id.
    return by_id.agg(F.sum(n), F.sum(F.when(known, 0).otherwise(n - 1)), F.lit(0), F.sum(F.when(known, n - 1).otherwise(0)))


def _of_sheet(days: DataFrame, side: str, other: str) -> DataFrame:
    n, known, paired = F.col(side), F.col("employee_id").isNotNull(), F.col(other) > 0
    return days.where(n > 0).agg(F.sum(n), F.sum(F.when(known, 0).otherwise(n)), F.sum(F.when(known & ~paired, n).otherwise(0)),
                                 F.sum(F.when(known & paired, n - 1).otherwise(0)))


def refresh_row_accounting(spark: SparkSession, refresh_report: DataFrame, bronze_root: str) -> DataFrame:
    """One row per landing table: ``cnt_in`` records, of which ``cnt_kept``, ``cnt_no_id``,
    ``cnt_one_sided`` and ``cnt_merged``.

    ``refresh_report`` is what ``lakehouse_refresh`` returned, ``bronze_root`` the layer that it wrote.
    Records of the clock sheets are punches, of the other tables rows. Kept are the rows of the
    silver table (0 if it was skipped), for both sheets those of the time log.
    """
    kept = {r.table_name: r.cnt_rows or 0 for r in refresh_report.where("layer = 'silver'").collect()}
    counted = [(c.table, c.table, _of_employees(read_parquet(spark, table_path(bronze_root, c.table)), c)) for c in PER_EMPLOYEE_CONTRACTS]
    sides = [sheet_punches(read_parquet(spark, table_path(bronze_root, t)), with_id_only=False).where("ts IS NOT NULL")
             .select("employee_id", F.to_date("ts").alias("date"), F.lit(t).alias("sheet")) for t in (IN_TIME, OUT_TIME)]
    days = sides[0].unionByName(sides[1]).groupBy("employee_id", "date").agg(*[F.count_if(F.col("sheet") == t).alias(t) for t in (IN_TIME, OUT_TIME)])
    counted += [(IN_TIME, TIME_LOG, _of_sheet(days, IN_TIME, OUT_TIME)), (OUT_TIME, TIME_LOG, _of_sheet(days, OUT_TIME, IN_TIME))]
    parts = [df.toDF(*COUNTS).fillna(0).select(F.lit(t).alias("table_name"), "cnt_in", F.lit(kept[silver]).cast("bigint").alias("cnt_kept"),
                                     *[F.col(c).cast("bigint").alias(c) for c in COUNTS[1:]]) for t, silver, df in counted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _employees_sql(c: TableContract) -> str:
    key = sql_rule("int", c.columns[0].landing)
    return (f"SELECT '{c.table}' AS table_name, count(*)::BIGINT AS cnt_in, (SELECT count(*) FROM ({silver_sql(c)}))::BIGINT AS cnt_kept, "
            f"greatest(count(*) - count({key}) - 1, 0)::BIGINT AS cnt_no_id, 0::BIGINT AS cnt_one_sided, "
            f"(count({key}) - count(DISTINCT {key}))::BIGINT AS cnt_merged FROM {c.table}")


def _punches_sql(sheet: str) -> str:
    return (f"SELECT id, CAST(ts AS DATE) AS day FROM (SELECT {int_sql('raw_id')} AS id, {punch_sql('cell')} AS ts FROM "
            f"(SELECT employee_id AS raw_id, cell FROM (UNPIVOT {sheet} ON COLUMNS(* EXCLUDE (employee_id)) INTO NAME col VALUE cell))) "
            "WHERE ts IS NOT NULL")


def _sheet_sql(sheet: str, other: str) -> str:
    paired = f"(id, day) IN (SELECT id, day FROM ({_punches_sql(other)}) WHERE id IS NOT NULL)"
    return (f"SELECT '{sheet}', count(*), (SELECT count(*) FROM ({TIME_LOG_SQL})), count(*) FILTER (WHERE id IS NULL), "
            f"count(*) FILTER (WHERE id IS NOT NULL AND NOT paired), count(*) FILTER (WHERE id IS NOT NULL AND paired) "
            f"- count(DISTINCT (id, day)) FILTER (WHERE id IS NOT NULL AND paired) "
            f"FROM (SELECT id, day, id IS NOT NULL AND {paired} AS paired FROM ({_punches_sql(sheet)}))")


# The same accounting straight from the landing tables (portable SQL, DuckDB dialect).
REFRESH_ROW_ACCOUNTING_SQL = " UNION ALL ".join(
    [_employees_sql(c) for c in PER_EMPLOYEE_CONTRACTS] + [_sheet_sql(IN_TIME, OUT_TIME), _sheet_sql(OUT_TIME, IN_TIME)])
