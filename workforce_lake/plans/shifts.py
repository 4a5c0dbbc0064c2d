"""Shifts from clock sheets, including those that end after midnight.

The time log pairs punches by date and so loses night shifts. Here an employee's clock-ins and
clock-outs are put in time order, and a clock-in that is directly followed by a clock-out makes a
shift. Punches are ordered within each employee and date, and only the last punch of a date meets
the first one of the next, so a badge that many people share is spread over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.punches import seconds_between
from workforce_lake.plans.time_log import PUNCHES_SQL, sheet_punches

LONGEST_SHIFT_SECONDS = 24 * 3600


def shift_log(in_sheet: DataFrame, out_sheet: DataFrame) -> DataFrame:
    """One row per shift: ``employee_id``, ``dt_work`` (date of the clock-in), ``ts_in``, ``ts_out`` and
    ``cnt_seconds_worked``.

    A clock-in directly followed by a clock-out less than 24 hours later is a shift; other punches
    are left out, as are rows without an id. Within one second the clock-out comes first.
    Repeated punches count once.
    """
    # False sorts first, so a clock-out precedes a clock-in of the same second.
    punches = (sheet_punches(in_sheet).withColumn("is_in", F.lit(True))
               .unionByName(sheet_punches(out_sheet).withColumn("is_in", F.lit(False)))
               .where(F.col("ts").isNotNull()).withColumn("date", F.to_date("ts"))
               .repartition("employee_id", "date").dropDuplicates(["employee_id", "date", "ts", "is_in"]))
    of_day = Window.partitionBy("employee_id", "date").orderBy("ts", "is_in")
    placed = punches.select("employee_id", "date", "ts", "is_in", F.lead("ts").over(of_day).alias("next_ts"),
                            F.lead("is_in").over(of_day).alias("next_is_in"), F.row_number().over(of_day).alias("nth"))
    within = placed.where(F.col("is_in") & ~F.col("next_is_in")).select("employee_id", F.col("ts").alias("ts_in"), F.col("next_ts").alias("ts_out"))
    # A date's last punch and the next date's first one, where they are a clock-in and a clock-out.
    last_in = F.col("is_in") & F.col("next_ts").isNull()
    first_out = ~F.col("is_in") & (F.col("nth") == 1)
    across = (placed.where(last_in | first_out)
              .groupBy("employee_id", F.when(F.col("is_in"), F.col("date")).otherwise(F.date_sub("date", 1)).alias("date"))
              .agg(F.max(F.when(F.col("is_in"), F.col("ts"))).alias("ts_in"), F.max(F.when(~F.col("is_in"), F.col("ts"))).alias("ts_out"))
              .select("employee_id", "ts_in", "ts_out"))
    seconds = seconds_between("ts_in", "ts_out")
    return (within.unionByName(across).withColumn("cnt_seconds_worked", seconds)
            .where(F.col("cnt_seconds_worked") < LONGEST_SHIFT_SECONDS)
            .select("employee_id", F.to_date("ts_in").alias("dt_work"), "ts_in", "ts_out", "cnt_seconds_worked"))


# The shift log in portable SQL (DuckDB dialect).
SHIFT_LOG_SQL = f"""
SELECT employee_id, CAST(ts AS DATE) AS dt_work, ts AS ts_in, next_ts AS ts_out,
       CAST(date_diff('second', ts, next_ts) AS BIGINT) AS cnt_seconds_worked
FROM (SELECT *, lead(ts) OVER w AS next_ts, lead(side) OVER w AS next_side
      FROM (SELECT DISTINCT employee_id, ts, side FROM ({PUNCHES_SQL}))
      WINDOW w AS (PARTITION BY employee_id ORDER BY ts, side DESC))
WHERE side = 'in' AND next_side = 'out' AND date_diff('second', ts, next_ts) < {LONGEST_SHIFT_SECONDS}
"""
