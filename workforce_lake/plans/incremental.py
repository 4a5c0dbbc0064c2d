"""Incremental time log: merge clock-sheet batches into a stored table.

The store keeps, per employee and date, the earliest clock-in and the latest clock-out seen so
far, including days that have only one side yet, so a later batch can complete a pair or move
a time. Merging is a min and a max, so batches may arrive in any order, the result equals a
full rebuild, and applying the same batch twice changes nothing.

Both stored tables, ``state`` and ``time_log``, are Parquet partitioned by ``dt_week``. A
batch is first reduced to one row per employee and date (kept in memory for two passes),
then only the weeks it touches are read back (partition pruning), merged, staged under the
shared checkpoint folder and written over exactly those week partitions (dynamic partition
overwrite). A month of punches also has night shifts that end in the next month and late
corrections of the one before; with weeks these rewrite a few days, not two more months. A merge
that stops part-way is repaired by applying the same batch again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.plans.time_log import (
    IN_SIDE,
    OUT_SIDE,
    merge_punch_days,
    paired_days,
    side_partials,
)
from workforce_lake.sources.storage import (
    delete_path,
    list_dirs,
    path_exists,
    read_parquet,
    shared_work_dir,
    table_path,
)

STATE_COLUMNS = ("employee_id", "date", "ts_in", "ts_out")
# Whether a later batch moved a time of a day that was complete.
CORRECTED = "is_corrected"
MONTH = "dt_month"
WEEK = "dt_week"
STATE_DDL = f"employee_id int, date date, ts_in timestamp_ntz, ts_out timestamp_ntz, {CORRECTED} boolean, {WEEK} date"


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored days and those of a batch as one row per employee and date, with ``is_corrected``."""
    both = (stored.withColumn("stored", F.struct("ts_in", "ts_out"))
            .unionByName(batch.select(*STATE_COLUMNS), allowMissingColumns=True))
    merged = both.groupBy("employee_id", "date").agg(
        F.min("ts_in").alias("ts_in"), F.max("ts_out").alias("ts_out"),
        F.coalesce(F.bool_or(CORRECTED), F.lit(False)).alias(CORRECTED), F.max("stored").alias("stored"))
    was_complete = F.col("stored.ts_in").isNotNull() & F.col("stored.ts_out").isNotNull()
    moved = (F.col("stored.ts_in") != F.col("ts_in")) | (F.col("stored.ts_out") != F.col("ts_out"))
    return merged.withColumn(CORRECTED, F.col(CORRECTED) | F.coalesce(was_complete & moved, F.lit(False))).drop("stored")


def _overwrite_weeks(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(WEEK).parquet(path))


class TimeLogStore:
    """A stored time log at ``root`` that accepts sheet batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_path = table_path(self.root, "state")
        self.time_log_path = table_path(self.root, "time_log")

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.state_path):
            return self.spark.createDataFrame([], STATE_DDL)
        if any(n.startswith(f"{MONTH}=") for n in list_dirs(self.spark, self.state_path)):
            raise ValueError(f"{self.root} is stored by month; apply its batches to a new store")
        return self.spark.read.schema(STATE_DDL).parquet(self.state_path)

    def state(self) -> DataFrame:
        """Per employee and date: earliest in and latest out seen so far (either may be NULL)."""
        return self._stored().select(*STATE_COLUMNS)

    def corrections(self) -> DataFrame:
        """Per employee and month, the days whose clock-in or clock-out a batch moved after an
        earlier batch had completed them. Later batches that complete a day, repeat its punches or
        bring punches between its times are no corrections."""
        return (self._stored().where(F.col(CORRECTED)).groupBy("employee_id", F.trunc("date", "month").alias(MONTH))
                .agg(F.count(F.lit(1)).alias("cnt_days_changed")))

    def apply(self, in_batch: DataFrame, out_batch: DataFrame) -> list:
        """Merge one batch of both sheets (the id column and any subset of day columns).

        Returns the months that the batch has punches of.
        """
        batch = merge_punch_days(side_partials(in_batch, IN_SIDE)
                                 .unionByName(side_partials(out_batch, OUT_SIDE)))
        # Kept for the two passes below (weeks, then merge); a lost block is recomputed.
        batch = batch.withColumn(WEEK, F.trunc("date", "week")).persist(
            StorageLevel.MEMORY_AND_DISK)
        # One row per calendar week and month the batch touches: a handful of values.
        touched = batch.select(WEEK, F.trunc("date", "month").alias(MONTH)).distinct().collect()
        if touched:
            weeks = sorted({r[WEEK] for r in touched})
            merged = merge_batch(self._stored().where(F.col(WEEK).isin(weeks)).drop(WEEK), batch).withColumn(
                WEEK, F.trunc("date", "week"))
            staged_state = shared_work_dir(self.spark, "time-log-merge")
            # In the order of employees, and with zstd, the tables take less space.
            (merged.sortWithinPartitions(WEEK, "employee_id").write.option("compression", "zstd")
             .partitionBy(WEEK).parquet(staged_state))
            merged = read_parquet(self.spark, staged_state)
            _overwrite_weeks(merged.select(*STATE_COLUMNS, CORRECTED, WEEK), self.state_path)
            _overwrite_weeks(paired_days(merged).withColumn(WEEK, F.trunc("date", "week")),
                             self.time_log_path)
            delete_path(self.spark, staged_state)
        batch.unpersist()
        return sorted({r[MONTH] for r in touched})

    def time_log(self) -> DataFrame:
        """The stored time log: days with both sides, silver columns without audit."""
        if not path_exists(self.spark, self.time_log_path):
            return paired_days(self.state())
        return read_parquet(self.spark, self.time_log_path).select(
            "employee_id", "date", "time_in", "time_out", "ts_in", "ts_out")
