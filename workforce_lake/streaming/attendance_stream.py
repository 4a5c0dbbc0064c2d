"""Daily attendance kept current while clock-sheet rows stream in.

Sheet rows arrive as files in two folders (clock-ins, clock-outs), in any order and split
across any number of batches. One streaming query melts both streams and tags each punch with
its side. Each micro-batch writes the earliest clock-in and latest clock-out that it holds per
employee and date to a partition of its own in a change log, replacing that partition if the
batch is replayed after a restart, so the log is exactly-once. The stream keeps no state: the
earliest and latest over everything seen are those over the log's rows, however late a punch
arrives. ``compact_changes`` folds the log into snapshots, so a read touches one compact table
plus the partitions written since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from workforce_lake.plans.attendance import daily_attendance
from workforce_lake.plans.gold import fact_attendance
from workforce_lake.plans.time_log import IN_SIDE, OUT_SIDE, merge_punch_days, paired_days, side_partials
from workforce_lake.sources.storage import (
    list_dirs,
    modified_at,
    move_path,
    path_exists,
    read_parquet,
    table_path,
    write_parquet,
)


def _write_changes(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (merge_punch_days(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(log_path))
    return write


def start_attendance_stream(spark: SparkSession, in_folder: str, out_folder: str,
                            work_root: str, schema: StructType,
                            max_files_per_trigger: int | None = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream; its progress and change log live under ``work_root``."""
    def read(folder: str) -> DataFrame:
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(folder)

    partials = (side_partials(read(in_folder), IN_SIDE)
                .unionByName(side_partials(read(out_folder), OUT_SIDE)))
    writer = (partials.writeStream.outputMode("append")
              .option("checkpointLocation", table_path(work_root, "checkpoint"))
              .foreachBatch(_write_changes(table_path(work_root, "changes")))
              .queryName("attendance_changes"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


STATE_DDL = "employee_id int, date date, ts_in timestamp_ntz, ts_out timestamp_ntz"


def _latest_snapshot(spark: SparkSession, work_root: str) -> tuple[int, str | None]:
    """``(last batch id folded in, path)`` of the newest complete snapshot, or ``(-1, None)``."""
    root = table_path(work_root, "snapshots")
    done = [int(n[5:]) for n in list_dirs(spark, root)
            if n.startswith("upto=") and n[5:].isdigit()
            and path_exists(spark, table_path(table_path(root, n), "_SUCCESS"))]
    if not done:
        return -1, None
    upto = max(done)
    return upto, table_path(root, f"upto={upto}")


def _changes_after(spark: SparkSession, work_root: str, upto: int) -> DataFrame | None:
    log = table_path(work_root, "changes")
    if not path_exists(spark, log):
        return None
    return read_parquet(spark, log).where(F.col("batch_id") > upto)


def current_punch_days(spark: SparkSession, work_root: str) -> DataFrame:
    """Latest known earliest-in / latest-out per employee and date: the newest snapshot plus
    the change-log partitions written after it (older partitions are pruned)."""
    upto, snapshot = _latest_snapshot(spark, work_root)
    parts = [read_parquet(spark, snapshot)] if snapshot else []
    changes = _changes_after(spark, work_root, upto)
    if changes is not None:
        parts.append(changes.drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], STATE_DDL)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return merge_punch_days(out)


def compact_changes(spark: SparkSession, work_root: str, min_batches: int = 1) -> int:
    """Fold the change-log partitions written since the last snapshot into a new snapshot
    ``snapshots/upto=<batch id>``, so later reads touch one compact table plus the newest
    partitions. Safe while the stream runs: only batch ids already in the log are folded,
    and a snapshot counts only once its ``_SUCCESS`` marker exists. With fewer than
    ``min_batches`` new batch ids the snapshot stays as it is. Returns the last batch id folded
    in (-1 when there is nothing yet)."""
    upto, snapshot = _latest_snapshot(spark, work_root)
    changes = _changes_after(spark, work_root, upto)
    if changes is None:
        return upto
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - upto < min_batches:
        return upto
    merged = changes.where(F.col("batch_id") <= newest).drop("batch_id")
    if snapshot:
        merged = read_parquet(spark, snapshot).unionByName(merged)
    target = table_path(table_path(work_root, "snapshots"), f"upto={newest}")
    write_parquet(merge_punch_days(merged), target)
    return newest


def archive_replaced(spark: SparkSession, work_root: str, archive_root: str, today: dt.date, days: int = 7) -> list[str]:
    """Move snapshots that a newer one replaced, and change-log partitions that the newest snapshot holds,
    to ``archive_root`` if they were written ``days`` or more days ago; returns their names.

    The newest snapshot, the newest partition and all younger states stay, so the stream can repeat its last
    batch and queries on the current state go on.
    """
    upto, _ = _latest_snapshot(spark, work_root)
    moved = []
    for folder, prefix in (("snapshots", "upto="), ("changes", "batch_id=")):
        root = table_path(work_root, folder)
        numbers = sorted(int(n[len(prefix):]) for n in list_dirs(spark, root) if n.startswith(prefix) and n[len(prefix):].isdigit())
        for n in numbers[:-1]:
            name = f"{folder}/{prefix}{n}"
            replaced = n < upto if folder == "snapshots" else n <= upto
            if replaced and (today - modified_at(spark, table_path(work_root, name)).date()).days >= days:
                move_path(spark, table_path(work_root, name), table_path(archive_root, name))
                moved.append(name)
    return moved


def current_daily_attendance(spark: SparkSession, work_root: str) -> DataFrame:
    """``daily_attendance`` over the pairs seen so far."""
    return daily_attendance(fact_attendance(paired_days(current_punch_days(spark, work_root))))


def attendance_stream_daily(spark: SparkSession, in_folder: str, out_folder: str,
                            work_root: str, schema: StructType | None = None,
                            max_files_per_trigger: int | None = 1,
                            compact_after: int = 50) -> DataFrame:
    """Process every sheet file that has arrived (resuming from the checkpoint) and return the
    current daily attendance. The full history is rewritten once in ``compact_after`` batches."""
    schema = schema or read_parquet(spark, in_folder).schema
    q = start_attendance_stream(spark, in_folder, out_folder, work_root, schema,
                                max_files_per_trigger, available_now=True)
    q.awaitTermination()
    compact_changes(spark, work_root, compact_after)
    return current_daily_attendance(spark, work_root)
