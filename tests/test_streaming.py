"""Streaming jobs: files arriving over time, stops and restarts from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from workforce_lake.plans.attendance import daily_attendance
from workforce_lake.plans.gold import fact_attendance
from workforce_lake.plans.time_log import time_log_frame
from workforce_lake.sources.extracts import read_extract
from workforce_lake.sources.storage import read_parquet, table_path
from workforce_lake.streaming.attendance_stream import attendance_stream_daily
from workforce_lake.streaming.bronze_stream import bronze_ingest_stream


def _write_csv(path: str, name: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_bronze_stream_resumes_without_loss_or_repeats(spark, tmp_root):
    landing, bronze, ckpt = (os.path.join(tmp_root, x) for x in ("landing", "bronze", "ckpt"))
    header = "EmployeeID,JobInvolvement,PerformanceRating\n"
    folder = table_path(landing, "manager_survey_data")
    # Invented rows: a repeated row, a padded value and a quoted empty string.
    _write_csv(folder, "part-1.csv", header + "1,3,3\n1,3,3\n")
    _write_csv(folder, "part-2.csv", header + '2, 4 ,""\n')
    first = bronze_ingest_stream(spark, landing, bronze, ckpt, tables=["manager_survey_data"],
                                 max_files_per_trigger=1)
    assert first.first().cnt_rows == 3
    _write_csv(folder, "part-3.csv", header + "3,,4\n")
    again = bronze_ingest_stream(spark, landing, bronze, ckpt, tables=["manager_survey_data"],
                                 max_files_per_trigger=1)
    assert again.first().cnt_rows == 4
    rows = read_parquet(spark, table_path(bronze, "manager_survey_data")).collect()
    assert sorted((r.EmployeeID, r.JobInvolvement, r.PerformanceRating) for r in rows) == [
        ("1", "3", "3"), ("1", "3", "3"), ("2", " 4 ", ""), ("3", None, "4")]
    assert {r.sys_source for r in rows} == {folder}


def test_attendance_stream_equals_batch(spark, tmp_root, small_dir):
    ins = read_extract(spark, small_dir, "in_time")
    outs = read_extract(spark, small_dir, "out_time")
    in_dir, out_dir, work = (os.path.join(tmp_root, x) for x in ("in", "out", "work"))

    def part(df, seed, n=4):
        return df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:2], F.lit(seed)), F.lit(n)))

    pin, pout = part(ins, 1), part(outs, 2)
    for lo, hi in ((0, 2), (2, 4)):
        for df, folder in ((pin, in_dir), (pout, out_dir)):
            (df.where((F.col("_p") >= lo) & (F.col("_p") < hi)).repartition(2, "_p").drop("_p")
             .write.mode("append").parquet(folder))
        got = attendance_stream_daily(spark, in_dir, out_dir, work, ins.schema,
                                      max_files_per_trigger=1)
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))
    expected = daily_attendance(fact_attendance(time_log_frame(ins, outs)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_compaction_keeps_the_current_state(spark, tmp_root):
    from workforce_lake.streaming.attendance_stream import compact_changes, current_punch_days
    import datetime as dt
    work = os.path.join(tmp_root, "work")
    log = table_path(work, "changes")
    ts = dt.datetime(2025, 1, 2, 9, 0)

    def write_batch(batch_id, rows):
        spark.createDataFrame(rows, "employee_id int, date date, ts_in timestamp_ntz, "
                                    "ts_out timestamp_ntz") \
            .withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(log)

    day = dt.date(2025, 1, 2)
    write_batch(0, [(1, day, ts, None)])
    write_batch(1, [(1, day, ts, ts + dt.timedelta(hours=8)), (2, day, None, ts)])
    assert compact_changes(spark, work) == 1
    write_batch(2, [(2, day, ts - dt.timedelta(hours=1), ts)])
    got = {r.employee_id: (r.ts_in, r.ts_out) for r in current_punch_days(spark, work).collect()}
    assert got == {1: (ts, ts + dt.timedelta(hours=8)), 2: (ts - dt.timedelta(hours=1), ts)}
    assert compact_changes(spark, work, min_batches=2) == 1
    assert compact_changes(spark, work) == 2
    again = {r.employee_id: (r.ts_in, r.ts_out)
             for r in current_punch_days(spark, work).collect()}
    assert again == got
