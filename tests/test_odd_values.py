"""Values at the edge of what extracts may hold."""

from __future__ import annotations

from workforce_lake.functions.bands import overtime_band
from workforce_lake.functions.cleansing import parse_int
from workforce_lake.functions.punches import parse_punch
from workforce_lake.operators.reshape import melt_wide
from workforce_lake.plans.attendance import absence_rate_by_department
from workforce_lake.sources.storage import read_csv_raw, refresh_registered


def test_quoted_csv_cells_arrive_unchanged(spark, tmp_path):
    # Cells made up to need quoting.
    (tmp_path / "part-0.csv").write_text('a,b,c\n"say ""hi"", now","two\nlines","back\\slash"\n"",,x\n')
    rows = read_csv_raw(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [('say "hi", now', "two\nlines", "back\\slash"), ("", None, "x")]


def test_a_line_break_or_year_zero_is_no_value(spark):
    df = spark.createDataFrame([("7\n", "2024-01-02 03:04:05\n"), ("7", "0000-01-02 03:04:05")], "n string, t string")
    assert [tuple(r) for r in df.select(parse_int("n"), parse_punch("t")).collect()] == [(None, None), (7, None)]


def test_very_large_standard_hours(spark):
    df = spark.createDataFrame([(1.0, 800_000)], "avg double, hours int")
    assert df.select(overtime_band("avg", "hours")).first()[0] == "<0h"


def test_wide_melt_keeps_every_cell(spark):
    df = spark.createDataFrame([tuple(range(101))], ", ".join(f"c{i} int" for i in range(101)))
    assert sorted(r.value for r in melt_wide(df, "c0").collect()) == list(range(1, 101))


def test_department_absent_for_a_month_shows_in_full(spark):
    staff = spark.createDataFrame([(1, "Sales"), (2, "Legal")], "employee_id int, cat_department string")
    sheet = spark.createDataFrame([("1", "2025-01-02 09:00:00", "2025-02-03 09:00:00"), ("2", "NA", "2025-02-03 08:00:00")],
                                  "employee_id string, day_2025_01_02 string, day_2025_02_03 string")
    attended = spark.sql("SELECT * FROM VALUES (1, DATE'2025-01-02'), (1, DATE'2025-02-03'), (2, DATE'2025-02-03') "
                         "AS t(fk_employee, dt_work)")
    got = {(r.cat_department, r.dt_month.month): (r.cnt_days_present, r.pct_absent)
           for r in absence_rate_by_department(staff, attended, sheet).collect()}
    assert got == {("Sales", 1): (1, 0.0), ("Sales", 2): (1, 0.0), ("Legal", 1): (0, 100.0), ("Legal", 2): (1, 0.0)}


def test_registered_table_sees_new_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    spark.catalog.createTable("ext_refreshed", path=path, source="parquet")
    assert spark.table("ext_refreshed").count() == 3
    spark.range(5).write.mode("overwrite").parquet(path)
    refresh_registered(spark, "refreshed")
    assert spark.table("ext_refreshed").count() == 5
    spark.sql("DROP TABLE ext_refreshed")
