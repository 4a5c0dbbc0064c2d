"""Cleaning rules, punch parsing and bands on hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workforce_lake.functions import (
    age_band,
    cell_kind,
    column_date,
    fill_placeholder,
    gold_label,
    keep_if_in_domain,
    parse_bool,
    parse_int,
    parse_punch,
    standardize_case,
    tenure_band,
    time_of_day,
)
from workforce_lake.functions.bands import overtime_band
from workforce_lake.functions.cleansing import BUSINESS_TRAVEL_LABELS, MARITAL_STATUSES, recode


def _apply(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    good = [" 3 ", "+3", "3.0", "3.7", "3.", "007", "-0"]
    assert _apply(spark, good, parse_int) == [3, 3, 3, 3, 3, 7, 0]
    bad = ["NA", "", ".5", "1e2", "2147483648", "12,500", "#N/A", "\t3", None]
    assert _apply(spark, bad, parse_int) == [None] * len(bad)
    assert _apply(spark, ["-2147483648", "2147483647"], parse_int) == [-2147483648, 2147483647]


def test_parse_bool(spark):
    assert _apply(spark, ["Yes", " y ", "1", "YES"], parse_bool) == [True] * 4
    assert _apply(spark, ["NO ", "n", "0"], parse_bool) == [False] * 3
    assert _apply(spark, ["true", "maybe", "", "\tYes", None], parse_bool) == [None] * 5


def test_recode_travel(spark):
    def f(c):
        return recode(c, BUSINESS_TRAVEL_LABELS)
    assert _apply(spark, [" TRAVEL_RARELY", "Travel_Frequently", "Non-Travel"], f) == [
        "Travel Rarely", "Travel Frequently", "Non Travel"]
    assert _apply(spark, ["Non_Travel", "Travel Rarely", "sometimes", None], f) == [None] * 4


def test_marital_domain_keeps_original_text(spark):
    def f(c):
        return keep_if_in_domain(c, MARITAL_STATUSES)
    assert _apply(spark, ["Married", " single ", "MARRIED"], f) == ["Married", " single ", "MARRIED"]
    assert _apply(spark, ["Widowed", "", "Separated", None], f) == [None] * 4


def test_placeholders_become_unknown(spark):
    values = [None, "", "  ", "NA", " n/a ", "Null", "\t", "Sales", " sales "]
    assert _apply(spark, values, fill_placeholder) == [
        "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "\t", "Sales", " sales "]


def test_standardize_case_title(spark):
    values = ["life  sciences", "LIFE SCIENCES", "HR Manager", " single ", "INGENIERÍA",
              "a\tb", "Human\xa0Resources", None]
    out = _apply(spark, values, lambda c: standardize_case(c, "title"))
    assert out == ["Life Sciences", "Life Sciences", "Hr Manager", "Single", "Ingeniería",
                   "A\tb", "Human\xa0resources", None]
    # Applying it twice changes nothing.
    assert _apply(spark, [v for v in out if v is not None],
                  lambda c: standardize_case(standardize_case(c))) == [v for v in out if v]


def test_gold_label_never_null(spark):
    out = _apply(spark, [None, "na", " research ", "RESEARCH"], gold_label)
    assert out == ["Unknown", "Unknown", "Research", "Research"]


def test_parse_punch_and_time(spark):
    values = ["2024-01-02 09:43:45", " 2025-01-02 08:00:00 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_punch("v").alias("ts")).select(
        F.to_date("ts").alias("d"), time_of_day("ts").alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [(dt.date(2024, 1, 2), "09:43:45"),
                                          (dt.date(2025, 1, 2), "08:00:00")]
    bad = ["NA", "2024-02-30 09:00:00", "2025-01-02 25:61:00", "02/01/2025 09:00", "2025",
           "2025-01-02T09:00:00", "", None]
    assert _apply(spark, bad, parse_punch) == [None] * len(bad)


def test_cell_kind(spark):
    values = ["2025-01-02 09:00:00", " na ", "NA", None, "", "   ", "25:61:00", "\tNA"]
    assert _apply(spark, values, cell_kind) == [
        "punch", "na", "na", "blank", "blank", "blank", "broken", "broken"]


def test_column_date():
    assert column_date("day_2025_01_02") == dt.date(2025, 1, 2)
    assert column_date("day_2025_02_30") is None
    assert column_date("employee_id") is None


@pytest.mark.parametrize("age,band", [(None, "Unknown"), (-1, "Unknown"), (0, "<25"), (17, "<25"),
                                      (24, "<25"), (25, "25-34"), (34, "25-34"), (35, "35-44"),
                                      (45, "45-54"), (54, "45-54"), (55, "55+"), (90, "55+")])
def test_age_band(spark, age, band):
    assert _apply(spark, [age], age_band, "v int") == [band]


def test_tenure_band(spark):
    values = [None, -3, 0, 2, 3, 5, 6, 10, 11, 40]
    assert _apply(spark, values, tenure_band, "v int") == [
        "Unknown", "Unknown", "0-2", "0-2", "3-5", "3-5", "6-10", "6-10", "11+", "11+"]


def test_overtime_band(spark):
    df = spark.createDataFrame(
        [(None, 8), (30000.0, None), (28000.0, 8), (28800.0, 8), (32399.0, 8), (32400.0, 8),
         (36000.0, 8)], "a double, h int")
    out = [r[0] for r in df.select(overtime_band("a", "h")).collect()]
    assert out == ["no attendance", "unknown", "<0h", "0-1h", "0-1h", "1-2h", "2h+"]
