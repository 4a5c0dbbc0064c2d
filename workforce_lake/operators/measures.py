"""Turnover measures shared by every attrition report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.bands import share_pct

ATTRITION_FLAG = "is_attrited_last_year"
TURNOVER_COLUMNS = ("cnt_headcount", "cnt_attrited", "cnt_flagged", "pct_turnover")


def turnover_aggregates(flag: str = ATTRITION_FLAG) -> list[Column]:
    """Headcount, leavers (flag true) and employees with a known flag."""
    f = F.col(flag)
    return [F.count(F.lit(1)).alias("cnt_headcount"),
            F.count_if(f).alias("cnt_attrited"),
            F.count(f).alias("cnt_flagged")]


def with_turnover_pct(df: DataFrame) -> DataFrame:
    """``pct_turnover = 100 * cnt_attrited / cnt_flagged``; NULL when nobody is flagged."""
    return df.withColumn("pct_turnover", share_pct("cnt_attrited", "cnt_flagged"))


def turnover_by(df: DataFrame, *by: str | Column) -> DataFrame:
    """One row per value of ``by`` with the four turnover columns."""
    return with_turnover_pct(df.groupBy(*by).agg(*turnover_aggregates()))
