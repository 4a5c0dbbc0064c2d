"""Landing extracts kept as Parquet: one ``<root>/<table>.parquet`` per HR table.

These hold the same all-string rows as the landing CSV files (and as bronze, without audit
columns), so every report can run straight from them without a lake refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five landing tables of the HR system.
GENERAL_DATA = "general_data"
EMPLOYEE_SURVEY = "employee_survey_data"
MANAGER_SURVEY = "manager_survey_data"
IN_TIME = "in_time"
OUT_TIME = "out_time"
LANDING_TABLES = (GENERAL_DATA, EMPLOYEE_SURVEY, MANAGER_SURVEY, IN_TIME, OUT_TIME)


def extract_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One landing extract as an all-string DataFrame."""
    return spark.read.parquet(extract_path(root, table))
