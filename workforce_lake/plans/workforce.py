"""One place that wires raw HR tables to every derived frame.

``Workforce`` holds the five raw (all-string) tables, from landing extracts or bronze, and
builds silver, gold and attendance frames lazily. Nothing is cached or collected: each report
is one Catalyst plan from the raw scans, so column pruning and filter push-down reach the
Parquet readers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from workforce_lake.plans import gold
from workforce_lake.operators.columns import drop_audit_columns
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY, GENERAL_DATA, MANAGER_SURVEY, TIME_LOG
from workforce_lake.plans.silver import silver_frame
from workforce_lake.plans.time_log import punch_days, paired_days
from workforce_lake.sources.extracts import (
    EMPLOYEE_SURVEY as EMPLOYEE_SURVEY_TABLE,
    GENERAL_DATA as GENERAL_DATA_TABLE,
    LANDING_TABLES,
    MANAGER_SURVEY as MANAGER_SURVEY_TABLE,
    read_extract,
)
from workforce_lake.sources.storage import read_parquet, table_path


@dataclass
class Workforce:
    general_raw: DataFrame | None
    employee_survey_raw: DataFrame | None
    manager_survey_raw: DataFrame | None
    in_sheet: DataFrame | None
    out_sheet: DataFrame | None

    @classmethod
    def from_extracts(cls, spark: SparkSession, root: str) -> "Workforce":
        """Raw tables from a folder of Parquet landing extracts."""
        return cls(*(read_extract(spark, root, t) for t in LANDING_TABLES))

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_root: str) -> "Workforce":
        """Frames built on stored silver tables instead of raw ones (audit columns dropped)."""
        w = cls(None, None, None, None, None)
        for attr, table in (("general", GENERAL_DATA_TABLE),
                            ("employee_survey", EMPLOYEE_SURVEY_TABLE),
                            ("manager_survey", MANAGER_SURVEY_TABLE),
                            ("time_log", TIME_LOG)):
            # cached_property reads the instance dict first, so this pins the silver frame.
            w.__dict__[attr] = drop_audit_columns(read_parquet(spark, table_path(silver_root, table)))
        return w

    @classmethod
    def from_lake(cls, spark: SparkSession, bronze_root: str, silver_root: str) -> "Workforce":
        """Everything from the stored lake: the cleaned tables and the time log from silver, and
        from bronze the raw values that the sheet and data-quality reports look at."""
        w = cls.from_silver(spark, silver_root)
        w.general_raw, w.employee_survey_raw, w.manager_survey_raw, w.in_sheet, w.out_sheet = (
            drop_audit_columns(read_parquet(spark, table_path(bronze_root, t))) for t in LANDING_TABLES)
        return w

    # silver
    @cached_property
    def general(self) -> DataFrame:
        return silver_frame(self.general_raw, GENERAL_DATA)

    @cached_property
    def employee_survey(self) -> DataFrame:
        return silver_frame(self.employee_survey_raw, EMPLOYEE_SURVEY)

    @cached_property
    def manager_survey(self) -> DataFrame:
        return silver_frame(self.manager_survey_raw, MANAGER_SURVEY)

    @cached_property
    def punch_days(self) -> DataFrame:
        return punch_days(self.in_sheet, self.out_sheet)

    @cached_property
    def time_log(self) -> DataFrame:
        return paired_days(self.punch_days)

    # gold
    @cached_property
    def staff(self) -> DataFrame:
        """Employees with a non-NULL id, gold labels and bands."""
        return gold.employees(self.general)

    @cached_property
    def profile(self) -> DataFrame:
        """Employees with survey scores: the rows of the employee fact."""
        return gold.employee_profile(self.staff, self.employee_survey, self.manager_survey)

    @cached_property
    def dimensions(self) -> DataFrame:
        return gold.attribute_dimensions(self.staff)

    @cached_property
    def fact_employee(self) -> DataFrame:
        return gold.fact_employee(self.profile)

    @cached_property
    def attendance(self) -> DataFrame:
        """The attendance fact."""
        return gold.fact_attendance(self.time_log)

    @cached_property
    def features(self) -> DataFrame:
        return gold.employee_features(self.profile, self.attendance)
