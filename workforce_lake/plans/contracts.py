"""Table contracts of the silver layer.

Each per-employee silver table is described, column by column, by the landing name, the
silver name and the cleaning rule. One function (``plans.silver.clean``) runs any contract, so
the HR knowledge lives here as data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from workforce_lake.functions.cleansing import (
    BUSINESS_TRAVEL_LABELS,
    MARITAL_STATUSES,
    keep_if_in_domain,
    parse_bool,
    parse_int,
    recode,
)
from workforce_lake.functions.columns import quoted

# Cleaning rule name -> expression builder.
RULES = {
    "int": parse_int,
    "bool": parse_bool,
    "travel": lambda c: recode(c, BUSINESS_TRAVEL_LABELS),
    "marital": lambda c: keep_if_in_domain(c, MARITAL_STATUSES),
    "text": lambda c: c,
}

RULE_TYPES = {"int": "int", "bool": "boolean", "travel": "string", "marital": "string",
              "text": "string"}


@dataclass(frozen=True)
class ColumnContract:
    landing: str
    silver: str
    rule: str

    def expression(self) -> Column:
        return RULES[self.rule](quoted(self.landing)).cast(RULE_TYPES[self.rule]).alias(self.silver)


@dataclass(frozen=True)
class TableContract:
    table: str
    columns: tuple[ColumnContract, ...]
    key: str = "employee_id"

    @property
    def landing_columns(self) -> list[str]:
        return [c.landing for c in self.columns]

    @property
    def silver_columns(self) -> list[str]:
        return [c.silver for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.silver} {RULE_TYPES[c.rule]}" for c in self.columns)


def _contract(table: str, *cols: tuple[str, str, str]) -> TableContract:
    return TableContract(table, tuple(ColumnContract(*c) for c in cols))


# Employee master: landing column, silver column, rule; in landing and silver order.
GENERAL_DATA = _contract(
    "general_data",
    ("EmployeeID", "employee_id", "int"),
    ("Age", "age_years", "int"),
    ("Attrition", "is_attrited_last_year", "bool"),
    ("BusinessTravel", "cat_business_travel", "travel"),
    ("Department", "cat_department", "text"),
    ("DistanceFromHome", "dist_from_home_km", "int"),
    ("Education", "lvl_education", "int"),
    ("EducationField", "cat_education_field", "text"),
    ("Gender", "cat_gender", "text"),
    ("JobLevel", "lvl_job", "int"),
    ("JobRole", "cat_job_role", "text"),
    ("MaritalStatus", "cat_marital_status", "marital"),
    ("MonthlyIncome", "amt_monthly_income", "int"),
    ("NumCompaniesWorked", "cnt_companies_worked", "int"),
    ("Over18", "is_over_18", "bool"),
    ("PercentSalaryHike", "pct_salary_hike", "int"),
    ("StandardHours", "cnt_standard_hours", "int"),
    ("StockOptionLevel", "lvl_stock_option", "int"),
    ("TotalWorkingYears", "cnt_total_working_years", "int"),
    ("TrainingTimesLastYear", "cnt_training_times_last_year", "int"),
    ("YearsAtCompany", "cnt_years_at_company", "int"),
    ("YearsSinceLastPromotion", "cnt_years_since_last_promotion", "int"),
    ("YearsWithCurrManager", "cnt_years_with_curr_manager", "int"),
    ("EmployeeCount", "cnt_employee", "int"),
)

# Employee satisfaction survey: landing column, silver column, rule.
EMPLOYEE_SURVEY = _contract(
    "employee_survey_data",
    ("EmployeeID", "employee_id", "int"),
    ("EnvironmentSatisfaction", "lvl_environment_satisfaction", "int"),
    ("JobSatisfaction", "lvl_job_satisfaction", "int"),
    ("WorkLifeBalance", "lvl_work_life_balance", "int"),
)

# Manager rating survey: landing column, silver column, rule.
MANAGER_SURVEY = _contract(
    "manager_survey_data",
    ("EmployeeID", "employee_id", "int"),
    ("JobInvolvement", "lvl_job_involvement", "int"),
    ("PerformanceRating", "lvl_performance_rating", "int"),
)

PER_EMPLOYEE_CONTRACTS = (GENERAL_DATA, EMPLOYEE_SURVEY, MANAGER_SURVEY)

TIME_LOG = "time_log"
TIME_LOG_COLUMNS = ("employee_id", "date", "time_in", "time_out", "ts_in", "ts_out")

# The six category columns of the employee master that become star-schema dimensions.
DIMENSIONS = ("business_travel", "department", "education_field", "gender", "job_role",
              "marital_status")

# Survey scores, in reporting order.
EMPLOYEE_SURVEY_SCORES = ("lvl_environment_satisfaction", "lvl_job_satisfaction",
                          "lvl_work_life_balance")
MANAGER_SURVEY_SCORES = ("lvl_job_involvement", "lvl_performance_rating")
SURVEY_SCORES = EMPLOYEE_SURVEY_SCORES + MANAGER_SURVEY_SCORES
