"""Plain-Python versions of the cleaning rules and reports, used as independent checks.

They loop over rows one by one on a small table, so they are slow but easy to read, and they
share no code with the Spark plans they check.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pandas as pd

INT_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")
PUNCH_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

GENERAL = [
    ("EmployeeID", "employee_id", "int"), ("Age", "age_years", "int"),
    ("Attrition", "is_attrited_last_year", "bool"), ("BusinessTravel", "cat_business_travel", "travel"),
    ("Department", "cat_department", "text"), ("DistanceFromHome", "dist_from_home_km", "int"),
    ("Education", "lvl_education", "int"), ("EducationField", "cat_education_field", "text"),
    ("Gender", "cat_gender", "text"), ("JobLevel", "lvl_job", "int"), ("JobRole", "cat_job_role", "text"),
    ("MaritalStatus", "cat_marital_status", "marital"), ("MonthlyIncome", "amt_monthly_income", "int"),
    ("NumCompaniesWorked", "cnt_companies_worked", "int"), ("Over18", "is_over_18", "bool"),
    ("PercentSalaryHike", "pct_salary_hike", "int"), ("StandardHours", "cnt_standard_hours", "int"),
    ("StockOptionLevel", "lvl_stock_option", "int"), ("TotalWorkingYears", "cnt_total_working_years", "int"),
    ("TrainingTimesLastYear", "cnt_training_times_last_year", "int"),
    ("YearsAtCompany", "cnt_years_at_company", "int"),
    ("YearsSinceLastPromotion", "cnt_years_since_last_promotion", "int"),
    ("YearsWithCurrManager", "cnt_years_with_curr_manager", "int"), ("EmployeeCount", "cnt_employee", "int"),
]
EMPLOYEE_SURVEY = [("EmployeeID", "employee_id", "int"),
                   ("EnvironmentSatisfaction", "lvl_environment_satisfaction", "int"),
                   ("JobSatisfaction", "lvl_job_satisfaction", "int"),
                   ("WorkLifeBalance", "lvl_work_life_balance", "int")]
MANAGER_SURVEY = [("EmployeeID", "employee_id", "int"), ("JobInvolvement", "lvl_job_involvement", "int"),
                  ("PerformanceRating", "lvl_performance_rating", "int")]


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def clean_int(v):
    v = _none(v)
    if v is None:
        return None
    t = v.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    n = int(t.split(".")[0])
    return n if -2**31 <= n < 2**31 else None


def clean_bool(v):
    v = _none(v)
    if v is None:
        return None
    t = v.strip(" ").lower()
    return True if t in ("yes", "y", "1") else False if t in ("no", "n", "0") else None


def clean_travel(v):
    v = _none(v)
    if v is None:
        return None
    return {"travel_rarely": "Travel Rarely", "travel_frequently": "Travel Frequently",
            "non-travel": "Non Travel"}.get(v.strip(" ").lower())


def clean_marital(v):
    v = _none(v)
    if v is None:
        return None
    return v if v.strip(" ").lower() in ("married", "single", "divorced") else None


RULES = {"int": clean_int, "bool": clean_bool, "travel": clean_travel, "marital": clean_marital,
         "text": _none}


def clean_rows(pdf: pd.DataFrame, contract) -> list[tuple]:
    out = []
    for rec in pdf.to_dict("records"):
        out.append(tuple(RULES[rule](rec[src]) for src, _, rule in contract))
    return out


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def dedup(rows: list[tuple]) -> dict:
    best = {}
    for r in rows:
        k = r[0]
        if k not in best or _sort_key(r[1:]) < _sort_key(best[k][1:]):
            best[k] = r
    return best


def silver(pdf, contract) -> dict:
    return dedup(clean_rows(pdf, contract))


def gold_label(v):
    v = _none(v)
    if v is None or v.strip(" ").lower() in ("", "na", "n/a", "null"):
        v = "Unknown"
    words = re.sub(" +", " ", v.strip(" ")).lower().split(" ")
    return " ".join(w[:1].upper() + w[1:] for w in words)


def parse_punch(v):
    v = _none(v)
    if v is None:
        return None
    t = v.strip(" ")
    if not PUNCH_RE.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def punch_days(in_pdf, out_pdf) -> dict:
    days = defaultdict(lambda: [None, None])
    for side, pdf in ((0, in_pdf), (1, out_pdf)):
        key = pdf.columns[0]
        cols = [c for c in pdf.columns[1:] if not c.startswith("sys_")]
        for rec in pdf.to_dict("records"):
            eid = clean_int(rec[key])
            if eid is None:
                continue
            for c in cols:
                ts = parse_punch(rec[c])
                if ts is None:
                    continue
                slot = days[(eid, ts.date())]
                if side == 0:
                    slot[0] = ts if slot[0] is None else min(slot[0], ts)
                else:
                    slot[1] = ts if slot[1] is None else max(slot[1], ts)
    return dict(days)


def time_log(in_pdf, out_pdf) -> dict:
    return {k: v for k, v in punch_days(in_pdf, out_pdf).items() if v[0] and v[1]}


def seconds(ts_in, ts_out):
    return int((ts_out - ts_in).total_seconds()) if ts_out >= ts_in else None


def turnover(flags):
    head = len(flags)
    att = sum(1 for f in flags if f is True)
    flagged = sum(1 for f in flags if f is not None)
    return head, att, flagged, (100.0 * att / flagged if flagged else None)
