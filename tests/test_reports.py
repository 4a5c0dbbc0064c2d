"""Reports checked against plain-Python brute force on the odd-rows copy of the tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import brute_force as bf
from workforce_lake import jobs
from workforce_lake.functions.punches import column_date
from workforce_lake.sources.extracts import read_extract


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return {t: read_extract(spark, odd_dir, t).toPandas()
            for t in ("general_data", "employee_survey_data", "manager_survey_data", "in_time",
                      "out_time")}


@pytest.fixture(scope="module")
def staff(raw):
    """Silver employees with a non-NULL id, as dicts, with gold labels added."""
    names = [s for _, s, _ in bf.GENERAL]
    out = []
    for eid, row in bf.silver(raw["general_data"], bf.GENERAL).items():
        if eid is None:
            continue
        rec = dict(zip(names, row))
        for c in ("cat_business_travel", "cat_department", "cat_education_field", "cat_gender",
                  "cat_job_role", "cat_marital_status"):
            rec["gold_" + c] = bf.gold_label(rec[c])
        out.append(rec)
    return out


@pytest.fixture(scope="module")
def attendance(raw):
    log = bf.time_log(raw["in_time"], raw["out_time"])
    return {k: bf.seconds(*v) for k, v in log.items()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_attrition_by_department(spark, odd_dir, staff):
    groups = defaultdict(list)
    for e in staff:
        groups[e["gold_cat_department"]].append(e["is_attrited_last_year"])
    got = {r.cat_department: tuple(r)[1:] for r in
           jobs.attrition_by_department(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for k, flags in groups.items():
        exp = bf.turnover(flags)
        assert got[k][:3] == exp[:3] and _close(got[k][3], exp[3])
    assert sum(v[0] for v in got.values()) == len(staff)


def test_attrition_report_uses_stored_values(spark, odd_dir, staff):
    groups = defaultdict(list)
    for e in staff:
        groups[e["cat_department"]].append(e["is_attrited_last_year"])
    got = {r.cat_department: r.cnt_headcount for r in jobs.attrition_report(spark, odd_dir).collect()}
    assert got == {k: len(v) for k, v in groups.items()}


def test_income_decile(spark, odd_dir, staff):
    incomes = [e["amt_monthly_income"] for e in staff if e["amt_monthly_income"] is not None]
    n = len(incomes)
    deciles = defaultdict(list)
    for e in staff:
        v = e["amt_monthly_income"]
        d = None if v is None else (10 * sum(1 for w in incomes if w < v)) // n + 1
        deciles[d].append(v)
    got = {r.decile: (r.amt_income_min, r.amt_income_max, r.cnt_headcount)
           for r in jobs.attrition_by_income_decile(spark, odd_dir).collect()}
    exp = {d: ((min(v), max(v)) if d is not None else (None, None)) + (len(v),)
           for d, v in deciles.items()}
    assert got == exp


def test_top_earners_and_income_rank(spark, odd_dir, staff):
    paid = [e for e in staff if e["amt_monthly_income"] is not None]
    by_dept = defaultdict(list)
    for e in paid:
        by_dept[e["gold_cat_department"]].append(e)
    exp_top, exp_pct = {}, {}
    for members in by_dept.values():
        n = len(members)
        for e in members:
            v = e["amt_monthly_income"]
            rank = 1 + sum(1 for o in members if o["amt_monthly_income"] > v)
            if rank <= 5:
                exp_top[e["employee_id"]] = rank
            lower = sum(1 for o in members if o["amt_monthly_income"] < v)
            exp_pct[e["employee_id"]] = lower / (n - 1) if n > 1 else 0.0
    got_top = {r.employee_id: r.rank_in_department
               for r in jobs.top_earners_per_department(spark, odd_dir).collect()}
    assert got_top == exp_top
    got_pct = {r.employee_id: r.pct_rank for r in jobs.income_rank_in_department(spark, odd_dir).collect()}
    assert got_pct.keys() == exp_pct.keys()
    assert all(_close(got_pct[k], exp_pct[k]) for k in exp_pct)


def _median(values):
    s = sorted(values)
    if not s:
        return None
    m = len(s) // 2
    return float(s[m]) if len(s) % 2 else (s[m - 1] + s[m]) / 2.0


def test_compa_ratio(spark, odd_dir, staff):
    groups = defaultdict(list)
    for e in staff:
        if e["amt_monthly_income"] is not None:
            groups[(e["gold_cat_job_role"], e["lvl_job"])].append(e["amt_monthly_income"])
    got = {r.employee_id: (r.amt_group_median, r.ratio_compa)
           for r in jobs.compa_ratio(spark, odd_dir).collect()}
    assert len(got) == len(staff)
    for e in staff:
        med = _median(groups.get((e["gold_cat_job_role"], e["lvl_job"]), []))
        v = e["amt_monthly_income"]
        ratio = v / med if (v is not None and med) else None
        assert _close(got[e["employee_id"]][0], med)
        assert _close(got[e["employee_id"]][1], ratio)


def test_rolling_four_weeks(spark, odd_dir, attendance):
    per_emp = defaultdict(list)
    for (e, d), s in attendance.items():
        per_emp[e].append((d, s))
    got = {(r.fk_employee, r.dt_work): (r.cnt_days_in_window, r.cnt_seconds_28d)
           for r in jobs.rolling_four_week_seconds(spark, odd_dir).collect()}
    assert len(got) == len(attendance)
    for (e, d), _ in list(attendance.items())[:2000]:
        window = [(x, s) for x, s in per_emp[e] if 0 <= (d - x).days <= 27]
        assert got[(e, d)] == (len(window), sum(s for _, s in window if s is not None))


def _open_days(in_pdf):
    dated = [(c, column_date(c)) for c in in_pdf.columns[1:]]
    opened = []
    for c, d in dated:
        if d is None:
            continue
        if any(bf.parse_punch(v) is not None for v in in_pdf[c]):
            opened.append(d)
    return sorted(set(opened)), sorted({d for _, d in dated if d} - set(opened))


def test_closure_and_absence(spark, odd_dir, raw, staff, attendance):
    opened, closed = _open_days(raw["in_time"])
    got_closed = sorted(r.dt_closed for r in jobs.company_closure_days(spark, odd_dir).collect())
    assert got_closed == closed
    present = defaultdict(set)
    for (e, d) in attendance:
        present[e].add(d)
    open_set = set(opened)
    got = {r.id_employee: (r.cnt_open_days, r.cnt_days_present, r.cnt_days_absent)
           for r in jobs.absence_days_per_employee(spark, odd_dir).collect()}
    assert len(got) == len(staff)
    for e in staff:
        p = len(present[e["employee_id"]] & open_set)
        assert got[e["employee_id"]] == (len(opened), p, len(opened) - p)
    streaks = {r.id_employee: (r.cnt_streak_days, r.dt_streak_start)
               for r in jobs.longest_absence_streak(spark, odd_dir).collect()}
    exp = {}
    for e in staff:
        days = present[e["employee_id"]] & open_set
        if not days:
            continue
        best, start, run, run_start = 0, None, 0, None
        for d in opened:
            if d in days:
                run = 0
                continue
            run += 1
            if run == 1:
                run_start = d
            if run > best:
                best, start = run, run_start
        exp[e["employee_id"]] = (best, start)
    assert streaks == exp


def test_sheet_cell_quality(spark, odd_dir, raw):
    got = {r.sheet: tuple(r)[1:] for r in jobs.sheet_cell_quality(spark, odd_dir).collect()}
    for name in ("in_time", "out_time"):
        pdf = raw[name]
        kinds = Counter()
        for c in pdf.columns[1:]:
            for v in pdf[c]:
                v = bf._none(v)
                if bf.parse_punch(v) is not None:
                    kinds["punch"] += 1
                elif v is not None and v.strip(" ").lower() == "na":
                    kinds["na"] += 1
                elif v is None or v.strip(" ") == "":
                    kinds["blank"] += 1
                else:
                    kinds["broken"] += 1
        cells = len(pdf) * (len(pdf.columns) - 1)
        assert got[name] == (cells, kinds["punch"], kinds["na"], kinds["blank"], kinds["broken"])


def test_duplicate_conflicts_and_orphans(spark, odd_dir, raw):
    exp = {}
    for table, spec in (("general_data", bf.GENERAL), ("employee_survey_data", bf.EMPLOYEE_SURVEY),
                        ("manager_survey_data", bf.MANAGER_SURVEY)):
        rows = [r for r in bf.clean_rows(raw[table], spec) if r[0] is not None]
        by_id = defaultdict(list)
        for r in rows:
            by_id[r[0]].append(r)
        for k, rs in by_id.items():
            if len(set(rs)) >= 2:
                exp[(table, k)] = (len(rs), len(set(rs)))
    got = {(r.table_name, r.employee_id): (r.cnt_rows, r.cnt_versions)
           for r in jobs.duplicate_key_conflicts(spark, odd_dir).collect()}
    assert got == exp
    master = {bf.clean_int(v) for v in raw["general_data"]["EmployeeID"]} - {None}
    exp_orphans = Counter()
    for t in ("employee_survey_data", "manager_survey_data", "in_time", "out_time"):
        for v in raw[t][raw[t].columns[0]]:
            i = bf.clean_int(v)
            if i is not None and i not in master:
                exp_orphans[(t, i)] += 1
    got_orphans = {(r.source_table, r.employee_id): r.cnt_rows
                   for r in jobs.orphan_employee_ids(spark, odd_dir).collect()}
    assert got_orphans == dict(exp_orphans)


def test_cleansing_rejects(spark, odd_dir, raw):
    exp = Counter()
    for src, _, rule in bf.GENERAL:
        if rule == "text":
            continue
        for v in raw["general_data"][src]:
            v = bf._none(v)
            if v is not None and bf.RULES[rule](v) is None:
                exp[(src, v)] += 1
    got = {(r.column_name, r.raw_value): r.cnt_rows
           for r in jobs.cleansing_rejects(spark, odd_dir).collect()}
    assert got == dict(exp)


def test_measure_correlations(spark, odd_dir, staff):
    from workforce_lake.plans.statistics import CORRELATED_MEASURES
    got = {(r.col_a, r.col_b): (r.cnt_pairs, r.corr)
           for r in jobs.measure_correlations(spark, odd_dir).collect()}
    assert len(got) == 45
    for a, b in combinations(CORRELATED_MEASURES, 2):
        pairs = [(e[a], e[b]) for e in staff if e[a] is not None and e[b] is not None]
        n = len(pairs)
        corr = None
        if n >= 2:
            mx = sum(x for x, _ in pairs) / n
            my = sum(y for _, y in pairs) / n
            vx = sum((x - mx) ** 2 for x, _ in pairs)
            vy = sum((y - my) ** 2 for _, y in pairs)
            if vx > 0 and vy > 0:
                corr = sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(vx * vy)
        assert got[(a, b)][0] == n
        assert _close(got[(a, b)][1], corr) or abs(got[(a, b)][1] - corr) < 1e-9


def test_chi_square(spark, odd_dir, staff):
    attrs = {"cat_department": "gold_cat_department", "cat_gender": "gold_cat_gender"}
    got = {r.attribute: (r.cnt_employees, r.cnt_levels, r.dof, r.chi_square)
           for r in jobs.attrition_chi_square(spark, odd_dir).collect()}
    for attr, key in attrs.items():
        rows = [(e[key], e["is_attrited_last_year"]) for e in staff
                if e["is_attrited_last_year"] is not None]
        n = len(rows)
        obs = Counter(rows)
        labels = {lab for lab, _ in rows}
        flags = {f for _, f in rows}
        chi = 0.0
        for lab in labels:
            for f in flags:
                r_tot = sum(1 for x, _ in rows if x == lab)
                c_tot = sum(1 for _, y in rows if y == f)
                e = r_tot * c_tot / n
                chi += (obs[(lab, f)] - e) ** 2 / e
        dof = (len(labels) - 1) * (len(flags) - 1)
        assert got[attr][:3] == (n, len(labels), dof)
        assert _close(got[attr][3], chi if dof else None) or abs(got[attr][3] - chi) < 1e-9


def test_survival_curve(spark, odd_dir, staff):
    rows = [(e["cnt_years_at_company"], e["is_attrited_last_year"]) for e in staff
            if e["cnt_years_at_company"] is not None and e["cnt_years_at_company"] >= 0
            and e["is_attrited_last_year"] is not None]
    got = {r.cnt_years_at_company: (r.cnt_at_risk, r.cnt_exits, r.cnt_censored, r.pct_surviving)
           for r in jobs.tenure_survival_curve(spark, odd_dir).collect()}
    surv = 100.0
    for t in sorted({t for t, _ in rows}):
        at_risk = sum(1 for x, _ in rows if x >= t)
        exits = sum(1 for x, f in rows if x == t and f)
        cens = sum(1 for x, f in rows if x == t and not f)
        surv *= 1 - exits / at_risk
        assert got[t][:3] == (at_risk, exits, cens)
        assert math.isclose(got[t][3], surv, rel_tol=1e-9, abs_tol=1e-12)


def test_approx_distinct_is_exact_on_small_months(spark, odd_dir, attendance):
    months = defaultdict(set)
    for (e, d) in attendance:
        months[d.replace(day=1)].add(e)
    got = {r.dt_month: r.cnt_attendees_approx
           for r in jobs.approx_distinct_attendees_by_month(spark, odd_dir).collect()}
    assert got == {m: len(s) for m, s in months.items()}


def test_stratified_sample_is_reproducible(spark, odd_dir):
    a = sorted(jobs.stratified_sample_by_department(spark, odd_dir).collect())
    b = sorted(jobs.stratified_sample_by_department(spark, odd_dir).collect())
    assert a == b and len({r.employee_id for r in a}) == len(a)


def test_attrition_by_survey_response(spark, odd_dir, raw, staff):
    answered = {
        t: {r[0] for r in bf.clean_rows(raw[t], spec) if r[0] is not None}
        for t, spec in (("employee_survey_data", bf.EMPLOYEE_SURVEY),
                        ("manager_survey_data", bf.MANAGER_SURVEY))}
    groups = defaultdict(list)
    for e in staff:
        for t, ids in answered.items():
            groups[(t, e["employee_id"] in ids)].append(e["is_attrited_last_year"])
    got = {(r.survey_name, r.is_responded): tuple(r)[2:]
           for r in jobs.attrition_by_survey_response(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for k, flags in groups.items():
        exp = bf.turnover(flags)
        assert got[k][:3] == exp[:3] and _close(got[k][3], exp[3])
