"""History, corrections, erasure, accounting and published reports of a stored lake, against plain versions.

All employees and punches here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import duckdb
import pytest

from workforce_lake import jobs
from workforce_lake.plans.history import EmployeeHistory, headcount_movements
from workforce_lake.plans.incremental import TimeLogStore
from workforce_lake.plans.peers import PERSONAL_PROFILE, anonymous_feature_extract
from workforce_lake.plans.shifts import shift_log
from workforce_lake.sources.storage import csv_writer_like, read_csv_raw, write_csv_raw

DAYS = [dt.date(2025, m, 1) for m in range(1, 7)]
LOAD = "employee_id int, cat_department string, lvl_job int, sys_source string"


def made_up_loads() -> list[dict[int, tuple]]:
    choice = random.Random(11)
    return [{i: (choice.choice(["Sales", "sales ", None, "R&D"]), choice.choice([1, None])) for i in range(60) if choice.random() < 0.7} for _ in DAYS]


def test_history_and_movements_equal_the_loads(spark, tmp_root):
    loads = made_up_loads()
    history = EmployeeHistory(spark, tmp_root)
    for day, load in zip(DAYS, loads):
        frame = spark.createDataFrame([(i, *v, str(day)) for i, v in load.items()] + [(None, "Sales", 1, "x")], LOAD)
        history.apply(frame, day)
    versions = history.versions().collect()
    expected = []
    for i in range(60):
        before = None
        for day, load in zip(DAYS, loads):
            now = load.get(i)
            if before is not None and now != before:
                expected[-1][2] = day
            if now is not None and now != before:
                expected.append([i, day, None, *now])
            before = now
    key = lambda r: (r[0], r[1])
    assert sorted(([*r] for r in versions), key=key) == expected

    history.apply(frame, DAYS[-1])
    assert sorted(([*r] for r in history.versions().collect()), key=key) == expected
    with pytest.raises(ValueError):
        history.apply(frame, DAYS[1])
    assert history.loads() == DAYS

    label = {"Sales": "Sales", "sales ": "Sales", None: "Unknown", "R&D": "R&d"}
    rows = {}
    for n in range(1, len(DAYS)):
        old, new = ({i: label[v[0]] for i, v in loads[k].items()} for k in (n - 1, n))
        for d in {*old.values(), *new.values()}:
            here, was = {i for i in new if new[i] == d}, {i for i in old if old[i] == d}
            fresh = {i for i in here if not any(i in loads[k] for k in range(n))}
            rows[DAYS[n], d] = (len(was), len(fresh), len(here - fresh - set(old)), len({i for i in here if i in old} - was),
                                len(was - set(new)), len({i for i in was if i in new} - here), len(here))
    found = headcount_movements(history.versions(), history.loads()).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == rows


def sheet(spark, rows):
    width = max(len(r) for r in rows)
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], ", ".join(f"c{k} string" for k in range(width)))


def test_night_shifts_and_hot_badges(spark):
    ins = sheet(spark, [("7", "2025-01-02 22:00:00", "2025-01-03 22:00:00"), (" 7.0", "2025-01-03 22:00:00"), ("8", "2025-01-02 08:00:00", "2025-01-04 08:00:00"),
                        ("9", "2025-01-31 23:59:59"), (None, "2025-01-01 08:00:00"), ("5", "2025-01-01 08:00:00", "2025-01-01 09:00:00")])
    outs = sheet(spark, [("7", "2025-01-03 06:00:00", "2025-01-04 06:00:00"), ("8", "2025-01-03 08:00:00", "2025-01-04 08:00:00"),
                         ("9", "2025-02-01 23:59:58", "NA"), ("5", "2025-01-01 09:00:00", "2025-01-01 10:00:00")])
    found = sorted((r.employee_id, str(r.ts_in), r.cnt_seconds_worked) for r in shift_log(ins, outs).collect())
    assert found == [(5, "2025-01-01 08:00:00", 3600), (5, "2025-01-01 09:00:00", 3600), (7, "2025-01-02 22:00:00", 28800),
                     (7, "2025-01-03 22:00:00", 28800), (9, "2025-01-31 23:59:59", 86399)]


def test_corrections_of_complete_days(spark, tmp_root):
    store = TimeLogStore(spark, tmp_root)
    at = "2025-01-{:02} {:02}:00:00".format
    first = [("1", at(2, 8), at(3, 8), at(6, 8), at(7, 8))], [("1", at(2, 16), at(3, 16), at(6, 16), None)]
    second = [("1", at(2, 7), at(3, 9), at(6, 8), at(7, 8))], [("1", at(2, 16), at(3, 12), at(6, 16), at(7, 16))]
    third = [("1", at(2, 6)), (None, at(3, 1))], [("1", at(3, 20)), ("2", at(3, 20))]
    for ins, outs in (first, second, second, third):
        store.apply(sheet(spark, ins), sheet(spark, outs))
    # The 2nd moved twice and the 3rd once; the 6th was repeated and the 7th completed.
    assert [tuple(r) for r in store.corrections().collect()] == [(1, dt.date(2025, 1, 1), 2)]


def test_a_batch_rewrites_only_its_weeks(spark, tmp_root):
    store = TimeLogStore(spark, tmp_root)
    at = "2025-01-{:02} {:02}:00:00".format
    store.apply(sheet(spark, [("1", at(2, 8), at(29, 8))]), sheet(spark, [("1", at(2, 16), at(29, 16))]))
    before = set(spark.read.parquet(store.state_path).where("date = '2025-01-02'").inputFiles())
    assert store.apply(sheet(spark, [("1", at(30, 8))]), sheet(spark, [("1", at(30, 16))])) == [dt.date(2025, 1, 1)]
    after = set(spark.read.parquet(store.state_path).inputFiles())
    assert {f for f in before if "2024-12-30" in f} and {f for f in before if "2024-12-30" in f} <= after
    assert [r.date.day for r in store.time_log().orderBy("date").collect()] == [2, 29, 30]


def test_every_visible_profile_is_shared(spark, small_dir):
    features = jobs.employee_features(spark, small_dir)
    people = [tuple(r) for r in features.select(*PERSONAL_PROFILE).collect()]
    expected, waiting = Counter(), people
    for hidden in range(7):
        counts = Counter(p[:6 - hidden] for p in waiting)
        expected.update({(*p, *[None] * hidden, hidden): n for p, n in counts.items() if n >= 10})
        waiting = [p for p in waiting if counts[p[:6 - hidden]] < 10]
    found = anonymous_feature_extract(features).select(*PERSONAL_PROFILE, "cnt_hidden").collect()
    assert Counter(tuple(r) for r in found) == expected


def test_compressed_landing_files_keep_their_values(spark, tmp_root):
    rows = Counter({("1", 'a "b", c'): 2, ("2", ""): 1, (None, "two\nlines"): 1, ("3", None): 1})
    first, again = f"{tmp_root}/first.csv", f"{tmp_root}/again.csv"
    write_csv_raw(spark.createDataFrame(list(rows.elements()), "id string, note string").coalesce(1), first, "snappy")
    stored = read_csv_raw(spark, first)
    csv_writer_like(stored)(stored, again)
    for path in (first, again):
        found = read_csv_raw(spark, path)
        assert rows_of(found) == rows
        assert all(f.endswith(".csv.snappy") for f in found.inputFiles())


def rows_of(df, without=()) -> Counter:
    return Counter(tuple(r) for r in df.drop(*without).collect())


def _cut(rows: Counter, columns: int) -> Counter:
    found = Counter()
    for r, n in rows.items():
        found[r[:columns]] += n
    return found
