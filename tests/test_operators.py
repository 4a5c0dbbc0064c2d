"""Generic operators: renames, casts, deduplication, melting and in-group ranking."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from workforce_lake.operators import (
    audit_columns,
    cast_columns,
    count_better_in_group,
    dedup_by_key,
    melt_wide,
    name_key_column,
    split_timestamp,
)


def test_cast_columns_missing_raises(spark):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(ValueError):
        cast_columns(df, "int", ["a", "missing"])
    assert cast_columns(df, "int", ["a"]).first()[0] == 1


def test_name_key_column(spark):
    df = spark.createDataFrame([("1", "x")], "`` string, day string")
    assert name_key_column(df).columns == ["employee_id", "day"]


def test_audit_columns_replace_and_append(spark):
    df = spark.createDataFrame([(1, "old", "x")], "a int, sys_source string, b string")
    out = audit_columns(df, "root/t")
    assert out.columns == ["a", "b", "sys_ingestion_timestamp", "sys_source"]
    assert out.first().sys_source == "root/t"


def test_dedup_keeps_first_by_other_columns_nulls_last(spark):
    rows = [(1, "b", None), (1, "a", None), (1, None, True), (2, None, False), (2, None, None),
            (None, "z", True), (None, "y", False), (3, "a", True), (3, "a", False)]
    df = spark.createDataFrame(rows, "k int, s string, f boolean")
    out = {r.k: (r.s, r.f) for r in dedup_by_key(df, "k").collect()}
    assert out == {1: ("a", None), 2: (None, False), None: ("y", False), 3: ("a", False)}


def test_dedup_text_sorts_by_code_point(spark):
    df = spark.createDataFrame([(1, "b"), (1, "B"), (1, "é"), (1, "z")], "k int, s string")
    assert dedup_by_key(df, "k").first().s == "B"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3) | st.none(), st.integers(-2, 2) | st.none(),
                          st.sampled_from(["a", "b", None])), min_size=1, max_size=30),
       st.integers(1, 6))
def test_dedup_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v int, s string")
    a = sorted(dedup_by_key(df, "k").collect(), key=repr)
    b = sorted(dedup_by_key(df.repartition(parts), "k").collect(), key=repr)
    assert a == b
    assert len(a) == len({r[0] for r in rows})


def test_melt_gives_rows_times_columns(spark):
    df = spark.createDataFrame([("1", "a", None, "c"), ("2", None, None, None)],
                               "id string, d1 string, d2 string, sys_x string")
    out = melt_wide(df, "id")
    assert out.count() == 2 * 2
    labelled = melt_wide(df, "id", label_name="col")
    assert {r.col for r in labelled.collect()} == {"d1", "d2"}


def _brute_better(rows, descending):
    out = {}
    for i, (g, v) in enumerate(rows):
        if v is None:
            continue
        same = [w for h, w in rows if h == g and w is not None]
        better = sum(1 for w in same if (w > v if descending else w < v))
        out[i] = (better, len(same))
    return out


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("buckets", [2, 7, 128])
def test_count_better_in_group_matches_brute_force(spark, descending, buckets):
    rnd = random.Random(buckets)
    rows = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]),
             rnd.choice([None, 1.5, 2.0, 3.25, 7.0, 7.0, 10.0, -1.0, rnd.random()]))
            for _ in range(300)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)],
                               "i int, g string, v double")
    out = count_better_in_group(df, ["g"], "v", descending=descending, buckets=buckets)
    got = {r.i: (r.cnt_better, r.cnt_group) for r in out.collect()}
    assert got == _brute_better(rows, descending)


def test_count_better_without_groups(spark):
    rows = [(i, v) for i, v in enumerate([5, 1, 1, 3, None, 9, 5])]
    df = spark.createDataFrame(rows, "i int, v int")
    got = {r.i: (r.cnt_better, r.cnt_group) for r in count_better_in_group(df, [], "v").collect()}
    assert got == {i: b for i, b in _brute_better([(0, v) for _, v in rows], False).items()}


def test_split_timestamp(spark):
    import datetime as dt
    df = spark.createDataFrame([("1", "2024-01-02 09:43:45"), ("2", "NA"),
                                ("3", "2024-02-30 09:00:00")], "id string, datetime string")
    out = split_timestamp(df, "datetime")
    assert out.columns == ["id", "date", "time"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [
        ("1", dt.date(2024, 1, 2), "09:43:45"), ("2", None, None), ("3", None, None)]
