"""Kept, archived and restored states of a lake, against the rows that each refresh landed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from workforce_lake.sources.extracts import LANDING_TABLES, read_extract
from workforce_lake.sources.storage import table_path
from workforce_lake.streaming.attendance_stream import archive_replaced, compact_changes, current_punch_days

LAYERS = ("landing", "bronze", "silver", "archive", "gold")


@pytest.fixture(scope="module")
def given(spark, odd_dir):
    """The small tables, with clock sheets cut to three weeks."""
    return {t: (df := read_extract(spark, odd_dir, t)).select(df.columns[:22] if t.endswith("_time") else df.columns) for t in LANDING_TABLES}


def files_under(root: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if not f.startswith((".", "_"))}


def test_replaced_states_of_the_stream_are_archived(spark, tmp_root):
    work, archive = table_path(tmp_root, "work"), table_path(tmp_root, "archive")
    changes = "SELECT {0} AS employee_id, DATE'2025-01-02' AS date, TIMESTAMP_NTZ'2025-01-02 08:00:00' AS ts_in, TIMESTAMP_NTZ'2025-01-02 16:00:00' AS ts_out"
    for batch in range(4):
        spark.sql(changes.format(batch)).write.parquet(f"{work}/changes/batch_id={batch}")
        if batch in (1, 2):
            compact_changes(spark, work)
    before = sorted(current_punch_days(spark, work).collect())
    assert len(before) == 4
    today = dt.datetime.now(dt.timezone.utc).date()
    assert archive_replaced(spark, work, archive, today + dt.timedelta(days=5)) == []
    week = today + dt.timedelta(days=8)
    assert archive_replaced(spark, work, archive, week) == ["snapshots/upto=1", "changes/batch_id=0", "changes/batch_id=1", "changes/batch_id=2"]
    assert archive_replaced(spark, work, archive, week) == []
    assert sorted(current_punch_days(spark, work).collect()) == before
