"""History of the employee master.

Every refresh replaces silver ``general_data``. ``EmployeeHistory`` keeps what was there: one
version of an employee for each unbroken run of loads in which no column changed. A load stores
only what it changed (versions that began, versions that ended) in a partition of its own, so its
cost follows the current employees and not the length of the history, and loading it again
replaces that partition with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import gold_label
from workforce_lake.functions.columns import quoted
from workforce_lake.operators.columns import drop_audit_columns
from workforce_lake.sources.storage import list_dirs, read_parquet, table_path, write_parquet

KEY = "employee_id"
LOAD = "dt_load="


class EmployeeHistory:
    """Stored versions of silver ``general_data`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes_path = table_path(root, "changes")

    def loads(self) -> list[dt.date]:
        """Dates of the loads so far."""
        return [dt.date.fromisoformat(d.removeprefix(LOAD)) for d in list_dirs(self.spark, self.changes_path) if d.startswith(LOAD)]

    def apply(self, general: DataFrame, loaded_on: dt.date) -> None:
        """Extend the history by one load of silver ``general_data``.

        Rows without an id and audit columns are left out. Loads come in date order; the latest
        one may be repeated. An older date raises ``ValueError`` and changes nothing.
        """
        earlier = [d for d in self.loads() if d != loaded_on]
        if earlier and max(earlier) > loaded_on:
            raise ValueError(f"the history already holds a load after {loaded_on}")
        load = drop_audit_columns(general).where(F.col(KEY).isNotNull())
        names = load.columns
        new = load.select(KEY, F.struct(*[quoted(c) for c in names]).alias("new"))
        if earlier:
            old = self._versions(loaded_on).where("dt_valid_to IS NULL")
            new = (old.select(KEY, "dt_valid_from", F.struct(*[quoted(c) for c in names]).alias("old")).join(new, KEY, "full_outer")
                   .where(~F.col("old").eqNullSafe(F.col("new"))))
            ends = F.struct(F.col("dt_valid_from"), F.lit(False).alias("begins"), F.lit(None).cast(new.schema["new"].dataType).alias("row"))
        else:
            ends = None
        begins = F.struct(F.lit(loaded_on).alias("dt_valid_from"), F.lit(True).alias("begins"), F.col("new").alias("row"))
        both = [F.when(F.col("new").isNotNull(), begins)] + ([F.when(F.col("old").isNotNull(), ends)] if ends is not None else [])
        changes = (new.select(KEY, F.explode(F.array_compact(F.array(*both))).alias("c"))
                   .select(KEY, "c.dt_valid_from", "c.begins", *[F.col("c.row")[c].alias(c) for c in names if c != KEY]))
        write_parquet(changes, table_path(self.changes_path, f"{LOAD}{loaded_on.isoformat()}"))

    def _versions(self, before: dt.date | None = None) -> DataFrame:
        changes = read_parquet(self.spark, self.changes_path).withColumn("dt_load", F.col("dt_load").cast("date"))
        if before:
            changes = changes.where(F.col("dt_load") < F.lit(before))
        values = [c for c in changes.columns if c not in (KEY, "dt_valid_from", "begins", "dt_load")]
        # A version has one row for its beginning and at most one for its end.
        found = changes.groupBy(KEY, "dt_valid_from").agg(
            F.max(F.when(~F.col("begins"), F.col("dt_load"))).alias("dt_valid_to"),
            F.max(F.when(F.col("begins"), F.struct(*[quoted(c) for c in values]))).alias("row"))
        return found.select(KEY, "dt_valid_from", "dt_valid_to", *[F.col("row")[c].alias(c) for c in values])

    def versions(self) -> DataFrame:
        """One row per employee and version: ``dt_valid_from`` (first load with it), ``dt_valid_to``
        (first load without it; NULL while it holds) and the silver columns."""
        return self._versions()


def headcount_movements(versions: DataFrame, loads: Sequence[dt.date]) -> DataFrame:
    """How each department's headcount moved from one load to the next.

    ``versions`` is a stored history and ``loads`` the dates of its loads. Departments are gold
    labels, so another spelling of one label moves nobody. One row per load (but the first) and
    department that it or the load before holds.
    """
    loads = sorted(loads)
    of_employee = Window.partitionBy(KEY).orderBy("dt_valid_from")
    label = gold_label("cat_department")
    steps = versions.select(KEY, "dt_valid_from", "dt_valid_to", label.alias("cat_department")).select(
        "dt_valid_from", "dt_valid_to", "cat_department",
        F.lag("dt_valid_to").over(of_employee).alias("before_to"), F.lag("cat_department").over(of_employee).alias("before"),
        F.lead("dt_valid_from").over(of_employee).alias("after_from"), F.lead("cat_department").over(of_employee).alias("after"))
    stayed_in = F.col("before_to").eqNullSafe(F.col("dt_valid_from"))
    stays_on = F.col("after_from").eqNullSafe(F.col("dt_valid_to"))

    def event(when, date: str, kind: str):
        return F.when(when, F.struct(F.col(date).alias("dt_load"), F.lit(kind).alias("kind")))

    events = steps.select("cat_department", F.explode(F.array_compact(F.array(
        event(F.col("before_to").isNull(), "dt_valid_from", "hired"),
        event(F.col("before_to").isNotNull() & ~stayed_in, "dt_valid_from", "returned"),
        event(stayed_in & (F.col("before") != F.col("cat_department")), "dt_valid_from", "transferred_in"),
        event(F.col("dt_valid_to").isNotNull() & ~stays_on, "dt_valid_to", "left"),
        event(stays_on & F.col("dt_valid_to").isNotNull() & (F.col("after") != F.col("cat_department")), "dt_valid_to", "transferred_out")))).alias("e"))
    kinds = ("hired", "returned", "transferred_in", "left", "transferred_out")
    moved = events.groupBy("cat_department", F.col("e.dt_load").alias("dt_load")).agg(
        *[F.count_if(F.col("e.kind") == k).alias(f"cnt_{k}") for k in kinds])
    every_load = moved.select("cat_department").distinct().withColumn("dt_load", F.explode(F.array(*[F.lit(d) for d in loads])))
    filled = every_load.join(moved, ["cat_department", "dt_load"], "left").fillna(0)
    change = F.col("cnt_hired") + F.col("cnt_returned") + F.col("cnt_transferred_in") - F.col("cnt_left") - F.col("cnt_transferred_out")
    until_now = Window.partitionBy("cat_department").orderBy("dt_load")
    counted = filled.withColumn("cnt_closing", F.sum(change).over(until_now)).withColumn("cnt_opening", F.col("cnt_closing") - change)
    return (counted.where((F.col("dt_load") > F.lit(loads[0])) & ((F.col("cnt_opening") > 0) | (F.col("cnt_closing") > 0)))
            .select("dt_load", "cat_department", "cnt_opening", "cnt_hired", "cnt_returned", "cnt_transferred_in",
                    "cnt_left", "cnt_transferred_out", "cnt_closing"))
