"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 24


def sample_of_ids(rows: DataFrame, at_most: int, key: str = "doc_id") -> DataFrame:
    """At most ``at_most`` of ``rows``: those with the lowest hash of ``key``.

    A hash threshold thins large tables where they are read, so only about twice the wanted
    rows reach the final ordering.
    """
    n = rows.count()
    order = F.xxhash64(F.col(key).cast("string"))
    if n > 2 * at_most:
        rows = rows.where(F.pmod(order, F.lit(STEPS)) < F.lit(int(STEPS * 2 * at_most / n)))
    return rows.orderBy(F.pmod(order, F.lit(STEPS)), key).limit(at_most)
