"""Deduplication with a repeatable survivor.

Among rows that share a key we keep the row whose other columns, in column order, sort first
ascending with NULLs last (text by code point, false before true). The survivor is picked by
``min`` over a struct of ``(is_null, value)`` pairs, which is an ordinary aggregate: Spark
reduces each key inside every map task before the shuffle, so a key that holds a third of all
rows still ships one row per task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.columns import quoted


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str,
                 order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group).

    ``order`` names the columns that rank the candidates, first to last; by default all
    non-key columns in column order. Remaining columns break further ties. Column order of
    the input is preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else others
    ranked = order + [c for c in others if c not in order]
    packed = F.struct(*[
        F.struct(quoted(c).isNull().alias("n"), quoted(c).alias("v")).alias(f"c{i}")
        for i, c in enumerate(ranked)
    ])
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.min(packed).alias("_best"))
    pos = {c: i for i, c in enumerate(ranked)}
    return best.select(*[
        quoted(c) if c in keys else F.col(f"_best.c{pos[c]}.v").alias(c) for c in df.columns
    ])
