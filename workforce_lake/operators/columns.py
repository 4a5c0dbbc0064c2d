"""Projection operators: audit stamps, typed casts, renames and key naming.

Each operator is one ``select``/``withColumns``, so a chain of them collapses into a single
projection and never adds a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import parse_bool, parse_int
from workforce_lake.functions.columns import quoted

AUDIT_TIMESTAMP = "sys_ingestion_timestamp"
AUDIT_SOURCE = "sys_source"
AUDIT_PREFIX = "sys_"


def audit_columns(df: DataFrame, source: str,
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append ``sys_ingestion_timestamp`` and ``sys_source`` as the last two columns.

    Audit columns already present are replaced. ``loaded_at`` pins the timestamp so that all
    tables of one run share it; without it the query's start time is used.
    """
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    kept = [quoted(c) for c in df.columns if c not in (AUDIT_TIMESTAMP, AUDIT_SOURCE)]
    return df.select(*kept, ts.alias(AUDIT_TIMESTAMP), F.lit(source).alias(AUDIT_SOURCE))


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Remove every ``sys_*`` column."""
    return df.drop(*[c for c in df.columns if c.startswith(AUDIT_PREFIX)])


# Casts that never raise: malformed text becomes NULL.
CASTS: dict[str, Callable[[Column], Column]] = {
    "int": parse_int,
    "boolean": parse_bool,
    "string": lambda c: c.cast("string"),
}


def cast_columns(df: DataFrame, type_name: str, cols: Iterable[str]) -> DataFrame:
    """Cast the listed columns in place to ``int``, ``boolean`` or ``string``.

    A listed column that does not exist raises; a value that cannot be read becomes NULL.
    """
    cast = CASTS[type_name]
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumns({c: cast(quoted(c)) for c in cols})


def name_key_column(df: DataFrame, key: str = "employee_id") -> DataFrame:
    """Call the first column ``key``, whatever its header."""
    return df.toDF(key, *df.columns[1:])
