"""Helpers for addressing columns whose names come from file headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by its exact name, even when the name holds dots, spaces or dashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(col: Column | str) -> Column:
    """Accept a column or a plain column name."""
    return quoted(col) if isinstance(col, str) else col
