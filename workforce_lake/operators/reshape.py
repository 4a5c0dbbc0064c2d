"""Wide-to-long reshaping.

``explode(array(...))`` plans as one ``Generate``, which is markedly faster on the 260-column clock sheets than ``unpivot`` (an ``Expand``). NULL cells are
kept, so a melt returns exactly rows × value columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.functions.columns import quoted
from workforce_lake.functions.punches import parse_punch, time_of_day
from workforce_lake.operators.columns import AUDIT_PREFIX


SCAN_COLUMNS = 45


def value_columns(df: DataFrame) -> list[str]:
    """Every column after the first, except ``sys_*`` audit columns."""
    return [c for c in df.columns[1:] if not c.startswith(AUDIT_PREFIX)]


def melt_wide(df: DataFrame, key: str | Column, cols: Sequence[str] | None = None,
              value_name: str = "value", label_name: str | None = None) -> DataFrame:
    """One ``(key, value)`` row per cell of ``cols`` (default: ``value_columns``).

    With ``label_name`` each row also carries the source column's name.
    """
    cols = list(cols) if cols is not None else value_columns(df)
    key_col = quoted(key) if isinstance(key, str) else key
    if len(cols) > SCAN_COLUMNS and not df.isStreaming:
        # Wide sheets are read as several scans of a few columns each, which run in parallel.
        slices = [cols[i:i + SCAN_COLUMNS] for i in range(0, len(cols), SCAN_COLUMNS)]
        return reduce(DataFrame.union, (melt_wide(df, key, part, value_name, label_name) for part in slices))
    if label_name is None:
        return df.select(key_col, F.explode(F.array(*[quoted(c) for c in cols])).alias(value_name))
    cells = F.array(*[
        F.struct(F.lit(c).alias(label_name), quoted(c).cast("string").alias(value_name))
        for c in cols
    ])
    return df.select(key_col, F.inline(cells))


def split_timestamp(df: DataFrame, col: str, date_name: str = "date",
                    time_name: str = "time") -> DataFrame:
    """Replace a date-time text column with its date and its ``HH:mm:ss`` text.

    The date comes from the value itself, never from a header. Text that is not a real
    ``yyyy-MM-dd HH:mm:ss`` date-time gives NULL for both.
    """
    ts = parse_punch(col)
    rest = [quoted(c) for c in df.columns if c != col]
    return df.select(*rest, F.to_date(ts).alias(date_name), time_of_day(ts).alias(time_name))
