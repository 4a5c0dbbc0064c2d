"""Column expressions for clock-sheet cells.

A cell is a punch when, with spaces trimmed, it is a real calendar date-time written exactly
``yyyy-MM-dd HH:mm:ss``. Punches are wall-clock values, so they are typed ``timestamp_ntz`` and
no session time zone ever shifts them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import trimmed
from workforce_lake.functions.columns import as_column

# The only accepted punch layout: yyyy-MM-dd HH:mm:ss, from year 0001.
YEAR = "(?:[0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)"
PUNCH_PATTERN = rf"^{YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"

# Day columns of a clock sheet are named day_yyyy_MM_dd.
DAY_COLUMN_PATTERN = re.compile(r"^day_([0-9]{4})_([0-9]{2})_([0-9]{2})$")

NO_PUNCH_MARKER = "na"


def parse_punch(col: Column | str) -> Column:
    """The punch as ``timestamp_ntz``; NULL for NA, blanks, other layouts and impossible
    dates or times such as ``2025-02-30`` or ``25:61:00``."""
    t = trimmed(col)
    return F.when(t.rlike(PUNCH_PATTERN), t.try_cast("timestamp_ntz"))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a whole-second ``timestamp_ntz`` (no time zone involved)."""
    return F.substring(as_column(ts).cast("string"), 12, 8)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` as ``bigint``."""
    return F.timestamp_diff("SECOND", as_column(start), as_column(end))


def cell_kind(col: Column | str) -> Column:
    """Classify a sheet cell as ``punch``, ``na``, ``blank`` (NULL, empty or spaces only) or
    ``broken`` (anything else)."""
    c = as_column(col)
    t = trimmed(c)
    return (F.when(parse_punch(c).isNotNull(), F.lit("punch"))
            .when(F.lower(t) == NO_PUNCH_MARKER, F.lit("na"))
            .when(c.isNull() | (t == ""), F.lit("blank"))
            .otherwise(F.lit("broken")))


def column_date(name: str) -> dt.date | None:
    """The date a ``day_yyyy_MM_dd`` column stands for, or None for other names."""
    m = DAY_COLUMN_PATTERN.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
