"""Banding expressions for reporting dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce_lake.functions.cleansing import UNKNOWN_LABEL
from workforce_lake.functions.columns import as_column

# Age bands: (exclusive upper bound, label); ages from the last bound up are '55+'.
AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"))
AGE_TOP_BAND = "55+"

# Tenure bands in years at the company: (exclusive upper bound, label); the rest is '11+'.
TENURE_BANDS = ((3, "0-2"), (6, "3-5"), (11, "6-10"))
TENURE_TOP_BAND = "11+"

# Overtime bands on the average daily excess over the standard day, in seconds.
OVERTIME_BANDS = ((0, "<0h"), (3600, "0-1h"), (7200, "1-2h"))
OVERTIME_TOP_BAND = "2h+"


def _band(value: Column, bands, top: str) -> Column:
    out = F.when(value.isNull() | (value < 0), F.lit(UNKNOWN_LABEL))
    for bound, label in bands:
        out = out.when(value < bound, F.lit(label))
    return out.otherwise(F.lit(top))


def age_band(col: Column | str) -> Column:
    """``<25``, ``25-34``, ``35-44``, ``45-54``, ``55+``; ``Unknown`` for NULL or negative."""
    return _band(as_column(col), AGE_BANDS, AGE_TOP_BAND)


def tenure_band(col: Column | str) -> Column:
    """``0-2``, ``3-5``, ``6-10``, ``11+`` years; ``Unknown`` for NULL or negative."""
    return _band(as_column(col), TENURE_BANDS, TENURE_TOP_BAND)


def overtime_band(avg_seconds: Column | str, standard_hours: Column | str) -> Column:
    """Band of the mean daily excess over the standard day.

    ``no attendance`` without a mean, ``unknown`` without standard hours, then ``<0h``,
    ``0-1h``, ``1-2h`` and ``2h+``.
    """
    avg = as_column(avg_seconds)
    hours = as_column(standard_hours)
    excess = avg - F.lit(3600) * hours.cast("bigint")
    out = F.when(avg.isNull(), F.lit("no attendance")).when(hours.isNull(), F.lit("unknown"))
    for bound, label in OVERTIME_BANDS:
        out = out.when(excess < bound, F.lit(label))
    return out.otherwise(F.lit(OVERTIME_TOP_BAND))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when either is NULL or ``whole`` is 0."""
    p = as_column(part).cast("double")
    w = as_column(whole)
    return F.when(w != 0, F.lit(100.0) * p / w.cast("double"))
