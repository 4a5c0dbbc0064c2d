"""Column expressions that clean raw HR text.

Every rule reads the value with ASCII spaces trimmed (``trim`` keeps tabs), never raises and
returns NULL for anything outside its domain, so a bad value costs one cell, not the run.
All of them are plain Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce_lake.functions.columns import as_column

# Integer text: optional sign, digits, then an optional '.' and digits that are dropped.
INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Boolean spellings (compared lower-cased and trimmed).
TRUE_TOKENS = ("yes", "y", "1")
FALSE_TOKENS = ("no", "n", "0")

# Business-travel codes (lower-cased and trimmed) and the labels silver stores for them.
BUSINESS_TRAVEL_LABELS = {
    "travel_rarely": "Travel Rarely",
    "travel_frequently": "Travel Frequently",
    "non-travel": "Non Travel",
}

# Marital statuses silver accepts (compared lower-cased and trimmed).
MARITAL_STATUSES = ("married", "single", "divorced")

# Category placeholders that mean "no value" (compared lower-cased and trimmed).
NULL_PLACEHOLDERS = ("", "na", "n/a", "null")

UNKNOWN_LABEL = "Unknown"


def trimmed(col: Column | str) -> Column:
    """The value with leading and trailing ASCII spaces removed."""
    return F.trim(as_column(col))


def parse_int(col: Column | str) -> Column:
    """Integer text to ``int``: ``' 3 '``, ``'+3'``, ``'3.7'`` give 3; anything else or a
    value beyond 32 bits gives NULL."""
    return F.regexp_extract(trimmed(col), INTEGER_PATTERN, 1).try_cast("int")


def parse_bool(col: Column | str) -> Column:
    """``yes``/``y``/``1`` to true, ``no``/``n``/``0`` to false, in any case; else NULL."""
    v = F.lower(trimmed(col))
    return F.when(v.isin(*TRUE_TOKENS), F.lit(True)).when(v.isin(*FALSE_TOKENS), F.lit(False))


def recode(col: Column | str, labels: dict[str, str]) -> Column:
    """Map a lower-cased, trimmed code to its label; codes outside ``labels`` give NULL."""
    v = F.lower(trimmed(col))
    out = None
    for code, label in labels.items():
        out = (F.when(v == code, F.lit(label)) if out is None
               else out.when(v == code, F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")


def keep_if_in_domain(col: Column | str, domain: tuple[str, ...]) -> Column:
    """The original text, untouched, when its lower-cased trimmed form is in ``domain``;
    otherwise NULL."""
    c = as_column(col)
    return F.when(F.lower(trimmed(c)).isin(*domain), c)


def is_placeholder(col: Column | str) -> Column:
    """True for NULL, blank, ``na``, ``n/a`` and ``null`` (trimmed, any case)."""
    c = as_column(col)
    return c.isNull() | F.lower(trimmed(c)).isin(*NULL_PLACEHOLDERS)


def fill_placeholder(col: Column | str, default: str = UNKNOWN_LABEL) -> Column:
    """Replace NULL and placeholder values with ``default``; keep everything else as is."""
    c = as_column(col)
    return F.when(is_placeholder(c), F.lit(default)).otherwise(c)


def collapse_spaces(col: Column | str) -> Column:
    """Trim spaces and turn every run of spaces into one space (tabs are not spaces)."""
    return F.regexp_replace(trimmed(col), " {2,}", " ")


def standardize_case(col: Column | str, style: str = "title") -> Column:
    """One spelling per value: trimmed, single-spaced and cased by ``style``.

    ``title`` upper-cases the first character of each space-separated word and lower-cases
    the rest, with Unicode case rules; ``lower`` and ``upper`` change the whole value.
    """
    c = collapse_spaces(col)
    if style == "title":
        return F.initcap(c)
    if style == "lower":
        return F.lower(c)
    if style == "upper":
        return F.upper(c)
    raise ValueError(f"unknown case style: {style!r}")


def gold_label(col: Column | str) -> Column:
    """The reporting label of a category: placeholders become ``Unknown``, the rest is
    standardised to title case. Never NULL."""
    return standardize_case(fill_placeholder(col), "title")
