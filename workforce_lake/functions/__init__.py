"""Column expressions: cleansing rules, punch parsing and reporting bands."""

from workforce_lake.functions.bands import age_band, overtime_band, share_pct, tenure_band
from workforce_lake.functions.cleansing import (
    collapse_spaces,
    fill_placeholder,
    gold_label,
    keep_if_in_domain,
    parse_bool,
    parse_int,
    recode,
    standardize_case,
)
from workforce_lake.functions.columns import as_column, quoted
from workforce_lake.functions.punches import cell_kind, column_date, parse_punch, time_of_day

__all__ = [
    "age_band", "as_column", "cell_kind", "collapse_spaces", "column_date", "fill_placeholder",
    "gold_label", "keep_if_in_domain", "overtime_band", "parse_bool", "parse_int",
    "parse_punch", "quoted", "recode", "share_pct", "standardize_case", "tenure_band",
    "time_of_day",
]
