"""Generic DataFrame-to-DataFrame operators used by the jobs and reports."""

from workforce_lake.operators.columns import (
    audit_columns,
    cast_columns,
    drop_audit_columns,
    name_key_column,
)
from workforce_lake.operators.dedup import dedup_by_key
from workforce_lake.operators.measures import turnover_aggregates, turnover_by, with_turnover_pct
from workforce_lake.operators.ranking import count_better_in_group
from workforce_lake.operators.reshape import (
    melt_wide,
    split_timestamp,
    value_columns,
)

__all__ = [
    "audit_columns", "cast_columns", "count_better_in_group", "dedup_by_key",
    "drop_audit_columns", "melt_wide", "name_key_column", "split_timestamp",
    "turnover_aggregates", "turnover_by", "value_columns", "with_turnover_pct",
]
