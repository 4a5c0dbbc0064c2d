"""Bronze to silver for the three per-employee tables.

``clean`` types, cleans and renames in one projection; ``silver_frame`` adds the repeatable
deduplication (one aggregate, one shuffle on the cleaned id). ``run_silver_job`` is the file
job: it reads ``<bronze>/<table>``, keeps the old silver table when bronze is empty, and
replaces ``<silver>/<table>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce_lake.functions.columns import quoted
from workforce_lake.operators.columns import audit_columns, drop_audit_columns
from workforce_lake.operators.dedup import dedup_by_key
from workforce_lake.functions.cleansing import (
    BUSINESS_TRAVEL_LABELS,
    FALSE_TOKENS,
    INTEGER_PATTERN,
    MARITAL_STATUSES,
    TRUE_TOKENS,
)
from workforce_lake.plans.contracts import EMPLOYEE_SURVEY, GENERAL_DATA, MANAGER_SURVEY, TableContract
from workforce_lake.sources.storage import is_empty, read_parquet, refresh_registered, table_path, write_parquet


def clean(df: DataFrame, contract: TableContract) -> DataFrame:
    """Typed, cleaned and renamed rows, not yet deduplicated.

    Contract columns come first in contract order, other input columns follow unchanged;
    audit columns of the input are dropped. A contract column missing from the input raises.
    """
    df = drop_audit_columns(df)
    missing = [c for c in contract.landing_columns if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.table}: landing columns missing: {missing}")
    known = set(contract.landing_columns)
    extras = [quoted(c) for c in df.columns if c not in known]
    return df.select(*[c.expression() for c in contract.columns], *extras)


def silver_frame(df: DataFrame, contract: TableContract) -> DataFrame:
    """Clean, then keep one row per cleaned key (the first by the other columns, NULLs last)."""
    return dedup_by_key(clean(df, contract), contract.key)


def run_silver_job(spark: SparkSession, contract: TableContract, bronze_root: str,
                   silver_root: str, loaded_at: dt.datetime | None = None) -> int | None:
    """Rebuild ``<silver_root>/<table>`` from ``<bronze_root>/<table>``.

    Returns the rows written, or None when bronze is empty and the old table was kept.
    """
    source = table_path(bronze_root, contract.table)
    target = table_path(silver_root, contract.table)
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("silver job would overwrite its own input")
    bronze = read_parquet(spark, source)
    if is_empty(bronze):
        return None
    out = audit_columns(silver_frame(bronze, contract), source, loaded_at)
    write_parquet(out, target)
    refresh_registered(spark, contract.table)
    return read_parquet(spark, target).count()


# --- The same silver rules in portable SQL (DuckDB dialect), used to test the plans above. ---

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_rule(rule: str, col: str) -> str:
    c = f'"{col}"'
    v = f"lower(trim({c}, ' '))"
    if rule == "int":
        return f"TRY_CAST(regexp_extract(trim({c}, ' '), '{INTEGER_PATTERN}', 1) AS INTEGER)"
    if rule == "bool":
        return (f"CASE WHEN {v} IN ({_sql_list(TRUE_TOKENS)}) THEN true "
                f"WHEN {v} IN ({_sql_list(FALSE_TOKENS)}) THEN false END")
    if rule == "travel":
        whens = " ".join(f"WHEN '{k}' THEN '{lab}'" for k, lab in BUSINESS_TRAVEL_LABELS.items())
        return f"CASE {v} {whens} END"
    if rule == "marital":
        return f"CASE WHEN {v} IN ({_sql_list(MARITAL_STATUSES)}) THEN {c} END"
    return c


def sql_rule(rule: str, col: str) -> str:
    """The SQL expression of one cleaning rule applied to raw column ``col``."""
    return _sql_rule(rule, col)


def cleaned_sql(contract: TableContract) -> str:
    """SELECT producing the cleaned, not yet deduplicated rows of ``contract``."""
    cols = ",\n    ".join(f"{_sql_rule(c.rule, c.landing)} AS {c.silver}" for c in contract.columns)
    return f"SELECT\n    {cols}\n  FROM {contract.table}"


def silver_sql(contract: TableContract) -> str:
    """SELECT producing the silver rows of ``contract`` from the raw table of the same name."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in contract.silver_columns[1:])
    return (f"SELECT * FROM ({cleaned_sql(contract)}) "
            f"QUALIFY row_number() OVER (PARTITION BY {contract.key} ORDER BY {order}) = 1")


# Silver general_data, employee_survey_data and manager_survey_data in SQL.
SILVER_GENERAL_SQL = silver_sql(GENERAL_DATA)
SILVER_EMPLOYEE_SURVEY_SQL = silver_sql(EMPLOYEE_SURVEY)
SILVER_MANAGER_SURVEY_SQL = silver_sql(MANAGER_SURVEY)
