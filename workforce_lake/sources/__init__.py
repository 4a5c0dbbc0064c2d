"""Sources and sinks: landing CSV, Parquet extracts and lake tables."""

from workforce_lake.sources.extracts import LANDING_TABLES, read_extract
from workforce_lake.sources.storage import (
    is_empty,
    read_csv_raw,
    read_parquet,
    shared_work_dir,
    table_path,
    write_parquet,
)

__all__ = [
    "LANDING_TABLES", "is_empty", "read_csv_raw", "read_extract", "read_parquet",
    "shared_work_dir", "table_path", "write_parquet",
]
