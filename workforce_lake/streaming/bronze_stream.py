"""Landing to bronze as a file stream.

Each landing table has a folder ``<landing>/<table>/`` into which CSV files with the same
header arrive over time. A Structured Streaming query per table reads new files with a fixed
all-string schema and appends them to ``<bronze>/<table>`` through the Parquet file sink. The
checkpoint records which files were read and the sink's commit log records which files were
written, so after a stop the query resumes without reading a file twice or skipping one, and
readers of the bronze folder only see committed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from workforce_lake.operators.columns import AUDIT_SOURCE, AUDIT_TIMESTAMP
from workforce_lake.sources.extracts import LANDING_TABLES
from workforce_lake.sources.storage import CSV_READ_OPTIONS, read_csv_raw, read_parquet, table_path


def all_string_schema(columns: Sequence[str]) -> StructType:
    """A nullable string column per header name, in header order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def header_schema(spark: SparkSession, folder: str) -> StructType:
    """The all-string schema of the CSV files already in ``folder`` (read from the header)."""
    return all_string_schema(read_csv_raw(spark, folder).columns)


def start_table_stream(spark: SparkSession, landing_root: str, bronze_root: str,
                       checkpoint_root: str, table: str, schema: StructType,
                       available_now: bool = True, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    """Start the stream for one table; with ``available_now`` it stops once every file present
    has been processed (in one or more micro-batches)."""
    source = table_path(landing_root, table)
    reader = spark.readStream.schema(schema).options(**{
        k: v for k, v in CSV_READ_OPTIONS.items() if k != "inferSchema"})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(source)
    stamped = rows.select("*", F.current_timestamp().alias(AUDIT_TIMESTAMP),
                          F.lit(source).alias(AUDIT_SOURCE))
    writer = (stamped.writeStream.format("parquet")
              .option("path", table_path(bronze_root, table))
              .option("checkpointLocation", table_path(checkpoint_root, table))
              .outputMode("append")
              .queryName(f"bronze_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def bronze_ingest_stream(spark: SparkSession, landing_root: str, bronze_root: str,
                         checkpoint_root: str, schemas: dict[str, StructType] | None = None,
                         tables: Sequence[str] = LANDING_TABLES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landing file that has arrived, for every table, then report the bronze
    rows per table. Safe to call again: files already ingested are skipped via the
    checkpoint."""
    queries = []
    for t in tables:
        schema = (schemas or {}).get(t) or header_schema(spark, table_path(landing_root, t))
        queries.append(start_table_stream(spark, landing_root, bronze_root, checkpoint_root, t,
                                          schema, True, max_files_per_trigger))
    for q in queries:
        q.awaitTermination()
    counts = [(t, read_parquet(spark, table_path(bronze_root, t)).count()) for t in tables]
    return spark.createDataFrame(counts, "table_name string, cnt_rows bigint")
