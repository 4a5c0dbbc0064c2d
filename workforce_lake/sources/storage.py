"""Reading and writing lake tables.

A lake table lives at ``<layer root>/<table>`` as unpartitioned Parquet and is replaced whole
on every run. Landing files are header CSV read with every column as a nullable string.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, table: str) -> str:
    """``<root>/<table>`` without a doubled slash."""
    return f"{root.rstrip('/')}/{table}"


# Reader options for landing CSV: all strings, nothing trimmed, and only a truly empty cell
# is NULL. Spark's default null marker is the empty string, which would also turn a quoted
# empty value ("") into NULL; a NUL character never occurs in text exports, so using it as
# the marker keeps "" as an empty string while an empty cell still reads as NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # Standard CSV: a quote inside a quoted cell is doubled, and such a cell may span lines. A
    # file is then read by one task, so large landings should arrive as many part files.
    "escape": '"',
    "multiLine": "true",
}


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every column as a nullable string, values untouched.

    No type inference, no trimming; an empty cell is NULL, ``""`` is an empty string and
    ``NA`` stays text. A missing path raises.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


# The writer options that these reader options restore: "" is quoted, NULL an empty cell.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8", "escape": '"'}


# A clock sheet as CSV takes about a fifth of its space with this codec, which is quick both ways.
LANDING_CODEC = "snappy"
# One task reads a CSV file, so large tables are written as files of at most so many rows.
CSV_FILE_ROWS = 20_000
CODECS_BY_ENDING = {"gz": "gzip", "snappy": "snappy", "lz4": "lz4", "bz2": "bzip2", "deflate": "deflate"}


def write_csv_raw(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace ``path`` with the rows of ``df`` as header CSV that ``read_csv_raw`` reads back unchanged,
    compressed or not."""
    (df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS, compression=compression)
     .csv(path))


def csv_writer_like(df: DataFrame) -> Callable[[DataFrame, str], None]:
    """``write_csv_raw`` with the compression of the CSV files that ``df`` reads."""
    ending = next(iter(df.inputFiles()), "").rsplit(".", 1)[-1]
    return partial(write_csv_raw, compression=CODECS_BY_ENDING.get(ending, "none"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table by directory or glob."""
    return spark.read.parquet(path)


# Clock sheets are the only tables of more columns than this.
WIDE_TABLE_COLUMNS = 100


def parquet_options(columns: int) -> dict[str, str]:
    """Writer options for a table of so many columns. The punches of a clock sheet hardly repeat, so
    dictionaries of their text would take time to build and save no space."""
    return {"parquet.enable.dictionary": "false"} if columns > WIDE_TABLE_COLUMNS else {}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with the rows of ``df`` as Parquet.

    Overwrite removes everything under the path first, including partial output left by an
    earlier run that stopped, so a rerun always leaves exactly one run's rows.
    """
    writer = df.write.mode("overwrite").options(**parquet_options(len(df.columns)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows; reads at most one row."""
    return df.isEmpty()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, on any Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively. Only for paths the caller created in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist, on the same file system."""
    (a, fs), (b, _) = _hadoop_path(spark, source), _hadoop_path(spark, target)
    if fs.exists(b):
        raise FileExistsError(target)
    fs.mkdirs(b.getParent())
    if not fs.rename(a, b):
        raise OSError(f"could not move {source} to {target}")


def modified_at(spark: SparkSession, path: str) -> dt.datetime:
    """When a file or folder was last changed, in UTC."""
    p, fs = _hadoop_path(spark, path)
    return dt.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or the folder set
    on the running context with ``setCheckpointDir``. A session that runs in one process and has
    neither gets a temporary folder; a cluster never does."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if not context.getCheckpointDir() and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    current = context.getCheckpointDir()
    return current.rsplit("/", 1)[0] if current else None


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that need to materialise intermediate tables write them here, so the folder is
    visible to every executor and survives the loss of any one machine. The setting is read
    from the session; it must be set by whoever runs the job.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return table_path(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store the rows in the shared checkpoint folder and cut the lineage,
    so every later use sees the very same values, whatever executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def refresh_registered(spark: SparkSession, table: str) -> None:
    """Let the catalog table ``ext_<table>``, where it exists, see files written since."""
    if spark.catalog.tableExists(f"ext_{table}"):
        spark.catalog.refreshTable(f"ext_{table}")
