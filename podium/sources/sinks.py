"""Writing tables and query results, and reading them back.

A stored table is a folder of versions. Replacing a table writes a new
version folder, ``v=<time>-<id>``, next to the old ones; readers take the
newest version whose write completed. Nothing is ever deleted, so a reader
never sees a half-replaced table, a failed write leaves the previous version
in force, and a job can be repeated safely. CSV exports use RFC 4180 quoting
and keep NULL apart from empty text, so that every value survives a round trip.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV layout of exports: header row, comma separator, double quotes doubled
# inside quoted fields, blanks kept as written.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# NULL is written as an empty unquoted field and empty text as "". On reading,
# the NULL marker is a character that never occurs in the data, so that only
# the unquoted empty field reads as NULL and "" reads as empty text.
_READ_NULL_MARKER = "\u0000"


# Text may hold line ends, so a CSV file is read by one task; this bounds its size.
CSV_FILE_ROWS = 1_000_000
# Codec of stored Parquet tables; smaller files than Spark's default codec.
COMPRESSION = "zstd"
VERSION_PREFIX = "v="


def new_version_path(root: str) -> str:
    """A fresh version folder under a table root; names sort by creation time."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_paths(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Completed versions under a root, oldest first. A version is complete when
    ``marker`` exists inside it: by default Spark's success marker, written
    when the version's write committed."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, marker)):
                found.append(f"{root.rstrip('/')}/{path.getName()}")
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of every file under ``paths`` (name, size, modification time),
    from the file listing only: equal digests mean unchanged inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            entries.append(f"{path}:missing")
            continue
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str:
    """The newest completed version under a root."""
    versions = version_paths(spark, root, marker)
    if not versions:
        raise FileNotFoundError(f"no completed version of the table at {root}")
    return versions[-1]


# Folders that one task writes at once; the rows of any further ones are sorted first.
OPEN_FOLDERS = 256
_OPEN_FOLDERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_writes: list[str | None] = []
_writes_lock = threading.Lock()


@contextmanager
def _folders_kept_open(spark: SparkSession) -> Iterator[None]:
    """Lets tasks keep a file open in each folder. Writes may overlap: the last
    one to end puts the session's own setting back."""
    with _writes_lock:
        _writes.append(_writes[0] if _writes else spark.conf.get(_OPEN_FOLDERS_SETTING, None))
        spark.conf.set(_OPEN_FOLDERS_SETTING, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        with _writes_lock:
            before = _writes.pop()
            if not _writes:
                spark.conf.set(_OPEN_FOLDERS_SETTING, before) if before else spark.conf.unset(_OPEN_FOLDERS_SETTING)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new Parquet folder at ``path`` (which must not exist).

    With ``partition_by`` every task writes its rows straight into the folders
    of their values, one file in each. The rows are neither shuffled nor sorted
    for it, so no task holds a whole hot value and a large table costs no more
    than its own files.
    """
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if not partition_by:
        writer.parquet(path)
        return
    with _folders_kept_open(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Store ``df`` as the new version of the Parquet table at ``path`` and
    return the version folder. ``columns`` renames the columns by position."""
    if columns is not None:
        df = df.toDF(*columns)
    target = new_version_path(path)
    write_parquet(df, target, partition_by)
    return target


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the newest version of a stored table with its declared schema,
    columns in declared order."""
    df = spark.read.schema(schema).parquet(latest_version(spark, path))
    return df.select(*[f.name for f in schema.fields])


def append_rows(df: DataFrame, path: str) -> None:
    """Append a query result to the newest version of a stored table (or to a
    plain Parquet folder that is only ever appended to)."""
    versions = version_paths(df.sparkSession, path)
    df.write.mode("append").parquet(versions[-1] if versions else path)


def export_query_csv(df: DataFrame, path: str) -> str:
    """Write any query result as a new CSV version under ``path``, with a
    header; returns the version folder."""
    target = new_version_path(path)
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS)
    if len(df.columns) == 1:
        # An empty field alone would leave an empty line, which readers skip.
        writer = writer.option("nullValue", _READ_NULL_MARKER)
    writer.csv(target)
    return target


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read one CSV export folder (a version written by :func:`export_query_csv`)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back the newest CSV export written by :func:`export_query_csv`."""
    return read_csv_folder(spark, latest_version(spark, path), schema)


def row_count_table(spark: SparkSession, counts: Sequence[tuple[str, int]], name: str = "table") -> DataFrame:
    """A small (name, n_rows) result from counts already known to the caller."""
    return spark.createDataFrame(list(counts), f"{name} string, n_rows bigint")
