"""Readers for delivered CSV files on storage.

``read_raw_lines`` turns a folder of CSV files into the raw-lines shape
(line id, file, line number, landing time, text) that the line parser and
the file profiles work on. Line numbers are exact without reading any file
whole and without shuffling lines: every file split is numbered locally, the
splits' line counts are summed in split order, and each line adds the count
of the splits before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.csv_fields import REASON_EMPTY, parse_lines
from podium.plans.lines import file_profile, line_matches, non_ascii_lines
from podium.operators.rows import bounded_broadcast
from podium.plans.model import lookup_with_notes
from podium.schema import LOOKUP_SCHEMA
from podium.sources.delivered import load_entry_lines


_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def byte_size(text: str) -> int:
    """A Spark size setting ("4194304b", "8MB", "64m") in bytes."""
    value = text.strip().lower()
    digits = value.rstrip("kmgb")
    return int(digits) * _UNITS.get(value[len(digits):] or "b", 1)


def split_bound(spark: SparkSession, path: str) -> int:
    """An upper bound on the number of file splits Spark reads under ``path``:
    no split is smaller than the file open cost, so a file of ``n`` bytes gives
    at most ``ceil(n / open cost)`` splits. Uses the file listing only."""
    sc = spark.sparkContext
    jvm = sc._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    smallest = byte_size(spark.conf.get("spark.sql.files.openCostInBytes", "4194304b"))
    files = fs.listFiles(root, True)
    bound = 0
    while files.hasNext():
        size = files.next().getLen()
        bound += max(1, -(-size // smallest))
    return bound


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the CSV files under ``path``: line_id, file,
    line_no (1-based), landed_at (the file's modification time) and text
    (without its newline; a carriage return before it is kept).

    A split's lines sit in one task, in order, with consecutive generated ids;
    so a line's number is its distance from the first id of its split plus the
    lines of the file's earlier splits. Those come from a small per-split
    aggregate, joined back by broadcast when its size bound allows, so the
    lines themselves are never shuffled.

    ``line_id`` is a 64-bit hash of file and line number, stable across runs,
    so re-reading a file gives its lines the same ids.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("text"),
    )
    blocks = lines.groupBy("file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    before = F.sum("_size").over(
        Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select("file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    joined = lines.join(bounded_broadcast(offsets, split_bound(spark, path)), ["file", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(
        F.xxhash64("file", line_no).alias("line_id"),
        "file",
        line_no.alias("line_no"),
        "landed_at",
        "text",
    )


def load_entries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging rows from delivered CSV files: each file's first line is
    its header; malformed lines are left out (see ``entry_line_rejects``)."""
    return load_entry_lines(read_raw_lines(spark, path))


def load_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The code lookup from CSV with a header (``NOC,region,notes``), read by the
    same rules as the entries: an unquoted ``NA`` or empty field is missing, a
    quoted field is text as written, and a missing note reads as empty text.
    Empty lines are skipped; any other malformed line is an error, since codes
    would silently lose their country."""
    lines = read_raw_lines(spark, path).where(F.col("line_no") > 1).select("file", "line_no", "text")
    parsed = parse_lines(lines, "text", LOOKUP_SCHEMA).where(F.coalesce("reason", F.lit("")) != REASON_EMPTY)
    fault = F.concat(F.lit("malformed lookup line "), F.col("line_no"), F.lit(" of "), F.col("file"))
    sound = F.when(F.col("reason").isNull(), F.col("noc")).otherwise(F.raise_error(fault).cast("string"))
    return lookup_with_notes(parsed.select(sound.alias("noc"), "region", "notes"))


def raw_file_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file under ``path``: lines, data lines, header and its width,
    modification time (see :func:`podium.plans.lines.file_profile`)."""
    return file_profile(read_raw_lines(spark, path))


def raw_line_matches(spark: SparkSession, path: str, needle: str) -> DataFrame:
    """Lines of the CSV files under ``path`` that contain ``needle`` (n_lines)."""
    return line_matches(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "text"), needle)


def raw_encoding_check(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file under ``path``, lines holding a character outside ASCII;
    0 means the file is ASCII (file, n_non_ascii)."""
    text = spark.read.option("lineSep", "\n").text(path)
    return non_ascii_lines(text.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")))
