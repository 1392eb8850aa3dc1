"""Helpers shared by the corpus operators: stored steps, row numbers and bounded samples.

Every operator reads the columns ``doc_id`` and ``text`` and ignores others,
so extra columns and clashing names cannot disturb it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import ensure_shared_dir, work_path

# White space inside and around words: blank, tab, newline, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
# A stored row's number holds its partition above this many bits.
PARTITION_SHIFT = 33


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and a value
    that depends on row order is the same for all who read it.
    """
    spark = df.sparkSession
    ensure_shared_dir(spark)
    path = work_path(spark, "corpus", f"{step}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, step: str, column: str = "row") -> DataFrame:
    """Store ``df`` with a unique number for each row, repeated rows included."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), step)


def row_numbers(df: DataFrame, step: str) -> DataFrame:
    """``document``, all columns of a row, and ``row``, its number; stored, so that both stay together."""
    return numbered(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("document")), step)


def gapless_rank(df: DataFrame, by: list[str], row: str, name: str) -> DataFrame:
    """Number the rows of each group ``by`` from 0 without gaps, in the order of ``row``.

    ``row`` comes from ``numbered``. Rows are numbered within their stored
    partition and shifted by the counts of the partitions before it, so a
    group of any size never meets in one task.
    """
    part = F.shiftrightunsigned(F.col(row), PARTITION_SHIFT).alias("_part")
    keys = [*by, "_part"]
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        df.select(*by, part).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(row)) - 1
    return (
        df.withColumn("_part", part).withColumn("_within", within).join(shifts, keys)
        .withColumn(name, (F.col("_within") + F.col("_shift")).cast("long"))
        .drop("_part", "_within", "_shift")
    )


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the smallest hashes of ``key``.

    Only hashes travel to find the cut, so no task sends more texts than the
    sample holds.
    """
    h = F.xxhash64(key)
    cut = df.select(h.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.filter(h <= F.lit(cut)).limit(rows) if cut is not None else df.limit(0)


def even_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """At most ``rows`` different rows, taken from each value of ``by`` in turn, so that rare values are in it too.

    Only hashes are ranked, and those of a frequent value are first thinned out
    in several tasks.
    """
    marked = df.withColumn("_h", F.xxhash64(*df.columns))
    place = lambda *keys: F.row_number().over(Window.partitionBy(by, *keys).orderBy("_h"))
    smallest = marked.select(by, "_h").distinct().withColumn("_deal", F.pmod("_h", F.lit(64))).withColumn("_place", place("_deal")).filter(F.col("_place") <= rows)
    chosen = smallest.withColumn("_place", place()).orderBy("_place", "_h").limit(rows).select(by, "_h")
    return marked.join(F.broadcast(chosen), [by, "_h"]).dropDuplicates([by, "_h"]).select(df.columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
