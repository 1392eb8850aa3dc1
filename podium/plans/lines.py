"""Profiles of raw delivered lines: what arrived, before any parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.csv_fields import strip_trailing_cr

# Any character outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def file_profile(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, data lines, header text and width, landing time
    (file, n_lines, n_data_lines, header, n_columns, landed_at)."""
    profiled = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, strip_trailing_cr(F.col("text")))).alias("header"),
        F.min("landed_at").alias("landed_at"),
    )
    return profiled.select(
        "file",
        "n_lines",
        (F.col("n_lines") - 1).alias("n_data_lines"),
        "header",
        F.size(F.split(F.col("header"), ",", -1)).cast("int").alias("n_columns"),
        "landed_at",
    ).orderBy("landed_at", "file")


def line_matches(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle``, case-sensitive, headers and repeats included (n_lines)."""
    return lines.agg(F.count_if(F.col("text").contains(needle)).alias("n_lines"))


def non_ascii_lines(lines: DataFrame) -> DataFrame:
    """Per file, lines holding a character outside ASCII; 0 means an ASCII file
    (file, n_non_ascii)."""
    return lines.groupBy("file").agg(F.count_if(F.col("text").rlike(NON_ASCII)).alias("n_non_ascii")).orderBy("file")


# Equivalent SQL (DuckDB) for the profiles above, over entry_lines.
FILE_PROFILE_SQL = """
SELECT file, count(*) AS n_lines, count(*) - 1 AS n_data_lines,
    max(CASE WHEN line_no = 1 THEN
        CASE WHEN ends_with(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END END) AS header,
    len(string_split(max(CASE WHEN line_no = 1 THEN
        CASE WHEN ends_with(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END END), ','))::INTEGER AS n_columns,
    timezone('UTC', min(landed_at)) AS landed_at
FROM entry_lines GROUP BY file ORDER BY landed_at, file
"""
LINE_MATCHES_SQL = "SELECT count(*) FILTER (WHERE contains(text, 'Jaka')) AS n_lines FROM entry_lines"
NON_ASCII_LINES_SQL = """
SELECT file, count(*) FILTER (WHERE regexp_matches(text, '[^\\x00-\\x7F]')) AS n_non_ascii
FROM entry_lines GROUP BY file ORDER BY file
"""
