"""Profiling operators: counts and shapes of any DataFrame, as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table, n_rows (repeats included), n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def count_present(column: str) -> Column:
    """Aggregate: non-NULL values of a column."""
    return F.count(column)


def count_unique(column: str) -> Column:
    """Aggregate: exact number of distinct non-NULL values of a column."""
    return F.count_distinct(column)


def count_equal(column: str, value: str) -> Column:
    """Aggregate: rows whose column equals a value exactly."""
    return F.count_if(F.col(column) == value)


def count_prefix(column: str, prefix: str) -> Column:
    """Aggregate: rows whose column starts with a prefix, case-sensitive."""
    return F.count_if(F.col(column).startswith(prefix))


def value_text(df: DataFrame, column: str) -> Column:
    """A column rendered as text: integers in decimal, decimals with all the
    places of their scale (``63.50``), text as it is."""
    return F.col(column).cast("string")


def payload_bytes(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Per row: UTF-8 bytes of the non-NULL values as text, joined by commas
    (a NULL is skipped together with its comma)."""
    columns = list(columns or df.columns)
    return F.octet_length(F.concat_ws(",", *[value_text(df, c) for c in columns]))


def table_volume(df: DataFrame, name: str) -> DataFrame:
    """One row: table, n_rows, n_bytes (sum of row payloads)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(payload_bytes(df)), F.lit(0)).cast("bigint").alias("n_bytes"),
    ).select(F.lit(name).alias("table"), "n_rows", "n_bytes")
