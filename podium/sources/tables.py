"""Readers for the stored staging tables.

Each reader takes the folder that holds the tables and returns a typed
DataFrame. Columns are selected by name and cast to the declared schema, so
that Parquet column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.schema import ENTRY_SCHEMA, LINE_SCHEMA, LOOKUP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` (order, names and types)."""
    df = spark.read.parquet(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_entry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging entries: one row per athlete, contest label, edition and team."""
    return read_typed(spark, table_path(data_dir, "entry_rows"), ENTRY_SCHEMA)


def read_noc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committee code lookup, exactly as stored."""
    return read_typed(spark, table_path(data_dir, "noc_codes"), LOOKUP_SCHEMA)


def read_host_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host cities and the country of each."""
    return spark.read.parquet(table_path(data_dir, "host_cities")).select("city", "country")


def read_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines, one row per physical line."""
    return read_typed(spark, table_path(data_dir, "entry_lines"), LINE_SCHEMA)
