"""The whole import from delivered CSV files: load, set malformed lines aside,
build, store and audit the model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.plans.importing import import_model
from podium.schema import LOOKUP_SCHEMA, MODEL_TABLES
from podium.sources.csv_files import load_lookup_csv, read_raw_lines
from podium.sources.delivered import store_entry_lines
from podium.sources.sinks import latest_version, read_table, replace_table, row_count_table


def import_csv_files(spark: SparkSession, entries_path: str, lookup_path: str, path: str) -> DataFrame:
    """Import the entry files under ``entries_path`` with the code lookup file at
    ``lookup_path`` into new versions of the tables under ``path``.

    ``path`` then holds ``staging`` (typed rows of well-formed lines),
    ``quarantine`` (malformed lines and why), ``lookup``, and ``model`` with its
    key and link audits. One row per table: table, n_rows, repeats counted. A
    delivery may be split into any number of files, each with the header first.
    """
    staging_path, quarantine_path, lookup_table = (os.path.join(path, name) for name in ("staging", "quarantine", "lookup"))
    staging = store_entry_lines(read_raw_lines(spark, entries_path), staging_path, quarantine_path)
    replace_table(load_lookup_csv(spark, lookup_path), lookup_table)
    lookup = read_table(spark, lookup_table, LOOKUP_SCHEMA)
    model = import_model(staging, lookup, os.path.join(path, "model"))
    rejects = spark.read.parquet(latest_version(spark, quarantine_path))
    loaded = [("staging", staging.count()), ("rejects", rejects.count()), ("lookup", lookup.count())]
    return row_count_table(spark, [*loaded, *((name, model.rows[name]) for name in MODEL_TABLES)])
