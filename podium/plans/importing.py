"""The import job: staging rows and code lookup to a stored, audited star model.

The job purges the staging rows, stores the code lookup and appends the codes
it lacks, builds and stores the four dimensions, then builds the fact table
against the stored contest dimension and stores it partitioned by edition.
Finally it audits keys and references of the stored tables and stores the
violations next to them. Each run writes a complete new model version (all
tables together, row counts last), so a run replaces the model as a whole:
readers never mix tables of two runs, and running the job twice leaves the
same tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from podium.plans import audits
from podium.plans.model import (
    ATHLETE_ORDER,
    MODEL_CTES_SQL,
    Model,
    build_athlete,
    build_contest,
    build_edition,
    build_participation,
    build_team,
    missing_codes,
    purge_entries,
)
from podium.operators.rows import first_row_per_key, sort_slices
from podium.schema import ATHLETE_SCHEMA, LOOKUP_SCHEMA, MODEL_SCHEMAS, MODEL_TABLES
from podium.session import run_together
from podium.sources.sinks import append_rows, latest_version, new_version_path, path_exists, row_count_table, write_parquet

# The fact table is laid out by year, so edition-level reports and year ranges
# read only the folders they need. Text stays out of folder names, which can't
# tell an empty value from NULL.
FACT_PARTITIONS = ("year",)
# Row counts of a model version, written last: a version is complete, and
# visible to readers, once this table is committed.
COUNTS = "_counts"
COUNTS_SCHEMA = "table string, n_rows bigint"


# Where a version keeps the violations its audits found.
PRIMARY_KEY_AUDIT = "_audit/primary_keys"
FOREIGN_KEY_AUDIT = "_audit/foreign_keys"

# In a version built by merging, the fact table is not copied: this side
# table lists the Parquet folders (partitioned by edition) whose union is the
# fact: the fact of the import it started from and one folder per merge.
FACT_PARTS = "_fact_parts"
FACT_PARTS_SCHEMA = "path string"


def read_fact(spark: SparkSession, version: str) -> DataFrame:
    """The fact table of a model version, stored whole or in parts."""
    schema = MODEL_SCHEMAS["participation"]
    parts_path = os.path.join(version, FACT_PARTS)
    if path_exists(spark, os.path.join(parts_path, "_SUCCESS")):
        parts = [r["path"] for r in spark.read.schema(FACT_PARTS_SCHEMA).parquet(parts_path).collect()]
    else:
        parts = [os.path.join(version, "participation")]
    frames = [spark.read.schema(schema).parquet(part).select(*schema.fieldNames()) for part in parts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_version(spark: SparkSession, version: str, rows: dict[str, int]) -> Model:
    """The tables of one model version folder, read with their declared schemas."""
    tables = {
        name: spark.read.schema(MODEL_SCHEMAS[name]).parquet(os.path.join(version, name)).select(
            *MODEL_SCHEMAS[name].fieldNames()
        )
        for name in MODEL_TABLES
        if name != "participation"
    }
    return Model(**tables, participation=read_fact(spark, version), rows=dict(rows), location=version)


def load_model(spark: SparkSession, path: str) -> Model:
    """The newest complete model stored under ``path``, with its stored row counts."""
    version = latest_version(spark, path, marker=f"{COUNTS}/_SUCCESS")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(version, COUNTS)).collect()
    return read_version(spark, version, {r["table"]: r["n_rows"] for r in counts})


def store_lookup(lookup: DataFrame, purged: DataFrame, path: str) -> DataFrame:
    """Store the lookup at ``path``, then append one row with NULL region and
    notes for every code of the purged rows that it lacks."""
    spark = lookup.sparkSession
    write_parquet(lookup, path)
    stored = spark.read.schema(LOOKUP_SCHEMA).parquet(path)
    added = missing_codes(purged, stored).select(
        "noc", F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("notes")
    )
    append_rows(added, path)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)


# Side table kept for incremental refreshes: each athlete's chosen source row
# with all its sort columns, so that a later choice can be merged with it.
ATHLETE_FIRST = "_athlete_first"
ATHLETE_FIRST_SCHEMA = StructType(
    [ATHLETE_SCHEMA["athlete_id"], StructField("year", IntegerType()), *ATHLETE_SCHEMA.fields[1:]]
)


def athlete_first_rows(purged: DataFrame, slices: int = 1) -> DataFrame:
    """Each athlete's chosen source row with its sort columns (athlete_id, year,
    name, sex, age, height, weight)."""
    first = first_row_per_key(purged, ["id"], ATHLETE_ORDER, ATHLETE_ORDER, slices)
    return first.select(F.col("id").alias("athlete_id"), *ATHLETE_FIRST_SCHEMA.fieldNames()[1:])


class VersionWriter:
    """Writes the tables of one new model version under a root folder.

    ``store`` writes a model table and records its row count, which the files'
    footers tell; ``commit`` audits the stored tables and writes the row counts
    last, which makes the version complete and visible to :func:`load_model`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.version = new_version_path(path)
        self.rows: dict[str, int] = {}

    def location(self, name: str) -> str:
        return os.path.join(self.version, name)

    def store(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        write_parquet(df, self.location(name), partition_by)
        stored = self.spark.read.schema(MODEL_SCHEMAS[name]).parquet(self.location(name))
        self.rows[name] = stored.count()
        return stored

    def store_side(self, name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, self.location(name))
        return self.spark.read.schema(df.schema).parquet(self.location(name))

    def commit(
        self,
        audit: bool = True,
        primary_keys: Callable[[Model], DataFrame] | None = None,
        foreign_keys: Callable[[Model], DataFrame] | None = None,
    ) -> Model:
        """Audit the stored tables (``primary_keys`` and ``foreign_keys`` may
        supply the audits) and write the row counts, which completes the
        version."""
        stored = read_version(self.spark, self.version, self.rows)
        if audit:
            key_audit = (primary_keys or audits.audit_primary_keys)(stored)
            link_audit = (foreign_keys or audits.audit_foreign_keys)(stored)
            run_together(
                [
                    lambda: write_parquet(key_audit, self.location(PRIMARY_KEY_AUDIT)),
                    lambda: write_parquet(link_audit, self.location(FOREIGN_KEY_AUDIT)),
                ]
            )
        counts = row_count_table(self.spark, [(name, self.rows[name]) for name in MODEL_TABLES])
        write_parquet(counts.coalesce(1), self.location(COUNTS))
        return stored


def import_model(
    raw: DataFrame,
    lookup: DataFrame,
    path: str,
    audit: bool = True,
    side_tables: dict[str, DataFrame] | None = None,
) -> Model:
    """Run the whole import into a new model version under ``path`` and return
    the stored model. Readers keep seeing the previous version until this one
    is complete. ``side_tables`` are stored in the version as they are; with
    them the version also keeps what an incremental refresh needs."""
    spark = raw.sparkSession
    out = VersionWriter(spark, path)
    purged = purge_entries(raw)
    full_lookup = store_lookup(lookup, purged, out.location("lookup"))

    def athlete() -> DataFrame:
        slices = sort_slices(purged, raw.count())
        if side_tables is None:
            return out.store("athlete", build_athlete(purged, slices))
        first = out.store_side(ATHLETE_FIRST, athlete_first_rows(purged, slices))
        for name, df in side_tables.items():
            out.store_side(name, df)
        return out.store("athlete", first.select(*ATHLETE_SCHEMA.fieldNames()))

    # The four dimensions are independent: their jobs are submitted together.
    _, _, _, contest = run_together(
        [
            lambda: out.store("team", build_team(purged, full_lookup)),
            lambda: out.store("edition", build_edition(purged)),
            athlete,
            lambda: out.store("contest", build_contest(purged)),
        ]
    )
    out.store("participation", build_participation(purged, contest, out.rows["contest"]), FACT_PARTITIONS)
    return out.commit(audit)


def import_and_normalize(raw: DataFrame, lookup: DataFrame, path: str) -> DataFrame:
    """Import into a new model version under ``path``; one row per stored
    table: table, n_rows."""
    model = import_model(raw, lookup, path)
    return row_count_table(raw.sparkSession, [(name, model.rows[name]) for name in MODEL_TABLES])


def model_counts_sql(ctes: str) -> str:
    """Equivalent SQL (DuckDB): rows of each model table, given the model CTEs."""
    return ctes + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS "table", count(*) AS n_rows FROM {name}""" for name in MODEL_TABLES
    )


IMPORT_AND_NORMALIZE_SQL = model_counts_sql(MODEL_CTES_SQL)
