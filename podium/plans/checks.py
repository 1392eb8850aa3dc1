"""Sanity counts of the import and data volumes of the model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import profile
from podium.plans.model import MODEL_CTES_SQL, Model
from podium.schema import ENTRY_COLUMNS, MODEL_TABLES

# Name prefix counted by the import checks unless another is given.
DEFAULT_NAME_PREFIX = "Jaka"


def table_shape(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows and columns of the staging table and the code lookup."""
    return profile.table_shape(raw, "entry_rows").unionByName(profile.table_shape(lookup, "noc_codes"))


def count_present_codes(full_lookup: DataFrame) -> DataFrame:
    """Non-NULL codes of the backfilled lookup, repeats counted (n_present)."""
    return full_lookup.agg(profile.count_present("noc").alias("n_present"))


def count_athletes(purged: DataFrame) -> DataFrame:
    """Distinct non-NULL athlete ids among purged rows (n_athletes)."""
    return purged.agg(profile.count_unique("id").alias("n_athletes"))


def count_golds(purged: DataFrame, column: str = "medal", value: str = "Gold") -> DataFrame:
    """Purged rows whose column equals the value exactly (n_rows)."""
    return purged.agg(profile.count_equal(column, value).alias("n_rows"))


def count_name_prefix(purged: DataFrame, prefix: str = DEFAULT_NAME_PREFIX) -> DataFrame:
    """Purged rows whose name starts with the prefix (n_rows)."""
    return purged.agg(profile.count_prefix("name", prefix).alias("n_rows"))


def import_checks(purged: DataFrame, full_lookup: DataFrame, prefix: str = DEFAULT_NAME_PREFIX) -> DataFrame:
    """The post-import sanity counts as (check, value) rows. The counts over
    purged rows share one pass."""
    counts = purged.agg(
        F.count(F.lit(1)).alias("purged_rows"),
        profile.count_unique("id").alias("athletes"),
        profile.count_equal("medal", "Gold").alias("golds"),
        profile.count_prefix("name", prefix).alias("name_prefix"),
    )
    codes = full_lookup.agg(profile.count_present("noc").alias("lookup_codes"))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("value")) for n in names]
        return df.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.*")

    width = purged.sparkSession.range(1).select(
        F.lit("purged_columns").alias("check"), F.lit(len(ENTRY_COLUMNS)).cast("bigint").alias("value")
    )
    parts = [
        rows(counts, ["purged_rows"]),
        width,
        rows(codes, ["lookup_codes"]),
        rows(counts, ["athletes", "golds", "name_prefix"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_volumes(m: Model) -> DataFrame:
    """Rows and payload bytes per model table, plus a ``total`` row over all
    five (every table counts, whatever its size)."""
    per_table = reduce(
        lambda a, b: a.unionByName(b), [profile.table_volume(m.table(n), n) for n in MODEL_TABLES]
    )
    total = per_table.agg(
        F.lit("total").alias("table"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
    )
    return per_table.unionByName(total)


# Equivalent SQL (DuckDB) for the counts above.
TABLE_SHAPE_SQL = """
SELECT 'entry_rows' AS "table", count(*) AS n_rows, 15 AS n_columns FROM entry_rows
UNION ALL
SELECT 'noc_codes', count(*), 3 FROM noc_codes
"""
COUNT_PRESENT_CODES_SQL = MODEL_CTES_SQL + "SELECT count(noc) AS n_present FROM lookup"
COUNT_ATHLETES_SQL = MODEL_CTES_SQL + "SELECT count(DISTINCT id) AS n_athletes FROM purged"
COUNT_GOLDS_SQL = MODEL_CTES_SQL + "SELECT count(*) AS n_rows FROM purged WHERE medal = 'Gold'"
COUNT_NAME_PREFIX_SQL = MODEL_CTES_SQL + "SELECT count(*) AS n_rows FROM purged WHERE starts_with(name, 'Jaka')"
IMPORT_CHECKS_SQL = MODEL_CTES_SQL + """
SELECT 'purged_rows' AS "check", count(*) AS value FROM purged
UNION ALL SELECT 'purged_columns', 15
UNION ALL SELECT 'lookup_codes', count(noc) FROM lookup
UNION ALL SELECT 'athletes', count(DISTINCT id) FROM purged
UNION ALL SELECT 'golds', count(*) FROM purged WHERE medal = 'Gold'
UNION ALL SELECT 'name_prefix', count(*) FROM purged WHERE starts_with(name, 'Jaka')
"""


def _payload(columns: list[str]) -> str:
    return "strlen(concat_ws(',', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in columns) + "))"


TABLE_VOLUMES_SQL = MODEL_CTES_SQL + f""",
volumes AS (
    SELECT 'team' AS "table", count(*) AS n_rows, coalesce(sum({_payload(["noc", "team", "country", "notes"])}), 0) AS n_bytes FROM team
    UNION ALL
    SELECT 'edition', count(*), coalesce(sum({_payload(["year", "season", "city"])}), 0) FROM edition
    UNION ALL
    SELECT 'athlete', count(*), coalesce(sum({_payload(["athlete_id", "name", "sex", "age", "height", "weight"])}), 0) FROM athlete
    UNION ALL
    SELECT 'contest', count(*), coalesce(sum({_payload(["discipline", "sport", "gender"])}), 0) FROM contest
    UNION ALL
    SELECT 'participation', count(*), coalesce(sum({_payload(["athlete_id", "discipline", "sport", "gender", "year", "season", "noc", "team", "medal"])}), 0) FROM participation
)
SELECT "table", n_rows, n_bytes::BIGINT AS n_bytes FROM volumes
UNION ALL
SELECT 'total', sum(n_rows)::BIGINT, sum(n_bytes)::BIGINT FROM volumes
"""
