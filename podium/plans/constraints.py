"""A model that satisfies its constraints, with the offending rows set aside.

Parquet tables can't enforce keys, links or allowed values, so this job does it
once per import. Dimensions are judged first, then the fact table against the
dimension rows that stay. Each table is written once, split into a folder of
rows that stay and one of rows that were removed, with the rule they broke.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from podium.operators.audits import any_null
from podium.operators.rows import bounded_broadcast
from podium.plans.model import MODEL_CTES_SQL, Model
from podium.schema import FOREIGN_KEYS, MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS, SEASONS, SEXES
from podium.session import run_together
from podium.sources.sinks import new_version_path, write_parquet

DIMENSIONS = tuple(name for name in MODEL_TABLES if name != "participation")
# Checked columns and their allowed values; NULL passes.
DOMAINS = {"edition": ("season", SEASONS), "athlete": ("sex", SEXES)}

# Rules a removed row can break; a missing parent is named after its link.
NULL_KEY = "null_key"
BAD_VALUE = "bad_value"
NO_PARENT = "no_parent_"
REPEATED_KEY = "repeated_key"

# What a stored table says about each row besides its own columns: the broken
# rule (NULL for a row that stays) and how often the row stood in the input.
VERDICT = [StructField("rule", StringType()), StructField("n_rows", LongType()), StructField("kept", BooleanType())]


def counted(df: DataFrame) -> DataFrame:
    """The different rows of ``df`` and how often each stands (n_rows)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_rows"))


def one_per_key(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Different rows with ``n_rows`` and ``rule`` to rows with a verdict.

    Of the rows without a broken rule that share a key, the first by the other
    columns (NULLs last) stays, once. The rest is removed as a repeated key,
    so the choice depends on the rows alone. Repeats were counted before, so a
    key that many rows share isn't gathered here.
    """
    columns = [c for c in marked.columns if c not in ("n_rows", "rule")]
    others = [F.asc_nulls_last(c) for c in columns if c not in keys]
    # A table whose key is all its columns has nothing left to order by.
    place = F.row_number().over(Window.partitionBy("rule", *keys).orderBy(*(others or keys)))
    stays = F.col("rule").isNull() & (place == 1)

    def verdict(rule, n, kept: bool):
        return F.struct(rule.cast("string").alias("rule"), n.cast("long").alias("n_rows"), F.lit(kept).alias("kept"))

    split = F.array(verdict(F.lit(None), F.lit(1), True), verdict(F.lit(REPEATED_KEY), F.col("n_rows") - 1, False))
    gone = F.array(verdict(F.coalesce("rule", F.lit(REPEATED_KEY)), F.col("n_rows"), False))
    verdicts = marked.withColumn("_verdicts", F.when(stays, split).otherwise(gone))
    return verdicts.select(*columns, F.inline("_verdicts")).where(F.col("n_rows") > 0)


def judge_dimension(name: str, df: DataFrame) -> DataFrame:
    """Verdicts on a dimension: no part of a key is NULL, a checked column holds
    an allowed value or NULL, and no key stands twice."""
    keys = PRIMARY_KEYS[name]
    rule = F.when(any_null(keys), NULL_KEY)
    if name in DOMAINS:
        column, allowed = DOMAINS[name]
        rule = rule.when(~F.col(column).isin(*allowed), BAD_VALUE)
    return one_per_key(counted(df).withColumn("rule", rule), keys)


def judge_fact(fact: DataFrame, dimensions: Model) -> DataFrame:
    """Verdicts on the fact table: no part of a key is NULL, every link finds a
    row of ``dimensions``, whose keys are unique, and no key stands twice."""
    keys = PRIMARY_KEYS["participation"]
    rows, rule = counted(fact), F.when(any_null(keys), NULL_KEY)
    for link, parent, parts in FOREIGN_KEYS:
        present = dimensions.table(parent).select(*parts, F.lit(True).alias(f"_{link}"))
        rows = rows.join(bounded_broadcast(present, dimensions.rows.get(parent)), list(parts), "left")
        rule = rule.when(F.col(f"_{link}").isNull(), NO_PARENT + link)
    return one_per_key(rows.withColumn("rule", rule).select(*fact.columns, "n_rows", "rule"), keys)


def _verdicts(spark: SparkSession, version: str, name: str) -> DataFrame:
    schema = StructType([*MODEL_SCHEMAS[name].fields, *VERDICT])
    return spark.read.schema(schema).parquet(os.path.join(version, name))


def read_kept(spark: SparkSession, version: str, name: str) -> DataFrame:
    """Rows of a table that satisfy every constraint."""
    return _verdicts(spark, version, name).where("kept").select(*MODEL_SCHEMAS[name].fieldNames())


def read_removed(spark: SparkSession, version: str, name: str) -> DataFrame:
    """Rows of a table that were removed: its columns, ``rule`` and ``n_rows``,
    the number of times the row was removed."""
    return _verdicts(spark, version, name).where("NOT kept").drop("kept")


def constrain_model(m: Model, path: str) -> tuple[Model, dict[str, int]]:
    """Store a new version of the constrained tables under ``path``; the model of
    the rows that stay, and how many rows each table lost."""
    spark = m.participation.sparkSession
    version = new_version_path(path)
    kept: dict[str, int] = {}
    removed: dict[str, int] = {}

    def store(name: str, verdicts: DataFrame, *folders: str) -> DataFrame:
        write_parquet(verdicts, os.path.join(version, name), ("kept", *folders))
        counts = {r["kept"]: r["n"] for r in _verdicts(spark, version, name).groupBy("kept").agg(F.sum("n_rows").alias("n")).collect()}
        kept[name], removed[name] = counts.get(True, 0), counts.get(False, 0)
        return read_kept(spark, version, name)

    # Each dimension is judged by itself, so their jobs are submitted together.
    tables = run_together([lambda name=name: store(name, judge_dimension(name, m.table(name))) for name in DIMENSIONS])
    dimensions = Model(**dict(zip(DIMENSIONS, tables)), participation=m.participation, rows=dict(kept))
    fact = store("participation", judge_fact(m.participation, dimensions), "year")
    return Model(**dict(zip(DIMENSIONS, tables)), participation=fact, rows=dict(kept), location=version), removed


def enforce_constraints(m: Model, path: str) -> DataFrame:
    """Store the constrained model; one row per table: table, n_kept, n_removed."""
    stored, removed = constrain_model(m, path)
    counts = [(name, stored.rows[name], removed[name]) for name in MODEL_TABLES]
    return m.participation.sparkSession.createDataFrame(counts, "table string, n_kept bigint, n_removed bigint")


# Equivalent SQL (DuckDB): different keys among the rows that break no rule.
_LINKS_SQL = " AND ".join(
    f"({', '.join(keys)}) IN (SELECT ({', '.join(keys)}) FROM {parent}_ok)" for _, parent, keys in FOREIGN_KEYS
)
_RULES_SQL = {"edition": "season IN ('Winter', 'Summer')", "athlete": "coalesce(sex IN ('M', 'F'), TRUE)", "participation": _LINKS_SQL}
ENFORCE_CONSTRAINTS_SQL = (
    MODEL_CTES_SQL
    + "".join(
        f""", {name}_ok AS (SELECT DISTINCT {', '.join(keys)} FROM {name}
    WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} AND {_RULES_SQL.get(name, 'TRUE')})
"""
        for name, keys in PRIMARY_KEYS.items()
    )
    + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS "table", (SELECT count(*) FROM {name}_ok) AS n_kept,
    (SELECT count(*) FROM {name}) - (SELECT count(*) FROM {name}_ok) AS n_removed"""
        for name in MODEL_TABLES
    )
)
