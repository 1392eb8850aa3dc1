"""Incremental refresh: fold newly delivered lines into staging and bring the
model up to date, equal to a full import of everything loaded.

Every delivered data line is parsed once and appended, with its line id, its
parse outcome and the id of the run that appended it, to one delivery table.
That table is the ledger: a line whose id is already there is skipped, so a
repeated run appends nothing. Well-formed lines are staging rows; malformed
ones form the quarantine.

Each model version records the runs it covers. A refresh merges the rows of
the runs not yet covered into the newest model instead of rebuilding it:

* the lookup gains the codes it lacks, the team, contest and edition
  dimensions are merged with the new rows' (the edition keeps the smaller
  city), and each athlete's chosen source row is the smaller of the stored
  choice and the new rows' choice, all of them associative merges;
* the fact table is the stored fact, plus the new rows matched to the stored
  contests, plus every staging row matched to the contests that are new.
  Contests only ever get added, so no stored fact row changes: only the new
  fact rows are written, as one more part of the fact, and the version lists
  its parts. A part written by a run that failed before its version was
  complete is listed by no version, so it is never read.

Only the new rows are aggregated; the stored staging rows are read once, by a
broadcast join against the labels of new contests, and only when there are
new contests. The fact's audits are merged from the stored ones: only keys of
added rows are recounted, and stored orphans are checked against the merged
dimensions. The first run, with no model yet, imports everything, and so does a
run whose loaded entries or code lookup differ from those of the newest model.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from podium.operators.rows import first_row_per_key, sort_slices
from podium.plans.audits import audit_primary_keys, merged_fact_key_audit, merged_foreign_key_audit
from podium.plans.importing import (
    ATHLETE_FIRST,
    ATHLETE_FIRST_SCHEMA,
    COUNTS,
    FACT_PARTITIONS,
    FACT_PARTS,
    FACT_PARTS_SCHEMA,
    FOREIGN_KEY_AUDIT,
    PRIMARY_KEY_AUDIT,
    VersionWriter,
    import_model,
    model_counts_sql,
    read_version,
)
from podium.plans.model import (
    ATHLETE_ORDER,
    Model,
    build_contest,
    build_participation,
    build_team,
    contest_labels,
    missing_codes,
    model_ctes_sql,
    purge_entries,
)
from podium.schema import ATHLETE_SCHEMA, DELIVERY_SCHEMA, ENTRY_COLUMNS, LOOKUP_SCHEMA, MODEL_SCHEMAS, MODEL_TABLES
from podium.session import run_together
from podium.sources.delivered import LOAD_ENTRY_LINES_SQL, parse_data_lines
from podium.sources.sinks import COMPRESSION, new_version_path, path_exists, replace_table, row_count_table, version_paths, write_parquet

RUN = "run"
LEDGER_SCHEMA = StructType([*DELIVERY_SCHEMA.fields, StructField(RUN, StringType())])
RUNS = "_runs"
RUNS_SCHEMA = StructType([StructField(RUN, StringType())])
# The code lookup as given to the run that wrote a version; a different lookup
# changes countries of stored teams, so it calls for a full import.
CODES = "_codes"
# What tells the loaded entries given to that run from others; changed ones can
# lack rows that the model counts, so they too call for a full import.
LOADED = "_loaded"
LOADED_SCHEMA = StructType([StructField("fingerprint", StringType())])
# Up to this many new contests, their labels filter the scan of stored rows.
LABEL_FILTER_LIMIT = 10_000


def _ensure_table(df: DataFrame, path: str) -> None:
    """Create an empty table at ``path`` unless one is there."""
    df.limit(0).write.mode("ignore").parquet(path)


def fold_deliveries(lines: DataFrame, path: str) -> DataFrame:
    """Append the parse of every line not yet recorded at ``path``, tagged with a
    new run id; return the whole delivery table."""
    spark = lines.sparkSession
    _ensure_table(spark.createDataFrame([], LEDGER_SCHEMA), path)
    recorded = spark.read.schema(LEDGER_SCHEMA).parquet(path).select("line_id")
    new_lines = lines.join(recorded, "line_id", "left_anti")
    parsed = parse_data_lines(new_lines).select(*DELIVERY_SCHEMA.fieldNames(), F.lit(uuid.uuid4().hex).alias(RUN))
    parsed.write.mode("append").option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "left_anti")


def rows_fingerprint(df: DataFrame) -> str:
    """A digest of the rows of ``df`` in any order, repeats counted."""
    columns = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    total = lambda *seed: F.sum(F.xxhash64(*seed, *columns).cast("decimal(20,0)"))
    return ":".join(map(str, df.agg(F.count(F.lit(1)), total(), total(F.lit(1))).first()))


def added_fact_rows(
    new_purged: DataFrame, staging: DataFrame, known: DataFrame, known_rows: int | None, contest: DataFrame
) -> DataFrame:
    """Fact rows that a model gains with the purged rows ``new_purged``: those
    matched to the contests ``known`` before, and every row of ``staging``, old
    and new, matched to the contests that ``contest`` has besides."""
    added = _null_safe_anti(contest, known, ["discipline", "sport", "gender"])
    delta = build_participation(new_purged, known, known_rows)
    n_added = added.count()
    if n_added:
        stored_rows = purge_entries(staging)
        if n_added <= LABEL_FILTER_LIMIT:
            # A short list of new labels goes into the scan as a filter, so
            # Parquet skips row groups whose events cannot match.
            labels = [r["label"] for r in contest_labels(added).select("label").distinct().collect()]
            stored_rows = stored_rows.where(F.col("event").isin(labels))
        delta = delta.unionByName(build_participation(stored_rows, added, n_added))
    return delta


def of_same_years(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a stored fact whose keys can equal those of ``rows``: the fact
    lies in folders by year, and only the folders of their years are read."""
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    known = F.col("year").isin([y for y in years if y is not None])
    return fact.where(known | F.col("year").isNull() if None in years else known)


def merge_model(
    prev_version: str,
    prev_rows: dict[str, int],
    staging: DataFrame,
    new_rows: DataFrame,
    runs: DataFrame,
    codes: DataFrame,
    loaded: DataFrame,
    path: str,
) -> None:
    """Write a new model version under ``path``: the version at ``prev_version``
    with the staging rows ``new_rows`` merged in (``staging`` holds every row,
    old and new)."""
    spark = staging.sparkSession
    prev = read_version(spark, prev_version, prev_rows)
    prev_lookup = spark.read.schema(LOOKUP_SCHEMA).parquet(os.path.join(prev_version, "lookup"))
    prev_first = spark.read.schema(ATHLETE_FIRST_SCHEMA).parquet(os.path.join(prev_version, ATHLETE_FIRST))
    new_purged = purge_entries(new_rows)
    out = VersionWriter(spark, path)

    added_codes = missing_codes(new_purged, prev_lookup).select(
        "noc", F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("notes")
    )
    lookup = out.store_side("lookup", prev_lookup.unionByName(added_codes))
    editions = prev.edition.unionByName(new_purged.select("year", "season", "city"))
    candidates = prev_first.withColumnRenamed("athlete_id", "id").unionByName(
        new_purged.select("id", *ATHLETE_FIRST_SCHEMA.fieldNames()[1:])
    )

    def athlete() -> DataFrame:
        slices = sort_slices(candidates, candidates.count())
        first = first_row_per_key(candidates, ["id"], ATHLETE_ORDER, ATHLETE_ORDER, slices).select(
            F.col("id").alias("athlete_id"), *ATHLETE_FIRST_SCHEMA.fieldNames()[1:]
        )
        stored_first = out.store_side(ATHLETE_FIRST, first)
        return out.store("athlete", stored_first.select(*ATHLETE_SCHEMA.fieldNames()))

    # The four dimension merges are independent: their jobs are submitted together.
    _, _, _, contest = run_together(
        [
            lambda: out.store("team", prev.team.unionByName(build_team(new_purged, lookup)).distinct()),
            lambda: out.store("edition", editions.groupBy("year", "season").agg(F.min("city").alias("city"))),
            athlete,
            lambda: out.store("contest", prev.contest.unionByName(build_contest(new_purged)).distinct()),
        ]
    )
    delta = added_fact_rows(new_purged, staging, prev.contest, prev.rows.get("contest"), contest)
    # Only the new fact rows are written, into a folder of their own; the
    # version lists it with the stored parts, so no stored row is copied.
    part = new_version_path(os.path.join(path, "fact_parts"))
    write_parquet(delta, part, FACT_PARTITIONS)
    added_fact = spark.read.schema(MODEL_SCHEMAS["participation"]).parquet(part)
    added_rows = added_fact.count()
    out.rows["participation"] = prev.rows["participation"] + added_rows
    out.store_side(FACT_PARTS, _fact_parts(spark, prev_version).unionByName(spark.createDataFrame([(part,)], FACT_PARTS_SCHEMA)))
    out.store_side(RUNS, runs)
    out.store_side(CODES, codes)
    out.store_side(LOADED, loaded)
    previous_keys = spark.read.parquet(os.path.join(prev_version, PRIMARY_KEY_AUDIT))
    previous_links = spark.read.parquet(os.path.join(prev_version, FOREIGN_KEY_AUDIT))

    def key_audit(merged: Model) -> DataFrame:
        dims = audit_primary_keys(merged, tables=("team", "edition", "athlete", "contest"))
        fact = merged_fact_key_audit(previous_keys, of_same_years(prev.participation, added_fact), added_fact, added_rows)
        return dims.unionByName(fact)

    def link_audit(merged: Model) -> DataFrame:
        return merged_foreign_key_audit(previous_links, merged, added_fact)

    out.commit(primary_keys=key_audit, foreign_keys=link_audit)


def _fact_parts(spark, version: str) -> DataFrame:
    """The folders whose union is the fact table of ``version``."""
    parts = os.path.join(version, FACT_PARTS)
    if path_exists(spark, os.path.join(parts, "_SUCCESS")):
        return spark.read.schema(FACT_PARTS_SCHEMA).parquet(parts)
    return spark.createDataFrame([(os.path.join(version, "participation"),)], FACT_PARTS_SCHEMA)


def _newest(spark, path: str) -> str | None:
    versions = version_paths(spark, path, marker=f"{COUNTS}/_SUCCESS")
    return versions[-1] if versions else None


def _mergeable(version: str, lookup: DataFrame, fingerprint: str) -> bool:
    """Whether new rows can be merged into ``version``: it keeps the side tables
    a merge needs and was built with the same loaded entries and code lookup."""
    spark = lookup.sparkSession
    for side in (RUNS, ATHLETE_FIRST, CODES, LOADED, PRIMARY_KEY_AUDIT, FOREIGN_KEY_AUDIT):
        if not path_exists(spark, os.path.join(version, side, "_SUCCESS")):
            return False
    if spark.read.schema(LOADED_SCHEMA).parquet(os.path.join(version, LOADED)).first()["fingerprint"] != fingerprint:
        return False
    stored = spark.read.schema(LOOKUP_SCHEMA).parquet(os.path.join(version, CODES))
    return stored.exceptAll(lookup).isEmpty() and lookup.exceptAll(stored).isEmpty()


def refresh_model(loaded: DataFrame, lines: DataFrame, lookup: DataFrame, path: str, fingerprint: str | None = None) -> DataFrame:
    """Fold new lines into staging under ``path`` and bring the model there up
    to date; one row per stored table (table, n_rows). ``fingerprint`` changes
    whenever ``loaded`` does; without one, the rows are read to make it."""
    spark = loaded.sparkSession
    if fingerprint is None:
        fingerprint = rows_fingerprint(loaded.select(*ENTRY_COLUMNS))
    source = spark.createDataFrame([(fingerprint,)], LOADED_SCHEMA)
    deliveries = fold_deliveries(lines, os.path.join(path, "deliveries"))
    replace_table(
        deliveries.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "reason"),
        os.path.join(path, "quarantine"),
    )
    good = deliveries.where(F.col("reason").isNull())
    staging = loaded.select(*ENTRY_COLUMNS).unionByName(good.select(*ENTRY_COLUMNS))
    all_runs = deliveries.select(RUN).distinct()
    model_path = os.path.join(path, "model")
    prev = _newest(spark, model_path)
    if prev is None or not _mergeable(prev, lookup, fingerprint):
        model = import_model(staging, lookup, model_path, side_tables={RUNS: all_runs, CODES: lookup, LOADED: source})
        return row_count_table(spark, [(name, model.rows[name]) for name in MODEL_TABLES])

    counts = spark.read.schema("table string, n_rows bigint").parquet(os.path.join(prev, COUNTS)).collect()
    prev_rows = {r["table"]: r["n_rows"] for r in counts}
    covered = spark.read.schema(RUNS_SCHEMA).parquet(os.path.join(prev, RUNS))
    pending = good.join(covered, good[RUN].eqNullSafe(covered[RUN]), "left_anti")
    runs_now = covered.unionByName(deliveries.select(RUN)).distinct()
    if pending.isEmpty():
        return row_count_table(spark, [(name, prev_rows[name]) for name in MODEL_TABLES])
    merge_model(prev, prev_rows, staging, pending.select(*ENTRY_COLUMNS), runs_now, lookup, source, model_path)
    newest = _newest(spark, model_path)
    counts = spark.read.schema("table string, n_rows bigint").parquet(os.path.join(newest, COUNTS))
    return counts


# Equivalent SQL (DuckDB): staging is entry_rows plus every well-formed line.
INCREMENTAL_MODEL_REFRESH_SQL = model_counts_sql(
    f"WITH staging AS (SELECT * FROM entry_rows UNION ALL ({LOAD_ENTRY_LINES_SQL}))"
    + model_ctes_sql("staging", lead=",")
)
