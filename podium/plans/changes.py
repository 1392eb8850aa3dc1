"""What newly delivered rows change in a stored model, row by row.

The model after the delivery is never built: each table's changes follow from
the new rows and the stored table. Teams and contests only gain rows, an
edition can get a smaller host city, an athlete an earlier source row, and the
fact table gains the rows that :func:`podium.plans.refresh.added_fact_rows`
finds. Only athletes of the new rows are looked up in the old ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.plans.model import (
    MODEL_CTES_SQL,
    Model,
    backfill_lookup,
    build_athlete,
    build_contest,
    build_team,
    model_ctes_sql,
    purge_entries,
)
from podium.plans.refresh import added_fact_rows
from podium.schema import ENTRY_COLUMNS, MODEL_TABLES
from podium.session import run_together
from podium.sources.delivered import LOAD_ENTRY_LINES_SQL
from podium.sources.sinks import new_version_path, write_parquet

ADDED, REMOVED = "added", "removed"


def dimension_states(before: Model, loaded: DataFrame, new_rows: DataFrame, lookup: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each dimension, the rows that the delivery can touch as they were and
    as they are after it."""
    purged, new = purge_entries(loaded), purge_entries(new_rows)
    team = build_team(new, backfill_lookup(lookup, new))
    touched = new.select(F.col("id").alias("_id")).distinct()
    theirs = purged.join(touched, purged["id"].eqNullSafe(touched["_id"]), "left_semi")
    cities = before.edition.unionByName(new.select("year", "season", "city").distinct())
    athletes = before.athlete.join(touched, before.athlete["athlete_id"].eqNullSafe(touched["_id"]), "left_semi")
    return {
        "team": (before.team, before.team.unionByName(team).distinct()),
        "edition": (before.edition, cities.groupBy("year", "season").agg(F.min("city").alias("city"))),
        "athlete": (athletes, build_athlete(theirs.unionByName(new))),
        "contest": (before.contest, before.contest.unionByName(build_contest(new)).distinct()),
    }


def model_changes(
    before: Model, loaded: DataFrame, new_rows: DataFrame, lookup: DataFrame
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Added and removed rows of each table when ``new_rows`` join the staging rows
    ``loaded``, from which ``before`` was imported. Rows are compared whole, NULL
    equal to NULL; a row whose values change is removed once and added once."""
    states = dimension_states(before, loaded, new_rows, lookup)
    changes = {name: (after.exceptAll(old), old.exceptAll(after)) for name, (old, after) in states.items()}
    everything = loaded.select(*ENTRY_COLUMNS).unionByName(new_rows.select(*ENTRY_COLUMNS))
    gained = added_fact_rows(
        purge_entries(new_rows), everything, before.contest, before.rows.get("contest"), states["contest"][1]
    )
    changes["participation"] = (gained, gained.limit(0))
    return changes


def refresh_changes(before: Model, loaded: DataFrame, new_rows: DataFrame, lookup: DataFrame, path: str) -> DataFrame:
    """Write the added and removed rows of every table to a new version under
    ``path``, as ``<table>/added`` and ``<table>/removed``; one row per table:
    table, n_added, n_removed."""
    version = new_version_path(path)
    changes = model_changes(before, loaded, new_rows, lookup)

    def store(name: str, kind: str, rows: DataFrame) -> int:
        target = os.path.join(version, name, kind)
        write_parquet(rows, target)
        return rows.sparkSession.read.schema(rows.schema).parquet(target).count()

    sides = [(name, kind, rows) for name in MODEL_TABLES for kind, rows in zip((ADDED, REMOVED), changes[name])]
    counts = run_together([lambda side=side: store(*side) for side in sides])
    rows = [(name, counts[2 * i], counts[2 * i + 1]) for i, name in enumerate(MODEL_TABLES)]
    return loaded.sparkSession.createDataFrame(rows, "table string, n_added bigint, n_removed bigint")


# Equivalent SQL (DuckDB): both models in full, compared as multisets of rows.
_AFTER_SQL = (
    f"WITH staging AS (SELECT * FROM entry_rows UNION ALL ({LOAD_ENTRY_LINES_SQL}))" + model_ctes_sql("staging", lead=",")
)


def _more_rows_sql(name: str, one: str, other: str) -> str:
    return f"(SELECT count(*) FROM (({one} SELECT * FROM {name}) EXCEPT ALL ({other} SELECT * FROM {name})))"


REFRESH_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "table", {_more_rows_sql(name, _AFTER_SQL, MODEL_CTES_SQL)} AS n_added,
    {_more_rows_sql(name, MODEL_CTES_SQL, _AFTER_SQL)} AS n_removed"""
    for name in MODEL_TABLES
)
