"""Integrity audits of the staging tables and of the star model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import audits as ops
from podium.operators.rows import bounded_broadcast
from podium.plans.model import MODEL_CTES_SQL, Model, missing_codes
from podium.schema import ENTRY_TEXT_LIMITS, FOREIGN_KEYS, LOOKUP_TEXT_LIMITS, PRIMARY_KEYS, SEASONS, SEXES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_lookup_codes(purged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes used by purged rows that the lookup lacks (noc, n_rows)."""
    return missing_codes(purged, lookup)


def audit_primary_keys(model: Model, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Repeated or NULL-holding key values of the model tables (all five unless
    ``tables`` names some): table, key_value, n_rows, has_null. The fact has the
    most rows and the widest key, so only its suspect rows are grouped by key."""

    def rows(name: str, keys: tuple[str, ...]) -> DataFrame:
        return ops.suspect_rows(model.participation, keys) if name == "participation" else model.table(name)

    frames = [
        ops.audit_primary_key(rows(name, keys), keys).select(F.lit(name).alias("table"), "*")
        for name, keys in PRIMARY_KEYS.items()
        if tables is None or name in tables
    ]
    return _union(frames)


def merged_fact_key_audit(
    previous: DataFrame, stored_fact: DataFrame, added: DataFrame, added_bound: int | None = None
) -> DataFrame:
    """Primary-key violations of the fact after ``added`` rows join the stored
    fact, from the stored fact's violations (``previous``, rows of table
    ``participation``) without aggregating the whole fact again.

    Only keys of the added rows can change: their counts are the added rows
    plus the stored rows with the same key, found by a broadcast semi-join of
    the stored fact against the added keys. Every other violation stays as it
    was.
    """
    keys = list(PRIMARY_KEYS["participation"])
    added_counts = added.groupBy(*keys).agg(F.count(F.lit(1)).alias("_a"))
    touched = bounded_broadcast(added_counts.select(*keys), added_bound)
    match = reduce(lambda a, b: a & b, [stored_fact[k].eqNullSafe(touched[k]) for k in keys])
    stored_counts = (
        stored_fact.join(touched, match, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("_s"))
    )
    both = reduce(lambda a, b: a & b, [added_counts[k].eqNullSafe(stored_counts[k]) for k in keys])
    combined = added_counts.join(stored_counts, both, "left").select(
        *[added_counts[k] for k in keys], (F.col("_a") + F.coalesce(F.col("_s"), F.lit(0))).alias("n_rows")
    )
    flagged = combined.withColumn("has_null", ops.any_null(keys))
    changed = flagged.where((F.col("n_rows") > 1) | F.col("has_null")).select(
        F.lit("participation").alias("table"), ops.key_json(keys).alias("key_value"), "n_rows", "has_null"
    )
    touched_values = added_counts.select(ops.key_json(keys).alias("key_value"))
    kept = previous.where(F.col("table") == "participation").join(touched_values, "key_value", "left_anti")
    return kept.select("table", "key_value", "n_rows", "has_null").unionByName(changed)


def audit_foreign_keys(model: Model) -> DataFrame:
    """Entries whose athlete, contest, edition or team is missing from its
    dimension: link, key_value, n_rows."""
    frames = [
        ops.audit_foreign_key(model.participation, model.table(parent), keys, model.rows.get(parent)).select(
            F.lit(link).alias("link"), "*"
        )
        for link, parent, keys in FOREIGN_KEYS
    ]
    return _union(frames)


def merged_foreign_key_audit(previous: DataFrame, model: Model, added: DataFrame) -> DataFrame:
    """Orphan keys of the fact after ``added`` rows join it, from the stored
    fact's orphans (``previous``) without reading the whole fact again.

    Dimensions only gain rows, so a stored orphan stays one unless its key now
    has a parent row, and new orphans can only come from the added rows; the
    two are summed per key.
    """
    frames = []
    for link, parent, keys in FOREIGN_KEYS:
        parent_keys = model.table(parent).select(ops.key_json(keys).alias("key_value")).distinct()
        still = previous.where(F.col("link") == link).join(
            bounded_broadcast(parent_keys, model.rows.get(parent)), "key_value", "left_anti"
        )
        fresh = ops.audit_foreign_key(added, model.table(parent), keys, model.rows.get(parent))
        both = still.select("key_value", "n_rows").unionByName(fresh)
        summed = both.groupBy("key_value").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
        frames.append(summed.select(F.lit(link).alias("link"), "key_value", "n_rows"))
    return _union(frames)


def audit_domains(model: Model) -> DataFrame:
    """Seasons outside Summer/Winter and sexes outside M/F:
    table, column, value, n_rows."""
    checks = [("edition", "season", SEASONS), ("athlete", "sex", SEXES)]
    frames = [
        ops.audit_domain(model.table(table), column, allowed).select(
            F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "n_rows"
        )
        for table, column, allowed in checks
    ]
    return _union(frames)


def audit_column_limits(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Values longer than the declared column length, per staging and lookup
    column: table, column, max_length, n_over."""
    entry = ops.audit_column_limits(raw, ENTRY_TEXT_LIMITS).select(F.lit("entry_rows").alias("table"), "*")
    codes = ops.audit_column_limits(lookup, LOOKUP_TEXT_LIMITS).select(F.lit("noc_codes").alias("table"), "*")
    return entry.unionByName(codes)


# Equivalent SQL (DuckDB) for the audits above.
def _json(col: str, text: bool) -> str:
    return f"coalesce(to_json({col}), 'null')" if text else f"coalesce(CAST({col} AS VARCHAR), 'null')"


def _key_json(parts: list[tuple[str, bool]]) -> str:
    return "'[' || " + " || ',' || ".join(_json(c, t) for c, t in parts) + " || ']'"


_KEY_TYPES = {
    "team": [("noc", True), ("team", True)],
    "edition": [("year", False), ("season", True)],
    "athlete": [("athlete_id", False)],
    "contest": [("discipline", True), ("sport", True), ("gender", True)],
    "participation": [
        ("athlete_id", False), ("discipline", True), ("sport", True), ("gender", True),
        ("year", False), ("season", True), ("noc", True), ("team", True),
    ],
}

AUDIT_LOOKUP_CODES_SQL = MODEL_CTES_SQL + """
SELECT noc, count(*) AS n_rows FROM purged
WHERE noc IS NOT NULL AND noc NOT IN (SELECT noc FROM noc_codes WHERE noc IS NOT NULL)
GROUP BY noc
"""
AUDIT_PRIMARY_KEYS_SQL = MODEL_CTES_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", {_key_json(parts)} AS key_value, count(*) AS n_rows,
    ({" OR ".join(f"{c} IS NULL" for c, _ in parts)}) AS has_null
FROM {t} GROUP BY ALL HAVING count(*) > 1 OR bool_or({" OR ".join(f"{c} IS NULL" for c, _ in parts)})
"""
    for t, parts in _KEY_TYPES.items()
)
_LINKS = [("athlete", "athlete"), ("contest", "contest"), ("edition", "edition"), ("team", "team")]
AUDIT_FOREIGN_KEYS_SQL = MODEL_CTES_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{link}' AS link, {_key_json(_KEY_TYPES[parent])} AS key_value, count(*) AS n_rows
FROM participation p
WHERE {" AND ".join(f"p.{c} IS NOT NULL" for c, _ in _KEY_TYPES[parent])}
  AND NOT EXISTS (SELECT 1 FROM {parent} d WHERE {" AND ".join(f"d.{c} = p.{c}" for c, _ in _KEY_TYPES[parent])})
GROUP BY ALL
"""
    for link, parent in _LINKS
)
AUDIT_DOMAINS_SQL = MODEL_CTES_SQL + """
SELECT 'edition' AS "table", 'season' AS "column", season AS value, count(*) AS n_rows
FROM edition WHERE season NOT IN ('Winter', 'Summer') GROUP BY season
UNION ALL
SELECT 'athlete', 'sex', sex, count(*) FROM athlete WHERE sex NOT IN ('M', 'F') GROUP BY sex
"""
AUDIT_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'entry_rows' AS "table", '{c}' AS "column", {n} AS max_length,
    count(*) FILTER (WHERE length({c}) > {n}) AS n_over FROM entry_rows"""
        for c, n in ENTRY_TEXT_LIMITS
    ]
    + [
        f"""SELECT 'noc_codes', '{c}', {n}, count(*) FILTER (WHERE length({c}) > {n}) FROM noc_codes"""
        for c, n in LOOKUP_TEXT_LIMITS
    ]
)
