"""Integrity audits: each returns the violations of one constraint as rows.

Stored Parquet tables carry no constraints, so keys, references, value domains
and column limits are checked by jobs that report what breaks them and never
change the data. Every audit aggregates before it compares, so the work that
crosses the network is one row per distinct key, not one per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.rows import bounded_broadcast, fits_broadcast


def json_part(c: Column) -> Column:
    """One value rendered as JSON text: strings quoted and escaped, numbers bare,
    NULL as ``null``."""
    wrapped = F.to_json(F.array(c))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def key_json(keys: Sequence[str]) -> Column:
    """The key parts as a compact JSON array, in the given order."""
    return F.concat(F.lit("["), F.concat_ws(",", *[json_part(F.col(k)) for k in keys]), F.lit("]"))


def any_null(keys: Sequence[str]) -> Column:
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return cond


def audit_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part.

    Columns: key_value (JSON array), n_rows, has_null.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    flagged = counted.withColumn("has_null", any_null(keys))
    bad = flagged.where((F.col("n_rows") > 1) | F.col("has_null"))
    return bad.select(key_json(keys).alias("key_value"), "n_rows", "has_null")


def suspect_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose key may repeat or has a NULL part: every row that
    :func:`audit_primary_key` can report, and few others.

    Keys are first counted by a 64-bit hash, so a wide key crosses the network as
    one number. Different keys with equal hashes only add rows to look at. With
    too many repeated hashes to broadcast, all rows are returned.
    """
    digest = F.xxhash64(*keys)
    hashes = df.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    # Kept, so that counting them and joining to them is one aggregation.
    repeated = hashes.where(F.col("_n") > 1).select("_digest").persist()
    if not fits_broadcast(repeated, repeated.count()):
        repeated.unpersist()
        return df
    with_null = any_null(keys)
    again = df.where(~with_null).join(F.broadcast(repeated), digest == F.col("_digest"), "left_semi")
    return df.where(with_null).unionByName(again)


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], parent_rows: int | None = None
) -> DataFrame:
    """Child key values, all parts non-NULL, that match no parent row.

    Columns: key_value (JSON array), n_rows (child rows with that key).
    """
    present = child.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    parent_keys = bounded_broadcast(parent.select(*keys).dropna().distinct(), parent_rows)
    orphans = present.join(parent_keys, list(keys), "left_anti")
    return orphans.select(key_json(keys).alias("key_value"), "n_rows")


def audit_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (exact comparison; NULL passes).

    Columns: value, n_rows.
    """
    bad = df.where(~F.col(column).isin(*allowed))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def audit_column_limits(df: DataFrame, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """For each (column, max_length): values longer than max_length characters.

    One pass over ``df`` computes every count; the result has one row per
    listed column: column, max_length, n_over.
    """
    counts = df.agg(
        *[F.count_if(F.length(F.col(c)) > n).alias(f"_over{i}") for i, (c, n) in enumerate(limits)]
    )
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(n).alias("max_length"), F.col(f"_over{i}").alias("n_over"))
        for i, (c, n) in enumerate(limits)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
