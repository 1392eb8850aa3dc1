"""Suggested meanings of codes that the lookup lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.plans.model import MODEL_CTES_SQL, missing_codes

SUGGESTIONS = 5
# Candidates are dealt into blocks; each missing code is sent to every block.
BLOCKS = 16


def plain(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def leading_teams(purged: DataFrame, codes: DataFrame) -> DataFrame:
    """The team name that stands on most rows of each code (noc, team); ties go to
    the smaller name. NULL and blank names don't count."""
    named = purged.where(F.trim("team") != "").join(codes.select("noc"), "noc", "left_semi")
    counted = named.groupBy("noc", "team").agg(F.count(F.lit(1)).alias("_n"))
    # The smallest struct has the most rows.
    return counted.groupBy("noc").agg(F.min(F.struct((-F.col("_n")).alias("_n"), "team")).alias("_first")).select("noc", "_first.team")


def suggest_code_matches(purged: DataFrame, lookup: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """For each code of ``purged`` that ``lookup`` lacks, the ``k`` listed codes
    whose country reads most like the code's team: noc, team, rank, candidate,
    country, similarity (1: equal texts) and n_rows, the candidate's rows.

    Missing codes are few and candidates are dealt into blocks, each of which
    keeps its best ``k`` before they meet.
    """
    missing = leading_teams(purged, missing_codes(purged, lookup).where(F.trim("noc") != ""))
    asked = missing.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    listed = lookup.where((F.trim("noc") != "") & (F.trim("region") != ""))
    candidates = listed.select(F.col("noc").alias("candidate"), F.col("region").alias("country")).distinct()
    candidates = candidates.withColumn("_block", F.pmod(F.xxhash64("candidate", "country"), F.lit(BLOCKS)).cast("int"))
    longer = F.greatest(F.length(plain("team")), F.length(plain("country")))
    scored = asked.join(candidates, "_block").withColumn("similarity", 1 - F.levenshtein(plain("team"), plain("country")) / longer)
    order = [F.desc("similarity"), F.asc("candidate"), F.asc("country")]

    def best(df: DataFrame, *by: str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)

    chosen = best(best(scored, "noc", "_block"), "noc")
    used = purged.groupBy(F.col("noc").alias("candidate")).agg(F.count(F.lit(1)).alias("n_rows"))
    return chosen.join(used, "candidate", "left").select(
        "noc", "team", "rank", "candidate", "country", "similarity", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


# Equivalent SQL (DuckDB).
SUGGEST_CODE_MATCHES_SQL = MODEL_CTES_SQL + f"""
, missing AS (
    SELECT noc, team FROM (
        SELECT noc, team, row_number() OVER (PARTITION BY noc ORDER BY count(*) DESC, team) AS r FROM purged
        WHERE trim(team) <> '' AND trim(noc) <> '' AND noc NOT IN (SELECT noc FROM noc_codes WHERE noc IS NOT NULL)
        GROUP BY noc, team)
    WHERE r = 1
),
scored AS (
    SELECT m.noc, m.team, c.noc AS candidate, c.region AS country,
        1 - levenshtein(lower(trim(m.team)), lower(trim(c.region)))
            / greatest(length(trim(m.team)), length(trim(c.region))) AS similarity
    FROM missing m, (SELECT DISTINCT noc, region FROM noc_codes WHERE trim(noc) <> '' AND trim(region) <> '') c
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY noc ORDER BY similarity DESC, candidate, country) AS rank FROM scored
)
SELECT noc, team, rank, candidate, country, similarity, (SELECT count(*) FROM purged p WHERE p.noc = candidate) AS n_rows
FROM ranked WHERE rank <= {SUGGESTIONS}
"""
