"""People behind the athlete ids: ids that probably stand for the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans.model import MODEL_CTES_SQL


def birth_years(purged: DataFrame) -> DataFrame:
    """The earliest birth year that each athlete's rows allow (athlete_id, birth_year)."""
    born = (F.col("year") - F.col("age")).alias("_born")
    known = purged.select(F.col("id").alias("athlete_id"), born).where(F.col("_born").isNotNull())
    return known.groupBy("athlete_id").agg(F.min("_born").alias("birth_year"))


def likely_double_athletes(athlete: DataFrame, purged: DataFrame) -> DataFrame:
    """Athletes who share a name (case and spacing aside), a sex and nearly a
    birth year with another id, grouped by person: group_id (the smallest id),
    athlete_id, name, sex, birth_year.

    Two ids are linked when their birth years differ by one at most, and links
    chain. Within a name and sex, a chain is a run of birth years without a gap,
    so runs are found on the different years alone, a few for any name, and no
    pairs of athletes are made.
    """
    same_name = F.lower(F.trim(F.regexp_replace("name", " +", " ")))
    known = (
        athlete.where(F.col("sex").isNotNull()).withColumn("_name", same_name).where("_name <> ''")
        .join(birth_years(purged), "athlete_id")
        .select("athlete_id", "name", "sex", "birth_year", "_name")
    )
    person = ["_name", "sex"]
    by_year = Window.partitionBy(*person).orderBy("birth_year")
    gap = F.coalesce(F.col("birth_year") - F.lag("birth_year").over(by_year) > 1, F.lit(False)).cast("int")
    years = known.select(*person, "birth_year").distinct().withColumn("_gap", gap)
    runs = years.withColumn("_run", F.sum("_gap").over(by_year)).drop("_gap")
    placed = known.join(runs, [*person, "birth_year"])
    groups = placed.groupBy(*person, "_run").agg(F.min("athlete_id").alias("group_id"), F.count(F.lit(1)).alias("_n"))
    return placed.join(groups.where("_n > 1"), [*person, "_run"]).select("group_id", "athlete_id", "name", "sex", "birth_year")


# Equivalent SQL (DuckDB): links between ids, followed to the smallest id.
LIKELY_DOUBLE_ATHLETES_SQL = MODEL_CTES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, known AS (
    SELECT athlete_id, name, sex, birth_year, lower(trim(regexp_replace(name, ' +', ' ', 'g'))) AS plain
    FROM athlete JOIN (
        SELECT id AS athlete_id, min(year - age) AS birth_year FROM purged
        WHERE year IS NOT NULL AND age IS NOT NULL GROUP BY id) USING (athlete_id)
    WHERE sex IS NOT NULL AND trim(name) <> ''
),
links AS (
    SELECT a.athlete_id AS a, b.athlete_id AS b FROM known a
    JOIN known b ON a.plain = b.plain AND a.sex = b.sex AND abs(a.birth_year - b.birth_year) <= 1
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT min(r.b) AS group_id, k.athlete_id, any_value(k.name) AS name, any_value(k.sex) AS sex, any_value(k.birth_year) AS birth_year
FROM reach r JOIN known k ON k.athlete_id = r.a GROUP BY k.athlete_id HAVING count(*) > 1
"""
