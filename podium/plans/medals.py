"""Medal tables and participation counts over the star model.

Counts run over entries (fact rows): a team medal counts once per member, and
an athlete with two entries counts twice. Joins to dimensions use the stored
row counts to decide on broadcasting (see :meth:`Model.dim`); aggregation is
partial on every map task, so a country or code holding a large share of the
rows still crosses the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.plans.model import MODEL_CTES_SQL, Model

GOLD = "Gold"
# Default veteran threshold, in years.
VETERAN_AGE = 50


def with_country(m: Model, entries: DataFrame | None = None) -> DataFrame:
    """Entries joined to the team dimension on (noc, team): once per matching
    team row, dropped when none matches."""
    entries = m.participation if entries is None else entries
    teams = m.dim("team").select("noc", "team", "country")
    return entries.join(teams, ["noc", "team"])


def leading_country(entries_with_country: DataFrame) -> DataFrame:
    """One row: the non-NULL country with the most entries, the smallest name
    among ties; NULL when there is none (country)."""
    counted = (
        entries_with_country.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("_rank"), F.col("country").alias("_c")))
    return counted.agg(best.alias("_best")).select(F.col("_best._c").alias("country"))


def _by_country(entries: DataFrame, measure: str) -> DataFrame:
    counted = entries.groupBy("country").agg(F.count(F.lit(1)).alias(measure))
    return counted.orderBy(F.desc(measure), F.asc_nulls_last("country"))


def entries_by_country(m: Model) -> DataFrame:
    """Entries per country, most first (country, n_entries)."""
    return _by_country(with_country(m), "n_entries")


def golds_by_country(m: Model) -> DataFrame:
    """Gold medals per country, most first; no zero rows (country, n_golds)."""
    golds = m.participation.where(F.col("medal") == GOLD)
    return _by_country(with_country(m, golds), "n_golds")


def medals_by_country(m: Model) -> DataFrame:
    """Medals of any colour per country, most first; no zero rows (country, n_medals)."""
    medals = m.participation.where(F.col("medal").isNotNull())
    return _by_country(with_country(m, medals), "n_medals")


def country_summary(m: Model) -> DataFrame:
    """Entries, golds and medals per country in one pass (country, n_entries,
    n_golds, n_medals), most entries first."""
    counted = with_country(m).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("medal") == GOLD).alias("n_golds"),
        F.count("medal").alias("n_medals"),
    )
    return counted.orderBy(F.desc("n_entries"), F.asc_nulls_last("country"))


# Medal colours in the order a medal table ranks them.
COLOURS = ("Gold", "Silver", "Bronze")


def medal_table_by_colour(m: Model) -> DataFrame:
    """The published medal table: golds, silvers and bronzes per country (exact
    medal text), plus all medals of any text; countries with a medal, ranked by
    golds, then silvers, then bronzes (country, n_gold, n_silver, n_bronze,
    n_medals)."""
    medals = m.participation.where(F.col("medal").isNotNull())
    counted = with_country(m, medals).groupBy("country").agg(
        *[F.count_if(F.col("medal") == c).alias(f"n_{c.lower()}") for c in COLOURS],
        F.count(F.lit(1)).alias("n_medals"),
    )
    return counted.orderBy(
        *[F.desc(f"n_{c.lower()}") for c in COLOURS], F.desc("n_medals"), F.asc_nulls_last("country")
    )


def athlete_careers(m: Model) -> DataFrame:
    """Per athlete: first and last edition year, editions attended (distinct
    year and season), entries and medals (athlete_id, name, first_year,
    last_year, n_editions, n_entries, n_medals). Counted per athlete before the
    athlete join."""
    careers = m.participation.groupBy("athlete_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year", "season").alias("n_editions"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count("medal").alias("n_medals"),
    )
    named = careers.join(m.dim("athlete").select("athlete_id", "name"), "athlete_id")
    return named.select(
        "athlete_id", "name", "first_year", "last_year", "n_editions", "n_entries", "n_medals"
    ).orderBy(F.desc("n_editions"), F.desc("n_entries"), "athlete_id")


def golds_by_athlete(m: Model) -> DataFrame:
    """Golds per athlete, most first; namesakes stay apart (athlete_id, name, n_golds).

    Golds are counted per athlete before the join, so only medal-winning
    athletes meet the athlete dimension.
    """
    golds = (
        m.participation.where(F.col("medal") == GOLD)
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("n_golds"))
    )
    named = golds.join(m.dim("athlete").select("athlete_id", "name"), "athlete_id")
    return named.select("athlete_id", "name", "n_golds").orderBy(F.desc("n_golds"), F.asc("athlete_id"))


def medals_at_host_city(m: Model, city: str) -> DataFrame:
    """Medals per country over every edition whose chosen host city is ``city``
    (country, n_medals)."""
    editions = m.dim("edition").where(F.col("city") == city).select("year", "season")
    medals = m.participation.where(F.col("medal").isNotNull()).join(editions, ["year", "season"], "left_semi")
    return _by_country(with_country(m, medals), "n_medals")


def country_switchers(m: Model, country: str) -> DataFrame:
    """Athletes with an entry for ``country`` and entries covering at least two
    distinct non-NULL countries (athlete_id)."""
    per_athlete = with_country(m).groupBy("athlete_id").agg(
        F.bool_or(F.col("country") == country).alias("_here"),
        F.count_distinct("country").alias("_n"),
    )
    return per_athlete.where(F.col("_here") & (F.col("_n") >= 2)).select("athlete_id")


def golds_by_age(m: Model) -> DataFrame:
    """Golds per athlete age, most first (age, n_golds). The age is the
    athlete's single age from the athlete dimension."""
    golds = (
        m.participation.where(F.col("medal") == GOLD)
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    aged = golds.join(m.dim("athlete").where(F.col("age").isNotNull()).select("athlete_id", "age"), "athlete_id")
    counted = aged.groupBy("age").agg(F.sum("_n").cast("bigint").alias("n_golds"))
    return counted.orderBy(F.desc("n_golds"), F.asc("age"))


def veteran_medals_by_sport(m: Model, min_age: int = VETERAN_AGE) -> DataFrame:
    """Medals per sport of athletes aged at least ``min_age``; sports where such
    athletes won nothing stay with 0 (sport, n_medals)."""
    veterans = m.dim("athlete").where(F.col("age") >= min_age).select("athlete_id")
    per_athlete = m.participation.groupBy("athlete_id", "sport").agg(F.count("medal").alias("_n"))
    counted = (
        per_athlete.join(veterans, "athlete_id", "left_semi")
        .groupBy("sport")
        .agg(F.sum("_n").cast("bigint").alias("n_medals"))
    )
    return counted.orderBy(F.desc("n_medals"), F.asc_nulls_last("sport"))


def contests_by_edition(m: Model) -> DataFrame:
    """Entries and distinct contests per edition (year, season, n_entries,
    n_contests), by year. A contest with a NULL part is not counted."""
    counted = m.participation.groupBy("year", "season").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("discipline", "sport", "gender").alias("n_contests"),
    )
    return counted.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("season"))


def medals_by_year(m: Model, sex: str = "F", season: str = "Summer") -> DataFrame:
    """Medals per year of athletes of one sex in one season, any contest gender,
    keeping years without a medal (year, n_medals)."""
    athletes = m.dim("athlete").where(F.col("sex") == sex).select("athlete_id")
    per_athlete = (
        m.participation.where(F.col("season") == season)
        .groupBy("athlete_id", "year")
        .agg(F.count("medal").alias("_n"))
    )
    counted = (
        per_athlete.join(athletes, "athlete_id", "left_semi")
        .groupBy("year")
        .agg(F.sum("_n").cast("bigint").alias("n_medals"))
    )
    return counted.orderBy(F.asc_nulls_last("year"))


# Equivalent SQL (DuckDB) for the queries above, over entry_rows and noc_codes.
ENTRIES_BY_COUNTRY_SQL = MODEL_CTES_SQL + """
SELECT country, count(*) AS n_entries FROM entry_country
GROUP BY country ORDER BY n_entries DESC, country ASC NULLS LAST
"""
GOLDS_BY_COUNTRY_SQL = MODEL_CTES_SQL + """
SELECT country, count(*) AS n_golds FROM entry_country WHERE medal = 'Gold'
GROUP BY country ORDER BY n_golds DESC, country ASC NULLS LAST
"""
MEDALS_BY_COUNTRY_SQL = MODEL_CTES_SQL + """
SELECT country, count(*) AS n_medals FROM entry_country WHERE medal IS NOT NULL
GROUP BY country ORDER BY n_medals DESC, country ASC NULLS LAST
"""
COUNTRY_SUMMARY_SQL = MODEL_CTES_SQL + """
SELECT country, count(*) AS n_entries,
    count(*) FILTER (WHERE medal = 'Gold') AS n_golds,
    count(medal) AS n_medals
FROM entry_country GROUP BY country ORDER BY n_entries DESC, country ASC NULLS LAST
"""
GOLDS_BY_ATHLETE_SQL = MODEL_CTES_SQL + """
SELECT a.athlete_id, a.name, count(*) AS n_golds
FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
WHERE p.medal = 'Gold'
GROUP BY a.athlete_id, a.name ORDER BY n_golds DESC, a.athlete_id ASC
"""
MEDALS_AT_HOST_CITY_SQL = MODEL_CTES_SQL + """
SELECT e.country, count(*) AS n_medals
FROM entry_country e JOIN edition d ON d.year = e.year AND d.season = e.season
WHERE e.medal IS NOT NULL
  AND d.city = (SELECT city FROM edition WHERE year = 1992 AND season = 'Winter')
GROUP BY e.country ORDER BY n_medals DESC, e.country ASC NULLS LAST
"""
# The country with the most entries, smallest name among ties.
LEADING_COUNTRY_SQL = """
(SELECT country FROM entry_country WHERE country IS NOT NULL
 GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1)
"""
COUNTRY_SWITCHERS_SQL = MODEL_CTES_SQL + f"""
SELECT athlete_id FROM entry_country
GROUP BY athlete_id
HAVING count(DISTINCT country) >= 2 AND bool_or(country = {LEADING_COUNTRY_SQL})
"""
GOLDS_BY_AGE_SQL = MODEL_CTES_SQL + """
SELECT a.age, count(*) AS n_golds
FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
WHERE p.medal = 'Gold' AND a.age IS NOT NULL
GROUP BY a.age ORDER BY n_golds DESC, a.age ASC
"""
VETERAN_MEDALS_BY_SPORT_SQL = MODEL_CTES_SQL + """
SELECT p.sport, count(p.medal) AS n_medals
FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
WHERE a.age >= 50
GROUP BY p.sport ORDER BY n_medals DESC, p.sport ASC NULLS LAST
"""
CONTESTS_BY_EDITION_SQL = MODEL_CTES_SQL + """
SELECT year, season, count(*) AS n_entries,
    count(DISTINCT CASE WHEN discipline IS NOT NULL AND sport IS NOT NULL AND gender IS NOT NULL
                        THEN [discipline, sport, gender] END) AS n_contests
FROM participation GROUP BY year, season ORDER BY year ASC NULLS LAST, season ASC NULLS LAST
"""
MEDALS_BY_YEAR_SQL = MODEL_CTES_SQL + """
SELECT p.year, count(p.medal) AS n_medals
FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
WHERE p.season = 'Summer' AND a.sex = 'F'
GROUP BY p.year ORDER BY p.year ASC NULLS LAST
"""
MEDAL_TABLE_BY_COLOUR_SQL = MODEL_CTES_SQL + """
SELECT country,
    count(*) FILTER (WHERE medal = 'Gold') AS n_gold,
    count(*) FILTER (WHERE medal = 'Silver') AS n_silver,
    count(*) FILTER (WHERE medal = 'Bronze') AS n_bronze,
    count(*) AS n_medals
FROM entry_country WHERE medal IS NOT NULL
GROUP BY country ORDER BY n_gold DESC, n_silver DESC, n_bronze DESC, n_medals DESC, country ASC NULLS LAST
"""
ATHLETE_CAREERS_SQL = MODEL_CTES_SQL + """
SELECT a.athlete_id, a.name, min(p.year) AS first_year, max(p.year) AS last_year,
    count(DISTINCT CASE WHEN p.year IS NOT NULL AND p.season IS NOT NULL THEN [p.year::VARCHAR, p.season] END) AS n_editions,
    count(*) AS n_entries, count(p.medal) AS n_medals
FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
GROUP BY a.athlete_id, a.name
"""
