"""Medals at each edition: rankings over time, the effect of hosting, and the
values that users can choose for the jobs' parameters.

Entries are counted per group before any join, so a country or code holding a
large share of them crosses a shuffle as a few counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans.medals import COLOURS, with_country
from podium.plans.model import MODEL_CTES_SQL, Model


def host_advantage(m: Model, host_cities: DataFrame) -> DataFrame:
    """Medals per entry of each country at editions it hosted, against all its
    other editions (country, home_entries, home_medals, away_entries,
    away_medals, home_rate, away_rate).

    ``host_cities`` pairs cities with countries; a city paired with two
    countries makes both hosts. Countries without an entry at home are left
    out; ``away_rate`` is NULL without entries elsewhere.
    """
    hosted = (
        m.edition.join(host_cities.select("city", "country"), "city")
        .select("country", "year", "season", F.lit(True).alias("_home")).distinct()
    )
    edition = ["noc", "team", "year", "season"]
    entries = m.participation.groupBy(*edition).agg(F.count(F.lit(1)).alias("_entries"), F.count("medal").alias("_medals"))
    counted = with_country(m, entries).groupBy("country", "year", "season").agg(
        F.sum("_entries").alias("_entries"), F.sum("_medals").alias("_medals")
    )
    known = counted.where("country IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL")
    home = F.col("_home").isNotNull()
    sides = [
        F.sum(F.when(at, F.col(f"_{what}")).otherwise(0)).alias(f"{side}_{what}")
        for side, at in (("home", home), ("away", ~home))
        for what in ("entries", "medals")
    ]
    totals = known.join(hosted, ["country", "year", "season"], "left").groupBy("country").agg(*sides)
    return totals.where("home_entries > 0").select(
        "*",
        (F.col("home_medals") / F.col("home_entries")).alias("home_rate"),
        F.when(F.col("away_entries") > 0, F.try_divide("away_medals", "away_entries")).alias("away_rate"),
    )


def medal_standings_history(m: Model) -> DataFrame:
    """Countries ranked at each edition by golds, silvers and bronzes, with the
    rank each held at the season's edition before (season, year, country,
    golds, silvers, bronzes, rank, previous_rank).

    A team's medal counts once however many members carry it.
    """
    medal = ["year", "season", "discipline", "sport", "gender", "noc", "team", "medal"]
    known = m.participation.where(F.col("medal").isin(*COLOURS) & F.col("year").isNotNull() & F.col("season").isNotNull())
    won = with_country(m, known.select(*medal).distinct()).where(F.col("country").isNotNull()).select("country", *medal).distinct()
    counted = won.groupBy("season", "year", "country").agg(*[F.count_if(F.col("medal") == c).alias(f"{c.lower()}s") for c in COLOURS])
    # An edition has one row per country, so a ranking never holds more rows than there are countries.
    order = Window.partitionBy("season", "year").orderBy(*[F.desc(f"{c.lower()}s") for c in COLOURS])
    ranked = counted.withColumn("rank", F.rank().over(order))
    years = ranked.select("season", "year").distinct().withColumn("_before", F.lag("year").over(Window.partitionBy("season").orderBy("year")))
    earlier = ranked.select("season", F.col("year").alias("_before"), "country", F.col("rank").alias("previous_rank"))
    return ranked.join(years, ["season", "year"]).join(earlier, ["season", "_before", "country"], "left").select(
        "season", "year", "country", "golds", "silvers", "bronzes", "rank", "previous_rank"
    )


def parameter_choices(m: Model) -> DataFrame:
    """Every value that a job's parameter can take, with the entries it selects
    (parameter, value, n_entries)."""
    entries = m.participation.groupBy("noc", "team", "sport", "season", "year").agg(F.count(F.lit(1)).alias("_n"))

    def choices(df: DataFrame, *names: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(n).alias("parameter"), F.col(n).cast("string").alias("value")) for n in names])
        return df.select("_n", F.inline(values)).where(F.col("value").isNotNull())

    parts = [
        choices(entries, "noc", "sport", "season", "year"),
        choices(with_country(m, entries), "country"),
        choices(entries.join(m.dim("edition"), ["year", "season"]), "city"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("parameter", "value").agg(F.sum("_n").alias("n_entries"))


# Equivalent SQL (DuckDB) for the queries above, over entry_rows, noc_codes and host_cities.
HOST_ADVANTAGE_SQL = MODEL_CTES_SQL + """
, placed AS (
    SELECT e.country, e.medal, EXISTS (
        SELECT 1 FROM edition d JOIN host_cities h ON h.city = d.city
        WHERE d.year = e.year AND d.season = e.season AND h.country = e.country) AS home
    FROM entry_country e WHERE e.country IS NOT NULL AND e.year IS NOT NULL AND e.season IS NOT NULL
)
SELECT country, count(*) FILTER (WHERE home) AS home_entries, count(medal) FILTER (WHERE home) AS home_medals,
    count(*) FILTER (WHERE NOT home) AS away_entries, count(medal) FILTER (WHERE NOT home) AS away_medals,
    count(medal) FILTER (WHERE home) / count(*) FILTER (WHERE home) AS home_rate,
    count(medal) FILTER (WHERE NOT home) / nullif(count(*) FILTER (WHERE NOT home), 0) AS away_rate
FROM placed GROUP BY country HAVING count(*) FILTER (WHERE home) > 0
"""
MEDAL_STANDINGS_HISTORY_SQL = MODEL_CTES_SQL + """
, won AS (
    SELECT DISTINCT country, year, season, discipline, sport, gender, noc, team, medal FROM entry_country
    WHERE country IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
),
counted AS (
    SELECT season, year, country, count(*) FILTER (WHERE medal = 'Gold') AS golds,
        count(*) FILTER (WHERE medal = 'Silver') AS silvers, count(*) FILTER (WHERE medal = 'Bronze') AS bronzes
    FROM won GROUP BY season, year, country
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY season, year ORDER BY golds DESC, silvers DESC, bronzes DESC) AS rank FROM counted
)
SELECT r.*, (
    SELECT max(b.rank) FROM ranked b WHERE b.season = r.season AND b.country = r.country
        AND b.year = (SELECT max(y.year) FROM ranked y WHERE y.season = r.season AND y.year < r.year)) AS previous_rank
FROM ranked r
"""
PARAMETER_CHOICES_SQL = MODEL_CTES_SQL + """
, chosen AS (
    SELECT 'noc' AS parameter, noc AS value FROM participation
    UNION ALL SELECT 'sport', sport FROM participation
    UNION ALL SELECT 'season', season FROM participation
    UNION ALL SELECT 'year', year::VARCHAR FROM participation
    UNION ALL SELECT 'country', country FROM entry_country
    UNION ALL SELECT 'city', d.city FROM participation p JOIN edition d ON d.year = p.year AND d.season = p.season
)
SELECT parameter, value, count(*) AS n_entries FROM chosen WHERE value IS NOT NULL GROUP BY parameter, value
"""
