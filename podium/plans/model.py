"""Cleaning and normalisation: staging rows to a star model of five tables.

The pipeline purges old and out-of-scope rows, completes the code lookup, and
splits the staging rows into four dimensions (team, edition, athlete, contest)
and one fact table (participation, one row per entry). Every step is a plain
function from DataFrames to a DataFrame; :func:`normalize` composes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.labels import (
    discipline_of,
    gender_of,
    label_rest,
    label_token,
    rebuilt_label,
)
from podium.operators.rows import bounded_broadcast, first_row_per_key
from podium.schema import ENTRY_COLUMNS, LOOKUP_COLUMNS, MODEL_TABLES

# Default purge rule: editions before this year and these sports are out of scope.
MIN_YEAR = 1920
EXCLUDED_SPORTS = ("Art Competitions",)


@dataclass(frozen=True)
class Model:
    """The five tables of the star model, with their row counts when known.

    Counts are known once a model is stored; joins use them to decide whether a
    dimension is small enough to broadcast. ``location`` is the folder of a
    stored model.
    """

    team: DataFrame
    edition: DataFrame
    athlete: DataFrame
    contest: DataFrame
    participation: DataFrame
    rows: dict[str, int] = field(default_factory=dict)
    location: str | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dim(self, name: str) -> DataFrame:
        """A dimension prepared for joining to the fact table: broadcast when its
        stored row count is known to be small, otherwise left to the planner."""
        return bounded_broadcast(self.table(name), self.rows.get(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MODEL_TABLES}


def purge_entries(
    raw: DataFrame, min_year: int = MIN_YEAR, sports: Sequence[str] = EXCLUDED_SPORTS
) -> DataFrame:
    """Drop rows from before ``min_year`` or in an excluded sport.

    A row goes only when one of the tests is true; a NULL year or sport does not
    remove it. The predicate is written with ``IS NULL`` alternatives, not
    ``coalesce``, so that Parquet can evaluate it at the scan.
    """
    keep_year = (F.col("year") >= min_year) | F.col("year").isNull()
    keep_sport = (~F.col("sport").isin(*sports)) | F.col("sport").isNull() if sports else F.lit(True)
    return raw.where(keep_year & keep_sport)


def lookup_with_notes(lookup: DataFrame) -> DataFrame:
    """The code lookup with a missing note read as empty text, as the original
    load reads an empty field. Codes and regions are kept as given."""
    return lookup.select("noc", "region", F.coalesce(F.col("notes"), F.lit("")).alias("notes"))


def missing_codes(purged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes used by purged rows that the lookup lacks, with the rows carrying each.

    The per-code count is aggregated on every map task first, so a code holding
    a large share of the rows costs one row per task in the shuffle.
    """
    used = purged.where(F.col("noc").isNotNull()).groupBy("noc").agg(F.count(F.lit(1)).alias("n_rows"))
    known = lookup.where(F.col("noc").isNotNull()).select("noc").distinct()
    return used.join(known, "noc", "left_anti")


def backfill_lookup(lookup: DataFrame, purged: DataFrame) -> DataFrame:
    """The lookup as given plus one row with NULL region and notes for every code
    of the purged rows that it lacks. A NULL code in the lookup blocks nothing."""
    added = missing_codes(purged, lookup).select(
        "noc", F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("notes")
    )
    return lookup.select(*LOOKUP_COLUMNS).unionByName(added)


def build_team(purged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Team dimension: distinct (noc, team) of the purged rows with the code's
    country and notes. A code listed under two regions gives two rows."""
    pairs = purged.where(F.col("noc").isNotNull()).select("noc", "team").distinct()
    codes = lookup.where(F.col("noc").isNotNull()).select("noc", F.col("region").alias("country"), "notes")
    return pairs.join(codes, "noc").select("noc", "team", "country", "notes").distinct()


def build_edition(purged: DataFrame) -> DataFrame:
    """Edition dimension: one row per (year, season), with the smallest host city."""
    # The minimum of a text needs sorted input, so repeated rows go first.
    cities = purged.select("year", "season", "city").distinct()
    return cities.groupBy("year", "season").agg(F.min("city").alias("city"))


# Sort order that picks an athlete's source row, and the attributes copied from it.
ATHLETE_ORDER = ("year", "age", "name", "sex", "height", "weight")
ATHLETE_VALUES = ("name", "sex", "age", "height", "weight")


def build_athlete(purged: DataFrame, slices: int = 1) -> DataFrame:
    """Athlete dimension: one row per id, every attribute from the same row, the
    first by year, age, name, sex, height and weight (NULLs last). An athlete so
    keeps the age of the earliest edition with a known age. ``slices`` bounds what
    a task sorts (see :func:`first_row_per_key`)."""
    first = first_row_per_key(purged, ["id"], ATHLETE_ORDER, ATHLETE_VALUES, slices)
    return first.select(F.col("id").alias("athlete_id"), *ATHLETE_VALUES)


def classify_gender(raw: DataFrame) -> DataFrame:
    """Distinct (sport, event) pairs with the gender token of the label."""
    pairs = raw.select("sport", "event").distinct()
    return pairs.select("sport", "event", label_token().alias("token"))


def split_labels(labels: DataFrame) -> DataFrame:
    """(sport, event) rows to (discipline, sport, gender)."""
    rest = label_rest()
    token = label_token()
    return labels.select(
        discipline_of(rest, token).alias("discipline"),
        F.col("sport"),
        gender_of(token).alias("gender"),
    )


def build_contest(purged: DataFrame) -> DataFrame:
    """Contest dimension: distinct (discipline, sport, gender) of the purged labels.

    Labels are deduplicated before they are split, so the string work runs once
    per distinct label rather than once per row.
    """
    labels = purged.select("sport", "event").distinct()
    return split_labels(labels).distinct()


def contest_labels(contest: DataFrame) -> DataFrame:
    """Each contest with the label it stands for."""
    return contest.select(
        "discipline", "sport", "gender", rebuilt_label("sport", "gender", "discipline").alias("label")
    ).where(F.col("label").isNotNull())


def build_participation(purged: DataFrame, contest: DataFrame, contest_rows: int | None = None) -> DataFrame:
    """Fact table: each purged row paired with every contest whose rebuilt label
    equals its event. Unmatched rows drop out; repeated rows stay."""
    labels = bounded_broadcast(
        contest_labels(contest).withColumnRenamed("sport", "c_sport"), contest_rows
    )
    joined = purged.join(labels, purged["event"] == labels["label"], "inner")
    return joined.select(
        F.col("id").alias("athlete_id"),
        "discipline",
        F.col("c_sport").alias("sport"),
        "gender",
        "year",
        "season",
        "noc",
        "team",
        "medal",
    )


def dropped_entries(purged: DataFrame, contest: DataFrame, contest_rows: int | None = None) -> DataFrame:
    """Purged rows whose event equals no contest label: the rows that the label
    round trip loses from the fact table. NULL events are always here."""
    labels = bounded_broadcast(contest_labels(contest).select("label").distinct(), contest_rows)
    return purged.join(labels, purged["event"] == labels["label"], "left_anti").select(*ENTRY_COLUMNS)


def normalize(raw: DataFrame, lookup: DataFrame) -> Model:
    """The whole normalisation, as lazy DataFrames (nothing is computed here)."""
    purged = purge_entries(raw)
    full_lookup = backfill_lookup(lookup, purged)
    contest = build_contest(purged)
    return Model(
        team=build_team(purged, full_lookup),
        edition=build_edition(purged),
        athlete=build_athlete(purged),
        contest=contest,
        participation=build_participation(purged, contest),
    )


# Equivalent SQL (DuckDB) for the model, written directly from the rules above
# over the tables ``entry_rows`` and ``noc_codes``. Each query's equivalent SQL
# starts with these common table expressions.
def model_ctes_sql(source: str = "entry_rows", lead: str = "WITH") -> str:
    """The model's common table expressions over a staging relation ``source``;
    ``lead`` is ``WITH``, or ``,`` to continue an existing WITH list."""
    return _MODEL_CTES_SQL.replace("__STAGING__", source).replace("__LEAD__", lead)


_MODEL_CTES_SQL = r"""
__LEAD__ purged AS (
    SELECT * FROM __STAGING__
    WHERE NOT coalesce(year < 1920, FALSE) AND NOT coalesce(sport = 'Art Competitions', FALSE)
),
lookup AS (
    SELECT noc, region, notes FROM noc_codes
    UNION ALL
    SELECT DISTINCT noc, NULL, NULL FROM purged
    WHERE noc IS NOT NULL AND noc NOT IN (SELECT noc FROM noc_codes WHERE noc IS NOT NULL)
),
team AS (
    SELECT DISTINCT p.noc, p.team, l.region AS country, l.notes
    FROM (SELECT DISTINCT noc, team FROM purged WHERE noc IS NOT NULL) p
    JOIN lookup l ON l.noc = p.noc
),
edition AS (
    SELECT year, season, min(city) AS city FROM purged GROUP BY year, season
),
athlete AS (
    SELECT id AS athlete_id, name, sex, age, height, weight FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY year ASC NULLS LAST, age ASC NULLS LAST, name ASC NULLS LAST,
                     sex ASC NULLS LAST, height ASC NULLS LAST, weight ASC NULLS LAST) AS rn
        FROM purged)
    WHERE rn = 1
),
label_parts AS (
    SELECT sport, event, substring(event, length(sport) + 1) AS rest
    FROM (SELECT DISTINCT sport, event FROM purged)
),
label_tokens AS (
    SELECT sport, event, rest,
        CASE WHEN starts_with(trim(rest), 'Men') THEN 'Men''s'
             WHEN starts_with(trim(rest), 'Wom') THEN 'Women''s'
             ELSE 'Mixed' END AS token
    FROM label_parts
),
contest AS (
    SELECT DISTINCT trim(left(replace(rest, token, ''), 150)) AS discipline, sport,
        CASE WHEN token = 'Mixed' THEN token ELSE left(token, length(token) - 2) END AS gender
    FROM label_tokens
),
contest_label AS (
    SELECT discipline, sport, gender,
        sport || ' ' || CASE gender WHEN 'Men' THEN 'Men''s' WHEN 'Women' THEN 'Women''s' ELSE 'Mixed' END
              || ' ' || CASE WHEN discipline = '' THEN sport ELSE discipline END AS label
    FROM contest
),
participation AS (
    SELECT p.id AS athlete_id, c.discipline, c.sport, c.gender, p.year, p.season, p.noc, p.team, p.medal
    FROM purged p JOIN contest_label c ON p.event = c.label
),
entry_country AS (
    SELECT p.*, t.country FROM participation p JOIN team t ON t.noc = p.noc AND t.team = p.team
)
"""
MODEL_CTES_SQL = model_ctes_sql()

PURGE_ENTRIES_SQL = MODEL_CTES_SQL + "SELECT * FROM purged"
BACKFILL_LOOKUP_SQL = MODEL_CTES_SQL + "SELECT * FROM lookup"
BUILD_TEAM_SQL = MODEL_CTES_SQL + "SELECT * FROM team"
BUILD_EDITION_SQL = MODEL_CTES_SQL + "SELECT * FROM edition"
BUILD_ATHLETE_SQL = MODEL_CTES_SQL + "SELECT * FROM athlete"
BUILD_CONTEST_SQL = MODEL_CTES_SQL + "SELECT * FROM contest"
BUILD_PARTICIPATION_SQL = MODEL_CTES_SQL + "SELECT * FROM participation"
CLASSIFY_GENDER_SQL = r"""
SELECT sport, event,
    CASE WHEN starts_with(trim(substring(event, length(sport) + 1)), 'Men') THEN 'Men''s'
         WHEN starts_with(trim(substring(event, length(sport) + 1)), 'Wom') THEN 'Women''s'
         ELSE 'Mixed' END AS token
FROM (SELECT DISTINCT sport, event FROM entry_rows)
"""
DROPPED_ENTRIES_SQL = MODEL_CTES_SQL + """
SELECT * FROM purged p
WHERE p.event IS NULL OR NOT EXISTS (SELECT 1 FROM contest_label c WHERE c.label = p.event)
"""
LOAD_NOC_CODES_SQL = "SELECT noc, region, coalesce(notes, '') AS notes FROM noc_codes"
