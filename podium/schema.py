"""Schemas, keys and declared column limits of the staging tables and the star model.

The staging tables are typed exactly once, here; every reader passes these
schemas explicitly so that no job ever infers types from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WEIGHT = DecimalType(5, 2)

# Staging table: one row per delivered entry (athlete, contest label, edition, team).
ENTRY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", IntegerType()),
        StructField("height", IntegerType()),
        StructField("weight", WEIGHT),
        StructField("team", StringType()),
        StructField("noc", StringType()),
        StructField("games", StringType()),
        StructField("year", IntegerType()),
        StructField("season", StringType()),
        StructField("city", StringType()),
        StructField("sport", StringType()),
        StructField("event", StringType()),
        StructField("medal", StringType()),
    ]
)
ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]

# Code lookup: committee code to country.
LOOKUP_SCHEMA = StructType(
    [
        StructField("noc", StringType()),
        StructField("region", StringType()),
        StructField("notes", StringType()),
    ]
)
LOOKUP_COLUMNS = [f.name for f in LOOKUP_SCHEMA.fields]

# Raw delivery: one row per physical line of a delivered CSV file.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("text", StringType()),
    ]
)

# Every parsed data line with its parse outcome: the line's own columns, the
# typed entry columns and the reason it was set aside (NULL when loaded).
DELIVERY_SCHEMA = StructType(
    [
        LINE_SCHEMA["line_id"],
        LINE_SCHEMA["file"],
        LINE_SCHEMA["line_no"],
        LINE_SCHEMA["landed_at"],
        *ENTRY_SCHEMA.fields,
        StructField("reason", StringType()),
    ]
)

# The five tables of the star model.
TEAM_SCHEMA = StructType(
    [
        StructField("noc", StringType()),
        StructField("team", StringType()),
        StructField("country", StringType()),
        StructField("notes", StringType()),
    ]
)
EDITION_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("season", StringType()),
        StructField("city", StringType()),
    ]
)
ATHLETE_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", IntegerType()),
        StructField("height", IntegerType()),
        StructField("weight", WEIGHT),
    ]
)
CONTEST_SCHEMA = StructType(
    [
        StructField("discipline", StringType()),
        StructField("sport", StringType()),
        StructField("gender", StringType()),
    ]
)
PARTICIPATION_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType()),
        StructField("discipline", StringType()),
        StructField("sport", StringType()),
        StructField("gender", StringType()),
        StructField("year", IntegerType()),
        StructField("season", StringType()),
        StructField("noc", StringType()),
        StructField("team", StringType()),
        StructField("medal", StringType()),
    ]
)

MODEL_SCHEMAS = {
    "team": TEAM_SCHEMA,
    "edition": EDITION_SCHEMA,
    "athlete": ATHLETE_SCHEMA,
    "contest": CONTEST_SCHEMA,
    "participation": PARTICIPATION_SCHEMA,
}
MODEL_TABLES = tuple(MODEL_SCHEMAS)

# Primary keys of the model tables, in declared order.
PRIMARY_KEYS = {
    "team": ("noc", "team"),
    "edition": ("year", "season"),
    "athlete": ("athlete_id",),
    "contest": ("discipline", "sport", "gender"),
    "participation": ("athlete_id", "discipline", "sport", "gender", "year", "season", "noc", "team"),
}

# Links from the fact table to its dimensions: name, parent table, key columns.
FOREIGN_KEYS = (
    ("athlete", "athlete", ("athlete_id",)),
    ("contest", "contest", ("discipline", "sport", "gender")),
    ("edition", "edition", ("year", "season")),
    ("team", "team", ("noc", "team")),
)

# Declared text lengths of the staging columns, in characters.
ENTRY_TEXT_LIMITS = (
    ("name", 500),
    ("sex", 1),
    ("team", 50),
    ("noc", 25),
    ("games", 25),
    ("season", 10),
    ("city", 25),
    ("sport", 25),
    ("event", 150),
    ("medal", 15),
)
LOOKUP_TEXT_LIMITS = (
    ("noc", 3),
    ("region", 50),
    ("notes", 50),
)

# Allowed values of the two checked columns.
SEASONS = ("Winter", "Summer")
SEXES = ("M", "F")
