"""Builders for small hand-made staging rows used across tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from podium.schema import ENTRY_COLUMNS, ENTRY_SCHEMA, LOOKUP_SCHEMA

# Made-up values of one staging row; tests override the columns they probe.
DEFAULTS = {
    "id": 1,
    "name": "Ana Example",
    "sex": "M",
    "age": 25,
    "height": 180,
    "weight": Decimal("75.00"),
    "team": "Team A",
    "noc": "AAA",
    "games": "2000 Summer",
    "year": 2000,
    "season": "Summer",
    "city": "City",
    "sport": "Judo",
    "event": "Judo Men's Lightweight",
    "medal": None,
}


def entry(**values) -> tuple:
    row = {**DEFAULTS, **values}
    if "games" not in values and row["year"] is not None and row["season"] is not None:
        row["games"] = f"{row['year']} {row['season']}"
    return tuple(row[c] for c in ENTRY_COLUMNS)


def entries(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame([entry(**r) for r in rows], ENTRY_SCHEMA)


def lookup(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), LOOKUP_SCHEMA)
