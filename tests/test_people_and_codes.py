"""Likely doubles among athletes, suggested codes and distinct athletes of any period, on hand-made rows."""

from __future__ import annotations

import os

from podium.plans import model, people, suggestions
from tests.frames import entries, lookup


def test_doubles_chain_over_birth_years(spark):
    # Born 1975, 1976 and 1977: the outer two are linked through the middle one. A namesake of 1990 stays apart.
    rows = entries(
        spark,
        {"id": 7, "name": "Ana  Example", "year": 2000, "age": 25},
        {"id": 8, "name": " ana example ", "year": 2000, "age": 24},
        {"id": 9, "name": "ANA EXAMPLE", "year": 2000, "age": 23},
        {"id": 10, "name": "Ana Example", "year": 2000, "age": 10},
        {"id": 11, "name": "Ana Example", "year": 2000, "age": 25, "sex": "F"},
        {"id": 12, "name": "Ana Example", "year": 2000, "age": None},
        {"id": 13, "name": "  ", "year": 2000, "age": 25},
        {"id": 14, "name": "  ", "year": 2000, "age": 25},
    )
    got = people.likely_double_athletes(model.build_athlete(rows), rows.union(rows))
    assert sorted((r["group_id"], r["athlete_id"], r["birth_year"]) for r in got.collect()) == [
        (7, 7, 1975), (7, 8, 1976), (7, 9, 1977),
    ]


def test_suggestions_rank_by_likeness(spark):
    rows = entries(
        spark, {"noc": "SGX", "team": "Singapor"}, {"noc": "SGX", "team": "Singapor"}, {"noc": "SGX", "team": "Other"},
        {"noc": "SGQ", "team": "x"}, {"noc": "QQQ", "team": " "},
    )
    codes = lookup(spark, ("SGQ", "Singapore", ""), ("SGQ", "Singapore", "again"), ("AAA", "Albania", ""), ("BBB", None, ""))
    got = suggestions.suggest_code_matches(rows, codes, 2).orderBy("rank").collect()
    assert [(r["noc"], r["team"], r["rank"], r["candidate"], r["n_rows"]) for r in got] == [
        ("SGX", "Singapor", 1, "SGQ", 1), ("SGX", "Singapor", 2, "AAA", 0),
    ]
    assert abs(got[0]["similarity"] - 8 / 9) < 1e-12
