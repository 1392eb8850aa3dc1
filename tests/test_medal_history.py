"""Standings, hosting, careers and parameter choices on a small made-up history worked out by hand."""

from __future__ import annotations

import pytest

from podium.plans import medals, model, standings
from tests.frames import entries, lookup


@pytest.fixture(scope="module")
def history(spark):
    team = {"event": "Judo Men's Team", "medal": "Gold"}
    a, b = {"noc": "AAA", "team": "A"}, {"noc": "BBB", "team": "B"}
    rows = entries(
        spark,
        # 1996 in Easton: one team gold shared by two athletes of A; B has a silver and a bronze.
        {"id": 1, "year": 1996, "city": "Easton", **a, **team}, {"id": 2, "year": 1996, "city": "Easton", **a, **team},
        {"id": 3, "year": 1996, "city": "Easton", **b, "medal": "Silver"}, {"id": 4, "year": 1996, "city": "Easton", **b, "medal": "Bronze"},
        # 2000 in Weston: B wins, A gets nothing but enters twice.
        {"id": 1, "year": 2000, "city": "Weston", **a}, {"id": 2, "year": 2000, "city": "Weston", **a},
        {"id": 3, "year": 2000, "city": "Weston", **b, "medal": "Gold"},
    )
    return model.normalize(rows, lookup(spark, ("AAA", "Alpha", ""), ("BBB", "Beta", "")))


def test_a_team_medal_counts_once_in_the_standings(history):
    got = sorted(tuple(r)[1:] for r in standings.medal_standings_history(history).collect())
    assert got == [(1996, "Alpha", 1, 0, 0, 1, None), (1996, "Beta", 0, 1, 1, 2, None), (2000, "Beta", 1, 0, 0, 1, 2)]


def test_home_and_away_rates(spark, history):
    hosts = spark.createDataFrame([("Easton", "Alpha"), ("Easton", "Alpha"), ("Weston", None)], "city string, country string")
    got = [tuple(r) for r in standings.host_advantage(history, hosts).collect()]
    assert got == [("Alpha", 2, 2, 2, 0, 1.0, 0.0)]


def test_medal_table_ranks_by_colour(history):
    got = [tuple(r) for r in medals.medal_table_by_colour(history).collect()]
    assert got == [("Alpha", 2, 0, 0, 2), ("Beta", 1, 1, 1, 3)]


def test_careers(history):
    got = {r["athlete_id"]: tuple(r)[2:] for r in medals.athlete_careers(history).collect()}
    assert got == {1: (1996, 2000, 2, 2, 1), 2: (1996, 2000, 2, 2, 1), 3: (1996, 2000, 2, 2, 2), 4: (1996, 1996, 1, 1, 1)}


def test_choices_count_their_entries(history):
    got = {(r["parameter"], r["value"]): r["n_entries"] for r in standings.parameter_choices(history).collect()}
    assert got[("city", "Easton")] == 4 and got[("country", "Beta")] == 3 and got[("year", "2000")] == 3
    assert got[("noc", "AAA")] == 4 and got[("sport", "Judo")] == got[("season", "Summer")] == 7
